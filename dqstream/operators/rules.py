"""Field validation rules, and the quality status and reason derived from check results."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqstream.functions.quality import (
    ANOMALY,
    DUPLICATE,
    INVALID,
    SCHEMA_VIOLATION,
    VALID,
)
from dqstream.schemas import TRANSACTION_SCHEMA

MISSING_VALUE = "Missing value"
FOREST_ANOMALY = "Isolation Forest anomaly"


class Check(NamedTuple):
    """A check's result column, and the status and reason assigned to rows that fail it.

    The column is boolean, except for a ``detailed`` check, where it is a string that is appended
    to the reason and is null when the row passes.
    """

    column: str
    status: str
    reason: str
    detailed: bool = False

    @property
    def failed(self) -> str:
        """The SQL predicate that is true for failing rows."""
        return f"`{self.column}` IS NOT NULL" if self.detailed else f"`{self.column}`"

    def explanation(self) -> Column:
        """Return the failure reason, or null if the row passes."""
        if self.detailed:
            return F.concat(F.lit(self.reason), self.column)
        return F.when(F.expr(self.failed), self.reason)


@dataclass(frozen=True)
class RuleSet:
    """Validation rules for one table.

    ``value_field`` must be positive and at least ``min_value``; above ``max_value`` it is an
    anomaly. Limits and allowlists may be columns, to support per-row rules.
    """

    id_field: str
    required_fields: Sequence[str]
    value_field: str
    max_value: float | Column
    allowed_values: Mapping[str, Sequence[str] | Column]
    min_value: float | Column = 0.0

    @property
    def high_value_reason(self) -> str:
        """The reason reported for a value above ``max_value``."""
        return f"High {_words(self.value_field)} anomaly"

    @property
    def checks(self) -> list[Check]:
        """All checks in order of precedence: the first failure determines a row's status."""
        return [
            Check("is_duplicate", DUPLICATE, f"Duplicate {self.id_field}"),
            Check("schema_error", SCHEMA_VIOLATION, "", detailed=True),
            Check("missing_field", INVALID, f"{MISSING_VALUE}: ", detailed=True),
            *(
                Check(f"invalid_{name}", INVALID, f"Invalid {_words(name)}")
                for name in (self.value_field, *self.allowed_values)
            ),
            Check(f"{self.value_field}_anomaly", ANOMALY, self.high_value_reason),
            Check("ml_anomaly", ANOMALY, FOREST_ANOMALY),
        ]


# The built-in limits and allowlists for transactions.
TRANSACTION_RULES = RuleSet(
    id_field="transaction_id",
    required_fields=tuple(TRANSACTION_SCHEMA),
    value_field="amount",
    max_value=100000.0,
    allowed_values={
        "payment_method": ("UPI", "CARD", "NETBANKING", "CASH"),
        "status": ("SUCCESS", "FAILED", "PENDING"),
    },
)


def is_disallowed(field: str, allowed: Sequence[str] | Column) -> Column:
    """Return whether ``field`` is non-null and has no exact match in ``allowed``."""
    value = F.col(field)
    is_per_row = isinstance(allowed, Column)
    is_allowed = (
        F.array_contains(allowed, value) if is_per_row else value.isin(*allowed)
    )
    return F.isnotnull(value) & ~_is_true(is_allowed)


def apply_field_rules(df: DataFrame, rules: RuleSet = TRANSACTION_RULES) -> DataFrame:
    """Add ``missing_field``, the first required field that is null, and the value checks."""
    null_field_names = [F.when(F.isnull(name), name) for name in rules.required_fields]
    first_missing = F.coalesce(*null_field_names, F.expr("string(NULL)"))
    return apply_value_rules(df.withColumn("missing_field", first_missing), rules)


def apply_value_rules(df: DataFrame, rules: RuleSet = TRANSACTION_RULES) -> DataFrame:
    """Add a flag for each limit and allowlist check. Nulls always pass; NaN exceeds every limit."""
    value = F.col(rules.value_field)
    return df.withColumns(
        {
            f"invalid_{rules.value_field}": _is_true(
                (value <= 0) | (value < rules.min_value)
            ),
            **{
                f"invalid_{field}": is_disallowed(field, allowed)
                for field, allowed in rules.allowed_values.items()
            },
            f"{rules.value_field}_anomaly": _is_true(value > rules.max_value),
        }
    )


def is_invalid(rules: RuleSet = TRANSACTION_RULES) -> Column:
    """Return whether a checked message has a schema error, or a missing or invalid value."""
    validity_checks = [
        check for check in rules.checks if check.status in (SCHEMA_VIOLATION, INVALID)
    ]
    return F.expr(" OR ".join(check.failed for check in validity_checks))


def with_verdict(
    checked_df: DataFrame, rules: RuleSet = TRANSACTION_RULES
) -> DataFrame:
    """Add a single ``quality_status``, and a ``quality_reason`` listing every failure reason.

    Checks whose result column is absent are skipped, such as ``ml_anomaly`` when there is no model.
    """
    checks = [check for check in rules.checks if check.column in checked_df.columns]
    when_clauses = " ".join(
        f"WHEN {check.failed} THEN '{check.status}'" for check in checks
    )
    return checked_df.withColumns(
        {
            "quality_status": F.expr(f"CASE {when_clauses} ELSE '{VALID}' END"),
            "quality_reason": F.concat_ws(
                ", ", *(check.explanation() for check in checks)
            ),
        }
    )


def _is_true(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _words(field: str) -> str:
    return field.replace("_", " ")
