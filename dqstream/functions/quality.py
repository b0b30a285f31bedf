"""Quality statuses and expressions for aggregating and filtering validation results."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "VALID"
INVALID = "INVALID"
DUPLICATE = "DUPLICATE"
SCHEMA_VIOLATION = "SCHEMA_VIOLATION"
ANOMALY = "ANOMALY"

# Maps each status to its count column in reports.
COUNT_COLUMNS = {
    VALID: "valid_records",
    INVALID: "invalid_records",
    DUPLICATE: "duplicate_records",
    SCHEMA_VIOLATION: "schema_violations",
    ANOMALY: "anomaly_records",
}


def status_counts(*statuses: str) -> list[Column]:
    """Return count aggregates for ``total_records`` and the given statuses (all by default)."""
    return [F.expr("count(*) AS total_records")] + [
        F.expr(f"count_if(quality_status = '{status}') AS {COUNT_COLUMNS[status]}")
        for status in statuses or COUNT_COLUMNS
    ]


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def quality_score(valid: str = "valid_records", total: str = "total_records") -> Column:
    """Return the percentage of valid records, or 0 if there are no records."""
    return F.expr(f"coalesce(try_divide(100D * {valid}, {total}), 0D) AS quality_score")


def argmax_label(counts: Mapping[str, str]) -> Column:
    """Return the label whose count column is largest, choosing the first on ties."""
    cases = " ".join(
        f"WHEN {column} THEN '{label}'" for label, column in counts.items()
    )
    return F.expr(f"CASE greatest({', '.join(counts.values())}) {cases} END")


def is_not_valid() -> Column:
    """Check whether a row's status is anything other than ``VALID``, including null."""
    return F.expr(f"quality_status IS DISTINCT FROM '{VALID}'")


def reason_contains(reason: str) -> Column:
    """Check whether ``quality_reason`` contains ``reason`` (ASCII case-insensitive)."""
    return F.rlike("quality_reason", F.lit(f"(?i){re.escape(reason)}"))


def is_finite(column: str) -> Column:
    """Check that a number is not null, NaN or infinite. Supports Parquet predicate pushdown."""
    return F.expr(
        f"`{column}` > double('-Infinity') AND `{column}` < double('Infinity')"
    )
