"""Settings loaded from a rule file."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from dqstream.errors import UnreadableInputError
from dqstream.operators.rule_files import ISSUE_TYPES, RATES_KEY, parse_rule_files
from dqstream.operators.rules import TRANSACTION_RULES, RuleSet

# The fraction of test messages generated with each issue type, unless a rule file overrides it.
DEFAULT_RATES = {
    "normal": 0.90,
    "missing_value": 0.02,
    "duplicate": 0.02,
    "invalid_value": 0.02,
    "schema_violation": 0.01,
    "anomaly": 0.03,
}


@dataclass(frozen=True)
class Settings:
    """Amount limits and allowed values for transactions, and issue rates for test messages."""

    rates: Mapping[str, float] = field(default_factory=DEFAULT_RATES.copy)
    min_amount: float = 100.0
    max_amount: float = 50000.0
    payment_methods: Sequence[str] = TRANSACTION_RULES.allowed_values["payment_method"]
    statuses: Sequence[str] = TRANSACTION_RULES.allowed_values["status"]

    def rules(self) -> RuleSet:
        """Return the built-in validation rules with these limits and allowed values applied."""
        return replace(
            TRANSACTION_RULES,
            min_value=self.min_amount,
            max_value=self.max_amount,
            allowed_values={
                "payment_method": self.payment_methods,
                "status": self.statuses,
            },
        )


def parse_issue_rates(config_json: str | None) -> dict[str, float] | None:
    """Return each issue type's effective rate, or None unless all rates are finite numbers.

    A message is assigned the first key, in file order, whose cumulative rate reaches its random
    draw between 0 and 1. Cumulative rates above 1 are therefore clipped rather than normalized.
    An unknown key, or no matching key, produces a normal message.
    """
    try:
        rates = json.loads(config_json, parse_int=float)[RATES_KEY]
    except (KeyError, TypeError, ValueError):
        return None
    if not isinstance(rates, dict):
        return None
    if not all(
        isinstance(rate, float) and math.isfinite(rate) for rate in rates.values()
    ):
        return None
    effective_rates = dict.fromkeys(ISSUE_TYPES, 0.0)
    upper_bound = 0.0
    for key, cumulative_rate in [
        *zip(rates, accumulate(rates.values())),
        ("normal", 1.0),
    ]:
        lower_bound = upper_bound
        upper_bound = min(max(upper_bound, cumulative_rate), 1.0)
        effective_rates[key if key in effective_rates else "normal"] += (
            upper_bound - lower_bound
        )
    return {issue: round(rate, 9) for issue, rate in effective_rates.items()}


def read_settings(spark: SparkSession, rule_file: str | None) -> Settings:
    """Read settings from a JSON rule file, or return the defaults if none is given.

    If the file's rates are missing or invalid, no issues are injected into test messages.
    """
    if rule_file is None:
        return Settings()
    try:
        raw_config = spark.read.text(rule_file, wholetext=True).toDF("config_json")
    except AnalysisException as error:
        raise UnreadableInputError(f"Cannot read the rule file {rule_file}") from error
    config = parse_rule_files(raw_config).first()
    if config is None or not config.usable:
        raise UnreadableInputError(
            f"{rule_file} must be a JSON object with both value lists and both limits in order"
        )
    return Settings(
        rates=parse_issue_rates(raw_config.first().config_json) or {},
        min_amount=config.min_amount,
        max_amount=config.max_amount,
        payment_methods=tuple(config.payment_methods),
        statuses=tuple(config.statuses),
    )
