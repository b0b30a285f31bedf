"""Parse versioned JSON rule files and validate messages against them."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqstream.functions import payload
from dqstream.functions.quality import sums
from dqstream.operators.ranges import RangeIndex, with_validity_periods
from dqstream.operators.rules import TRANSACTION_RULES, apply_value_rules, with_verdict
from dqstream.operators.skew import broadcast_if_small
from dqstream.operators.validation import validate_messages
from dqstream.sinks.scratch import materialize

# Message types for which a rule file sets an injection rate.
ISSUE_TYPES = (
    "normal",
    "missing_value",
    "duplicate",
    "invalid_value",
    "schema_violation",
    "anomaly",
)

# Rule file keys. The dicts map each output column to its JSON key.
_INTERVAL_KEY = "generation_interval_seconds"
RATES_KEY = "quality_injection_rates"
_RULES_KEY = "business_rules"
_LIMIT_KEYS = {
    "min_amount": "min_transaction_amount",
    "max_amount": "max_transaction_amount",
}
_LIST_KEYS = {"payment_methods": "valid_payment_methods", "statuses": "valid_statuses"}

_RULE_COLUMNS = ["config_id", *_LIMIT_KEYS, *_LIST_KEYS]


def parse_rule_files(rule_files: DataFrame) -> DataFrame:
    """Replace ``config_json`` with typed settings and flag whether they are ``usable`` as rules.

    The files are edited by hand, so parsing is permissive: a missing or mistyped setting is null,
    and all settings are null if the file is not a complete JSON object.
    """
    config_json = F.col("config_json")
    is_json_object = F.isnotnull(
        payload.object_keys(payload.read_fenced(config_json), config_json)
    )
    top_level = payload.parse_tagged(
        payload.tag_strings(config_json), [_INTERVAL_KEY, RATES_KEY, _RULES_KEY]
    )
    sections = rule_files.withColumn(
        "_top", F.when(is_json_object, top_level)
    ).withColumns(
        {
            "_rates": payload.parse_tagged(F.col(f"_top.{RATES_KEY}"), ISSUE_TYPES),
            "_rules": payload.parse_tagged(
                F.col(f"_top.{_RULES_KEY}"),
                [*_LIMIT_KEYS.values(), *_LIST_KEYS.values()],
            ),
        }
    )
    settings = sections.select(
        *(name for name in rule_files.columns if name != "config_json"),
        payload.evaluate_once(
            _parse_number(f"_top.{_INTERVAL_KEY}").alias("interval_seconds"),
            *(
                _parse_number(f"_rates.{issue}").alias(f"{issue}_rate")
                for issue in ISSUE_TYPES
            ),
            *(
                _parse_number(f"_rules.{key}").alias(name)
                for name, key in _LIMIT_KEYS.items()
            ),
            *(
                _parse_string_array(f"_rules.{key}").alias(name)
                for name, key in _LIST_KEYS.items()
            ),
        ),
    )
    is_usable = "min_amount <= max_amount AND payment_methods IS NOT NULL AND statuses IS NOT NULL"
    return settings.withColumn("usable", F.expr(f"({is_usable}) IS TRUE"))


def _parse_number(tagged_col: str) -> Column:
    return F.expr(
        f"if({tagged_col} RLIKE '^-?[0-9]', try_cast({tagged_col} AS double), NULL)"
    )


def _parse_string_array(tagged_col: str) -> Column:
    items = F.when(
        F.col(tagged_col).startswith("["), F.from_json(tagged_col, "array<string>")
    )
    return F.transform(items, lambda item: F.coalesce(payload.string_value(item), item))


def validate_with_rule_files(messages: DataFrame, rule_files: DataFrame) -> DataFrame:
    """Validate each message against the usable rule file in effect when it arrived.

    Adds the file's ``config_id``. Messages that predate the first file get a null ``config_id``
    and use the built-in rules.
    """
    usable_rules = (
        parse_rule_files(rule_files)
        .filter("usable")
        .select("valid_from", *_RULE_COLUMNS)
    )
    validity_index = RangeIndex(
        materialize(with_validity_periods(usable_rules, "valid_from", "config_id"))
    )
    # Join the rules after duplicate detection to keep their allowlists out of its shuffle.
    return _apply_attached_rules(
        validity_index.attach(validate_messages(messages), "msg_timestamp")
    )


def compute_rule_file_impact(messages: DataFrame, rule_files: DataFrame) -> DataFrame:
    """Count the status transitions that each usable rule file would cause if it were in effect.

    Messages are first grouped into equivalence classes. Only an amount's position relative to the
    limits matters, so one representative amount is evaluated per group.
    """
    usable_rules = materialize(
        parse_rule_files(rule_files).filter("usable").select(*_RULE_COLUMNS)
    )
    config_ids, limits = usable_rules.selectExpr(
        "collect_list(config_id)",
        "array_union(collect_set(min_amount), collect_set(max_amount))",
    ).first()
    amount = F.col("amount")
    limit_comparisons = F.transform(
        F.lit([0.0, *limits]), lambda limit: F.signum(amount - limit)
    )
    message_groups = (
        validate_messages(messages)
        .groupBy(
            F.expr("quality_status AS old_status"),
            "is_duplicate",
            F.expr("nvl2(schema_error, '', NULL) AS schema_error"),
            "missing_field",
            *TRANSACTION_RULES.allowed_values,
            limit_comparisons.alias("place"),
        )
        .agg(F.expr("min(amount) AS amount"), F.expr("count(*) AS n_messages"))
        .withColumn("config_id", F.explode(F.lit(config_ids).cast("array<bigint>")))
        .join(broadcast_if_small(usable_rules, len(config_ids)), "config_id")
    )
    return (
        _apply_attached_rules(message_groups)
        .groupBy("config_id", "old_status", F.expr("quality_status AS new_status"))
        .agg(*sums("n_messages"))
    )


def _apply_attached_rules(validated_df: DataFrame) -> DataFrame:
    defaults = TRANSACTION_RULES
    allowlist_cols = {"payment_method": "payment_methods", "status": "statuses"}
    rules = replace(
        defaults,
        min_value=F.coalesce("min_amount", F.lit(defaults.min_value)),
        max_value=F.coalesce("max_amount", F.lit(defaults.max_value)),
        allowed_values={
            field: F.coalesce(column, F.lit(list(defaults.allowed_values[field])))
            for field, column in allowlist_cols.items()
        },
    )
    return with_verdict(apply_value_rules(validated_df, rules), rules)
