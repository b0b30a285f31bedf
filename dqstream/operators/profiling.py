"""Data profiling of the feed, to help explain validation results."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqstream.functions import payload
from dqstream.functions.times import HOUR, to_micros, micros_between, parse_instant
from dqstream.operators.ordering import (
    top_n_per_key,
    percentile_value,
    with_running_total,
)
from dqstream.operators.parsing import parse_payloads, with_payload_keys
from dqstream.operators.rules import TRANSACTION_RULES, RuleSet, is_disallowed
from dqstream.operators.skew import SaltedJoin
from dqstream.schemas import MESSAGE_KEY, TRANSACTION_SCHEMA
from dqstream.sinks.scratch import materialize

_VALUE_CLASSES = ("absent", "null", "wrong_type", "blank", "filled")


def count_check_overlap(validated_df: DataFrame) -> DataFrame:
    """Count the messages for every combination of failed checks."""
    aliases = {"schema_error": "has_schema_error", "missing_field": "has_missing_value"}
    flags = [
        F.expr(check.failed).alias(aliases.get(check.column, check.column))
        for check in TRANSACTION_RULES.checks
    ]
    return validated_df.groupBy(*flags, "quality_status").agg(
        F.expr("count(*) AS n_messages")
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count missing and unexpected keys per batch, with the first batch in which each occurred.

    Only well-formed payloads count. They are pre-aggregated so each key list is compared once.
    """
    key_list_counts = materialize(
        with_payload_keys(messages)
        .groupBy("batch_id", "payload_keys")
        .agg(F.expr("count(payload_keys) AS n"))
    )
    well_formed_counts = key_list_counts.groupBy("batch_id").agg(
        F.expr("sum(n) AS well_formed")
    )
    keys = F.col("payload_keys")
    key_diffs = F.map_from_arrays(
        F.lit(["missing", "unexpected"]),
        F.array(payload.missing_keys(keys), payload.unexpected_keys(keys)),
    )
    first_seen = F.min("batch_id").over(Window.partitionBy("kind", "field_name"))
    return (
        key_list_counts.select(
            "batch_id", "n", F.explode(key_diffs).alias("kind", "names")
        )
        .withColumn("field_name", F.explode("names"))
        .groupBy("batch_id", "kind", "field_name")
        .agg(F.expr("sum(n) AS n_messages"))
        .join(well_formed_counts, "batch_id")
        .withColumns(
            {"share": F.expr("n_messages / well_formed"), "first_batch_id": first_seen}
        )
        .drop("well_formed")
    )


def compute_field_completeness(messages: DataFrame) -> DataFrame:
    """Count absent, null, mistyped, blank and filled values per batch and field.

    Malformed payloads are excluded.
    """
    tagged = payload.parse_tagged(
        payload.tag_strings(F.col("raw_json")), TRANSACTION_SCHEMA
    )
    all_filled = F.array_repeat(F.lit("filled"), len(TRANSACTION_SCHEMA))
    classes = F.when(F.col("usual_layout"), all_filled).when(
        F.isnotnull("payload_keys"), F.array(*map(_classify_value, TRANSACTION_SCHEMA))
    )
    class_by_field = F.map_from_arrays(payload.expected_keys(), "classes")
    return (
        with_payload_keys(messages)
        .withColumn("tagged", F.when(F.expr("NOT usual_layout"), tagged))
        .groupBy("batch_id", classes.alias("classes"))
        .agg(F.expr("count(*) AS n"))
        .select("batch_id", "n", F.explode(class_by_field).alias("field_name", "class"))
        .groupBy("batch_id", "field_name")
        .agg(
            *(
                F.expr(f"sum(if(class = '{name}', n, 0)) AS n_{name}")
                for name in _VALUE_CLASSES
            )
        )
    )


def _classify_value(field: str) -> Column:
    value = F.col(f"tagged.{field}")
    has_expected_type = (
        payload.is_string
        if TRANSACTION_SCHEMA[field] == "string"
        else payload.is_number
    )
    return (
        F.when(~F.array_contains("payload_keys", field), "absent")
        .when(F.isnull(value), "null")
        .when(~has_expected_type(value), "wrong_type")
        .when(F.trim(payload.string_value(value)) == "", "blank")
        .otherwise("filled")
    )


def top_rejected_values(
    messages: DataFrame, rules: RuleSet = TRANSACTION_RULES, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` most frequent rejected values for each field with an allowlist."""
    rejected_values = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.when(is_disallowed(field, allowed), F.col(field)).alias("bad_value"),
        )
        for field, allowed in rules.allowed_values.items()
    ]
    value_counts = (
        parse_payloads(messages, rules.allowed_values)
        .select("batch_id", F.inline(F.array(*rejected_values)))
        .filter("bad_value IS NOT NULL")
        .groupBy("field_name", "bad_value")
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("min(batch_id) AS first_batch_id"),
            F.expr("max(batch_id) AS last_batch_id"),
        )
    )
    return top_n_per_key(
        value_counts, ["field_name"], [F.desc("n_messages"), "bad_value"], top_n
    ).select(
        "field_name",
        "row_no",
        "bad_value",
        "n_messages",
        "first_batch_id",
        "last_batch_id",
    )


def find_id_conflicts(messages: DataFrame) -> DataFrame:
    """Count the distinct versions of each duplicate id and list the fields that differ."""
    salted_join = SaltedJoin(MESSAGE_KEY)
    duplicate_ids = (
        parse_payloads(messages, ["transaction_id"])
        .filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("count(DISTINCT batch_id) AS n_batches"),
            salted_join.used(),
        )
        .filter("n_messages > 1")
    )
    differing_fields_sql = ", ".join(
        f"if(min({name}) < max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in TRANSACTION_SCHEMA
        if name != "transaction_id"
    )
    return (
        salted_join.attach(parse_payloads(messages), duplicate_ids, ["transaction_id"])
        .filter("n_messages IS NOT NULL")
        .select(*TRANSACTION_SCHEMA, "n_messages", "n_batches")
        .distinct()
        .groupBy("transaction_id", "n_messages", "n_batches")
        .agg(
            F.expr("count(*) AS n_versions"),
            F.expr(f"concat_ws(', ', {differing_fields_sql}) AS differing_fields"),
        )
    )


def with_event_time(transactions: DataFrame) -> DataFrame:
    """Parse the producer's timestamp into ``event_time``; null unless complete with a time zone."""
    return transactions.withColumn(
        "event_time", parse_instant(F.col("transaction_timestamp"))
    )


def compute_event_time_lag(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag from event time to broker arrival, per batch."""
    lag_counts = (
        with_event_time(parse_payloads(messages, ["transaction_timestamp"]))
        .groupBy("batch_id", micros_between("event_time", "msg_timestamp").alias("lag"))
        .agg(F.expr("count(*) AS n"))
        .withColumn("plausible", F.expr("if(lag >= 0, n, 0)"))
    )
    return (
        with_running_total(lag_counts, ["lag"], "plausible", ["batch_id"])
        .groupBy("batch_id")
        .agg(
            F.expr("sum(n) AS n_messages"),
            F.expr("sum(if(lag IS NULL, n, 0)) AS n_unreadable"),
            F.expr("sum(if(lag < 0, n, 0)) AS n_future"),
            F.expr(f"sum(if(lag > {to_micros(HOUR)}, n, 0)) AS n_over_hour"),
            percentile_value("lag", 50).alias("median_lag_us"),
            percentile_value("lag", 95).alias("p95_lag_us"),
            percentile_value("lag", 100).alias("max_lag_us"),
        )
    )


def compute_amount_drift(messages: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute each batch's population stability index (PSI) of valid amounts against ``baseline``.

    The ten bins are bounded by the baseline's exact deciles. An empty baseline yields no rows.
    """
    cumulative_df = with_running_total(
        baseline.groupBy("amount").count(), ["amount"], "count"
    )
    decile_exprs = [
        percentile_value("struct(amount, running)", 10 * decile)
        for decile in range(1, 11)
    ]
    edges, baseline_counts = zip(
        *(row or (0.0, 0) for row in cumulative_df.agg(*decile_exprs).first())
    )

    batch_counts = [
        *(f"count_if(amount <= {edge!r}D)" for edge in edges[:-1]),
        "count(*)",
    ]
    psi_sql = " + ".join(
        f"({actual} - {expected}) * ln({actual} / {expected})"
        for actual, expected in zip(
            _bin_proportions(batch_counts), _bin_proportions(baseline_counts)
        )
    )
    drift_df = (
        parse_payloads(messages, ["amount"])
        .filter(f"amount > 0 AND amount <= {TRANSACTION_RULES.max_value}D")
        .groupBy("batch_id")
        .agg(F.expr("count(*) AS n_amounts"), F.expr(f"{psi_sql} AS stability_index"))
    )
    return drift_df if baseline_counts[-1] else drift_df.limit(0)


def _bin_proportions(cumulative_counts) -> list[str]:
    # Additive smoothing: add 0.5 to every bin so that an empty bin does not make the PSI infinite.
    total = f"({cumulative_counts[-1]} + {len(cumulative_counts) / 2}D)"
    bins = pairwise([0, *cumulative_counts])
    return [
        f"(({current} - {previous} + 0.5D) / {total})" for previous, current in bins
    ]
