"""End-to-end validation of raw messages and typed tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqstream.forest.detector import AnomalyDetector
from dqstream.functions.quality import quality_score, status_counts
from dqstream.functions.times import iso_text
from dqstream.operators.duplicates import flag_shared_ids
from dqstream.operators.parsing import parse_payloads, parse_with_schema_error
from dqstream.operators.rules import (
    FOREST_ANOMALY,
    TRANSACTION_RULES,
    RuleSet,
    apply_field_rules,
    with_verdict,
)
from dqstream.schemas import MESSAGE_KEY, METRIC_COUNTS_SCHEMA, TRANSACTION_SCHEMA


def apply_stateless_checks(
    messages: DataFrame, rules: RuleSet = TRANSACTION_RULES
) -> DataFrame:
    """Parse messages and apply row-level checks. Supports batch and streaming DataFrames."""
    return apply_field_rules(parse_with_schema_error(messages), rules)


def validate_messages(
    messages: DataFrame,
    rules: RuleSet = TRANSACTION_RULES,
    *,
    detector: AnomalyDetector | None = None,
    known_ids: DataFrame | None = None,
    identity: Iterable[str] = MESSAGE_KEY,
) -> DataFrame:
    """Add parsed transaction fields, per-check results and the verdict to stored messages.

    Duplicate IDs are detected in a separate pass over a few columns, so no caching is needed.
    The full rows are shuffled only if there are too many duplicate IDs to broadcast.

    Args:
        messages: Rows with ``raw_json``, ``batch_id`` and the ``identity`` columns.
        rules: The validation rules to apply.
        detector: Optional anomaly detector. If omitted, only the rules are applied.
        known_ids: Previously seen IDs; see ``flag_shared_ids``.
        identity: Columns that uniquely identify a message.
    """
    checked = apply_stateless_checks(messages, rules)
    if detector is None:
        occurrences = parse_payloads(messages, ["transaction_id"])
    else:
        fields = [
            name
            for name in TRANSACTION_SCHEMA
            if name in ("transaction_id", *detector.inputs)
        ]
        checked = detector(checked)
        occurrences = detector(parse_payloads(messages, fields))
    flagged = flag_shared_ids(
        checked, sightings=occurrences, known_ids=known_ids, identity=identity
    )
    return with_verdict(flagged, rules)


def validate_table(df: DataFrame, rules: RuleSet, batch_id: Column) -> DataFrame:
    """Validate any typed table, using ``batch_id`` to order rows for duplicate detection."""
    flagged = flag_shared_ids(
        df.withColumn("batch_id", batch_id),
        id_field=rules.id_field,
        identity=df.columns,
    )
    return with_verdict(apply_field_rules(flagged, rules), rules)


def compute_batch_metrics(validated: DataFrame) -> DataFrame:
    """Compute one metrics row per batch, with the current timestamp.

    ``anomalies`` is based on the reason rather than the status, so it overlaps the other counts.
    """
    reason = F.col("quality_reason")
    is_anomaly = reason.contains(TRANSACTION_RULES.high_value_reason) | reason.contains(
        FOREST_ANOMALY
    )
    logged_at = iso_text(F.current_timestamp()).alias("metric_timestamp")
    return (
        validated.groupBy("batch_id")
        .agg(*status_counts(), F.count_if(is_anomaly).alias("anomalies"))
        .select("batch_id", logged_at, *METRIC_COUNTS_SCHEMA, quality_score())
    )
