"""Trend reports built from the per-batch metrics log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqstream.functions.quality import argmax_label, quality_score, sums
from dqstream.functions.times import hour_start
from dqstream.operators.ordering import with_running_total
from dqstream.operators.skew import replicate_rows
from dqstream.schemas import METRIC_COUNTS_SCHEMA

_CAUSE_COLUMNS = (
    "invalid_records",
    "duplicate_records",
    "schema_violations",
    "anomalies",
)


def score_trend(metrics: DataFrame) -> DataFrame:
    """Number the logged quality scores chronologically, avoiding a single-partition sort."""
    sort_keys = ["metric_timestamp", "quality_score"]
    counts = metrics.groupBy(*sort_keys).agg(F.expr("count(*) AS n"))
    numbered = replicate_rows(with_running_total(counts, sort_keys, "n"), "n")
    return numbered.selectExpr("running - copy_no AS row_no", *sort_keys)


def hourly_metrics(metrics: DataFrame) -> DataFrame:
    """Drop exact duplicates and aggregate metrics by UTC hour, weighting scores by batch size."""
    return (
        metrics.distinct()
        .groupBy(hour_start(F.to_timestamp("metric_timestamp")).alias("hour_start"))
        .agg(
            F.expr("count(*) AS n_batches"),
            *sums(*METRIC_COUNTS_SCHEMA),
            F.expr("min(quality_score) AS worst_score"),
        )
        .select(
            "hour_start",
            "n_batches",
            *METRIC_COUNTS_SCHEMA,
            quality_score(),
            "worst_score",
        )
    )


def find_low_score_incidents(hourly_df: DataFrame, min_score: int = 75) -> DataFrame:
    """Find consecutive hours of ``hourly_metrics`` below ``min_score`` and each run's main cause."""
    # Gaps and islands: consecutive hours have the same offset from their row number.
    # The unpartitioned window only processes one row per hour.
    incident_key = (
        "unix_seconds(hour_start) - 3600L * row_number() OVER (ORDER BY hour_start)"
    )
    return (
        hourly_df.filter(f"100 * valid_records < {min_score} * total_records")
        .withColumn("spell", F.expr(incident_key))
        .groupBy("spell")
        .agg(
            F.expr("min(hour_start) AS started_at"),
            F.expr(
                "timestamp_seconds(unix_seconds(max(hour_start)) + 3600) AS ended_at"
            ),
            F.expr("count(*) AS n_hours"),
            *sums(*METRIC_COUNTS_SCHEMA),
        )
        .select(
            "started_at",
            "ended_at",
            "n_hours",
            "total_records",
            quality_score(),
            argmax_label({cause: cause for cause in _CAUSE_COLUMNS}).alias(
                "main_cause"
            ),
        )
    )
