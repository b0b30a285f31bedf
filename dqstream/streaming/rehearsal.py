"""End-to-end pipeline simulation: publish test traffic, validate it, and refresh the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqstream.jobs.reporting import refresh_reports
from dqstream.operators.injection import inject_defects
from dqstream.operators.ordering import with_running_total
from dqstream.schemas import FEED_SCHEMA, VERDICT_SCHEMA
from dqstream.session import MAX_CACHED_ROWS_PER_CORE
from dqstream.sinks.scratch import materialize
from dqstream.sinks.tables import AppendTable
from dqstream.sources.feeds import DEFAULT_TOPIC
from dqstream.sources.replay import FeedReplay
from dqstream.streaming.validation import ValidationJob

_REPORTS_BY_COUNT_COLUMN = {
    "trend_rows": "report_score_trend",
    "forest_rows": "report_forest_anomalies",
    "problem_rows": "report_problem_transactions",
}
REFRESHES_SCHEMA = {
    "reported_batch_id": "bigint",
    "reported_score": "double",
    **dict.fromkeys(_REPORTS_BY_COUNT_COLUMN, "bigint"),
}


def simulate_pipeline(
    transactions: DataFrame,
    model_folder: str,
    folder: str,
    seed: int = 42,
    n_batches: int = 3,
) -> DataFrame:
    """Stream transactions with injected defects, refreshing the reports after each batch.

    The ``feed``, the validation tables, the ``reports`` and a log of the ``refreshes`` are written
    to ``folder``. Messages are sent in id order, in ``n_batches`` batches of equal size, or more
    if those would be too large to cache. Returns each message with its ``issue``, its verdict,
    and the report metrics from the first refresh that included it.
    """
    spark = transactions.sparkSession
    rows_per_core = transactions.count() // spark.sparkContext.defaultParallelism
    n_batches = max(n_batches, rows_per_core // MAX_CACHED_ROWS_PER_CORE + 1)
    messages = materialize(
        _with_envelope_columns(
            materialize(inject_defects(transactions, seed=seed)), n_batches
        )
    )
    messages.select(*FEED_SCHEMA).write.parquet(f"{folder}/feed")

    job = ValidationJob(spark, folder, model_folder, require_model=True)
    refreshes = AppendTable(spark, f"{folder}/refreshes", REFRESHES_SCHEMA)

    def refresh() -> None:
        reports = refresh_reports(
            spark, job.silver.folder, job.metrics.folder, f"{folder}/reports"
        )
        report_metrics = reports["report_kpis"].select(
            F.expr(f"{job.silver.last_batch_id}L AS reported_batch_id"),
            F.expr("quality_score AS reported_score"),
            *(
                reports[report].groupBy().count().scalar().alias(name)
                for name, report in _REPORTS_BY_COUNT_COLUMN.items()
            ),
        )
        refreshes.append(report_metrics)

    replay = FeedReplay(spark, f"{folder}/feed", cuts=range(n_batches))
    replay.play(job.start(replay.stream()), pause=refresh)
    return (
        messages.join(
            job.silver.read().select("msg_offset", *VERDICT_SCHEMA), "msg_offset"
        )
        .join(refreshes.read(), F.col("batch_id") == F.col("reported_batch_id"))
        .select(
            "source_id",
            "issue",
            "raw_json",
            "batch_id",
            *VERDICT_SCHEMA,
            *REFRESHES_SCHEMA,
        )
    )


def _with_envelope_columns(messages: DataFrame, n_batches: int) -> DataFrame:
    row_numbers = with_running_total(
        messages.selectExpr("source_id", "1L AS one"), ["source_id"], "one"
    )
    return messages.join(row_numbers, "source_id").selectExpr(
        *messages.columns,
        f"'{DEFAULT_TOPIC}' AS topic",
        "0 AS msg_partition",
        "running - 1 AS msg_offset",
        "current_timestamp() AS msg_timestamp",
        "string(NULL) AS msg_key",
        "binary(raw_json) AS msg_value",
        f"(running - 1) * {n_batches} DIV total AS batch_id",
    )
