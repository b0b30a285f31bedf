"""Streaming jobs that monitor the quality score and the freshness of the feed."""

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dqstream.functions.quality import (
    COUNT_COLUMNS,
    VALID,
    argmax_label,
    quality_score,
    status_counts,
    sums,
)
from dqstream.functions.times import HOUR
from dqstream.operators.timelines import (
    ACTIVITY_SCHEMA,
    update_partition_activity,
    find_idle_periods,
)
from dqstream.schemas import BATCH_SCHEMA
from dqstream.sinks.tables import AppendTable, SnapshotTable
from dqstream.streaming.base import MicroBatch, create_stream_writer
from dqstream.streaming.remembering import VerdictJob

_COUNTS_SCHEMA = dict.fromkeys(["total_records", *COUNT_COLUMNS.values()], "bigint")

TOTALS_SCHEMA = BATCH_SCHEMA | _COUNTS_SCHEMA | {"quality_score": "double"}
ALERTS_SCHEMA = {
    "window_start": "timestamp",
    "total_records": "bigint",
    "valid_records": "bigint",
    "quality_score": "double",
    "main_status": "string",
}
IDLE_PERIODS_SCHEMA = {
    "topic": "string",
    "msg_partition": "int",
    "silent_from": "timestamp",
    "resumed_at": "timestamp",
    "silent_seconds": "bigint",
}


class RunningKpiJob(VerdictJob):
    """Appends a row of running totals for every batch.

    Each micro-batch builds on the last row written, so earlier messages are never re-read.
    """

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self.totals = self.open(AppendTable, "totals", TOTALS_SCHEMA)

    def process(self, batch: MicroBatch) -> None:
        new_df = self.totals.unwritten(self.verdicts(batch))
        new_counts = new_df.groupBy("batch_id").agg(*status_counts())
        # The unpartitioned window covers only one row per new batch, plus the last stored row.
        batch_window = Window.orderBy("batch_id")
        totals = (
            self.totals.read_last_batch()
            .select(*new_counts.columns)
            .union(new_counts)
            .select(
                "batch_id",
                *(
                    F.sum(name).over(batch_window).alias(name)
                    for name in _COUNTS_SCHEMA
                ),
            )
            .select("*", quality_score())
        )
        self.commit(
            batch.last_batch_id,
            {**self.remembering(batch), self.totals: self.totals.unwritten(totals)},
        )


class ScoreAlertJob(VerdictJob):
    """Maintains a table of the sliding arrival-time windows whose score is below ``min_score``.

    There is no watermark: windows never close, so late messages always count, and an alert is
    raised as soon as its condition is met. The state is one row of counts per ``slide_duration``.
    ``window_duration`` must be a multiple of ``slide_duration``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_duration: str = "60 minutes",
        slide_duration: str = "15 minutes",
        min_score: int = 75,
        min_messages: int = 20,
        **options,
    ):
        super().__init__(spark, folder, **options)
        self.length = window_duration
        self.slide = slide_duration
        self._is_alert = f"total_records >= {min_messages} AND 100 * valid_records < {min_score} * total_records"
        self.slots = self.open(
            SnapshotTable, "slots", {"window_start": "timestamp"} | _COUNTS_SCHEMA
        )
        self.alerts = self.open(SnapshotTable, "alerts", ALERTS_SCHEMA)

    def process(self, batch: MicroBatch) -> None:
        new_counts = (
            self.slots.unwritten(self.verdicts(batch))
            .groupBy(F.window("msg_timestamp", self.slide))
            .agg(*status_counts())
            .selectExpr("window.start AS window_start", *_COUNTS_SCHEMA)
        )
        merged_counts = (
            self.slots.read()
            .union(new_counts)
            .groupBy("window_start")
            .agg(*sums(*_COUNTS_SCHEMA))
        )
        self.commit(
            batch.last_batch_id, {**self.remembering(batch), self.slots: merged_counts}
        )
        self.commit(self.slots.last_batch_id, {self.alerts: self._current_alerts()})

    def _current_alerts(self) -> DataFrame:
        defect_columns = {
            status: name
            for status, name in sorted(COUNT_COLUMNS.items())
            if status != VALID
        }
        return (
            self.slots.read()
            .groupBy(F.window("window_start", self.length, self.slide))
            .agg(*sums(*_COUNTS_SCHEMA))
            .selectExpr("window.start AS window_start", *_COUNTS_SCHEMA)
            .filter(self._is_alert)
            .select(
                "*", quality_score(), argmax_label(defect_columns).alias("main_status")
            )
        )


def monitor_idle_partitions(
    messages: DataFrame,
    table: SnapshotTable,
    checkpoint: str,
    idle_threshold: timedelta = HOUR,
    **trigger: Any,
) -> StreamingQuery:
    """Maintain an ``IDLE_PERIODS_SCHEMA`` table of periods in which a partition had no messages.

    The state holds the active periods between idle ones, so it is no larger than the result. There
    is no watermark: a late message still ends or splits the idle period it falls into.
    """
    activity = SnapshotTable(table.spark, f"{table.folder}/_activity", ACTIVITY_SCHEMA)

    def update_idle_periods(batch_df: DataFrame, _epoch_id: int) -> None:
        activity.replace(
            update_partition_activity(activity.read(), batch_df, idle_threshold)
        )
        table.replace(find_idle_periods(activity.read(), idle_threshold))

    arrivals = messages.select("topic", "msg_partition", "msg_timestamp")
    return (
        create_stream_writer(arrivals, checkpoint, **trigger)
        .foreachBatch(update_idle_periods)
        .start()
    )
