"""Streaming jobs based on event time.

Spark's watermark would drop late messages silently, could be advanced by one skewed clock, and
moves per micro-batch rather than per batch. These jobs store their own watermark in a table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqstream.functions.quality import VALID, quality_score, sums
from dqstream.functions.times import HOUR, hour_start, to_micros
from dqstream.operators.parsing import parse_payloads
from dqstream.operators.profiling import with_event_time
from dqstream.operators.skew import broadcast_if_small
from dqstream.schemas import BATCH_SCHEMA, ENVELOPE_SCHEMA, MESSAGE_KEY
from dqstream.sinks.tables import AppendTable, SnapshotTable
from dqstream.streaming.base import FeedJob, MicroBatch
from dqstream.streaming.remembering import VerdictJob

_WATERMARK_SCHEMA = BATCH_SCHEMA | {"latest": "timestamp", "cutoff": "timestamp"}
_HOURLY_COUNTS_SCHEMA = dict.fromkeys(
    ["on_time_records", "valid_records", "late_records"], "bigint"
)
_HOURLY_QUALITY_SCHEMA = (
    {"hour_start": "timestamp"} | _HOURLY_COUNTS_SCHEMA | {"quality_score": "double"}
)


class WatermarkTracker:
    """Tracks each batch's watermark: the latest event time of all earlier batches minus ``delay``.

    An event time later than its arrival time indicates clock skew and does not move the watermark.
    """

    def __init__(self, job: FeedJob, delay: timedelta):
        self._job = job
        self._delay = delay
        self._table = job.open(AppendTable, "clock", _WATERMARK_SCHEMA)

    def advance(self, batch: MicroBatch) -> DataFrame:
        """Commit the micro-batch's watermarks; return them as ``(batch_id, cutoff)`` for joining."""
        max_event_time = F.expr(
            "max(event_time) FILTER (WHERE event_time <= msg_timestamp) AS latest"
        )
        latest_by_batch = (
            self._table.unwritten(batch.rows).groupBy("batch_id").agg(max_event_time)
        )
        # The unpartitioned window covers only one row per new batch, plus the last stored row.
        batch_window = Window.orderBy("batch_id")
        previous_max = F.max("latest").over(
            batch_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        watermarks = (
            self._table.read_last_batch()
            .select(*latest_by_batch.columns)
            .union(latest_by_batch)
            .select(
                "batch_id",
                F.timestamp_micros(
                    F.unix_micros(previous_max) - to_micros(self._delay)
                ).alias("cutoff"),
                F.max("latest").over(batch_window).alias("latest"),
            )
        )
        self._job.commit(
            batch.last_batch_id, {self._table: self._table.unwritten(watermarks)}
        )
        first = batch.first_batch_id
        last = batch.last_batch_id
        cutoffs = self._table.read_after(first - 1).filter(
            f"batch_id BETWEEN {first} AND {last}"
        )
        return broadcast_if_small(
            cutoffs.select("batch_id", "cutoff"), batch.most_batches
        )


class LateMessageJob(FeedJob):
    """Records late messages: those with an event time before their batch's watermark."""

    def __init__(self, spark: SparkSession, folder: str, delay: timedelta = HOUR):
        super().__init__(spark, folder)
        self._clock = WatermarkTracker(self, delay)
        event_schema = {
            "transaction_id": "string",
            "event_time": "timestamp",
            "cutoff": "timestamp",
        }
        self.late = self.open(
            AppendTable, "late_messages", MESSAGE_KEY | BATCH_SCHEMA | event_schema
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        parsed_df = parse_payloads(
            messages, ["transaction_id", "transaction_timestamp"]
        )
        return with_event_time(parsed_df).select(
            *ENVELOPE_SCHEMA, *BATCH_SCHEMA, "transaction_id", "event_time"
        )

    def process(self, batch: MicroBatch) -> None:
        joined_df = self.late.unwritten(batch.rows).join(
            self._clock.advance(batch), "batch_id"
        )
        self.commit(
            batch.last_batch_id, {self.late: joined_df.filter("event_time < cutoff")}
        )


class EventTimeQualityJob(VerdictJob):
    """Maintains quality metrics per UTC hour of event time, counting late messages separately."""

    kept_fields = ("transaction_id", "transaction_timestamp")

    def __init__(
        self, spark: SparkSession, folder: str, delay: timedelta = HOUR, **options
    ):
        super().__init__(spark, folder, **options)
        self._clock = WatermarkTracker(self, delay)
        self.hours = self.open(SnapshotTable, "hours", _HOURLY_QUALITY_SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return with_event_time(super().prepare(messages))

    def process(self, batch: MicroBatch) -> None:
        new_counts = (
            self.hours.unwritten(self.verdicts(batch))
            .filter("event_time IS NOT NULL")
            .join(self._clock.advance(batch), "batch_id")
            .withColumn("late", F.expr("(event_time < cutoff) IS TRUE"))
            .select(
                hour_start("event_time").alias("hour_start"),
                F.expr("bigint(NOT late) AS on_time_records"),
                F.expr(
                    f"bigint(NOT late AND quality_status = '{VALID}') AS valid_records"
                ),
                F.expr("bigint(late) AS late_records"),
            )
        )
        hourly_metrics = (
            self.hours.read()
            .select(*new_counts.columns)
            .union(new_counts)
            .groupBy("hour_start")
            .agg(*sums(*_HOURLY_COUNTS_SCHEMA))
            .select("*", quality_score(total="on_time_records"))
        )
        self.commit(
            batch.last_batch_id, {**self.remembering(batch), self.hours: hourly_metrics}
        )
