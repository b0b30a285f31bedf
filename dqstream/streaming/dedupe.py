"""Streaming jobs that handle duplicate ids differently from the validation job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqstream.operators.duplicates import first_occurrences, flag_recent_duplicates
from dqstream.operators.parsing import parse_payloads
from dqstream.schemas import (
    BATCH_SCHEMA,
    ENVELOPE_SCHEMA,
    MESSAGE_KEY,
    TRANSACTION_SCHEMA,
)
from dqstream.sinks.tables import AppendTable, SnapshotTable
from dqstream.streaming.base import FeedJob, MicroBatch
from dqstream.streaming.remembering import KnownIdTrackingJob

_ID_OCCURRENCE_SCHEMA = BATCH_SCHEMA | {"transaction_id": "string"}


class KeepFirstDeduplicationJob(KnownIdTrackingJob):
    """Deduplicates by transaction id, keeping the earliest message.

    Spark's ``dropDuplicates`` would keep whichever message of a micro-batch it processed first.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.delivered = self.open(
            AppendTable,
            "first_occurrences",
            TRANSACTION_SCHEMA | ENVELOPE_SCHEMA | BATCH_SCHEMA,
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return parse_payloads(messages).select(*self.delivered.columns)

    def process(self, batch: MicroBatch) -> None:
        known_ids = batch.known_ids.withColumnRenamed("transaction_id", "known_id")
        seen_earlier = (
            "known_id = transaction_id AND (from_history OR first_batch_id < batch_id)"
        )
        deduplicated_df = self.delivered.unwritten(first_occurrences(batch.rows))
        new_df = deduplicated_df.join(known_ids, F.expr(seen_earlier), "left_anti")
        self.commit(
            batch.last_batch_id, {**self.remembering(batch), self.delivered: new_df}
        )


class TtlDuplicateDetectionJob(FeedJob):
    """Flags ids seen within the last ``horizon`` batch ids, and expires older ones."""

    def __init__(self, spark: SparkSession, folder: str, horizon: int = 3):
        super().__init__(spark, folder)
        self.horizon = horizon
        flag_schema = {"previous_batch_id": "bigint", "is_duplicate": "boolean"}
        self.flags = self.open(
            AppendTable, "flags", MESSAGE_KEY | _ID_OCCURRENCE_SCHEMA | flag_schema
        )
        self.recent_ids = self.open(SnapshotTable, "recent_ids", _ID_OCCURRENCE_SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return parse_payloads(messages, ["transaction_id"]).select(
            *MESSAGE_KEY, *_ID_OCCURRENCE_SCHEMA
        )

    def process(self, batch: MicroBatch) -> None:
        new_df = self.recent_ids.unwritten(batch.rows)
        recent_ids = self.recent_ids.read()
        flagged_df = flag_recent_duplicates(new_df, recent_ids, self.horizon)
        expired_through = batch.last_batch_id - self.horizon
        unexpired_ids = (
            recent_ids.unionByName(new_df.select(*_ID_OCCURRENCE_SCHEMA))
            .filter(f"transaction_id IS NOT NULL AND batch_id > {expired_through}")
            .groupBy("transaction_id")
            .agg(F.expr("max(batch_id) AS batch_id"))
        )
        # Evict expired ids only after the flags that depend on them are published.
        self.commit(
            batch.last_batch_id,
            {
                self.flags: self.flags.unwritten(flagged_df),
                self.recent_ids: unexpired_ids,
            },
        )
