"""Streaming jobs that correlate defective messages with other messages close in time.

Both append each micro-batch's changes to a log instead of rewriting their result, and neither
drops late messages. A micro-batch reads only the parts of a log near its own arrival times, so
its cost does not grow with the age of the stream.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqstream.functions.quality import is_not_valid
from dqstream.functions.times import to_micros
from dqstream.operators.rules import is_invalid
from dqstream.operators.timelines import (
    SESSIONS_SCHEMA,
    match_corrections,
    merge_sessions,
    drop_superseded_sessions,
    sessionize_by_time_bucket,
)
from dqstream.operators.validation import apply_stateless_checks
from dqstream.schemas import BATCH_SCHEMA, ENVELOPE_SCHEMA, MESSAGE_KEY
from dqstream.sinks.tables import CompactedLog
from dqstream.streaming.base import FeedJob, MicroBatch
from dqstream.streaming.remembering import VerdictJob

_INVALID_MESSAGES_SCHEMA = MESSAGE_KEY | {
    "transaction_id": "string",
    "broken_at": "timestamp",
}
_MATCHES_SCHEMA = _INVALID_MESSAGES_SCHEMA | {"corrected_at": "timestamp"}
_VALID_MESSAGES_SCHEMA = {"transaction_id": "string", "sound_at": "timestamp"}


class DefectBurstJob(VerdictJob):
    """Detects bursts of defective messages from one sender that arrive less than ``gap`` apart."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=30),
        min_messages: int = 3,
        **options,
    ):
        super().__init__(spark, folder, **options)
        self.gap = gap
        self.min_messages = min_messages
        self.spells = self.open(
            CompactedLog,
            "spell_updates",
            SESSIONS_SCHEMA | BATCH_SCHEMA,
            _compact_sessions,
        )

    def process(self, batch: MicroBatch) -> None:
        self.spells.fold_if_due()
        get_updates = partial(self._changed_spells, batch)
        self.commit(
            batch.last_batch_id, {**self.remembering(batch), self.spells: get_updates}
        )

    def bursts(self) -> DataFrame:
        """Return the latest version of every burst so far, including ongoing ones."""
        burst_sessions = self.spells.read().filter(f"n_messages >= {self.min_messages}")
        return drop_superseded_sessions(burst_sessions).selectExpr(
            "msg_key",
            "first_at",
            "last_at",
            "n_messages",
            "bigint(bit_count(status_bits)) AS n_statuses",
        )

    def _changed_spells(self, batch: MicroBatch) -> DataFrame:
        defective_df = (
            self.verdicts(batch).filter("msg_key IS NOT NULL").filter(is_not_valid())
        )
        new_sessions = sessionize_by_time_bucket(
            self.spells.unwritten(defective_df), self.gap
        )
        (start, end), margin = batch.arrival_span(), to_micros(self.gap)
        nearby_sessions = self.spells.read_overlapping(
            "first_at", "last_at", start - margin, end + margin
        )
        merged_sessions = merge_sessions(
            new_sessions.unionByName(drop_superseded_sessions(nearby_sessions)),
            self.gap,
        )
        return self.spells.unwritten(merged_sessions)


class CorrectionMatchJob(FeedJob):
    """Matches each invalid message to the next valid one with the same id, within a time limit."""

    def __init__(
        self, spark: SparkSession, folder: str, within: timedelta = timedelta(hours=6)
    ):
        super().__init__(spark, folder)
        self.within = within
        self.sound = self.open(
            CompactedLog, "sound", _VALID_MESSAGES_SCHEMA, _compact_valid_messages
        )
        self.updates = self.open(
            CompactedLog, "match_updates", _MATCHES_SCHEMA, _compact_matches
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        checked_df = apply_stateless_checks(messages).filter(
            "transaction_id IS NOT NULL"
        )
        return checked_df.select(
            *ENVELOPE_SCHEMA,
            *BATCH_SCHEMA,
            "transaction_id",
            is_invalid().alias("broken"),
        )

    def process(self, batch: MicroBatch) -> None:
        self.sound.fold_if_due()
        self.updates.fold_if_due()
        (start, end), margin = batch.arrival_span(), to_micros(self.within)
        new_invalid_df = batch.rows.filter("broken").withColumnRenamed(
            "msg_timestamp", "broken_at"
        )
        new_valid_df = batch.rows.filter("NOT broken").withColumnRenamed(
            "msg_timestamp", "sound_at"
        )

        stored_matches = self.updates.read_overlapping(
            "broken_at", "broken_at", start - margin, end
        )
        invalid_df = new_invalid_df.selectExpr(
            *_INVALID_MESSAGES_SCHEMA, "true AS is_new"
        ).unionByName(
            _get_earliest_corrections(batch.narrow(stored_matches), "known_at"),
            allowMissingColumns=True,
        )
        stored_valid_df = self.sound.read_overlapping(
            "sound_at", "sound_at", start, end + margin
        )
        candidates = batch.narrow(
            new_valid_df.select(*_VALID_MESSAGES_SCHEMA).union(stored_valid_df),
            invalid_df,
        )
        match_updates = match_corrections(invalid_df, candidates, self.within).filter(
            "is_new OR least(corrected_at, known_at) IS DISTINCT FROM known_at"
        )
        self.commit(
            batch.last_batch_id, {self.sound: new_valid_df, self.updates: match_updates}
        )

    def matches(self) -> DataFrame:
        """Return every invalid message so far, with a null ``corrected_at`` if uncorrected."""
        return _get_earliest_corrections(self.updates.read(), "corrected_at")


def _get_earliest_corrections(updates: DataFrame, output_col: str) -> DataFrame:
    return updates.groupBy(*_INVALID_MESSAGES_SCHEMA).agg(
        F.min("corrected_at").alias(output_col)
    )


# Compacted rows are sorted by time, so Parquet can skip data outside a micro-batch's time range.
def _compact_sessions(versions: DataFrame) -> DataFrame:
    return drop_superseded_sessions(versions).sortWithinPartitions("last_at")


def _compact_valid_messages(sound: DataFrame) -> DataFrame:
    return sound.sortWithinPartitions("sound_at")


def _compact_matches(updates: DataFrame) -> DataFrame:
    return _get_earliest_corrections(updates, "corrected_at").sortWithinPartitions(
        "broken_at"
    )
