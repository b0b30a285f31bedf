"""Base classes for streaming jobs that track transaction ids without expiry."""

from pyspark.sql import DataFrame, SparkSession

from dqstream.operators.duplicates import flag_shared_ids
from dqstream.operators.merges import known_ids_from_batches, merge_ids
from dqstream.operators.rules import TRANSACTION_RULES, RuleSet, with_verdict
from dqstream.operators.validation import apply_stateless_checks
from dqstream.schemas import TRANSACTION_SCHEMA
from dqstream.sinks.known_ids import KnownIdStore
from dqstream.sinks.tables import Table
from dqstream.streaming import id_index
from dqstream.streaming.base import FeedJob, MicroBatch


class KnownIdTrackingJob(FeedJob):
    """A streaming job that stores every id in ``known_ids``, with the batch it first appeared in.

    Each micro-batch looks up its ids in Spark's state store, so its cost does not depend on how
    many ids are stored. Its ``known_ids`` may also include ids first seen in that micro-batch. The
    lookup identifies duplicate ids, and only their rows are grouped by id again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.known_ids = KnownIdStore(spark, f"{folder}/known_ids")
        self.tables.append(self.known_ids.batches)

    def remembering(self, batch: MicroBatch) -> dict[Table, DataFrame]:
        """Return the write that adds the micro-batch's ids to the store, regardless of verdict."""
        self.known_ids.batches.fold_if_due()
        unique_ids, repeated_ids = batch.split_by_repeats(
            known_ids_from_batches(batch.rows)
        )
        return {self.known_ids.batches: merge_ids(repeated_ids).unionByName(unique_ids)}

    def _plan(self, messages: DataFrame, checkpoint: str) -> DataFrame:
        seed_ids = self.known_ids.seed_stream(f"{checkpoint}/id_seeds")
        return id_index.with_known_ids(self.prepare(messages), messages, seed_ids)


class VerdictJob(KnownIdTrackingJob):
    """A streaming job that needs each message's verdict and only its ``kept_fields``."""

    kept_fields: tuple[str, ...] = ("transaction_id",)

    def __init__(
        self, spark: SparkSession, folder: str, rules: RuleSet = TRANSACTION_RULES
    ):
        super().__init__(spark, folder)
        self.rules = rules

    def prepare(self, messages: DataFrame) -> DataFrame:
        unused_fields = [
            name for name in TRANSACTION_SCHEMA if name not in self.kept_fields
        ]
        return apply_stateless_checks(messages, self.rules).drop(
            "raw_json", *unused_fields
        )

    def verdicts(self, batch: MicroBatch, rows: DataFrame | None = None) -> DataFrame:
        """Return the micro-batch with verdicts; pass ``rows`` if model flags were added to it.

        Ids are stored with their batch, so a replayed message is not flagged as its own duplicate.
        """
        rows = batch.rows if rows is None else rows
        _, repeated_df = batch.split_by_repeats(rows)
        flagged_df = flag_shared_ids(
            rows,
            sightings=repeated_df,
            known_ids=batch.known_ids,
            few_ids=batch.few_ids,
        )
        return with_verdict(flagged_df, self.rules)
