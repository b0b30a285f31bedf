"""Persistent store of all processed transaction ids."""

from pyspark.sql import DataFrame, SparkSession

from dqstream import folders
from dqstream.operators.merges import (
    KNOWN_IDS_SCHEMA,
    known_ids_from_history,
    merge_ids,
)
from dqstream.schemas import to_ddl
from dqstream.sinks.tables import AppendTable, CompactedLog
from dqstream.sources.tables import read_parquet


class KnownIdStore:
    """Stores ids from earlier runs in ``history`` and ids from this feed in ``batches``.

    A missing store is treated as empty. A corrupt store fails the job that reads it, since losing
    ids would let duplicates go undetected.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.history = AppendTable(spark, f"{folder}/history", KNOWN_IDS_SCHEMA)
        self.batches = CompactedLog(
            spark, f"{folder}/batches", KNOWN_IDS_SCHEMA, merge_ids
        )

    def entries(self) -> DataFrame:
        """Return all entries; an id may appear more than once."""
        return self.history.read().union(self.batches.read())

    def read(self) -> DataFrame:
        """Return the entries merged into one row per id."""
        return merge_ids(self.entries())

    def add_history(self, silver: DataFrame) -> None:
        """Record the ids of Silver rows that did not come from this feed's batches."""
        self.history.append(known_ids_from_history(silver).distinct())

    def merge(self, entries: DataFrame) -> None:
        """Merge in the output of ``known_ids_from_batches``. Idempotent and order-independent."""
        self.batches.append(merge_ids(entries))
        self.batches.fold_if_due()

    def seed_stream(self, folder: str) -> DataFrame:
        """Return a stream that seeds a stateful query with entries absent from its own input.

        ``folder`` is part of the query's checkpoint. The first call writes the ids of all existing
        batches there, and every call appends any history commits not yet copied.
        """
        seeds = AppendTable(self._spark, folder, KNOWN_IDS_SCHEMA)
        if not seeds.commits:
            with seeds.next_commit() as staging:
                # Even a file with no rows would trigger an extra micro-batch.
                if self.batches.commits:
                    self.batches.read().write.parquet(staging)
                else:
                    folders.create_folder(self._spark, staging)
        for commit in self.history.commits[len(seeds.commits) - 1 :]:
            seeds.append(read_parquet(self._spark, KNOWN_IDS_SCHEMA, commit.path))
        reader = self._spark.readStream.schema(to_ddl(KNOWN_IDS_SCHEMA))
        return reader.parquet(folder, recursiveFileLookup=True)
