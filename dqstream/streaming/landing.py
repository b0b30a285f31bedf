"""Bronze ingestion of raw messages, without parsing or validation."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dqstream.operators.audits import IngestedMessages
from dqstream.schemas import BRONZE_SCHEMA
from dqstream.sinks.tables import AppendTable
from dqstream.streaming.base import FeedJob, MicroBatch, create_stream_writer


def ingest_to_bronze(
    messages: DataFrame, folder: str, checkpoint: str, **trigger: Any
) -> StreamingQuery:
    """Append a stream of messages that already have a ``batch_id`` to a Bronze table, unchanged.

    Spark's file sink logs the files of each micro-batch, so a restart writes no duplicates.
    """
    return create_stream_writer(
        messages.select(*BRONZE_SCHEMA), checkpoint, **trigger
    ).start(folder, "parquet")


class BronzeIngestionJob(FeedJob):
    """Ingests messages from a source without batch ids, skipping those already in ``bronze``.

    Re-reading a topic from the start with a new checkpoint backfills exactly the missing messages.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bronze = self.open(AppendTable, "bronze", BRONZE_SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select(*BRONZE_SCHEMA)

    def take_over(self, first_batch_id: int) -> Callable[[DataFrame], DataFrame]:
        return IngestedMessages(
            self.bronze.read().filter(f"batch_id < {first_batch_id}")
        ).drop_from

    def process(self, batch: MicroBatch) -> None:
        self.commit(
            batch.last_batch_id, {self.bronze: self.bronze.unwritten(batch.rows)}
        )
