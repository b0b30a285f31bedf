"""Tests for streaming validation: Kafka source options, lost checkpoints and late-arriving data."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamReader

from dqstream.errors import LostCheckpointError
from dqstream.schemas import BRONZE_SCHEMA, FEED_SCHEMA, SILVER
from dqstream.sources.feeds import read_kafka_stream, read_parquet_stream
from dqstream.sources.tables import load
from dqstream.streaming import remembering
from dqstream.streaming.monitors import RunningKpiJob
from tests import made_up
from tests.support import to_sorted_tuples

# Schema of Spark's Kafka source.
KAFKA_RECORD_SCHEMA = {
    "key": "binary",
    "value": "binary",
    "topic": "string",
    "partition": "int",
    "offset": "bigint",
    "timestamp": "timestamp",
    "timestampType": "int",
}


class FakeKafkaTopic:
    """A Parquet-backed fake Kafka topic, used because the connector is not bundled with PySpark."""

    def __init__(self, spark, folder: str):
        self.spark, self.folder = spark, folder
        self.options = {}
        self._sent = 0

    def send(self, *transaction_ids: str | None, offset: int | None = None) -> None:
        self._sent = self._sent if offset is None else offset
        rows = [
            dict(
                zip(
                    KAFKA_RECORD_SCHEMA,
                    (None, payload.encode(), "sales", 0, offset, made_up.START_TIME, 0),
                )
            )
            for offset, transaction_id in enumerate(transaction_ids, self._sent)
            for payload in [made_up.payload(transaction_id=transaction_id)]
        ]
        self._sent += len(transaction_ids)
        made_up.make_df(self.spark, KAFKA_RECORD_SCHEMA, rows).write.parquet(
            self.folder, mode="append"
        )

    def load(self, **options):
        self.options = options
        schema = made_up.make_df(self.spark, KAFKA_RECORD_SCHEMA, []).schema
        return self.spark.readStream.schema(schema).parquet(self.folder)


@pytest.fixture
def topic(spark, folder, monkeypatch):
    fake_topic = FakeKafkaTopic(spark, f"{folder}/topic")
    monkeypatch.setattr(DataStreamReader, "load", fake_topic.load)
    return fake_topic


def run_stream_to_completion(job, stream_df, checkpoint_dir=None):
    job.start(stream_df, checkpoint_dir, availableNow=True).awaitTermination()
    return job


def test_kafka_stream_starts_from_latest_offsets(spark, topic):
    topic.send()
    read_kafka_stream(spark, "example.invalid:9092", "sales", minPartitions="3")
    expected_options = {
        "format": "kafka",
        "subscribe": "sales",
        "startingOffsets": "latest",
    }
    assert topic.options.items() >= (expected_options | {"minPartitions": "3"}).items()
    assert topic.options["kafka.bootstrap.servers"] == "example.invalid:9092"


def test_monitor_rejects_new_checkpoint_to_avoid_double_counting(spark, topic, folder):
    topic.send("a", "b")
    run_stream_to_completion(RunningKpiJob(spark, folder), read_kafka_stream(spark))
    with pytest.raises(LostCheckpointError):
        run_stream_to_completion(
            RunningKpiJob(spark, folder), read_kafka_stream(spark), f"{folder}/new"
        )
    topic.send("c")
    job = run_stream_to_completion(
        RunningKpiJob(spark, folder), read_kafka_stream(spark)
    )
    assert to_sorted_tuples(
        job.totals.read(), "total_records", "duplicate_records"
    ) == [(2, 0), (3, 0)]


@pytest.mark.parametrize(
    ("job_class", "next_checkpoint"), [(RunningKpiJob, "checkpoint")]
)
def test_late_records_for_committed_batch_fail_job(
    spark, folder, job_class, next_checkpoint
):
    def write_and_read_stream(offset: int):
        message_df = made_up.make_df(
            spark, FEED_SCHEMA, [made_up.make_envelope(offset, batch_id=3)]
        )
        message_df.write.parquet(f"{folder}/inbox/{offset}")
        return read_parquet_stream(spark, f"{folder}/inbox")

    run_stream_to_completion(job_class(spark, folder), write_and_read_stream(0))
    stream_df = write_and_read_stream(1)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="BatchOrderError"):
            run_stream_to_completion(
                job_class(spark, folder), stream_df, f"{folder}/{next_checkpoint}"
            )
