"""Streaming sources. Each provides the envelope, ``msg_key`` and the payload text ``raw_json``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqstream.schemas import ENVELOPE_SCHEMA, FEED_SCHEMA, to_ddl
from dqstream.session import MAX_CACHED_ROWS_PER_CORE

# The broker and topic that the producer publishes to by default.
DEFAULT_BOOTSTRAP_SERVERS = "localhost:9092"
DEFAULT_TOPIC = "business_transactions"

# The approximate size of a valid payload.
_BYTES_PER_LINE = 200

# Maps Kafka's column names to ours, which avoid SQL keywords.
KAFKA_COLUMN_MAPPING = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_timestamp",
    "key": "msg_key",
    "value": "msg_value",
}


def decode(feed: DataFrame) -> DataFrame:
    """Replace the binary ``msg_value`` with its UTF-8 text in ``raw_json``."""
    return feed.withColumn("raw_json", F.expr("CAST(msg_value AS string)")).drop(
        "msg_value"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source schema to the message schema."""
    renamed = records.withColumnsRenamed(KAFKA_COLUMN_MAPPING)
    return decode(
        renamed.selectExpr(*ENVELOPE_SCHEMA, "CAST(msg_key AS string)", "msg_value")
    )


def read_kafka_stream(
    spark: SparkSession,
    servers: str = DEFAULT_BOOTSTRAP_SERVERS,
    topic: str = DEFAULT_TOPIC,
    **options: str
) -> DataFrame:
    """Stream a Kafka topic from its latest offsets. Requires Spark's Kafka connector.

    The messages have no ``batch_id``: the consuming job assigns one to each micro-batch.
    ``options`` are passed to the connector and override the defaults. The defaults split a hot
    partition across tasks and process a backlog in micro-batches small enough to cache.
    """
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        "minPartitions": str(cores),
        "maxOffsetsPerTrigger": str(cores * MAX_CACHED_ROWS_PER_CORE),
    }
    return from_kafka_records(
        spark.readStream.load(format="kafka", **defaults | options)
    )


def read_parquet_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder of Parquet files that match ``FEED_SCHEMA``.

    The messages include their ``batch_id``. Batches must arrive complete and in ascending order,
    any number at a time; renaming a finished subfolder into ``folder`` achieves that. A per-trigger
    file or byte limit could split a batch, so the consuming job chunks a large backlog itself.
    """
    return decode(
        spark.readStream.schema(to_ddl(FEED_SCHEMA)).parquet(
            folder, recursiveFileLookup=True
        )
    )


def read_jsonl_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder of moderately sized JSON Lines files, such as ``send_to_folder`` writes.

    The file path is used as the topic, the line number as the offset, and the file modification
    time as the timestamp. Every line is a message, including empty lines. As with Kafka, messages
    have no ``batch_id``, and a backlog is processed in micro-batches small enough to cache.
    """
    max_rows = spark.sparkContext.defaultParallelism * MAX_CACHED_ROWS_PER_CORE
    reader = spark.readStream.option("maxBytesPerTrigger", max_rows * _BYTES_PER_LINE)
    files = reader.text(folder, wholetext=True, recursiveFileLookup=True)
    lines = files.filter("value != ''").selectExpr(
        "_metadata.file_path AS topic",
        "0 AS msg_partition",
        "_metadata.file_modification_time AS msg_timestamp",
        "string(NULL) AS msg_key",
        r"posexplode(split(regexp_replace(value, r'\n\z', ''), '\n')) AS (line_no, raw_json)",
    )
    messages = lines.withColumn("msg_offset", F.expr("bigint(line_no)"))
    return messages.select(*ENVELOPE_SCHEMA, "msg_key", "raw_json")
