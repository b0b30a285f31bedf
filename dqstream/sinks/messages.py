"""Writers that send JSON payloads to a folder or a Kafka topic."""

import uuid

from pyspark.sql import DataFrame

from dqstream import folders

# Readers load each file whole to number its lines, so limit files to tens of megabytes.
_LINES_PER_FILE = 100_000


def send_to_folder(messages: DataFrame, folder: str) -> str:
    """Write ``raw_json`` as UTF-8 JSON Lines to a new subfolder of ``folder``, and return its path.

    The files are published atomically, so a stream watching the folder never sees a partial write.
    """
    name = f"messages-{uuid.uuid4().hex}"
    with folders.publishing(messages.sparkSession, folder, name) as staging:
        messages.select("raw_json").write.option(
            "maxRecordsPerFile", _LINES_PER_FILE
        ).text(staging)
    return f"{folder}/{name}"


def send_to_broker(messages: DataFrame, servers: str, topic: str) -> None:
    """Send ``raw_json`` to a Kafka topic from the executors. Requires Spark's Kafka connector."""
    (
        messages.selectExpr("CAST(raw_json AS binary) AS value")
        .write.format("kafka")
        .options(**{"kafka.bootstrap.servers": servers, "topic": topic})
        .save(mode="append")
    )
