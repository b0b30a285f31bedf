"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqstream.session import configured
from dqstream.sinks.scratch import materialize, create_scratch_folder, scratch_scope

# Rows with the same ID but different text are distinct documents.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and clean up its shuffle files.

    A multi-step operator then needs only enough disk for its largest step, and losing an executor
    requires recomputing only the current step.
    """
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def checkpoint_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Like ``checkpointed``, but also remove the intermediate checkpoints created by ``build``."""
    path = f"{create_scratch_folder(spark, 'rows')}/table"
    with scratch_scope(), configured(spark, _SHUFFLE_CLEANUP_CONF):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``DOCUMENT_KEY``, ``text`` and ``extra_cols`` to avoid column name collisions."""
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text).alias("text_hash"),
        text,
        *extra_cols,
    )
