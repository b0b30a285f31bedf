"""From raw documents to a tokenised training stream.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage is checkpointed to Parquet and read back by the next, so losing an executor recomputes
at most the running stage. All stages except the last preserve their input columns, regardless of
column names. Every stage processes text without truncation and returns no rows for empty input.
"""

import argparse
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqstream.llm import queries
from dqstream.llm.frames import checkpoint_with_cleanup
from dqstream.llm.mixing import Curriculum, mix_sources
from dqstream.llm.near_duplicates import drop_near_duplicates
from dqstream.llm.pieces import encode_pieces
from dqstream.llm.pseudonyms import pseudonymize_text
from dqstream.llm.quality import filter_quality_documents
from dqstream.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``sf_dir``.

    Null and empty texts are scored like any other, and duplicate rows get the same prediction. If
    no document is labelled, there are no training examples and all documents are kept.
    """
    model = queries.quality_model(spark, sf_dir, docs)
    return filter_quality_documents(docs, model) if model.examples else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their shingles, keeping the smallest id.

    Exact duplicates are reduced to one row. Rows with no words or no id never match another row.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise personal data in ``text``, preserving nulls, duplicate rows and lengths."""
    return docs.withColumn(
        "text", pseudonymize_text(F.col("text"), queries.pseudonym_secret(spark))
    )


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights, in training order.

    Null counts as a separate source, and documents with no words are dropped. Duplicate rows are
    placed consecutively, and position ties are broken by ascending id.
    """
    return mix_sources(docs, Curriculum(queries.ROTATING_SCHEDULES)).stream()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row into piece ids; null or empty text produces no ids.

    ``shard`` and ``shard_row`` record the row's position in the mix stage's output files, so
    sorting by them restores the training order. They also seed the dropout, so copies of a document
    are segmented differently. Both are null for rows not read directly from files. Input columns
    other than ``doc_id`` and ``source`` are dropped.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        shard, row_index = (
            F.regexp_extract(metadata["file_name"], r"^part-(\d+)", 1),
            metadata["row_index"],
        )
    except AnalysisException:
        shard = row_index = F.lit(None)
    indexed_df = docs.select(
        "doc_id",
        "source",
        "text",
        shard.try_cast("int").alias("shard"),
        row_index.cast("bigint").alias("shard_row"),
    )
    model = queries.tokenizer_file(queries.PIECE_MODEL)
    return encode_pieces(
        indexed_df, model, keys=["doc_id", "source", "shard", "shard_row"]
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("pseudonyms", replace_personal_data),
    ("mix", mix_by_curriculum),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = checkpoint_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded stream")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
