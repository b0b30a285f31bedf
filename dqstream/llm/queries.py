"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to a full table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqstream.llm.backoff import backoff_scores
from dqstream.llm.mixing import Curriculum, mix_sources
from dqstream.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from dqstream.llm.neighbours import MultiIndex
from dqstream.llm.passages import remove_repeated_passages
from dqstream.llm.pieces import encode_pieces
from dqstream.llm.pseudonyms import pseudonymize
from dqstream.llm.quality import QualityModel, fit_quality_model, score_quality
from dqstream.llm.set_sketch import SetSketch
from dqstream.llm.token_counts import count_tokens
from dqstream.llm.top_k import BitSlicedIndex
from dqstream.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_COUNT_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

# Average weights over the run are 5, 2 and 1: one decays, one peaks midway and one ramps up late.
ROTATING_SCHEDULES = ((7, 5, 3), (1.5, 2.5, 1.5), (0.25, 0.75, 2.25))

SECRET_CONF_KEY = "spark.dqstream.pseudonym.secret"
# Anyone can reverse pseudonyms created with this secret. Set ``SECRET_CONF_KEY`` for real data.
DEMO_SECRET = "for demonstration only"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_file(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / filename)


def pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, falling back to ``DEMO_SECRET``."""
    return spark.conf.get(SECRET_CONF_KEY, DEMO_SECRET)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split reserved for evaluation."""
    return F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")


def quality_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> QualityModel:
    """Train the classifier on ``docs`` and the labels in ``data_dir``, excluding the holdout."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def dropout_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE dropout and flag whether it round-trips."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL)
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training position for a 150% data mix."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, Curriculum(ROTATING_SCHEDULES)).plan()


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the multi-index for the 10 nearest neighbours of every 100th vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return MultiIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with Stupid Backoff, using trigram counts from all other documents."""
    return backoff_scores(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_quality(docs, quality_model(spark, data_dir, docs))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and count the replacements."""
    docs = pseudonymize(
        read_table(spark, data_dir, "documents"), pseudonym_secret(spark)
    )
    return docs.select("doc_id", "text", "n_pseudonyms")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document and flag those over the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs, tokenizer_file(TOKEN_COUNT_TOKENIZER))
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of their three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    # At this threshold, longer bands match the false negative rate of the default configuration.
    return near_duplicate_groups(
        docs, SimilarityConfig(3, 85, SetSketch(bands=32, rows=8))
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th vector, with vectors quantised to 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return BitSlicedIndex.build(embeddings, scale=64).top(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )
