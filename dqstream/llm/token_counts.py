"""Exact per-document token counts, computed without materializing token ids.

A corpus has far fewer distinct pre-tokens than words. Each is tokenized once, and a document's
count is the sum of frequency times subword piece count over its pre-tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqstream.llm.arrays import change_mask, parent_indices, slices, to_lists
from dqstream.llm.frames import DOCUMENT_KEY, checkpointed, select_keyed_texts
from dqstream.llm.pretokens import TokenizerFile
from dqstream.operators.skew import replicate_rows

# Limits on the broadcast lookup table: number of pre-tokens and bytes per pre-token.
MAX_COMMON_PRE_TOKENS = 500_000
_MAX_COMMON_BYTES = 64


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row of ``docs``.

    Counts match running ``tokenizers`` (for a ``.json`` file) or ``sentencepiece`` (for a
    ``.model``) on the whole ``text``, without BOS or EOS tokens. Null text is treated as empty, and
    invalid UTF-8 as U+FFFD. Duplicate rows and rows with a null or shared id each get their own
    result. Other columns are ignored, and empty input gives an empty result.

    The most frequent pre-tokens would skew the join and dominate the shuffle, so they use a
    broadcast lookup of bounded size. The rest are shuffle-joined with the vocabulary.
    """
    tokenizer = TokenizerFile(tokenizer_path)
    texts = select_keyed_texts(docs).withColumn(
        "text", F.expr("make_valid_utf8(coalesce(text, ''))")
    )
    vocabulary = checkpointed(pre_token_vocabulary(texts, tokenizer))
    doc_columns = [*DOCUMENT_KEY, "n_bytes"]

    # One row per document for all its common pre-tokens, plus one row per rare pre-token.
    partial_counts = checkpointed(
        _pre_token_frequencies(texts, tokenizer)
        .join(F.broadcast(_most_frequent_pre_tokens(vocabulary)), "pre_token", "left")
        .groupBy(
            *doc_columns, F.expr("if(pieces IS NULL, pre_token, NULL)").alias("rare")
        )
        .agg(
            F.expr("sum(frequency * coalesce(pieces, 1L))").alias("amount"),
            F.expr("count_if(coalesce(place, 0) = 0)").alias("copies"),
        )
    )
    rare_counts = partial_counts.join(vocabulary, F.col("rare") == F.col("pre_token"))
    totals = (
        partial_counts.filter("rare IS NULL")
        .select(*doc_columns, "amount", "copies")
        .union(rare_counts.selectExpr(*doc_columns, "amount * pieces", "copies"))
        .groupBy(*doc_columns)
        .agg(
            F.expr("coalesce(sum(amount), 0) DIV sum(copies)").alias("n_tokens"),
            F.sum("copies").alias("copies"),
        )
    )
    return replicate_rows(checkpointed(totals), "copies").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def pre_token_vocabulary(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return each distinct ``pre_token`` in ``text`` with its ``occurrences`` and ``pieces``."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loaded_tokenizer = tokenizer.open()
        for batch in slices(batches, "text", size=2**21):
            counts = loaded_tokenizer.split(batch["text"])[0].value_counts()
            yield pa.record_batch(counts.flatten(), ["pre_token", "occurrences"])

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_tokenizer = tokenizer.open()
        for batch in batches:
            piece_counts = loaded_tokenizer.count_pieces(
                batch["pre_token"].to_numpy(zero_copy_only=False)
            )
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))

    schema = "pre_token binary, occurrences bigint"
    return (
        texts.select("text")
        .mapInArrow(count_occurrences, schema)
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .mapInArrow(count_pieces, f"{schema}, pieces bigint")
    )


def _pre_token_frequencies(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return one row per document and distinct pre-token, indexed by ``place``.

    A document with no pre-tokens gets a single row with nulls in the pre-token columns.
    """

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loaded_tokenizer = tokenizer.open()
        for batch in slices(batches, "text"):
            pre_tokens, offsets = loaded_tokenizer.split(batch["text"])
            encoded = pre_tokens.dictionary_encode()
            doc_token_pairs = np.sort(
                parent_indices(offsets) << 32 | encoded.indices.to_numpy()
            )
            run_starts = np.flatnonzero(change_mask(doc_token_pairs))
            distinct_pre_tokens = encoded.dictionary.take(
                doc_token_pairs[run_starts] & 0xFFFFFFFF
            )
            frequencies = np.diff(np.append(run_starts, len(doc_token_pairs))).astype(
                np.int32
            )
            doc_offsets = np.searchsorted(run_starts, offsets)
            yield (
                batch.drop_columns("text")
                .append_column("pre_tokens", to_lists(distinct_pre_tokens, doc_offsets))
                .append_column("frequencies", to_lists(frequencies, doc_offsets))
            )

    schema = (
        "doc_id bigint, text_hash bigint, n_bytes bigint, "
        "pre_tokens array<binary>, frequencies array<int>"
    )
    return (
        texts.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
        .mapInArrow(count_frequencies, schema)
        .selectExpr("*", "posexplode_outer(pre_tokens) AS (place, pre_token)")
        .withColumn("frequency", F.expr("frequencies[place]"))
        .drop("pre_tokens", "frequencies")
    )


def _most_frequent_pre_tokens(vocabulary: DataFrame) -> DataFrame:
    """Select the most frequent pre-tokens within the broadcast limits, using a small histogram."""
    short_pre_tokens = vocabulary.filter(
        F.octet_length("pre_token") <= _MAX_COMMON_BYTES
    )
    frequency_bucket = F.floor(8 * F.log2("occurrences"))
    selected_buckets, cumulative_count = [], 0
    for bucket, count in sorted(
        short_pre_tokens.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count <= MAX_COMMON_PRE_TOKENS:
            selected_buckets.append(bucket)
    return short_pre_tokens.filter(frequency_bucket.isin(selected_buckets)).select(
        "pre_token", "pieces"
    )
