"""Stupid-backoff language-model scores (Brants et al., 2007), with counts over the whole corpus.

For each order, n-grams are hash-partitioned into shards of bounded size. Each shard aggregates its
part of the count table and performs lookups locally, so no table is broadcast, pruned or
collected. The counts are then joined back to their documents, where word scores are summed.

Shuffling one row per n-gram would move many times the size of the corpus. Instead, documents are
grouped into blocks, and each block emits each distinct n-gram once, which also limits hot-key skew.
N-grams are shuffled as packed arrays, which shards sort and aggregate without exploding into rows.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqstream.llm import arrays
from dqstream.llm.frames import checkpointed
from dqstream.llm.words import Words, extend
from dqstream.session import get_shuffle_partitions

_BLOCK_BYTES = 2**22
_BLOCK_ROWS = 100_000
_WORDS_PER_SHARD = 500_000
_MAX_SHARDS = 200_000


def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    penalty: float = 0.4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score`` and ``perplexity`` for each row of ``docs``.

    A word's score is count(context, word) / count(context), using the longest context (up to
    ``order - 1`` preceding words in the document) for which the n-gram occurs in the corpus. It is
    multiplied by ``penalty`` for each backoff step. Unigrams score (count + 1) / (total words + 1).
    Words are split on ASCII whitespace, and n-grams are identified by 64-bit hashes.

    Counts come from ``corpus``. By default they come from all *other* rows of ``docs``
    (leave-one-out), so a document cannot inflate its own score. Duplicates count as other rows.

    Texts are scored in full. A null text or one with no words scores 0 and has a null perplexity.
    IDs are only passed through, so they may be null or duplicated. Other columns are ignored, and
    empty input produces empty output.
    """
    spark = docs.sparkSession
    blocks = _blocks(docs, scored=True, counted=corpus is None)
    if corpus is not None:
        blocks = blocks.union(_blocks(corpus, scored=False, counted=True))
    blocks = checkpointed(blocks.withColumn("block", F.monotonically_increasing_id()))
    total_words, corpus_words = blocks.selectExpr(
        "coalesce(sum(n_words), 0)", "coalesce(sum(if(counted, n_words, 0)), 0)"
    ).first()
    n_shards = max(
        get_shuffle_partitions(spark),
        min(total_words // _WORDS_PER_SHARD + 1, _MAX_SHARDS),
    )
    counts_by_order = [
        checkpointed(_leave_one_block_out_counts(blocks, n, n_shards))
        for n in range(1, order + 1)
    ]

    def score_block(block_table: pa.Table, other_counts: pa.Table) -> pa.Table:
        block = _Block(block_table)
        scores = block.word_scores(other_counts, order, n_shards, corpus_words, penalty)
        return pa.table(
            {
                "doc_id": block_table["doc_ids"][0].values,
                "n_words": block.lengths,
                "log10_score": np.bincount(
                    block.owner, scores, len(block.lengths)
                ).astype(np.float64),
            }
        )

    blocks_to_score = blocks.filter("scored").withColumnRenamed("block", "scored_block")
    return (
        blocks_to_score.groupBy("scored_block")
        .cogroup(reduce(DataFrame.union, counts_by_order).groupBy("block"))
        .applyInArrow(score_block, "doc_id bigint, n_words bigint, log10_score double")
        .withColumn(
            "perplexity", F.expr("power(10, try_divide(-log10_score, n_words))")
        )
    )


def _blocks(docs: DataFrame, scored: bool, counted: bool) -> DataFrame:
    """Pack texts into one row per few megabytes, with dictionary-encoded word hashes."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(
            batches, "text", size=_BLOCK_BYTES, rows=_BLOCK_ROWS
        ):
            words = Words(batch["text"])
            codes, hashes = words.coded()
            block_offsets = np.array([0, len(batch)])
            yield pa.record_batch(
                {
                    "doc_ids": arrays.to_lists(batch["doc_id"], block_offsets),
                    "lengths": arrays.to_lists(words.counts, block_offsets),
                    "n_words": [len(codes)],
                    "codes": [arrays.compress(codes)],
                    "hashes": [hashes.tobytes()],
                }
            )

    schema = "doc_ids array<bigint>, lengths array<bigint>, n_words bigint, codes binary, hashes binary"
    doc_id = F.col("doc_id") if scored else F.lit(None)
    return (
        docs.select(doc_id.cast("bigint").alias("doc_id"), F.col("text").cast("string"))
        .mapInArrow(pack_blocks, schema)
        .withColumns({"scored": F.lit(scored), "counted": F.lit(counted)})
    )


def _leave_one_block_out_counts(blocks: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Count how often each scored block's n-grams occur in other blocks, omitting zero counts.

    An n-gram is identified by its position in the array that its block sent to the shard.
    """

    def partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in arrays.slices(batches, "codes", rows=1):
            ngrams = np.sort(_Block(row).ngrams(n)[1])
            group_starts = np.flatnonzero(arrays.change_mask(ngrams))
            counts = (
                np.diff(np.append(group_starts, len(ngrams)))
                * row["counted"][0].as_py()
            )
            shard_ids = _assign_shards(ngrams[group_starts], n_shards)
            shard_starts = np.flatnonzero(arrays.change_mask(shard_ids))
            offsets = np.append(shard_starts, len(shard_ids))
            scored_block_id = (
                row["block"][0].as_py() if row["scored"][0].as_py() else None
            )
            yield pa.record_batch(
                {
                    "block": pa.array(
                        [scored_block_id] * len(shard_starts), pa.int64()
                    ),
                    "shard": shard_ids[shard_starts],
                    "ngrams": arrays.to_binary(ngrams[group_starts], offsets * 8),
                    "counts": arrays.to_binary(counts.astype(np.int32), offsets * 4),
                }
            )

    return (
        blocks.drop("doc_ids")
        .mapInArrow(
            partition_ngrams, "block bigint, shard int, ngrams binary, counts binary"
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            _aggregate_shard_counts,
            "block bigint, shard int, size bigint, steps binary, counts binary",
        )
        .withColumn("n", F.lit(n))
    )


def _aggregate_shard_counts(sent: pa.Table) -> pa.Table:
    """Aggregate one shard and return, for each scored block, the counts from all other blocks."""
    data, offsets = arrays.from_binary(sent["ngrams"])
    ngrams, offsets = np.frombuffer(data.tobytes(), np.uint64), offsets // 8
    block_counts = arrays.from_binary(sent["counts"])[0].view(np.int32)
    sort_order = np.argsort(ngrams)
    group_offsets = np.append(
        np.flatnonzero(arrays.change_mask(ngrams[sort_order])), len(ngrams)
    )
    other_counts = np.empty(len(ngrams), np.int64)
    other_counts[sort_order] = arrays.segment_sums(
        block_counts[sort_order], group_offsets
    ).repeat(np.diff(group_offsets))
    other_counts -= block_counts

    is_scored = sent["block"].is_valid().to_numpy().repeat(np.diff(offsets))
    matches = np.flatnonzero(is_scored & (other_counts > 0))
    match_offsets = np.searchsorted(matches, offsets)
    rows = np.flatnonzero(np.diff(match_offsets))
    positions = [matches[match_offsets[row] : match_offsets[row + 1]] for row in rows]
    deltas = (
        np.diff(pos, prepend=start) for pos, start in zip(positions, offsets[rows])
    )
    return pa.table(
        {
            "block": sent["block"].take(rows),
            "shard": sent["shard"].take(rows),
            "size": np.diff(match_offsets)[rows],
            "steps": pa.array(map(arrays.compress, deltas), pa.binary()),
            "counts": pa.array(
                (arrays.compress(other_counts[pos]) for pos in positions), pa.binary()
            ),
        }
    )


def _assign_shards(ngrams: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign shards by hash range, so sorted n-grams are also sorted by shard."""
    shift = np.uint64(32)
    return ((ngrams >> shift) * np.uint64(n_shards) >> shift).astype(np.int32)


class _Block:
    """A block of tokenized documents, decoded from the first row of ``rows``."""

    def __init__(self, rows: pa.RecordBatch | pa.Table):
        self.lengths = rows["lengths"][0].values.to_numpy()
        self.owner = arrays.parent_indices(arrays.lengths_to_offsets(self.lengths))
        self._counted = rows["counted"][0].as_py()
        self._places = arrays.concat_ranges(np.zeros_like(self.lengths), self.lengths)
        codes = arrays.decompress(rows["codes"][0].as_py(), len(self.owner))
        self._words = np.frombuffer(rows["hashes"][0].as_py(), np.uint64)[codes]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each n-gram's last word, and the n-gram hashes."""
        hashes = self._words
        for offset in range(1, n):
            hashes = extend(hashes[:-1], self._words[offset:])
        ends = np.flatnonzero(self._places >= n - 1)
        return ends, hashes[ends - (n - 1)]

    def word_scores(
        self,
        other_counts: pa.Table,
        order: int,
        n_shards: int,
        corpus_words: int,
        penalty: float,
    ) -> np.ndarray:
        """Return the log10 score of each word."""
        counts = self._counts(1, other_counts, n_shards)
        other_words = corpus_words - self.lengths * self._counted
        ratios = (counts + 1) / (other_words + 1)[self.owner]
        context_lengths = np.zeros(len(counts))
        for n in range(2, order + 1):
            context_counts = counts
            counts = self._counts(n, other_counts, n_shards)
            seen = np.flatnonzero(counts)
            ratios[seen] = counts[seen] / np.maximum(
                context_counts[seen - 1], counts[seen]
            )
            context_lengths[seen] = n - 1
        return np.log10(ratios) + (
            np.minimum(self._places, order - 1) - context_lengths
        ) * np.log10(penalty)

    def _counts(self, n: int, other_counts: pa.Table, n_shards: int) -> np.ndarray:
        """Count how often the n-gram ending at each word occurs in other documents."""
        ends, ngrams = self.ngrams(n)
        sort_order = np.argsort(ngrams)
        ends = ends[sort_order]
        ngrams = ngrams[sort_order]
        is_first = arrays.change_mask(ngrams)
        ngram_ids = np.cumsum(is_first) - 1

        totals = np.bincount(ngram_ids) * self._counted
        shard_starts = np.searchsorted(
            _assign_shards(ngrams[is_first], n_shards), np.arange(n_shards)
        )
        for row in other_counts.filter(other_counts["n"].to_numpy() == n).to_pylist():
            deltas, shard_counts = (
                arrays.decompress(row[name], row["size"])
                for name in ("steps", "counts")
            )
            totals[shard_starts[row["shard"]] + deltas.cumsum()] += shard_counts

        # Sort by n-gram and position so an n-gram's occurrences within a document are adjacent.
        sorted_keys = np.sort(ngram_ids << 32 | ends)
        ngram_ids = sorted_keys >> 32
        ends = sorted_keys & 0xFFFFFFFF
        group_starts = np.flatnonzero(arrays.change_mask(ngram_ids, self.owner[ends]))
        in_doc_counts = np.diff(np.append(group_starts, len(ends)))
        counts = np.zeros(len(self._words), np.int64)
        counts[ends] = (
            totals[ngram_ids] - in_doc_counts.repeat(in_doc_counts) * self._counted
        )
        return counts
