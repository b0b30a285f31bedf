"""Exact top-k inner product search over quantised vectors, using a bit-sliced index.

Both the index and the queries are partitioned into blocks. Each pair of blocks is a bounded unit
of work that returns its local top-k, and those results are merged per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqstream.llm import arrays, bit_slices
from dqstream.llm.frames import checkpointed
from dqstream.llm.vectors import (
    QUERIES_PER_BLOCK,
    top_k_per_query,
    finite_vectors,
    compare_by_tile,
    to_matrix,
    deduplicate_queries,
    most_common_dimension,
)
from dqstream.session import get_shuffle_partitions

_ROWS_PER_BLOCK = 4096
# Each query block is replicated once per lane (a hash bucket of index blocks). This is the target
# lane size once there are enough lanes to keep all tasks busy.
_BLOCKS_PER_LANE = 32
# The inner product of two vectors with norms below this fits in a bigint.
_MAX_NORM = 2.0**31

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class BitSlicedIndex:
    """An index of vectors quantised as floor(``scale`` * x), with one bitmap per bit position.

    A vector is excluded from both the index and the queries if it is null, does not have the most
    common dimension, has a null or non-finite component, has a norm that could overflow a score,
    or has a null ``vec_id``. Zero vectors are included. Duplicate rows are separate candidates, and
    a query never matches a row with its own id. Other columns are ignored, and an empty index or
    query set gives an empty result.
    """

    blocks: DataFrame
    scale: int
    length: int

    @classmethod
    def build(cls, embeddings: DataFrame, scale: int = 64) -> "BitSlicedIndex":
        """Bit-slice the vectors within their input partitions and checkpoint the blocks."""
        vectors = _quantise_vectors(embeddings, scale)
        dimension, _ = most_common_dimension(vectors)

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slices(
                batches, "vector", size=2**23, rows=_ROWS_PER_BLOCK
            ):
                sorted_batch = batch.sort_by("vec_id")
                matrix = to_matrix(sorted_batch["vector"], dimension)
                yield pa.record_batch(
                    {
                        "vec_ids": arrays.to_lists(
                            sorted_batch["vec_id"], np.array([0, len(matrix)])
                        ),
                        "norm": [np.linalg.norm(matrix, axis=1).max()],
                        "slices": [bit_slices.slice_attributes(matrix).tobytes()],
                    }
                )

        valid_vectors = vectors.filter(F.size("vector") == dimension)
        blocks = valid_vectors.mapInArrow(
            build_blocks, "vec_ids array<bigint>, norm double, slices binary"
        )
        blocks_with_id = blocks.withColumn("block", F.monotonically_increasing_id())
        return cls(checkpointed(blocks_with_id), scale, dimension)

    def top(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

        The highest score ranks first, with ties broken by ascending id.
        """
        dimension = self.length
        n_blocks = self.blocks.count()
        unique_queries = checkpointed(
            deduplicate_queries(_quantise_vectors(queries, self.scale), dimension)
        )
        n_query_blocks = unique_queries.count() // QUERIES_PER_BLOCK + 1
        lanes_for_parallelism = (
            4 * get_shuffle_partitions(queries.sparkSession) // n_query_blocks
        )
        n_lanes = max(
            min(n_blocks, lanes_for_parallelism), n_blocks // _BLOCKS_PER_LANE + 1
        )

        def search_tile(query_block: pa.Table, index_blocks: pa.Table) -> pa.Table:
            ids = query_block["vec_id"].to_numpy()
            weights = to_matrix(query_block["vector"], dimension)
            results = [
                _search_block(block, ids, weights, k)
                for block in index_blocks.to_pylist()
                if len(ids)
            ]
            return pa.Table.from_batches(results, _RESULT_SCHEMA)

        candidates = compare_by_tile(
            unique_queries.selectExpr(
                "*",
                f"explode(sequence(0L, {n_lanes - 1}L)) AS lane",
                f"pmod(xxhash64(vec_id), {n_query_blocks}) AS turn",
            ),
            self.blocks.selectExpr(
                "*",
                f"pmod(xxhash64(block), {n_lanes}) AS lane",
                f"explode(sequence(0L, {n_query_blocks - 1}L)) AS turn",
            ),
            ["lane", "turn"],
            search_tile,
            "query_id bigint, vec_id bigint, score bigint",
        )
        return top_k_per_query(candidates, F.desc("score"), k)


def _quantise_vectors(df: DataFrame, scale: int) -> DataFrame:
    squared_norm_bound = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + (F.abs(x * scale) + 1) ** 2
    )
    return (
        finite_vectors(df)
        .filter(squared_norm_bound < _MAX_NORM**2)
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    )


def _search_block(
    block: dict, query_ids: np.ndarray, weights: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` rows within one index block."""
    vec_ids = np.array(block["vec_ids"], np.int64)
    candidates = bit_slices.to_bitmap(vec_ids != query_ids[:, None])
    attributes = np.frombuffer(block["slices"], np.uint64)
    attributes = attributes.reshape(weights.shape[1], -1, candidates.shape[1])
    # Partial sums can safely wrap in two's complement, so only final sums must fit the bit width.
    score_bound = block["norm"] * np.linalg.norm(weights, axis=1).max()
    bit_width = min(int(score_bound * 1.001).bit_length() + 1, 64)
    sums = bit_slices.weighted_sums(attributes, weights, bit_width)

    # Fill the remaining slots with rows tied at the cutoff. Rows are already sorted by id.
    selected, tied = bit_slices.top_k_bitmaps(sums, candidates, k)
    remaining_slots = k - np.bitwise_count(selected).sum(1, dtype=np.int64)
    ties_per_word = np.bitwise_count(tied).astype(np.int64)
    tied[ties_per_word.cumsum(1) - ties_per_word >= remaining_slots[:, None]] = 0
    query_idx, row_idx = bit_slices.find_set_bits(tied)
    in_top_k = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        < remaining_slots[query_idx]
    )
    query_idx, row_idx = np.hstack(
        [bit_slices.find_set_bits(selected), (query_idx[in_top_k], row_idx[in_top_k])]
    )
    columns = [
        query_ids[query_idx],
        vec_ids[row_idx],
        bit_slices.read_values(sums, query_idx, row_idx),
    ]
    return pa.record_batch(columns, _RESULT_SCHEMA)
