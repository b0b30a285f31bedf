"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised independently, so K centroids per half give K * K cells. A query
probes cells in order of summed distance until it has collected enough candidates, which are then
reranked by exact distance. The number of candidates needed is calibrated on the data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqstream.functions.draws import RandomDraws
from dqstream.llm import arrays
from dqstream.llm.codebooks import Codebooks, squared_distances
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
from dqstream.operators.skew import broadcast_summary_if_small
from dqstream.session import get_shuffle_partitions

_ENTRIES_PER_CELL = 8
_MAX_CENTROIDS = 512
# Cells are packed into shards of about this many entries. A hot cell spans multiple shards.
_ENTRIES_PER_SHARD = 4096
_PILOT_QUERIES = 200
_MIN_CANDIDATES_PER_RESULT = 10

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, cell bigint"


@dataclass(frozen=True)
class MultiIndex:
    """An index of all valid vectors and their cells, stored in the checkpoint directory.

    Vectors are excluded from both entries and queries if they are null or all zero, differ from the
    most common dimension, contain a null or non-finite component, or have a null ``vec_id``.
    Duplicate rows are separate entries, and a query never matches an entry with the same id. Other
    columns are ignored. An empty index or query set gives an empty result.
    """

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    pilot_ids: np.ndarray
    pilots: np.ndarray

    @classmethod
    def build(
        cls, embeddings: DataFrame, sample_size: int = 20_000, seed: int = 1
    ) -> "MultiIndex":
        """Fit the codebooks on at most ``sample_size`` vectors, then index all valid vectors."""
        vectors = _filter_valid_vectors(embeddings)
        dim, num_vectors = most_common_dimension(vectors)
        vectors = vectors.filter(F.size("vector") == dim)
        sample_key = RandomDraws(seed, "vec_id", "vector").fraction("sample")
        presampled = vectors.filter(sample_key * num_vectors < 2 * sample_size)
        sample = presampled.orderBy(sample_key).limit(sample_size).toArrow()
        sample_vectors = to_matrix(sample["vector"], dim)
        num_centroids = min(
            math.isqrt(num_vectors // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(sample_vectors, num_centroids)

        def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slices(batches, "vector"):
                cells = codebooks.cell_of(to_matrix(batch["vector"], dim))
                yield batch.append_column("cell", pa.array(cells))

        quantised = vectors.mapInArrow(
            quantise, "vec_id bigint, vector array<double>, cell bigint"
        )
        entries = checkpointed(
            quantised.withColumn("entry", F.monotonically_increasing_id())
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.cells, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        sample_ids = sample["vec_id"].to_numpy()
        return cls(
            entries,
            codebooks,
            cell_sizes,
            sample_ids[:_PILOT_QUERIES],
            sample_vectors[:_PILOT_QUERIES].copy(),
        )

    def candidates_for(self, k: int, recall: float) -> int:
        """Estimate the number of candidates a query needs to reach the target ``recall`` at ``k``.

        Computes ground truth for 200 sampled vectors by brute force. For each true neighbour,
        counts the entries in the cells probed up to and including that neighbour's cell.
        """
        pilot_ids, pilots = self.pilot_ids, self.pilots

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slices(batches, "vector", rows=_ENTRIES_PER_SHARD):
                vectors = to_matrix(batch["vector"], pilots.shape[1])
                yield _rerank(
                    pilot_ids, pilots, batch, squared_distances(pilots, vectors), k
                )

        partial_results = self.entries.mapInArrow(brute_force_search, _RESULT_SCHEMA)
        ground_truth = top_k_per_query(partial_results, F.col("score"), k).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        candidate_counts = []
        for query_id, first_distances, second_distances in zip(
            pilot_ids, *self.codebooks.distances(pilots)
        ):
            cell_distances = np.add.outer(first_distances, second_distances).ravel()
            candidate_counts += (
                self.cell_sizes[cell_distances <= cell_distances[c]].sum()
                for c in cells[query_ids == query_id]
            )
        return max(
            int(np.quantile(candidate_counts or [0], recall)),
            _MIN_CANDIDATES_PER_RESULT * k,
        )

    def search(
        self, queries: DataFrame, k: int = 10, recall: float = 0.97
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

        The score is the Euclidean distance between the original vectors. Ties are broken by
        ascending id.
        """
        dim = self.pilots.shape[1]
        valid_queries = deduplicate_queries(_filter_valid_vectors(queries), dim)
        probes = checkpointed(
            self._probes(valid_queries, self.candidates_for(k, recall))
        )

        def search_tile(tile_queries: pa.Table, tile_entries: pa.Table) -> pa.Table:
            tile_entries = tile_entries.sort_by("cell")
            query_vectors = to_matrix(tile_queries["vector"], dim)
            entry_vectors = to_matrix(tile_entries["vector"], dim)
            approx_distances = np.full((len(query_vectors), len(entry_vectors)), np.inf)
            probed_cells, offsets = arrays.from_lists(tile_queries["cells"])
            cell_order = np.argsort(probed_cells)
            cell_starts = np.flatnonzero(arrays.change_mask(probed_cells[cell_order]))
            query_rows_by_cell = np.split(
                arrays.parent_indices(offsets)[cell_order], cell_starts[1:]
            )
            cells = probed_cells[cell_order][cell_starts]
            entry_ranges = np.searchsorted(
                tile_entries["cell"].to_numpy(), [cells, cells + 1]
            )
            for rows, start, end in zip(query_rows_by_cell, *entry_ranges):
                approx_distances[rows, start:end] = squared_distances(
                    query_vectors[rows], entry_vectors[start:end]
                )
            return pa.table(
                _rerank(
                    tile_queries["vec_id"].to_numpy(),
                    query_vectors,
                    tile_entries,
                    approx_distances,
                    k,
                )
            )

        # Replicate each shard once per block of queries that probe it. Unprobed shards are skipped.
        num_blocks = F.expr(f"count(*) DIV {QUERIES_PER_BLOCK} + 1 AS blocks")
        blocks_per_shard = broadcast_summary_if_small(
            checkpointed(probes.groupBy("shard").agg(num_blocks))
        )
        query_blocks, entry_blocks = (
            df.join(blocks_per_shard, "shard")
            .withColumn("block", F.expr(block_expr))
            .drop("blocks")
            for df, block_expr in (
                (probes, "pmod(xxhash64(vec_id), blocks)"),
                (self._sharded(), "explode(sequence(0L, blocks - 1))"),
            )
        )
        partial_results = compare_by_tile(
            query_blocks, entry_blocks, ["shard", "block"], search_tile, _RESULT_SCHEMA
        )
        return top_k_per_query(partial_results.drop("cell"), F.col("score"), k)

    def _sharded(self) -> DataFrame:
        """Assign each entry a ``shard`` by hashing it to a position within its cell's range."""
        cells = np.flatnonzero(self.cell_sizes)
        starts = arrays.lengths_to_offsets(self.cell_sizes)[cells]
        sizes = self.cell_sizes[cells]
        cell_ranges = pa.table({"cell": cells, "start": starts, "size": sizes})
        cell_ranges_df = F.broadcast(
            self.entries.sparkSession.createDataFrame(cell_ranges)
        )
        shard_expr = (
            f"(start + pmod(xxhash64(entry), size)) DIV {_ENTRIES_PER_SHARD} AS shard"
        )
        return self.entries.join(cell_ranges_df, "cell").selectExpr(
            "vec_id", "vector", "cell", shard_expr
        )

    def _probes(self, queries: DataFrame, min_candidates: int) -> DataFrame:
        """Return one row per query and ``shard``, with the ``cells`` to probe in that shard."""
        codebooks = self.codebooks
        cell_sizes = self.cell_sizes
        dim = self.pilots.shape[1]

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            size_by_cell = cell_sizes.tolist()
            cell_offsets = arrays.lengths_to_offsets(cell_sizes)
            for query in arrays.slices(batches, "vector", rows=1):
                probed_cells, num_candidates = [], 0
                for cell in codebooks.traverse(to_matrix(query["vector"], dim)[0]):
                    if size_by_cell[cell]:
                        probed_cells.append(cell)
                        if (
                            num_candidates := num_candidates + size_by_cell[cell]
                        ) >= min_candidates:
                            break
                cells = np.sort(np.array(probed_cells, np.int64))
                first_shards = cell_offsets[cells] // _ENTRIES_PER_SHARD
                shard_counts = (
                    (cell_offsets[cells + 1] - 1) // _ENTRIES_PER_SHARD
                    - first_shards
                    + 1
                )
                shards = arrays.concat_ranges(first_shards, shard_counts)
                starts = np.flatnonzero(arrays.change_mask(shards))
                cells_by_shard = arrays.to_lists(
                    cells.repeat(shard_counts), np.append(starts, len(shards))
                )
                yield (
                    query.take(np.zeros_like(starts))
                    .append_column("shard", pa.array(shards[starts]))
                    .append_column("cells", cells_by_shard)
                )

        # Queries are small but compute-heavy, so their partitions must not be coalesced by size.
        repartitioned = queries.repartition(
            get_shuffle_partitions(queries.sparkSession), "vec_id", "vector"
        )
        schema = (
            "vec_id bigint, vector array<double>, shard bigint, cells array<bigint>"
        )
        return repartitioned.mapInArrow(generate_probes, schema)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return finite_vectors(df).filter(F.exists("vector", lambda x: x != 0))


def _rerank(
    query_ids: np.ndarray,
    queries: np.ndarray,
    entries: pa.Table | pa.RecordBatch,
    approx_distances: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest entries among those with finite ``approx_distances``.

    ``approx_distances`` holds squared distances. Any entry within rounding error of the top ``k``
    has its distance recomputed from element-wise differences.
    """
    entry_ids = entries["vec_id"].to_numpy()
    vectors = to_matrix(entries["vector"], queries.shape[1])
    squared_norms = (vectors**2).sum(1)
    result_query_ids, result_rows, scores = [], [], []
    for query_id, query, distances in zip(query_ids, queries, approx_distances):
        rows = np.flatnonzero((distances < np.inf) & (entry_ids != query_id))
        if len(rows) > k:
            tolerance = 1e-12 * (squared_norms[rows] + query @ query)
            cutoff = np.partition(distances[rows] + tolerance, k - 1)[k - 1]
            rows = rows[distances[rows] - tolerance <= cutoff]
        exact_distances = np.sqrt(((vectors[rows] - query) ** 2).sum(1))
        top_k = np.lexsort((entry_ids[rows], exact_distances))[:k]
        result_query_ids += [query_id] * len(top_k)
        result_rows += rows[top_k].tolist()
        scores += exact_distances[top_k].tolist()
    return pa.record_batch(
        {
            "query_id": np.array(result_query_ids, np.int64),
            "vec_id": entry_ids[result_rows],
            "score": np.array(scores, np.float64),
            "cell": entries["cell"].to_numpy()[result_rows],
        }
    )
