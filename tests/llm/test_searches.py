"""Compare both vector search implementations with brute-force search."""

import math

import numpy as np
import pytest

from dqstream.llm import bit_slices
from dqstream.llm.codebooks import Codebooks
from dqstream.llm.neighbours import MultiIndex
from dqstream.llm.top_k import BitSlicedIndex
from tests.llm.corpora import embeddings
from tests.support import assert_same_tuples, to_sorted_tuples

INVALID_VECTORS = [
    (900, None),
    (901, []),
    (902, [1.0, None, 1.0]),
    (903, [math.nan, 1.0, 1.0]),
    (904, [1.0, 1.0, -math.inf]),
    (905, [1.0, 1.0]),
    (None, [1.0, 1.0, 1.0]),
]


def brute_force_search(
    rows: list[tuple], queries: list[tuple], k: int, score_fn, sign: int
) -> list[tuple]:
    results = []
    for query_id, query in dict(queries).items():
        ranked = sorted(
            (sign * score_fn(query, vector), n) for n, vector in rows if n != query_id
        )
        results += [
            (query_id, rank, n, sign * s) for rank, (s, n) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def quantised_product(one: list[float], other: list[float]) -> int:
    return sum(math.floor(64 * x) * math.floor(64 * y) for x, y in zip(one, other))


@pytest.fixture
def small_blocks(monkeypatch) -> None:
    monkeypatch.setattr("dqstream.llm.neighbours.QUERIES_PER_BLOCK", 20)
    monkeypatch.setattr("dqstream.llm.top_k.QUERIES_PER_BLOCK", 20)
    monkeypatch.setattr("dqstream.llm.top_k._ROWS_PER_BLOCK", 70)
    monkeypatch.setattr("dqstream.llm.neighbours._ENTRIES_PER_SHARD", 300)


@pytest.mark.parametrize("magnitude", [0.02, 1, 1e6])
def test_top_k_is_exact_with_ties_and_large_values(spark, small_blocks, magnitude):
    vectors = np.random.default_rng(1).normal(size=(800, 3)) * magnitude
    vectors[::3], vectors[5::100] = vectors[0], 0
    rows = list(enumerate(vectors.tolist(), -100))[::-1]
    rows += rows[4:6]
    df = embeddings(spark, [*rows, *INVALID_VECTORS, (910, [1e30, 0.0, 0.0])])
    result_df = BitSlicedIndex.build(df).top(df.filter("vec_id % 5 = 0"), k=20)
    queries = [row for row in rows if row[0] % 5 == 0]
    assert to_sorted_tuples(result_df) == brute_force_search(
        rows, queries, 20, quantised_product, -1
    )


def test_bit_sliced_weighted_sums_match_matrix_product():
    rng = np.random.default_rng(2)
    rows = rng.integers(-500, 500, (130, 9))
    weights = rng.integers(-70, 70, (12, 9))
    sums = bit_slices.weighted_sums(bit_slices.slice_attributes(rows), weights, 20)
    query_idx, row_idx = np.indices((12, 130)).reshape(2, -1)
    assert np.array_equal(
        bit_slices.read_values(sums, query_idx, row_idx), (weights @ rows.T).ravel()
    )


@pytest.mark.parametrize("clusters", [1, 60])
def test_multi_index_recall_is_at_least_90_percent(spark, small_blocks, clusters):
    rng = np.random.default_rng(3)
    centres = 4 * rng.normal(size=(clusters, 25))
    vectors = centres[rng.integers(clusters, size=3000)] + rng.normal(size=(3000, 25))
    rows = list(enumerate(vectors.tolist()))
    df = embeddings(spark, rows)
    index = MultiIndex.build(df, sample_size=1500)
    results = to_sorted_tuples(index.search(df.filter("vec_id % 50 = 0")))
    ground_truth = {
        (query, n)
        for query, _, n, _ in brute_force_search(rows, rows[::50], 10, math.dist, 1)
    }
    assert index.cell_sizes.sum() == 3000
    assert len(results) == len(ground_truth)
    assert sum((query, n) in ground_truth for query, _, n, _ in results) >= 0.9 * len(
        ground_truth
    )
    assert all(
        s == pytest.approx(math.dist(vectors[q], vectors[n]), 1e-14)
        for q, _, n, s in results
    )
    assert index.candidates_for(10, 0.97) < (300 if clusters > 1 else 2400)


def test_hot_vector_is_sharded_and_ties_break_by_smallest_id(spark, small_blocks):
    vectors = np.random.default_rng(4).normal(size=(3000, 4)) + 1000
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))[::-1]
    queries = [row for row in rows if row[0] % 600 == 0]
    result_df = MultiIndex.build(embeddings(spark, rows)).search(
        embeddings(spark, queries)
    )
    assert to_sorted_tuples(result_df) == brute_force_search(
        rows, queries, 10, math.dist, 1
    )


def test_cells_are_traversed_in_order_of_summed_distance():
    rng = np.random.default_rng(5)
    codebooks = Codebooks.fit(rng.normal(size=(200, 7)), 9)
    query = rng.normal(size=7)
    first, second = codebooks.distances(query[None])
    assert (
        list(codebooks.traverse(query))
        == np.argsort((first.T + second).ravel()).tolist()
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 0.0, 0.0]),
        (2, [0.0, 2.0, 0.0]),
        (3, [0.0, 2.0, 0.0]),
        (3, [0.0, 2.0, 0.0]),
    ]
    with_zero = [*rows, (4, [0.0, 0.0, 0.0])]
    df = embeddings(spark, with_zero + INVALID_VECTORS)
    nearest_df = MultiIndex.build(df).search(df)
    top_k_df = BitSlicedIndex.build(df).top(df)
    assert_same_tuples(
        to_sorted_tuples(nearest_df), brute_force_search(rows, rows, 10, math.dist, 1)
    )
    assert to_sorted_tuples(top_k_df) == brute_force_search(
        with_zero, with_zero, 20, quantised_product, -1
    )


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS[:5], [(1, [2.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = embeddings(spark, rows)
    single_query_df = embeddings(spark, [(1, [2.0])])
    for queries_df in (df, single_query_df):
        assert MultiIndex.build(df).search(queries_df).count() == 0
        assert BitSlicedIndex.build(df).top(queries_df).count() == 0
