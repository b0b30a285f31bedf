"""Test near-duplicate clusters against a brute-force search, and SetSketch against exact sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from dqstream.llm import near_duplicates
from dqstream.llm.arrays import lengths_to_offsets
from dqstream.llm.components import connected_components
from dqstream.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from dqstream.llm.set_sketch import SetSketch
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_words,
    shingle_set,
    words_of,
)
from tests.support import sort_rows, to_sorted_tuples

SKETCH = SetSketch()


def brute_force_clusters(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = [
        shingle_set(words_of(text), similarity.shingle_words) for _, text in rows
    ]
    labels = list(range(len(rows)))
    eligible_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if shingle_sets[i] and doc_id is not None
    ]
    for a, b in combinations(eligible_indices, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 100 * overlap >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    cluster_ids = [
        min(row[0] for row, row_label in zip(rows, labels) if row_label == label)
        for label in labels
    ]
    assignments = zip(rows, map(len, shingle_sets), cluster_ids)
    return sort_rows(
        (doc_id, size, cluster_id, doc_id == cluster_id)
        for (doc_id, _), size, cluster_id in assignments
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return edited copies above and below the similarity threshold, a chain of overlapping texts, and edge cases."""
    rng, texts = random.Random(5), []
    for num_copies, length in ((250, 150), (30, 60), (6, 400), (3, 40)):
        base = random_words(rng, length)
        for _ in range(num_copies):
            edited = list(rng.choice([base, base, texts[-1]]) if texts else base)
            for _ in range(rng.randrange(1, 5)):
                edited[rng.randrange(len(edited))] = random_words(rng, 1)[0]
            texts.append(edited)
    chain = random_words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 6)]
    # These share exactly 17 of 20 three-word shingles.
    texts += [chain[:-23:-1], chain[:-20:-1]]
    texts += [
        ["ONE"],
        ["Two", "Words"],
        ["É"],
        ["é"],
        make_edge_case_rows()[11][1].split()[5:],
    ]
    rng.shuffle(texts)
    return [
        *make_edge_case_rows(),
        *((1000 + i, " ".join(text)) for i, text in enumerate(texts)),
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 85, SetSketch(32, 8)), SimilarityConfig()]
)
def test_clusters_match_brute_force(spark, rows, similarity):
    clusters_df = near_duplicate_groups(documents(spark, rows), similarity)
    assert to_sorted_tuples(clusters_df) == brute_force_clusters(rows, similarity)


def test_clusters_match_brute_force_with_small_blocks_and_shuffle_joins(
    spark, rows, monkeypatch, nothing_fits_a_broadcast
):
    monkeypatch.setattr("dqstream.llm.near_duplicates._BLOCK_SHINGLES", 30_000)
    clusters_df = near_duplicate_groups(documents(spark, rows), SimilarityConfig(3, 85))
    assert to_sorted_tuples(clusters_df) == brute_force_clusters(
        rows, SimilarityConfig(3, 85)
    )


def test_prunes_candidates_that_share_only_a_template(spark, monkeypatch):
    rng, candidate_counts = random.Random(6), []
    template = random_words(rng, 100)
    pages = [" ".join(template + random_words(rng, 30)) for _ in range(3000)]
    original_links_in_families = near_duplicates._links_in_families

    def record_candidate_count(candidates_df, *args):
        candidate_counts.append(candidates_df.select("node").distinct().count())
        return original_links_in_families(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_families", record_candidate_count)
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", 5_000)
    clusters_df = near_duplicate_groups(
        documents(spark, enumerate([*pages, pages[7] + " more"]))
    )
    assert to_sorted_tuples(
        clusters_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(3000, 7)]
    assert candidate_counts[0] < 1000


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(1), 100))
    singletons = [(4, None), (5, ""), (6, ""), (None, text), (3, "shares only its id")]
    docs = documents(
        spark, [(2, text), (2, text), (3, text.upper()), (9, text + " x"), *singletons]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        [(2, text), *singletons]
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_connected_components_on_long_paths_and_star_graph(spark):
    nodes = list(range(600))
    random.Random(2).shuffle(nodes)
    components = nodes[:300], nodes[300:500], nodes[500:]
    edges = [edge for path in components[:2] for edge in zip(path, path[1:])]
    edges += [(max(components[2]), node) for node in components[2]]
    expected = sorted(
        (node, min(members))
        for members in components
        for node in members
        if node != min(members)
    )
    assert (
        to_sorted_tuples(connected_components(spark.createDataFrame(edges))) == expected
    )


def build_sketches(*sets: np.ndarray) -> np.ndarray:
    return SKETCH.registers(
        np.concatenate(sets), lengths_to_offsets([len(elements) for elements in sets])
    )


@pytest.mark.parametrize("size", [2, 50, 20_000])
def test_merged_sketches_equal_sketch_of_union(size):
    elements = np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
    subsets = elements[: size * 2 // 3], elements[size // 2 :], elements[:0]
    left, right, empty = build_sketches(*subsets)
    assert np.array_equal(SKETCH.merge(left, right), build_sketches(elements)[0])
    assert not empty.any()


@pytest.mark.parametrize(
    ("shared", "own", "others"), [(170, 15, 15), (85, 15, 0), (300, 100, 600)]
)
def test_joint_jaccard_estimate_is_unbiased_and_no_worse_than_register_match_rate(
    shared, own, others
):
    rng = np.random.default_rng(0)
    true_jaccard = shared / (shared + own + others)
    unions = rng.integers(0, 2**64, (300, own + shared + others), np.uint64)
    left = build_sketches(*unions[:, : own + shared])
    right = build_sketches(*unions[:, own:])
    sizes = np.full(300, own + shared), np.full(300, shared + others)
    estimates = SKETCH.jaccard((left > right).sum(1), (left < right).sum(1), *sizes)
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.005)
    assert estimates.std() <= 1.02 * (left == right).mean(1).std()
    assert estimates.min() > SKETCH.lowest_plausible(true_jaccard)
