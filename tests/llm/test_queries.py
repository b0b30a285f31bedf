"""Test the predefined corpus queries on stored tables."""

import numpy as np
import pytest

from dqstream.llm import queries, statements
from tests.llm.test_token_counts import expected_counts
from tests.support import (
    assert_same_rows,
    to_records,
    run_sql,
    read_input_rows,
    to_sorted_tuples,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.language_model_scores, statements.LANGUAGE_MODEL_SCORES),
        (queries.near_duplicates, statements.NEAR_DUPLICATES),
        (queries.top_inner_products, statements.TOP_INNER_PRODUCTS),
    ],
    ids=["language_model_scores", "near_duplicates", "top_inner_products"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    assert_same_rows(query(spark, medium_dir), run_sql(medium_dir, statement))


def test_token_counts_match_tokenizer_library(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(medium_dir, "documents")
    ]
    expected = [
        (*row, row[2] > 512)
        for row in expected_counts(rows, queries.TOKEN_COUNT_TOKENIZER)
    ]
    assert to_sorted_tuples(queries.token_counts(spark, medium_dir)) == expected


def test_nearest_neighbours_meet_recall_target(spark, medium_dir):
    rows = sorted(
        read_input_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    expected_pairs = {
        (query_id, vec_id)
        for query_id, query_vector in zip(ids, vectors)
        if query_id % 100 == 0
        for vec_id in ids[
            np.argsort(np.linalg.norm(vectors - query_vector, axis=1))[1:11]
        ]
    }
    actual_pairs = to_sorted_tuples(
        queries.nearest_neighbours(spark, medium_dir), "query_id", "vec_id"
    )
    assert len(expected_pairs.intersection(actual_pairs)) >= 0.9 * len(expected_pairs)


def test_mix_meets_source_targets_within_half_a_document(spark, medium_dir):
    plan = to_records(queries.curriculum_mix(spark, medium_dir))
    targets = {row["source"]: row["target"] for row in plan}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in plan)
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
