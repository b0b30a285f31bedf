"""Tests for isolation forest loading and scoring, checked against a reference tree traversal."""

import math
import random

import pytest

from dqstream.errors import ModelNotFoundError
from dqstream.forest.detector import AnomalyDetector
from dqstream.forest.store import ModelStore
from dqstream.plans.models.queries import forest_anomaly_intervals
from tests import made_up
from tests.naive import NaiveForest
from tests.support import (
    assert_same_rows,
    assert_same_tuples,
    physical_plan,
    read_input_rows,
    to_sorted_tuples,
)


def amounts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "amount double")


def load_saved_forest(
    data_dir: str, model_id: int
) -> tuple[NaiveForest, float, list[float | None]]:
    """Return a saved forest, its threshold, and test amounts at and just below each split."""
    (model,) = (
        row
        for row in read_input_rows(data_dir, "forest_models")
        if row["model_id"] == model_id
    )
    nodes = [
        row
        for row in read_input_rows(data_dir, "forest_nodes")
        if row["model_id"] == model_id
    ]
    splits = {node["split_value"] for node in nodes}
    below_splits = [math.nextafter(split, -math.inf) for split in splits]
    values = [None, math.nan, math.inf, -math.inf, *splits, *below_splits]
    return (
        NaiveForest.of_nodes(nodes, model["sample_size"]),
        model["score_threshold"],
        values,
    )


@pytest.mark.parametrize("model_id", [2, 3, 9])
def test_scores_and_flags_match_reference_traversal(spark, odd_dir, model_id):
    reference_forest, threshold, values = load_saved_forest(odd_dir, model_id)
    expected_scores = [(value, reference_forest.score(value)) for value in values]
    forest = ModelStore(spark, odd_dir).load(model_id)
    assert_same_tuples(
        to_sorted_tuples(forest.score(amounts(spark, values))), expected_scores
    )

    flagged_df = AnomalyDetector(forest)(amounts(spark, values))
    assert_same_tuples(
        to_sorted_tuples(flagged_df),
        [(v, (score or 0) > threshold) for v, score in expected_scores],
    )
    assert "Join" not in physical_plan(flagged_df)


def test_precomputed_intervals_match_forest_flags(spark, odd_dir):
    amounts_df = amounts(spark, load_saved_forest(odd_dir, 9)[2])
    forest = ModelStore(spark, odd_dir).load()
    intervals_df = forest_anomaly_intervals(spark, odd_dir)
    assert_same_rows(
        AnomalyDetector(forest, intervals_df)(amounts_df),
        AnomalyDetector(forest)(amounts_df),
    )


def test_model_with_many_anomaly_intervals_falls_back_to_scoring(spark, tmp_path):
    # Build a balanced tree over 0 to 256 with alternating sparse and dense leaves.
    splits = {
        2**depth + k: (k + 0.5) * 2 ** (8 - depth)
        for depth in range(8)
        for k in range(2**depth)
    }
    nodes = [
        (1, 0, node_id, node_id > 255, splits.get(node_id, 0.0), 1 + 99 * (node_id % 2))
        for node_id in range(1, 512)
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        forest_models=made_up.named(
            "forest_models", [(1, made_up.START_TIME, 1, 256, 0.5)]
        ),
        forest_nodes=made_up.named("forest_nodes", nodes),
    )
    detector = AnomalyDetector(ModelStore(spark, data_dir).load())
    flagged_df = detector(amounts(spark, [None, *map(float, range(256))]))
    assert to_sorted_tuples(flagged_df) == [
        (None, False),
        *((n, n % 2 == 0) for n in range(256)),
    ]
    assert [detector.is_anomaly(value) for value in (2, 3, None)] == [
        True,
        False,
        False,
    ]


def test_missing_model_raises_descriptive_error(spark, folder, odd_dir):
    assert ModelStore(spark, folder).newest() is None
    with pytest.raises(ModelNotFoundError, match="train one first"):
        ModelStore(spark, folder).load()
    with pytest.raises(ModelNotFoundError, match="model 5"):
        ModelStore(spark, odd_dir).load(5)
