"""Invariant tests for queries that train isolation forests.

Counts and thresholds must match exactly. Scores must be close to those of an independent reference model.
"""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import pytest

from dqstream.plans import catalog
from dqstream.schemas import MESSAGE_KEY
from tests import naive
from tests.naive import NaiveForest, is_finite
from tests.support import assert_same_tuples, to_records, side_by_side, read_input_rows

MAX_MEAN_SCORE_GAP = 0.025

pytestmark = pytest.mark.parametrize("tables", ["usual", "odd"])


def parametrize_query(name: str):
    return pytest.mark.parametrize("name", [name])


@pytest.fixture(scope="module")
def folders(small_dir, odd_dir):
    return {"usual": small_dir, "odd": odd_dir}


@pytest.fixture(scope="module")
def outcome(request, spark, folders):
    def run_query(name, tables):
        return to_records(catalog.get_all_queries()[name](spark, folders[tables]))

    with side_by_side(request, run_query) as get_result:
        yield get_result


@pytest.fixture
def rows(outcome, name, tables):
    return outcome(name, tables)


@pytest.fixture
def data_dir(folders, tables):
    return folders[tables]


@pytest.fixture
def training(data_dir):
    silver_rows = read_input_rows(data_dir, "silver_history")
    return [
        row
        for row in silver_rows
        if row["quality_status"] == "VALID" and is_finite(row["amount"])
    ]


def select_columns(rows, *columns):
    return [tuple(row[name] for name in columns) for row in rows]


def group_rows_by(rows, name):
    groups = defaultdict(list)
    for row in rows:
        groups[row[name]].append(row)
    return groups


def score_gaps(scored_rows, training, features=("amount",)) -> list[float]:
    """Return absolute score differences from a reference forest, each repeated ``n_rows`` times if set."""
    reference_forest = NaiveForest.grow(select_columns(training, *features))
    gaps = []
    for row, feature_values in zip(scored_rows, select_columns(scored_rows, *features)):
        expected = reference_forest.score(*feature_values)
        assert (row["score"] is None) == (expected is None)
        if expected is not None:
            assert 0 < row["score"] <= 1
            gaps += [abs(row["score"] - expected)] * row.get("n_rows", 1)
    return gaps


def assert_flags_follow_one_threshold(scored_rows, flag_col="is_anomaly") -> float:
    (threshold,) = {row["threshold"] for row in scored_rows}
    assert all(
        row[flag_col] == ((row["score"] or 0) > threshold) for row in scored_rows
    )
    return threshold


def assert_fitted_to(scored_rows, training):
    assert dict(select_columns(scored_rows, "amount", "n_rows")) == Counter(
        row["amount"] for row in training
    )
    assert assert_flags_follow_one_threshold(scored_rows) == pytest.approx(
        naive.threshold(scored_rows)
    )
    assert fmean(score_gaps(scored_rows, training)) <= MAX_MEAN_SCORE_GAP


@parametrize_query("forest_multi_feature")
def test_multi_feature_forest_adds_hour_and_customer_mean(rows, training):
    features = ("amount", "hour_of_day", "customer_mean")
    expected = [
        (row["msg_offset"], row["amount"], row["msg_timestamp"].hour, customer_mean)
        for customer_id, customer_rows in group_rows_by(training, "customer_id").items()
        if customer_id is not None
        for customer_mean in [fmean(row["amount"] for row in customer_rows)]
        for row in customer_rows
    ]
    assert_same_tuples(select_columns(rows, "msg_offset", *features), expected)
    assert assert_flags_follow_one_threshold(rows) == pytest.approx(
        naive.threshold(rows)
    )
    assert fmean(score_gaps(rows, rows, features)) <= MAX_MEAN_SCORE_GAP


@parametrize_query("forest_rolling_backtest")
def test_backtest_scores_each_day_with_forest_trained_on_prior_week(
    rows, training, data_dir
):
    silver_rows = [
        row
        for row in read_input_rows(data_dir, "silver_history")
        if is_finite(row["amount"])
    ]
    rows_by_day = group_rows_by(
        [row | {"day": row["msg_timestamp"].date()} for row in silver_rows], "day"
    )
    results_by_day = group_rows_by(rows, "msg_date")
    gaps = []
    for day, test_rows in rows_by_day.items():
        train_rows = [
            row
            for row in training
            if day - timedelta(7) <= row["msg_timestamp"].date() < day
        ]
        if len(train_rows) < 2:
            continue
        scored = results_by_day.pop(day)
        assert dict(select_columns(scored, "amount", "n_rows")) == Counter(
            row["amount"] for row in test_rows
        )
        assert {row["training_rows"] for row in scored} == {len(train_rows)}
        assert_flags_follow_one_threshold(scored)
        gaps += score_gaps(scored, train_rows)
    assert not results_by_day
    assert fmean(gaps) <= MAX_MEAN_SCORE_GAP
