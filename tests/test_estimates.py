"""Tests that compare sketch estimates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from dqstream.operators import bloom, sketches
from dqstream.plans.estimates import queries
from dqstream.schemas import MESSAGE_KEY, VERDICT_SCHEMA
from tests import made_up
from tests.naive import is_finite
from tests.support import (
    assert_same_rows,
    expected_table,
    to_records,
    read_input_rows,
    to_sorted_tuples,
)


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def feed(data_dir):
    return to_records(expected_table(data_dir, "rule_verdicts"))


def filled(rows, column="transaction_id"):
    return [row[column] for row in rows if row[column] is not None]


def test_distinct_ids_are_estimated_within_five_percent(spark, data_dir, feed):
    estimates = to_records(queries.approx_distinct_ids(spark, data_dir))
    assert sorted(filled(estimates, "batch_id")) == sorted(
        set(filled(feed, "batch_id"))
    )
    for estimate in estimates:
        ids_in_batch = filled(
            row for row in feed if row["batch_id"] == estimate["batch_id"]
        )
        cumulative_ids = filled(
            row for row in feed if row["batch_id"] <= estimate["batch_id"]
        )
        assert estimate["n_ids"] == len(ids_in_batch)
        assert estimate["batch_distinct"] == pytest.approx(
            len(set(ids_in_batch)), rel=0.05, abs=2
        )
        assert estimate["running_distinct"] == pytest.approx(
            len(set(cumulative_ids)), rel=0.05, abs=2
        )


def test_high_cardinality_sketches_are_compact_mergeable_and_ignore_duplicates(spark):
    ids_df = spark.range(400_000).selectExpr(
        "string(id % 300000) AS transaction_id", "id DIV 100000 * 200 - 200 AS batch_id"
    )
    null_id_df = spark.sql("SELECT string(NULL), -900L")
    sketches_df = sketches.sketch_ids(ids_df.union(null_id_df))
    assert (
        max(len(sketch) for (sketch,) in to_sorted_tuples(sketches_df, "sketch"))
        < 140_000
    )
    estimates = to_sorted_tuples(
        sketches.estimate_distinct_ids(sketches_df).drop("n_ids")
    )
    assert [row[2] for row in estimates] == pytest.approx(
        [0, 1e5, 2e5, 3e5, 3e5], rel=0.03
    )
    duplicate_id_sketches_df = sketches.sketch_ids(
        ids_df.union(ids_df).repartition(5).union(null_id_df)
    )
    assert (
        to_sorted_tuples(
            sketches.estimate_distinct_ids(duplicate_id_sketches_df).drop("n_ids")
        )
        == estimates
    )


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    silver_rows = [
        row
        for row in read_input_rows(data_dir, "silver_history")
        if is_finite(row["amount"])
    ]
    quantiles = to_sorted_tuples(queries.approx_amount_quantiles(spark, data_dir))
    assert len(quantiles) == 7 * len(set(filled(silver_rows, "quality_status")))
    for status, percentile, count, amount in quantiles:
        status_amounts = sorted(
            row["amount"] for row in silver_rows if row["quality_status"] == status
        )
        ranks = range(
            bisect_left(status_amounts, amount) + 1,
            bisect_right(status_amounts, amount) + 1,
        )
        assert count == len(status_amounts)
        assert any(
            abs(rank - count * percentile / 100) <= count / 1000 + 1 for rank in ranks
        )


def test_duplicate_screen_has_no_false_negatives(spark, data_dir, feed):
    known_ids = set(filled(read_input_rows(data_dir, "silver_history")))
    results = to_sorted_tuples(queries.approx_duplicate_screen(spark, data_dir))
    assert {txn_id: count for txn_id, count, _ in results} == Counter(filled(feed))
    assert all(maybe_seen for txn_id, _, maybe_seen in results if txn_id in known_ids)
    new_id_flags = [
        maybe_seen for txn_id, _, maybe_seen in results if txn_id not in known_ids
    ]
    assert sum(new_id_flags) <= 0.02 * len(new_id_flags) + 5


def test_full_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    ids_df = spark.range(400_000).selectExpr("id", "'TXN' || id AS transaction_id")
    id_filter = bloom.build_id_filter(ids_df.filter("id < 200000"))
    assert 16 * id_filter.count() <= 4 * 200_000
    matched_df = bloom.probe_id_filter(ids_df, id_filter).filter("maybe_seen")
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id < 200000)", "count_if(id >= 200000)"
    ).first()
    assert true_positives == 200_000 and false_positives < 0.015 * 200_000


def test_frequent_ids_include_all_heavy_hitters_and_exclude_rare_ids(
    spark, data_dir, feed
):
    results = to_sorted_tuples(queries.approx_frequent_ids(spark, data_dir))
    for field in ("transaction_id", "customer_id"):
        counts = Counter(filled(feed, field))
        total = counts.total()
        field_estimates = {
            value: (n, estimate)
            for name, value, n, estimate in results
            if name == field
        }
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= set(field_estimates)
        for value, reported in field_estimates.items():
            assert counts[value] >= 0.004 * total
            assert reported == (total, pytest.approx(counts[value], abs=total / 1000))


def test_frequent_values_stay_accurate_beyond_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 260 = 1 THEN 'less' ELSE string(id) END"
    df = spark.range(600_000).selectExpr(f"{value_expr} AS name")
    assert to_sorted_tuples(sketches.find_frequent_values(df, ["name"])) == [
        ("name", "often", 600_000, pytest.approx(3_000, abs=600))
    ]


def test_review_sample_draws_up_to_100_distinct_verdicts_per_status(
    spark, data_dir, feed
):
    status_counts = Counter(filled(feed, "quality_status"))
    columns = [*MESSAGE_KEY, "transaction_id", *VERDICT_SCHEMA]
    population = {
        (*(row[name] for name in columns), status_counts[row["quality_status"]])
        for row in feed
    }
    sample = queries.review_sample(spark, data_dir).toArrow()
    assert (
        set(to_sorted_tuples(sample)) <= population
        and len(set(to_sorted_tuples(sample))) == sample.num_rows
    )
    sample_counts = Counter(sample["quality_status"].to_pylist())
    assert sample_counts == {
        status: min(count, 100) for status, count in status_counts.items()
    }


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    silver_df = made_up.silver(spark, [{}] * 2_000)
    sample_df = sketches.sample_per_status(silver_df, 500)
    assert_same_rows(
        sample_df, sketches.sample_per_status(silver_df.repartition(3), 500)
    )
    assert to_sorted_tuples(sample_df) != to_sorted_tuples(
        sketches.sample_per_status(silver_df, 500, seed=1)
    )
    assert abs(sample_df.filter("msg_offset < 1000").count() - 250) < 5 * math.sqrt(125)
