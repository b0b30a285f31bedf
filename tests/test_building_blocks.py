"""Tests for the ranking, lookup, salting and timestamp helpers used by the operators."""

import math
import random
from collections import Counter
from datetime import UTC, date, datetime
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from dqstream.functions import times
from dqstream.operators.audits import split_candidate_matches
from dqstream.operators.duplicates import flag_shared_ids
from dqstream.operators.ordering import (
    top_n_per_key,
    percentile_value,
    with_running_total,
)
from dqstream.operators.ranges import RangeIndex
from dqstream.operators.skew import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    replicate_rows,
    is_broadcastable_table,
)
from dqstream.session import configured
from tests.support import assert_same_tuples, physical_plan, to_sorted_tuples

# Make Spark plan queries on small tables as it would on large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def largest_task_share(df) -> float:
    rows_per_task = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_running_totals_and_percentiles_are_exact_across_range_partitions(spark):
    rng = random.Random(1)
    weights = {"hot": [rng.randrange(5) for _ in range(500)], "rare": [0, 2, 1]}
    rows = [
        (key, *pair) for key, counts in weights.items() for pair in enumerate(counts)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, value int, n bigint"
    )
    with configured(spark, LARGE_DATA_CONF):
        ranked_df = with_running_total(df, ["value"], "n", ["key"])
        totals = to_sorted_tuples(ranked_df, "key", "value", "running", "total")
        medians = dict(
            to_sorted_tuples(
                ranked_df.groupBy("key").agg(percentile_value("value", 50))
            )
        )
    for key, counts in weights.items():
        expected = [
            (key, *cumulative, sum(counts))
            for cumulative in enumerate(accumulate(counts))
        ]
        assert [row for row in totals if row[0] == key] == expected
        values = [value for value, count in enumerate(counts) for _ in range(count)]
        assert medians[key] == values[math.ceil(len(values) / 2) - 1]


def test_top_n_per_key_limits_rows_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], 2
    )
    assert "Partial" in physical_plan(top_df).rpartition("Exchange")[2]
    assert to_sorted_tuples(top_df) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]


def test_hot_key_does_not_skew_partitions(spark, nothing_fits_a_broadcast):
    df = spark.range(30_000).selectExpr(
        "id",
        "array('hot', NULL, string(id))[id % 3] AS transaction_id",
        "id DIV 15000 AS batch_id",
    )
    with configured(spark, LARGE_DATA_CONF):
        flagged_df = flag_shared_ids(df, identity=["id"])
        assert "SortMergeJoin" in physical_plan(flagged_df)
        assert largest_task_share(flagged_df) < 0.2
        assert flagged_df.where("is_duplicate").count() == 5_000


def test_hot_key_spans_all_partitions_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("dqstream.operators.skew.MAX_BROADCAST_BYTES", 1_000)
    df = spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id % 15000)) AS transaction_id",
        "id DIV 15000 AS batch_id",
    )
    with configured(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "100"}):
        flagged_df = flag_shared_ids(df, identity=["id"])
        result_pdf = flagged_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert result_pdf[result_pdf.transaction_id == "hot"].task.nunique() == 100
    assert sorted(result_pdf[result_pdf.is_duplicate].id) == list(range(15_000, 30_000))


def test_most_frequent_key_is_broadcast_when_hot_keys_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr("dqstream.operators.skew.MAX_BROADCAST_BYTES", 1_000)
    df = spark.range(60_000).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id % 40)) AS transaction_id",
        "id DIV 30000 AS batch_id",
    )
    with configured(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "100"}):
        flagged_df = flag_shared_ids(df, identity=["id"])
        result_pdf = flagged_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert result_pdf[result_pdf.transaction_id == "hot"].task.nunique() == 100
    assert result_pdf.is_duplicate.sum() == 30_000


def test_replicated_rows_are_uniquely_numbered_and_spread_across_partitions(spark):
    counts = {"none": 0, "one": 1, "run": 10_000, "hot": 200_001}
    with configured(spark, LARGE_DATA_CONF):
        replicated_df = replicate_rows(
            spark.createDataFrame(counts.items(), "key string, n bigint"), "n"
        )
        stats_df = replicated_df.groupBy("key").agg(
            F.count("*"), F.count_distinct("copy_no"), F.max("copy_no") + 1
        )
        assert to_sorted_tuples(stats_df) == sorted(
            (key, n, n, n) for key, n in counts.items() if n
        )
        assert largest_task_share(replicated_df) < 0.4


@pytest.mark.parametrize(
    ("extra", "join"), [(0, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_join_side_is_broadcast_only_within_row_limit(spark, extra, join):
    right_df = broadcast_if_small(spark.range(5), MAX_BROADCAST_ROWS + extra)
    assert join in physical_plan(spark.range(9).join(right_df, "id"))


def test_few_rows_with_long_strings_are_not_broadcastable(spark):
    assert is_broadcastable_table(
        spark.range(200).selectExpr("repeat('x', 1000) AS id")
    )
    assert not is_broadcastable_table(
        spark.range(200).selectExpr("repeat('x', 1000000) AS id")
    )


@pytest.mark.parametrize(
    "cuts", [[], [3.0], [-1e300, -2.0, 0.0, 5e-324, 1.0, 1.0 + 2**-52, 1e300]]
)
def test_range_lookup_matches_linear_scan(spark, cuts):
    ranges = [(i, *bounds) for i, bounds in enumerate(pairwise([None, *cuts, None]))]
    index = RangeIndex(spark.createDataFrame(ranges, "no int, lo double, hi double"))
    values = [
        -math.inf,
        math.inf,
        *cuts,
        *(math.nextafter(cut, -math.inf) for cut in cuts),
    ]
    df = spark.createDataFrame(
        [(value,) for value in (*values, None, math.nan)], "value double"
    )
    expected = [(value, sum(cut <= value for cut in cuts)) for value in values]
    result_df = index.attach(df, "value")
    assert_same_tuples(
        to_sorted_tuples(result_df), [*expected, (None, None), (math.nan, None)]
    )
    assert "NestedLoop" not in physical_plan(result_df)


@pytest.mark.parametrize(
    ("limit", "let_in"), [(10**6, 5_000), (10**4, 5_056), (-1, 50_000)]
)
def test_candidate_matches_are_split_without_shuffle(spark, monkeypatch, limit, let_in):
    monkeypatch.setattr("dqstream.operators.skew.MAX_BROADCAST_BYTES", limit)
    df = spark.range(50_000).selectExpr(
        "'t' AS topic", "0 AS msg_partition", "id AS msg_offset"
    )
    candidates_df, unmatched_df = split_candidate_matches(
        df, df.where("msg_offset < 5000")
    )
    assert to_sorted_tuples(candidates_df, "msg_offset") == [
        (offset,) for offset in range(let_in)
    ]
    assert unmatched_df.count() == 50_000 - let_in
    assert "SortMergeJoin" not in physical_plan(unmatched_df)


def test_timestamps_are_truncated_and_formatted_in_utc(spark):
    instant = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    df = spark.range(1).selectExpr("timestamp_micros(-1) AS at")
    time_fns = [times.utc_date, times.hour_of_day, times.hour_start, times.iso_text]
    assert to_sorted_tuples(df.select(*(fn(F.col("at")) for fn in time_fns))) == [
        (
            date(1969, 12, 31),
            23,
            datetime(1969, 12, 31, 23, tzinfo=UTC),
            instant.isoformat(),
        )
    ]


def test_only_complete_valid_timestamps_are_parsed(spark):
    valid = [
        "2024-02-29T23:59:59Z",
        "2025-01-01T00:00:00.5-18:00",
        "1582-10-10T01:02:03+05:45",
    ]
    suffixes = [
        "00:00:00",
        "24:00:00Z",
        "00:00:60Z",
        "00:00:00+18:01",
        "00:00:00.1234567Z",
        "00:00Z",
    ]
    invalid = [
        None,
        "2025-02-29T00:00:00Z",
        f"{valid[0]}\n",
        *(f"2025-01-01T{suffix}" for suffix in suffixes),
    ]
    df = spark.createDataFrame([(text,) for text in valid + invalid], "text string")
    parsed = dict(
        to_sorted_tuples(df.select("text", times.parse_instant(F.col("text"))))
    )
    assert parsed == {
        text: datetime.fromisoformat(text) for text in valid
    } | dict.fromkeys(invalid)
