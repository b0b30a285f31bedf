"""Tests for physical plan structure and the non-broadcast plans used for large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import StreamingQuery

from dqstream.operators.validation import validate_messages
from dqstream.plans import catalog
from dqstream.session import configured
from dqstream.sources.tables import load_messages
from tests.support import assert_same_rows, expected_table, physical_plan

QUERIES = catalog.get_all_queries()
SHUFFLE_PATTERN = re.compile(r"(?<!Broadcast)Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "payload_parse",
        "payload_schema_check",
        "field_rule_flags",
        "forest_score_feed",
        "report_forest_anomalies",
        "report_problem_transactions",
        "report_recent_transactions",
    ],
)
def test_row_level_queries_do_not_shuffle(spark, odd_dir, name):
    assert not SHUFFLE_PATTERN.search(physical_plan(QUERIES[name](spark, odd_dir)))


def test_validation_does_not_shuffle_with_few_duplicate_ids(spark, odd_dir):
    assert not SHUFFLE_PATTERN.search(
        physical_plan(validate_messages(load_messages(spark, odd_dir)))
    )


def test_filtering_verdicts_does_not_reparse_json(spark, odd_dir):
    verdicts_df = validate_messages(load_messages(spark, odd_dir))
    filtered_df = verdicts_df.filter("quality_status = 'INVALID' AND amount > 0")
    assert physical_plan(filtered_df).count("from_json") == physical_plan(
        verdicts_df
    ).count("from_json")


def test_reports_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = physical_plan(QUERIES["report_status_distribution"](spark, odd_dir))
    assert "PushedFilters: [IsNotNull(quality_status)]" in plan
    assert "ReadSchema: struct<quality_status:string>" in plan


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the formatted plan of each Parquet write, including each operator's input columns."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(writer, *args, **kwargs):
        explain = writer._spark._jvm.PythonSQLUtils.explainString
        plans.append(explain(writer._df._jdf.queryExecution(), "formatted"))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    return plans


def count_column_shuffles(column: str, plan: str) -> int:
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))


@pytest.mark.parametrize("name", ["approx_amount_quantiles", "approx_frequent_ids"])
def test_sketches_are_built_per_split_and_merged_in_two_stages(spark, odd_dir, name):
    plan = physical_plan(QUERIES[name](spark, odd_dir))
    assert ("Coalesce" in plan, len(SHUFFLE_PATTERN.findall(plan))) == (False, 2)


def test_quarantine_split_runs_in_one_pass_without_caching(
    spark, odd_dir, written_plans
):
    QUERIES["quarantine_split"](spark, odd_dir)
    (routing_plan,) = (plan for plan in written_plans if "quality_reason" in plan)
    assert "InMemoryRelation" not in routing_plan


def test_compaction_shuffles_payloads_once(spark, odd_dir, written_plans):
    QUERIES["bronze_compaction"](spark, odd_dir)
    assert [count_column_shuffles("raw_json", plan) for plan in written_plans] == [1]


def test_backfill_shuffles_only_missing_payloads(spark, odd_dir, written_plans):
    QUERIES["bronze_backfill"](spark, odd_dir)
    (fetch_plan,) = (
        plan
        for plan in written_plans
        if "bronze_archive" in plan and "raw_json" in plan
    )
    assert re.search(
        r"Exchange .*\n(.*(Sort|Aggregate).*\n)*.*BroadcastHashJoin LeftSemi",
        fetch_plan,
    )


def test_repair_limits_full_table_shuffle_to_key_columns(spark, odd_dir, written_plans):
    QUERIES["silver_replay_repair"](spark, odd_dir)
    count_plan, fetch_plan, rewrite_plan = (
        plan for plan in written_plans if "silver_history" in plan
    )
    assert "customer_id" not in count_plan
    assert not SHUFFLE_PATTERN.search(fetch_plan)
    assert re.search(
        r"Union.*\n.*Project.*\n.*BroadcastHashJoin LeftAnti", rewrite_plan
    )


@pytest.mark.parametrize("name", ["stream_bronze_landing", "stream_first_occurrence"])
def test_feed_replay_spans_multiple_triggers(spark, small_dir, monkeypatch, name):
    triggers, original_stop = [], StreamingQuery.stop

    def record_triggers(query):
        triggers.extend(
            progress for progress in query.recentProgress if progress.numInputRows
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_triggers)
    QUERIES[name](spark, small_dir)
    assert len(triggers) == 2


@pytest.mark.parametrize(("chosen", "used"), [(None, "false"), ("true", "true")])
def test_micro_batch_cache_is_compressed_only_when_configured(
    spark, odd_dir, monkeypatch, chosen, used
):
    config_key = "spark.sql.inMemoryColumnarStorage.compressed"
    observed_values = set()

    def record_config(_, batch):
        observed_values.add(batch.rows.sparkSession.conf.get(config_key))

    monkeypatch.setattr(
        "dqstream.streaming.event_time.LateMessageJob.process", record_config
    )
    with configured(spark, {config_key: "true"}):
        if chosen is None:
            spark.conf.unset(config_key)
        QUERIES["stream_late_messages"](spark, odd_dir)
    assert observed_values == {used}


@pytest.mark.parametrize(
    "name",
    [
        "silver_replay_repair",
        "validate_with_configs",
        "validate_feed_with_model",
        "cross_batch_duplicates",
        "repeated_id_conflicts",
        "events_rule_check",
        "bronze_backfill",
        "stream_duplicates_with_expiry",
        "stream_correction_match",
    ],
)
def test_results_are_the_same_without_broadcasts(
    spark, odd_dir, nothing_fits_a_broadcast, name
):
    assert_same_rows(QUERIES[name](spark, odd_dir), expected_table(odd_dir, name))
