"""Tests for the output and idempotency of the batch jobs."""

from pathlib import Path

import pytest

from dqstream.errors import DataQualityError, ReconciliationError, UnreadableInputError
from dqstream.forest.detector import AnomalyDetector
from dqstream.forest.store import ModelStore
from dqstream.jobs import maintenance
from dqstream.jobs.reporting import refresh_reports
from dqstream.jobs.validation import (
    CLEAN,
    backfill_silver,
    split_quarantine,
    validate_stored,
)
from dqstream.operators.audits import find_missing_messages, require_same_messages
from dqstream.schemas import BRONZE_SCHEMA, QUALITY_RESULTS_SCHEMA, SILVER
from dqstream.sinks.tables import AppendTable, SnapshotTable
from dqstream.sources.replay import split_into_increments
from dqstream.sources.tables import load, load_messages, read_input, table_path
from tests.support import assert_same_rows, expected_table


@pytest.fixture
def silver(spark, odd_dir):
    return load(spark, odd_dir, "silver_history")


@pytest.fixture
def bronze(spark, odd_dir):
    return load(spark, odd_dir, "bronze_archive")


def test_revalidation_overwrites_quality_results(spark, odd_dir, folder):
    messages_df = load_messages(spark, odd_dir)
    validate_stored(messages_df.filter("batch_id = 0"), folder)
    validate_stored(messages_df, folder)
    expected = expected_table(odd_dir, "rule_verdicts").select(
        list(QUALITY_RESULTS_SCHEMA)
    )
    assert_same_rows(
        read_input(spark, f"{folder}/quality_results", QUALITY_RESULTS_SCHEMA), expected
    )


def test_clean_table_contains_each_valid_message_once(spark, odd_dir, folder):
    split_quarantine(load_messages(spark, odd_dir), folder)
    clean_df, quarantine_df = split_quarantine(load_messages(spark, odd_dir), folder)
    verdicts_df = spark.createDataFrame(expected_table(odd_dir, "rule_verdicts"))
    assert_same_rows(
        clean_df, verdicts_df.filter("quality_status = 'VALID'").select(*CLEAN)
    )
    assert len({Path(name).parent for name in quarantine_df.inputFiles()}) == 4


def test_reconciliation_detects_missing_duplicate_and_mismatched_messages(
    spark, odd_dir
):
    messages_df = load_messages(spark, odd_dir)
    require_same_messages(messages_df, messages_df.repartition(3))
    shifted_df = messages_df.withColumn("msg_offset", messages_df.msg_offset + 1)
    for written_df in (
        messages_df.offset(1),
        messages_df.union(messages_df.limit(1)),
        shifted_df,
    ):
        with pytest.raises(ReconciliationError):
            require_same_messages(messages_df, written_df)


def test_backfill_is_append_only_and_idempotent(spark, silver, bronze, folder):
    table = AppendTable(spark, folder, SILVER)
    table.append(silver)
    added_df = backfill_silver(bronze, table)
    assert backfill_silver(bronze, AppendTable(spark, folder, SILVER)).isEmpty()
    backfilled_df = read_input(spark, folder, SILVER)
    assert_same_rows(backfilled_df, silver.union(added_df))
    assert find_missing_messages(bronze, backfilled_df).isEmpty()


def test_compaction_deduplicates_and_partitions_by_date(spark, bronze, tmp_path):
    maintenance.compact_bronze(bronze, str(tmp_path))
    rerun_stats_df = maintenance.compact_bronze(
        read_input(spark, str(tmp_path), BRONZE_SCHEMA), str(tmp_path)
    )
    assert rerun_stats_df.filter("rows_before != rows_after").isEmpty()
    assert_same_rows(read_input(spark, str(tmp_path), BRONZE_SCHEMA), bronze.distinct())
    n_days = rerun_stats_df.select("msg_date").distinct().count()
    assert len(list(tmp_path.glob("version-*2/msg_date=*"))) == n_days


def test_replay_repair_quarantines_exactly_the_removed_rows(silver, folder):
    repaired_df, removed_df = maintenance.repair_replays(silver, folder)
    assert_same_rows(repaired_df.select(*SILVER).union(removed_df), silver)
    _, rerun_removed_df = maintenance.repair_replays(
        repaired_df.select(*SILVER), folder
    )
    assert rerun_removed_df.isEmpty()


def test_rescoring_changes_only_verdicts_and_is_idempotent(
    spark, odd_dir, silver, folder
):
    detector = AnomalyDetector(ModelStore(spark, odd_dir).load())
    target = SnapshotTable(spark, folder, SILVER)
    maintenance.rescore_silver(silver, detector, target)
    rescored_df = target.read()
    verdict_cols = ("quality_status", "quality_reason")
    assert_same_rows(rescored_df.drop(*verdict_cols), silver.drop(*verdict_cols))
    ineligible_filter = "(quality_status IN ('VALID', 'ANOMALY')) IS NOT TRUE"
    assert_same_rows(
        rescored_df.filter(ineligible_filter), silver.filter(ineligible_filter)
    )
    assert maintenance.rescore_silver(rescored_df, detector, target).isEmpty()
    assert_same_rows(target.read(), rescored_df)


def test_upserts_are_order_independent_and_idempotent(spark, odd_dir, silver, folder):
    early_df, middle_df, late_df = split_into_increments(
        load_messages(spark, odd_dir), 3
    )
    latest = maintenance.LatestTransactions(spark, folder)
    latest.add_messages(late_df)
    latest.add_history(silver.filter("msg_offset % 2 = 0"))
    latest.add_messages(early_df)
    latest.add_history(silver)
    latest.add_messages(middle_df.union(late_df))
    expected = expected_table(odd_dir, "latest_transaction_upsert")
    assert_same_rows(latest.read().select(*expected.schema.names), expected)


def test_upsert_writes_only_incoming_rows(spark, odd_dir, silver, folder):
    latest = maintenance.LatestTransactions(spark, folder)
    latest.add_history(silver)
    count_before = spark.read.parquet(folder).count()
    latest.add_messages(load_messages(spark, odd_dir).limit(20))
    assert 20 < count_before < spark.read.parquet(folder).count() <= count_before + 20


def test_reports_do_not_require_envelope_columns(spark, odd_dir, silver, folder):
    silver.select(*QUALITY_RESULTS_SCHEMA).write.parquet(f"{folder}/bare")
    metrics_path = table_path(odd_dir, "metrics_history")
    reports = refresh_reports(spark, f"{folder}/bare", metrics_path, folder)
    recent_df = reports.pop("report_recent_transactions").drop("row_no")
    assert_same_rows(recent_df, silver.select(*recent_df.columns))
    for name, report_df in reports.items():
        assert_same_rows(report_df, expected_table(odd_dir, name))


def test_refresh_publishes_reports_atomically(spark, odd_dir, tmp_path):
    silver_path, metrics_path = (
        table_path(odd_dir, name) for name in ("silver_history", "metrics_history")
    )
    reports_dir = tmp_path / "reports"
    with pytest.raises(UnreadableInputError):
        refresh_reports(spark, silver_path, f"{tmp_path}/nowhere", str(reports_dir))
    assert not reports_dir.exists()

    published = refresh_reports(spark, silver_path, metrics_path, str(reports_dir))
    assert len(published) == 6
    for name, report_df in published.items():
        assert_same_rows(report_df, expected_table(odd_dir, name))

    spark.read.parquet(metrics_path).write.parquet(f"{tmp_path}/damaged")
    (tmp_path / "damaged/z.parquet").write_bytes(b"made-up damage")
    with pytest.raises(DataQualityError, match="no report was replaced"):
        refresh_reports(spark, silver_path, f"{tmp_path}/damaged", str(reports_dir))
    assert [path.name for path in reports_dir.glob("[!_]*")] == ["version-000000001"]
