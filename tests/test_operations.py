"""Operational tests for compaction, backfills and end-to-end monitoring."""

from collections import Counter
from pathlib import Path

import pytest

from dqstream import folders
from dqstream.plans import catalog
from dqstream.schemas import BRONZE_SCHEMA
from dqstream.sinks.tables import CompactableTable
from dqstream.sources.replay import FeedReplay
from dqstream.sources.tables import load_messages, table_path
from dqstream.streaming.landing import BronzeIngestionJob
from tests import made_up
from tests.support import (
    assert_same_rows,
    expected_table,
    to_records,
    side_by_side,
    read_input_rows,
    to_sorted_tuples,
)

SCHEMA = {"batch_id": "bigint", "value": "int"}


@pytest.fixture(scope="module")
def outcome(request, spark, odd_dir):
    def run_query(name):
        return to_records(catalog.get_all_queries()[name](spark, odd_dir))

    with side_by_side(request, run_query) as get_result:
        yield get_result


@pytest.fixture(scope="module")
def statuses(odd_dir) -> Counter:
    return Counter(
        expected_table(odd_dir, "model_verdicts")["quality_status"].to_pylist()
    )


@pytest.fixture
def table(spark, folder) -> CompactableTable:
    """Create a table with one historical row and three batches of two identical rows each."""
    table = CompactableTable(spark, folder, SCHEMA)
    table.append(spark.sql("SELECT bigint(NULL) AS batch_id, 0 AS value"))
    for batch_id in range(3):
        table.append(
            spark.range(2).selectExpr(f"{batch_id}L AS batch_id", "1 AS value"),
            batch_id,
        )
    return table


def test_compaction_preserves_rows_last_batch_id_and_superseded_files(
    spark, table, folder
):
    original_rows = to_sorted_tuples(table.read())
    for _ in range(2):
        table.compact()
    reopened = CompactableTable(spark, folder, SCHEMA)
    assert to_sorted_tuples(spark.read.parquet(folder), *SCHEMA) == original_rows
    assert (len(reopened.read_after(None).inputFiles()), reopened.last_batch_id) == (
        1,
        2,
    )
    assert len(list(Path(folder).glob("_superseded/*"))) == 3


@pytest.mark.parametrize("renames", range(5))
def test_compaction_failure_at_any_rename_preserves_rows(
    spark, table, folder, monkeypatch, renames
):
    original_rows = to_sorted_tuples(table.read())
    remaining_renames = iter([folders.rename] * renames)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(folders, "rename", lambda *paths: next(remaining_renames)(*paths))
        table.compact()
    assert (
        to_sorted_tuples(CompactableTable(spark, folder, SCHEMA).read())
        == original_rows
    )


def test_compaction_skips_large_commits(table, monkeypatch):
    monkeypatch.setattr("dqstream.sinks.tables._FILE_BYTES", 100)
    original_commits = list(table.commits)
    table.compact()
    assert table.commits == original_commits


def test_backfill_is_idempotent(spark, odd_dir, folder):
    messages_df = load_messages(spark, odd_dir).select(*BRONZE_SCHEMA)
    BronzeIngestionJob(spark, folder).bronze.append(
        messages_df.filter("msg_offset % 3 = 0"), 11
    )
    replay = FeedReplay(spark, table_path(odd_dir, "txn_feed"))
    for checkpoint in ("first", "second"):
        job = BronzeIngestionJob(spark, folder)
        replay.play(
            job.start(replay.stream().drop("batch_id"), f"{folder}/{checkpoint}")
        )
        assert_same_rows(
            job.bronze.read().drop("batch_id"), messages_df.drop("batch_id")
        )


@pytest.mark.parametrize("name", ["monitor_end_to_end"])
def test_end_to_end_run_reports_verdicts_for_published_messages(
    outcome, odd_dir, tmp_path, name
):
    rows = sorted(outcome(name), key=lambda row: row["source_id"])
    batch_ids = [row["batch_id"] for row in rows]
    assert len(rows) == len(read_input_rows(odd_dir, "clean_transactions"))
    assert batch_ids == sorted(batch_ids) and len(set(batch_ids)) == 3

    feed = [
        made_up.make_envelope(
            offset, batch_id=row["batch_id"], msg_value=row["raw_json"].encode()
        )
        for offset, row in enumerate(rows)
    ]
    model_tables = {
        table: read_input_rows(odd_dir, table)
        for table in ("forest_models", "forest_nodes")
    }
    published_dir = made_up.write_tables(tmp_path, txn_feed=feed, **model_tables)
    expected = expected_table(published_dir, "model_verdicts")
    verdicts = [
        (offset, row["quality_status"], row["quality_reason"])
        for offset, row in enumerate(rows)
    ]
    assert verdicts == to_sorted_tuples(
        expected, "msg_offset", "quality_status", "quality_reason"
    )
    for row in rows:
        reported_rows = [
            record for record in rows if record["batch_id"] <= row["reported_batch_id"]
        ]
        problem_count = sum(
            record["quality_status"] != "VALID" for record in reported_rows
        )
        assert (row["trend_rows"], row["problem_rows"]) == (
            row["batch_id"] + 1,
            problem_count,
        )
        assert row["forest_rows"] == sum(
            "Forest" in record["quality_reason"] for record in reported_rows
        )
        assert row["reported_score"] == pytest.approx(
            100 - 100 * problem_count / len(reported_rows)
        )
