"""Tests for input readers and atomic table writes."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from dqstream.errors import UnreadableInputError
from dqstream.operators.merges import known_ids_from_batches
from dqstream.schemas import BRONZE_SCHEMA, SILVER
from dqstream.sinks.known_ids import KnownIdStore
from dqstream.sinks.scratch import (
    ScratchSlot,
    materialize,
    materialize_summary,
    scratch_scope,
)
from dqstream.sinks.tables import AppendTable, CompactedLog, SnapshotTable
from dqstream.sources.feeds import KAFKA_COLUMN_MAPPING
from dqstream.sources.tables import load_messages, read_input, read_messages
from tests import made_up
from tests.support import assert_same_rows, to_sorted_tuples

BATCH_ID_SCHEMA = {"batch_id": "bigint"}


def batches(spark, *bounds: int):
    return spark.range(*bounds, numPartitions=1).toDF("batch_id")


def test_reopened_table_tracks_committed_batches(spark, folder):
    table = AppendTable(spark, folder, BATCH_ID_SCHEMA)
    assert not table.holds(0)
    table.append(batches(spark, 0, 3), last_batch_id=2)
    table.append(batches(spark, 3, 5), last_batch_id=4)
    table.append(batches(spark, -1, 0))

    reopened = AppendTable(spark, folder, BATCH_ID_SCHEMA)
    assert reopened.holds(4) and not reopened.holds(5)
    assert to_sorted_tuples(reopened.unwritten(batches(spark, 6))) == [(5,)]
    assert to_sorted_tuples(reopened.read_after(2)) == [(3,), (4,)]
    assert to_sorted_tuples(reopened.read_last_batch()) == [(4,)]
    assert_same_rows(
        spark.read.parquet(folder).select("batch_id"), batches(spark, -1, 5)
    )


def test_staged_and_failed_writes_are_not_visible_to_readers(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), BATCH_ID_SCHEMA)
    table.append(batches(spark, 1))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.append(spark.range(4).selectExpr("1 DIV (id - 3) AS batch_id"))
    assert [path.name for path in tmp_path.glob("[!_]*")] == ["commit=000000001"]
    table.stage(batches(spark, 5))
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_concurrent_writer_cannot_overwrite_commit(spark, folder):
    first_writer, second_writer = (
        AppendTable(spark, folder, BATCH_ID_SCHEMA) for _ in range(2)
    )
    first_writer.append(batches(spark, 1))
    with pytest.raises(FileExistsError):
        second_writer.append(batches(spark, 9))
    assert to_sorted_tuples(first_writer.read()) == [(0,)]


def test_snapshot_writer_prunes_only_its_own_old_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), BATCH_ID_SCHEMA).replace(batches(spark, 1))
    table = SnapshotTable(spark, str(tmp_path), BATCH_ID_SCHEMA)
    for _ in range(5):
        table.replace(table.read().selectExpr("batch_id + 1 AS batch_id"))
    assert sorted(int(path.name[-2:]) for path in tmp_path.iterdir()) == [1, 4, 5, 6]
    assert to_sorted_tuples(table.read()) == [(5,)]
    assert to_sorted_tuples(read_input(spark, str(tmp_path), BATCH_ID_SCHEMA)) == [(5,)]


def test_log_is_compacted_at_commit_threshold(spark, folder, monkeypatch):
    monkeypatch.setattr(CompactedLog, "fold_every", 3)
    for batch_id in range(4):
        log = CompactedLog(spark, folder, BATCH_ID_SCHEMA, lambda df: df.distinct())
        log.fold_if_due()
        log.append(batches(spark, batch_id + 1), batch_id)
    assert len(log.read().inputFiles()) == 2
    assert to_sorted_tuples(log.read()) == [(0,), (0,), (1,), (1,), (2,), (2,), (3,)]
    assert spark.read.parquet(folder).count() == 10


def test_compaction_rewrites_rows_once_per_level_and_deletes_superseded_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(CompactedLog, "fold_every", 2)
    rewritten_counts = []

    def count_and_coalesce(df):
        rewritten_counts.append(df.count())
        return df.coalesce(1)

    log = CompactedLog(spark, str(tmp_path), BATCH_ID_SCHEMA, count_and_coalesce)
    for batch_id in range(11):
        log.append(batches(spark, batch_id, batch_id + 1))
        log.fold_if_due()
    assert rewritten_counts == [2, 2, 4, 2, 2, 4, 8, 2]
    assert len(list(tmp_path.glob("_folded/*"))) == 2
    reopened_df = CompactedLog(
        spark, str(tmp_path), BATCH_ID_SCHEMA, count_and_coalesce
    ).read()
    assert (len(reopened_df.inputFiles()), to_sorted_tuples(reopened_df)) == (
        3,
        to_sorted_tuples(batches(spark, 11)),
    )


def test_compacted_segments_outside_time_range_are_skipped(spark, folder, monkeypatch):
    monkeypatch.setattr(CompactedLog, "fold_every", 2)
    log = CompactedLog(spark, folder, {"at": "timestamp"}, lambda df: df.coalesce(1))
    for micros in range(7):
        log.append(spark.sql(f"SELECT timestamp_micros({micros}) AS at"))
        log.fold_if_due()
    overlapping_df = log.read_overlapping("at", "at", 5, 9)
    assert (len(overlapping_df.inputFiles()), overlapping_df.count()) == (2, 2)
    assert log.read_overlapping("at", "at", 3, 4).count() == 2


def test_scratch_slot_outlives_scope_and_deletes_replaced_files(spark):
    slot, files = ScratchSlot(), []
    for _ in range(2):
        with scratch_scope(), slot.replacing():
            files += materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert [Path(uri.removeprefix("file://")).exists() for uri in files] == [
        False,
        True,
    ]


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        inner_file = materialize(spark.range(1)).inputFiles()[0]
    assert not Path(inner_file.removeprefix("file://")).exists()
    assert outer_df.count() == 1


@pytest.mark.parametrize("count", [0, 1_000, 1_001])
def test_materialize_summary_preserves_rows_regardless_of_size(spark, count):
    summary_df = materialize_summary(spark.range(count))
    assert_same_rows(summary_df, spark.range(count))
    assert summary_df.isLocal() == (count <= 1_000)


def test_read_input_accepts_kafka_column_names(spark, folder):
    silver_df = made_up.silver(spark, [{}])
    kafka_names = {
        internal_name: kafka_name
        for kafka_name, internal_name in KAFKA_COLUMN_MAPPING.items()
    }
    silver_df.withColumnsRenamed(kafka_names).write.parquet(f"{folder}/silver")
    assert_same_rows(read_input(spark, f"{folder}/silver", SILVER), silver_df)


def test_read_messages_accepts_feed_and_bronze_tables(spark, odd_dir):
    feed_df = read_messages(spark, f"{odd_dir}/txn_feed.parquet")
    assert_same_rows(feed_df, load_messages(spark, odd_dir).select(*BRONZE_SCHEMA))
    assert (
        read_messages(spark, f"{odd_dir}/bronze_archive.parquet").dtypes
        == feed_df.dtypes
    )


def test_invalid_input_raises_descriptive_error(spark, odd_dir, folder):
    with pytest.raises(UnreadableInputError, match="Cannot read"):
        read_input(spark, f"{folder}/nowhere", SILVER)
    with pytest.raises(UnreadableInputError, match="lacks quality_status"):
        read_input(spark, f"{odd_dir}/clean_transactions.parquet", SILVER)


def test_known_ids_are_consistent_across_append_and_merge(spark, folder):
    occurrences = [("a", 0), ("b", 0), (None, 0), ("b", 1), ("b", 2), ("c", 2)]
    feed_df = spark.createDataFrame(
        occurrences, "transaction_id string, batch_id bigint"
    )
    history_df = made_up.silver(
        spark, [{"transaction_id": txn_id} for txn_id in ("a", "a", "h", None)]
    )
    expected = [
        ("a", True, 0, 0),
        ("b", False, 0, 2),
        ("c", False, 2, 2),
        ("h", True, None, None),
    ]

    store = KnownIdStore(spark, folder)
    assert store.read().isEmpty()
    store.add_history(history_df)
    for batch_id in range(3):
        store.batches.append(
            known_ids_from_batches(feed_df.filter(feed_df.batch_id == batch_id)),
            batch_id,
        )
    assert to_sorted_tuples(store.read()) == expected
    store.batches.fold_every = 4
    store.merge(known_ids_from_batches(feed_df))
    assert not any("batches/commit=" in uri for uri in store.entries().inputFiles())
    assert to_sorted_tuples(KnownIdStore(spark, folder).read()) == expected


def test_merging_ids_writes_only_the_increment(spark, folder):
    store = KnownIdStore(spark, folder)
    for count in (5_000, 10, 10):
        ids_df = spark.range(count).selectExpr(
            "string(id) AS transaction_id", "0L AS batch_id"
        )
        store.merge(known_ids_from_batches(ids_df))
    assert spark.read.parquet(f"{folder}/batches").count() == 5_020
    assert store.read().count() == 5_000


def test_corrupt_id_store_raises_instead_of_dropping_ids(spark, tmp_path):
    KnownIdStore(spark, str(tmp_path)).add_history(made_up.silver(spark, [{}]))
    for path in tmp_path.rglob("*.parquet"):
        path.write_bytes(b"made-up damage")
    with pytest.raises((PySparkException, Py4JJavaError)):
        KnownIdStore(spark, str(tmp_path)).read().count()
