"""Tests for streaming jobs across multiple micro-batches and restarts."""

import pytest
from dqstream.schemas import BRONZE_SCHEMA
from dqstream.sinks.tables import SnapshotTable
from dqstream.sources.feeds import read_parquet_stream
from dqstream.sources.replay import FeedReplay
from dqstream.sources.tables import load, read_parquet, table_path
from dqstream.streaming.dedupe import KeepFirstDeduplicationJob
from dqstream.streaming.event_time import LateMessageJob
from dqstream.streaming.landing import ingest_to_bronze
from dqstream.streaming.monitors import (
    IDLE_PERIODS_SCHEMA,
    RunningKpiJob,
    monitor_idle_partitions,
)
from tests.support import assert_same_rows, expected_table

SPLIT_POINTS = [1, 5]


def make_replay(spark, data_dir: str) -> FeedReplay:
    return FeedReplay(spark, table_path(data_dir, "txn_feed"), cuts=SPLIT_POINTS)


def test_restarted_bronze_ingestion_writes_no_duplicates(spark, odd_dir, folder):
    replay = make_replay(spark, odd_dir)
    for num_chunks in (1, None, None):
        replay.play(
            ingest_to_bronze(replay.stream(), f"{folder}/bronze", f"{folder}/cp"),
            num_chunks,
        )
    bronze_df = read_parquet(spark, BRONZE_SCHEMA, f"{folder}/bronze")
    assert_same_rows(bronze_df, expected_table(odd_dir, "stream_bronze_landing"))


def test_replay_supports_partitioned_feed(spark, odd_dir, folder):
    feed_df = load(spark, odd_dir, "txn_feed")
    feed_df.repartition(2).write.parquet(f"{folder}/feed", partitionBy="batch_id")
    replay = FeedReplay(spark, f"{folder}/feed/")
    job = KeepFirstDeduplicationJob(spark, folder)
    replay.play(job.start(replay.stream()))
    assert_same_rows(
        job.delivered.read(), expected_table(odd_dir, "stream_first_occurrence")
    )


def test_feed_exceeding_cache_limit_is_split_at_batch_boundaries(
    spark, odd_dir, folder, monkeypatch
):
    rows_per_core = 300 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "dqstream.sources.replay.MAX_CACHED_ROWS_PER_CORE", rows_per_core
    )
    replay = FeedReplay(spark, table_path(odd_dir, "txn_feed"))
    job = LateMessageJob(spark, folder)
    replay.play(job.start(replay.stream()))
    assert len(job.late.commits) > 2
    assert_same_rows(job.late.read(), expected_table(odd_dir, "stream_late_messages"))


def test_explicit_split_points_do_not_override_chunk_size_limit(
    spark, odd_dir, folder, monkeypatch
):
    rows_per_core = 100 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "dqstream.sources.replay.MAX_CACHED_ROWS_PER_CORE", rows_per_core
    )
    replay = FeedReplay(spark, table_path(odd_dir, "txn_feed"), cuts=[5])
    job = LateMessageJob(spark, folder)
    replay.play(job.start(replay.stream()), replay.deliveries_through(5))
    assert (len(job.late.commits) > 1, job.late.last_batch_id) == (True, 5)


def test_large_file_backlog_is_processed_in_chunks_of_complete_batches(
    spark, odd_dir, folder, monkeypatch
):
    monkeypatch.setattr("dqstream.streaming.base._MAX_CACHED_SPLITS_PER_CORE", 1 / 3)
    load(spark, odd_dir, "txn_feed").repartition(64).write.parquet(f"{folder}/inbox")
    job = RunningKpiJob(spark, folder)
    job.start(
        read_parquet_stream(spark, f"{folder}/inbox"), availableNow=True
    ).awaitTermination()
    assert len(job.totals.commits) > 1
    assert_same_rows(job.totals.read(), expected_table(odd_dir, "stream_running_kpis"))


def test_idle_periods_span_micro_batches_and_restarts(spark, odd_dir, folder):
    replay = make_replay(spark, odd_dir)
    for num_chunks in (1, None):
        table = SnapshotTable(spark, f"{folder}/silences", IDLE_PERIODS_SCHEMA)
        replay.play(
            monitor_idle_partitions(replay.stream(), table, f"{folder}/cp"), num_chunks
        )
    assert_same_rows(table.read(), expected_table(odd_dir, "stream_partition_silences"))
