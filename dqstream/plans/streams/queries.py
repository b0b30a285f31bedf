"""Queries that run the streaming jobs to completion against a replay of the stored feed.

A replay uses at least two micro-batches, or more if they would be too large for the cluster to
cache. Source batches are never split, and the results do not depend on how they are grouped.
"""

from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqstream import folders
from dqstream.forest.store import ModelStore
from dqstream.functions.quality import VALID
from dqstream.operators.rules import FOREST_ANOMALY
from dqstream.schemas import (
    BRONZE_SCHEMA,
    ENVELOPE_SCHEMA,
    MESSAGE_KEY,
    QUALITY_RESULTS_SCHEMA,
    SILVER,
    VERDICT_SCHEMA,
)
from dqstream.sinks.scratch import create_scratch_folder
from dqstream.sinks.tables import SnapshotTable
from dqstream.sources.replay import (
    MIN_MICRO_BATCHES,
    FeedReplay,
    get_balanced_split_points,
    select_alternate_batches,
    get_first_batch_split_point,
    get_halfway_split_point,
)
from dqstream.sources.tables import load, load_messages, read_parquet, table_path
from dqstream.streaming.base import FeedJob
from dqstream.streaming.dedupe import (
    TtlDuplicateDetectionJob,
    KeepFirstDeduplicationJob,
)
from dqstream.streaming.event_time import EventTimeQualityJob, LateMessageJob
from dqstream.streaming.landing import BronzeIngestionJob, ingest_to_bronze
from dqstream.streaming.monitors import (
    IDLE_PERIODS_SCHEMA,
    RunningKpiJob,
    ScoreAlertJob,
    monitor_idle_partitions,
)
from dqstream.streaming.patterns import CorrectionMatchJob, DefectBurstJob
from dqstream.streaming.rehearsal import simulate_pipeline

Job = TypeVar("Job", bound=FeedJob)


def monitor_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, validate and report in one run; return each message with the report results."""
    transactions = load(spark, data_dir, "clean_transactions")
    return simulate_pipeline(
        transactions, data_dir, create_scratch_folder(spark, "rehearsal")
    )


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw feed, and return the Bronze table."""
    replay = _create_replay(spark, data_dir)
    output_dir = create_scratch_folder(spark, "stream")
    replay.play(
        ingest_to_bronze(
            replay.stream(), f"{output_dir}/bronze", f"{output_dir}/checkpoint"
        )
    )
    return read_parquet(spark, BRONZE_SCHEMA, f"{output_dir}/bronze")


def bronze_gap_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a Bronze table that is missing every other batch, and flag the backfilled rows."""
    job = BronzeIngestionJob(spark, create_scratch_folder(spark, "stream"))
    existing_messages = select_alternate_batches(load_messages(spark, data_dir))
    last_batch_id = existing_messages.agg(F.max("batch_id")).first()[0] or 0
    job.bronze.append(existing_messages, last_batch_id)
    replay = _create_replay(spark, data_dir)
    replay.play(job.start(replay.stream().drop("batch_id")))
    is_backfilled = f"batch_id > {last_batch_id} AS refilled"
    return job.bronze.read().selectExpr(*ENVELOPE_SCHEMA, "raw_json", is_backfilled)


def stream_first_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first message for each transaction ID."""
    return _run_job(spark, data_dir, KeepFirstDeduplicationJob).delivered.read()


def stream_duplicates_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's duplicate flag, using a three-batch TTL for seen IDs."""
    return _run_job(spark, data_dir, TtlDuplicateDetectionJob).flags.read()


def stream_running_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative KPI counts after each batch."""
    return _run_job(spark, data_dir, RunningKpiJob).totals.read()


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that lag more than an hour behind the event times of earlier batches."""
    return _run_job(spark, data_dir, LateMessageJob).late.read()


def stream_event_time_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per event-time hour, counting late messages separately."""
    return _run_job(spark, data_dir, EventTimeQualityJob).hours.read()


def stream_score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which fewer than 75% of messages were valid."""
    return _run_job(spark, data_dir, ScoreAlertJob).alerts.read()


def stream_defect_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of three or more defective messages per sender, with a 30-minute session gap."""
    return _run_job(spark, data_dir, DefectBurstJob).bursts()


def stream_correction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid message and when a valid one with its ID followed within six hours."""
    return _run_job(spark, data_dir, CorrectionMatchJob).matches()


def stream_partition_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a partition was idle for more than an hour."""
    replay = _create_replay(spark, data_dir)
    output_dir = create_scratch_folder(spark, "stream")
    table = SnapshotTable(spark, f"{output_dir}/silences", IDLE_PERIODS_SCHEMA)
    replay.play(
        monitor_idle_partitions(replay.stream(), table, f"{output_dir}/checkpoint")
    )
    return table.read()


def _create_replay(spark: SparkSession, data_dir: str, **split_options) -> FeedReplay:
    return FeedReplay(spark, table_path(data_dir, "txn_feed"), **split_options)


def _run_job(
    spark: SparkSession, data_dir: str, job_class: type[Job], **options
) -> Job:
    job = job_class(spark, create_scratch_folder(spark, "stream"), **options)
    replay = _create_replay(spark, data_dir)
    replay.play(job.start(replay.stream()))
    return job
