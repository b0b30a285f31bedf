"""Audit and repair queries for the stored tables. Jobs write to copies, never to the originals."""

from pyspark.sql import DataFrame, SparkSession

from dqstream.forest.detector import AnomalyDetector
from dqstream.forest.store import ModelStore
from dqstream.jobs import maintenance
from dqstream.jobs.validation import backfill_silver
from dqstream.operators import audits
from dqstream.operators.merges import known_ids_from_batches
from dqstream.operators.parsing import parse_payloads
from dqstream.schemas import MESSAGE_KEY, SILVER, TRANSACTION_SCHEMA, VERDICT_SCHEMA
from dqstream.sinks.known_ids import KnownIdStore
from dqstream.sinks.scratch import create_scratch_folder
from dqstream.sinks.tables import AppendTable, SnapshotTable
from dqstream.sources.replay import split_into_increments
from dqstream.sources.tables import load, load_messages, spread


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Silver with the archived messages it is missing, and return the added rows."""
    silver = AppendTable(spark, create_scratch_folder(spark, "silver"), SILVER)
    silver.append(load(spark, data_dir, "silver_history"))
    return backfill_silver(load(spark, data_dir, "bronze_archive"), silver)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the Bronze archive, and return its size per day and partition before and after."""
    bronze = load(spark, data_dir, "bronze_archive")
    return maintenance.compact_bronze(bronze, create_scratch_folder(spark, "bronze"))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the Bronze archive."""
    return audits.offset_gaps(load(spark, data_dir, "bronze_archive"))


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze, Silver and the metrics log by day."""
    return audits.reconcile(
        load(spark, data_dir, "bronze_archive"),
        load(spark, data_dir, "silver_history"),
        load(spark, data_dir, "metrics_history"),
    )


def silver_replay_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver without the duplicate rows written by replayed batches."""
    silver = load(spark, data_dir, "silver_history")
    repaired, _ = maintenance.repair_replays(
        silver, create_scratch_folder(spark, "silver")
    )
    return repaired


def silver_rescore_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore Silver with the latest saved model, and return the rows whose status changed."""
    changed = maintenance.rescore_silver(
        load(spark, data_dir, "silver_history"),
        AnomalyDetector(ModelStore(spark, data_dir).load()),
        SnapshotTable(spark, create_scratch_folder(spark, "silver"), SILVER),
    )
    return changed.select(
        *MESSAGE_KEY, "transaction_id", "amount", "old_status", *VERDICT_SCHEMA
    )


def seen_ids_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known ids after loading the history and merging the feed in two increments."""
    store = KnownIdStore(spark, create_scratch_folder(spark, "known-ids"))
    store.add_history(load(spark, data_dir, "silver_history"))
    for messages in split_into_increments(load_messages(spark, data_dir), 2):
        store.merge(
            known_ids_from_batches(parse_payloads(messages, ["transaction_id"]))
        )
    return store.read()


def latest_transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in two increments, and return each transaction's latest valid version."""
    latest = maintenance.LatestTransactions(
        spark, create_scratch_folder(spark, "latest")
    )
    latest.add_history(load(spark, data_dir, "silver_history"))
    for messages in split_into_increments(load_messages(spark, data_dir), 2):
        latest.add_messages(spread(messages))
    return latest.read().select(*TRANSACTION_SCHEMA, "msg_timestamp", "outcome")
