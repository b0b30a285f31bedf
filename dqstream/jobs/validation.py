"""Batch jobs that validate stored messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqstream import folders
from dqstream.forest.detector import AnomalyDetector
from dqstream.functions.quality import is_not_valid
from dqstream.operators.audits import (
    IngestedMessages,
    find_missing_messages,
    require_same_messages,
    split_candidate_matches,
)
from dqstream.operators.merges import known_ids_from_history
from dqstream.operators.parsing import parse_payloads
from dqstream.operators.rules import TRANSACTION_RULES, RuleSet
from dqstream.operators.skew import is_broadcastable_size
from dqstream.operators.validation import validate_messages
from dqstream.schemas import (
    BATCH_SCHEMA,
    BRONZE_SCHEMA,
    ENVELOPE_SCHEMA,
    MESSAGE_KEY,
    QUALITY_RESULTS_SCHEMA,
    SILVER,
    TRANSACTION_SCHEMA,
    VERDICT_SCHEMA,
)
from dqstream.session import configured
from dqstream.sinks.known_ids import KnownIdStore
from dqstream.sinks.scratch import materialize
from dqstream.sinks.tables import AppendTable, SnapshotTable, VersionedFolder
from dqstream.sources.tables import read_parquet

CLEAN = TRANSACTION_SCHEMA | ENVELOPE_SCHEMA
QUARANTINE = BRONZE_SCHEMA | VERDICT_SCHEMA

_ROUTES = ("clean", "quarantine")
# Keep one file writer open per status so tasks can skip the sort before writing.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def validate_stored(
    messages: DataFrame,
    folder: str,
    rules: RuleSet = TRANSACTION_RULES,
    detector: AnomalyDetector | None = None,
) -> DataFrame:
    """Overwrite ``silver`` and ``quality_results`` in ``folder``, and return the Silver rows."""
    spark = messages.sparkSession
    silver = SnapshotTable(spark, f"{folder}/silver", SILVER | BATCH_SCHEMA)
    silver.replace(validate_messages(messages, rules, detector=detector))
    SnapshotTable(spark, f"{folder}/quality_results", QUALITY_RESULTS_SCHEMA).replace(
        silver.read()
    )
    return silver.read()


def split_quarantine(
    messages: DataFrame, folder: str, rules: RuleSet = TRANSACTION_RULES
) -> tuple[DataFrame, DataFrame]:
    """Route valid messages to ``clean`` and all others, with their raw JSON, to ``quarantine``.

    Both tables are written in one pass, partitioned by status. They atomically replace the previous
    output only if together they contain every message exactly once. Returns the published tables.
    """
    spark = messages.sparkSession

    def read_outputs(version_path: str) -> tuple[DataFrame, DataFrame]:
        return (
            read_parquet(spark, CLEAN, f"{version_path}/clean"),
            read_parquet(spark, QUARANTINE, f"{version_path}/quarantine"),
        )

    routed = (
        validate_messages(messages, rules)
        .withColumn("raw_json", F.when(is_not_valid(), F.col("raw_json")))
        .select(*CLEAN | QUARANTINE)
        .withColumn("route", F.lit(list(_ROUTES))[is_not_valid().cast("int")])
    )
    target = VersionedFolder(spark, folder)
    with target.next_commit() as staging:
        with configured(spark, _CONCURRENT_WRITERS_CONF):
            routed.write.parquet(staging, partitionBy=["route", "quality_status"])
        for route in _ROUTES:
            folders.create_folder(spark, f"{staging}/route={route}")
            folders.rename(spark, f"{staging}/route={route}", f"{staging}/{route}")
        clean, quarantine = (
            table.select(*MESSAGE_KEY) for table in read_outputs(staging)
        )
        require_same_messages(messages, clean.union(quarantine))
    return read_outputs(target.commits[-1].path)


def backfill_silver(
    bronze: DataFrame,
    silver: AppendTable,
    rules: RuleSet = TRANSACTION_RULES,
    known_ids: KnownIdStore | None = None,
) -> DataFrame:
    """Validate Bronze messages missing from Silver, append them, and return the appended rows.

    They are treated as a single batch that follows everything in Silver, since batch ids from
    different ingestion runs do not reflect message order. The backfill is idempotent.

    If ``known_ids`` is given, the new ids are recorded as history for streams that use that store.
    """
    existing = silver.read()
    # Compare keys only. Silver may be much larger than Bronze, so prune it to Bronze's key range.
    keys = bronze.select(*MESSAGE_KEY).distinct()
    new_keys = materialize(
        find_missing_messages(keys, IngestedMessages(bronze).suspects(existing))
    )
    candidates, _ = split_candidate_matches(
        bronze.select(*ENVELOPE_SCHEMA, "raw_json"), new_keys
    )
    deduped = candidates.dropDuplicates(list(MESSAGE_KEY))
    new_messages = materialize(deduped.join(new_keys, list(MESSAGE_KEY), "left_semi"))
    txn_ids = parse_payloads(new_messages, ["transaction_id"]).select("transaction_id")
    n_rows, id_bytes = txn_ids.selectExpr(
        "count(*)", "sum(octet_length(transaction_id))"
    ).first()
    if not n_rows:
        return existing.limit(0)
    existing_ids = known_ids_from_history(existing)
    if is_broadcastable_size(n_rows, id_bytes or 0):
        existing_ids = existing_ids.join(
            F.broadcast(txn_ids), "transaction_id", "left_semi"
        )
    batch = new_messages.withColumn("batch_id", F.expr("bigint(NULL)"))
    validated = validate_messages(batch, rules, known_ids=existing_ids)
    staged = silver.stage(
        existing.limit(0).unionByName(validated, allowMissingColumns=True)
    )
    if known_ids:
        # Record ids first: once the rows are published, a retry would no longer see them as new.
        known_ids.add_history(read_parquet(silver.spark, silver.columns, staged.path))
    silver.publish(staged)
    return read_parquet(silver.spark, silver.columns, staged.path)
