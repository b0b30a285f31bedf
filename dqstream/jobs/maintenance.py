"""Table maintenance jobs. None of them modifies its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqstream.forest.detector import AnomalyDetector
from dqstream.functions.times import utc_date
from dqstream.operators import merges, repair
from dqstream.operators.audits import require_same_messages, split_candidate_matches
from dqstream.schemas import BRONZE_SCHEMA, MESSAGE_KEY, SILVER
from dqstream.sinks.scratch import materialize
from dqstream.sinks.tables import CompactedLog, SnapshotTable, VersionedFolder
from dqstream.sources.tables import read_parquet

DATED_BRONZE = BRONZE_SCHEMA | {"msg_date": "date"}
REPAIRED_SILVER = SILVER | {"n_copies": "bigint"}


def compact_bronze(bronze: DataFrame, folder: str) -> DataFrame:
    """Deduplicate Bronze and rewrite it as evenly sized files partitioned by UTC date.

    The new version is published only if no message is lost. Returns row counts before and after,
    the offset range and the payload size per date, topic and partition.
    """
    spark = bronze.sparkSession
    dated_bronze = bronze.withColumn("msg_date", utc_date("msg_timestamp"))
    target = VersionedFolder(spark, folder)
    with target.next_commit() as staging:
        (
            dated_bronze.repartitionByRange("msg_date", *MESSAGE_KEY)
            .distinct()
            .sortWithinPartitions("msg_date", *MESSAGE_KEY)
            .write.parquet(staging, partitionBy="msg_date")
        )
        source_keys = bronze.select(*MESSAGE_KEY).distinct()
        require_same_messages(source_keys, read_parquet(spark, DATED_BRONZE, staging))

    group_keys = ["msg_date", "topic", "msg_partition"]
    stats_before = dated_bronze.groupBy(*group_keys).agg(
        F.expr("count(*) AS rows_before")
    )
    stats_after = (
        read_parquet(spark, DATED_BRONZE, target.commits[-1].path)
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS rows_after"),
            F.expr("min(msg_offset) AS min_offset"),
            F.expr("max(msg_offset) AS max_offset"),
            F.expr("coalesce(sum(octet_length(raw_json)), 0) AS payload_bytes"),
        )
    )
    return stats_before.join(stats_after, group_keys)


def repair_replays(silver: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write Silver deduplicated by message key, along with a table of the removed rows.

    Duplicates are detected from the keys alone, and only their rows are shuffled. Returns both
    tables, read back from storage.
    """
    spark = silver.sparkSession
    duplicate_keys = silver.groupBy(*MESSAGE_KEY).count().filter("count > 1")
    candidates, unique = split_candidate_matches(silver, materialize(duplicate_keys))
    candidates = materialize(candidates)
    deduped = repair.deduplicate_messages(candidates)
    target = VersionedFolder(spark, folder)
    with target.next_commit() as staging:
        unique.selectExpr("*", "1L AS n_copies").union(deduped).write.parquet(
            f"{staging}/silver"
        )
        repair.get_dropped_duplicates(candidates, deduped).write.parquet(
            f"{staging}/removed"
        )
    version_path = target.commits[-1].path
    return (
        read_parquet(spark, REPAIRED_SILVER, f"{version_path}/silver"),
        read_parquet(spark, SILVER, f"{version_path}/removed"),
    )


def rescore_silver(
    silver: DataFrame, detector: AnomalyDetector, target: SnapshotTable
) -> DataFrame:
    """Rescore Silver with a new model, overwrite ``target``, and return rows with a new status."""
    rescored = repair.rescore(silver, detector)
    target.replace(rescored)
    return rescored.filter("quality_status != old_status")


class LatestTransactions:
    """A merge-on-read table of the latest valid version of each transaction.

    Each upsert appends the latest versions in its input; reads merge them per transaction.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.log = CompactedLog(
            spark, folder, merges.VERSIONS_SCHEMA, merges.merge_versions
        )

    def add_history(self, silver: DataFrame) -> None:
        """Upsert accepted Silver rows. All rows for a message must be passed in the same call."""
        self._append(merges.versions_from_history(silver))

    def add_messages(self, messages: DataFrame) -> None:
        """Upsert the valid ``messages``. An older version never overwrites a newer one."""
        self._append(merges.merge_versions(merges.versions_from_messages(messages)))

    def read(self) -> DataFrame:
        """Return the current version of each transaction with its upsert ``outcome``."""
        return merges.with_merge_outcome(merges.merge_versions(self.log.read()))

    def _append(self, versions: DataFrame) -> None:
        self.log.append(versions)
        self.log.fold_if_due()
