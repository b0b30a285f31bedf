"""Merge logic for incrementally updated tables.

Each merge is associative, commutative and idempotent, so increments can be applied in any order or
grouping, and replayed. Each is an aggregation, so a hot id is reduced map-side before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqstream.functions.quality import ANOMALY, VALID
from dqstream.operators.ordering import top_n_per_key
from dqstream.operators.rules import is_invalid
from dqstream.operators.validation import apply_stateless_checks
from dqstream.schemas import ENVELOPE_SCHEMA, MESSAGE_KEY, TRANSACTION_SCHEMA

KNOWN_IDS_SCHEMA = {
    "transaction_id": "string",
    "from_history": "boolean",
    "first_batch_id": "bigint",
    "last_batch_id": "bigint",
}
VERSIONS_SCHEMA = (
    TRANSACTION_SCHEMA
    | ENVELOPE_SCHEMA
    | {"from_feed": "boolean", "had_history": "boolean"}
)

_RECENCY_COLUMNS = ["msg_timestamp", *MESSAGE_KEY]


def known_ids_from_history(silver: DataFrame) -> DataFrame:
    """Return ``KNOWN_IDS_SCHEMA`` entries for rows from earlier runs, regardless of status."""
    return silver.filter("transaction_id IS NOT NULL").selectExpr(
        "transaction_id",
        "true AS from_history",
        "bigint(NULL) AS first_batch_id",
        "bigint(NULL) AS last_batch_id",
    )


def known_ids_from_batches(parsed: DataFrame) -> DataFrame:
    """Return ``KNOWN_IDS_SCHEMA`` entries for parsed messages, including invalid ones."""
    return parsed.filter("transaction_id IS NOT NULL").selectExpr(
        "transaction_id",
        "false AS from_history",
        "batch_id AS first_batch_id",
        "batch_id AS last_batch_id",
    )


def merge_ids(entries: DataFrame) -> DataFrame:
    """Aggregate ``KNOWN_IDS_SCHEMA`` entries to one row per id."""
    return entries.groupBy("transaction_id").agg(
        F.expr("bool_or(from_history) AS from_history"),
        F.expr("min(first_batch_id) AS first_batch_id"),
        F.expr("max(last_batch_id) AS last_batch_id"),
    )


def versions_from_history(silver: DataFrame) -> DataFrame:
    """Return the latest accepted Silver row for each transaction, in ``VERSIONS_SCHEMA``."""
    accepted = silver.filter(
        f"transaction_id IS NOT NULL AND quality_status IN ('{VALID}', '{ANOMALY}')"
    )
    order_by = [
        *map(F.desc, _RECENCY_COLUMNS),
        *map(F.asc_nulls_last, TRANSACTION_SCHEMA),
    ]
    return top_n_per_key(accepted, ["transaction_id"], order_by, 1).selectExpr(
        *TRANSACTION_SCHEMA,
        *ENVELOPE_SCHEMA,
        "false AS from_feed",
        "true AS had_history",
    )


def versions_from_messages(messages: DataFrame) -> DataFrame:
    """Return valid messages, including duplicates and high amounts, in ``VERSIONS_SCHEMA``."""
    valid = apply_stateless_checks(messages).filter(~is_invalid())
    return valid.selectExpr(
        *TRANSACTION_SCHEMA,
        *ENVELOPE_SCHEMA,
        "true AS from_feed",
        "false AS had_history",
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest version of each transaction by arrival order, preferring the feed on ties."""
    sort_columns = [*_RECENCY_COLUMNS, "from_feed"]
    value_columns = [name for name in TRANSACTION_SCHEMA if name != "transaction_id"]
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.max(F.struct(*sort_columns, *value_columns)).alias("winner"),
            F.expr("bool_or(had_history) AS had_history"),
        )
        .select("transaction_id", "winner.*", "had_history")
    )


def with_merge_outcome(latest: DataFrame) -> DataFrame:
    """Add ``outcome``: whether the upsert kept, updated or inserted each transaction."""
    outcome_sql = "if(NOT from_feed, 'kept', if(had_history, 'updated', 'inserted'))"
    return latest.withColumn("outcome", F.expr(outcome_sql))
