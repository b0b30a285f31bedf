"""Duplicate detection and other checks across messages that share an id.

A duplicate is a message whose id appeared in an earlier batch or an earlier run. Repeats within an
id's first batch are not duplicates, and null ids never match.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqstream.operators.ordering import top_n_per_key
from dqstream.operators.skew import SaltedJoin
from dqstream.schemas import MESSAGE_KEY

_ID_AND_BATCH = ["transaction_id", "batch_id"]
_IS_DUPLICATE = "in_history OR _first_batch_id < batch_id"
# Only message rows are salted, so an id that appears only in known_ids has no salts.
_HAS_ROWS = "salts.n_rows > 0"


def flag_shared_ids(
    df: DataFrame,
    *,
    sightings: DataFrame | None = None,
    known_ids: DataFrame | None = None,
    id_field: str = "transaction_id",
    identity: Iterable[str] = MESSAGE_KEY,
    few_ids: bool = False,
) -> DataFrame:
    """Add ``is_duplicate`` and ``in_history``, and propagate the model's anomaly flags.

    If ``df`` has a boolean ``is_anomaly``, also add ``ml_anomaly``: whether any row with the same
    batch and id is flagged. Both checks share one aggregation and one join, and only ids that
    affect some row's result are joined.

    Args:
        df: Rows with the id, ``batch_id`` and the ``identity`` columns.
        sightings: All id occurrences to check against, if they are a superset of ``df`` or are
            cheaper to compute. Ids that have only ever occurred once may be omitted.
        known_ids: Previously seen ids, with ``from_history`` and ``first_batch_id``.
        id_field: Name of the id column.
        identity: Columns that vary among rows with the same id, used for salting.
        few_ids: Whether the ids of all occurrences were measured to be small enough to broadcast.
    """
    salted_join = SaltedJoin(identity, few_ids)
    has_anomaly_column = "is_anomaly" in df.columns
    occurrences = (df if sightings is None else sightings).select(
        id_field,
        "batch_id",
        F.expr("batch_id AS first_batch_id"),
        F.expr("false AS from_history"),
        F.expr("is_anomaly" if has_anomaly_column else "false AS is_anomaly"),
        salted_join.bit().alias("salt"),
    )
    if known_ids is not None:
        prior_ids = known_ids.select(id_field, "first_batch_id", "from_history")
        occurrences = occurrences.unionByName(prior_ids, allowMissingColumns=True)
    occurrences = occurrences.filter(F.isnotnull(id_field))

    conditions = {"in_history": "in_history", "is_duplicate": _IS_DUPLICATE}
    if has_anomaly_column:
        joined = salted_join.attach(
            df,
            _duplicate_stats_per_batch(occurrences, id_field, salted_join),
            [id_field, "batch_id"],
        )
        conditions["ml_anomaly"] = (
            f"_flagged OR is_anomaly AND `{id_field}` IS NOT NULL"
        )
    else:
        joined = salted_join.attach(
            df, _duplicate_stats_per_id(occurrences, id_field, salted_join), [id_field]
        )
    flag_columns = {
        name: F.expr(f"({condition}) IS TRUE") for name, condition in conditions.items()
    }
    return joined.withColumns(flag_columns).drop("_first_batch_id", "_flagged")


def _duplicate_stats_per_id(
    occurrences: DataFrame, id_field: str, salted_join: SaltedJoin
) -> DataFrame:
    stats = occurrences.groupBy(id_field).agg(
        *_origin(salted_join), F.expr("max(batch_id) AS batch_id")
    )
    return stats.filter(f"{_HAS_ROWS} AND ({_IS_DUPLICATE})").drop("batch_id")


def _duplicate_stats_per_batch(
    occurrences: DataFrame, id_field: str, salted_join: SaltedJoin
) -> DataFrame:
    # Anomaly flags only propagate within a batch. The window runs over one row per id and batch.
    id_window = Window.partitionBy(id_field)
    id_aggregates = {"_first_batch_id": F.min, "in_history": F.bool_or}
    return (
        occurrences.groupBy(id_field, "batch_id")
        .agg(
            *_origin(salted_join),
            F.expr("bool_or(is_anomaly) AS _flagged"),
            F.expr("bool_and(is_anomaly) AS _unanimous"),
        )
        .withColumns(
            {
                name: agg_fn(name).over(id_window)
                for name, agg_fn in id_aggregates.items()
            }
        )
        .filter(f"{_HAS_ROWS} AND ({_IS_DUPLICATE} OR _flagged AND NOT _unanimous)")
        .drop("_unanimous")
    )


def _origin(salted_join: SaltedJoin) -> list[Column]:
    return [
        F.expr("min(first_batch_id) AS _first_batch_id"),
        F.expr("bool_or(from_history) AS in_history"),
        salted_join.used("salt"),
    ]


def explain_duplicates(df: DataFrame) -> DataFrame:
    """Add ``is_duplicate``, the id's ``first_batch_id``, and its ``batch_copies`` in this batch."""
    salted_join = SaltedJoin(MESSAGE_KEY)
    repeated_ids = (
        _count_by_id_and_batch(df, salted_join)
        .withColumn(
            "first_batch_id",
            F.min("batch_id").over(Window.partitionBy("transaction_id")),
        )
        .filter("batch_copies > 1 OR first_batch_id < batch_id")
    )
    has_id = F.isnotnull("transaction_id")
    return salted_join.attach(df, repeated_ids, _ID_AND_BATCH).withColumns(
        {
            "first_batch_id": F.when(
                has_id, F.expr("coalesce(first_batch_id, batch_id)")
            ),
            "batch_copies": F.when(has_id, F.expr("coalesce(batch_copies, 1L)")),
            "is_duplicate": F.expr("(first_batch_id < batch_id) IS TRUE"),
        }
    )


def flag_recent_duplicates(
    df: DataFrame, recent_ids: DataFrame, lookback: int
) -> DataFrame:
    """Add ``previous_batch_id`` and ``is_duplicate``, checking the previous ``lookback`` batch ids.

    ``recent_ids`` holds each tracked id with the last ``batch_id`` it appeared in before ``df``.
    """
    salted_join = SaltedJoin(MESSAGE_KEY)
    id_window = Window.partitionBy("transaction_id").orderBy("batch_id")
    repeated_ids = (
        _count_by_id_and_batch(df, salted_join)
        .unionByName(recent_ids, allowMissingColumns=True)
        .select(
            *_ID_AND_BATCH,
            "salts",
            F.lag("batch_id").over(id_window).alias("previous_batch_id"),
        )
        .filter(f"previous_batch_id >= batch_id - {lookback}")
    )
    joined = salted_join.attach(df, repeated_ids, _ID_AND_BATCH)
    return joined.withColumn("is_duplicate", F.isnotnull("previous_batch_id"))


def first_occurrences(df: DataFrame) -> DataFrame:
    """Return the earliest message for each non-null id."""
    arrival_order = ["batch_id", "msg_timestamp", *MESSAGE_KEY]
    with_id = df.filter("transaction_id IS NOT NULL")
    return top_n_per_key(with_id, ["transaction_id"], arrival_order, 1).drop("row_no")


def _count_by_id_and_batch(df: DataFrame, salted_join: SaltedJoin) -> DataFrame:
    # Pre-aggregate so that a window over even the hottest id only processes one row per batch.
    return (
        df.filter("transaction_id IS NOT NULL")
        .groupBy(*_ID_AND_BATCH)
        .agg(F.expr("count(*) AS batch_copies"), salted_join.used())
    )
