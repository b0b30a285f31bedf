"""Audits that detect messages lost or duplicated during ingestion."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqstream.errors import LostCheckpointError, ReconciliationError
from dqstream.functions.times import utc_date
from dqstream.operators.skew import broadcast_summary_if_small, is_broadcastable_table
from dqstream.schemas import MESSAGE_KEY
from dqstream.sinks.scratch import materialize, materialize_summary

# Offsets are compared within blocks of 2^12, then blocks of 2^24, then across the whole partition.
_BLOCK_BITS = (12, 24, None)
_PARTITION_KEY = ["topic", "msg_partition"]


def find_missing_messages(df: DataFrame, table: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose message key is not in ``table``."""
    return df.join(
        table.select(*MESSAGE_KEY).distinct(), list(MESSAGE_KEY), "left_anti"
    )


def split_candidate_matches(
    df: DataFrame, messages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``messages`` and the rest.

    If the stored table ``messages`` is too large to broadcast, its offsets are coarsened into
    blocks until they fit. Lost and replayed messages come in contiguous ranges, so this adds few
    false positives.
    """
    for bits in (0, 6, *_BLOCK_BITS[:-1]):
        offset_block = F.shiftright("msg_offset", bits).alias("offsets")
        blocks = messages.select(*_PARTITION_KEY, offset_block)
        blocks = blocks.distinct() if bits else blocks
        if is_broadcastable_table(blocks):
            block_keys = F.broadcast(blocks.select(F.struct("*").alias("_block")))
            in_block = F.struct(*_PARTITION_KEY, offset_block) == F.col("_block")
            return df.join(block_keys, in_block, "left_semi"), df.join(
                block_keys, in_block, "left_anti"
            )
    return df, df.limit(0)


class IngestedMessages:
    """Distinguishes new messages from those already ingested into a Bronze table."""

    def __init__(self, bronze: DataFrame):
        self._bronze = bronze
        offset_bounds = F.min("msg_offset").alias("_first"), F.max("msg_offset").alias(
            "_last"
        )
        self._spans = broadcast_summary_if_small(
            materialize_summary(bronze.groupBy(*_PARTITION_KEY).agg(*offset_bounds))
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return possible replays: rows within their partition's ingested offset range."""
        in_range = df.join(self._spans, _PARTITION_KEY).filter(
            "msg_offset BETWEEN _first AND _last"
        )
        return in_range.select(*df.columns)

    def drop_from(self, messages: DataFrame) -> DataFrame:
        """Drop already ingested messages. Bronze is read only if there are possible replays.

        A different payload at an ingested offset means the topic was recreated, and raises
        ``LostCheckpointError``.
        """
        min_offset, max_offset = (
            self.suspects(messages)
            .agg(F.min("msg_offset"), F.max("msg_offset"))
            .first()
        )
        if min_offset is None:
            return messages
        ingested = self._bronze.filter(
            F.col("msg_offset").between(min_offset, max_offset)
        )
        payload_hashes = ingested.select(
            *MESSAGE_KEY, F.xxhash64("raw_json").alias("_landed")
        )
        joined = messages.join(payload_hashes, list(MESSAGE_KEY), "left")
        unmatched = materialize(
            joined.filter("_landed IS DISTINCT FROM xxhash64(raw_json)")
        )
        if (
            conflicting_key := unmatched.filter("_landed IS NOT NULL")
            .select(*MESSAGE_KEY)
            .first()
        ):
            raise LostCheckpointError(
                f"Bronze holds another message under {tuple(conflicting_key)}. "
                "A topic that was made anew needs a new name or a new output folder."
            )
        return unmatched.select(*messages.columns)


def require_same_messages(
    expected: DataFrame, written: DataFrame, columns: Iterable[str] = MESSAGE_KEY
) -> None:
    """Raise unless both DataFrames hold the same multiset of messages, compared on ``columns``.

    Compares row counts and hash sums to avoid shuffling either side.
    """
    fingerprint = f"CAST(xxhash64({', '.join(columns)}) AS decimal(28))"
    count_diff, checksum_diff = (
        written.selectExpr("1L AS n", f"{fingerprint} AS fingerprint")
        .union(expected.selectExpr("-1L", f"-{fingerprint}"))
        .selectExpr("sum(n)", "sum(fingerprint)")
        .first()
    )
    if count_diff or checksum_diff:
        raise ReconciliationError(
            f"The messages written differ from the input ({count_diff:+} rows)"
        )


def offset_gaps(bronze: DataFrame) -> DataFrame:
    """Return every range of missing offsets between two stored messages of a partition.

    ``restarted`` flags gaps across which batch ids reset, which indicates a lost checkpoint. To
    avoid sorting a whole partition, gaps are found within blocks of offsets, and each block is
    then reduced to its endpoints for the next, coarser pass.
    """
    position_columns = ["msg_offset", "msg_timestamp", "batch_id"]
    ranges = (
        bronze.select(*_PARTITION_KEY, *position_columns)
        .distinct()
        .select(
            *_PARTITION_KEY,
            F.struct(*position_columns).alias("head"),
            F.struct(*position_columns).alias("tail"),
        )
    )
    adjacent_ranges = []
    for bits in _BLOCK_BITS:
        block = F.shiftright("head.msg_offset", bits) if bits else F.lit(0)
        block_window = Window.partitionBy(*_PARTITION_KEY, "block").orderBy(
            "head.msg_offset"
        )
        ranges = ranges.withColumn("block", block)
        adjacent_ranges.append(
            ranges.withColumn("following", F.lead("head").over(block_window))
        )
        ranges = ranges.groupBy(*_PARTITION_KEY, "block").agg(
            F.expr("min(head) AS head"), F.expr("max(tail) AS tail")
        )
    return (
        reduce(DataFrame.unionByName, adjacent_ranges)
        .filter("following.msg_offset - 1 > tail.msg_offset")
        .selectExpr(
            *_PARTITION_KEY,
            "tail.msg_offset + 1 AS first_missing",
            "following.msg_offset - 1 AS last_missing",
            "following.msg_offset - tail.msg_offset - 1 AS n_missing",
            "tail.msg_timestamp AS before_ts",
            "following.msg_timestamp AS after_ts",
            "following.batch_id < tail.batch_id AS restarted",
        )
    )


def reconcile(bronze: DataFrame, silver: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return Bronze and Silver row and message counts, and logged record counts, per UTC day.

    ``bronze_only`` and ``silver_only`` count messages absent from the other table across all days.
    """
    msg_date = utc_date("msg_timestamp").alias("msg_date")
    message_window = Window.partitionBy(*MESSAGE_KEY)
    combined = bronze.select(*MESSAGE_KEY, msg_date, F.expr("true AS in_bronze")).union(
        silver.select(*MESSAGE_KEY, msg_date, F.expr("false"))
    )
    table_counts = (
        combined.groupBy(*MESSAGE_KEY, "msg_date")
        .agg(
            F.expr("count_if(in_bronze) AS bronze"),
            F.expr("count_if(NOT in_bronze) AS silver"),
        )
        .withColumns(
            {
                f"{layer}_ever": F.sum(layer).over(message_window)
                for layer in ("bronze", "silver")
            }
        )
        .groupBy("msg_date")
        .agg(
            F.expr("sum(bronze) AS bronze_rows"),
            F.expr("count_if(bronze > 0) AS bronze_messages"),
            F.expr("sum(silver) AS silver_rows"),
            F.expr("count_if(silver > 0) AS silver_messages"),
            F.expr("count_if(silver_ever = 0) AS bronze_only"),
            F.expr("count_if(bronze_ever = 0) AS silver_only"),
        )
    )
    logged_counts = metrics.groupBy(
        utc_date(F.to_timestamp("metric_timestamp")).alias("msg_date")
    ).agg(F.expr("sum(total_records) AS logged_records"))
    return table_counts.join(logged_counts, "msg_date", "full").fillna(0)
