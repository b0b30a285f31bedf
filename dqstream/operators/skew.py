"""Broadcast, salted join and row replication helpers for handling data skew."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqstream.sinks.scratch import materialize

MAX_BROADCAST_BYTES = 100_000_000
# Approximate size of a row with a few numeric columns in a broadcast hash table.
_ESTIMATED_ROW_BYTES = 100
MAX_BROADCAST_ROWS = MAX_BROADCAST_BYTES // _ESTIMATED_ROW_BYTES

# A key's salts are stored as a bigint bitmask, which equals -1 when all bits are set.
_NUM_SALT_BUCKETS = 64
_ALL_SALTS = -1
_COPIES_PER_CHUNK = 10_000


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """Hint a broadcast for a narrow ``df`` if its row count bound allows, else a sort-merge join."""
    return F.broadcast(df) if most_rows <= MAX_BROADCAST_ROWS else df.hint("merge")


def is_broadcastable_size(n_rows: int, text_bytes: int) -> bool:
    """Return whether ``n_rows`` narrow rows with ``text_bytes`` of total text can be broadcast."""
    return n_rows * _ESTIMATED_ROW_BYTES + text_bytes <= MAX_BROADCAST_BYTES


def is_broadcastable_table(df: DataFrame) -> bool:
    """Return whether a flat, materialized table fits the broadcast limit, including its text."""
    return (
        df.select(_estimate_broadcast_bytes(df)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def _estimate_broadcast_bytes(df: DataFrame) -> Column:
    text_columns = [name for name, dtype in df.dtypes if dtype in ("string", "binary")]
    length_terms = "".join(
        f" + coalesce(octet_length(`{name}`), 0)" for name in text_columns
    )
    return F.expr(f"sum({_ESTIMATED_ROW_BYTES}L{length_terms})")


def broadcast_summary_if_small(summary: DataFrame) -> DataFrame:
    """Mark the result of ``materialize_summary`` for broadcast if it is small."""
    is_small = summary.isLocal() or is_broadcastable_table(summary)
    return F.broadcast(summary) if is_small else summary.hint("merge")


class SaltedJoin:
    """Joins per-key aggregates back to their source rows while avoiding partition skew.

    A window partitioned by the key would send all of a key's rows to one task. Aggregating
    instead lets Spark partially aggregate before the shuffle. If the result is small enough it is
    broadcast, and the source rows are not shuffled.

    Otherwise it is joined on the key plus a salt hashed from the ``identity`` columns. Each
    aggregate row tracks its key's salts in a bitmask and is replicated only for those salts, so a
    rare key costs no more than in a plain join. A key that uses every salt is considered hot. Hot
    keys are broadcast up to the size limit, highest row count first, and their rows are spread
    across all tasks. Both sides of the salted join are newly shuffled, which lets adaptive query
    execution split any remaining skewed partitions.

    Set ``few_keys`` only after verifying that the keys of all rows fit the broadcast limit. It
    skips materializing the aggregate and checking its size.
    """

    def __init__(self, identity: Iterable[str], few_keys: bool = False):
        self._few_keys = few_keys
        columns = ", ".join(f"`{name}`" for name in identity)
        self._hash = f"xxhash64({columns})"
        self._salt = f"pmod({self._hash}, {_NUM_SALT_BUCKETS})"

    def bit(self) -> Column:
        """Return a bitmask with only the bit for the row's salt set."""
        return F.expr(f"shiftleft(1L, int({self._salt}))")

    def used(self, bit_column: str | None = None) -> Column:
        """Build the ``salts`` aggregate required by ``attach``: ``bits`` and ``n_rows``.

        If only some of the aggregated rows have a salt, pass a column of ``bit()`` values as
        ``bit_column``.
        """
        mask = self.bit() if bit_column is None else F.col(bit_column)
        return F.struct(
            F.bit_or(mask).alias("bits"), F.count(mask).alias("n_rows")
        ).alias("salts")

    def attach(
        self, df: DataFrame, aggregates: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Compute and left-join ``aggregates``, which must have ``salts`` and one row per key."""
        lookup = aggregates if self._few_keys else materialize(aggregates)
        if self._few_keys or is_broadcastable_table(lookup):
            return df.join(F.broadcast(lookup.drop("salts")), list(keys), "left")
        return self._join_salted(df, lookup, list(keys))

    def _join_salted(
        self, df: DataFrame, aggregates: DataFrame, keys: list[str]
    ) -> DataFrame:
        values = F.struct(
            *(name for name in aggregates.columns if name not in (*keys, "salts"))
        )
        hot_keys = _select_hot_keys(aggregates).select(*keys, values.alias("_hot"))
        replicated = (
            aggregates.withColumn(
                "_salt", F.expr(f"explode(sequence(0L, {_NUM_SALT_BUCKETS - 1}L))")
            )
            .filter("getbit(salts.bits, int(_salt)) = 1")
            .select(*keys, "_salt", values.alias("_facts"))
        )
        # Rows matched by the broadcast join, or with a null join key, need no salted match.
        skip_match = " OR ".join(
            ["_hot IS NOT NULL", *(f"`{key}` IS NULL" for key in keys)]
        )
        return (
            df.join(F.broadcast(hot_keys), keys, "left")
            .withColumn(
                "_salt", F.expr(f"if({skip_match}, {self._hash}, {self._salt})")
            )
            .join(replicated.hint("merge"), [*keys, "_salt"], "left")
            .withColumn("_facts", F.coalesce("_hot", "_facts"))
            .select(*df.columns, "_facts.*")
        )


def _select_hot_keys(aggregates: DataFrame) -> DataFrame:
    """Select the hot keys with the highest row counts that together fit the broadcast limit."""
    hot_keys = aggregates.filter(f"salts.bits = {_ALL_SALTS}")
    count_bucket = F.floor(F.log2("salts.n_rows"))
    selected_buckets, total_bytes = [], 0
    for bucket, n_bytes in sorted(
        hot_keys.groupBy(count_bucket)
        .agg(_estimate_broadcast_bytes(hot_keys))
        .collect(),
        reverse=True,
    ):
        total_bytes += n_bytes
        if total_bytes <= MAX_BROADCAST_BYTES:
            selected_buckets.append(bucket)
    return hot_keys.filter(count_bucket.isin(selected_buckets))


def replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, numbering the copies from 0 in ``copy_no``.

    Rows with very high counts are first split into chunks and repartitioned to avoid skew.
    """
    single_chunk = df.filter(
        f"{count_column} BETWEEN 1 AND {_COPIES_PER_CHUNK}"
    ).selectExpr("*", "0L AS _start")
    multi_chunk = (
        df.filter(f"{count_column} > {_COPIES_PER_CHUNK}")
        .selectExpr(
            "*",
            f"explode(sequence(0L, {count_column} - 1, {_COPIES_PER_CHUNK}L)) AS _start",
        )
        .repartition(*df.columns, "_start")
    )
    copy_range = (
        f"sequence(_start, least(_start + {_COPIES_PER_CHUNK}, {count_column}) - 1)"
    )
    return (
        single_chunk.union(multi_chunk)
        .selectExpr("*", f"explode({copy_range}) AS copy_no")
        .drop("_start")
    )
