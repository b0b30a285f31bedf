"""Exact ranks and percentiles for datasets too large to sort in a single task."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqstream.sinks.scratch import materialize


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``weight``, and ``total``, its sum per key.

    ``keys`` and ``order_by`` together must uniquely identify a row, so aggregate duplicate values
    into counts first. Rows are range-partitioned; each partition is summed independently and offset
    by the totals of the preceding ones. Cross-partition windows only see one row per partition.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    key_window = Window.partitionBy(*keys)
    partition_offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            "_range",
            (
                F.sum("_weight").over(key_window.orderBy("_range")) - F.col("_weight")
            ).alias("_shift"),
            F.sum("_weight").over(key_window).alias("total"),
        )
    )
    partition_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    return (
        partitioned.withColumn("running", F.sum(weight).over(partition_window))
        .join(partition_offsets, [*keys, "_range"])
        .withColumn("running", F.expr("running + _shift"))
        .drop("_range", "_shift")
    )


def value_at_rank(value_sql: str, rank_sql: str) -> Column:
    """Return an aggregate over ``with_running_total`` output for the value at a 1-based rank."""
    return F.expr(f"min({value_sql}) FILTER (WHERE running >= {rank_sql})")


def percentile_value(value_sql: str, percent: int) -> Column:
    """Return an aggregate over ``with_running_total`` output for the nearest-rank percentile."""
    return value_at_rank(value_sql, f"greatest((total * {percent} + 99) DIV 100, 1)")


def nulls_last_key(columns: Iterable[str]) -> Column:
    """Build a struct sort key that orders by ``columns`` ascending, with nulls last."""
    return F.expr(f"struct({', '.join(f'{name} IS NULL, {name}' for name in columns)})")


def top_n_per_key(
    df: DataFrame, keys: Iterable[str], order_by: Iterable[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``row_no``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark also applies the
    limit before the shuffle, so a hot key sends only ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked = df.withColumn("row_no", row_number).filter(f"row_no <= {n}")
    return ranked.withColumn("row_no", F.expr("bigint(row_no)"))
