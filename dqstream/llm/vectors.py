"""Helpers shared by the two vector search implementations."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqstream.llm.arrays import from_lists
from dqstream.operators.ordering import top_n_per_key
from dqstream.session import get_shuffle_partitions

# Approximate number of queries a task holds in memory at a time.
QUERIES_PER_BLOCK = 1024


def finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector``, which is ``embedding`` cast to an array of doubles.

    Drops rows with a null id, a null or empty vector, or a null or non-finite component.
    """
    vectors = df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return vectors.filter(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & is_finite
    )


def deduplicate_queries(queries: DataFrame, dimension: int) -> DataFrame:
    """Filter queries to ``dimension`` and keep the lexicographically smallest per ``vec_id``."""
    valid_queries = queries.filter(F.size("vector") == dimension)
    return valid_queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common ``vector`` dimension (the largest on a tie) and its row count."""
    dimension_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    most_common = dimension_counts.orderBy(F.desc("count"), F.desc("length")).first()
    return tuple(most_common or (1, 0))


def to_matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix with one row per vector."""
    return from_lists(column)[0].reshape(-1, dimension)


def compare_by_tile(
    queries: DataFrame,
    entries: DataFrame,
    tile_keys: list[str],
    compare_fn: Callable,
    schema: str,
) -> DataFrame:
    """Cogroup queries and entries by tile and apply ``compare_fn`` to each pair of Arrow tables."""
    # Tiles are small but compute-heavy, so AQE must not coalesce their partitions by size.
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    query_groups, entry_groups = (
        df.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (queries, entries)
    )
    return query_groups.cogroup(entry_groups).applyInArrow(compare_fn, schema)


def top_k_per_query(candidates: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Merge per-task results into each query's top ``k``, ranked from 1; ties sort by id."""
    ranked = top_n_per_key(candidates, ["query_id"], [order_by, "vec_id"], k)
    return ranked.selectExpr(
        "query_id", "int(row_no) AS rank", *candidates.drop("query_id").columns
    )
