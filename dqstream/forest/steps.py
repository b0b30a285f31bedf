"""Convert single-feature forests into range lookup tables.

With one feature, each leaf covers a value range, so a forest is a step function with at most one
step per leaf. Scoring becomes a range lookup in the JVM, with no tree traversal. Every window
partition here is bounded by one forest's node count, which is independent of the input size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A model is one forest, or one forest per segment of the data.
FOREST_KEY = ["model_id", "segment"]

_EULER_GAMMA = 0.5772156649
_DEPTH = "length(bin(node_no)) - 1"

# An in-order traversal alternates between leaves and the splits that separate them. Appending a 1
# to each binary node number and sorting lexicographically produces that order.
_INORDER_KEY = "bin(node_no) || '1' AS place"
_INORDER_WINDOW = "OVER (PARTITION BY model_id, segment, tree_no ORDER BY place)"
_LOWER_BOUND_WINDOW = "OVER (PARTITION BY model_id, segment ORDER BY lo)"


def _expected_depth(size: str) -> str:
    # Average path length of an unsuccessful search in a random binary search tree of this size.
    harmonic = f"ln({size} - 1) + {_EULER_GAMMA}D"
    return (
        f"CASE WHEN {size} > 2 THEN 2D * ({harmonic}) - 2D * ({size} - 1) / {size} "
        f"WHEN {size} = 2 THEN 1D ELSE 0D END"
    )


def with_path_length(nodes_df: DataFrame) -> DataFrame:
    """Add each node's ``depth`` and the ``path_length`` of a traversal ending at that node."""
    return nodes_df.selectExpr(
        "*",
        f"{_DEPTH} AS depth",
        f"{_DEPTH} + {_expected_depth('n_samples')} AS path_length",
    )


def anomaly_score(mean_path_length: str, sample_size: str) -> Column:
    """Convert a mean path length to an anomaly score in (0, 1]. Shorter paths score higher."""
    return F.expr(f"pow(2D, -({mean_path_length}) / {_expected_depth(sample_size)})")


def leaf_ranges(nodes_df: DataFrame) -> DataFrame:
    """Return each leaf with its range ``lo <= value < hi``. A null bound means unbounded."""
    bounds_df = nodes_df.selectExpr("*", _INORDER_KEY).selectExpr(
        "*",
        f"lag(split_value) {_INORDER_WINDOW} AS lo",
        f"lead(split_value) {_INORDER_WINDOW} AS hi",
    )
    return with_path_length(bounds_df.filter("is_leaf"))


def score_steps(nodes_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return the ranges between a forest's adjacent splits, with ``score`` and the model columns.

    The total path length is a running sum. It starts with each tree's leftmost leaf and changes at
    each split by the difference in path length between the two adjacent leaves.
    """
    # Decimal sums are exact, so ranges with the same path lengths get identical scores.
    path_length = f"{_DEPTH} + CAST({_expected_depth('n_samples')} AS decimal(17, 15))"
    prev_length = f"lag(length) {_INORDER_WINDOW}"
    next_length = f"lead(length) {_INORDER_WINDOW}"
    return (
        nodes_df.selectExpr(
            "*", _INORDER_KEY, f"CAST({path_length} AS decimal(18, 15)) AS length"
        )
        .repartition(*FOREST_KEY)
        .selectExpr(
            *FOREST_KEY,
            "if(is_leaf, NULL, split_value) AS lo",
            f"if(is_leaf, nvl2({prev_length}, NULL, length), {next_length} - {prev_length}) AS change",
        )
        .filter("change IS NOT NULL")
        .selectExpr(
            *FOREST_KEY,
            "lo",
            f"lead(lo) {_LOWER_BOUND_WINDOW} AS hi",
            f"lead(change) {_LOWER_BOUND_WINDOW} IS NULL AS is_last",
            f"sum(change) {_LOWER_BOUND_WINDOW} AS summed",
        )
        .filter("lo IS DISTINCT FROM hi OR is_last")
        .join(models_df, FOREST_KEY)
        .withColumn("score", anomaly_score("double(summed) / n_trees", "sample_size"))
    )


def anomaly_intervals(steps_df: DataFrame) -> DataFrame:
    """Merge adjacent ranges scoring above their forest's threshold, numbered in order from 1."""
    is_anomaly = "score > score_threshold"
    return (
        steps_df.selectExpr(
            *FOREST_KEY,
            "lo",
            f"{is_anomaly} AS flagged",
            f"lag({is_anomaly}) {_LOWER_BOUND_WINDOW} AS below",
        )
        .filter("flagged != (below IS TRUE)")
        .selectExpr(
            *FOREST_KEY,
            f"int(count_if(flagged) {_LOWER_BOUND_WINDOW}) AS interval_no",
            "lo",
            f"lead(lo) {_LOWER_BOUND_WINDOW} AS hi",
            "flagged",
        )
        .filter("flagged")
        .drop("flagged")
    )
