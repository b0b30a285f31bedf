"""Approximate aggregations using mergeable sketches, and stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqstream.functions.draws import RandomDraws
from dqstream.functions.quality import is_finite
from dqstream.operators.ordering import top_n_per_key
from dqstream.operators.skew import broadcast_summary_if_small
from dqstream.schemas import MESSAGE_KEY
from dqstream.sinks.scratch import materialize_summary

# 2^14 hashes make a sketch of at most 128 KB with a standard error of 0.8%.
_SKETCH_LG_NOM_ENTRIES = 14
_BLOCK_BITS = 9
# A KLL sketch of this size takes at most 400 KB and has a rank error of about 0.02%.
_QUANTILE_SKETCH_SIZE = 16_000
_SPLITS_PER_MERGE_GROUP = 256


def sketch_ids(parsed_df: DataFrame) -> DataFrame:
    """Build a theta sketch of transaction ids per batch. Duplicates do not affect the sketch."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    id_hash = F.expr("nvl2(transaction_id, xxhash64(transaction_id), NULL)")
    return _sketch_in_two_levels(
        parsed_df.select("batch_id", id_hash.alias("value")),
        "batch_id",
        F.theta_sketch_agg("value", _SKETCH_LG_NOM_ENTRIES),
        F.theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES),
    ).withColumnRenamed("n_values", "n_ids")


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate the per-batch and cumulative number of distinct ids.

    Batches are merged in blocks, each seeded with the union of all earlier blocks. A task
    therefore reads at most one sketch per block, or the sketches of a single block.
    """
    union_agg = F.theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES)
    batch_sketches = sketches.withColumn("block", F.shiftright("batch_id", _BLOCK_BITS))
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_sketches = (
        batch_sketches.groupBy("block")
        .agg(union_agg.alias("sketch"))
        .withColumn("sketch", union_agg.over(preceding_blocks))
    )
    running_union = union_agg.over(
        Window.partitionBy("block").orderBy(F.asc_nulls_first("batch_id"))
    )
    return (
        batch_sketches.unionByName(prefix_sketches, allowMissingColumns=True)
        .select(
            "batch_id",
            "n_ids",
            F.theta_sketch_estimate("sketch").alias("batch_distinct"),
            F.theta_sketch_estimate(running_union).alias("running_distinct"),
        )
        .filter("batch_id IS NOT NULL")
    )


def estimate_amount_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the finite amounts per status, with a rank error of about 0.02%."""
    finite_df = silver.filter("quality_status IS NOT NULL").filter(is_finite("amount"))
    sketches = _sketch_in_two_levels(
        finite_df.selectExpr("quality_status", "amount AS value"),
        "quality_status",
        F.kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE),
        F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE),
    )
    amounts = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    amount_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), amounts)
    return sketches.select(
        "*", F.explode(amount_by_percentile).alias("pct", "amount")
    ).selectExpr("quality_status", "pct", "n_values AS n_amounts", "amount")


def find_frequent_values(
    df: DataFrame, fields: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of each field's non-null rows.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the row count. It is
    sized to keep that below 10% of ``min_share``, and the threshold is lowered by the same margin:
    no frequent value is missed, and none below 80% of ``min_share`` is reported.
    """
    threshold = 0.9 * min_share
    n_counters = int(50 / min_share)
    sketches = _sketch_in_two_levels(
        df.unpivot([], list(fields), "field_name", "value").filter("value IS NOT NULL"),
        "field_name",
        F.expr(f"approx_top_k_accumulate(value, {n_counters})"),
        F.expr(f"approx_top_k_combine(sketch, {n_counters})"),
    )
    top_k_sql = f"approx_top_k_estimate(sketch, {int(2 / min_share)})"
    return (
        sketches.withColumnRenamed("n_values", "n_filled")
        .selectExpr(
            "field_name",
            "n_filled",
            f"inline({top_k_sql}) AS (id_value, estimated_messages)",
        )
        .filter(f"estimated_messages >= {threshold!r}D * n_filled")
        .select("field_name", "id_value", "n_filled", "estimated_messages")
    )


def sample_per_status(
    validated_df: DataFrame, sample_size: int = 100, seed: int = 42
) -> DataFrame:
    """Sample ``sample_size`` messages per status, adding each status's total as ``stratum_size``.

    ``validated_df`` is scanned twice: to count the strata, and to prefilter each by a random draw
    to a few times the sample size. The candidates with the lowest draws form the sample.
    """
    stratum_sizes = validated_df.groupBy("quality_status").agg(
        F.expr("count(*) AS stratum_size")
    )
    draw = RandomDraws(seed, *MESSAGE_KEY).fraction("sample")
    joined_df = validated_df.join(
        broadcast_summary_if_small(materialize_summary(stratum_sizes)), "quality_status"
    )
    # Oversample so that the probability of too few candidates is below 1e-50.
    candidates = joined_df.filter(draw * F.col("stratum_size") < 2 * sample_size + 250)
    sample_df = top_n_per_key(
        candidates, ["quality_status"], [draw, *MESSAGE_KEY], sample_size
    )
    return sample_df.select(*validated_df.columns, "stratum_size")


def _sketch_in_two_levels(
    df: DataFrame, key: str, sketch_agg: Column, merge_agg: Column
) -> DataFrame:
    """Aggregate ``value`` per key into a non-null count, ``n_values``, and a ``sketch``.

    Each input split is sketched map-side. The sketches are first merged in groups of a few hundred
    splits, so the final task for a key does not receive one from every split.
    """
    return (
        df.withColumn(
            "lane", F.expr(f"spark_partition_id() DIV {_SPLITS_PER_MERGE_GROUP}")
        )
        .groupBy(key, "lane")
        .agg(F.count("value").alias("n_values"), sketch_agg.alias("sketch"))
        .groupBy(key)
        .agg(F.sum("n_values").alias("n_values"), merge_agg.alias("sketch"))
    )
