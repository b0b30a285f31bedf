"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqstream.operators import bloom, sketches
from dqstream.operators.parsing import parse_payloads
from dqstream.operators.validation import validate_messages
from dqstream.schemas import MESSAGE_KEY, VERDICT_SCHEMA
from dqstream.sinks.scratch import materialize, create_scratch_folder
from dqstream.sinks.tables import replace_table
from dqstream.sources.tables import load, load_messages, spread


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct ID counts from sketches saved for each batch."""
    parsed = parse_payloads(load_messages(spark, data_dir), ["transaction_id"])
    id_sketches = replace_table(
        sketches.sketch_ids(parsed), create_scratch_folder(spark, "id-sketches")
    )
    return sketches.estimate_distinct_ids(id_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the Silver amounts per status."""
    return sketches.estimate_amount_quantiles(load(spark, data_dir, "silver_history"))


def approx_duplicate_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed's IDs against a saved Bloom filter of the IDs in Silver."""
    id_filter = bloom.build_id_filter(load(spark, data_dir, "silver_history"))
    id_counts = (
        parse_payloads(load_messages(spark, data_dir), ["transaction_id"])
        .filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(F.expr("count(*) AS n_messages"))
    )
    return bloom.probe_id_filter(
        id_counts, replace_table(id_filter, create_scratch_folder(spark, "id-filter"))
    )


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction and customer IDs that appear in at least 0.5% of messages."""
    fields = ["transaction_id", "customer_id"]
    return sketches.find_frequent_values(
        parse_payloads(load_messages(spark, data_dir), fields), fields
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 random messages per status for manual review of the validation results."""
    validated = validate_messages(spread(load_messages(spark, data_dir)))
    return sketches.sample_per_status(
        materialize(validated.select(*MESSAGE_KEY, "transaction_id", *VERDICT_SCHEMA))
    )
