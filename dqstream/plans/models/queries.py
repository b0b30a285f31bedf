"""Isolation Forest training, scoring and analysis."""

from pyspark.sql import DataFrame, SparkSession

from dqstream.forest import studies
from dqstream.forest.detector import AnomalyDetector
from dqstream.forest.patterns import fit_pattern_forest
from dqstream.forest.steps import leaf_ranges
from dqstream.forest.store import ModelStore
from dqstream.functions.quality import is_finite
from dqstream.operators.parsing import parse_payloads
from dqstream.schemas import MESSAGE_KEY
from dqstream.sinks.scratch import create_scratch_folder
from dqstream.sinks.tables import replace_table
from dqstream.sources.tables import load, load_messages, table_path

_PREDICTION_COLUMNS = ["score", "threshold", "is_anomaly"]


def forest_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's amount with the latest saved model's score and prediction."""
    predictions = (
        ModelStore(spark, data_dir).load().assess(_load_feed_amounts(spark, data_dir))
    )
    return predictions.drop("threshold")


def forest_anomalous_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that the latest saved model flags as anomalous in each batch."""
    parsed = parse_payloads(
        load_messages(spark, data_dir), ["transaction_id", "amount"]
    )
    return studies.anomalous_ids(ModelStore(spark, data_dir).load().assess(parsed))


def forest_leaf_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount range and path length of each leaf in the saved trees."""
    return leaf_ranges(ModelStore(spark, data_dir).load_versions().nodes).select(
        "model_id", "tree_no", "node_no", "lo", "hi", "depth", "path_length"
    )


def forest_anomaly_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of the amount ranges that each saved model flags as anomalous."""
    intervals = ModelStore(spark, data_dir).load_versions().intervals().drop("segment")
    return replace_table(intervals, create_scratch_folder(spark, "intervals"))


def forest_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictions of older and newer saved models on the feed."""
    versions = ModelStore(spark, data_dir).load_versions()
    return studies.compare_versions(_load_feed_amounts(spark, data_dir), versions)


def forest_multi_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest with added hour and customer mean amount features; score its training rows."""
    fit_result = fit_pattern_forest(load(spark, data_dir, "silver_history"))
    ModelStore(spark, create_scratch_folder(spark, "models")).save(fit_result.forest)
    return fit_result.assessed


def forest_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's Silver amounts with a forest trained on the preceding week."""
    return studies.rolling_backtest(load(spark, data_dir, "silver_history"))


def _load_feed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_payloads(load_messages(spark, data_dir), ["amount"]).select(
        *MESSAGE_KEY, "amount"
    )
