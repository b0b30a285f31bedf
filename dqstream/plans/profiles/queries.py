"""Data profiling queries for diagnosing quality issues in the feed."""

from pyspark.sql import DataFrame, SparkSession

from dqstream.forest.detector import AnomalyDetector
from dqstream.forest.store import ModelStore
from dqstream.operators import profiling
from dqstream.operators.validation import validate_messages
from dqstream.sources.tables import load, load_messages, spread


def check_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per combination of failed checks, including the latest model's check."""
    detector = AnomalyDetector(ModelStore(spark, data_dir).load())
    validated = validate_messages(
        spread(load_messages(spark, data_dir)), detector=detector
    )
    return profiling.count_check_overlap(validated)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected payload keys in each batch."""
    return profiling.detect_schema_drift(load_messages(spark, data_dir))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null, mistyped, blank and populated values per field and batch."""
    return profiling.compute_field_completeness(load_messages(spark, data_dir))


def invalid_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequently rejected values each for payment method and status."""
    return profiling.top_rejected_values(load_messages(spark, data_dir))


def repeated_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs and the fields on which their messages conflict."""
    return profiling.find_id_conflicts(load_messages(spark, data_dir))


def event_time_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-time lag per batch, and count transactions with no valid event time."""
    return profiling.compute_event_time_lag(load_messages(spark, data_dir))
