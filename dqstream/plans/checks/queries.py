"""Individual data quality checks and end-to-end validation of the stored feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqstream.forest.detector import AnomalyDetector
from dqstream.forest.store import ModelStore
from dqstream.jobs.validation import split_quarantine, validate_stored
from dqstream.operators import rule_files
from dqstream.operators.duplicates import explain_duplicates
from dqstream.operators.parsing import parse_payloads, with_schema_error
from dqstream.operators.repair import repair_invalid
from dqstream.operators.rules import RuleSet, apply_field_rules
from dqstream.operators.validation import validate_table
from dqstream.schemas import (
    MESSAGE_KEY,
    QUALITY_RESULTS_SCHEMA,
    TRANSACTION_SCHEMA,
    VERDICT_SCHEMA,
)
from dqstream.sinks.scratch import create_scratch_folder
from dqstream.sources.tables import load, load_messages, spread

EVENT_RULES = RuleSet(
    id_field="event_id",
    required_fields=("ts", "user_id", "event_type", "value", "props"),
    value_field="value",
    max_value=300.0,
    allowed_values={"event_type": ("click", "view", "purchase", "signup")},
)


def payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into seven typed fields, with nulls for unparseable values."""
    return parse_payloads(load_messages(spark, data_dir)).select(
        *MESSAGE_KEY, *TRANSACTION_SCHEMA
    )


def payload_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each message for schema errors: malformed JSON, missing keys or extra keys."""
    return with_schema_error(load_messages(spark, data_dir)).select(
        *MESSAGE_KEY, "schema_error"
    )


def field_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's field rule results before they are reduced to a single status."""
    return apply_field_rules(payload_parse(spark, data_dir)).drop(*TRANSACTION_SCHEMA)


def cross_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate messages, adding each ID's first batch and its count in the current batch."""
    parsed = parse_payloads(load_messages(spark, data_dir), ["transaction_id"])
    return explain_duplicates(parsed).select(
        *MESSAGE_KEY,
        "batch_id",
        "transaction_id",
        "first_batch_id",
        "batch_copies",
        "is_duplicate"
    )


def validate_feed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job with rules only, and return each message's status and reasons."""
    messages = spread(load_messages(spark, data_dir))
    silver = validate_stored(messages, create_scratch_folder(spark, "validation"))
    return silver.select(*QUALITY_RESULTS_SCHEMA, *MESSAGE_KEY)


def validate_feed_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the streaming Silver table using the batch job and the latest saved model."""
    detector = AnomalyDetector(ModelStore(spark, data_dir).load())
    messages = spread(load_messages(spark, data_dir))
    return validate_stored(
        messages, create_scratch_folder(spark, "validation"), detector=detector
    )


def rule_config_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each rule file into typed settings and flag whether it is valid."""
    return rule_files.parse_rule_files(load(spark, data_dir, "rule_configs")).drop(
        "valid_from"
    )


def validate_with_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message against the rule file in effect at its arrival time."""
    validated = rule_files.validate_with_rule_files(
        spread(load_messages(spark, data_dir)), load(spark, data_dir, "rule_configs")
    )
    return validated.select(*MESSAGE_KEY, "config_id", *VERDICT_SCHEMA)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages each rule file would move from one status to another."""
    return rule_files.compute_rule_file_impact(
        spread(load_messages(spark, data_dir)), load(spark, data_dir, "rule_configs")
    )


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route valid messages to a clean table, and return the quarantined messages."""
    output_dir = create_scratch_folder(spark, "quarantine")
    _, quarantine = split_quarantine(spread(load_messages(spark, data_dir)), output_dir)
    return quarantine.select(*MESSAGE_KEY, "batch_id", *VERDICT_SCHEMA, "raw_json")


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and revalidate invalid messages that have formatting errors."""
    return repair_invalid(spread(load_messages(spark, data_dir))).select(
        *MESSAGE_KEY,
        "transaction_id",
        "amount",
        "payment_method",
        "status",
        *VERDICT_SCHEMA
    )


def events_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the events table against its own rules, treating each day as a batch."""
    validated = validate_table(
        load(spark, data_dir, "events"), EVENT_RULES, F.to_date("ts")
    )
    return validated.select("event_id", "ts", *VERDICT_SCHEMA)
