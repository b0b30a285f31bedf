"""Queries that generate messages from stored transactions."""

from pyspark.sql import DataFrame, SparkSession

from dqstream.jobs.publishing import (
    publish_per_rule_file,
    publish_test_feed,
    resend_transactions,
)
from dqstream.operators.injection import compute_detection_recall, inject_defects
from dqstream.schemas import MESSAGE_KEY
from dqstream.sinks.scratch import materialize, create_scratch_folder
from dqstream.sources.tables import load


def publish_defective_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean transactions with injected defects, and return them with defect labels."""
    transactions = load(spark, data_dir, "clean_transactions")
    return publish_test_feed(transactions, create_scratch_folder(spark, "outbox"))


def publish_with_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean transactions using each rule file's defect rates, and count the defects."""
    return publish_per_rule_file(
        load(spark, data_dir, "clean_transactions"),
        load(spark, data_dir, "rule_configs"),
        create_scratch_folder(spark, "outbox"),
    )


def defect_detection_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the statuses that validation assigns to each type of injected defect."""
    messages = inject_defects(load(spark, data_dir, "clean_transactions"))
    return compute_detection_recall(materialize(messages))


def transactions_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the Silver transactions, and return their JSON payloads."""
    silver = load(spark, data_dir, "silver_history")
    messages = resend_transactions(silver, create_scratch_folder(spark, "outbox"))
    return messages.select(*MESSAGE_KEY, "transaction_id", "raw_json")
