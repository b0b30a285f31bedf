"""Tests that job output is unaffected by mid-task failures, retries and input row order."""

from pyspark import TaskContext
from pyspark.sql import DataFrame
from dqstream.jobs.publishing import publish_test_feed
from dqstream.jobs.validation import validate_stored
from dqstream.sources.tables import load, load_messages
from tests.support import assert_same_rows, expected_table


def inject_task_failures(df: DataFrame) -> DataFrame:
    def reverse_and_fail_once(batches):
        for batch in batches:
            yield batch.take(list(reversed(range(len(batch)))))
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("A made-up loss of the executor")

    return df.repartition(3).mapInArrow(reverse_and_fail_once, df.schema)


def test_batch_validation_writes_each_message_once(spark, odd_dir, folder):
    silver_df = validate_stored(
        inject_task_failures(load_messages(spark, odd_dir)), folder
    )
    expected = expected_table(odd_dir, "validate_feed_rules")
    assert_same_rows(silver_df.select(*expected.schema.names), expected)


def test_defect_injection_is_deterministic_across_task_retries(spark, odd_dir, folder):
    clean_df = load(spark, odd_dir, "clean_transactions")
    assert_same_rows(
        publish_test_feed(inject_task_failures(clean_df), folder),
        publish_test_feed(clean_df, folder),
    )
