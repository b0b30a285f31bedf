"""Jobs that publish transactions as messages."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from dqstream.functions.payload import transaction_payload
from dqstream.operators.injection import inject_defects
from dqstream.session import run_concurrently
from dqstream.settings import parse_issue_rates, read_settings
from dqstream.sinks.messages import send_to_folder
from dqstream.sinks.scratch import materialize


def send_test_traffic(
    transactions: DataFrame,
    send: Callable[[DataFrame], object],
    rates: Mapping[str, float],
    seed: int = 42,
) -> DataFrame:
    """Inject defects into transactions at ``rates`` and pass the messages to ``send``.

    Duplicates are sent afterwards, since they can only be detected in a later batch. Returns the
    messages labeled with their injected ``issue``, which is not part of the payload.
    """
    messages = materialize(inject_defects(transactions, rates, seed))
    send(messages.filter("issue != 'duplicate'"))
    send(messages.filter("issue = 'duplicate'"))
    return messages


def publish_test_feed(
    transactions: DataFrame, folder: str, rule_file: str | None = None, seed: int = 42
) -> DataFrame:
    """Write test traffic to ``folder`` as JSON lines, using defect rates from a JSON rule file."""
    rates = read_settings(transactions.sparkSession, rule_file).rates
    return send_test_traffic(
        transactions, partial(send_to_folder, folder=folder), rates, seed
    )


def publish_per_rule_file(
    transactions: DataFrame, rule_files: DataFrame, folder: str, seed: int = 42
) -> DataFrame:
    """Publish all transactions for each rule file that defines rates, one subfolder per config id.

    Returns the ``expected_share`` and the ``n_messages`` sent per file and issue. Rule files are
    hand-edited and few in number, so each runs as a separate job.
    """

    def publish(config_id: int, rates: Mapping[str, float]) -> list[tuple]:
        send = partial(send_to_folder, folder=f"{folder}/config-{config_id}")
        messages = send_test_traffic(transactions, send, rates, seed)
        counts = dict(messages.groupBy("issue").count().collect())
        return [
            (config_id, issue, rate, counts.get(issue, 0))
            for issue, rate in rates.items()
        ]

    spark = transactions.sparkSession
    jobs = [
        partial(publish, rule_file.config_id, rates)
        for rule_file in rule_files.collect()
        if (rates := parse_issue_rates(rule_file.config_json))
    ]
    summary_rows = [
        row for job_rows in run_concurrently(spark, jobs) for row in job_rows
    ]
    schema = "config_id bigint, issue string, expected_share double, n_messages bigint"
    return spark.createDataFrame(summary_rows, schema)


def resend_transactions(transactions: DataFrame, folder: str) -> DataFrame:
    """Send transactions to ``folder`` as JSON lines, and return them with their ``raw_json``."""
    messages = transactions.withColumn("raw_json", transaction_payload())
    send_to_folder(messages, folder)
    return messages
