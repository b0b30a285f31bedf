"""CLI commands for batch jobs over stored tables."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from functools import partial

from pyspark.sql import SparkSession

from dqstream.cli.options import add_command, add_rules_option, load_rules
from dqstream.errors import DataQualityError
from dqstream.forest.detector import AnomalyDetector
from dqstream.forest.store import ModelStore
from dqstream.forest.training import DEFAULT_PARAMS, ForestParams
from dqstream.jobs import maintenance
from dqstream.jobs.publishing import send_test_traffic
from dqstream.jobs.reporting import refresh_reports
from dqstream.jobs.training import train_model
from dqstream.jobs.validation import split_quarantine, validate_stored
from dqstream.operators.injection import FIRST_TRANSACTION_ID, generate_transactions
from dqstream.operators.reports import kpis
from dqstream.plans import catalog
from dqstream.schemas import BRONZE_SCHEMA, SILVER, TRANSACTION_SCHEMA
from dqstream.settings import read_settings
from dqstream.sinks.messages import send_to_broker, send_to_folder
from dqstream.sinks.tables import SnapshotTable
from dqstream.sources.feeds import DEFAULT_TOPIC
from dqstream.sources.tables import read_input, read_messages
from dqstream.streaming.validation import ValidationJob


def train(spark: SparkSession, options: Namespace) -> None:
    """Fit an Isolation Forest to the valid Silver amounts and save it as the latest model."""
    try:
        params = ForestParams(
            options.trees, options.sample, options.contamination, options.seed
        )
    except ValueError as error:
        raise DataQualityError(str(error)) from error
    result = train_model(spark, options.silver, options.models, params, options.per)
    if result.model_id is None:
        raise DataQualityError(f"{options.silver} has too few valid rows to train on")
    print(f"Saved model {result.model_id}")
    print(f"It flags {result.anomalies} of its {result.training_rows} training rows")


def score(spark: SparkSession, options: Namespace) -> None:
    """Classify the given amounts as anomalous or normal using the latest model."""
    detector = AnomalyDetector(ModelStore(spark, options.models).load())
    predictions = detector.are_anomalies(options.amounts, options.segment)
    for amount, is_anomaly in zip(options.amounts, predictions):
        print(amount, "anomaly" if is_anomaly else "normal")


def report(spark: SparkSession, options: Namespace) -> None:
    """Publish the six dashboard tables."""
    tables = refresh_reports(spark, options.silver, options.metrics, options.output)
    for name, table in tables.items():
        print(name)
        table.show(truncate=False)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish transactions as JSON messages, injecting defects at the rule file's rates."""
    settings = read_settings(spark, options.rules)
    if options.transactions:
        clean_df = read_input(spark, options.transactions, TRANSACTION_SCHEMA)
    else:
        clean_df = generate_transactions(
            spark, options.count, settings, options.seed, options.first
        )
    if options.kafka:
        send = partial(send_to_broker, servers=options.kafka, topic=options.topic)
    else:
        send = partial(send_to_folder, folder=options.lines)
    messages_df = send_test_traffic(clean_df, send, settings.rates, options.seed)
    messages_df.groupBy("issue").count().orderBy("issue").show()


def check(spark: SparkSession, options: Namespace) -> None:
    """Validate stored messages as a batch job, overwriting Silver and the quality results."""
    detector = (
        AnomalyDetector(ModelStore(spark, options.models).load())
        if options.models
        else None
    )
    messages_df = read_messages(spark, options.messages)
    kpis(
        validate_stored(
            messages_df, options.output, load_rules(spark, options), detector
        )
    ).show()


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Split stored messages into clean and quarantine tables."""
    messages_df = read_messages(spark, options.messages)
    clean_df, quarantined_df = split_quarantine(
        messages_df, options.output, load_rules(spark, options)
    )
    print(
        f"{clean_df.count()} messages are clean, {quarantined_df.count()} are in quarantine"
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a stopped validation stream's Silver table with missing archived messages."""
    job = ValidationJob(spark, options.output, rules=load_rules(spark, options))
    print(
        f"Added {job.backfill(read_input(spark, options.bronze, BRONZE_SCHEMA)).count()} rows"
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Write a deduplicated copy of Bronze, partitioned by day."""
    maintenance.compact_bronze(
        read_input(spark, options.bronze, BRONZE_SCHEMA), options.output
    ).show()


def repair(spark: SparkSession, options: Namespace) -> None:
    """Write a copy of Silver without the duplicate rows from replayed batches."""
    silver_df = read_input(spark, options.silver, SILVER)
    repaired_df, removed_df = maintenance.repair_replays(silver_df, options.output)
    print(f"Kept {repaired_df.count()} rows and set {removed_df.count()} aside")


def rescore(spark: SparkSession, options: Namespace) -> None:
    """Write a copy of Silver rescored with the latest model."""
    changed_df = maintenance.rescore_silver(
        read_input(spark, options.silver, SILVER),
        AnomalyDetector(ModelStore(spark, options.models).load()),
        SnapshotTable(spark, options.output, SILVER),
    )
    print(f"{changed_df.count()} rows changed their status")


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query over a folder of input tables."""
    result_df = catalog.get_all_queries()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


_PATH_HELP = {
    "messages": "a stored feed or a Bronze table",
    "bronze": "a Bronze table",
    "silver": "a Silver table",
    "metrics": "a metrics table",
    "models": "the folder of saved models",
    "output": "the folder to write to",
}


def add_commands(subparsers) -> None:
    """Register the batch subcommands."""

    def register(handler, *path_options: str) -> ArgumentParser:
        subparser = add_command(subparsers, handler)
        for name in path_options:
            subparser.add_argument(
                f"--{name}", required=True, metavar="PATH", help=_PATH_HELP[name]
            )
        return subparser

    _add_training_options(register(train, "silver", "models"))
    parser = register(score, "models")
    parser.add_argument("amounts", nargs="+", type=float, metavar="AMOUNT")
    parser.add_argument("--segment", help="which forest of a model trained with --per")
    register(report, "silver", "metrics", "output")
    _add_publishing_options(register(publish))

    parser = register(check, "messages", "output")
    parser.add_argument(
        "--models", metavar="PATH", help="also apply the newest model saved here"
    )
    add_rules_option(parser)
    add_rules_option(register(quarantine, "messages", "output"))
    add_rules_option(register(backfill, "bronze", "output"))
    register(compact, "bronze", "output")
    register(repair, "silver", "output")
    register(rescore, "silver", "models", "output")

    parser = register(query)
    parser.epilog, parser.formatter_class = (
        catalog.format_catalog(),
        RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=catalog.get_all_queries(), metavar="NAME", help="see below"
    )
    parser.add_argument(
        "data_dir", metavar="FOLDER", help="holds a NAME.parquet per input table"
    )
    parser.add_argument(
        "--output", metavar="PATH", help="write the result here as Parquet"
    )


def _add_training_options(parser: ArgumentParser) -> None:
    hyperparameters = {
        "trees": (DEFAULT_PARAMS.n_trees, "trees in the forest"),
        "sample": (DEFAULT_PARAMS.sample_size, "rows per tree"),
        "contamination": (
            DEFAULT_PARAMS.contamination,
            "share of the training rows to flag",
        ),
        "seed": (DEFAULT_PARAMS.seed, "seed of the samples and splits"),
    }
    for name, (default, help_text) in hyperparameters.items():
        parser.add_argument(
            f"--{name}",
            type=type(default),
            default=default,
            help=f"{help_text} ({default})",
        )
    parser.add_argument(
        "--per",
        choices=("payment_method", "location", "status"),
        help="fit a forest per value",
    )


def _add_publishing_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--transactions", metavar="PATH", help="send this table's rows"
    )
    source_group.add_argument(
        "--count", type=int, help="make up this many transactions"
    )
    sink_group = parser.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--kafka", metavar="SERVERS", help="send to a topic")
    sink_group.add_argument("--lines", metavar="FOLDER", help="write JSON-lines files")
    parser.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="the topic (default: %(default)s)"
    )
    parser.add_argument(
        "--rules", metavar="FILE", help="take rates, limits and lists from here"
    )
    parser.add_argument("--seed", type=int, default=42, help="seed of all draws (42)")
    parser.add_argument(
        "--first",
        type=int,
        default=FIRST_TRANSACTION_ID,
        help="first made-up id's number",
    )
