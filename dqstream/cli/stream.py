"""CLI commands for streaming jobs."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from dqstream.cli.options import add_command, add_rules_option, load_rules
from dqstream.errors import DataQualityError
from dqstream.schemas import SILVER
from dqstream.sinks.tables import SnapshotTable, Table
from dqstream.sources.feeds import (
    DEFAULT_TOPIC,
    read_kafka_stream,
    read_parquet_stream,
    read_jsonl_stream,
)
from dqstream.sources.tables import read_input
from dqstream.streaming.base import FeedJob
from dqstream.streaming.dedupe import (
    TtlDuplicateDetectionJob,
    KeepFirstDeduplicationJob,
)
from dqstream.streaming.event_time import EventTimeQualityJob, LateMessageJob
from dqstream.streaming.landing import BronzeIngestionJob
from dqstream.streaming.models import RetrainingJob
from dqstream.streaming.monitors import (
    IDLE_PERIODS_SCHEMA,
    RunningKpiJob,
    ScoreAlertJob,
    monitor_idle_partitions,
)
from dqstream.streaming.patterns import CorrectionMatchJob, DefectBurstJob
from dqstream.streaming.validation import ValidationJob

_MONITOR_JOBS = {
    "running-kpis": RunningKpiJob,
    "score-alerts": ScoreAlertJob,
    "event-time-quality": EventTimeQualityJob,
    "late-messages": LateMessageJob,
    "defect-bursts": DefectBurstJob,
    "corrections": CorrectionMatchJob,
    "first-occurrences": KeepFirstDeduplicationJob,
    "recent-duplicates": TtlDuplicateDetectionJob,
}
_IDLE_PARTITIONS_MONITOR = "partition-silences"
_MAX_DISPLAY_ROWS = 100


def validate(spark: SparkSession, options: Namespace) -> None:
    """Validate a message stream and write Bronze, Silver, quality results and metrics."""
    job_kwargs = {
        "model_folder": options.models,
        "rules": load_rules(spark, options),
        "preview_rows": options.preview,
        "require_model": options.require_model,
    }
    if options.retrain_every is None:
        job = ValidationJob(spark, options.output, **job_kwargs)
    elif options.models:
        job = RetrainingJob(
            spark, options.output, every_batches=options.retrain_every, **job_kwargs
        )
    else:
        raise DataQualityError("--retrain-every needs --models to save the models in")
    if options.history:
        job.adopt_history(read_input(spark, options.history, SILVER))

    def show_last_commit(table: Table) -> None:
        if table in (job.metrics, job.preview):
            table.read_last_commit().show(_MAX_DISPLAY_ROWS, truncate=False)

    job.listeners.append(show_last_commit)
    _run_job(job, _read_source_stream(spark, options), options)
    if options.retrain_every is not None:
        job.await_training()


def monitor(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that monitors the feed alongside validation."""
    messages_df = _read_source_stream(spark, options)
    if options.kind == _IDLE_PARTITIONS_MONITOR:
        table = SnapshotTable(spark, f"{options.output}/silences", IDLE_PERIODS_SCHEMA)
        checkpoint = options.checkpoint or f"{options.output}/checkpoint"
        monitor_idle_partitions(
            messages_df, table, checkpoint, **_trigger_options(options)
        ).awaitTermination()
        return
    _run_job(_MONITOR_JOBS[options.kind](spark, options.output), messages_df, options)


def land(spark: SparkSession, options: Namespace) -> None:
    """Ingest raw messages into Bronze. With a new checkpoint, only missing messages are added."""
    _run_job(
        BronzeIngestionJob(spark, options.output),
        _read_source_stream(spark, options).drop("batch_id"),
        options,
    )


def compact_outputs(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in a stopped validation stream's tables, in place."""
    ValidationJob(spark, options.output).compact()


def add_commands(subparsers) -> None:
    """Register the streaming subcommands."""
    parser = add_command(subparsers, validate)
    _add_stream_options(parser)
    add_rules_option(parser)
    parser.add_argument(
        "--models", metavar="FOLDER", help="use the newest model saved here"
    )
    parser.add_argument(
        "--require-model", action="store_true", help="fail if there is no model"
    )
    parser.add_argument(
        "--history", metavar="SILVER", help="start from earlier runs' rows and ids"
    )
    parser.add_argument(
        "--preview", type=int, default=0, metavar="N", help="show N rows per batch"
    )
    parser.add_argument(
        "--retrain-every",
        type=int,
        metavar="N",
        help="refit in the background every N batches",
    )

    parser = add_command(subparsers, monitor)
    parser.add_argument("kind", choices=[*_MONITOR_JOBS, _IDLE_PARTITIONS_MONITOR])
    _add_stream_options(parser)

    _add_stream_options(add_command(subparsers, land))

    parser = add_command(subparsers, compact_outputs)
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where the tables are"
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="read a topic from its latest offsets"
    )
    source_group.add_argument(
        "--lines", metavar="FOLDER", help="read JSON-lines files as they appear"
    )
    source_group.add_argument(
        "--feed", metavar="FOLDER", help="read Parquet files of stored messages"
    )
    parser.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="the topic (default: %(default)s)"
    )
    parser.add_argument(
        "--earliest", action="store_true", help="read the topic from its start"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where the tables go"
    )
    parser.add_argument(
        "--checkpoint", metavar="FOLDER", help="default: OUTPUT/checkpoint"
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--once", action="store_true", help="stop when the backlog is done"
    )
    trigger_group.add_argument(
        "--every", default="0 seconds", help="a micro-batch per, say, '1 minute'"
    )


def _read_source_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.kafka:
        starting_offsets = "earliest" if options.earliest else "latest"
        return read_kafka_stream(
            spark, options.kafka, options.topic, startingOffsets=starting_offsets
        )
    if options.lines:
        return read_jsonl_stream(spark, options.lines)
    return read_parquet_stream(spark, options.feed)


def _run_job(job: FeedJob, messages_df: DataFrame, options: Namespace) -> None:
    job.start(
        messages_df, options.checkpoint, **_trigger_options(options)
    ).awaitTermination()


def _trigger_options(options: Namespace) -> dict:
    return {"availableNow": True} if options.once else {"processingTime": options.every}
