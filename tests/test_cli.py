"""Tests for the CLI commands, in the order a new user would run them."""

import pytest

from dqstream.cli import main
from dqstream.plans import catalog
from dqstream.schemas import SILVER
from dqstream.session import configured
from dqstream.sources.tables import load, read_input
from dqstream.streaming.monitors import IDLE_PERIODS_SCHEMA
from tests.support import assert_same_rows, expected_table, to_sorted_tuples


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, status: int = 0) -> str:
        assert main(command.split()) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    # Commands set the session time zone to UTC, so restore the test time zone afterwards.
    with configured(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield run_command


def test_end_to_end_from_generated_traffic_to_model_and_reports(spark, run, folder):
    validate_cmd = f"validate --lines {folder}/in --output {folder} --models {folder}/models --once"
    assert "schema_violation" in run(f"publish --count 500 --lines {folder}/in")
    assert "quality_score" in run(validate_cmd)
    assert "Saved model 1" in run(
        f"train --silver {folder}/silver --models {folder}/models"
    )
    assert "1000000.0 anomaly" in run(f"score --models {folder}/models 1e6")

    run(f"publish --count 500 --first 10401 --lines {folder}/in")
    assert "quality_reason" in run(f"{validate_cmd} --preview 5")
    run(f"compact-outputs --output {folder}")
    silver_df = spark.read.parquet(f"{folder}/silver")
    assert len(silver_df.inputFiles()) == 1
    assert to_sorted_tuples(silver_df.groupBy("batch_id", "model_id").count()) == [
        (0, None, 500),
        (1, 1, 500),
    ]
    assert 95 <= silver_df.filter("quality_status = 'DUPLICATE'").count() <= 110

    output = run(
        f"report --silver {folder}/silver --metrics {folder}/metrics --output {folder}/out"
    )
    assert "|1000 " in output and "Isolation Forest anomaly" in output
    assert "Added 0 rows" in run(f"backfill --bronze {folder}/bronze --output {folder}")

    run(f"monitor running-kpis --lines {folder}/in --output {folder}/kpis --once")
    assert to_sorted_tuples(
        spark.read.parquet(f"{folder}/kpis/totals"), "total_records"
    ) == [(1000,)]
    run(f"land --lines {folder}/in --output {folder}/landed --once")
    assert spark.read.parquet(f"{folder}/landed/bronze").count() == 1000


def test_monitor_streams_messages_from_directory(spark, run, odd_dir, folder):
    load(spark, odd_dir, "txn_feed").repartition(3).write.parquet(f"{folder}/in")
    run(f"monitor partition-silences --feed {folder}/in --output {folder} --once")
    idle_periods_df = read_input(spark, f"{folder}/silences", IDLE_PERIODS_SCHEMA)
    assert_same_rows(
        idle_periods_df, expected_table(odd_dir, "stream_partition_silences")
    )


def test_catalog_query_prints_or_writes_results(spark, run, odd_dir, folder):
    assert "total_records" in run(f"query report_kpis {odd_dir}")
    run(f"query report_kpis {odd_dir} --output {folder}/kpis")
    assert_same_rows(
        spark.read.parquet(f"{folder}/kpis"), expected_table(odd_dir, "report_kpis")
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        query.__doc__ in help_text for query in catalog.get_all_queries().values()
    )


def test_expected_errors_print_message_and_exit_nonzero(run, folder):
    assert "train one first" in run(f"score --models {folder} 5", status=1)
    assert "Cannot read" in run(
        f"train --silver {folder}/nowhere --models {folder}", status=1
    )
    retrain_cmd = f"validate --lines {folder} --output {folder} --retrain-every 5"
    assert "needs --models" in run(retrain_cmd, status=1)
