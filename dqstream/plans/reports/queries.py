"""Reports over Silver and the metrics log."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dqstream.jobs.reporting import refresh_reports
from dqstream.operators import reports, trends
from dqstream.schemas import QUALITY_RESULTS_SCHEMA
from dqstream.sinks.scratch import create_scratch_folder
from dqstream.sinks.tables import replace_table
from dqstream.sources.tables import load, table_path

# SQL expressions for the number of Silver rows a report covers, where applicable.
_COVERAGE_EXPRS = {
    "report_kpis": "sum(total_records)",
    "report_status_distribution": "coalesce(sum(n_records), 0)",
}


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six dashboard tables, and return their row counts."""
    return _refresh_and_count_reports(
        spark, table_path(data_dir, "silver_history"), data_dir
    )


def report_without_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six dashboard tables from the quality results, and return their row counts."""
    results_path = create_scratch_folder(spark, "quality-results")
    replace_table(
        load(spark, data_dir, "silver_history").select(*QUALITY_RESULTS_SCHEMA),
        results_path,
    )
    return _refresh_and_count_reports(spark, results_path, data_dir)


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's KPI counts and overall quality score."""
    return reports.kpis(load(spark, data_dir, "silver_history"))


def report_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver rows per status, ranked by frequency."""
    return reports.status_distribution(load(spark, data_dir, "silver_history"))


def report_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score time series, numbered chronologically."""
    return trends.score_trend(load(spark, data_dir, "metrics_history"))


def report_forest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver rows that the model flagged as anomalous."""
    return reports.forest_anomalies(load(spark, data_dir, "silver_history"))


def report_problem_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver rows that failed validation."""
    return reports.problem_transactions(load(spark, data_dir, "silver_history"))


def report_recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent Silver rows by arrival order."""
    return reports.recent_transactions(load(spark, data_dir, "silver_history"))


def daily_quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPI counts with a rolling seven-day quality score."""
    return reports.compute_daily_kpis(load(spark, data_dir, "silver_history"))


def reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per day and check, including those masked by a higher-priority status."""
    return reports.compute_reason_breakdown(load(spark, data_dir, "silver_history"))


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's quality metrics and the total amount of their failed records."""
    return reports.build_customer_scorecard(load(spark, data_dir, "silver_history"))


def segment_quality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics by location and payment method, with subtotals and a grand total."""
    return reports.compute_segment_totals(load(spark, data_dir, "silver_history"))


def metrics_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an hourly rollup of the metrics log."""
    hourly_df = trends.hourly_metrics(load(spark, data_dir, "metrics_history"))
    return replace_table(hourly_df, create_scratch_folder(spark, "hourly-metrics"))


def score_drop_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive hours with low quality scores into incidents, each with its main cause."""
    return trends.find_low_score_incidents(
        trends.hourly_metrics(load(spark, data_dir, "metrics_history"))
    )


def _refresh_and_count_reports(
    spark: SparkSession, results_path: str, data_dir: str
) -> DataFrame:
    metrics_path = table_path(data_dir, "metrics_history")
    published = refresh_reports(
        spark, results_path, metrics_path, create_scratch_folder(spark, "reports")
    )
    row_counts = [
        table.selectExpr(
            f"'{name}' AS report",
            "count(*) AS n_rows",
            f"{_COVERAGE_EXPRS.get(name, 'bigint(NULL)')} AS covered_records",
        )
        for name, table in published.items()
    ]
    return reduce(DataFrame.union, row_counts)
