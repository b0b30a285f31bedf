"""Reporting job that builds the tables for a data quality dashboard."""

from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dqstream.errors import DataQualityError
from dqstream.operators import reports, trends
from dqstream.schemas import LISTING_SCHEMA, METRICS_SCHEMA, SILVER
from dqstream.session import run_concurrently
from dqstream.sinks.tables import VersionedFolder
from dqstream.sources.tables import read_input


def refresh_reports(
    spark: SparkSession, silver_folder: str, metrics_folder: str, report_folder: str
) -> dict[str, DataFrame]:
    """Atomically replace all six report tables and return the published tables by name.

    They are committed together as the next version in ``report_folder``, so a dashboard never
    mixes two refreshes and a failed refresh leaves the previous reports intact. Any table of
    validation results can be used as Silver, provided it has the columns the reports display.
    """
    silver = read_input(
        spark, silver_folder, SILVER, optional=SILVER.keys() - LISTING_SCHEMA
    )
    metrics = read_input(spark, metrics_folder, METRICS_SCHEMA)
    builders = {
        "report_kpis": partial(reports.kpis, silver),
        "report_status_distribution": partial(reports.status_distribution, silver),
        "report_score_trend": partial(trends.score_trend, metrics),
        "report_forest_anomalies": partial(reports.forest_anomalies, silver),
        "report_problem_transactions": partial(reports.problem_transactions, silver),
        "report_recent_transactions": partial(reports.recent_transactions, silver),
    }

    def write(name: str, folder: str) -> StructType:
        report = builders[name]()
        report.write.parquet(f"{folder}/{name}")
        return report.schema

    target = VersionedFolder(spark, report_folder)
    try:
        with target.next_commit() as staging:
            schemas = run_concurrently(
                spark, [partial(write, name, staging) for name in builders]
            )
    except (PySparkException, Py4JJavaError) as error:
        raise DataQualityError(
            f"Reporting on {silver_folder} and {metrics_folder} failed; no report was replaced"
        ) from error
    return {
        name: spark.read.schema(schema).parquet(f"{target.commits[-1].path}/{name}")
        for name, schema in zip(builders, schemas)
    }
