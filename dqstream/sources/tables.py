"""Readers for Parquet tables with declared schemas."""

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from dqstream import folders, schemas
from dqstream.errors import UnreadableInputError
from dqstream.schemas import Columns, to_ddl
from dqstream.sources.feeds import KAFKA_COLUMN_MAPPING, decode

# Snapshot outputs store each version in a numbered subfolder.
VERSION_PREFIX = "version-"

INPUT_TABLES = {
    "txn_feed": schemas.FEED_SCHEMA,
    "bronze_archive": schemas.BRONZE_SCHEMA,
    "silver_history": schemas.SILVER,
    "metrics_history": schemas.METRICS_SCHEMA,
    "clean_transactions": schemas.TRANSACTION_SCHEMA,
    "rule_configs": schemas.RULE_FILES_SCHEMA,
    "events": schemas.EVENTS_SCHEMA,
}


def read_parquet(spark: SparkSession, columns: Columns, *paths: str) -> DataFrame:
    """Read Parquet files with an explicit schema. With no paths, return an empty DataFrame."""
    if paths:
        return spark.read.schema(to_ddl(columns)).parquet(*paths).select(*columns)
    null_exprs = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")


def read_input(
    spark: SparkSession, path: str, columns: Columns, optional: Iterable[str] = ()
) -> DataFrame:
    """Read a user-specified table, raising ``UnreadableInputError`` if it lacks required columns.

    Envelope columns may use Kafka's names (``partition``, ``offset``, ``timestamp``). A versioned
    folder resolves to its latest version, and ``folder/name`` to the table ``name`` in it.
    Missing ``optional`` columns are omitted from the result.
    """
    return _conform_to_schema(_read_table(spark, path), columns, path, optional)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a user-specified stored feed or Bronze table and conform it to ``BRONZE_SCHEMA``."""
    df = _read_table(spark, path)
    return _conform_to_schema(
        decode(df) if "msg_value" in df.columns else df, schemas.BRONZE_SCHEMA, path
    )


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(_resolve_latest_version(spark, path))
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableInputError(f"Cannot read a Parquet table at {path}") from error


def _resolve_latest_version(spark: SparkSession, path: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    folder, subpath = (
        (path, "") if folders.exists(spark, path) or not parent else (parent, name)
    )
    versions = folders.list_children(spark, folder, VERSION_PREFIX)
    return f"{folder}/{versions[-1]}/{subpath}" if versions else path


def _conform_to_schema(
    df: DataFrame, columns: Columns, path: str, optional: Iterable[str] = ()
) -> DataFrame:
    source_names = {
        KAFKA_COLUMN_MAPPING[name]: name
        for name in df.columns
        if name in KAFKA_COLUMN_MAPPING
    }
    source_names |= {name: name for name in df.columns}
    if missing := [name for name in columns if name not in (*source_names, *optional)]:
        raise UnreadableInputError(f"The table at {path} lacks {', '.join(missing)}")
    present = {name: dtype for name, dtype in columns.items() if name in source_names}
    return df.selectExpr(
        *(
            f"CAST(`{source_names[name]}` AS {dtype}) AS `{name}`"
            for name, dtype in present.items()
        )
    )


def spread(messages: DataFrame) -> DataFrame:
    """Repartition newly read messages if too few input partitions would leave most cores idle.

    Payloads compress so well that a single input split can take seconds to validate. Large inputs
    already have enough partitions and are returned unchanged.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    num_partitions = messages.rdd.getNumPartitions()
    return (
        messages
        if 2 * num_partitions >= cores
        else messages.repartition(cores, *schemas.MESSAGE_KEY)
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``INPUT_TABLES`` from ``data_dir``."""
    return read_parquet(spark, INPUT_TABLES[name], table_path(data_dir, name))


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored feed from ``data_dir``, with payloads decoded into ``raw_json``."""
    return decode(load(spark, data_dir, "txn_feed"))
