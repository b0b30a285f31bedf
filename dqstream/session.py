"""Session defaults and concurrent Spark actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Below this row count, a separate task or output file is not worth the overhead.
MIN_ROWS_PER_TASK = 10_000
# Per-core limit on micro-batch size: about 1 GB of validated messages.
MAX_CACHED_ROWS_PER_CORE = 2_000_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Micro-batches are cached for only seconds, so compression is not worth the cost.
_UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default codegen cache holds, and per-session
    # class loaders would prevent streams from sharing them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    **_UNCOMPRESSED_CACHE_CONF,
}
# The known-id index outgrows the JVM heap, where Spark keeps streaming state by default.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = Lock()


def build_session(
    app_name: str = "dqstream",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _filter_unset_conf(spark, _local_defaults(spark)).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store and an uncompressed cache for streams started in the block.

    Settings explicitly set on the session are not overridden.
    """
    defaults = (
        _ROCKSDB_STATE_STORE_CONF | _UNCOMPRESSED_CACHE_CONF | _local_defaults(spark)
    )
    with _stream_start_lock, configured(spark, _filter_unset_conf(spark, defaults)):
        yield


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, in the caller's job group and context."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _local_defaults(spark: SparkSession) -> dict[str, str]:
    # Each shuffle partition has its own state store, so the default of 200 is excessive locally.
    cores = str(spark.sparkContext.defaultParallelism)
    return {_SHUFFLE_PARTITIONS_KEY: cores} if is_local(spark) else {}


def _filter_unset_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
