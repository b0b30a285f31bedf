"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dqstream.errors import DataQualityError
from dqstream.folders import ManagedFolder
from dqstream.session import is_local

_MAX_INLINED_ROWS = 1_000

_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that all executors can access and that is removed on application exit."""
    folder = ManagedFolder(spark, _get_shared_root(spark), f"dqstream-{label}")
    folder.create_until_exit()
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders that this thread created inside the block.

    This prevents repeated work in a long-running application from filling up shared storage.
    """
    created_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


class ScratchSlot:
    """Holds the scratch folders for data that outlives any scope but is periodically rebuilt."""

    def __init__(self):
        self._held: list[ManagedFolder] = []

    @contextmanager
    def replacing(self) -> Iterator[None]:
        """On success, retain the folders created inside the block and remove the previous ones."""
        with scratch_scope():
            yield
            folders_to_remove = _scoped_folders.get()
            folders_to_remove[:], self._held = self._held, folders_to_remove.copy()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    The result survives executor loss, and downstream joins are planned using its actual size.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/table"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_summary(rows: DataFrame) -> DataFrame:
    """Materialize an aggregate that has one narrow row per group and usually few groups.

    Results of up to ``_MAX_INLINED_ROWS`` rows are inlined in the plan to avoid a write and a read.
    """
    head = rows.limit(_MAX_INLINED_ROWS + 1).toArrow()
    if head.num_rows > _MAX_INLINED_ROWS:
        return materialize(rows)
    return rows.sparkSession.createDataFrame(head, rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise DataQualityError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()
