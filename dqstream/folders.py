"""Folder operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def stamp(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return (mtime, entry count) to detect replaced files or new entries, or None if missing."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return modified_at, len(fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_children(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return sorted entry names starting with ``prefix``, or ``[]`` if ``folder`` is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(f"{prefix}*")
    return sorted(
        entry.getPath().getName() for entry in fs.listStatus(hadoop_path, glob_filter)
    )


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and any missing parents."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {folder}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` in one operation. An existing target is never overwritten."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(
            f"{target} exists; is another job writing to the same table?"
        )
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


class ManagedFolder:
    """A uniquely named folder. This is the only kind of folder the package ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self._path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        """The folder's current path."""
        return self._path

    def create_until_exit(self) -> None:
        """Create the folder and mark it for deletion on application exit."""
        create_folder(self._spark, self._path)
        fs, hadoop_path = _resolve_path(self._spark, self._path)
        fs.deleteOnExit(hadoop_path)

    def publish_as(self, target: str) -> None:
        """Rename the folder to ``target``, which must not already exist."""
        rename(self._spark, self._path, target)
        self._path = target

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _resolve_path(self._spark, self._path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


@contextmanager
def staged(spark: SparkSession, parent: str) -> Iterator[ManagedFolder]:
    """Yield a staging folder, deleted on failure. Its underscore prefix hides it from readers."""
    staging = ManagedFolder(spark, parent, "_staging")
    try:
        yield staging
    except Exception:
        staging.remove()
        raise


@contextmanager
def publishing(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``parent/name`` if the block succeeds."""
    with staged(spark, parent) as staging:
        yield staging.path
    staging.publish_as(f"{parent}/{name}")
