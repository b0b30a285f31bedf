"""Parquet tables with atomic commits, so crashes and replays leave no partial or duplicate data.

Every write is staged in a hidden folder and then renamed into the table, so readers see all of it
or none. A streaming write records its last batch id in the folder name, which tells a restarted
stream which batches are already committed. Nothing is ever overwritten.

A table supports one writer at a time. An instance sees the commits that existed when it was opened,
plus its own.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import dropwhile, groupby
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from dqstream import folders
from dqstream.operators.audits import require_same_messages
from dqstream.schemas import Columns
from dqstream.sources.tables import VERSION_PREFIX, read_parquet

_FILE_BYTES = 128 * 2**20
# The rename marks a commit as complete, so _SUCCESS markers would only double the small-file count.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class Commit(NamedTuple):
    """A published folder and, for streaming writes, the last batch id it covers."""

    number: int
    last_batch_id: int | None
    path: str


class CommitRange(NamedTuple):
    """A folder with the rows of ``length`` consecutive commits, starting at commit ``first``."""

    first: int
    length: int
    path: str


class VersionedFolder:
    """A folder of numbered subfolders, each published by an atomic rename."""

    prefix = VERSION_PREFIX

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.commits = self._list()

    @property
    def last_batch_id(self) -> int | None:
        """The last batch id committed by a stream, or None if there is none."""
        batch_ids = (commit.last_batch_id for commit in reversed(self.commits))
        return next((batch_id for batch_id in batch_ids if batch_id is not None), None)

    def holds(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` has already been committed."""
        return self.last_batch_id is not None and batch_id <= self.last_batch_id

    def publish(
        self, staging: folders.ManagedFolder, last_batch_id: int | None = None
    ) -> None:
        """Publish a fully written staging folder as the next commit."""
        commit = self._next(last_batch_id)
        staging.publish_as(commit.path)
        self.commits.append(commit)

    @contextmanager
    def next_commit(self) -> Iterator[str]:
        """Yield a staging path to write and validate, and publish it only if the block succeeds."""
        with folders.staged(self.spark, self.folder) as staging:
            yield staging.path
        self.publish(staging)

    def _list(self) -> list[Commit]:
        pattern = re.compile(rf"{self.prefix}(\d+)(?:_batch_(-?\d+))?")
        return [
            Commit(
                int(match[1]),
                int(match[2]) if match[2] else None,
                f"{self.folder}/{match[0]}",
            )
            for match in map(
                pattern.fullmatch, folders.list_children(self.spark, self.folder)
            )
            if match
        ]

    def _next(self, last_batch_id: int | None) -> Commit:
        number = self.commits[-1].number + 1 if self.commits else 1
        suffix = "" if last_batch_id is None else f"_batch_{last_batch_id}"
        return Commit(
            number, last_batch_id, f"{self.folder}/{self.prefix}{number:09d}{suffix}"
        )


class Table(VersionedFolder):
    """A versioned folder whose commits are Parquet files with a common schema."""

    def __init__(self, spark: SparkSession, folder: str, columns: Columns):
        super().__init__(spark, folder)
        self.columns = columns

    def unwritten(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the batches not yet committed to this table."""
        last_batch_id = self.last_batch_id
        return df if last_batch_id is None else df.filter(f"batch_id > {last_batch_id}")

    def stage(self, df: DataFrame) -> folders.ManagedFolder:
        """Write ``df`` to a staging folder hidden from readers, and return that folder."""
        with folders.staged(self.spark, self.folder) as staging:
            df.selectExpr(*self.columns).write.options(
                **_NO_SUCCESS_MARKER_OPTIONS
            ).parquet(staging.path)
        return staging

    def read_last_commit(self) -> DataFrame:
        """Read the latest commit, or return an empty DataFrame if there is none."""
        return self._read(self.commits[-1:])

    def _read(self, commits: Sequence[Commit | CommitRange]) -> DataFrame:
        return read_parquet(
            self.spark, self.columns, *(commit.path for commit in commits)
        )


class AppendTable(Table):
    """An append-only table. Any Parquet reader can read its folder as a single dataset."""

    prefix = "commit="

    def append(self, df: DataFrame, last_batch_id: int | None = None) -> None:
        """Append ``df`` as a new commit."""
        self.publish(self.stage(df), last_batch_id)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read(self.commits)

    def commits_after(self, batch_id: int | None) -> list[Commit]:
        """Return the streaming commits with batches after ``batch_id``, or all of them for None."""
        stream_commits = [
            commit for commit in self.commits if commit.last_batch_id is not None
        ]
        if batch_id is None:
            return stream_commits
        return [commit for commit in stream_commits if commit.last_batch_id > batch_id]

    def read_after(self, batch_id: int | None) -> DataFrame:
        """Read the rows of ``commits_after(batch_id)`` without scanning other commits."""
        return self._read(self.commits_after(batch_id))

    def read_last_batch(self) -> DataFrame:
        """Read the last batch written by a stream; the result is empty if there is none."""
        latest = self._read(self.commits_after(None)[-1:])
        return latest.filter(latest.batch_id == self.last_batch_id)


class CompactableTable(AppendTable):
    """An append-only table whose small commits can be compacted, given exclusive access.

    The compacted commit is written and verified under a hidden name that identifies the commits it
    replaces. Those are then moved to ``_superseded``, which readers ignore and which is never
    purged, and the compacted commit takes their place. Opening the table completes any swap that
    was interrupted by a crash.
    """

    _merged_prefix = "_replacing-"

    def __init__(self, spark: SparkSession, folder: str, columns: Columns):
        super().__init__(spark, folder, columns)
        self._swap()

    def compact(self) -> None:
        """Compact streaming commits into files of about 128 MB, starting at the first small one."""
        commit_sizes = (
            (commit, folders.get_size_bytes(self.spark, commit.path))
            for commit in self.commits_after(None)
        )
        input_sizes = dict(dropwhile(lambda item: item[1] >= _FILE_BYTES, commit_sizes))
        df = self._read(list(input_sizes))
        num_files = sum(input_sizes.values()) // _FILE_BYTES + 1
        if len(df.inputFiles()) <= num_files:
            return
        with folders.staged(self.spark, self.folder) as staging:
            df.coalesce(num_files).write.parquet(staging.path)
            compacted = read_parquet(self.spark, self.columns, staging.path)
            require_same_messages(df, compacted, self.columns)
        name = _commit_name(self._next(self.last_batch_id))
        staging.publish_as(
            f"{self.folder}/{self._merged_prefix}{min(input_sizes).number}-{quote(name)}"
        )
        self._swap()

    def _swap(self) -> None:
        for pending_name in folders.list_children(
            self.spark, self.folder, self._merged_prefix
        ):
            first_number, name = pending_name.removeprefix(self._merged_prefix).split(
                "-", 1
            )
            superseded_folder = f"{self.folder}/_superseded"
            folders.create_folder(self.spark, superseded_folder)
            for commit in self.commits_after(None):
                if commit.number >= int(first_number):
                    folders.rename(
                        self.spark,
                        commit.path,
                        f"{superseded_folder}/{_commit_name(commit)}",
                    )
            folders.rename(
                self.spark,
                f"{self.folder}/{pending_name}",
                f"{self.folder}/{unquote(name)}",
            )
            self.commits = self._list()


class SnapshotTable(Table):
    """A table where each write is a full snapshot and reads return the latest version.

    An instance retains the last ``kept_versions`` versions it wrote, since active readers may still
    be using them. Versions written by other runs are never removed.
    """

    kept_versions = 3

    def __init__(self, spark: SparkSession, folder: str, columns: Columns):
        super().__init__(spark, folder, columns)
        self._own: list[folders.ManagedFolder] = []

    def publish(
        self, staging: folders.ManagedFolder, last_batch_id: int | None = None
    ) -> None:
        super().publish(staging, last_batch_id)
        self._own.append(staging)
        if len(self._own) > self.kept_versions:
            expired = self._own.pop(0)
            self.commits = [
                commit for commit in self.commits if commit.path != expired.path
            ]
            expired.remove()

    def replace(self, df: DataFrame, last_batch_id: int | None = None) -> None:
        """Publish ``df`` as the new snapshot. It may be derived from the current snapshot."""
        self.publish(self.stage(df), last_batch_id)

    def read(self) -> DataFrame:
        """Read the current snapshot; the result is empty if the table does not exist."""
        return self.read_last_commit()


class CompactedLog(AppendTable):
    """An append-only, merge-on-read log of increments with tiered compaction.

    ``reduce_fn`` compacts every ``fold_every`` commits into one segment, the same number of those
    segments into a larger one, and so on. An increment therefore writes only its own rows, a row is
    rewritten once per level, and a read scans few folders regardless of the log's age. Applying
    ``reduce_fn`` to a subset of the rows must not change the final merged result.
    """

    fold_every = 32

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Columns,
        reduce_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, folder, columns)
        self._reduce = reduce_fn
        self._fold_folder = f"{folder}/_folded"
        self._folds = {
            CommitRange(*map(int, name.split("-")[1:]), f"{self._fold_folder}/{name}")
            for name in folders.list_children(spark, self._fold_folder, "commits-")
        }
        self._own: dict[CommitRange, folders.ManagedFolder] = {}
        self._spans: dict[tuple[CommitRange, str, str], tuple] = {}

    def read(self) -> DataFrame:
        """Read the rows of all commits, using compacted segments where available."""
        return self._read(self._parts())

    def read_overlapping(
        self, start_col: str, end_col: str, min_micros: int, max_micros: int
    ) -> DataFrame:
        """Read the rows whose ``start_col`` to ``end_col`` interval overlaps the given time range.

        The bounds are inclusive, in epoch microseconds. Each compacted segment's time range is
        computed once and cached, so later reads skip segments that do not overlap.
        """

        def overlaps_range(segment: CommitRange) -> bool:
            if (key := (segment, start_col, end_col)) not in self._spans:
                bound_exprs = (
                    f"unix_micros(min({start_col}))",
                    f"unix_micros(max({end_col}))",
                )
                self._spans[key] = (
                    self._read([segment]).selectExpr(*bound_exprs).first()
                )
            min_start, max_end = self._spans[key]
            return (
                min_start is not None
                and min_start <= max_micros
                and max_end >= min_micros
            )

        candidates = self._read(
            [
                segment
                for segment in self._parts()
                if segment.length == 1 or overlaps_range(segment)
            ]
        )
        return candidates.filter(
            f"{end_col} >= timestamp_micros({min_micros}) AND {start_col} <= timestamp_micros({max_micros})"
        )

    def fold_if_due(self) -> None:
        """Compact every level that has accumulated ``fold_every`` segments."""
        # Remove the segments superseded by the previous call, which kept them for active readers.
        for segment in self._own.keys() - set(self._parts()):
            self._folds.remove(segment)
            self._own.pop(segment).remove()
        while to_compact := self._due():
            staging = self.stage(self._reduce(self._read(to_compact)))
            first = to_compact[0].first
            length = to_compact[0].length * len(to_compact)
            segment = CommitRange(
                first, length, f"{self._fold_folder}/commits-{first:09d}-{length}"
            )
            folders.create_folder(self.spark, self._fold_folder)
            staging.publish_as(segment.path)
            self._folds.add(segment)
            self._own[segment] = staging

    def _parts(self) -> list[CommitRange]:
        """Return the fewest segments that cover every commit exactly once."""
        longest_by_start = {segment.first: segment for segment in sorted(self._folds)}
        segments, index = [], 0
        while index < len(self.commits):
            number, _, path = self.commits[index]
            segments.append(longest_by_start.get(number, CommitRange(number, 1, path)))
            index += segments[-1].length
        return segments

    def _due(self) -> list[CommitRange]:
        levels = (
            list(level)
            for _, level in groupby(self._parts(), lambda segment: segment.length)
        )
        return next(
            (
                level[: self.fold_every]
                for level in levels
                if len(level) >= self.fold_every
            ),
            [],
        )


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the new snapshot of the table in ``folder``, and read it back."""
    table = SnapshotTable(df.sparkSession, folder, dict(df.dtypes))
    table.replace(df)
    return table.read()


def _commit_name(commit: Commit) -> str:
    return commit.path.rpartition("/")[2]
