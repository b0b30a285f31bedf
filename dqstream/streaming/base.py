"""Shared base for the streaming jobs: complete batches in order, and idempotent commits.

A batch is defined only by its ``batch_id``. A micro-batch may contain several, and results do not
depend on how many: a lagging job catches up in large increments and writes the same rows.
"""

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dqstream import folders
from dqstream.errors import LostCheckpointError
from dqstream.operators.skew import is_broadcastable_table, is_broadcastable_size
from dqstream.schemas import Columns
from dqstream.session import (
    MIN_ROWS_PER_TASK,
    configured,
    run_concurrently,
    get_shuffle_partitions,
    stream_defaults,
)
from dqstream.sinks.scratch import cached, materialize, scratch_scope
from dqstream.sinks.tables import Table
from dqstream.sources.replay import split_into_increments
from dqstream.streaming import id_index, numbering

_log = logging.getLogger(__name__)

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
# A trigger with more file splits per core than this is not cached all at once.
_MAX_CACHED_SPLITS_PER_CORE = 2

AnyTable = TypeVar("AnyTable", bound=Table)
# The DataFrame to write to a table, or a function that must run Spark jobs to build it.
WriteInput = DataFrame | Callable[[], DataFrame]


def create_stream_writer(
    rows: DataFrame, checkpoint: str, **trigger: Any
) -> DataStreamWriter:
    """Create a checkpointed writer. Without a ``trigger``, micro-batches run back to back."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger) if trigger else writer


@dataclass(frozen=True)
class MicroBatch:
    """The cached rows of one processing step, and the range of batches they cover.

    ``few_ids`` is true if their transaction ids were measured to be small enough to broadcast.
    ``known_ids`` holds the previously seen ones, if the job tracks ids. ``repeated_ids`` includes
    every id seen more than once, here or earlier, if those are known and can be broadcast.
    """

    rows: DataFrame
    n_rows: int
    first_batch_id: int
    last_batch_id: int
    few_ids: bool
    known_ids: DataFrame | None
    repeated_ids: DataFrame | None = None

    @property
    def most_batches(self) -> int:
        """An upper bound on the number of batches."""
        return min(self.n_rows, self.last_batch_id - self.first_batch_id + 1)

    def arrival_span(self) -> tuple[int, int]:
        """Return the min and max ``msg_timestamp``, in microseconds since the epoch."""
        bound_exprs = (
            "unix_micros(min(msg_timestamp))",
            "unix_micros(max(msg_timestamp))",
        )
        return tuple(self.rows.selectExpr(*bound_exprs).first())

    def narrow(self, df: DataFrame, subset_df: DataFrame | None = None) -> DataFrame:
        """Filter ``df`` to the transaction ids in this micro-batch, or in ``subset_df`` if given."""
        ids = (
            (self.rows if subset_df is None else subset_df)
            .select("transaction_id")
            .distinct()
        )
        return df.join(
            F.broadcast(ids) if self.few_ids else ids, "transaction_id", "left_semi"
        )

    def split_by_repeats(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the micro-batch's ``rows`` by id into known unique rows and possible duplicates."""
        if self.repeated_ids is None:
            return rows.limit(0), rows
        join_repeated_ids = partial(
            rows.join, F.broadcast(self.repeated_ids), "transaction_id"
        )
        return join_repeated_ids("left_anti"), join_repeated_ids("left_semi")


class FeedJob(ABC):
    """A streaming job that stores its tables in ``folder``.

    Each function in ``listeners`` is called with a table after every commit to that table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables: list[Table] = []
        self.listeners: list[Callable[[Table], None]] = []

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Apply the job's stateless transformations, which become part of the streaming plan."""

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Update the tables with a micro-batch, which they may already contain in part or in full.

        Scratch tables created here are removed afterwards.
        """

    def refresh(self) -> None:
        """Reload the job's side inputs. Runs while a micro-batch is being read."""

    def take_over(self, first_batch_id: int) -> Callable[[DataFrame], DataFrame]:
        """Recover the batches of earlier checkpoints; return a function that drops their messages.

        Those batches precede ``first_batch_id``. Only a job that stores every message can tell
        what they contained. Any other job would double-count redelivered messages, so it raises.
        """
        raise LostCheckpointError(
            f"{self.folder} holds batches of another checkpoint, and this source does not number "
            "its batches. Go on with that checkpoint, or start again in a new folder."
        )

    def start(
        self, messages: DataFrame, checkpoint: str | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Run the job on a stream of messages.

        Messages without a ``batch_id`` get one per micro-batch, continuing after the last batch
        in the tables. ``trigger`` is passed to ``DataStreamWriter.trigger``.
        """
        checkpoint = checkpoint or f"{self.folder}/checkpoint"
        if "batch_id" in messages.columns:
            on_trigger = partial(
                self._take_batches,
                numbering.BatchOrderValidator(self.spark, checkpoint),
            )
        else:
            first_id = numbering.first_batch_id(
                self.spark, checkpoint, self._next_batch_id()
            )
            drop_seen = self.take_over(first_id) if first_id else None
            on_trigger = partial(self._take_messages, first_id, drop_seen)
            messages = messages.withColumn("batch_id", F.expr("bigint(NULL)"))
        writer = create_stream_writer(
            self._plan(messages, checkpoint), checkpoint, **trigger
        )
        with stream_defaults(self.spark):
            return writer.outputMode("update").foreachBatch(on_trigger).start()

    def commit(self, last_batch_id: int, writes: Mapping[Table, WriteInput]) -> None:
        """Stage writes concurrently, then publish in the given order. Skips up-to-date tables."""

        def stage(table: Table) -> folders.ManagedFolder:
            rows = writes[table]
            return table.stage(rows if isinstance(rows, DataFrame) else rows())

        pending_tables = [table for table in writes if not table.holds(last_batch_id)]
        staged = run_concurrently(
            self.spark, [partial(stage, table) for table in pending_tables]
        )
        for table, staging_folder in zip(pending_tables, staged):
            table.publish(staging_folder, last_batch_id)
            _log.debug("%s now reaches batch %d", table.folder, last_batch_id)
            for listener in self.listeners:
                listener(table)

    def open(
        self, table_cls: type[AnyTable], name: str, columns: Columns, *args: Any
    ) -> AnyTable:
        """Open and register one of the job's tables. Extra ``args`` are passed to ``table_cls``."""
        table = table_cls(self.spark, f"{self.folder}/{name}", columns, *args)
        self.tables.append(table)
        return table

    def _plan(self, messages: DataFrame, checkpoint: str) -> DataFrame:
        return self.prepare(messages)

    def _take_messages(
        self,
        first_batch_id: int,
        drop_seen: Callable | None,
        rows: DataFrame,
        epoch_id: int,
    ) -> None:
        """Process a trigger as a single batch."""
        numbered_df = rows.withColumn(
            "batch_id", F.expr(f"{first_batch_id + epoch_id}L")
        )
        with cached(numbered_df), scratch_scope():
            messages, known_ids = id_index.split_messages_and_known_ids(numbered_df)
            if batch := self._read(
                drop_seen(messages) if drop_seen else messages, known_ids
            ):
                self._handle(batch)

    def _take_batches(
        self, validator: numbering.BatchOrderValidator, rows: DataFrame, epoch_id: int
    ) -> None:
        """Process a trigger of complete batches; a backlog is materialized and run in increments."""
        max_splits = (
            _MAX_CACHED_SPLITS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        state_partitions = (
            get_shuffle_partitions(rows.sparkSession)
            if id_index.has_known_ids(rows)
            else 0
        )
        n_increments = math.ceil(
            (rows.rdd.getNumPartitions() - state_partitions) / max_splits
        )
        if n_increments <= 1:
            with cached(rows):
                if batch := self._read(*id_index.split_messages_and_known_ids(rows)):
                    validator.admit(epoch_id, batch.first_batch_id, batch.last_batch_id)
                    self._handle(batch)
            return
        with scratch_scope():
            messages, known_ids = id_index.split_messages_and_known_ids(
                materialize(rows)
            )
            if backlog := self._read(messages, known_ids):
                validator.admit(epoch_id, backlog.first_batch_id, backlog.last_batch_id)
            for increment in split_into_increments(messages, n_increments):
                with cached(increment):
                    if batch := self._read(increment, known_ids):
                        self._handle(batch)

    def _read(self, rows: DataFrame, known_ids: DataFrame | None) -> MicroBatch | None:
        size_expr = (
            "sum(octet_length(transaction_id))"
            if "transaction_id" in rows.columns
            else "0"
        )
        stats_df = rows.selectExpr(
            "count(*)", "min(batch_id)", "max(batch_id)", size_expr
        )
        (n_rows, first_id, last_id, id_bytes), _ = run_concurrently(
            self.spark, [stats_df.first, self.refresh]
        )
        if not n_rows:
            return None
        n_tasks = 1 + n_rows // MIN_ROWS_PER_TASK
        known_df = None if known_ids is None else known_ids.coalesce(n_tasks)
        can_broadcast = is_broadcastable_size(n_rows, id_bytes or 0)
        ids = None if known_df is None else known_df.select("transaction_id")
        repeated_ids = ids if ids is not None and is_broadcastable_table(ids) else None
        return MicroBatch(
            rows.coalesce(n_tasks),
            n_rows,
            first_id,
            last_id,
            can_broadcast,
            known_df,
            repeated_ids,
        )

    def _handle(self, batch: MicroBatch) -> None:
        # Spark disables AQE for stateful streams; restore it, since what follows is batch work.
        aqe_conf = {_AQE_ENABLED_KEY: self.spark.conf.get(_AQE_ENABLED_KEY)}
        with configured(batch.rows.sparkSession, aqe_conf), scratch_scope():
            self.process(batch)

    def _next_batch_id(self) -> int:
        last_ids = [table.last_batch_id for table in self.tables]
        return max(
            (max(last_id, 0) + 1 for last_id in last_ids if last_id is not None),
            default=0,
        )
