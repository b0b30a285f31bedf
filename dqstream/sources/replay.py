"""Utilities for replaying a stored feed as a stream."""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dqstream import folders
from dqstream.operators.skew import broadcast_summary_if_small
from dqstream.schemas import FEED_SCHEMA
from dqstream.session import MAX_CACHED_ROWS_PER_CORE, MIN_ROWS_PER_TASK
from dqstream.sinks.scratch import materialize_summary, create_scratch_folder
from dqstream.sources.feeds import read_parquet_stream
from dqstream.sources.tables import read_parquet

# Replay in at least this many micro-batches, so that jobs always carry state between them.
MIN_MICRO_BATCHES = 2


def get_balanced_split_points(feed: DataFrame, num_splits: int) -> list[int]:
    """Return the batch ids that divide ``feed`` into up to ``num_splits`` similarly sized splits.

    Each id is the inclusive upper bound of a split.
    """
    if num_splits < 2:
        return []
    quantiles = [i / num_splits for i in range(1, num_splits)]
    split_points, max_batch_id = feed.agg(
        F.percentile_approx("batch_id", quantiles, 20 * num_splits), F.max("batch_id")
    ).first()
    return sorted(
        {min(split_point, max_batch_id - 1) for split_point in split_points or ()}
    )


def get_first_batch_split_point(feed: DataFrame) -> int:
    """Return the split point that separates the earliest batch from the rest."""
    return feed.agg(F.min("batch_id")).first()[0] or 0


def get_halfway_split_point(feed: DataFrame) -> int:
    """Return the split point that halves the batches; the first half gets any extra batch."""
    batches = feed.select("batch_id").distinct()
    median_offset = max(batches.count() - 1, 0) // 2
    median_row = batches.orderBy("batch_id").offset(median_offset).first()
    return median_row.batch_id if median_row else 0


def select_alternate_batches(feed: DataFrame) -> DataFrame:
    """Return the messages of every other batch, starting with the second.

    The unpartitioned window processes only one row per batch.
    """
    batch_rank = F.row_number().over(Window.orderBy("batch_id"))
    batches = (
        feed.select("batch_id")
        .distinct()
        .withColumn("place", batch_rank)
        .filter("place % 2 = 0")
    )
    return feed.join(
        broadcast_summary_if_small(materialize_summary(batches)),
        "batch_id",
        "left_semi",
    )


def split_into_increments(feed: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split ``feed`` into up to ``num_splits`` consecutive ranges of complete batches."""
    increments = []
    for lower_bound, upper_bound in pairwise(
        [None, *get_balanced_split_points(feed, num_splits), None]
    ):
        df = feed if lower_bound is None else feed.filter(f"batch_id > {lower_bound}")
        increments.append(
            df if upper_bound is None else df.filter(f"batch_id <= {upper_bound}")
        )
    return increments


def await_new_files_processed(query: StreamingQuery) -> None:
    """Wait until a running query has processed the newly arrived files."""
    # The first call can return early if a poll listed the folder just before the files arrived.
    query.processAllAvailable()
    query.processAllAvailable()


class FeedReplay:
    """Replays a stored feed through a file stream in batch order, one micro-batch per delivery.

    The messages are partitioned into one folder per delivery in a single pass with no shuffle. A
    delivery contains complete batches and may span any number of files, since it is moved into the
    stream's source folder by an atomic rename.

    Args:
        spark: The Spark session.
        path: Path to a Parquet table that matches ``FEED_SCHEMA``.
        num_splits: Target number of deliveries.
        cuts: Batch ids to split after, overriding ``num_splits``. In either case, more split points
            are added if deliveries would be too large to cache.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        num_splits: int = MIN_MICRO_BATCHES,
        cuts: Sequence[int] = (),
    ):
        self._spark = spark
        self._root = create_scratch_folder(spark, "replay")
        feed = read_parquet(spark, FEED_SCHEMA, path)
        rows_per_core = feed.count() // spark.sparkContext.defaultParallelism
        num_splits = max(
            1 if cuts else num_splits, rows_per_core // MAX_CACHED_ROWS_PER_CORE + 1
        )
        self._cuts = sorted({*cuts, *get_balanced_split_points(feed, num_splits)})

        preceding_points = F.filter(
            F.lit(self._cuts).cast("array<bigint>"), lambda point: point < feed.batch_id
        )
        rows_per_file = max(rows_per_core // (len(self._cuts) + 1), MIN_ROWS_PER_TASK)
        writer = feed.withColumn(
            "delivery", F.size(preceding_points)
        ).write.partitionBy("delivery")
        writer.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{self._root}/waiting"
        )
        folders.create_folder(spark, f"{self._root}/inbox")
        partition_names = folders.list_children(
            spark, f"{self._root}/waiting", "delivery="
        )
        self._pending = sorted(int(name.partition("=")[2]) for name in partition_names)

    def stream(self) -> DataFrame:
        """Return a stream of the messages in past and future deliveries."""
        return read_parquet_stream(self._spark, f"{self._root}/inbox")

    def deliveries_through(self, split_point: int) -> int:
        """Count the pending deliveries up to ``split_point``, one of this replay's split points."""
        return sum(
            delivery_id < bisect_right(self._cuts, split_point)
            for delivery_id in self._pending
        )

    def play(
        self,
        query: StreamingQuery,
        num_deliveries: int | None = None,
        pause: Callable[[], object] | None = None,
    ) -> None:
        """Replay the next ``num_deliveries`` (all by default) one at a time, then stop ``query``.

        The query first catches up on data delivered before it started. ``pause`` is called after
        each delivery to simulate the time between deliveries in the live feed.
        """
        try:
            query.processAllAvailable()
            for _ in self._pending[:num_deliveries]:
                self._deliver(self._pending.pop(0))
                await_new_files_processed(query)
                if pause:
                    pause()
        finally:
            query.stop()

    def _deliver(self, delivery_id: int) -> None:
        source_path = f"waiting/delivery={delivery_id}"
        target_path = f"inbox/{delivery_id}"
        folders.rename(
            self._spark, f"{self._root}/{source_path}", f"{self._root}/{target_path}"
        )
