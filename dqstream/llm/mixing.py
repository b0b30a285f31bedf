"""Mix data sources according to target weights that change over the course of training.

Training time runs from 0 to 1. The integral of a source's weight schedule determines its share of
the words, and the integral up to a given time determines its cumulative word demand. Each source's
documents are ordered by hash. Inverting the cumulative demand gives each document's scheduled time,
and the total demand across sources at that time is its position in the training stream. No step
requires a sequential pass over the stream.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqstream.functions.draws import RandomDraws
from dqstream.llm.frames import checkpointed
from dqstream.llm.words import WORD_PATTERN
from dqstream.operators.ordering import nulls_last_key, with_running_total
from dqstream.operators.skew import broadcast_if_small, replicate_rows
from dqstream.session import get_shuffle_partitions

Schedule = Sequence[float]


@dataclass(frozen=True)
class Curriculum:
    """Per-source weight schedules, linearly interpolated between evenly spaced knots.

    Sources in ``named`` use their own schedule. The rest are assigned schedules from ``rotation``
    round-robin, by their rank among all sources in code point order, with nulls last.
    """

    rotation: Sequence[Schedule]
    named: Mapping[str | None, Schedule] = field(default_factory=dict)

    def __post_init__(self):
        schedules = [*self.rotation, *self.named.values()]
        if self.knots < 2 or any(
            len(schedule) != self.knots or min(schedule) < 0 for schedule in schedules
        ):
            raise ValueError(
                "Schedules need equally many weights, at least two and none negative."
            )

    @property
    def knots(self) -> int:
        """The number of weights in a schedule."""
        return len(self.rotation[0])

    def weights(self, source: Column, rank: Column) -> Column:
        """Return a source's weight schedule as an array column."""
        overrides = [
            F.when(source.eqNullSafe(name), _schedule_literal(schedule))
            for name, schedule in self.named.items()
        ]
        rotation_index = (rank % len(self.rotation)).cast("int")
        return F.coalesce(
            *overrides, F.array(*map(_schedule_literal, self.rotation))[rotation_index]
        )


@dataclass(frozen=True)
class MixPlan:
    """The positions of each row of ``docs`` in a training stream of about ``words`` words."""

    docs: DataFrame
    placed: DataFrame
    words: float

    def plan(self) -> DataFrame:
        """Return one row per input row in training order, with unselected rows last.

        ``positions`` holds the stream offset, in words, of the midpoint of each copy. ``taken`` is
        ``size`` times the number of positions.
        """
        return self.placed.selectExpr(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            "size * size(positions) AS taken",
            "identity.source",
            "positions",
        ).orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")

    def stream(self, shards: int | None = None) -> DataFrame:
        """Return each copy of the selected rows, with the input columns, sorted by position.

        Positions are uniformly distributed by construction, so the partition ranges are known up
        front and the sort needs no sampling pass. Ties are broken by ascending ``doc_id``.
        """
        shards = shards or get_shuffle_partitions(self.docs.sparkSession)
        selected = self.placed.filter("size(positions) > 0").select(
            "identity", "positions"
        )
        rows = self.docs.select(_identity(), F.struct("*").alias("row"))
        shard = F.least(
            F.floor(F.col("position") * shards / max(self.words, 1)), F.lit(shards - 1)
        )
        return (
            rows.dropDuplicates(["identity"])
            .join(selected, "identity")
            .select("identity", "row", F.explode("positions").alias("position"))
            .repartitionById(shards, shard.cast("int"))
            .sortWithinPartitions("position", "identity")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    curriculum: Curriculum,
    total_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 1,
) -> MixPlan:
    """Plan a stream of ``total_share`` times the word count of ``text``, allocated by ``source``.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    by weight. Documents are never split: a copy is selected if its midpoint falls within the
    target, so a source misses its target by at most half a document.

    A null source is treated as a regular source, and null or duplicate ``doc_id`` values are
    allowed. Null and empty texts have size 0 and are never selected. Rows with the same id, source
    and text are placed consecutively, and all take their remaining columns from one of those rows.
    Other columns do not affect the plan, regardless of their names. Empty input gives an empty mix.
    """
    word_count = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    )
    doc_sizes = checkpointed(
        docs.select(_identity(), word_count.cast("bigint").alias("size"))
        .groupBy("identity", "size")
        .agg(F.count("*").alias("copies"))
        .selectExpr("*", "struct(identity.source) AS origin", "size * copies AS words")
    )
    sources = checkpointed(_weighted_sources(doc_sizes, curriculum))
    sources = sources.withColumn(
        "target", _capped_targets(sources, total_share, max_epochs)
    )
    scale = F.try_divide("target", "weight")
    num_sources, *rates = sources.select(
        F.count("*"),
        *(
            F.coalesce(F.sum(scale * weight), F.lit(0.0))
            for weight in _knot_weights(curriculum.knots)
        ),
    ).first()

    doc_offsets = replicate_rows(
        checkpointed(_with_offsets(doc_sizes, num_sources, seed)), "copies"
    )

    def position_for_epoch(epoch: Column) -> Column:
        midpoint = F.expr("offset + (copy_no + 0.5D) * size") + epoch * F.col(
            "source_size"
        )
        is_selected = (F.col("size") > 0) & (midpoint < F.col("target"))
        return F.when(is_selected, _stream_position(midpoint / scale, rates))

    positions = F.array_compact(
        F.transform(F.lit(list(range(max_epochs))), position_for_epoch)
    )
    docs_with_targets = doc_offsets.join(
        broadcast_if_small(sources, num_sources), "origin"
    )
    return MixPlan(
        docs,
        docs_with_targets.withColumn("positions", positions),
        _cumulative_integrals(rates)[-1],
    )


def _identity() -> Column:
    """Build the join key as a struct, since null fields match in joins but null columns do not."""
    fields = "bigint(doc_id) AS doc_id, string(source) AS source, xxhash64(text) AS text_hash"
    return F.expr(f"struct({fields})").alias("identity")


def _schedule_literal(schedule: Schedule) -> Column:
    return F.lit([float(weight) for weight in schedule])


def _knot_weights(num_knots: int) -> list[Column]:
    return [F.col("weights")[knot] for knot in range(num_knots)]


def _cumulative_integrals(values: Sequence) -> list:
    """Integrate a schedule, given as numbers or columns, up to each of its knots."""
    areas = (
        (left + right) / (2 * (len(values) - 1)) for left, right in pairwise(values)
    )
    return list(accumulate(areas, initial=0.0))


def _weighted_sources(doc_sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    totals = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .selectExpr("*", "origin.source", "1L AS one")
        .withColumn("name_order", nulls_last_key(["source"]))
    )
    return (
        with_running_total(totals, ["name_order"], "one")
        .withColumn(
            "weights", curriculum.weights(F.col("source"), F.col("running") - 1)
        )
        .select("origin", "source_size", "weights")
        .withColumn(
            "weight", _cumulative_integrals(_knot_weights(curriculum.knots))[-1]
        )
    )


def _capped_targets(sources: DataFrame, total_share: float, max_epochs: int) -> Column:
    """Compute targets by raising the words per unit of weight until no more sources are capped."""
    cap = F.col("source_size").cast("double") * max_epochs
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.try_divide(cap, weight) <= words_per_weight
        num_capped, remaining_words, uncapped_weight = sources.select(
            F.count_if(is_capped),
            total_share * F.sum("source_size")
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped:
            return F.when(
                weight > 0, F.least(cap, weight * words_per_weight)
            ).otherwise(0.0)
        words_per_weight = (
            remaining_words / uncapped_weight if uncapped_weight else math.inf
        )
        prev_num_capped = num_capped


def _with_offsets(doc_sizes: DataFrame, num_sources: int, seed: int) -> DataFrame:
    """Add ``offset``, the number of words preceding a document in its source's hash order.

    Documents are bucketed by hash range. Running totals are computed per bucket and shifted by the
    total of the preceding buckets, so a large source is never processed in a single task.
    """
    num_buckets = 16 * get_shuffle_partitions(doc_sizes.sparkSession)
    bucketed = doc_sizes.withColumn(
        "turn", RandomDraws(seed, "identity").fraction("queue")
    )
    bucketed = bucketed.withColumn("stretch", F.floor(F.col("turn") * num_buckets))

    def words_before(window: Window) -> Column:
        return F.sum("words").over(window) - F.col("words")

    source_window = Window.partitionBy("origin").orderBy("stretch")
    bucket_offsets = (
        bucketed.groupBy("origin", "stretch")
        .agg(F.sum("words").alias("words"))
        .select("origin", "stretch", words_before(source_window).alias("shift"))
    )
    bucket_window = Window.partitionBy("origin", "stretch").orderBy("turn", "identity")
    return (
        bucketed.withColumn("offset", words_before(bucket_window))
        .join(
            broadcast_if_small(bucket_offsets, num_sources * num_buckets),
            ["origin", "stretch"],
        )
        .selectExpr("identity", "origin", "size", "copies", "offset + shift AS offset")
    )


def _stream_position(demand: Column, rates: Sequence[float]) -> Column:
    """Return the word count across sources when this source's weight integral reaches ``demand``."""
    weights = _knot_weights(len(rates))
    step = 1 / (len(rates) - 1)
    source_integrals = _cumulative_integrals(weights)
    total_integrals = _cumulative_integrals(rates)
    segments = []
    for knot in range(len(rates) - 1):
        remaining = demand - source_integrals[knot]
        slope = (weights[knot + 1] - weights[knot]) / step
        # Solve weight * time + slope * time^2 / 2 = remaining, in a form that is stable at slope 0.
        weight_at_time = F.sqrt(
            F.greatest(weights[knot] ** 2 + 2 * slope * remaining, F.lit(0.0))
        )
        time = F.coalesce(
            F.try_divide(2 * remaining, weights[knot] + weight_at_time), F.lit(0.0)
        )
        mean_rate = rates[knot] + (rates[knot + 1] - rates[knot]) / step * time / 2
        segments.append(
            F.when(
                demand < source_integrals[knot + 1],
                total_integrals[knot] + mean_rate * time,
            )
        )
    return F.coalesce(*segments, F.lit(total_integrals[-1]))
