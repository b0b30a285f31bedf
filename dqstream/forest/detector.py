"""Anomaly detection check backed by a saved model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqstream.errors import DataQualityError
from dqstream.forest.model import Forest

_MAX_INLINED_INTERVALS = 64


class AnomalyDetector:
    """Flags anomalous rows with a single-feature model when the scores are not needed.

    A forest usually flags only a few intervals, which are inlined as a SQL predicate to avoid joins
    and Python UDFs. Models with many intervals or one forest per segment fall back to scoring.

    Args:
        forest: The fitted model.
        intervals_df: Materialised output of ``Forest.intervals`` that includes this model. Avoids
            recomputing the intervals from the trees.
    """

    def __init__(self, forest: Forest, intervals_df: DataFrame | None = None):
        if len(forest.features) > 1:
            raise DataQualityError(
                f"Messages are checked with a model over one feature, not over {forest.features}"
            )
        self._forest = forest
        (self._feature,) = forest.features
        self.model_id = forest.model_id
        self.inputs = [name for name in (self._feature, forest.segment_by) if name]
        self._predicate = None if forest.segment_by else self._inline(intervals_df)
        if self._predicate is None:
            forest.indexed()

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Add ``is_anomaly`` based on the ``inputs`` columns. Null and NaN are never flagged."""
        if self._predicate is not None:
            return rows.withColumn("is_anomaly", self._predicate)
        segment_by = self._forest.segment_by
        segment = F.col(segment_by).cast("string") if segment_by else F.lit("")
        scored_df = self._forest.assess(
            rows.withColumn("segment", segment), ["segment"]
        )
        return scored_df.select(*rows.columns, "is_anomaly")

    def is_anomaly(self, value: float | None, segment: str | None = None) -> bool:
        """Return whether a single value is anomalous. Intended for spot checks."""
        return self.are_anomalies([value], segment)[0]

    def are_anomalies(
        self, values: Sequence[float | None], segment: str | None = None
    ) -> list[bool]:
        """Return anomaly flags for a small list of values in input order, using one Spark job."""
        value_col = F.lit(list(values)).cast("array<double>")[F.col("id")]
        input_cols = dict(zip(self.inputs, [value_col, F.lit(segment).cast("string")]))
        df = self._forest.models.sparkSession.range(len(values), numPartitions=1)
        return [
            row.is_anomaly
            for row in self(df.withColumns(input_cols)).orderBy("id").collect()
        ]

    def _inline(self, precomputed_df: DataFrame | None) -> Column | None:
        intervals_df = (
            self._forest.intervals() if precomputed_df is None else precomputed_df
        )
        if self.model_id is not None:
            intervals_df = intervals_df.filter(f"model_id = {self.model_id}")
        intervals = intervals_df.select("lo", "hi").take(_MAX_INLINED_INTERVALS + 1)
        if len(intervals) > _MAX_INLINED_INTERVALS:
            return None
        feature = f"`{self._feature}`"
        conditions = ["false"]
        for lo, hi in intervals:
            lower_check = "true" if lo is None else f"{feature} >= {lo!r}D"
            # Spark orders NaN above infinity, so even the unbounded top interval excludes it.
            upper_check = (
                f"{feature} <= double('Infinity')"
                if hi is None
                else f"{feature} < {hi!r}D"
            )
            conditions.append(f"{lower_check} AND {upper_check}")
        return F.expr(f"({' OR '.join(conditions)}) IS TRUE")
