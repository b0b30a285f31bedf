"""Fitted Isolation Forest models and row scoring."""

import copy
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqstream.forest import trees
from dqstream.forest.steps import (
    FOREST_KEY,
    anomaly_intervals,
    anomaly_score,
    score_steps,
    with_path_length,
)
from dqstream.operators.ranges import RangeIndex
from dqstream.operators.skew import broadcast_if_small
from dqstream.sinks.scratch import materialize

# Pickle the array routines into the task closure so executors do not need this package installed.
cloudpickle.register_pickle_by_value(trees)

MAX_FOREST_NODES = 1_000_000


class Forest:
    """One or more fitted forests over the same features.

    ``models`` has one row per forest, with its size and ``score_threshold``, and ``nodes`` holds
    the trees. Methods that accept ``on`` use those join keys (``model_id`` or ``segment``) to match
    each row to its forest. If ``on`` is omitted or there are multiple features, at most one forest
    is allowed.

    A saved model also has a ``model_id`` and, if segmented, a ``segment_by`` column name.
    """

    def __init__(
        self,
        models: DataFrame,
        nodes: DataFrame,
        features: Sequence[str] = ("amount",),
        model_id: int | None = None,
        segment_by: str | None = None,
    ):
        self.models = models
        self.nodes = nodes
        self.features = list(features)
        self.model_id = model_id
        self.segment_by = segment_by

    @cached_property
    def steps(self) -> DataFrame:
        """The score for each value range. Single-feature forests only."""
        steps_df = score_steps(self.nodes, self.models)
        return materialize(steps_df.select(*FOREST_KEY, "lo", "hi", "score"))

    @cached_property
    def _index(self) -> RangeIndex:
        return RangeIndex(self.steps)

    def indexed(self) -> "Forest":
        """Build the range index eagerly so it outlives any ``scratch_scope`` that uses it."""
        _ = self._index
        return self

    def with_models(self, models: DataFrame) -> "Forest":
        """Return a copy with new thresholds, reusing the trees and any cached steps."""
        forest_copy = copy.copy(self)
        forest_copy.models = models
        return forest_copy

    def intervals(self) -> DataFrame:
        """Return each forest's anomalous value ranges. Single-feature forests only."""
        return anomaly_intervals(score_steps(self.nodes, self.models))

    def score(self, df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Add ``score``, which is null if a feature is null or NaN, or no forest matches."""
        if len(self.features) > 1:
            return self._score_by_descent(df)
        return self._index.attach(df, self.features[0], on).select(*df.columns, "score")

    def score_under_each(self, df: DataFrame) -> DataFrame:
        """Return each row once per forest, with that forest's key and ``score``."""
        (feature,) = self.features
        return self._index.attach(df, feature).where("score IS NOT NULL")

    def apply_threshold(
        self, scored_df: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``threshold`` and ``is_anomaly``, which is false when the score is null."""
        thresholds_df = self.models.selectExpr(*on, "score_threshold AS threshold")
        if on:
            lookup_df = broadcast_if_small(thresholds_df, self._index.n_series)
            scored_df = scored_df.join(lookup_df, list(on), "left")
        else:
            scored_df = scored_df.withColumn("threshold", thresholds_df.scalar())
        return scored_df.withColumn("is_anomaly", F.expr("(score > threshold) IS TRUE"))

    def assess(self, df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Add ``score``, ``threshold`` and ``is_anomaly``."""
        return self.apply_threshold(self.score(df, on), on)

    def _score_by_descent(self, df: DataFrame) -> DataFrame:
        nodes_pdf = (
            with_path_length(self.nodes)
            .limit(MAX_FOREST_NODES + 1)
            .toArrow()
            .to_pandas()
        )
        if nodes_pdf.empty:
            return df.withColumn("score", F.expr("double(NULL)"))
        if (
            len(nodes_pdf) > MAX_FOREST_NODES
            or len(nodes_pdf.drop_duplicates(FOREST_KEY)) > 1
        ):
            raise ValueError(
                f"Several features need one forest of up to {MAX_FOREST_NODES} nodes"
            )
        broadcast_trees = df.sparkSession.sparkContext.broadcast(
            [_index_by_node_number(tree) for _, tree in nodes_pdf.groupby("tree_no")]
        )

        @F.pandas_udf("double")
        def mean_path_length(points: pd.DataFrame) -> pd.Series:
            lengths = trees.mean_path_length(
                broadcast_trees.value, points.to_numpy(dtype=float)
            )
            return pd.Series(lengths).mask(points.isna().any(axis=1).to_numpy())

        return (
            df.withColumn("_length", mean_path_length(F.struct(*self.features)))
            .withColumn(
                "score", anomaly_score("_length", str(nodes_pdf.n_samples.max()))
            )
            .drop("_length")
        )


def _index_by_node_number(tree: pd.DataFrame) -> dict[str, np.ndarray]:
    row_indices = np.zeros(tree.node_no.max() + 1, dtype=np.int64)
    row_indices[tree.node_no] = np.arange(len(tree))
    columns = ("is_leaf", "feature_no", "split_value", "path_length")
    return {name: tree[name].to_numpy()[row_indices] for name in columns}
