"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size
linear model. Its normal equations are sums over rows, so they are aggregated per partition and
training uses every labelled row, regardless of dataset size. Isotonic regression then calibrates
the ridge scores into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqstream.llm.arrays import from_lists, slices, to_lists
from dqstream.llm.frames import checkpointed
from dqstream.llm.text_statistics import STATISTICS, text_statistics
from dqstream.operators.skew import is_broadcastable_table
from dqstream.sinks.scratch import scratch_scope

ACCEPT_THRESHOLD = 0.7

# For calibration, ridge scores are clipped to these bounds and binned in steps of 0.001.
_RAW_SCORE_BOUNDS = (-1.0, 2.0)
_RAW_SCORE_DECIMALS = 3


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    @property
    def size(self) -> int:
        """The length of a feature vector."""
        return 2 * self.frequencies.shape[1]

    def standardized(self, statistics: np.ndarray) -> np.ndarray:
        """Standardize the kernel input. ``arcsinh`` keeps one outlier statistic from dominating."""
        return np.arcsinh((statistics - self.centre) / self.spread)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = self.standardized(statistics) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights fitted to mean-centred labels, and the knots of the calibration curve."""

    examples: int
    features: FourierFeatures
    mean_label: float
    weights: np.ndarray
    raw_knots: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        raw_scores = (
            self.mean_label + self.features(text_statistics(texts)) @ self.weights
        )
        return np.interp(raw_scores, self.raw_knots, self.probabilities).clip(0, 1)

    def score(self, text: Column) -> Column:
        """Apply ``predict`` to a text column."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            batches = slices([pa.record_batch({"text": texts})], "text")
            return pa.array(
                np.concatenate(
                    [[], *(self.predict(batch["text"]) for batch in batches)]
                )
            )

        return quality_score(text.cast("string"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 128,
    bandwidth: float = 5.0,
    l2_penalty: float = 0.05,
    seed: int = 1,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``docs.text``, joined on ``doc_id``.

    Null labels, null ids and labels without a matching document are ignored. Multiple labels for
    one id are averaged, and each duplicate document counts as a separate example. If all labels
    belong to one class, every text gets that class's score. With no labels, every text scores 0.5.
    """
    with scratch_scope():
        train_df = checkpointed(_training_examples(docs, labels))
        stat_cols = [F.col("statistics")[i] for i in range(len(STATISTICS))]
        n_examples, mean_label, means, stddevs = train_df.select(
            F.count("*"),
            F.coalesce(F.avg("label"), F.lit(0.5)),
            F.array(*(F.coalesce(F.avg(col), F.lit(0.0)) for col in stat_cols)),
            F.array(*(F.greatest(F.stddev_pop(col), F.lit(0.02)) for col in stat_cols)),
        ).first()
        normal_samples = np.random.default_rng(seed).normal(
            size=(len(STATISTICS), n_frequencies)
        )
        feature_map = FourierFeatures(
            np.array(means), np.array(stddevs), normal_samples / bandwidth
        )
        gram, moments = _normal_equations(train_df, feature_map, mean_label)
        # Avoid LU decomposition: some OpenBLAS builds deadlock on it after the process forks a JVM.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        ridge_inverse = eigenvectors / (eigenvalues + l2_penalty) @ eigenvectors.T
        weights = ridge_inverse @ moments
        score_bins = _leave_one_out_scores(
            train_df, feature_map, mean_label, weights, ridge_inverse
        )
    knots = fit_isotonic_curve(score_bins or [(mean_label, mean_label, 1)])
    return QualityModel(n_examples, feature_map, mean_label, weights, *knots)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score depends only on the full ``text``; null is scored as an empty string. Rows are scored
    independently, including duplicates. Existing columns with these two names are overwritten.
    Empty input returns an empty DataFrame.
    """
    scored_df = docs.withColumn("score", model.score(F.col("text")))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_quality_documents(
    docs: DataFrame, model: QualityModel, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` predicts as 1, without adding columns."""
    return docs.filter(model.score(F.col("text")) >= threshold)


def fit_isotonic_curve(
    score_bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over ``(score, label sum, row count)``; return the knots' x and y."""
    pools: list[tuple[float, float, float, int]] = []
    for score, label_sum, count in sorted(score_bins):
        low = score
        while pools and pools[-1][2] * count >= label_sum * pools[-1][3]:
            low, _, pooled_sum, pooled_count = pools.pop()
            label_sum, count = label_sum + pooled_sum, count + pooled_count
        pools.append((low, score, label_sum, count))
    knots = {
        x: label_sum / count
        for low, high, label_sum, count in pools
        for x in (low, high)
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``statistics`` and ``label`` for each labelled document, without shuffling text."""

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            stats = text_statistics(batch["text"])
            stat_lists = to_lists(
                stats.ravel(), np.arange(len(batch) + 1) * len(STATISTICS)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": stat_lists})

    doc_labels_df = checkpointed(
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
    )
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    if is_broadcastable_table(doc_labels_df):
        texts_df = texts_df.join(F.broadcast(doc_labels_df), "doc_id", "left_semi")
    stats_df = texts_df.mapInArrow(
        compute_statistics, "doc_id bigint, statistics array<double>"
    )
    return stats_df.join(doc_labels_df, "doc_id").select("statistics", "label")


def _design_matrix_batches(
    batches: Iterator[pa.RecordBatch], feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slices(batches, "statistics"):
        statistics = from_lists(batch["statistics"])[0].reshape(len(batch), -1)
        yield feature_map(statistics), batch["label"].to_numpy()


def _normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures, mean_label: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute X'X and X'y by summing each partition's upper triangle of [X y]'[X y] by cell."""
    dim = feature_map.size + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((dim, dim))
        for features, labels in _design_matrix_batches(batches, feature_map):
            augmented = np.column_stack([features, labels - mean_label])
            partial_gram += augmented.T @ augmented
        cell_indices = np.flatnonzero(np.triu(partial_gram))
        yield pa.record_batch(
            {"cell": cell_indices, "value": partial_gram.flat[cell_indices]}
        )

    cell_sums = (
        train_df.mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    upper = np.zeros((dim, dim))
    upper.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    augmented_gram = upper + np.triu(upper, 1).T
    return augmented_gram[:-1, :-1], augmented_gram[:-1, -1]


def _leave_one_out_scores(
    train_df: DataFrame,
    feature_map: FourierFeatures,
    mean_label: float,
    weights: np.ndarray,
    ridge_inverse: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Bin examples by leave-one-out score and return ``(score, label sum, row count)`` per bin.

    Ridge regression has a closed form for this score, so calibration uses out-of-sample scores
    without holding out any training data.
    """

    def compute_loo_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for features, labels in _design_matrix_batches(batches, feature_map):
            leverage = np.einsum("ij,ij->i", features @ ridge_inverse, features)
            raw_scores = (mean_label + features @ weights - leverage * labels) / (
                1 - leverage
            )
            yield pa.record_batch(
                {"raw": raw_scores.clip(*_RAW_SCORE_BOUNDS), "label": labels}
            )

    score_bins_df = (
        train_df.mapInArrow(compute_loo_scores, "raw double, label double")
        .groupBy(F.round("raw", _RAW_SCORE_DECIMALS))
        .agg(F.sum("label"), F.count("*"))
    )
    return [tuple(row) for row in score_bins_df.collect()]
