"""Test the quality classifier's held-out accuracy, and each step against a reference computation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dqstream.llm import queries
from dqstream.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    filter_quality_documents,
    score_quality,
)
from dqstream.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    random_words,
)
from tests.support import to_records, read_input_rows, to_sorted_tuples


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, int]]:
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, rng.randrange(5, 80))) for _ in range(120)]
    # Every third text is a synthetic low-quality example: uppercase with exclamation marks.
    return [
        (text, 1) if i % 3 else (text.upper().replace(" ", "!! "), 0)
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def training(spark, examples):
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    label_rows = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    return docs, labels(
        spark, [*label_rows, label_rows[0], (1, None), (None, 0), (999, 0)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_held_out_recall_meets_threshold_for_both_classes(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(medium_dir, "labels")
    }
    scored_rows = to_records(queries.quality_scores(spark, medium_dir))
    held_out = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in held_out
            if true_labels[row["doc_id"]] == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, folder):
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = queries.read_table(spark, small_dir, "labels")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{folder}/labels.parquet"
    )
    docs = queries.read_table(spark, small_dir, "documents")
    baseline_model, flipped_model = (
        queries.quality_model(spark, data_dir, docs) for data_dir in (small_dir, folder)
    )
    assert baseline_model.weights == pytest.approx(flipped_model.weights)


def test_weights_satisfy_ridge_normal_equations(model, examples):
    features = model.features(text_statistics(pa.array([text for text, _ in examples])))
    centred_labels = np.array([label for _, label in examples]) - 2 / 3
    assert features.T @ (centred_labels - features @ model.weights) == pytest.approx(
        0.05 * model.weights
    )


def test_fit_is_unchanged_when_labels_exceed_broadcast_limit(
    model, training, nothing_fits_a_broadcast
):
    assert fit_quality_model(*training).weights == pytest.approx(model.weights)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    features = FourierFeatures(
        np.zeros(4), np.ones(4), rng.normal(size=(4, 20_000)) / 2
    )
    points = rng.normal(size=(10, 4))
    standardized = features.standardized(points)
    kernel = np.exp(-((standardized[:, None] - standardized) ** 2).sum(2) / (2 * 2**2))
    assert features(points) @ features(points).T == pytest.approx(kernel, abs=0.03)


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    knots, values = fit_isotonic_curve(
        [(0.3, 1, 3), (0.1, 0, 2), (0.2, 1, 1), (0.9, 4, 4)]
    )
    assert dict(zip(knots, values)) == {0.1: 0, 0.2: 0.5, 0.3: 0.5, 0.9: 1}


def test_batch_statistics_match_per_text_statistics():
    texts = ["Go go go go go.\n#1", *EDGE_CASE_TEXTS]
    batch_stats = text_statistics(pa.array(texts))
    per_text_stats = np.vstack(
        [text_statistics(pa.array([text], pa.string())) for text in texts]
    )
    assert np.array_equal(batch_stats, per_text_stats)
    first_stats = dict(zip(STATISTICS, batch_stats[0]))
    assert (
        first_stats["upper_case"],
        first_stats["symbols"],
        first_stats["blanks"],
    ) == (1 / 18, 1 / 18, 4 / 18)
    assert (first_stats["commonest_word"], first_stats["sentence_ends"]) == (
        2 / 6,
        1 / 6,
    )


def test_edge_case_scores_are_probabilities_and_depend_only_on_text(spark, model):
    docs = documents(spark, make_edge_case_rows())
    scored_rows = to_sorted_tuples(
        score_quality(docs, model), "text", "score", "predicted"
    )
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scored_rows
    )
    text_scores = {(text or "", round(score, 9)) for text, score, _ in scored_rows}
    assert len(text_scores) == len({text or "" for _, text in make_edge_case_rows()})
    filtered_df = filter_quality_documents(docs, model)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs.columns,
        sum(row[2] for row in scored_rows),
    )


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(4, 1)], 1), ([(0, 0), (5, 0)], 0)]
)
def test_single_class_or_empty_labels_give_constant_score(spark, known, score):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    model = fit_quality_model(docs, labels(spark, known))
    assert set(to_sorted_tuples(score_quality(docs, model), "score")) == {(score,)}


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert (
        to_sorted_tuples(
            score_quality(docs, fit_quality_model(docs, labels(spark, [(1, 1)])))
        )
        == []
    )
