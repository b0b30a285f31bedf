"""Test Stupid Backoff scores against a reference implementation of the published recursion."""

import math
import random
from collections import Counter

import pytest

from dqstream.llm.backoff import backoff_scores
from dqstream.llm.frames import checkpointed
from tests.llm.corpora import documents, make_edge_case_rows, random_words, words_of
from tests.support import assert_same_tuples, physical_plan, to_sorted_tuples


def ngram_counts(texts, order: int) -> Counter:
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*(words[offset:] for offset in range(n))))
    return counts


def reference_scores(
    rows: list[tuple], order: int, corpus: list[tuple] | None = None
) -> list[tuple]:
    corpus_counts = ngram_counts(
        (text for _, text in (rows if corpus is None else corpus)), order
    )

    def score_ngram(ngram: tuple, held_out_counts: Counter) -> float:
        count, context_count = (
            corpus_counts[key] - held_out_counts[key] for key in (ngram, ngram[:-1])
        )
        if len(ngram) == 1:
            return (count + 1) / (context_count + 1)
        return (
            count / context_count
            if count
            else 0.4 * score_ngram(ngram[1:], held_out_counts)
        )

    scores = []
    for doc_id, text in rows:
        words, held_out_counts = words_of(text), ngram_counts(
            [text] if corpus is None else [], order
        )
        ngrams = (
            tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
        )
        log10_score = math.fsum(
            math.log10(score_ngram(ngram, held_out_counts)) for ngram in ngrams
        )
        scores.append(
            (
                doc_id,
                len(words),
                log10_score,
                10 ** (-log10_score / len(words)) if words else None,
            )
        )
    return scores


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    texts = (
        " ".join(random_words(rng, rng.randrange(60), rng.choice([4, 30, 900])))
        for _ in range(200)
    )
    return [*make_edge_case_rows(), *enumerate(texts, 1000)]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_reference(spark, rows, order):
    scores_df = backoff_scores(documents(spark, rows), order=order)
    assert_same_tuples(to_sorted_tuples(scores_df), reference_scores(rows, order))


def test_single_partition_scores_match_reference(spark, rows):
    scores_df = backoff_scores(documents(spark, rows).coalesce(1))
    assert_same_tuples(to_sorted_tuples(scores_df), reference_scores(rows, 3))


@pytest.mark.parametrize("size", [0, 120])
def test_scores_documents_against_separate_corpus(spark, rows, size):
    scores_df = backoff_scores(
        documents(spark, rows[100:]), documents(spark, rows[:size])
    )
    assert_same_tuples(
        to_sorted_tuples(scores_df), reference_scores(rows[100:], 3, rows[:size])
    )


def test_counting_does_not_explode_ngrams(spark, rows, monkeypatch):
    plans = []

    def capture_plan(df):
        plans.append(physical_plan(df))
        return checkpointed(df)

    monkeypatch.setattr("dqstream.llm.backoff.checkpointed", capture_plan)
    assert_same_tuples(
        to_sorted_tuples(backoff_scores(documents(spark, rows))),
        reference_scores(rows, 3),
    )
    assert [plan.count("Exchange") for plan in plans[1:]] == [1, 1, 1]
    assert not any("explode" in plan for plan in plans)


def test_score_matches_hand_computed_value(spark):
    corpus = documents(spark, [(1, "a b c"), (2, "a b d"), (3, "c d")])
    row = backoff_scores(documents(spark, [(9, "a b c d e")]), corpus).first()
    assert row.log10_score == pytest.approx(
        math.log10(3 / 9 * 1 * 0.5 * 0.4 * 0.5 * 0.16 / 9)
    )


def test_empty_input_returns_no_scores(spark):
    assert backoff_scores(documents(spark, [])).count() == 0
