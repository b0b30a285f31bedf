"""Test curriculum mixing against hand-computed targets and integrals."""

import random
from collections import Counter

import pytest

from dqstream.llm.mixing import Curriculum, mix_sources
from dqstream.llm.queries import ROTATING_SCHEDULES
from tests.llm.corpora import make_edge_case_rows, with_conflicting_columns, words_of
from tests.support import assert_same_rows, sort_rows, to_records, to_sorted_tuples

ROTATING_CURRICULUM = Curriculum(ROTATING_SCHEDULES)


def corpus(spark, rows):
    schema = "doc_id long, text string, source string"
    return with_conflicting_columns(spark.createDataFrame(list(rows), schema))


def make_ten_word_documents(**counts: int) -> list[tuple]:
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, "word " * 10, None if source == "null" else source)
        for doc_id, source in enumerate(sources)
    ]


def count_sampled_by_source(plan: list[dict]) -> Counter:
    sampled_words = Counter()
    for row in plan:
        sampled_words[row["source"]] += row["taken"]
    return sampled_words


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # 3000 words are split by weights 5, 2, 1, 5. Z is capped immediately, null only after the first redistribution.
    docs = corpus(spark, make_ten_word_documents(é=60, null=70, a=60, Z=10))
    plan = to_records(mix_sources(docs, ROTATING_CURRICULUM).plan())
    targets = {"Z": 200, "a": 2800 / 3, "é": 1400 / 3, None: 1400}
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    assert count_sampled_by_source(plan) == pytest.approx(targets, abs=5)


def test_source_order_follows_schedules(spark):
    curriculum = Curriculum([(0, 0)], named={"early": (2, 0), "late": (0, 2)})
    docs = corpus(spark, make_ten_word_documents(early=400, late=400, unwanted=50))
    mix = mix_sources(docs, curriculum, total_share=800 / 850)
    source_order = [row.source for row in mix.stream(shards=5).collect()]
    assert Counter(source_order) == {"early": 400, "late": 400}
    for fraction in (0.1, 0.25, 0.5, 0.9):
        assert source_order[: int(800 * fraction)].count("late") == pytest.approx(
            400 * fraction**2, abs=1
        )


def test_source_is_skipped_while_weight_is_zero(spark):
    curriculum = Curriculum([(1, 1, 1, 1)], named={"paused": (3, 0, 0, 3)})
    mix = mix_sources(
        corpus(spark, make_ten_word_documents(paused=90, steady=90)),
        curriculum,
        total_share=1,
    )
    source_order = [row.source for row in mix.stream().collect()]
    assert set(source_order[76:104]) == {"steady"}
    assert source_order[:76].count("paused") == 45


def test_stream_matches_plan_sorted_by_position(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, "w " * rng.randrange(60), rng.choice("aaaaabcd"))
        for doc_id in range(500)
    ]
    docs = corpus(spark, rows)
    mix = mix_sources(docs, ROTATING_CURRICULUM)
    plan = to_records(mix.plan())
    samples = sorted(
        (position, row["doc_id"], row["size"])
        for row in plan
        for position in row["positions"]
    )
    stream = mix.stream()
    assert stream.columns == docs.columns
    assert [row.doc_id for row in stream.collect()] == [
        doc_id for _, doc_id, _ in samples
    ]
    cumulative_words = 0
    for position, _, size in samples:
        assert abs(position - (cumulative_words + size / 2)) <= 3 * 60 / 2
        cumulative_words += size
    repartitioned_mix = mix_sources(docs.repartition(3), ROTATING_CURRICULUM)
    assert_same_rows(
        repartitioned_mix.plan().drop("positions"), mix.plan().drop("positions")
    )


def test_edge_case_rows_appear_once_in_plan(spark):
    rows = [
        (doc_id, text, ("x", None)[i % 2])
        for i, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    rows += [(7, "one row many times over", "y")] * 4000
    mix = mix_sources(corpus(spark, rows), ROTATING_CURRICULUM, total_share=0.5)
    plan = to_records(mix.plan())
    expected_sizes = sort_rows(
        (doc_id, len(words_of(text))) for doc_id, text, _ in rows
    )
    assert to_sorted_tuples(mix.plan(), "doc_id", "size") == expected_sizes
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in plan)
    target = next(row["target"] for row in plan if row["source"] == "y")
    assert 0 < target < 20_000
    assert count_sampled_by_source(plan)["y"] == pytest.approx(target, abs=2.5)
    assert mix.stream().count() == sum(len(row["positions"]) for row in plan)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_input_without_words_returns_empty_stream(spark, rows):
    mix = mix_sources(corpus(spark, rows), ROTATING_CURRICULUM)
    assert to_sorted_tuples(mix.plan(), "target", "taken") == [(0.0, 0)] * len(rows)
    assert mix.stream().count() == 0


@pytest.mark.parametrize("schedules", [[(1,)], [(1, 2), (1, 2, 3)], [(1, -1)]])
def test_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(ValueError, match="Schedules"):
        Curriculum(schedules)
