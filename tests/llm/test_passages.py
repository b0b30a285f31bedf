"""Test passage deduplication against a brute-force search of all windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from dqstream.llm import passages as operator
from dqstream.llm.compact_windows import TokenLists, rehash
from dqstream.llm.passage_rule import PassageRule
from dqstream.llm.passages import remove_repeated_passages
from dqstream.llm.words import Words, shingles
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_words,
    shingle_set,
    words_of,
)
from tests.support import sort_rows, to_records, read_input_rows, to_sorted_tuples


def cut(spark, texts: list[list[str]], rule: PassageRule = PassageRule()) -> list[dict]:
    docs = documents(spark, enumerate(map(" ".join, texts)))
    return sorted(
        to_records(remove_repeated_passages(docs, rule)), key=lambda row: row["doc_id"]
    )


def removed_places(row: dict) -> set[int]:
    return {pos for span in row["spans"] for pos in range(span["start"], span["end"])}


def find_exact_duplicates(texts: list[list[str]], length: int) -> list[set[int]]:
    seen, duplicate_positions = set(), []
    for text in texts:
        passages = [
            " ".join(text[start : start + length])
            for start in range(len(text) - length + 1)
        ]
        starts = [start for start, passage in enumerate(passages) if passage in seen]
        duplicate_positions.append(
            {pos for start in starts for pos in range(start, start + length)}
        )
        seen.update(passages)
    return duplicate_positions


def find_near_duplicates(
    texts: list[list[str]], rule: PassageRule, banded: bool
) -> list[set[int]]:
    """Return each text's word positions in passages that nearly duplicate a passage of an earlier text.

    If ``banded``, compare only passages that share an LSH band signature.
    """
    seen_windows, duplicate_positions = [], []
    for text in texts:
        words = Words(pa.array([" ".join(text)]))
        tokens, _ = shingles(words.hashes(), words.bounds, rule.shingle_words)
        hashes = np.array(
            [rehash(tokens, seed) for seed in range(rule.bands * rule.hashes_per_band)]
        )
        tokens, doc_windows, positions = tokens.tolist(), [], set()
        for start in range(len(text) - rule.words + 1):
            end, window = start + rule.width - 1, set(
                tokens[start : start + rule.width]
            )
            min_hashes = hashes[:, start : end + 1].min(1).reshape(rule.bands, -1)
            signatures = set(enumerate(map(tuple, min_hashes.tolist())))
            if any(
                100 * len(window & candidate) >= rule.percent * len(window | candidate)
                for candidate, candidate_signatures, head, tail in seen_windows
                if tokens[start] in head and tokens[end] in tail
                if signatures & candidate_signatures or not banded
            ):
                positions.update(range(start, start + rule.words))
            boundary_tokens = (
                set(tokens[max(i - rule.slack, 0) : i + rule.slack + 1])
                for i in (start, end)
            )
            doc_windows.append((window, signatures, *boundary_tokens))
        seen_windows += doc_windows
        duplicate_positions.append(positions)
    return duplicate_positions


@pytest.fixture
def comparisons(monkeypatch) -> list[tuple[int, int]]:
    """Record the tile pair count and the stored text size in bytes for each comparison step."""
    metrics = []
    original_compared = operator._compared

    def record_metrics(pairs, tiles, *args):
        metrics.append(
            (pairs.count(), tiles.selectExpr("sum(octet_length(text))").first()[0])
        )
        return original_compared(pairs, tiles, *args)

    monkeypatch.setattr(operator, "_compared", record_metrics)
    return metrics


def test_compact_windows_give_min_hash_of_every_long_subsequence():
    tokens = np.random.default_rng(0).integers(0, 2**64, 40, np.uint64)[
        np.arange(150) ** 2 % 37
    ]
    token_lists = TokenLists(tokens, np.array([0, 90, 98, 150]), 8)
    hashes = rehash(tokens, 3)
    windows = list(zip(*token_lists.compact_windows(3)))
    for low, high in ((0, 90), (90, 98), (98, 150)):
        for first in range(low, high):
            for last in range(first + 7, high):
                (centre,) = (
                    c for start, c, end in windows if start <= first <= c <= last < end
                )
                assert hashes[centre] == hashes[first : last + 1].min()
    assert len(windows) < 2 * 150 / 8


def test_removes_exact_span_of_shared_passage_from_all_but_first_document(spark):
    rng = random.Random(1)
    passage = random_words(rng, 50)
    short_passage = random_words(rng, 49)
    prefix_lengths = [0, 7, 1000, 2030]
    contexts = [
        (random_words(rng, rng.choice(prefix_lengths)), random_words(rng, i % 3 * 30))
        for i in range(60)
    ]
    texts = [prefix + passage + suffix for prefix, suffix in contexts]
    texts += [
        random_words(rng, 20) + short_passage + random_words(rng, 20) for _ in range(5)
    ]
    result = cut(spark, texts)
    for row, (prefix, suffix) in list(zip(result, contexts))[1:]:
        assert row["spans"] == [
            {"start": len(prefix), "end": len(prefix) + 50, "source_id": 0}
        ]
        assert (row["text"].split(), row["removed_words"]) == (prefix + suffix, 50)
    assert all(result[i]["text"] == " ".join(texts[i]) for i in (0, *range(60, 65)))


@pytest.mark.parametrize("edit", [["other"], [], ["kept", "added"]])
def test_detects_passages_with_substituted_deleted_or_inserted_word(spark, edit):
    rng, texts = random.Random(len(edit)), []
    for _ in range(100):
        head = random_words(rng, 35)
        tail = random_words(rng, 35)
        for middle in (["kept"], edit):
            texts.append(
                random_words(rng, 25) + head + middle + tail + random_words(rng, 9)
            )
    result = cut(spark, texts)
    assert not any(row["spans"] for row in result[::2])
    assert all(
        removed_places(row) <= set(range(25, 95 + len(edit))) for row in result[1::2]
    )
    assert sum(row["removed_words"] >= 50 for row in result[1::2]) >= 95


def test_detects_exact_duplicates_despite_earlier_fragments(
    spark, nothing_fits_a_broadcast
):
    rng = random.Random(2)
    passages = [random_words(rng, 50) for _ in range(30)]
    fragments = [
        passage[start : start + 43] for passage in passages for start in (0, 3, 7)
    ]
    periodic = [
        ["echo"] * 3000,
        ["echo"] * 50,
        ["tick", "tock"] * 40,
        ["tock", "tick"] * 30,
    ]
    texts = [
        random_words(rng, 15) + body + random_words(rng, 15)
        for body in fragments + passages * 2 + periodic
    ]
    assert list(map(removed_places, cut(spark, texts))) == find_exact_duplicates(
        texts, 50
    )


def test_detects_most_near_duplicates_despite_earlier_fragments(spark):
    rng = random.Random(7)
    passages = [random_words(rng, 50) for _ in range(100)]
    fragments = [passage[:42] for passage in passages for _ in range(3)]
    edited = [[*passage[:20], "other", *passage[21:]] for passage in passages]
    texts = [
        random_words(rng, 15) + body + random_words(rng, 15)
        for body in fragments + passages + edited
    ]
    removed_counts = [row["removed_words"] for row in cut(spark, texts)]
    assert not any(removed_counts[:400])
    assert removed_counts[400:].count(50) >= 95


def test_detects_near_duplicates_despite_earlier_template_variant(spark):
    rng, texts = random.Random(8), []
    for _ in range(200):
        template = random_words(rng, 50)
        for first_value, second_value in (("a1", "b1"), ("a2", "b2"), ("a2", "b3")):
            texts.append(
                [
                    *template[:15],
                    first_value,
                    *template[16:35],
                    second_value,
                    *template[36:],
                ]
            )
    expected = find_near_duplicates(texts, PassageRule(), banded=True)
    removed = list(map(removed_places, cut(spark, texts)))
    assert sum(map(bool, expected)) >= 195
    assert (
        sum(not required <= actual for required, actual in zip(expected, removed)) == 0
    )
    assert not any(removed[0::3] + removed[1::3])


def test_removed_passage_can_be_source_of_later_duplicate(
    spark, nothing_fits_a_broadcast
):
    rng, texts = random.Random(10), []
    for _ in range(200):
        base = random_words(rng, 50)
        texts += [
            [*base[:15], "one", *base[16:]],
            base,
            [*base[:35], "other", *base[36:]],
        ]
    expected = find_near_duplicates(texts, PassageRule(), banded=True)
    result = cut(spark, texts)
    assert sum(map(bool, expected[2::3])) >= 195
    assert (
        sum(
            not required <= removed_places(row)
            for required, row in zip(expected, result)
        )
        == 0
    )
    assert not any(row["spans"] for row in result[::3])
    for row in result[2::3]:
        assert all(span["source_id"] == row["doc_id"] - 1 for span in row["spans"])


def test_documents_sharing_a_block_are_not_compared_pairwise(spark, comparisons):
    block = random_words(random.Random(11), 48)
    texts = [
        [f"a{prefix_id}", *block, f"b{suffix_id}"]
        for prefix_id in range(15)
        for suffix_id in range(15)
    ]
    texts += [[*text[:25], "other", *text[26:]] for text in texts[::45]]
    removed = list(map(removed_places, cut(spark, texts)))
    assert removed == find_near_duplicates(texts, PassageRule(), banded=False)
    assert list(map(len, removed)) == [0] * 225 + [50] * 5
    pair_counts, stored_bytes = zip(*comparisons)
    assert sum(pair_counts) < 6 * len(texts)
    assert max(stored_bytes) < 0.7 * sum(len(" ".join(text)) for text in texts)


def test_identical_texts_are_deduplicated_to_one_candidate(spark, comparisons):
    template = random_words(random.Random(12), 50)
    original = [*template[:15], "one", *template[16:35], "other", *template[36:]]
    texts = [original] * 100 + [
        [*template[:pos], "end", *template[pos + 1 :]] for pos in (0, 49)
    ] * 60
    removed = list(map(removed_places, cut(spark, [*texts, template])))
    assert removed == find_near_duplicates(
        [*texts, template], PassageRule(), banded=False
    )
    assert sum(pair_count for pair_count, _ in comparisons[1:]) < len(texts)


def make_texts_with_shared_block(num_contexts: int) -> list[list[str]]:
    """Wrap one shared block in ``num_contexts`` short prefix/suffix pairs, with two distinct texts per pair."""
    rng = random.Random(13)
    block = random_words(rng, 50)
    variants = [
        random_words(rng, 4) + block + random_words(rng, 4) for _ in range(num_contexts)
    ]
    return [[f"own{i}", *variants[i // 2]] for i in range(2 * num_contexts)]


def test_documents_sharing_a_block_are_indexed_only_by_queried_keys(spark, monkeypatch):
    counts, original_having = [], operator._having

    def record_row_counts(df, *args):
        filtered_df = original_having(df, *args)
        if df.columns == ["doc_id", "tile", "key"]:
            counts.append((df.count(), filtered_df.count()))
        return filtered_df

    monkeypatch.setattr(operator, "_having", record_row_counts)
    texts = make_texts_with_shared_block(150)
    assert list(map(removed_places, cut(spark, texts))) == find_exact_duplicates(
        texts, 50
    )
    ((generated_count, matched_count),) = counts
    assert len(texts) < matched_count <= generated_count < 1.05 * matched_count


def test_saturated_bloom_filter_misses_no_duplicates(spark, monkeypatch):
    monkeypatch.setattr("dqstream.llm.hash_filter.MAX_BLOCKS", 1)
    texts = make_texts_with_shared_block(50)
    assert list(map(removed_places, cut(spark, texts))) == find_exact_duplicates(
        texts, 50
    )


@pytest.mark.parametrize(
    ("rule", "vocabulary"),
    [(PassageRule(), 50_000), (PassageRule(words=14, shingle_words=2, percent=70), 5)],
)
def test_removals_from_edited_copies_are_bounded_by_lsh_and_brute_force(
    spark, rule, vocabulary
):
    rng, texts = random.Random(9), []
    originals = [
        random_words(rng, rule.words + 25, vocabulary),
        random_words(rng, rule.words // 2 - 3) * 3,
    ]
    for _ in range(120):
        texts.append(list(rng.choice(originals)))
        for _ in range(rng.randrange(1, 5)):
            pos = rng.randrange(len(texts[-1]))
            texts[-1][pos : pos + rng.randrange(2)] = random_words(
                rng, rng.randrange(3), 2
            )
    lower_bound, upper_bound = (
        find_near_duplicates(texts, rule, banded) for banded in (True, False)
    )
    removed = list(map(removed_places, cut(spark, texts, rule)))
    assert any(lower_bound)
    assert (
        sum(len(required - actual) for required, actual in zip(lower_bound, removed))
        == 0
    )
    assert (
        sum(len(actual - allowed) for allowed, actual in zip(upper_bound, removed)) == 0
    )


def test_removals_are_bounded_by_exact_and_similar_windows(spark):
    rng = random.Random(3)
    rule = PassageRule(words=12, shingle_words=2, percent=60)
    phrases = [random_words(rng, rng.randrange(1, 9), 40) for _ in range(9)]
    texts = [sum(rng.choices(phrases, k=12), []) for _ in range(25)]
    seen_windows = []
    for text, row, exact_positions in zip(
        texts, cut(spark, texts, rule), find_exact_duplicates(texts, 12)
    ):
        doc_windows = [
            shingle_set(text[start : start + 12], 2) for start in range(len(text) - 11)
        ]
        similar_positions = {
            pos
            for start, window in enumerate(doc_windows)
            if any(
                100 * len(window & candidate) >= 60 * len(window | candidate)
                for candidate in seen_windows
            )
            for pos in range(start, start + 12)
        }
        assert exact_positions <= removed_places(row) <= similar_positions
        seen_windows += doc_windows


def test_detects_all_exact_duplicates_in_stored_corpus(spark, small_dir):
    texts = [words_of(row["text"]) for row in read_input_rows(small_dir, "documents")]
    expected = find_exact_duplicates(texts, 50)
    assert any(expected)
    assert all(
        required <= removed_places(row)
        for required, row in zip(expected, cut(spark, texts))
    )


def test_handles_edge_case_rows(spark):
    passage = " ".join(random_words(random.Random(4), 60))
    unchanged = [
        *make_edge_case_rows(),
        (20, f"{passage}\n{passage}"),
        (20, passage),
        (None, passage),
    ]
    duplicates = [(21, f"Intro:\n{passage.upper()} \tend")] * 2 + [
        (22, make_edge_case_rows()[11][1])
    ]
    result = remove_repeated_passages(
        documents(spark, [*unchanged, *duplicates, (21, "own text")])
    )
    expected = [*unchanged, *[(21, "Intro:\nend")] * 2, (22, ""), (21, "own text")]
    assert to_sorted_tuples(result, "doc_id", "text") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert cut(spark, []) == []
