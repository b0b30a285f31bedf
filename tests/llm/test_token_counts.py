"""Compare token counts with the reference tokenizer libraries."""

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from dqstream.llm.pretokens import TokenizerFile
from dqstream.llm.queries import tokenizer_file
from dqstream.llm.token_counts import count_tokens
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import sort_rows, to_sorted_tuples

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
EDGE_CASE_FRAGMENTS = [*" \n\t 'stremlvd1!é▁東", "  ", "<|endoftext|>"]


def load_reference_token_counter(name: str):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_file(name)
        )
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def expected_counts(rows: list[tuple], name: str) -> list[tuple]:
    counter = load_reference_token_counter(name)
    return sort_rows(
        (doc_id, len((text or "").encode()), counter(text or ""))
        for doc_id, text in rows
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    counts_df = count_tokens(
        documents(spark, make_edge_case_rows()), tokenizer_file(name)
    )
    assert to_sorted_tuples(counts_df) == expected_counts(make_edge_case_rows(), name)


@pytest.mark.parametrize("bound", [0, 20])
def test_counts_match_when_pre_tokens_exceed_broadcast_limit(spark, monkeypatch, bound):
    monkeypatch.setattr("dqstream.llm.token_counts.MAX_COMMON_PRE_TOKENS", bound)
    counts_df = count_tokens(
        documents(spark, make_edge_case_rows()), tokenizer_file(TOKENIZER_FILES[0])
    )
    assert to_sorted_tuples(counts_df) == expected_counts(
        make_edge_case_rows(), TOKENIZER_FILES[0]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pre_token_piece_counts_sum_to_reference_count_for_any_text(name):
    tokenizer = TokenizerFile(tokenizer_file(name)).open()
    counter = load_reference_token_counter(name)
    text_strategy = st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=1)
    ).map("".join)

    @given(st.lists(text_strategy, min_size=1))
    @settings(max_examples=300, deadline=None, database=None)
    def check_counts(texts):
        pre_tokens, offsets = tokenizer.split(pa.array(texts))
        piece_counts = tokenizer.count_pieces(pre_tokens.to_pylist())
        assert [sum(piece_counts[a:b]) for a, b in zip(offsets, offsets[1:])] == list(
            map(counter, texts)
        )

    check_counts()


def test_byte_level_pre_tokens_match_reference_tokenizer():
    tokenizer = TokenizerFile(tokenizer_file(TOKENIZER_FILES[0])).open()
    pre_tokens, _ = tokenizer.split(pa.array(["We'll  go 2,\nx"]))
    assert pre_tokens.to_pylist() == [
        b"We",
        b"'ll",
        b" ",
        b" go",
        b" 2",
        b",",
        b"\n",
        b"x",
    ]


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_file(TOKENIZER_FILES[0])).count()
        == 0
    )
