"""Split texts into pre-tokens: spans whose boundaries a tokenizer never merges across."""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from dqstream.llm.arrays import from_binary, to_binary
from dqstream.llm.words import code_points

# Contraction suffixes that the byte-level split pattern keeps attached to an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One example per class (letter, number, other). A character that groups with none is whitespace.
_CLASS_EXAMPLES = "a1!"
_UNSEEN, _SPACE = -1, len(_CLASS_EXAMPLES)

_PROBE = "  It's a  TEST:\tfine, naïve ﬁ 1234 and 東京!\n\nof the end "


class PreTokenizer(ABC):
    """Splits texts so that the token counts of the pre-tokens sum to that of the full text."""

    @abstractmethod
    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of valid UTF-8 texts as byte strings, with per-text offsets."""

    @abstractmethod
    def count_text(self, text: str) -> int:
        """Count the tokens in a text using the underlying tokenizer library."""

    def count_pieces(self, pre_tokens: Iterable[bytes]) -> list[int]:
        """Return the token count of each pre-token."""
        return [self.count_text(pre_token.decode()) for pre_token in pre_tokens]


class WhitespacePreTokenizer(PreTokenizer):
    """Splits into words with their leading spaces, for ``tokenizers`` files that drop whitespace."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return _split_before_spaces(texts)

    def count_text(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))


class ByteLevelPreTokenizer(WhitespacePreTokenizer):
    """Splits into runs of letters, numbers, whitespace or other characters, for byte-level BPE.

    Each character's class is looked up through the tokenizer library and cached, which avoids a
    Unicode version mismatch with the library.
    """

    def __init__(self, content: bytes):
        super().__init__(content)
        self._classes = np.full(0x110000, _UNSEEN, np.int8)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        special_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._special = re.compile(special_pattern.encode() or b"(?!)")

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = from_binary(texts)
        codepoints, char_offsets = code_points(data)
        special_spans = np.searchsorted(
            char_offsets, self._find_specials(data, text_offsets)
        )
        # The split pattern never looks past the end of a text or into a special token.
        is_boundary = np.zeros(len(codepoints) + 1, bool)
        is_boundary[np.searchsorted(char_offsets, text_offsets)] = is_boundary[
            special_spans
        ] = True

        classes = self._classify(codepoints)
        split_mask = is_boundary.copy()
        split_mask[1:-1] |= classes[1:] != classes[:-1]
        last_spaces = np.flatnonzero(
            (classes == _SPACE) & split_mask[1:] & ~is_boundary[1:]
        )
        split_mask[last_spaces] = True
        split_mask[last_spaces + 1] = codepoints[last_spaces] != ord(" ")

        apostrophes = np.flatnonzero((codepoints == ord("'")) & split_mask[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[codepoints[matches + offset] == ord(letter)]
            split_mask[matches + 1], split_mask[matches + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            split_mask[start + 1 : end] = False
        return _split_at_offsets(data, char_offsets[split_mask], text_offsets)

    def _find_specials(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        spans = [
            match.span()
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
            for match in self._special.finditer(data.data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _classify(self, codepoints: np.ndarray) -> np.ndarray:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for codepoint in np.unique(
            codepoints[self._classes[codepoints] == _UNSEEN]
        ).tolist():
            in_class = [
                len(pre_tokenize(example + chr(codepoint))) == 1
                for example in _CLASS_EXAMPLES
            ]
            self._classes[codepoint] = [*in_class, True].index(True)
        return self._classes[codepoints]


class SentencePiecePreTokenizer(PreTokenizer):
    """Pre-tokenizer for SentencePiece models, which prepend a space and preserve all whitespace."""

    def __init__(self, content: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return _split_before_spaces(
            with_leading_space(pc.replace_substring(texts, "▁", " "))
        )

    def count_text(self, text: str) -> int:
        return len(self._processor.encode(text))

    def count_pieces(self, pre_tokens: Iterable[bytes]) -> list[int]:
        # SentencePiece adds the leading space itself, unless the text is empty.
        return [
            self.count_text(pre_token[1:].decode()) or 1 for pre_token in pre_tokens
        ]


class TokenizerFile:
    """The contents of a ``.json`` or ``.model`` tokenizer file, shipped to tasks to load there."""

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        if Path(path).suffix == ".model":
            self._kind = SentencePiecePreTokenizer
        else:
            config = json.loads(self._content)["pre_tokenizer"] or {}
            self._kind = (
                ByteLevelPreTokenizer
                if config.get("type") == "ByteLevel"
                else WhitespacePreTokenizer
            )
        pre_tokenizer = self.open()
        pre_tokens = pre_tokenizer.split(pa.array([_PROBE]))[0].to_pylist()
        if sum(pre_tokenizer.count_pieces(pre_tokens)) != pre_tokenizer.count_text(
            _PROBE
        ):
            raise ValueError(f"The tokenizer {path} cannot be counted by pre-token.")

    def open(self) -> PreTokenizer:
        """Load the tokenizer."""
        return self._kind(self._content)


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to every non-empty text."""
    prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
    return pc.if_else(pc.greater(pc.binary_length(texts), 0), prefixed, texts)


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, text_offsets = from_binary(texts)
    is_space = data == ord(" ")
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_space[1:] & ~is_space[:-1]
    split_mask[text_offsets] = True
    return _split_at_offsets(data, np.flatnonzero(split_mask), text_offsets)


def _split_at_offsets(
    data: np.ndarray, split_offsets: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    return to_binary(data, split_offsets), np.searchsorted(split_offsets, text_offsets)
