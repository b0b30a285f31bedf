"""Word splitting and n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from dqstream.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    extract_byte_ranges,
    from_binary,
    mix,
    concat_ranges,
)

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ALL = slice(None)


class Words:
    """The words in a batch of texts, as defined by ``WORD_PATTERN``. A null text has no words.

    ``starts`` and ``ends`` are each word's byte offsets into ``data``. ``byte_bounds`` holds the
    per-text byte offsets, and ``bounds`` the per-text word offsets.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = from_binary(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def coded(
        self, selection: np.ndarray | slice = _ALL
    ) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words; return their codes and a 64-bit hash per distinct word."""
        encoded = extract_byte_ranges(
            self.data, self.starts[selection], self.ends[selection]
        ).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return encoded.indices.to_numpy(), hashes

    def hashes(self, selection: np.ndarray | slice = _ALL) -> np.ndarray:
        """Return the 64-bit hash of each word in ``selection`` (all words by default)."""
        codes, vocabulary_hashes = self.coded(selection)
        return vocabulary_hashes[codes]


def extend(ngram_hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word."""
    return mix(ngram_hashes * GOLDEN_GAMMA + next_word_hashes)


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles, in order, and their per-text offsets."""
    ngram_hashes = hashes
    for shift in range(1, size):
        ngram_hashes = extend(ngram_hashes[:-1], hashes[shift:])
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return ngram_hashes[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 into code points and their byte offsets."""
    points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)
    return points, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
