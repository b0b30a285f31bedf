"""Language-agnostic statistics that describe the surface features of a text."""

import string

import numpy as np
import pyarrow as pa

from dqstream.llm.arrays import GOLDEN_GAMMA, change_mask, parent_indices, segment_sums
from dqstream.llm.words import Words, shingles

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": b" \t\v\f\r",
    "line_breaks": b"\n",
    "punctuation": b".,;:?'\"()-",
    "exclamation_marks": b"!",
}
_SYMBOL = len(_BYTE_CLASSES)
_LAST_LETTER_CLASS = 1
_CLASS_OF_BYTE = np.array(
    [
        next(
            (i for i, members in enumerate(_BYTE_CLASSES.values()) if byte in members),
            _SYMBOL,
        )
        for byte in range(256)
    ],
    np.uint8,
)

STATISTICS = (
    *_BYTE_CLASSES,
    "symbols",
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "words_opening_without_a_letter",
    "sentence_ends",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` over each full text.

    All values are fractions of the text's bytes or words, except for the log-scaled word count and
    mean word length. A null or empty text produces zeros.
    """
    words = Words(texts)
    classes = _CLASS_OF_BYTE[words.data]
    n_bytes = np.maximum(np.diff(words.byte_bounds), 1)
    n_words = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    total_repeats, max_repeats = _count_repeats(hashes, words.bounds)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.bounds) / n_words

    return np.column_stack(
        [
            *(
                segment_sums(classes == i, words.byte_bounds) / n_bytes
                for i in range(_SYMBOL + 1)
            ),
            np.log1p(words.counts),
            np.log1p(average_over_words(word_lengths)),
            average_over_words(word_lengths <= 3),
            average_over_words(word_lengths >= 12),
            average_over_words(classes[words.starts] > _LAST_LETTER_CLASS),
            average_over_words(words.data[words.ends - 1] == ord(".")),
            total_repeats / n_words,
            max_repeats / n_words,
            _count_repeats(*shingles(hashes, words.bounds, 3))[0] / n_words,
        ]
    )


def _count_repeats(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count occurrences after the first in each list, in total and for its most frequent value."""
    prefix_bits = np.uint64((len(offsets) - 1).bit_length())
    list_prefix = parent_indices(offsets).astype(np.uint64) << (
        np.uint64(64) - prefix_bits
    )
    run_starts = np.flatnonzero(
        change_mask(np.sort(list_prefix | (hashes * GOLDEN_GAMMA) >> prefix_bits))
    )
    repeat_counts = np.diff(np.append(run_starts, len(hashes))) - 1
    distinct_offsets = np.searchsorted(run_starts, offsets)
    max_repeats = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_repeats, parent_indices(distinct_offsets), repeat_counts)
    return segment_sums(repeat_counts, distinct_offsets), max_repeats
