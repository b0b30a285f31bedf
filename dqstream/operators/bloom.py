"""Blocked Bloom filters stored as tables of 64-bit words.

All bits for a key fall in one word, so building a filter takes one aggregation and probing it one
equi-join. No single node has to hold the whole filter, and its size is independent of key length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Five keys per word and five bits per key give a false positive rate of about 1%.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 5
_MIN_WORDS = 1024

_ALL_BITS_SET = "(bits & mask) <=> mask"


def build_id_filter(df: DataFrame) -> DataFrame:
    """Build a Bloom filter of transaction ids as ``(word_no, bits)`` rows, about 3.2 bytes per id.

    The last word is always present so that readers can infer the filter's length.
    """
    n_ids = df.selectExpr(
        "hll_sketch_estimate(hll_sketch_agg(transaction_id, 14))"
    ).first()[0]
    n_words = _required_word_count(n_ids)
    last_word = df.sparkSession.sql(f"SELECT {n_words - 1}L, 0L")
    return _words(_key_masks(df, "transaction_id", n_words).union(last_word))


def probe_id_filter(ids: DataFrame, id_filter: DataFrame) -> DataFrame:
    """Add ``maybe_seen`` to distinct ids: true for all in the filter and about 1% of the others."""
    n_words = id_filter.agg(F.max("word_no")).first()[0] + 1
    return (
        ids.select("*", *_word_and_mask("transaction_id", n_words))
        .join(id_filter, "word_no", "left")
        .selectExpr(*ids.columns, f"{_ALL_BITS_SET} AS maybe_seen")
    )


def _required_word_count(n_keys: int) -> int:
    return _MIN_WORDS + n_keys // _KEYS_PER_WORD


def _key_masks(df: DataFrame, key: str, n_words: int) -> DataFrame:
    return df.filter(f"{key} IS NOT NULL").select(*_word_and_mask(key, n_words))


def _words(masks: DataFrame) -> DataFrame:
    return masks.groupBy("word_no").agg(F.expr("bit_or(mask) AS bits"))


def _word_and_mask(key: str, n_words: int) -> list[Column]:
    # Each bit position comes from a separate 6-bit slice of a second hash.
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}, 1), {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return [
        F.expr(f"pmod(xxhash64({key}), {n_words}L) AS word_no"),
        F.expr(f"{mask_sql} AS mask"),
    ]
