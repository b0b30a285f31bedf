"""Small synthetic test corpora, and pure-Python reference tokenization and shingling."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "  two  words ",
    "It's we'll they'd 'quoted' ''s\n'll 12,345.6 a1b2",
    "no break wide \u0085 next line \u001c\u0000 end\n\n\n",
    "naïve İstanbul ǅ ﬁ 東京都に住む 🦀🦀 é \U00016e40\U0001e4d0x",
    "a <|endoftext|> b<|endoftext|><|endoftext|>  <s> </s> <unk> <0x41> <|endof",
    "=" * 300 + " " * 100 + "ha" * 200,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_hash size score node row keys identity position copies vector cell count block spans "
    "label n_words first"
).split()


def random_words(
    rng: random.Random, n_words: int, vocab_size: int = 50_000
) -> list[str]:
    """Generate ``n_words`` random words from a synthetic vocabulary."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def words_of(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def shingle_set(words: list[str], size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased shingles; non-empty input below ``size`` yields one."""
    lowercased = [word.encode().lower() for word in words]
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(lowercased[start : start + size]) for start in starts}


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(vec_id, embedding)`` DataFrame with extra conflicting columns."""
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return with_conflicting_columns(df)


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, duplicate rows and ids, and null ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(random.Random(0), long_text_words)),
    ]
    duplicate = (100, "the same row three times")
    return [
        *enumerate(texts),
        *[duplicate] * 3,
        (100, "same id"),
        (None, "no id"),
        (None, None),
    ]
