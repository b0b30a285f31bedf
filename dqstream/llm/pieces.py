"""SentencePiece encoding and decoding, with seeded BPE-dropout.

BPE-dropout (Provilkov, Emelianenko and Voita, 2020) exposes a model to many segmentations of the
same word. Skipped merges are chosen by a keyed hash instead of a random generator, so the IDs are
deterministic across task retries, reruns and repartitioning. Neither operation requires a shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dqstream.llm.arrays import lengths_to_offsets, slices, to_lists
from dqstream.llm.merges import PieceModel


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 1,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row, returning its ``keys``, ``piece_ids``, ``n_pieces`` and ``lossless``.

    Each candidate merge is skipped with probability ``dropout``, determined by the seed, the row's
    keys, and the merge's position and piece. Use the epoch as the seed to vary segmentations
    between epochs. ``lossless`` is true if decoding the IDs reproduces the full ``text``.

    Without dropout, the IDs match the ``sentencepiece`` library with one exception: the library
    converts a literal U+2581 to a space, whereas this function preserves it as bytes. Null text is
    treated as empty and produces no pieces, and invalid UTF-8 is replaced with U+FFFD. Duplicate
    rows get identical IDs, and null is a valid key value. Texts are never truncated. Other columns
    are ignored, and empty input produces empty output.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout must lie between 0 and 1.")
    model = PieceModel(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", size=2**19):
            row_seeds = batch["draw"].to_numpy().view(np.uint64)
            ids, offsets = model.encode(batch["text"], row_seeds, dropout)
            decoded = pa.array(model.decode(ids, offsets), batch["text"].type)
            yield pa.record_batch(
                {
                    "keys": batch["keys"],
                    "piece_ids": to_lists(ids, offsets),
                    "n_pieces": np.diff(offsets),
                    "lossless": pc.equal(decoded, batch["text"]),
                }
            )

    input_df = docs.select(
        F.struct(*keys).alias("keys"),
        F.xxhash64(F.lit(seed), *keys).alias("draw"),
        F.expr("make_valid_utf8(coalesce(string(text), ''))").alias("text"),
    )
    schema = _schema_with_keys(
        input_df, "piece_ids array<int>, n_pieces bigint, lossless boolean"
    )
    return input_df.mapInArrow(encode, schema).select(
        "keys.*", "piece_ids", "n_pieces", "lossless"
    )


def decode_pieces(
    encoded: DataFrame, model_path: str, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``piece_ids``, returning its ``keys`` and ``text``.

    A null list decodes to an empty string. Null IDs, out-of-vocabulary IDs and control pieces are
    skipped. Duplicate rows are each decoded, other columns are ignored, and empty input produces
    empty output.
    """
    model = PieceModel(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "piece_ids"):
            id_lists = batch["piece_ids"]
            ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
            in_vocab = (ids >= 0) & (ids < model.size)
            offsets = lengths_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            texts = model.decode(ids[in_vocab], lengths_to_offsets(in_vocab)[offsets])
            yield pa.record_batch(
                {"keys": batch["keys"], "text": pa.array(texts, pa.string())}
            )

    input_df = encoded.select(
        F.struct(*keys).alias("keys"), F.col("piece_ids").cast("array<int>")
    )
    return input_df.mapInArrow(
        decode, _schema_with_keys(input_df, "text string")
    ).select("keys.*", "text")


def _schema_with_keys(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([df.schema["keys"], *StructType.fromDDL(columns_ddl)])
