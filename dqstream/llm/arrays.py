"""NumPy helpers for the work inside one task.

Many short lists are kept as one flat array and their ``bounds``: list ``i`` is
``flat[bounds[i]:bounds[i + 1]]``. That is also how Arrow stores lists and texts.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def mix_scalar(value: int) -> int:
    """``mix`` for a single value, where an array would cost more than the arithmetic."""
    value = (value ^ value >> 30) * int(_MIX_MULTIPLIER_1) % 2**64
    value = (value ^ value >> 27) * int(_MIX_MULTIPLIER_2) % 2**64
    return value ^ value >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of lists of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The number of the list that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(
    flat: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each list."""
    totals = np.zeros(len(bounds) - 1, dtype)
    filled = np.flatnonzero(np.diff(bounds))
    totals[filled] = np.add.reduceat(flat, bounds[filled], dtype=dtype)
    return totals


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them. The first row does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def to_lists(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements and bounds of an Arrow column of lists. A null is an empty list."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(lengths)


def to_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of byte strings."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of an Arrow column of texts or byte strings. A null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Byte ranges, which must ascend and not overlap, as an Arrow column."""
    with_gaps = to_binary(data, np.append(np.column_stack([starts, ends]), len(data)))
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def compress(numbers: np.ndarray) -> bytes:
    """Whole numbers that are mostly small, whose bytes compress best plane by plane."""
    planes = numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T
    used = planes[: -(-int(numbers.max(initial=0)).bit_length() // 8)]
    return bytes([len(used)]) + pa.compress(used.tobytes(), "zstd", asbytes=True)


def decompress(packed: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``compress`` packed."""
    used = pa.decompress(packed[1:], packed[0] * count, "zstd", asbytes=True)
    numbers = np.zeros((count, 8), np.uint8)
    numbers[:, : packed[0]] = np.frombuffer(used, np.uint8).reshape(packed[0], count).T
    return numbers.view(np.int64).ravel()


def compress_texts(texts: pa.Array) -> pa.Array:
    """Byte strings, each compressed by itself and led by its length."""
    codec, plain = pa.Codec("zstd"), texts.to_pylist()
    packed = [
        len(own).to_bytes(4, "big") + codec.compress(own, asbytes=True) for own in plain
    ]
    return pa.array(packed, pa.binary())


def decompress_texts(packed: pa.Array) -> pa.Array:
    """The byte strings that ``compress_texts`` packed."""
    codec = pa.Codec("zstd")
    sized = ((own[4:], int.from_bytes(own[:4], "big")) for own in packed.to_pylist())
    return pa.array(
        [codec.decompress(*own, asbytes=True) for own in sized], pa.binary()
    )


def slices(
    batches: Iterable[pa.RecordBatch],
    *columns: str,
    size: int = 2**20,
    rows: int = 2048
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``columns`` hold about ``size`` bytes or list elements at a time.

    A task's working memory then follows its longest row and nothing else. Rows stay whole.
    """
    for batch in batches:
        bounds = lengths_to_offsets(sum(_lengths(batch[name]) for name in columns))
        start = 0
        while start < len(batch):
            fitting = np.searchsorted(bounds, bounds[start] + size, "right") - 1 - start
            length = min(max(int(fitting), 1), rows)
            yield batch.slice(start, length)
            start += length


def _lengths(column: pa.Array) -> np.ndarray:
    measure = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return measure(column).fill_null(0).to_numpy()
