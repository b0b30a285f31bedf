"""Arithmetic on bit-sliced numbers (O'Neil and Quass, 1997; Rinfret, O'Neil and O'Neil, 2001).

A bit-sliced number holds one value per row in two's complement. Its first axis indexes the slices,
least significant first, and its last axis is a bitmap with 64 rows per word.
"""

import numpy as np

# Compute sums in chunks of about this many words so they fit in the CPU cache.
_WORDS_PER_CHUNK = 2**15


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and row index of every set bit, in ascending order."""
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    bits = np.unpackbits(
        bitmaps[bitmap_idx, word_idx].view(np.uint8), bitorder="little"
    )
    nonzero_idx, bit_idx = np.divmod(np.flatnonzero(bits), 64)
    return bitmap_idx[nonzero_idx], word_idx[nonzero_idx] * 64 + bit_idx


def slice_attributes(rows: np.ndarray) -> np.ndarray:
    """Bit-slice each integer column, using a common width set by the largest magnitude."""
    width = int(np.abs(rows).max()).bit_length() + 1
    return np.stack([to_bitmap(rows.T >> bit & 1) for bit in range(width)], axis=1)


def weighted_sums(
    attributes: np.ndarray, weights: np.ndarray, width: int
) -> np.ndarray:
    """Compute the weighted sum of the attributes for each row of ``weights``, in ``width`` slices.

    Each attribute is multiplied once per distinct weight. Products are accumulated with carry-save
    adders, which process all slices at once; carries are propagated only at the end.
    """
    n_words = attributes.shape[-1]
    n_chunks = min(len(weights) * width * n_words // _WORDS_PER_CHUNK + 1, len(weights))
    chunks = np.array_split(np.arange(len(weights)), n_chunks)
    accumulators = [
        np.zeros((2, width, len(chunk), n_words), np.uint64) for chunk in chunks
    ]
    for attribute, attribute_weights in zip(attributes, weights.T):
        factors, factor_idx = np.unique(attribute_weights, return_inverse=True)
        products = _multiply_by_factors(
            attribute[np.arange(width).clip(max=len(attribute) - 1)], factors
        )
        for chunk, (total, carries) in zip(chunks, accumulators):
            _carry_save_add(total, carries, products.take(factor_idx[chunk], axis=1))
    return np.concatenate([_add(*acc) for acc in accumulators], axis=1)


def top_k_bitmaps(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per sum, bitmaps of the rows definitely in the top ``k`` and of ties at the cutoff.

    Slices are scanned from most to least significant. Undecided rows with a set bit are all
    selected if the total stays within ``k``. Otherwise, undecided rows without it are eliminated.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in [~sums[-1], *sums[-2::-1]]:
        expanded = selected | tied & bit_slice
        fits = np.bitwise_count(expanded).sum(1, keepdims=True) <= k
        selected = np.where(fits, expanded, selected)
        tied = tied & np.where(fits, ~bit_slice, bit_slice)
    return selected, tied


def read_values(
    sums: np.ndarray, sum_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Decode the integer value at each pair of ``sum_idx`` and ``row_idx``."""
    bits = sums[:, sum_idx, row_idx // 64].view(np.int64) >> row_idx % 64 & 1
    bits[-1] *= -1
    return (bits << np.arange(len(sums))[:, None]).sum(0)


def _multiply_by_factors(number: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply ``number`` by each factor using shift-and-add, negating it for negative factors."""
    one = np.zeros_like(number)
    one[0] = ~one[0]
    signed = np.stack([number, _add(~number, one)], axis=1)[
        :, (factors < 0).astype(np.intp)
    ]
    total, carries = np.zeros((2, *signed.shape), np.uint64)
    magnitudes = np.abs(factors)
    for bit in range(min(int(magnitudes.max()).bit_length(), len(number))):
        shifted = np.zeros_like(total)
        factor_idx = np.flatnonzero(magnitudes >> bit & 1)
        shifted[bit:, factor_idx] = signed[: len(number) - bit, factor_idx]
        _carry_save_add(total, carries, shifted)
    return _add(total, carries)


def _carry_save_add(total: np.ndarray, carries: np.ndarray, addend: np.ndarray) -> None:
    """Add ``addend`` to the carry-save number ``total + carries`` in place."""
    majority = total & addend
    total ^= addend
    np.bitwise_and(total, carries, out=addend)
    total ^= carries
    np.bitwise_or(majority[:-1], addend[:-1], out=carries[1:])


def _add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    total = left ^ right
    carry = np.zeros_like(left[0])
    for bit, both_set in enumerate(left & right):
        total[bit], carry = total[bit] ^ carry, both_set | total[bit] & carry
    return total
