"""A Bloom filter built with Spark and probed with NumPy, so tasks emit fewer non-matching rows."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Allocate one 64-bit block per hash, up to this limit. At four hashes per block, the false positive
# rate is about 1 in 200. There are no false negatives at any load.
MAX_BLOCKS = 2**23

# The high bits of a hash select the block; each group of six low bits selects a bit within it.
_LOW_BITS = 36
_SHIFTS = range(0, _LOW_BITS, 6)


class HashFilter:
    """A blocked Bloom filter over the materialized, single-column DataFrame ``hashes``.

    The values must be well-mixed 64-bit integers.
    """

    def __init__(self, hashes: DataFrame):
        n_blocks = min(max(hashes.count(), 1), MAX_BLOCKS)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in _SHIFTS
        )
        block_masks = (
            hashes.toDF("hash")
            .groupBy(
                F.expr(f"int(pmod(shiftright(hash, {_LOW_BITS}), {n_blocks}))").alias(
                    "block"
                )
            )
            .agg(F.bit_or(F.expr(mask_expr)).alias("bits"))
            .toArrow()
        )
        self._blocks = np.zeros(n_blocks, np.int64)
        self._blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        """Test signed ``hashes`` for membership, with few false positives and no false negatives."""
        blocks = self._blocks[(hashes >> _LOW_BITS) % len(self._blocks)]
        found = 1
        for shift in _SHIFTS:
            found &= blocks >> ((hashes >> shift) & 63)
        return found == 1
