"""A keyed, format-preserving permutation of digit strings, implemented as a Spark expression."""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


class Feistel:
    """A Feistel network that permutes mixed-radix digit arrays.

    The even and odd positions form the network's two halves. Each round shifts every digit of one
    half, modulo its radix, by an amount derived from a keyed SHA-256 of the other half. Every round
    is therefore a permutation of exactly the values that the radices allow, so the format is
    preserved without cycle walking.
    """

    def __init__(self, secret: str, inverse: bool = False):
        if not secret:
            raise ValueError("Pseudonyms need a secret.")
        self._key = hashlib.sha256(secret.encode()).hexdigest()
        self._sign = -1 if inverse else 1

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Apply the permutation to ``digits``. Each ``tweak`` selects an independent one."""

        def run_rounds(bound_radices: Column, bound_tweak: Column) -> Column:
            return F.aggregate(
                F.lit(list(range(_ROUNDS))[:: self._sign]),
                digits.cast("array<bigint>"),
                lambda state, round_idx: self._round(
                    state, round_idx, bound_radices, bound_tweak
                ),
            )

        return let(radices, lambda r: let(tweak, lambda t: run_rounds(r, t)))

    def permute_decimal(self, number: Column, tweak: Column) -> Column:
        """Apply the permutation to a string of decimal digits."""
        digits = F.regexp_extract_all(number, F.lit("[0-9]"), 0)
        permuted = self.permute(
            digits, F.array_repeat(F.lit(10), F.length(number)), tweak
        )
        return F.array_join(permuted.cast("array<string>"), "")

    def _round(
        self, state: Column, round_idx: Column, radices: Column, tweak: Column
    ) -> Column:
        fixed_half = F.filter(state, lambda _, pos: (pos + round_idx) % 2 == 1)
        hash_inputs = [
            F.lit(self._key),
            tweak,
            F.size(state),
            round_idx,
            fixed_half.cast("array<string>"),
        ]

        def shift_digit(digest: Column, digit: Column, pos: Column) -> Column:
            amount = F.pmod(F.xxhash64(digest, pos), radices[pos])
            shifted = F.pmod(digit + self._sign * amount, radices[pos])
            return F.when((pos + round_idx) % 2 == 0, shifted).otherwise(digit)

        return let(
            F.sha2(F.concat_ws("|", *hash_inputs), 256),
            lambda digest: F.transform(
                state, lambda digit, pos: shift_digit(digest, digit, pos)
            ),
        )
