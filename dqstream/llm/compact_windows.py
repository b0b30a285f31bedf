"""MinHash signatures for all passages of a text, computed from Cartesian trees over its tokens.

Each Cartesian tree node is the minimum token in its subtree's range. It is the MinHash of every
subrange that contains it, so a single *compact window* (start, centre, end) represents all of
them (Feng and Deng, 2021; Peng, Wang and Deng, 2023). A text of n tokens has only about 2n / w
windows that are wide enough for a passage of w tokens.
"""

from typing import NamedTuple

import numpy as np

from dqstream.llm.arrays import GOLDEN_GAMMA, change_mask, mix, concat_ranges

# Maximum tokens per list. Permuted token positions in the low bits of each key break ties, which
# keeps the tree shallow for repetitive text.
MAX_TOKENS = 2**12
_LOW_BITS_MASK = np.uint64(MAX_TOKENS - 1)
_TIE_BREAKS = np.argsort(mix(np.arange(MAX_TOKENS, dtype=np.uint64))).astype(np.uint64)
_TIE_BREAK_POSITIONS = np.argsort(_TIE_BREAKS)


class CompactWindows(NamedTuple):
    """Compact windows sorted by ``centre``; ``end`` is exclusive."""

    start: np.ndarray
    centre: np.ndarray
    end: np.ndarray


def rehash(tokens: np.ndarray, seed: int) -> np.ndarray:
    """Apply the bijective hash function selected by ``seed`` to the tokens."""
    return tokens * (mix(np.array([seed + 1], np.uint64) * GOLDEN_GAMMA) | np.uint64(1))


class TokenLists:
    """Lists of at least ``width`` tokens. A passage is any ``width`` consecutive tokens."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, width: int):
        self._tokens = tokens
        self._bounds = offsets
        self._width = width
        lengths = np.diff(offsets)
        self._ties = _TIE_BREAKS[concat_ranges(np.zeros_like(lengths), lengths)]

    def compact_windows(self, seed: int) -> CompactWindows:
        """Return the windows of at least ``width`` tokens for one hash function.

        All trees are built together, one level at a time.
        """
        keys = np.append(
            rehash(self._tokens, seed) & ~_LOW_BITS_MASK | self._ties, _LOW_BITS_MASK
        )
        list_start = self._bounds[:-1]
        start = self._bounds[:-1]
        end = self._bounds[1:]
        levels = []
        while len(start):
            min_keys = np.minimum.reduceat(keys, _interleave(start, end))[::2]
            centre = list_start + _TIE_BREAK_POSITIONS[min_keys & _LOW_BITS_MASK]
            levels.append([start, centre, end])
            start = _interleave(start, centre + 1)
            end = _interleave(centre, end)
            wide_idx = np.flatnonzero(end - start >= self._width)
            list_start = list_start[wide_idx // 2]
            start = start[wide_idx]
            end = end[wide_idx]
        nodes = np.concatenate(levels, axis=1)
        return CompactWindows(*nodes[:, np.argsort(nodes[1])])

    def signature_runs(self, seeds: range) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and signature of each run of passages with equal MinHash values.

        For each seed, every window covers an interval of passage starts, and these intervals
        partition the list. Intersecting them across ``seeds`` gives runs with a constant signature.
        """
        windows_by_seed = [self.compact_windows(seed) for seed in seeds]
        starts_by_seed = [
            np.maximum(w.start, w.centre - self._width + 1) for w in windows_by_seed
        ]
        all_starts = np.sort(np.concatenate(starts_by_seed))
        signatures = np.zeros(len(all_starts), np.uint64)
        for windows, starts in zip(windows_by_seed, starts_by_seed):
            centres = windows.centre[np.searchsorted(starts, all_starts, "right") - 1]
            signatures = mix(signatures + self._tokens[centres])
        is_run_start = change_mask(
            signatures, np.searchsorted(self._bounds, all_starts, "right")
        )
        return all_starts[is_run_start], signatures[is_run_start]


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
