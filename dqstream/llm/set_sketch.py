"""SetSketch (Ertl, 2021): compact, mergeable sketches for LSH banding and similarity estimation."""

from dataclasses import dataclass

import numpy as np

from dqstream.llm.arrays import GOLDEN_GAMMA, mix, parent_indices

_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max
_MAX_POINTS_PER_CHUNK = 64
_BISECTION_STEPS = 12


@dataclass(frozen=True)
class SetSketch:
    """Builds and compares sketches of ``bands * rows`` 16-bit registers.

    Each element draws one exponential variate with the given ``rate`` per register. A register
    stores the minimum, quantised to powers of ``base``. With a base this close to 1, the collision
    probability of a register approximates the Jaccard similarity of the two sets.
    """

    bands: int = 43
    rows: int = 7
    base: float = 1.001
    rate: float = 20.0

    @property
    def size(self) -> int:
        """The number of registers."""
        return self.bands * self.rows

    def registers(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of registers per list of 64-bit elements. Empty lists produce zeros.

        Each element generates ascending, exponentially spaced points and assigns them to random
        registers. It stops once a point exceeds the set's largest per-register minimum, which for
        a large set is typically at the first point.
        """
        minima = np.full((len(offsets) - 1, self.size), np.inf)
        set_indices = parent_indices(offsets)
        last_points = np.zeros(len(elements))
        n_generated = 0
        while len(elements):
            chunk_size = min(max(n_generated, 1), _MAX_POINTS_PER_CHUNK)
            counters = np.arange(
                n_generated + 1, n_generated + chunk_size + 1, dtype=np.uint64
            )
            hashes = mix(elements + GOLDEN_GAMMA * counters[:, None]).view(np.int64)
            points = last_points - np.log(
                ((hashes >> 16) + 0.5) / 2**48 + 0.5
            ).cumsum(axis=0)
            register_indices = set_indices * self.size + (
                (hashes & 0xFFFF) * self.size >> 16
            )
            np.minimum.at(minima.reshape(-1), register_indices.ravel(), points.ravel())
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
            elements = elements[active]
            set_indices = set_indices[active]
            last_points = points[-1, active]
            n_generated += chunk_size
        values = np.floor(
            1 - np.log(minima / (self.rate * self.size)) / np.log(self.base)
        )
        return values.clip(0, _MAX_REGISTER_VALUE).astype(np.uint16)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers of the union of two sets."""
        return np.maximum(left, right)

    def jaccard(
        self,
        n_greater: np.ndarray,
        n_less: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum-likelihood Jaccard estimate for pairs of non-empty sets of known size.

        ``n_greater`` and ``n_less`` count the registers where the left sketch is greater than and
        less than the right. Their joint log-likelihood is concave, so it is maximised by bisection
        on its gradient.
        """
        left_frac = left_size / (left_size + right_size)
        right_frac = 1 - left_frac
        n_equal = self.size - n_greater - n_less
        base_factor = 1 - 1 / self.base
        inv_log_base = 1 / np.log(self.base)

        def compute_prob_and_grad(
            frac: np.ndarray, other_frac: np.ndarray, similarity: np.ndarray
        ):
            log_arg = 1 - base_factor * (frac - other_frac * similarity)
            return (
                -inv_log_base * np.log(log_arg),
                -inv_log_base * base_factor * other_frac / log_arg,
            )

        step = np.minimum(left_frac, right_frac) / np.maximum(left_frac, right_frac) / 2
        estimate = step.copy()
        for _ in range(_BISECTION_STEPS):
            p_greater, grad_greater = compute_prob_and_grad(
                left_frac, right_frac, estimate
            )
            p_less, grad_less = compute_prob_and_grad(right_frac, left_frac, estimate)
            equal_term = n_equal / (1 - p_greater - p_less)
            gradient = grad_greater * (
                n_greater / p_greater - equal_term
            ) + grad_less * (n_less / p_less - equal_term)
            step /= 2
            estimate += np.copysign(step, gradient)
        return estimate

    def lowest_plausible(self, similarity: float) -> float:
        """Return the estimate's lower bound, five standard errors below a true ``similarity``."""
        return (
            similarity
            - 5 * np.sqrt(similarity * (1 - similarity) / self.size)
            - 1 / self.size
        )
