"""Weighted shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

For weights x and y, the similarity is the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i) (Moulton
and Jiang, 2018). It equals the Jaccard similarity of the two sets if no shingle repeats. Two signatures agree in a slot
with exactly that probability (Ertl, 2020).
"""

from dataclasses import dataclass

import numpy as np

from cardiolake.llm import arrays
from cardiolake.llm.texts import Texts

# Floating-point tolerance, so a similarity exactly at the threshold counts as a match.
TOLERANCE = 1e-9

_SHINGLE_BITS = 48
_BATCH_CELLS = 2**21
_BOUND_SLACK = 1e-3


@dataclass(frozen=True)
class Bags:
    """The sorted distinct ``shingles`` of each text and their normalized weights (``masses``), which sum to 1."""

    shingles: np.ndarray
    masses: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_size: int) -> "Bags":
        """Build shingles of ``shingle_size`` lowercase words. A shorter text with at least one word is one shingle.

        A shingle that occurs n times has weight 1 + ln n, so a frequently repeated line does not dominate the text.
        """
        if len(texts) > 2 ** (64 - _SHINGLE_BITS):
            raise ValueError("too many texts in one batch")
        words = texts.lower().bare_words()
        is_shingle_start = (words.remaining >= shingle_size) | (words.places == 0)
        keys = (words.owners.astype(np.uint64) << _SHINGLE_BITS) | (
            words.shingles(shingle_size) >> (64 - _SHINGLE_BITS)
        )
        keys, counts = np.unique(keys[is_shingle_start], return_counts=True)
        text_ids = (keys >> _SHINGLE_BITS).astype(np.int64)
        bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        weights = 1 + np.log(counts)
        totals = arrays.reduce_groups(np.add, weights, bounds)
        return cls(keys & (2**_SHINGLE_BITS - 1), weights / totals[text_ids], bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def signatures(self, n_slots: int) -> np.ndarray:
        """Return a signature of ``n_slots`` shingles per text, or all zeros for a text without shingles.

        Each shingle generates arrivals at random slots as a Poisson process, with its weight as the rate and the shingle
        as the only seed. Each slot keeps the shingle that arrives first. A shingle stops once its arrival time exceeds
        that of every slot in its text, so a text with n shingles costs about n + n_slots * ln(n_slots) arrivals.
        """
        min_times = np.full(len(self) * n_slots, np.inf)
        signatures = np.zeros(len(self) * n_slots, np.uint64)
        text_ids = arrays.owners(self.bounds)
        active = np.arange(len(self.shingles))
        last_times, n_draws = np.zeros(len(active)), 0
        while len(active):
            draw_indices = np.arange(
                n_draws, n_draws + 1 + n_draws // 2, dtype=np.uint64
            )[:, None]
            shingles = self.shingles[active]
            active_text_ids = text_ids[active]
            draws = arrays.mix64(shingles + (draw_indices + 1) * arrays.GOLDEN_RATIO_64)
            intervals = -np.log(((draws >> 32).view(np.int64) + 0.5) / 2**32)
            times = last_times + np.cumsum(intervals, axis=0) / self.masses[active]
            slot_indices = (
                active_text_ids * n_slots
                + ((draws & 0xFFFFFFFF) * n_slots >> 32).view(np.int64)
            ).ravel()
            np.minimum.at(min_times, slot_indices, times.ravel())
            first_arrivals = np.flatnonzero(min_times[slot_indices] == times.ravel())
            signatures[slot_indices[first_arrivals]] = shingles[
                first_arrivals % len(active)
            ]
            is_active = (
                times[-1] < min_times.reshape(-1, n_slots).max(axis=1)[active_text_ids]
            )
            active = active[is_active]
            last_times = times[-1][is_active]
            n_draws = n_draws + len(draw_indices)
        return signatures.reshape(-1, n_slots)

    def similarity(self, left: int, right: int) -> float:
        """Compute the exact probability Jaccard similarity of the texts at two indices, in O(n log n)."""
        left_slice, right_slice = (
            slice(*self.bounds[text_id : text_id + 2]) for text_id in (left, right)
        )
        _, left_idx, right_idx = np.intersect1d(
            self.shingles[left_slice],
            self.shingles[right_slice],
            True,
            return_indices=True,
        )
        x = self.masses[left_slice][left_idx]
        y = self.masses[right_slice][right_idx]
        right_only_weight = 1 - y.sum()
        # After sorting by x / y, the maximum is y_j / y_i up to shingle i and x_j / x_i after it.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return float(
            np.sum(
                1 / ((1 - np.cumsum(x)) / x + (right_only_weight + np.cumsum(y)) / y)
            )
        )

    def groups(self, threshold: float) -> np.ndarray:
        """Return the lowest index in each text's connected component, linking pairs with similarity >= ``threshold``.

        Exact similarity is computed only for pairs that pass an upper-bound check and are not already connected.
        """
        is_candidate = (
            self._may_reach(threshold)
            if len(self) > 2
            else np.ones((len(self), len(self)), bool)
        )
        roots = np.full(len(self), -1)
        for root in range(len(self)):
            queue = [root] if roots[root] < 0 else []
            roots[queue] = root
            for text_id in queue:
                for candidate in np.flatnonzero(is_candidate[text_id] & (roots < 0)):
                    if self.similarity(text_id, candidate) >= threshold - TOLERANCE:
                        roots[candidate] = root
                        queue.append(candidate)
        return roots

    def _may_reach(self, threshold: float) -> np.ndarray:
        """Flag pairs that may meet ``threshold``, using the upper bound ab / (a + b - ab) for shared weights a and b."""
        shingle_ids = arrays.factorize(self.shingles)
        shared = np.flatnonzero(np.bincount(shingle_ids)[shingle_ids] > 1)
        shared = shared[np.argsort(shingle_ids[shared])]
        rows = arrays.owners(self.bounds)[shared]
        columns = arrays.factorize(shingle_ids[shared])
        chunk_size = min(_BATCH_CELLS // len(self), len(shared)) + 1
        overlap = np.zeros((len(self), len(self)), np.float32)
        for start in range(0, columns.max(initial=-1) + 1, chunk_size):
            chunk = slice(*np.searchsorted(columns, (start, start + chunk_size)))
            weights = np.zeros((len(self), columns[chunk][-1] - start + 1), np.float32)
            weights[rows[chunk], columns[chunk] - start] = self.masses[shared[chunk]]
            overlap += weights @ np.sign(weights).T
        product = overlap * overlap.T
        return product > (threshold - _BOUND_SLACK) * (overlap + overlap.T - product)
