"""Longest common extension queries using a difference cover (Burkhardt and Kaerkkaeinen, 2003).

Only suffixes whose position modulo ``MODULUS`` is in ``DIFFERENCE_COVER`` are sorted, about a fifth
of the total. Every residue is a difference of two cover elements, so any two positions can be
shifted by the same offset, less than ``MODULUS``, onto two such *samples*. The ids within that
offset are compared directly. The rest is a range minimum query over the longest common prefix (LCP)
array of the sorted samples, which a sparse table answers in constant time.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: each nonzero residue is the difference of exactly one pair of elements.
MODULUS = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

# For each distance, a cover element that is still in the cover when shifted by that distance.
_ANCHORS = np.array(
    [
        next(
            a for a in DIFFERENCE_COVER if (a + distance) % MODULUS in DIFFERENCE_COVER
        )
        for distance in range(MODULUS)
    ]
)
_COVER_INDICES = np.searchsorted(DIFFERENCE_COVER, range(MODULUS))
_QUERY_BATCH_SIZE = 16_384


class LongestCommonExtensionIndex:
    """Longest common extension (LCE) index over a sequence of non-negative 32-bit ids."""

    def __init__(self, ids: np.ndarray) -> None:
        n_blocks = len(ids) // MODULUS + 2
        # Pad with unique sentinels so that no match extends past the end.
        padding = -1 - np.arange((n_blocks + 1) * MODULUS - len(ids))
        self._windows = sliding_window_view(
            np.append(ids, padding).astype(np.int32), MODULUS
        )
        samples = (MODULUS * np.arange(n_blocks)[:, None] + DIFFERENCE_COVER).ravel()
        *rank_levels, self._ranks = self._prefix_ranks(samples)
        self._minima = _build_sparse_table(
            self._neighbour_lengths(samples, rank_levels)
        )

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions."""
        lce = self._compared(left, right)
        long_matches = np.flatnonzero(lce == MODULUS)
        left = left[long_matches]
        right = right[long_matches]
        shifts = (_ANCHORS[(right - left) % MODULUS] - left) % MODULUS
        low, high = np.sort(
            [self._rank_at(left + shifts), self._rank_at(right + shifts)], axis=0
        )
        level = np.frexp(high - low)[1] - 1
        range_minima = (
            self._minima[level, low],
            self._minima[level, high - (1 << level)],
        )
        lce[long_matches] = shifts + np.minimum(*range_minima)
        return lce

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        blocks, remainders = np.divmod(positions, MODULUS)
        return self._ranks[len(DIFFERENCE_COVER) * blocks + _COVER_INDICES[remainders]]

    def _compared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute LCE lengths by direct comparison, capped at ``MODULUS``."""
        lce = np.empty(len(left), np.int64)
        for start in range(0, len(left), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            mismatches = self._windows[left[batch]] != self._windows[right[batch]]
            lce[batch] = np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), MODULUS
            )
        return lce

    def _prefix_ranks(self, samples: np.ndarray) -> list[np.ndarray]:
        """Rank the samples by their first 1, 2, 4, ... windows, until all ranks are unique.

        Shifting a sample by whole windows gives another sample, so prefix doubling needs no other
        suffixes.
        """
        keys = self._windows[samples].view(f"S{4 * MODULUS}").ravel()
        levels = []
        while True:
            unique_keys, ranks = np.unique(keys, return_inverse=True)
            levels.append(ranks.astype(np.int32))
            if len(unique_keys) == len(samples):
                return levels
            shift = len(DIFFERENCE_COVER) << len(levels) - 1
            keys = ranks * len(samples)
            keys[:-shift] += ranks[shift:]

    def _neighbour_lengths(
        self, samples: np.ndarray, rank_levels: list[np.ndarray]
    ) -> np.ndarray:
        """Build the LCP array: the common prefix length of each sorted sample and its successor."""
        order = np.argsort(self._ranks)
        left = order[:-1]
        right = order[1:]
        skipped = np.zeros(len(order) - 1, np.int64)
        for level, ranks in reversed(list(enumerate(rank_levels))):
            skipped += (ranks[left + skipped] == ranks[right + skipped]) * (
                len(DIFFERENCE_COVER) << level
            )
        tail_lengths = self._compared(samples[left + skipped], samples[right + skipped])
        return skipped // len(DIFFERENCE_COVER) * MODULUS + tail_lengths


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a table whose row ``k`` holds the minimum of each full window of ``2 ** k`` values."""
    table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level, (prev_row, row) in enumerate(zip(table, table[1:])):
        np.minimum(
            prev_row[: -(1 << level)], prev_row[1 << level :], out=row[: -(1 << level)]
        )
    return table
