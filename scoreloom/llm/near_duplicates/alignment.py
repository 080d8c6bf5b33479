"""Verify near-duplicate candidates using banded word-level alignment."""

import math
from collections.abc import Sequence

import numpy as np

from scoreloom.llm.near_duplicates.sketches import OrderMinHash
from scoreloom.llm.words import GOLDEN_RATIO_64, mix64, cumulative_count

_STRIP_ROWS = 512
_FIRST_BAND = 64
# At this many bits per word, the parity bound is within a few percent of the differing word count.
_PARITY_BITS = 16


def is_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether at least ``threshold`` of the optimal alignment's columns are matches.

    The check is exact: any alignment that meets the threshold stays within a bounded distance of
    the diagonal. Most stay much closer, so the band starts narrow and is widened on failure
    (Ukkonen, 1985).
    """
    a, b = sorted((a, b), key=len)
    min_matches = math.ceil(threshold * (len(a) + len(b)) / (1 + threshold) - 1e-9)
    max_band, band = len(a) - min_matches, _FIRST_BAND
    if max_band < 0:
        return False
    while banded_lcs_length(a, b, min(band, max_band)) < min_matches:
        if band >= max_band:
            return False
        band *= 8
    return True


def banded_lcs_length(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Return a lower bound on the LCS length, exact if the LCS skips at most ``band`` of ``a``.

    The result is at least the length of any common subsequence that skips up to ``band`` words of
    ``a``, which must not be longer than ``b``. Each DP row is one integer with a zero bit wherever
    the score increases (Crochemore et al., 2001); only the columns inside the band are stored.
    """
    row = band_start = band_end = prefix_score = 0
    for strip_start in range(0, len(a), _STRIP_ROWS):
        strip = a[strip_start : strip_start + _STRIP_ROWS].tolist()
        n_dropped = max(0, strip_start - band) - band_start
        n_added = (
            min(len(b), strip_start + len(strip) + len(b) - len(a) + band) - band_end
        )
        row |= _bit_mask(n_added) << (band_end - band_start)
        prefix_score += n_dropped - (row & _bit_mask(n_dropped)).bit_count()
        row = row >> n_dropped
        band_start = band_start + n_dropped
        band_end = band_end + n_added

        word_masks = dict.fromkeys(strip, 0)
        band_mask = _bit_mask(band_end - band_start)
        for column, word in enumerate(b[band_start:band_end].tolist()):
            if word in word_masks:
                word_masks[word] |= 1 << column
        for word in strip:
            matches = row & word_masks[word]
            row = ((row + matches) | (row - matches)) & band_mask
    return prefix_score + band_end - band_start - row.bit_count()


def merge_similar(
    method: OrderMinHash,
    classes: np.ndarray,
    sketches: np.ndarray,
    texts: Sequence[np.ndarray],
) -> np.ndarray:
    """Return the cluster labels of a bounded set of texts after merging all verified pairs.

    A merged cluster takes the smallest label. Alignment is skipped for pairs that are already in
    the same cluster or that provably cannot meet the threshold.
    """
    classes = classes.copy()
    lengths = np.array([len(words) for words in texts])
    signatures = _compute_parity_signatures(
        texts, n_bits=64 * (int(_PARITY_BITS * lengths.mean()) // 64 + 1)
    )
    max_gap_ratio = (1 - method.threshold) / (1 + method.threshold) + 1e-9
    for i in range(1, len(classes)):
        candidates = np.flatnonzero(classes[:i] != classes[i])
        agreement = (sketches[candidates] == sketches[i]).sum(axis=1)
        candidates = candidates[agreement >= method.min_agreement]
        min_gaps = np.bitwise_count(signatures[candidates] ^ signatures[i]).sum(axis=1)
        is_feasible = min_gaps <= max_gap_ratio * (lengths[candidates] + lengths[i])
        candidates = candidates[is_feasible][np.argsort(min_gaps[is_feasible])]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if is_similar(texts[i], texts[candidate], method.threshold):
                min_label, max_label = sorted((classes[i], classes[candidate]))
                classes[classes == max_label] = min_label
                candidates = candidates[classes[candidates] != min_label]
    return classes


def _compute_parity_signatures(texts: Sequence[np.ndarray], n_bits: int) -> np.ndarray:
    """Compute a bit signature per text, in which each word occurrence flips one bit.

    The Hamming distance between two signatures is a lower bound on the number of differing words.
    """
    occurrence_hashes = (
        mix64(words + cumulative_count(words) * GOLDEN_RATIO_64) for words in texts
    )
    flip_counts = (
        np.bincount((h % n_bits).astype(np.intp), minlength=n_bits)
        for h in occurrence_hashes
    )
    return np.stack([np.packbits(counts & 1 == 1) for counts in flip_counts]).view(
        np.uint64
    )


def _bit_mask(n_bits: int) -> int:
    return (1 << n_bits) - 1
