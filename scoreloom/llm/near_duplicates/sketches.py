"""Order MinHash sketches of word shingles (Marcais, DeBlasio, Pandey and Kingsford, 2019)."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.llm.words import (
    GOLDEN_RATIO_64,
    ngram_hashes,
    mix64,
    cumulative_count,
    split_words,
)

SKETCH_TYPE = "STRUCT<sketch: ARRAY<BIGINT>, places: ARRAY<INT>>"
_RANK_BATCH_SIZE = 1 << 18
# Positions are quantised to this many fractions of the text length, so each fits in one byte.
_PARTS = 255


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    The *similarity* of two texts is the fraction of matching columns in their optimal word
    alignment, where a substitution takes two columns. A threshold of 0.8 allows substituting a
    ninth of the words at any positions, or inserting a fifth of the longer text. Reordered passages
    do not match.

    A sketch has ``n_samples`` entries, each built from ``sample_size`` shingles. Two texts are
    *candidates* if they share at least ``min_agreement`` samples, and those samples overlap every
    window of relative width ``max_gap`` in both texts. Shared boilerplate fails the second check,
    however many samples it contributes. At the threshold, the false negative rate is a few percent.
    It is higher for very short texts, or for evenly spaced edits that leave few shingles intact.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_samples: int = 128
    sample_size: int = 2
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.n_samples, self.sample_size) < 1:
            raise ValueError(
                "shingle_words, n_samples and sample_size must be positive"
            )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of matching samples: a low binomial quantile, assuming random edits."""
        p_intact = (2 * self.threshold / (1 + self.threshold)) ** self.shingle_words
        n = self.n_samples
        p = (p_intact / (2 - p_intact)) ** self.sample_size
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(prob <= self.miss_rate for prob in cdf))

    @property
    def max_gap(self) -> float:
        """Longest allowed insertion as a fraction of the text, plus a margin for sampling gaps."""
        return min(1 - self.threshold + 4.5 / self.n_samples, 1)

    def n_telling(self, positions: np.ndarray) -> int:
        """Return the prefix length for prefix filtering, given a text's sample positions.

        Every candidate shares at least one sample in the prefix, because the remaining samples are
        too few, or leave too large a gap, to produce a candidate on their own.
        """
        starts, ends = positions.view(np.uint8).reshape(-1, 2).T[:, :, None]
        width = math.ceil(self.max_gap * _PARTS)
        window_starts = np.arange(_PARTS - width + 1, dtype=np.uint8)
        overlaps = (starts < window_starts + width) & (ends > window_starts)
        if not overlaps.any(axis=0).all():
            return 0
        n_skippable = overlaps[::-1].argmax(axis=0).max() // 2
        return max(len(positions) - max(n_skippable, self.min_agreement - 1), 0)

    def shingles(self, word_ids: np.ndarray) -> np.ndarray:
        """Return shingle hashes in text order. A short or empty text is padded to one shingle."""
        padded = np.zeros(max(len(word_ids), self.shingle_words), np.uint64)
        padded[: len(word_ids)] = word_ids
        return ngram_hashes(padded, self.shingle_words)

    def sketch(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute one sample per hash function, and the position of each sample.

        A sample combines the lowest-ranked occurrence-labelled shingles, hashed in text order. Its
        position is packed into four bytes: the start and end of its first and last shingle.
        """
        labelled = mix64(shingles + cumulative_count(shingles) * GOLDEN_RATIO_64)
        hashes32 = (labelled >> 32).astype(np.uint32)
        min_indices = np.empty((self.sample_size, self.n_samples), np.intp)
        batch_size = max(1, _RANK_BATCH_SIZE // len(hashes32))
        for start in range(0, self.n_samples, batch_size):
            ranks = self._multipliers[start : start + batch_size, None] * hashes32
            for indices in min_indices[:, start : start + batch_size]:
                indices[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), indices] = 0xFFFFFFFF
        min_indices.sort(axis=0)
        samples = self._salts
        for indices in min_indices:
            samples = mix64(samples + labelled[indices])
        endpoints = min_indices[[0, -1]].T
        n_words = len(shingles) + self.shingle_words - 1
        bounds = endpoints * _PARTS // n_words, -(
            -(endpoints + self.shingle_words) * _PARTS // n_words
        )
        positions = np.stack(bounds, axis=2).astype(np.uint8).ravel()
        return samples.view(np.int64), positions.view(np.int32)

    @cached_property
    def _salts(self) -> np.ndarray:
        return mix64(
            np.arange(1, self.n_samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return self._salts.astype(np.uint32) | 1


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased words, and each text's offsets into them."""
    words = split_words(pc.utf8_lower(texts))
    return words.ids, words.offsets


def sketch_texts(method: OrderMinHash, texts: pa.Array) -> pa.StructArray:
    """Compute one ``SKETCH_TYPE`` struct per text."""
    ids, offsets = hash_words(texts)
    sketches = [
        method.sketch(method.shingles(ids[a:b])) for a, b in pairwise(offsets.tolist())
    ]
    list_offsets = method.n_samples * np.arange(len(texts) + 1, dtype=np.int32)
    fields = [
        pa.ListArray.from_arrays(list_offsets, np.concatenate(field))
        for field in zip(*sketches)
    ]
    return pa.StructArray.from_arrays(fields, ["sketch", "places"])
