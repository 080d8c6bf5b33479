"""Vectorized tokenization of text batches into flat arrays of word offsets and hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scoreloom.llm.batches import byte_view, lengths_to_offsets, concat_ranges

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))

# UTF-8 encodings of the whitespace characters recognised by ``str.split``.
_WHITESPACE_BYTES = [
    chr(code).encode() for code in range(0x3001) if chr(code).isspace()
]
_MULTIBYTE_SPACES = {
    size: np.array(
        [int.from_bytes(s, "little") for s in _WHITESPACE_BYTES if len(s) == size],
        np.uint64,
    )
    for size in (2, 3)
}
_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


class Words(NamedTuple):
    """Words indexed across a whole batch; the words of text ``i`` start at ``offsets[i]``."""

    data: np.ndarray
    byte_offsets: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    @property
    def ids(self) -> np.ndarray:
        """A non-zero 32-bit hash of each word."""
        return np.maximum(self.hashes >> 32, 1).astype(np.uint32)


def split_words(texts: pa.Array) -> Words:
    """Split texts on Unicode whitespace, matching ``str.split``."""
    data, byte_offsets = byte_view(texts)
    windows = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    in_word = ~_is_space(data, windows)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[byte_offsets] = False
    start = np.flatnonzero(in_word & ~continues_word[:-1])
    end = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    offsets = np.searchsorted(start, byte_offsets)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return Words(
        data,
        byte_offsets,
        offsets,
        text_indices,
        start,
        end,
        _word_hashes(windows, start, end),
    )


def sliding_uint64_view(data: np.ndarray | bytes) -> np.ndarray:
    """Return a zero-copy view of every 8-byte window as a little-endian uint64."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def span_hashes(
    hashes: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice
) -> np.ndarray:
    """Compute a position-independent polynomial hash of each span ``hashes[start:end]``."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(np.full(len(hashes), _GOLDEN_RATIO_INVERSE))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[end] - prefix_sums[start]) * inverse_powers[start])


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive words."""
    return span_hashes(
        hashes, slice(max(len(hashes) - width + 1, 0)), slice(width, None)
    )


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of size ``width`` in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def cumulative_count(values: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    counts = np.empty(len(values), np.uint64)
    counts[order] = np.arange(len(values)) - np.searchsorted(
        sorted_values, sorted_values
    )
    return counts


def _is_space(data: np.ndarray, windows: np.ndarray) -> np.ndarray:
    # Unsigned subtraction wraps around, so each comparison is a byte range check.
    mask = (data - np.uint8(0x09) <= 4) | (data - np.uint8(0x1C) <= 4)
    lead_positions = np.flatnonzero((data == 0xC2) | (data - np.uint8(0xE1) <= 2))
    for size, codes in _MULTIBYTE_SPACES.items():
        starts = lead_positions[
            np.isin(windows[lead_positions] & _LOW_BYTE_MASKS[size], codes)
        ]
        mask[starts[:, None] + np.arange(size)] = True
    return mask


def _word_hashes(windows: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash each word by summing its 8-byte chunk hashes, salted by distance from the word's end."""
    n_chunks = (end - start + 7) // 8
    chunk_offsets = 8 * concat_ranges(np.zeros_like(start), n_chunks)
    remaining = np.repeat(end - start, n_chunks) - chunk_offsets
    chunks = (
        windows[np.repeat(start, n_chunks) + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    chunk_hashes = mix64(chunks + remaining.astype(np.uint64) * GOLDEN_RATIO_64)
    return np.add.reduceat(chunk_hashes, lengths_to_offsets(n_chunks)[:-1])
