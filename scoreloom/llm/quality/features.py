"""Language-agnostic, document-level features that distinguish prose from junk."""

import string

import numpy as np
import pyarrow as pa

from scoreloom.llm.batches import run_offsets
from scoreloom.llm.words import Words, ngram_hashes, split_words

# Byte classes. A non-ASCII character is counted by its UTF-8 leading byte.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamation": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
_SENTENCE_TERMINATORS = b".!?"

FEATURES = (
    "log_chars",
    "byte_entropy",
    *(f"{byte_class}_share" for byte_class in _BYTE_CLASSES),
    "log_words",
    "log_word_length",
    "short_word_share",
    "long_word_share",
    "plain_word_share",
    "sentence_end_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "log_line_length",
    "finished_line_share",
    "repeated_line_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. 0/0 is taken as 0, so an empty text is all zeros."""
    words = split_words(texts)
    features = (
        _character_features(words) | _word_features(words) | _line_features(words)
    )
    return np.column_stack([features[name] for name in FEATURES])


def _character_features(words: Words) -> dict[str, np.ndarray]:
    n_bytes = np.diff(words.byte_offsets)
    bin_indices = np.repeat(np.arange(len(n_bytes)) * 256, n_bytes) + words.data
    counts = np.bincount(bin_indices, minlength=256 * len(n_bytes)).reshape(-1, 256)
    n_chars = n_bytes - counts[:, 0x80:0xC0].sum(axis=1)
    probs = _safe_ratio(counts, n_bytes[:, None])
    return {
        "log_chars": np.log1p(n_chars),
        "byte_entropy": -(probs * np.log2(np.where(counts, probs, 1))).sum(axis=1),
        **{
            f"{byte_class}_share": _safe_ratio(
                counts[:, list(byte_values)].sum(axis=1), n_chars
            )
            for byte_class, byte_values in _BYTE_CLASSES.items()
        },
    }


def _word_features(words: Words) -> dict[str, np.ndarray]:
    n_words = np.diff(words.offsets)
    lengths = words.end - words.start
    first_byte = words.data[words.start]
    last_byte = words.data[words.end - 1]

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.bincount(words.text, values, len(n_words)), n_words)

    n_repeats, max_repeats = _count_duplicates(words.hashes, words.text, len(n_words))
    in_same_text = words.text[2:] == words.text[:-2]
    trigrams = ngram_hashes(words.hashes, 3)[in_same_text]
    n_repeated_trigrams, _ = _count_duplicates(
        trigrams, words.text[2:][in_same_text], len(n_words)
    )
    return {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(mean_per_text(lengths)),
        "short_word_share": mean_per_text(lengths <= 3),
        "long_word_share": mean_per_text(lengths > 20),
        "plain_word_share": mean_per_text(
            _byte_mask(first_byte, _LETTERS) & _byte_mask(last_byte, _LETTERS)
        ),
        "sentence_end_share": mean_per_text(
            _byte_mask(last_byte, _SENTENCE_TERMINATORS)
        ),
        "repeated_word_share": _safe_ratio(n_repeats, n_words),
        "top_word_share": _safe_ratio(max_repeats, n_words),
        "repeated_trigram_share": _safe_ratio(n_repeated_trigrams, n_words),
    }


def _line_features(words: Words) -> dict[str, np.ndarray]:
    n_words = np.diff(words.offsets)
    line_number = np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.start)
    line_offsets = run_offsets(words.text, line_number)
    text_indices = words.text[line_offsets[:-1]]
    n_lines = np.bincount(text_indices, minlength=len(n_words))
    ends_sentence = _byte_mask(
        words.data[words.end[line_offsets[1:] - 1] - 1], _SENTENCE_TERMINATORS
    )
    n_repeats, _ = _count_duplicates(
        np.add.reduceat(words.hashes, line_offsets[:-1]), text_indices, len(n_words)
    )
    return {
        "log_line_length": np.log1p(_safe_ratio(n_words, n_lines)),
        "finished_line_share": _safe_ratio(
            np.bincount(text_indices, ends_sentence, len(n_words)), n_lines
        ),
        "repeated_line_share": _safe_ratio(n_repeats, n_lines),
    }


def _count_duplicates(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats after the first occurrence per text: in total, and for the most common hash."""
    text_bits = n_texts.bit_length()
    keys = np.sort(
        text_indices.astype(np.uint64) << (64 - text_bits) | hashes >> text_bits
    )
    key_offsets = run_offsets(keys)
    key_text_indices = text_indices[key_offsets[:-1]]
    repeats = np.diff(key_offsets) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, key_text_indices, repeats)
    return np.bincount(key_text_indices, repeats, n_texts), max_repeats


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))[data]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
