"""Weak labels for crawled pages, based on their visible text.

The heuristics are deliberately cheap and noisy. No single label is decisive, since a path template
is only rejected once most of its pages are labelled as junk.
"""

import re
import unicodedata
from collections.abc import Sequence
from functools import partial
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, lower, regexp_count

from scoreloom.llm.batches import (
    byte_view,
    pack_binary_column,
    run_offsets,
    make_text_udf,
)
from scoreloom.llm.documents import sanitize_text

# Words that indicate gambling, adult, pharmacy-spam or advertising content.
SPAM_WORDS = tuple(
    "ads adult bets betting casino pills poker porn spam viagra xxx".split()
)

# Matches scripts, styles, comments, tags and character references. An unclosed script, style or
# comment extends to the end of the page.
_MARKUP_PATTERN = (
    r"(?is)<script\b.*?(?:</script\s*>|\z)|<style\b.*?(?:</style\s*>|\z)"
    r"|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)
# Pages with fewer visible characters, such as redirects or app shells, are left unlabelled.
_MIN_CHARACTERS = 40
_MIN_SPAM_WORDS = 3
_MIN_SPAM_SHARE = 0.02
# Character categories. The last three are word characters.
_CHAR_CATEGORIES = _SPACE, _SYMBOL, _DIGIT, _LETTER, _CAPITAL = range(5)


def count_words(text: Column, words: Sequence[str]) -> Column:
    """Count case-insensitive, whole-word occurrences of any of ``words`` in the text."""
    return regexp_count(lower(text), lit(_whole_word_pattern(words)))


def label_junk_pages(
    pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return each row's ``url`` and an ``is_junk`` label for all visible text in its ``html``.

    A page is junk if most characters are symbols, most letters are uppercase, the distinct word
    count is below the square root of the total, or at least 2% of the words (and at least three)
    are spam words. The label is null for null or nearly empty pages, or if ``html`` is missing.
    """
    classify_udf = make_text_udf(partial(_classify_pages, spam_words), "BOOLEAN")
    is_junk = (
        classify_udf(sanitize_text("html"))
        if "html" in pages.columns
        else lit(None).cast("boolean")
    )
    return pages.select("url", is_junk.alias("is_junk"))


def _classify_pages(spam_words: Sequence[str], html: pa.Array) -> pa.Array:
    texts = pc.replace_substring_regex(html, _MARKUP_PATTERN, " ")
    code_points = np.frombuffer(
        byte_view(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    text_indices = np.repeat(np.arange(len(texts)), pc.utf8_length(texts))
    categories = _categorize_code_points(code_points)
    counts = np.bincount(
        text_indices * len(_CHAR_CATEGORIES) + categories,
        minlength=len(texts) * len(_CHAR_CATEGORIES),
    )
    _, n_symbols, n_digits, n_lowercase, n_uppercase = counts.reshape(
        -1, len(_CHAR_CATEGORIES)
    ).T
    n_word_chars = n_digits + n_lowercase + n_uppercase
    n_words, n_distinct = _count_total_and_distinct_words(
        code_points, text_indices, categories >= _DIGIT, len(texts)
    )
    is_junk = (
        (n_symbols > n_word_chars)
        | (n_uppercase > n_lowercase)
        | (n_distinct < np.sqrt(n_words))
        | (
            _count_word_matches(texts, spam_words)
            >= np.maximum(_MIN_SPAM_WORDS, _MIN_SPAM_SHARE * n_words)
        )
    )
    return pa.array(is_junk, mask=n_symbols + n_word_chars < _MIN_CHARACTERS)


def _categorize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the category of each code point, looking up each distinct value only once."""
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), np.uint8)
    distinct_codes = np.flatnonzero(counts)
    lookup[distinct_codes] = [
        _categorize_char(chr(code)) for code in distinct_codes.tolist()
    ]
    return lookup[code_points]


def _categorize_char(character: str) -> int:
    if character in whitespace:
        return _SPACE
    if (category := unicodedata.category(character)) == "Lu":
        return _CAPITAL
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SYMBOL)


def _count_total_and_distinct_words(
    code_points: np.ndarray,
    text_indices: np.ndarray,
    is_word_char: np.ndarray,
    n_texts: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct word counts of each text."""
    positions = np.flatnonzero(is_word_char)
    offsets = run_offsets(
        positions - np.arange(len(positions)), text_indices[positions]
    )
    word_ids = (
        pack_binary_column(code_points[positions], offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    word_text_indices = text_indices[positions[offsets[:-1]]]
    keys = np.sort(word_text_indices << 32 | word_ids)
    key_text_indices = keys[run_offsets(keys)[:-1]] >> 32
    return np.bincount(word_text_indices, minlength=n_texts), np.bincount(
        key_text_indices, minlength=n_texts
    )


def _count_word_matches(texts: pa.Array, words: Sequence[str]) -> np.ndarray:
    """Batch version of ``count_words``. Arrow regexes lack lookaround, so they only prefilter."""
    lowered = pc.utf8_lower(texts)
    counts = np.zeros(len(texts), np.int64)
    has_match = pc.match_substring_regex(
        lowered, rf"(?:^|\PL){_alternation_pattern(words)}(?:\PL|$)"
    )
    pattern = regex.compile(_whole_word_pattern(words))
    for i in np.flatnonzero(has_match):
        counts[i] = sum(1 for _ in pattern.finditer(lowered[i].as_py()))
    return counts


def _whole_word_pattern(words: Sequence[str]) -> str:
    return rf"(?<!\p{{L}}){_alternation_pattern(words)}(?!\p{{L}})"


def _alternation_pattern(words: Sequence[str]) -> str:
    alternatives = "|".join(re.escape(word.lower()) for word in words) or r"[^\s\S]"
    return f"(?:{alternatives})"
