"""Find and collapse *runs*: word sequences that repeat with a fixed period.

In a run of period ``q``, a minimum number of consecutive words each equal the word ``q`` positions
later. Probing at every multiple of that number therefore hits every run. The spacing grows with the
period, so the probe count over all periods is a harmonic sum: about ``n ln(n) / 3`` for ``n``
words. A forward and a backward longest common extension query expand a probe to the full run.

Words are compared exactly rather than by hash. Documents are independent, so there is no shuffle,
and a task holds only a bounded batch of texts, or a single longer text, at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, size, struct, when

from scoreloom.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    make_text_udf,
)
from scoreloom.llm.documents import unwrap_rows, sanitize_text, with_struct_fields
from scoreloom.llm.periodic_runs.extensions import LongestCommonExtensionIndex

_PROBES_AT_ONCE = 500_000
_RESULT_SCHEMA = (
    "STRUCT<runs: ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>,"
    " n_words: BIGINT, n_repeated_words: BIGINT, collapsed: STRING>"
)


@dataclass(frozen=True)
class RunRule:
    """Minimum size of a run: ``min_words`` words, and ``min_repeats`` times its smallest period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run must repeat its period at least twice")

    def least_matches(self, periods: np.ndarray) -> np.ndarray:
        """Return the minimum number of consecutive words that must recur one period later."""
        return np.maximum(self.min_words, self.min_repeats * periods) - periods


def find_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add ``runs``, ``n_words``, ``n_repeated_words`` and the ``collapsed`` text to every row.

    Words are split on ASCII whitespace and are case-sensitive. ``runs`` lists all maximal runs,
    sorted by ``start`` (a zero-based word index) and then ``period``; runs may overlap and nest. A
    word is repeated if it falls after the first period of any run, and ``collapsed`` is the
    remaining words joined by spaces. A null or empty text has no words or runs. Duplicate rows are
    preserved, each with its own result.
    """
    return with_struct_fields(
        docs,
        _run_analysis_column(rule),
        ["runs", "n_words", "n_repeated_words", "collapsed"],
    )


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Replace each text that has runs with its ``collapsed`` form, updating ``n_chars`` if present.

    All other rows are unchanged, including null texts and whitespace.
    """
    analysed_df = docs.select(
        struct("*").alias("row"), _run_analysis_column(rule).alias("found")
    )
    collapsed = when(size("found.runs") > 0, col("found.collapsed"))
    updates = {"text": collapsed, "n_chars": length(collapsed)}
    update_cols = (name for name in updates if name in docs.columns)
    return unwrap_rows(
        analysed_df,
        **{name: coalesce(updates[name], f"row.{name}") for name in update_cols},
    )


def _run_analysis_column(rule: RunRule) -> Column:
    return make_text_udf(partial(_analyse_texts, rule), _RESULT_SCHEMA)(sanitize_text())


def _analyse_texts(rule: RunRule, texts: pa.Array) -> pa.Array:
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    sizes = np.bincount(text_indices, minlength=len(texts))

    # Concatenate all texts into one sequence, with a unique sentinel id before each.
    positions = np.arange(len(words)) + text_indices + 1
    text_starts = lengths_to_offsets(sizes + 1)[:-1] + 1
    ids = len(words) + np.arange(len(words) + len(texts))
    ids[positions] = words.dictionary_encode().indices.to_numpy()
    starts, lengths, periods = _detect_runs(ids, text_starts, sizes, rule)

    n_opened, n_closed = (
        np.bincount(starts + offset, minlength=len(ids) + 1)
        for offset in (periods, lengths)
    )
    is_kept = np.cumsum(n_opened - n_closed)[positions] == 0
    n_kept = np.bincount(text_indices[is_kept], minlength=len(texts))
    run_text_indices = np.searchsorted(text_starts, starts, "right") - 1
    runs = pa.StructArray.from_arrays(
        [starts - text_starts[run_text_indices], lengths, periods],
        ["start", "length", "period"],
    )
    results = {
        "runs": _to_list_array(
            runs, np.bincount(run_text_indices, minlength=len(texts))
        ),
        "n_words": sizes,
        "n_repeated_words": sizes - n_kept,
        "collapsed": pc.binary_join(_to_list_array(words.filter(is_kept), n_kept), " "),
    }
    return pa.StructArray.from_arrays(list(results.values()), list(results))


def _detect_runs(
    ids: np.ndarray, text_starts: np.ndarray, sizes: np.ndarray, rule: RunRule
) -> np.ndarray:
    """Return all runs as three rows (start, length, period), sorted by start and then period."""
    forward_index = LongestCommonExtensionIndex(ids)
    backward_index = LongestCommonExtensionIndex(ids[::-1])
    run_batches = [np.empty((3, 0), np.int64)]
    for pos, period in _iter_probes(text_starts, sizes, rule):
        is_hit = ids[pos] == ids[pos + period]
        pos, period = pos[is_hit], period[is_hit]
        n_before = backward_index.lengths(len(ids) - pos, len(ids) - pos - period)
        n_matches = n_before + forward_index.lengths(pos, pos + period)
        min_matches = rule.least_matches(period)
        # Emit each run only from its first probe to avoid duplicates.
        is_new = (n_matches >= min_matches) & (n_before < min_matches)
        run_batches.append(
            np.array([pos - n_before, n_matches + period, period])[:, is_new]
        )

    # Deduplicate: multiples of a run's period yield the same span (Fine and Wilf, 1965).
    runs = np.concatenate(run_batches, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, run_offsets(runs[0], runs[1])[:-1]]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _iter_probes(
    text_starts: np.ndarray, sizes: np.ndarray, rule: RunRule
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the probe positions and periods of all texts, in batches of (text, period) groups."""
    n_periods = sizes // rule.min_repeats
    periods = concat_ranges(np.ones_like(n_periods), n_periods)
    text_starts = np.repeat(text_starts, n_periods)
    strides = rule.least_matches(periods)
    n_probes = (np.repeat(sizes, n_periods) - periods) // strides
    batch_ids = lengths_to_offsets(n_probes)[:-1] // _PROBES_AT_ONCE
    for start, end in pairwise(run_offsets(batch_ids).tolist()):
        group_ids = np.repeat(np.arange(start, end), n_probes[start:end])
        multiples = concat_ranges(np.ones(end - start, np.int64), n_probes[start:end])
        yield text_starts[group_ids] + multiples * strides[group_ids] - 1, periods[
            group_ids
        ]


def _to_list_array(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lengths_to_offsets(sizes).astype(np.int32), values)
