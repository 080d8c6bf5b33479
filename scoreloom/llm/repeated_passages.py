"""Removal of repeated passages with a sparse suffix array.

A *window* is a run of ``min_words`` words. Its *minimiser* is the ``seed_words`` consecutive words
in it with the least hash, the *seed* (Roberts et al., 2004). Equal windows choose the same seed at
the same offset, so only the suffixes that begin at minimisers need sorting (Grabowski and
Raniszewski, 2015), about one in eighteen. The job has three passes:

1. Count the seeds. Most occur once, and their suffixes are never materialised.
2. Sort the other suffixes, bucketed by seed, each with the words around it that its windows span.
   Comparing neighbours extends every match to the right and to the left, which tells for each
   window whether this is its first occurrence.
3. Cut the other windows out of their documents. Overlapping ones chain into passages of any length.

A seed that occurs more than ``bucket_limit`` times is *crowded*. It is lengthened to the whole of
each of its windows, which spreads its bucket over all tasks and finds the same repeats. Words are
compared by 32-bit hashes, and seeds by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    length,
    struct,
    when,
)

from scoreloom.llm import batches
from scoreloom.llm.documents import (
    KEY_COLUMNS,
    document_key,
    wrap_with_key,
    unwrap_rows,
    sanitize_text,
)
from scoreloom.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    ngram_hashes,
    sliding_minimum,
    span_hashes,
    split_words,
)
from scoreloom.llm.workspace import Materializer, workspace
from scoreloom.runtime import checkpoint_to_shared_dir

_SPANS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class PassageSearchConfig:
    """Only ``min_words`` affects the result; the others trade one kind of work for another."""

    min_words: int = 50
    seed_words: int = 16
    bucket_limit: int = 1024

    def __post_init__(self) -> None:
        if self.seed_words < 1 or not 1 <= self.slack <= 62:
            raise ValueError(
                "seed_words must be positive, and 1 to 62 less than min_words"
            )

    @property
    def slack(self) -> int:
        """The number of a window's words outside its seed."""
        return self.min_words - self.seed_words


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Cut every run of ``min_words`` words that also begins earlier in the corpus.

    Words are separated by white space and must match exactly. "Earlier" goes by ``doc_id`` and then
    by position, so the first occurrence stays, and a document can repeat itself. A passage goes
    with the white space after it, or at the end of the text with that before it.

    Every row is returned, with ``text`` shortened, ``n_removed_words``, and ``removed``: the spans
    cut from the original, in code points, ends excluded. Texts without repeats are unchanged,
    null and short ones included. Rows equal in id and text do not count as repeats of each other.
    """
    return unwrap_rows(
        _with_passage_removals(docs, search),
        text=coalesce("cut.text", "row.text"),
        n_removed_words=col("cut.n_words"),
        removed=col("cut.spans"),
    )


def drop_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """As ``remove_repeated_passages``, without new columns and without the rows that it empties.

    A column ``n_chars``, if there is one, is counted again.
    """
    rows = _with_passage_removals(docs, search).filter(~col("cut.text").eqNullSafe(""))
    text = coalesce("cut.text", "row.text")
    if "n_chars" not in docs.columns:
        return unwrap_rows(rows, text=text)
    return unwrap_rows(
        rows, text=text, n_chars=length(text).cast(docs.schema["n_chars"].dataType)
    )


def _with_passage_removals(docs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Every ``row`` as a struct, and the ``cut`` made in its text."""
    texts = docs.select(*document_key(), sanitize_text().alias("text"))
    with workspace(docs.sparkSession, "repeated-passages") as store:
        shared = store(_find_shared_seeds(texts, search, store))
        firsts = _find_first_occurrences(texts.join(shared, KEY_COLUMNS), search)
        marks = checkpoint_to_shared_dir(
            shared.drop("crowded").join(firsts, KEY_COLUMNS, "left")
        )

    returns = f"text STRING, n_words BIGINT, spans {_SPANS_SCHEMA}"
    # Declared nondeterministic, the cut is not computed a second time for a filter on its result.
    cut = batches.make_text_udf(
        partial(_remove_passages, search), returns
    ).asNondeterministic()
    marked_text = when(col("seeds").isNotNull(), sanitize_text("row.text"))
    rows = wrap_with_key(docs).join(marks, KEY_COLUMNS, "left")
    return rows.select("row", cut(marked_text, "seeds", "firsts").alias("cut"))


def _find_shared_seeds(
    texts: DataFrame, search: PassageSearchConfig, store: Materializer
) -> DataFrame:
    """Per document, its ``seeds`` that occur more than once, and those that are ``crowded``."""
    schema = "doc BIGINT, version BIGINT, seed BIGINT, n BIGINT"
    uses = store(batches.map_texts(texts, partial(_count_seeds, search), schema))
    totals = store(
        uses.groupBy("seed").agg(F.sum("n").alias("total")).filter("total > 1")
    )
    crowded = when(col("total") > search.bucket_limit, col("seed"))
    return (
        uses.join(totals, "seed")
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set("seed").alias("seeds"), collect_set(crowded).alias("crowded"))
    )


def _find_first_occurrences(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Per document, ``firsts``: those of its windows with shared seeds that repeat nothing."""
    schema = "doc BIGINT, version BIGINT, position BIGINT, seed BIGINT, before BINARY, after BINARY"
    suffix_array = (
        batches.map_texts(texts, partial(_sample_suffixes, search), schema)
        .groupBy("seed", "after", "before")
        .agg(F.min(struct(*KEY_COLUMNS, "position")).alias("earliest"))
        .select("earliest.*", "seed", "before", "after")
        .repartition("seed")
        .sortWithinPartitions("seed", "after")
    )
    schema = "doc BIGINT, version BIGINT, position BIGINT, windows BIGINT"
    return (
        suffix_array.mapInArrow(partial(_compare_adjacent_suffixes, search), schema)
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list(struct("position", "windows")).alias("firsts"))
    )


class _Minimisers(NamedTuple):
    """Each was chosen by the windows that begin at the words ``first`` to ``last``."""

    seed: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, chosen: np.ndarray) -> "_Minimisers":
        return self._make(field[chosen] for field in self)

    def is_in(self, seed_lists: pa.ListArray) -> np.ndarray:
        return np.isin(self.seed, seed_lists.flatten().to_numpy())

    def windows(self) -> np.ndarray:
        return batches.concat_ranges(self.first, self.last - self.first + 1)


def _compute_minimisers(search: PassageSearchConfig, words: Words) -> _Minimisers:
    seeds = ngram_hashes(words.hashes, search.seed_words)
    # With its position in the low bits, the least seed tells where it is, and ties go to the left.
    ranked = (seeds >> 32 << 32) | np.arange(len(seeds), dtype=np.uint64)
    least = sliding_minimum(ranked, search.slack + 1)
    windows = np.flatnonzero(
        words.text[: len(least)] == words.text[search.min_words - 1 :]
    )
    chosen = (least[windows] & 0xFFFFFFFF).astype(np.int64)
    runs = batches.run_offsets(chosen)
    position = chosen[runs[:-1]]
    first = windows[runs[:-1]]
    last = windows[runs[1:] - 1]
    return _Minimisers(seeds[position].view(np.int64), position, first, last)


def _count_seeds(search: PassageSearchConfig, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"])
    found = _compute_minimisers(search, words)
    text = words.text[found.position]
    first, counts = _count_hashes_per_text(found.seed, text)
    keys = batch.select(KEY_COLUMNS).take(text[first])
    return pa.record_batch(
        [*keys.columns, found.seed[first], counts], [*KEY_COLUMNS, "seed", "n"]
    )


def _count_hashes_per_text(
    hashes: np.ndarray, text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash first occurs in each text, and how often."""
    pairs = hashes.view(np.uint64) + text.astype(np.uint64) * GOLDEN_RATIO_64
    return np.unique(pairs, return_index=True, return_counts=True)[1:]


def _sample_suffixes(
    search: PassageSearchConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """A row per shared minimiser: its seed, the words ``after`` it, and, backwards, ``before``."""
    words = split_words(batch["text"])
    found = _compute_minimisers(search, words)
    is_crowded = found.is_in(batch["crowded"])
    sparse = found.take(found.is_in(batch["seeds"]) & ~is_crowded)
    dense = found.take(is_crowded).windows()

    position = np.concatenate([sparse.position, dense])
    start = np.concatenate([sparse.first, dense])
    end = np.concatenate([sparse.last, dense]) + search.min_words
    seed_end = np.concatenate(
        [sparse.position + search.seed_words, dense + search.min_words]
    )
    content = span_hashes(words.hashes, start, end).view(np.int64)
    seed = np.concatenate([sparse.seed, content[len(sparse.seed) :]])

    # Periodic text yields the same suffix over and over, and only the first can be new.
    new, _ = _count_hashes_per_text(content, words.text[position])
    position, n_before, n_after = (
        position[new],
        (position - start)[new],
        (end - seed_end)[new],
    )
    ids, text = words.ids, words.text[position]
    before = ids[::-1][batches.concat_ranges(len(ids) - position, n_before)]
    after = ids[batches.concat_ranges(seed_end[new], n_after)]
    columns = [
        *batch.select(KEY_COLUMNS).take(text).columns,
        position - words.offsets[text],
        seed[new],
        batches.pack_binary_column(before, batches.lengths_to_offsets(n_before)),
        batches.pack_binary_column(after, batches.lengths_to_offsets(n_after)),
    ]
    return pa.record_batch(
        columns, [*KEY_COLUMNS, "position", "seed", "before", "after"]
    )


def _compare_adjacent_suffixes(
    search: PassageSearchConfig, suffix_array: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Set bit ``j`` of ``windows`` if the window that begins ``j`` words before the seed is new.

    Suffixes that agree on so many words to the right are a run of neighbours; sorted backwards,
    so are those that agree to the left. Two windows are equal if they share both runs.
    """
    for suffixes, buckets in batches.rebatch_by_group(suffix_array, "seed"):
        bucket = np.repeat(np.arange(len(buckets) - 1), np.diff(buckets))
        before, n_before = _pad_sequences(suffixes["before"], search.slack)
        after, n_after = _pad_sequences(suffixes["after"], search.slack)
        backwards = np.lexsort([before.view(f"S{4 * search.slack}").ravel(), bucket])
        right_match = _common_prefix_lengths(after, bucket)
        left_match = _common_prefix_lengths(before[backwards], bucket)
        backward_rank = np.argsort(backwards)
        by_age = np.lexsort(
            [suffixes[name].to_numpy() for name in ("position", "version", "doc")]
        )

        # A lengthened seed is a whole window, whose copies were collapsed before the sort.
        windows = (n_before + n_after == 0).astype(np.int64)
        for left in range(search.slack + 1):
            right = search.slack - left
            rows = by_age[((n_before >= left) & (n_after >= right))[by_age]]
            right_run = np.cumsum(right_match < right)[rows]
            left_run = np.cumsum(left_match < left)[backward_rank[rows]]
            _, oldest = np.unique(
                right_run * (len(bucket) + 1) + left_run, return_index=True
            )
            windows[rows[oldest]] |= 1 << left
        places = suffixes.select([*KEY_COLUMNS, "position"])
        yield places.append_column("windows", pa.array(windows)).filter(windows != 0)


def _pad_sequences(word_ids: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = batches.byte_view(word_ids)
    lengths = np.diff(offsets) // 4
    matrix = np.zeros((len(lengths), width), np.uint32)
    matrix[np.arange(width) < lengths[:, None]] = data.view(np.uint32)
    return matrix, lengths


def _common_prefix_lengths(rows: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """How many leading words each row shares with the one before; -1 for a bucket's first."""
    common = np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)
    return np.concatenate([[-1], np.where(bucket[1:] == bucket[:-1], common, -1)])


def _remove_passages(
    search: PassageSearchConfig,
    texts: pa.Array,
    seeds: pa.ListArray,
    firsts: pa.ListArray,
) -> pa.StructArray:
    """The shortened text, or null if nothing repeats, and what was removed."""
    words = split_words(texts)
    repeats = _find_repeated_windows(search, words, seeds, firsts)
    kept = [None] * len(texts)
    n_words = [0] * len(texts)
    spans = [[]] * len(texts)
    for low, high in pairwise(batches.run_offsets(words.text[repeats])):
        windows = repeats[low:high]
        text = words.text[repeats[low]]
        apart = np.diff(windows) > search.min_words
        first = windows[np.r_[True, apart]]
        end = windows[np.r_[apart, True]] + search.min_words
        kept[text], spans[text] = _remove_word_spans(words, text, first, end)
        n_words[text] = (end - first).sum()
    columns = (
        pa.array(kept, pa.string()),
        pa.array(n_words),
        pa.array(spans, _SPANS_ARROW_TYPE),
    )
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "spans"])


def _find_repeated_windows(
    search: PassageSearchConfig, words: Words, seeds: pa.ListArray, firsts: pa.ListArray
) -> np.ndarray:
    found = _compute_minimisers(search, words)
    repeats = np.zeros(len(words.hashes), bool)
    repeats[found.take(found.is_in(seeds)).windows()] = True
    position, windows = (field.to_numpy() for field in firsts.flatten().flatten())
    n_firsts = firsts.value_lengths().fill_null(0).to_numpy()
    position = position + np.repeat(words.offsets[:-1], n_firsts)
    for left in range(search.slack + 1):
        repeats[position[windows >> left & 1 == 1] - left] = False
    return np.flatnonzero(repeats)


def _remove_word_spans(
    words: Words, text: int, first: np.ndarray, end: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    """One text without the words from each ``first`` up to its ``end``, and the spans cut."""
    begin, finish = words.byte_offsets[text : text + 2]
    cuts = np.column_stack([words.start[first], words.start.take(end, mode="clip")])
    if end[-1] == words.offsets[text + 1]:
        cuts[-1] = (
            words.end[first[-1] - 1] if first[-1] > words.offsets[text] else begin
        ), finish
    parts = [
        str(words.data[a:b], "utf-8")
        for a, b in pairwise([begin, *cuts.ravel(), finish])
    ]
    edges = np.cumsum([len(part) for part in parts]).tolist()
    return "".join(parts[::2]), list(zip(edges[::2], edges[1::2]))
