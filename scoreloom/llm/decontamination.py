"""Detect benchmark contamination in documents using only built-in Spark functions.

The *containment* of an item in a document is the fraction of the item's distinct word shingles that
occur in the document. Unlike the Jaccard index, it does not decrease as the document grows.

As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, here in powers of two, and
each partition is tuned for its upper bound. An item's MinHash sketch is its ``k`` smallest shingle
hashes, with ``k`` just above the number of shingles that a match may be missing. Every match thus
contains part of the sketch, so there are no false negatives. A document probes only with hashes
within the cutoffs of the partitions it is long enough to match. Candidates are then verified by
comparing the shingle text.
"""

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from scoreloom.llm.documents import (
    KEY_COLUMNS,
    document_key,
    wrap_with_key,
    unwrap_rows,
    sanitize_text,
)
from scoreloom.operators.joins import lookup_join
from scoreloom.runtime import checkpoint_to_shared_dir, collect_bounded

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class ContainmentSearch:
    """Containment search parameters.

    ``min_hits`` is the number of sketch hashes a candidate must match. Raising it makes sketches
    longer but does not change the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    min_hits: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.min_hits) < 1:
            raise ValueError("shingle_words and min_hits must be positive")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and their max ``containment`` (or 0).

    The benchmark has columns ``item_id`` and ``text``. Words are lowercased sequences of letters
    and digits. An item shorter than a shingle must occur in full. Items without words and null or
    empty documents never match. Duplicate items count once, and an item with a null id flags the
    document but is omitted from ``item_ids``.
    """
    matches = _find_matches(docs, benchmark, config)
    return unwrap_rows(
        lookup_join(wrap_with_key(docs), matches, KEY_COLUMNS, "left"),
        contaminated=col("containment").isNotNull(),
        containment=coalesce("containment", lit(0.0)),
        item_ids=coalesce("item_ids", array()),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving the rest unchanged."""
    matches = _find_matches(docs, benchmark, config).select(*KEY_COLUMNS, "containment")
    return (
        lookup_join(wrap_with_key(docs), matches, KEY_COLUMNS, "left")
        .filter("containment IS NULL")
        .select("row.*")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContainmentSearch
) -> DataFrame:
    """Return the key, ``containment`` and ``item_ids`` of each contaminated document."""
    texts = docs.select(*document_key(), "text")
    items = checkpoint_to_shared_dir(_sketch_benchmark_items(benchmark, config))
    candidates = checkpoint_to_shared_dir(_find_candidates(texts, items))
    item_shingles = lookup_join(
        candidates.select(*KEY_COLUMNS, explode("items").alias("item")),
        items.select("item", "item_id", "size", "n_needed", "shingles"),
        ["item"],
    ).withColumn("shingle", explode("shingles"))
    return checkpoint_to_shared_dir(
        item_shingles.join(
            _find_shared_shingles(texts, candidates, items),
            [*KEY_COLUMNS, "shingle"],
            "semi",
        )
        .groupBy(*KEY_COLUMNS, "item", "item_id", "size", "n_needed")
        .agg(count("*").alias("n_found"))
        .filter("n_found >= n_needed")
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max(col("n_found") / col("size")).alias("containment"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def _find_shared_shingles(
    texts: DataFrame, candidates: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each candidate document's shingles that also occur in a benchmark item.

    Shingles are built once per document, regardless of how many items it may contain.
    """
    candidate_docs = lookup_join(
        texts, candidates.select(*KEY_COLUMNS, "widths"), KEY_COLUMNS
    )
    shingles = flatten(
        transform("widths", lambda width: _build_shingles(col("words"), width))
    )
    doc_shingles = candidate_docs.withColumn("words", _tokenize_words()).select(
        *KEY_COLUMNS, explode(array_distinct(shingles)).alias("shingle")
    )
    item_shingles = items.select(explode("shingles").alias("shingle"))
    return lookup_join(
        doc_shingles,
        item_shingles.distinct(),
        ["shingle"],
        "semi",
        sized_like=item_shingles,
    )


def _sketch_benchmark_items(
    benchmark: DataFrame, config: ContainmentSearch
) -> DataFrame:
    def min_overlap(size: Column) -> Column:
        return ceil(size * config.threshold - 1e-9)

    size, upper_bound = col("size"), col("upper")
    hashes = transform("shingles", lambda shingle: xxhash64(split(shingle, " ")))
    sketch_length = (upper_bound - min_overlap(upper_bound) + config.min_hits).cast(
        "int"
    )
    return (
        benchmark.select("item_id", _tokenize_words().alias("words"))
        .distinct()
        .filter(F.size("words") > 0)
        .withColumn("item", xxhash64("item_id", "words"))
        .withColumn("width", least(F.size("words"), lit(config.shingle_words)))
        .withColumn(
            "shingles", array_distinct(_build_shingles(col("words"), col("width")))
        )
        .withColumn("size", F.size("shingles"))
        .withColumn("n_needed", min_overlap(size))
        .withColumn("upper", F.pow(lit(2), length(F.bin(size))).cast("long") - 1)
        .withColumn("sketch", F.slice(sort_array(hashes), 1, sketch_length))
        .withColumn("hits_needed", F.size("sketch") - (size - col("n_needed")))
        .drop("words")
    )


def _find_candidates(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return, per document, the ``items`` with enough sketch hits and their shingle ``widths``."""
    index = items.select(
        "item", "width", "hits_needed", explode("sketch").alias("hash")
    )
    words = texts.select(*KEY_COLUMNS, _tokenize_words().alias("words"))
    probes = words.select(*KEY_COLUMNS, explode(_probe_hashes(items)).alias("hash"))
    return (
        lookup_join(probes, index, ["hash"])
        .groupBy(*KEY_COLUMNS, "item", "width", "hits_needed")
        .agg(count("*").alias("hits"))
        .filter("hits >= hits_needed")
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list("item").alias("items"), collect_set("width").alias("widths"))
    )


def _probe_hashes(items: DataFrame) -> Column:
    """Return the distinct shingle hashes of ``words`` that could match a partition's sketches."""
    partition_stats = items.groupBy("width", "upper").agg(
        F.min("n_needed").alias("n_needed"), F.max(array_max("sketch")).alias("cutoff")
    )
    partitions = sorted(
        collect_bounded(partition_stats, "size partitions"), key=lambda row: row.width
    )
    by_width = groupby(partitions, key=lambda row: row.width)
    probes = [
        _hashes_below_cutoff(col("words"), width, list(rows))
        for width, rows in by_width
    ]
    return array_distinct(concat(array().cast("ARRAY<BIGINT>"), *probes))


def _hashes_below_cutoff(words: Column, width: int, partitions: list) -> Column:
    cutoff = coalesce(
        *(
            when(F.size(words) >= row.n_needed + width - 1, row.cutoff)
            for row in sorted(partitions, key=lambda row: row.cutoff, reverse=True)
        )
    )
    hashes = transform(
        _shingle_starts(words, width),
        lambda start: xxhash64(F.slice(words, start, width)),
    )
    return F.filter(hashes, lambda value: value <= cutoff)


def _tokenize_words() -> Column:
    return regexp_extract_all(lower(sanitize_text()), lit(_WORD_PATTERN), 0)


def _build_shingles(words: Column, width: Column) -> Column:
    starts = _shingle_starts(words, width)
    return transform(starts, lambda start: concat_ws(" ", F.slice(words, start, width)))


def _shingle_starts(words: Column, width: Column | int) -> Column:
    last_start = F.size(words) - width + 1
    return when(last_start > 0, sequence(lit(1), last_start)).otherwise(array())
