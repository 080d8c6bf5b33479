"""Test helpers and small corpora. All texts, addresses and conversations are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scoreloom.llm.fingerprints import SyncmerConfig
from scoreloom.runtime import create_local_df
from tests.support import physical_plan

# Column names that collide with the operators' intermediate columns or that require quoting.
CLASHING_COLUMNS = (
    "doc version row salt count n seeds firsts cut digest node root words item items shape layout "
    "content blocks results a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}",
    "It's they'RE we'll 'tis ''s 12,345.6 ½²",
    "ΟΔΟΣ İstanbul Straße ǅ \N{KELVIN SIGN} ﬁn",
    "e\N{COMBINING ACUTE ACCENT}\N{COMBINING DOT BELOW} \N{COMBINING TILDE}x",
    "\N{HANGUL CHOSEONG HIEUH}\N{HANGUL JUNGSEONG A}\N{HANGUL JONGSEONG NIEUN} 漢字かな 👩‍👩‍👧",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "nul\x00 unit\x1f next\x85line   spaces \n\n x\N{NO-BREAK SPACE}  y",
]


def random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(random.Random(seed), count))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id BIGINT, text STRING")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_kept(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def uses_python(rows: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", physical_plan(rows)))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def tiny_batches(spark: SparkSession):
    """Temporarily make groups span Arrow batches and disable shuffle partition coalescing."""
    return settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        },
    )


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in (
            "documents",
            "pages",
            "benchmark",
            "labels",
            "conversations",
            "embeddings",
        ):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def lcs_length(a: list, b: list) -> int:
    """Compute the length of the longest common subsequence by exhaustive dynamic programming."""
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(row[j], prev_row[j + 1]))
    return row[-1]


def brute_force_similarity(left: str | None, right: str | None) -> float:
    """Compute the similarity of two texts from their raw anchor bytes, with no hashing or packing."""

    def get_anchor_offsets(text):
        data = (text or "").encode()
        occurrences = Counter()
        offsets = {}
        padded = b"\xff" * 32 + data + b"\xff" * 40
        for offset in SyncmerConfig().anchors(data)[1].tolist():
            occurrences[anchor := padded[offset : offset + 40]] += 1
            offsets[anchor, occurrences[anchor]] = offset
        return offsets

    a = get_anchor_offsets(left)
    b = get_anchor_offsets(right)
    shifts = Counter(a[anchor] - b[anchor] for anchor in a if anchor in b)
    n_matched = sum(count for shift, count in shifts.items() if shift == 0 or count > 1)
    return 2 * n_matched / (len(a) + len(b)) if a or b else 1.0


def brute_force_runs(
    text: str | None, min_words: int = 6, min_repeats: int = 4
) -> tuple:
    """Return the words, their runs as (start, length, period), and the words with runs collapsed."""
    words = re.findall("[^ \t-\r]+", text or "")
    periods = {}
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(len(words) // min_repeats, 0, -1):
        boundaries = np.flatnonzero(
            np.diff(word_ids[period:] == word_ids[:-period], prepend=0, append=0)
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, min_repeats * period):
                periods[start, end + period - start] = period
    runs = sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )
    repeated_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        words,
        runs,
        [word for i, word in enumerate(words) if i not in repeated_indices],
    )
