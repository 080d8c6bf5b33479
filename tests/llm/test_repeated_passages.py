"""Test sparse suffix-array deduplication against a brute-force sliding-window reference."""

import random

import pyarrow.parquet as pq
import pytest

from scoreloom.llm import queries
from scoreloom.llm.repeated_passages import (
    PassageSearchConfig,
    drop_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents,
    random_text,
    random_words,
    tiny_batches,
    with_clashing_columns,
)
from tests.support import sample_dir, collect_sorted_tuples


def assert_matches_brute_force(rows, texts, min_words):
    seen_windows = set()
    rows_by_id = {row.doc_id: row for row in rows}
    assert rows_by_id.keys() == texts.keys()
    for doc_id, text in sorted(texts.items()):
        words, removed_indices = text.split(), set()
        for i in range(len(words) - min_words + 1):
            window = " ".join(words[i : i + min_words])
            if window in seen_windows:
                removed_indices.update(range(i, i + min_words))
            seen_windows.add(window)
        row = rows_by_id[doc_id]
        assert row.text.split() == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        assert row.n_removed_words == len(removed_indices)
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert text == row.text


@pytest.mark.parametrize("bucket_limit", [1, 30, 10_000])
def test_removes_all_repeated_windows_for_any_bucket_limit(spark, bucket_limit):
    # With a three-word vocabulary, many suffixes share a prefix but differ in their left context.
    rng = random.Random(bucket_limit)
    texts = {
        doc_id: " ".join(random_words(rng, rng.randrange(80), 3))
        for doc_id in range(-5, 70)
    }
    config = PassageSearchConfig(min_words=9, seed_words=3, bucket_limit=bucket_limit)
    with tiny_batches(spark):
        rows = remove_repeated_passages(
            make_documents(spark, texts.items()), config
        ).collect()
    assert 200 < sum(row.n_removed_words for row in rows) < 2000
    assert_matches_brute_force(rows, texts, 9)


def test_sample_corpus(spark):
    data_dir = sample_dir("sf0.01")
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    rows = queries.deduplicated_texts(spark, data_dir).collect()
    assert_matches_brute_force(rows, dict(zip(table["doc_id"], table["text"])), 50)


def test_edge_case_rows(spark):
    passage = random_text(1, 50)
    too_short = random_text(2, 49)
    long_text = random_text(3, 200_000)
    cases = [
        *((doc_id, text, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (20, f"{passage} x {too_short}", f"{passage} x {too_short}"),
        (20, f"{passage} x {too_short}", f"{passage} x {too_short}"),
        (
            21,
            f"é漢\n{passage.replace(' ', chr(9))}  y {too_short}",
            f"é漢\ny {too_short}",
        ),
        (22, f"begin\n{passage}\n", "begin"),
        (22, f"{passage} same id", "same id"),
        (None, f" {passage} ", ""),
        (23, "echo " * 3000, "echo"),
        (24, long_text, long_text),
        (2**40, f"a {long_text} z", "a z"),
    ]
    docs = with_clashing_columns(make_documents(spark, [case[:2] for case in cases]))
    rows = remove_repeated_passages(docs).collect()
    assert_clashing_columns_kept(rows)
    expected = sorted(
        repr((doc_id, expected_text)) for doc_id, _, expected_text in cases
    )
    assert sorted(repr((row.doc_id, row.text)) for row in rows) == expected


def test_drops_only_documents_emptied_by_deduplication(spark):
    text = random_text(1, 60)
    deduplicated_df = drop_repeated_passages(
        make_documents(spark, [(1, text), (2, text), (3, ""), (4, None)])
    )
    assert collect_sorted_tuples(deduplicated_df) == [(1, text), (3, ""), (4, None)]


def test_empty_table(spark):
    result_df = remove_repeated_passages(make_documents(spark, []))
    assert result_df.columns == ["doc_id", "text", "n_removed_words", "removed"]
    assert result_df.collect() == []


def test_seed_words_must_be_less_than_min_words():
    with pytest.raises(ValueError, match="seed_words"):
        PassageSearchConfig(min_words=10, seed_words=10)
