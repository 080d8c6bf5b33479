"""Tests for streaming exact deduplication, using an in-memory group-by as the reference."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from hashlib import sha256
from pathlib import Path

import pytest

from scoreloom.llm import queries
from scoreloom.llm.exact_duplicates import ExactDeduplicator
from scoreloom.sources.folders import Folder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    run_corpus_sql,
    make_documents,
    random_text,
    settings,
    uses_python,
    with_clashing_columns,
)
from tests.support import assert_same_rows, sample_dir


def expected_verdicts(rows, fold=bytes.lower):
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0]), reverse=True
    ):
        ids_by_text[fold((text or "").encode())].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, sha256(text).digest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    )


def verdicts(job):
    return Counter(map(tuple, job.verdicts().collect()))


def append_to_inbox(job, rows):
    docs_df = with_clashing_columns(make_documents(job.inbox.spark, rows))
    clashing_df = docs_df.selectExpr(
        "*", "1 AS file", "2 AS row_no", "3 AS kept", "4 AS _metadata"
    )
    clashing_df.write.parquet(job.inbox.path, "append")


@pytest.fixture
def job(spark, out):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield ExactDeduplicator(out / "in box é", out / "state")


def test_sample_corpus_matches_sql_without_python_udfs(spark, monkeypatch):
    original_write = Folder.write_table
    written_dfs = []
    monkeypatch.setattr(
        Folder,
        "write_table",
        lambda *args: written_dfs.append(args[1]) or original_write(*args),
    )
    data_dir = sample_dir("sf0.01")
    actual_df = queries.exact_copy_groups(spark, data_dir)
    assert written_dfs and not any(map(uses_python, [*written_dfs, actual_df]))
    assert_same_rows(
        actual_df.toArrow(), run_corpus_sql(queries.EXACT_COPY_GROUPS_SQL, data_dir)
    )


def test_deduplicates_edge_case_rows(job):
    long_text = random_text(1, 200_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "Élan"),
        (21, "élan"),
        (22, "ÉLAN"),
        (22, "ÉLAN"),
    ]
    rows += [
        (None, "élan"),
        (None, "alone"),
        (-(2**40), long_text),
        (23, long_text.upper()),
    ]
    rows.append((24, f"{long_text} "))
    append_to_inbox(job, rows)
    job.catch_up()
    assert verdicts(job) == (expected := expected_verdicts(rows))
    assert_clashing_columns_kept(deduplicated_rows := job.kept_documents().collect())
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        row[0] for row in expected if row[3]
    )
    offset_log = Path(
        job.state.path, "digests", "checkpoint", "offsets", "0"
    ).read_text()
    assert "RocksDBStateStoreProvider" in offset_log


def test_hash_collisions_do_not_merge_distinct_texts_across_batches_and_runs(job):
    rng = random.Random(0)
    job = replace(job, fold_case=False, key_bytes=1)
    texts = ["hot"] * 300 + [
        f"{rng.choice('tT')}{rng.randrange(150)}" for _ in range(600)
    ]
    rows = rng.sample(list(enumerate(texts)), len(texts))
    for end in (450, 900):
        append_to_inbox(job, rows[end - 450 : end])
        job.catch_up(files_per_batch=1)
        assert verdicts(job) == expected_verdicts(rows[:end], fold=bytes)


def test_interrupted_run_resumes_and_verifies_only_new_matches(job, monkeypatch):
    initial_rows = [(1, "a"), (2, "A"), (3, "a"), (4, "b"), (5, "b"), (9, "c")]
    new_rows = [(6, "a"), (7, "C")]
    append_to_inbox(job, initial_rows)
    job.catch_up()
    append_to_inbox(job, new_rows)
    original_fetch = ExactDeduplicator._fetch
    fetched_ids = []

    def fail_first_fetch(job, requested_df):
        fetched_ids.append(
            sorted(row.doc_id for row in original_fetch(job, requested_df).collect())
        )
        if len(fetched_ids) == 1:
            raise InterruptedError("a made-up stop")
        return original_fetch(job, requested_df)

    monkeypatch.setattr(ExactDeduplicator, "_fetch", fail_first_fetch)
    with pytest.raises(InterruptedError):
        job.catch_up()
    with pytest.raises(RuntimeError, match="half-way"):
        job.verdicts()
    job.catch_up()
    job.catch_up()
    assert fetched_ids == [[3, 6, 7, 9]] * 2
    assert verdicts(job) == expected_verdicts(initial_rows + new_rows)


def test_handles_empty_input_and_rejects_changed_settings(job):
    append_to_inbox(job, [])
    job.catch_up()
    assert not verdicts(job) and job.kept_documents().count() == 0
    with pytest.raises(ValueError, match="other settings"):
        replace(job, fold_case=False).catch_up()
