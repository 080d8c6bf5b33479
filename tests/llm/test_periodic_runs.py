"""Test longest common extensions (LCE) and periodic runs against word-by-word comparison.

The repetitive texts are synthetic.
"""

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm import queries
from scoreloom.llm.periodic_runs import runs
from scoreloom.llm.periodic_runs.extensions import (
    DIFFERENCE_COVER,
    MODULUS,
    LongestCommonExtensionIndex,
)
from scoreloom.llm.periodic_runs.runs import RunRule, collapse_runs, find_runs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    brute_force_runs,
    make_documents,
    random_text,
    tiny_batches,
    with_clashing_columns,
)


def random_nested_repeats(rng, depth=3):
    if not depth:
        return [rng.choice("abc")]
    parts = (
        random_nested_repeats(rng, rng.randrange(depth))
        for _ in range(rng.randrange(1, 4))
    )
    words = sum(parts, []) * rng.randrange(1, 7)
    return words[: len(words) - rng.randrange(3)]


def fibonacci_words(length):
    previous, words = ["a"], ["a", "b"]
    while len(words) < length:
        previous, words = words, words + previous
    return words[:length]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % MODULUS for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(MODULUS))


@pytest.mark.parametrize("length", [2, 30, 31, 62, 500])
def test_lce_lengths_match_brute_force(length):
    rng = np.random.default_rng(length)
    starts_a, starts_b = np.array(
        [rng.choice(length, 2, replace=False) for _ in range(2000)]
    ).T
    sparse_ids = (rng.random(length) < 0.02) * 256
    for ids in (
        [0] * length,
        sparse_ids.tolist(),
        list(map(ord, fibonacci_words(length))),
    ):
        expected = [
            len(commonprefix([ids[a:], ids[b:]])) for a, b in zip(starts_a, starts_b)
        ]
        assert (
            LongestCommonExtensionIndex(np.array(ids))
            .lengths(starts_a, starts_b)
            .tolist()
            == expected
        )


@pytest.mark.parametrize(
    "rule", [RunRule(), RunRule(min_words=2, min_repeats=2), RunRule(20, 3)]
)
def test_runs_match_brute_force(spark, rule):
    rng = random.Random(0)
    texts = [
        " ".join(random_nested_repeats(rng, 4) + random_nested_repeats(rng))
        for _ in range(150)
    ]
    texts += [" ".join(fibonacci_words(400)), "a a a", "a a a", *EDGE_CASE_TEXTS]
    texts += [
        "\ta\x0ba\x0ca\ra\na  a ",
        "a\x1fa\x85a\N{NO-BREAK SPACE}a a a a",
        "a a a A a a a",
    ]
    with tiny_batches(spark):
        rows = find_runs(make_documents(spark, enumerate(texts)), rule).collect()
    assert sum(len(row.runs) for row in rows) > 100
    for row in rows:
        words, expected_runs, kept_words = brute_force_runs(
            row.text, rule.min_words, rule.min_repeats
        )
        assert row[2:] == (
            expected_runs,
            len(words),
            len(words) - len(kept_words),
            " ".join(kept_words),
        )


def test_results_are_independent_of_probe_batch_size(monkeypatch):
    texts = pa.array(
        [" ".join(random_nested_repeats(random.Random(seed), 4)) for seed in range(20)]
    )
    expected = runs._analyse_texts(RunRule(), texts)
    monkeypatch.setattr(runs, "_PROBES_AT_ONCE", 7)
    assert runs._analyse_texts(RunRule(), texts) == expected


def test_collapse_runs_handles_edge_cases_and_long_texts(spark):
    phrase = random_text(1, 20_000)
    cases = [
        (1, None, None),
        (None, " as  it\nwas ", " as  it\nwas "),
        (3, "x " * 300_000, "x"),
    ]
    cases += [(4, f"go {' '.join([phrase] * 5)}\nstop", f"go {phrase} stop")] * 2
    docs = with_clashing_columns(make_documents(spark, [case[:2] for case in cases]))
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars", "1 AS found")
    collapsed_df = collapse_runs(docs)
    assert collapsed_df.dtypes == docs.dtypes
    assert_clashing_columns_kept(rows := collapsed_df.collect())
    expected = [(doc_id, text, text and len(text)) for doc_id, _, text in cases]
    assert [(row.doc_id, row.text, row.n_chars) for row in rows] == expected


def test_summaries_break_ties_by_start_and_handle_empty_input(spark):
    docs = make_documents(spark, [(1, "x " + "a b " * 4 + "c " * 8), (2, None)])
    digests = [
        sha256(text).hexdigest() for text in (b"1,8,2\n9,8,1\n", b"x a b c", b"", b"")
    ]
    assert queries.summarize_runs(find_runs(docs)).collect() == [
        (1, 2, 1, 8, 2, 4000, *digests[:2]),
        (2, 0, None, None, None, None, *digests[2:]),
    ]
    assert find_runs(make_documents(spark, [])).collect() == []
