"""Test closed syncmers against their definition and fingerprint similarity on edited texts."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scoreloom.llm.fingerprints import (
    SyncmerConfig,
    build_anchor_table,
    fingerprint,
    fingerprint_similarity,
)
from scoreloom.llm.words import GOLDEN_RATIO_64
from scoreloom.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_similarity,
    make_documents,
    random_text,
    with_clashing_columns,
)


def rank(substring):
    inverted = int.from_bytes(bytes(255 - byte for byte in substring), "little")
    return -(inverted * int(GOLDEN_RATIO_64) % 2**64 >> 32)


@given(st.text("abé ", min_size=1), st.sampled_from([(8, 2), (12, 5), (40, 8)]))
def test_anchors_are_closed_syncmers(text, lengths):
    (k, s), data = lengths, text.encode()
    padded = b"\xff" * (k - s) + data.ljust(s, b"\xff") + b"\xff" * (k - s)
    expected = {}
    for start in range(len(padded) - k + 1):
        ranks = [rank(padded[i : i + s]) for i in range(start, start + k - s + 1)]
        if min(ranks) in (ranks[0], ranks[-1]):
            expected[start] = padded[start : start + k]
    hashes, positions = SyncmerConfig(k, s).anchors(data)
    assert expected and positions.tolist() == list(expected)
    assert np.diff(positions, prepend=0).max() <= k - s
    assert (
        len({*hashes})
        == len({*expected.values()})
        == len({*zip(hashes, expected.values())})
    )


def test_similarity_measures_text_overlap(spark):
    a, b, c, d, unrelated = (random_text(seed, 400) for seed in range(5))
    long_text = random_text(9, 300_000)
    cases = [
        (a + b + c + d, a + b + c + unrelated, 0.75),
        (a + b, b + a, 1),
        (a, unrelated + a + b, 0.5),
        (a, unrelated, 0),
        (a, "", 0),
        (None, "", 1),
        ("x", "y", 0),
        ("ab" * 3000, "ab" * 1000, 0.5),
        (long_text, "new start " + long_text, 1),
        *((text, text, 1) for text in EDGE_CASE_TEXTS),
    ]
    pairs_df = with_clashing_columns(
        create_local_df(spark, cases, "l STRING, r STRING, expected DOUBLE")
    )
    left, right = fingerprint("l"), fingerprint("r")
    result_df = pairs_df.select(
        fingerprint_similarity(left, right),
        fingerprint_similarity(right, left),
        left == right,
    )
    for (text_a, text_b, expected), (sim_ab, sim_ba, is_equal) in zip(
        cases, result_df.collect(), strict=True
    ):
        assert sim_ab == sim_ba == pytest.approx(expected, abs=0.03)
        assert is_equal == ((text_a or "") == (text_b or ""))


def test_similarity_matches_brute_force(spark):
    rng = random.Random(0)
    fragments = [random_text(seed, 2 + 3 * seed) for seed in range(12)] + [
        "ab" * 60,
        *EDGE_CASE_TEXTS[1:],
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)
    ] + [None, ""]
    pairs = list(zip(texts, texts[1:]))
    pairs_df = create_local_df(spark, pairs, "l STRING, r STRING")
    actual = [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(fingerprint("l"), fingerprint("r"))
        ).collect()
    ]
    assert actual == pytest.approx([brute_force_similarity(*pair) for pair in pairs])
    assert sum(0 < similarity < 1 for similarity in actual) > 100


def test_passage_anchors_are_context_independent(spark):
    passage = random_text(1, 300)
    prefix = random_text(2, 77)
    docs = make_documents(
        spark, [(1, passage), (None, prefix + passage + random_text(3, 50)), (3, None)]
    )
    rows = build_anchor_table(with_clashing_columns(docs)).collect()
    shifted_anchors = {
        (row.anchor, row.position - len(prefix)) for row in rows if row.doc_id is None
    }
    interior_anchors = {
        row[1:]
        for row in rows
        if row.doc_id == 1 and 32 <= row.position <= len(passage) - 8
    }
    assert len(interior_anchors) > 80 and interior_anchors <= shifted_anchors
    assert all(row.doc_id != 3 for row in rows)


def test_empty_table(spark):
    assert make_documents(spark, []).select(fingerprint("text")).collect() == []
    assert build_anchor_table(make_documents(spark, [])).collect() == []
