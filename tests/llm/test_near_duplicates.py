"""Test Order MinHash clustering against brute-force alignment of all document pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from scoreloom.llm import queries
from scoreloom.llm.near_duplicates import alignment, classes
from scoreloom.llm.near_duplicates.classes import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from scoreloom.llm.near_duplicates.components import connected_components
from scoreloom.llm.near_duplicates.sketches import OrderMinHash
from scoreloom.llm.workspace import workspace
from scoreloom.runtime import create_local_df
from tests.llm.support import (
    assert_clashing_columns_kept,
    lcs_length,
    make_documents,
    random_text,
    random_words,
    tiny_batches,
    with_clashing_columns,
)
from tests.support import sample_dir, collect_sorted_tuples


def meets_similarity_threshold(n_matches, a, b):
    return 5 * n_matches >= 4 * (len(a) + len(b) - n_matches)


def brute_force_clusters(texts):
    words = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    word_counts = {doc_id: Counter(sequence) for doc_id, sequence in words.items()}
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for id_a, id_b in combinations(texts, 2):
        a, b = words[id_a], words[id_b]
        if (
            cluster_ids[id_a] != cluster_ids[id_b]
            and meets_similarity_threshold(min(len(a), len(b)), a, b)
            and meets_similarity_threshold(
                (word_counts[id_a] & word_counts[id_b]).total(), a, b
            )
            and (a == b or meets_similarity_threshold(lcs_length(a, b), a, b))
        ):
            min_id, max_id = sorted((cluster_ids[id_a], cluster_ids[id_b]))
            cluster_ids = {
                doc_id: min_id if old_id == max_id else old_id
                for doc_id, old_id in cluster_ids.items()
            }
    return cluster_ids


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(3))
    return words


@pytest.mark.parametrize("block_size", [6, 512])
def test_clusters_match_brute_force_for_any_block_size(spark, block_size):
    rng, texts = random.Random(block_size), []
    for size in (70, 8, 2, 2, 1):
        # Edits accumulate across copies, so many documents are connected only transitively
        # through a single document.
        variants = [random_words(rng, 90)]
        while len(variants) < size:
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(4))
            )
        texts += variants
    boilerplate = random_words(rng, 60)
    texts += [boilerplate + random_words(rng, rng.randrange(3, 60)) for _ in range(40)]
    rng.shuffle(texts)
    texts = dict(enumerate(map(" ".join, texts)))
    with tiny_batches(spark):
        result = cluster_near_duplicates(
            make_documents(spark, texts.items()), block_size=block_size
        )
        result = result.collect()
    expected = brute_force_clusters(texts)
    cluster_sizes = Counter(expected.values())
    assert 30 < len(cluster_sizes) < 100
    assert sorted(map(tuple, result)) == [
        (d, c, cluster_sizes[c], d != c) for d, c in expected.items()
    ]


@pytest.mark.parametrize(("length", "recall"), [(60, 0.9), (300, 0.95), (2000, 0.95)])
@pytest.mark.parametrize("is_scattered", [True, False])
def test_candidate_recall_near_similarity_threshold(length, recall, is_scattered):
    minhash = OrderMinHash()
    rng = np.random.default_rng(length)
    n_candidates = 0
    for _ in range(300):
        words = rng.integers(1, 2**32, length)
        if is_scattered:
            edited = words.copy()
            edited[rng.choice(length, length // 10, replace=False)] = 7
        else:
            edited = np.delete(
                words, rng.integers(length - length // 5) + np.arange(length // 5)
            )
        (sketch, positions), (edited_sketch, _) = (
            minhash.sketch(minhash.shingles(w)) for w in (words, edited)
        )
        n_candidates += minhash.n_telling(positions[sketch == edited_sketch]) > 0
    assert n_candidates > recall * 300


def test_only_near_duplicates_are_aligned_despite_shared_template(spark, monkeypatch):
    rng = random.Random(0)
    original_align = classes._align
    tile_row_counts = []
    template = random_words(rng, 150)
    texts = [template + random_words(rng, 50) for _ in range(3000)]
    texts += [apply_random_edits(rng, words, 12) for words in texts[:50]]

    def spy_align(tiles, minhash):
        tile_row_counts.append(tiles.count())
        return original_align(tiles, minhash)

    monkeypatch.setattr(classes, "_align", spy_align)
    clusters_df = cluster_near_duplicates(
        make_documents(spark, enumerate(map(" ".join, texts)))
    )
    duplicates_df = clusters_df.filter("is_duplicate").select("doc_id", "class_id")
    assert collect_sorted_tuples(duplicates_df) == [(3000 + i, i) for i in range(50)]
    assert tile_row_counts == [100]


def test_sample_corpus(spark):
    data_dir = sample_dir("sf0.01")
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    actual = dict(
        queries.duplicate_classes(spark, data_dir)
        .select("doc_id", "class_id")
        .collect()
    )
    assert actual == brute_force_clusters(dict(zip(table["doc_id"], table["text"])))


@pytest.mark.parametrize("seed", range(4))
def test_banded_alignment_matches_full_lcs(monkeypatch, seed):
    monkeypatch.setattr(alignment, "_STRIP_ROWS", 3)
    monkeypatch.setattr(alignment, "_FIRST_BAND", 1)
    rng = np.random.default_rng(seed)
    for _ in range(60):
        a = rng.integers(0, rng.choice([2, 5, 1000]), rng.integers(1, 70))
        b = np.append(np.roll(a, rng.integers(12))[rng.random(len(a)) < 0.95], 7)
        n_matches = lcs_length(a.tolist(), b.tolist())
        similarity = n_matches / (len(a) + len(b) - n_matches)
        assert alignment.is_similar(a, b, similarity)
        assert not alignment.is_similar(a, b, similarity + 1e-4)


def test_sketches_are_sensitive_to_order_and_repeats():
    minhash = OrderMinHash(n_samples=512)
    shingles = np.arange(1, 401, dtype=np.uint64)

    def collision_rate(other):
        return (minhash.sketch(shingles)[0] == minhash.sketch(other)[0]).mean()

    assert collision_rate(shingles.copy()) == 1
    assert collision_rate(shingles[:320]) == pytest.approx(0.8**2, abs=0.08)
    assert collision_rate(np.roll(shingles, 200)) == pytest.approx(0.5, abs=0.08)
    assert collision_rate(np.tile(shingles, 2)) == pytest.approx(0.25, abs=0.08)
    assert collision_rate(shingles[::-1]) == 0


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((250, leaf) for leaf in range(200, 230)),
        (250, 200),
    ]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node LONG, root LONG"
    )
    with workspace(spark, "test") as store:
        actual = collect_sorted_tuples(connected_components(edges_df, store))
    assert actual == [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 230), 250]
    ]


@pytest.fixture(scope="module")
def odd_cases():
    """Return edge cases as (doc_id, text, expected class_id) tuples."""
    first = random_text(1, 100)
    second = random_text(2, 100)
    long_text = random_text(3, 60_000)
    return [
        (1, None, 1),
        (2, "", 1),
        (3, " \n", 1),
        (4, "Two words", 4),
        (5, "two\tWORDS ", 4),
        (6, "two other words", 6),
        (7, f"{first} {second}", 7),
        (7, f"{first} {second}", 7),
        (8, f"{second} {first}", 8),
        (None, f"{first} and {second}", 7),
        (None, "all by itself", None),
        (-(2**40), long_text, -(2**40)),
        (9, f"{random_text(4, 2000)} {long_text[:-14_000]}", -(2**40)),
    ]


def test_edge_case_rows(spark, odd_cases):
    docs = with_clashing_columns(
        make_documents(spark, [case[:2] for case in odd_cases])
    )
    rows = cluster_near_duplicates(docs).select("doc_id", "class_id").collect()
    assert Counter(map(tuple, rows)) == Counter(
        (doc_id, class_id) for doc_id, _, class_id in odd_cases
    )


def test_deduplication_keeps_one_row_per_cluster(spark, odd_cases):
    docs = with_clashing_columns(
        make_documents(spark, [case[:2] for case in odd_cases])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_clashing_columns_kept(rows := deduplicated_df.collect())
    assert Counter(row.doc_id for row in rows) == Counter(
        {class_id for *_, class_id in odd_cases}
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


def test_samples_and_texts_are_shuffled_in_batches(spark, monkeypatch):
    # Synthetic data: pairs of documents that differ only in their last word.
    texts = [
        " ".join([*(f"w{n // 2}x{k}" for k in range(60)), f"end{n}"]) for n in range(60)
    ]
    docs = create_local_df(spark, enumerate(texts), "doc_id BIGINT, text STRING")
    original_shared_samples = classes._shared_samples
    original_with_words = classes._with_words
    sample_counts, text_counts = [], []

    def spy_shared_samples(samples, store):
        sample_counts.append(samples.count())
        return original_shared_samples(samples, store)

    def spy_with_words(members, texts):
        text_counts.append(texts.count())
        return original_with_words(members, texts)

    monkeypatch.setattr(classes, "_shared_samples", spy_shared_samples)
    monkeypatch.setattr(classes, "_with_words", spy_with_words)
    clusters_df = cluster_near_duplicates(docs).select("doc_id", "class_id")
    assert collect_sorted_tuples(clusters_df) == [(n, n - n % 2) for n in range(60)]
    assert (sum(sample_counts), sum(text_counts)) == (60 * OrderMinHash().n_samples, 60)
    assert all(
        max(batch_sizes) < 0.6 * sum(batch_sizes)
        for batch_sizes in (sample_counts, text_counts)
    )
