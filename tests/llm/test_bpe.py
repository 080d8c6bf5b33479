"""Tests for the streaming BPE encoder and decoder, using ``tokenizers`` as the reference."""

import hashlib
import json
import random
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scoreloom.llm import queries
from scoreloom.llm.batches import lengths_to_offsets
from scoreloom.llm.bpe.columns import decode, encode
from scoreloom.llm.bpe.merges import MergeList
from scoreloom.llm.bpe.streams import Decoder, Encoder
from scoreloom.llm.bpe.vocabulary import Vocabulary, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import sample_dir

FRAGMENTS = [
    *"'srelA1 \n!é",
    "the",
    "a" * 9,
    "!" * 9,
    " " * 9,
    *filter(None, EDGE_CASE_TEXTS),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary.from_file(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(text=TEXTS, step=st.integers(1, 12))
def test_chunked_encoding_matches_reference(vocabulary, library, text, step):
    encoder = Encoder(vocabulary)
    parts = [
        encoder.feed(text[offset : offset + step])
        for offset in range(0, len(text), step)
    ]
    actual = np.concatenate([*parts, encoder.feed("", last=True)])
    assert actual.tolist() == encode_with_reference(library, text)


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshr", "-=!", "é漢"])
def test_encodes_long_word_in_constant_memory(vocabulary, library, letters):
    word = "".join(random.Random(0).choices(letters, k=6000))
    merges = vocabulary.merges
    encoder = Encoder(vocabulary)
    streamed_ids = []
    for offset in range(0, len(word), 50):
        streamed_ids += encoder.feed(word[offset : offset + 50]).tolist()
        assert len(encoder.pending) < merges.lookahead + merges.token_lengths.max()
    flushed_ids = encoder.feed("", last=True).tolist()
    assert streamed_ids + flushed_ids == encode_with_reference(library, word)
    assert len(flushed_ids) < len(streamed_ids) / 10


def test_common_characters_match_reference(vocabulary, library):
    texts = [
        f"a{c}B {c}{c}1{c}!" for c in map(chr, [*range(0x400), *range(0x2000, 0x2070)])
    ]
    tokens, offsets = Encoder(vocabulary).encode_all(texts)
    actual = [part.tolist() for part in np.split(tokens, offsets[1:-1])]
    assert actual == [encode_with_reference(library, text) for text in texts]


def apply_merges_sequentially(rules, symbols):
    for left, right, merged in rules:
        output = []
        for symbol in symbols:
            if output[-1:] == [left] and symbol == right:
                output[-1] = merged
            else:
                output.append(symbol)
        symbols = output
    return symbols


@pytest.mark.parametrize("seed", range(12))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    rules = []
    token_strings = ["a", "b"]
    while len(rules) < 5:
        left, right = rng.choices(range(len(token_strings)), k=2)
        if (
            len(merged := token_strings[left] + token_strings[right]) <= 4
            and merged not in token_strings
        ):
            rules.append((left, right, len(token_strings)))
            token_strings.append(merged)
    merges = MergeList(rules, np.array([len(token) for token in token_strings]))
    for length in [*range(1, 70, 2), 48]:
        symbols = rng.choices([0, 1], k=length)
        tokens, _ = merges.apply(np.array(symbols, np.int32), np.array([0, length]))
        assert tokens.tolist() == apply_merges_sequentially(rules, symbols)
        end_offsets = lengths_to_offsets(merges.token_lengths[tokens])[1:]
        stable_prefix = tokens[end_offsets <= length - merges.lookahead].tolist()
        for suffix in product([0, 1], repeat=4):
            assert (
                apply_merges_sequentially(rules, [*symbols, *suffix])[
                    : len(stable_prefix)
                ]
                == stable_prefix
            )


def test_lookahead_depends_on_longest_merge_chain():
    lengths = np.array([1, 1, 1, 1, 1, 2, 2, 2, 2])
    right_to_left = [(3, 4, 5), (2, 3, 6), (1, 2, 7), (0, 1, 8)]
    assert MergeList(right_to_left, lengths).lookahead == 5
    assert MergeList(right_to_left[::-1], lengths).lookahead == 2
    with pytest.raises(ValueError, match="later merge"):
        MergeList([(5, 0, 6), (3, 4, 5)], lengths)


@settings(max_examples=150, deadline=None)
@given(ids=st.lists(st.integers(90, 255) | st.integers(0, 51_000), max_size=20))
def test_incremental_decoding_matches_reference(vocabulary, library, ids):
    decoder = Decoder(vocabulary)
    parts = [decoder.feed(np.array([token])) for token in ids]
    actual = "".join(parts) + decoder.feed(np.zeros(0, int), last=True)
    assert actual == library.decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizer(library, tmp_path):
    config = json.loads(library.to_str()) | {"normalizer": {"type": "NFKC"}}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        Vocabulary.from_file(str(tmp_path / "other.json"))


@pytest.mark.parametrize("packed", [False, True])
def test_encodes_and_decodes_edge_case_rows(spark, vocabulary, library, packed):
    texts = [
        *EDGE_CASE_TEXTS,
        "short",
        "xy" * 70_000 + " then more",
        random_text(1, 30_000),
        None,
    ]
    docs_df = make_documents(spark, [*enumerate(texts), (None, "no id"), (3, texts[3])])
    rows = decode(
        encode(with_clashing_columns(docs_df), vocabulary, packed), vocabulary
    ).collect()
    assert len(rows) == len(texts) + 2
    assert_clashing_columns_kept(rows)
    for row in rows:
        expected = encode_with_reference(library, row.text)
        assert (
            np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids
        ) == expected
        assert row.n_tokens == len(expected)
        assert row.decoded == library.decode(expected, skip_special_tokens=False)
    assert encode(docs_df.limit(0), vocabulary, packed).collect() == []


def test_readable_decoding_handles_null_ids(spark):
    word_vocabulary = Vocabulary.from_file(tokenizer_path(queries.TOKENIZER))
    ids_df = encode(
        make_documents(spark, [(1, "Größe,  CAFÉ!")]), word_vocabulary
    ).selectExpr("explode(array(ids, array_append(ids, NULL), NULL)) AS ids")
    actual = [
        row.decoded for row in decode(ids_df, word_vocabulary, readable=True).collect()
    ]
    assert actual == ["größe , café ! ", "größe , café ! ", ""]


def test_encodes_invalid_utf8_as_replacement_character(spark, vocabulary, library):
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    actual = encode(docs_df, vocabulary).select("ids").first().ids
    assert actual == encode_with_reference(library, "a\N{REPLACEMENT CHARACTER}b")


def test_sample_corpus_digests_match_reference(spark):
    data_dir = sample_dir("sf0.001")
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    expected = set()
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = encode_with_reference(tokenizer, row["text"])
        results = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.add(
            (row["doc_id"], len(ids), *(hashlib.sha256(r).hexdigest() for r in results))
        )
    assert set(map(tuple, queries.token_digests(spark, data_dir).collect())) == expected
