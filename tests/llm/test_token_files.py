"""Test shard file round trips and compare full datasets with the tokenizers library."""

import io
import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from scoreloom.llm import queries
from scoreloom.llm.bpe.vocabulary import tokenizer_path
from scoreloom.llm.token_files import dataset, tokenizing
from scoreloom.llm.token_files.dataset import read_token_files, write_token_files
from scoreloom.llm.token_files.shards import BitPlaneLayout, ShardReader, ShardWriter
from scoreloom.llm.token_files.tokenizing import TextTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    tiny_batches,
    with_clashing_columns,
)
from tests.support import sample_dir

FRAGMENTS = [
    *"'sa1 \né",
    "\N{EM SPACE}",
    "\N{NO-BREAK SPACE}",
    *filter(None, EDGE_CASE_TEXTS),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
)


def shard(ids, layout):
    buffer = io.BytesIO()
    writer = ShardWriter(buffer, layout)
    for batch in np.array_split(np.array(ids, np.uint32), 3):
        writer.write(batch)
    writer.finish()
    return buffer


@given(
    st.sampled_from([1, 9, 16, 17, 32]),
    st.sampled_from([1, 8]),
    st.integers(1, 20),
    st.data(),
)
def test_shard_round_trip_for_any_range(id_bits, plane_bits, chunk_ids, data):
    ids = data.draw(st.lists(st.integers(0, 2**id_bits - 1)))
    start, end = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    reader = ShardReader(shard(ids, BitPlaneLayout(id_bits, plane_bits, chunk_ids)))
    assert reader.read(start, end - start).tolist() == ids[start:end]
    assert reader.read(0, reader.n_ids).tolist() == ids


def test_planes_are_transposed_ids():
    ids = np.array([0x0102, 0x0304, 0x0507], np.uint32)
    assert [plane.tolist() for plane in BitPlaneLayout(16).to_planes(ids)] == [
        [2, 4, 7],
        [1, 3, 5],
    ]
    assert [plane.tolist() for plane in BitPlaneLayout(16, 1).to_planes(ids)][:2] == [
        [0x20],
        [0xA0],
    ]
    with pytest.raises(ValueError, match="more than 8 bits"):
        BitPlaneLayout(8).to_planes(ids)


def test_detects_corrupted_shards():
    # Deliberately corrupt the shard by truncating it or flipping a bit.
    shard_bytes = shard(
        np.random.default_rng(0).integers(0, 60_000, 500), BitPlaneLayout(16)
    ).getvalue()
    with pytest.raises(ValueError, match="not a complete shard"):
        ShardReader(io.BytesIO(shard_bytes[:-1]))
    for offset in (0, 100):
        corrupted = (
            shard_bytes[:offset]
            + bytes([shard_bytes[offset] ^ 1])
            + shard_bytes[offset + 1 :]
        )
        with pytest.raises(ValueError, match="damaged"):
            ShardReader(io.BytesIO(corrupted)).read(0, 1)


@pytest.fixture(
    scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json", "unusual"]
)
def tokenizers(request, tmp_path_factory):
    path = tokenizer_path(request.param)
    if request.param == "unusual":
        config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
        path = tmp_path_factory.mktemp("tokenizer") / "stripping.json"
        strip_normalizer = {"type": "Strip", "strip_left": True, "strip_right": True}
        path.write_text(json.dumps(config | {"normalizer": strip_normalizer}))
    return TextTokenizer(str(path)), Tokenizer.from_file(str(path))


@settings(max_examples=100, deadline=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    tokenizer, reference = tokenizers
    ids, offsets = tokenizer.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_splitting_punctuation_preserves_token_ids(tokenizers):
    tokenizer, reference = tokenizers
    text = "He said:no... It's.'s OK?!, A.B;\u0301 c,<|endoftext|>. 3.5 x!\u0338 caf\u00e9. Z@ [a."
    ids, _ = tokenizer.encode(pa.array([text]))
    assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids


def test_cache_overflow_preserves_token_ids(tokenizers, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    tokenizer, reference = tokenizers
    for text in [random_text(seed % 3, 100) for seed in range(7)]:
        ids, _ = tokenizer.encode(pa.array([text]))
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids


def expected_rows(rows, eos_id):
    reference = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    start = 0
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, eos_id]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_rows(spark, out, plane_bits):
    rows = [
        (-7, random_text(1, 40_000)),
        *enumerate(EDGE_CASE_TEXTS * 4),
        *[(2**40, "twice")] * 2,
        (None, "z"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows[::-1]))
    path = tokenizer_path(queries.TOKENIZER)
    with tiny_batches(spark):
        write_token_files(docs, out / "a b", path, 70_000, 4, plane_bits, chunk_ids=100)
        version = (out / "a b").current()
        actual = read_token_files(version).orderBy("start").collect()
    assert actual == list(expected_rows(rows, 70_000))
    assert len((version / "shards").names()) == 4
    assert read_token_files(version, "doc_id = 3").collect() == [actual[4]]


def test_ignores_shards_from_failed_task_attempts(spark, out, monkeypatch):
    original_write_shard = dataset._write_shard

    def fail_first_attempt(*args):
        for batch in original_write_shard(*args):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")

    monkeypatch.setattr(dataset, "_write_shard", fail_first_attempt)
    rows = [(doc_id, random_text(doc_id, 20)) for doc_id in range(10)]
    path = tokenizer_path(queries.TOKENIZER)
    version = write_token_files(
        make_documents(spark, rows), out, path, end_id=1, n_shards=2
    )
    assert len((version / "shards").names()) == 4
    assert sorted(read_token_files(version).collect()) == list(expected_rows(rows, 1))


def test_empty_table(spark, out):
    version = write_token_files(
        make_documents(spark, []), out, tokenizer_path(queries.TOKENIZER), 1
    )
    assert read_token_files(version).collect() == []


def test_sample_corpus_checksums(spark):
    data_dir = sample_dir("sf0.001")
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    rows = expected_rows(
        sorted(zip(table["doc_id"], table["text"])), queries.EOS_TOKEN_ID
    )
    checksums_df = queries.token_file_checksums(spark, data_dir)
    assert checksums_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(checksums_df.collect()) == [
        (*row[:3], zlib.crc32(row[3])) for row in rows
    ]
