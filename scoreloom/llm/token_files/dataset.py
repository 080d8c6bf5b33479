"""Write a corpus as a single stream of token ids split into shard files, and read it back.

    v00000001/
        shards/0000000-<attempt>.ids  token ids for a range of documents; see ``shards``
        documents/                    Parquet index: doc_id, file, offset in the file, n_tokens
        manifest.json                 the shard files in order, with their offsets in the stream

Each task attempt writes its own file, and only files listed in the committed document index are
used. Failed, retried or speculative tasks therefore cannot corrupt the output.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from scoreloom.llm import batches
from scoreloom.llm.documents import KEY_COLUMNS, document_key, sanitize_text
from scoreloom.llm.token_files.shards import BitPlaneLayout, ShardReader, ShardWriter
from scoreloom.llm.token_files.tokenizing import TextTokenizer
from scoreloom.llm.workspace import cache_per_worker
from scoreloom.operators.joins import join_literal_rows
from scoreloom.runtime import collect_bounded
from scoreloom.sources.folders import Folder
from scoreloom.sources.task_files import open_folder

MAX_SHARDS = 1_000_000
_MANIFEST_FILE = "manifest.json"
_DOCUMENT_INDEX_SCHEMA = "doc_id BIGINT, file STRING, offset BIGINT, n_tokens BIGINT"
# Larger slices contain more duplicate words, which the tokenizer encodes only once.
_SLICE_BYTES = 6 << 20
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    out: Folder,
    tokenizer_file: str,
    end_id: int,
    n_shards: int | None = None,
    plane_bits: int = BitPlaneLayout.plane_bits,
    chunk_ids: int = BitPlaneLayout.chunk_ids,
) -> Folder:
    """Tokenize all texts and publish their ids in ``doc_id`` order, each followed by ``end_id``.

    Every row is written, including duplicates, and a null or empty text produces only ``end_id``.
    The texts are shuffled once into ``n_shards`` range partitions, which defaults to the session's
    number of shuffle partitions. ``out`` must be on a filesystem that PyArrow can access. Returns
    the published version.
    """
    tokenizer = TextTokenizer(tokenizer_file)
    layout = BitPlaneLayout(
        max(tokenizer.largest_id, end_id).bit_length(), plane_bits, chunk_ids
    )
    keyed_df = docs.select(
        *document_key(), col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    partitioned_df = (
        keyed_df.repartitionByRange(n_shards, *KEY_COLUMNS)
        if n_shards
        else keyed_df.repartitionByRange(*KEY_COLUMNS)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*KEY_COLUMNS).drop(*KEY_COLUMNS)

    with out.publish() as version:
        uri = (version / "shards").uri
        write_partition = partial(
            _write_shard, uri, cache_per_worker(out.spark, tokenizer), layout, end_id
        )
        index_df = (version / "documents").write_table(
            sorted_df.mapInArrow(write_partition, _DOCUMENT_INDEX_SCHEMA)
        )
        shard_sizes = index_df.groupBy("file").sum("n_tokens")
        shard_sizes = sorted(collect_bounded(shard_sizes, "shards", MAX_SHARDS))
        starts = accumulate((n_ids for _, n_ids in shard_sizes), initial=0)
        files = [
            {"file": name, "start": start, "n_ids": n}
            for (name, n), start in zip(shard_sizes, starts)
        ]
        version.write_json(_MANIFEST_FILE, {"end_id": end_id, "files": files})
    return version


def read_token_files(version: Folder, where: Column | str = "true") -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian 32-bit integers and includes the end id. The
    ``where`` predicate can reference the other columns. It is pushed down to the document index,
    so only the required chunks are read.
    """
    file_offsets = [
        (entry["file"], entry["start"])
        for entry in version.read_json(_MANIFEST_FILE)["files"]
    ]
    index_df = (version / "documents").read_table(_DOCUMENT_INDEX_SCHEMA)
    filtered_df = (
        join_literal_rows(index_df, file_offsets, "file STRING, start BIGINT", "file")
        .withColumn("start", col("start") + col("offset"))
        .filter(where)
        .sortWithinPartitions("start")
    )
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return filtered_df.mapInArrow(
        partial(_read_documents, (version / "shards").uri), schema
    )


def _write_shard(
    uri: str,
    tokenizer: Callable[[], TextTokenizer],
    layout: BitPlaneLayout,
    end_id: int,
    rows: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        batch[row_slice]
        for batch in rows
        for row_slice in batches.iter_bounded_slices(batch["text"], _SLICE_BYTES)
    )
    if (first_batch := next(sub_batches, None)) is None:
        return
    fs, shard_dir = open_folder(uri)
    fs.create_dir(shard_dir)
    file_name = f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex[:8]}.ids"
    with fs.open_output_stream(f"{shard_dir}/{file_name}") as stream:
        writer = ShardWriter(stream, layout)
        for sub_batch in chain([first_batch], sub_batches):
            ids, offsets = tokenizer().encode(sub_batch["text"])
            token_counts = np.diff(offsets) + 1
            starts = writer.n_ids + batches.lengths_to_offsets(token_counts)[:-1]
            writer.write(np.insert(ids, offsets[1:], end_id))
            columns = [
                sub_batch["doc_id"],
                pa.repeat(file_name, len(sub_batch)),
                starts,
                token_counts,
            ]
            yield pa.record_batch(columns, ["doc_id", "file", "offset", "n_tokens"])
        writer.finish()


def _read_documents(
    uri: str, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, shard_dir = open_folder(uri)
    for file_name, file_batches in groupby(
        _split_batches_by_file(rows), key=itemgetter(0)
    ):
        with fs.open_input_file(f"{shard_dir}/{file_name}") as file:
            reader = ShardReader(file)
            for _, batch in file_batches:
                token_counts = batch["n_tokens"].to_pylist()
                ids = np.concatenate(
                    list(map(reader.read, batch["offset"].to_pylist(), token_counts))
                )
                packed_ids = batches.pack_binary_column(
                    ids, batches.lengths_to_offsets(token_counts)
                )
                yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", packed_ids
                )


def _split_batches_by_file(
    rows: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield batches of consecutive documents from the same file, with a bounded number of ids."""
    for batch in filter(len, rows):
        file_indices = batch["file"].dictionary_encode().indices.to_numpy()
        sub_batch_indices = (
            batches.lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1]
            // _IDS_PER_BATCH
        )
        for start, end in pairwise(
            batches.run_offsets(file_indices, sub_batch_indices).tolist()
        ):
            yield batch["file"][start].as_py(), batch[start:end]
