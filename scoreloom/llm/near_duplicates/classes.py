"""Cluster near-duplicate documents and deduplicate a corpus to one document per cluster.

1. Collapse identical texts into one *node* with an Order MinHash sketch.
2. Apply prefix filtering (Chaudhuri et al., 2006): each node drops its most frequent samples, as
   many as cannot produce a candidate pair on their own, so every candidate pair still shares a
   sample. A template's samples are all dropped if the node has a long enough unique passage. Nodes
   connected by the remaining samples form a *neighbourhood*, and only their words are fetched.
3. Split each neighbourhood into blocks of bounded size. Each task takes a *tile* (a pair of
   blocks), aligns the candidates that are not yet connected, and emits at most one edge per node.
4. Compare every block with block 0 first, which merges most of a large cluster in linear time.
   Then compare the nodes outside the largest cluster with every block so that no edge is missed.
   This last pass costs their count times the neighbourhood size, spread over evenly sized tiles.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    length,
    lit,
    max_by,
    md5,
    nullif,
    size,
    sort_array,
    struct,
    unhex,
)

from scoreloom.llm import batches
from scoreloom.llm.documents import MAX_DOC_ID, sortable_doc_id, sanitize_text
from scoreloom.llm.near_duplicates.alignment import merge_similar
from scoreloom.llm.near_duplicates.components import connected_components, with_roots
from scoreloom.llm.near_duplicates.sketches import (
    SKETCH_TYPE,
    OrderMinHash,
    sketch_texts,
    hash_words,
)
from scoreloom.llm.workspace import Materializer, workspace
from scoreloom.runtime import checkpoint_to_shared_dir, union_all

BLOCK_SIZE = 512
# Shuffle samples and texts in this many parts, so only one part's shuffle is on disk at a time.
N_PARTS = 3
# Texts whose word ids exceed this many bytes count proportionally more towards the block size.
_TYPICAL_TEXT_BYTES = 16 * 1024
_TILE_KEY = ["neighbourhood", "low", "high"]


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for each input row.

    A cluster is a connected component of documents whose similarity meets the threshold. Case and
    whitespace are ignored, so null, empty and blank texts form one cluster. ``class_id`` is the
    cluster's smallest ``doc_id`` (null if all are null), and that document is the only one not
    flagged as a duplicate. Rows with the same id and text get the same result, and each counts
    towards ``class_size``. ``block_size`` bounds per-task memory and does not affect the result.
    """
    doc_keys = docs.select("doc_id", sortable_doc_id(), _text_digest())
    return doc_keys.join(
        _cluster_distinct_texts(docs, method, block_size), "digest"
    ).select(
        "doc_id",
        nullif("keeper.doc", lit(MAX_DOC_ID)).alias("class_id"),
        "class_size",
        (struct("doc", "digest") != col("keeper")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Keep exactly one row per cluster, with the smallest ``doc_id``.

    See ``cluster_near_duplicates`` for how clusters are defined.
    """
    canonical_keys = (
        _cluster_distinct_texts(docs, method, block_size)
        .filter("digest = keeper.digest")
        .select("keeper.*")
    )
    keyed_docs = docs.select(
        sortable_doc_id(), _text_digest(), struct("*").alias("row")
    )
    join_keys = ["doc", "digest"]
    return (
        keyed_docs.dropDuplicates(join_keys)
        .join(canonical_keys, join_keys)
        .select("row.*")
    )


def _text_digest() -> Column:
    return unhex(md5(sanitize_text())).alias("digest")


def _cluster_distinct_texts(
    docs: DataFrame, method: OrderMinHash, block_size: int
) -> DataFrame:
    """Map each distinct ``digest`` to its canonical document (``keeper``) and ``class_size``."""
    texts = docs.select(
        sortable_doc_id(), _text_digest(), sanitize_text().alias("text")
    )
    with workspace(docs.sparkSession, "near-duplicates") as store:
        nodes = store(_build_nodes(texts, method))
        members = nodes.join(_assign_neighbourhoods(nodes, method, store), "node")
        members = store(
            members.select("doc", "digest", "neighbourhood", "node", "sketch")
        )
        parts = zip(_split_by_key(members, "doc"), _split_by_key(texts, "doc"))
        members = union_all(store(_with_words(*part)) for part in parts)
        components = _verify_candidates(members, method, block_size, store)
        nodes = store(with_roots(nodes.drop("sketch", "places"), components))
        clusters = nodes.groupBy("root").agg(
            F.min(struct("doc", "digest")).alias("keeper"),
            F.sum("n_rows").alias("class_size"),
        )
        clustered_nodes = nodes.join(store(clusters), "root")
        return checkpoint_to_shared_dir(
            clustered_nodes.select("digest", "keeper", "class_size")
        )


def _split_by_key(rows: DataFrame, key: str) -> list[DataFrame]:
    """Hash-partition the rows by ``key`` into ``N_PARTS`` DataFrames."""
    return [
        rows.filter(f"pmod(xxhash64({key}), {N_PARTS}) = {part}")
        for part in range(N_PARTS)
    ]


def _build_nodes(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Build one node per distinct text. Sketching duplicates is cheaper than shuffling them."""
    sketch_udf = batches.make_text_udf(partial(sketch_texts, method), SKETCH_TYPE)
    return (
        texts.withColumn("sketch", sketch_udf("text"))
        .groupBy("digest")
        .agg(
            F.min("doc").alias("doc"),
            count("*").alias("n_rows"),
            first("sketch").alias("sketch"),
        )
        .selectExpr(
            "digest",
            "doc",
            "n_rows",
            "sketch.*",
            "monotonically_increasing_id() AS node",
        )
    )


def _assign_neighbourhoods(
    nodes: DataFrame, method: OrderMinHash, store: Materializer
) -> DataFrame:
    """Assign a ``neighbourhood`` to every ``node`` that may be part of a candidate pair."""

    def compute_prefix_lengths(positions: pa.Array) -> pa.Array:
        return pa.array(
            [method.n_telling(row.values.to_numpy()) for row in positions], pa.int32()
        )

    samples = nodes.selectExpr(
        "node", "inline(arrays_zip(sketch, places)) AS (sample, place)"
    )
    rarest_first = sort_array(collect_list(struct("n", "sample", "hub", "place")))
    prefix_hubs = F.slice(
        "shared.hub", 1, arrow_udf(compute_prefix_lengths, "INT")("shared.place")
    )
    with workspace(nodes.sparkSession, "shared-samples") as temp_store:
        edges = store(
            union_all(
                _shared_samples(part, temp_store)
                for part in _split_by_key(samples, "sample")
            )
            .groupBy("node")
            .agg(rarest_first.alias("shared"))
            .filter(size("shared") >= method.min_agreement)
            .select("node", explode(array_distinct(prefix_hubs)).alias("root"))
            .filter("node != root")
        )
    components = connected_components(edges, store)
    roots = components.selectExpr("root AS node", "root").distinct()
    return components.unionByName(roots).withColumnRenamed("root", "neighbourhood")


def _shared_samples(samples: DataFrame, store: Materializer) -> DataFrame:
    """Return samples that occur more than once, with their count ``n`` and min node ``hub``."""
    counts = samples.groupBy("sample").agg(
        count("*").alias("n"), F.min("node").alias("hub")
    )
    return store(samples.join(store(counts.filter("n > 1")), "sample"))


def _with_words(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each member's word ids, taken from the first document with its text."""
    join_keys = ["doc", "digest"]
    word_ids_udf = batches.make_text_udf(_pack_word_ids, "BINARY")
    return (
        texts.dropDuplicates(join_keys)
        .join(members, join_keys)
        .select("neighbourhood", "node", "sketch", word_ids_udf("text").alias("words"))
        .withColumn("room", greatest(length("words") / _TYPICAL_TEXT_BYTES, lit(1.0)))
    )


def _pack_word_ids(texts: pa.Array) -> pa.Array:
    return batches.pack_binary_column(*hash_words(texts))


def _verify_candidates(
    members: DataFrame, method: OrderMinHash, block_size: int, store: Materializer
) -> DataFrame:
    """Return the connected components of candidate pairs whose alignment meets the threshold."""
    n_blocks = ceil(F.sum("room") / block_size).alias("n_blocks")
    block_counts = store(members.groupBy("neighbourhood").agg(n_blocks))
    # Block 0 is part of every tile, so it only needs its own tile when it is the only block.
    high_blocks = (
        "if(block = 0, sequence(least(1L, n_blocks - 1), n_blocks - 1), array(block))"
    )
    tiles = (
        members.join(block_counts, "neighbourhood")
        .selectExpr("*", "node AS root", "pmod(xxhash64(node), n_blocks) AS block")
        .selectExpr("*", "0L AS low", f"explode({high_blocks}) AS high")
    )
    components = connected_components(store(_align(tiles, method)), store)

    unfinished = block_counts.filter("n_blocks > 2")
    if unfinished.isEmpty():
        return components
    members = store(
        with_roots(members.join(unfinished, "neighbourhood", "semi"), components)
    )
    edges = _align(_build_remaining_tiles(members, block_size, store), method)
    return connected_components(store(edges.distinct().unionByName(components)), store)


def _build_remaining_tiles(
    members: DataFrame, block_size: int, store: Materializer
) -> DataFrame:
    """Tile all node pairs in a neighbourhood, except within its largest cluster (``core``)."""
    tile_plans = (
        members.groupBy("neighbourhood", "root")
        .agg(F.sum("room").alias("room"))
        .groupBy("neighbourhood")
        .agg(
            max_by("root", "room").alias("core"),
            ceil(F.max("room") / block_size).alias("n_core"),
            ceil((F.sum("room") - F.max("room")) / block_size).alias("n_outer"),
        )
    )
    block_expr = "if(root = core, n_outer + pmod(xxhash64(node), n_core), pmod(xxhash64(node), n_outer))"
    partners_expr = "sequence(0L, n_outer - 1 + if(root = core, 0, n_core))"
    return (
        members.join(store(tile_plans.filter("n_outer > 0")), "neighbourhood")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
        )
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
    )


def _align(tiles: DataFrame, method: OrderMinHash) -> DataFrame:
    return (
        tiles.select(*_TILE_KEY, "root", "sketch", "words")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(partial(_link_tiles, method), "node BIGINT, root BIGINT")
    )


def _link_tiles(
    method: OrderMinHash, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each cluster to the cluster it is merged into within a tile."""
    for batch, tile_offsets in batches.rebatch_by_group(rows, *_TILE_KEY):
        old_roots = batch["root"].to_numpy()
        sketches = batch["sketch"].flatten().to_numpy().reshape(len(batch), -1)
        texts = batches.unpack_binary_column(batch["words"], "uint32")
        tiles = [slice(*bounds) for bounds in pairwise(tile_offsets.tolist())]
        new_roots = np.concatenate(
            [
                merge_similar(method, old_roots[tile], sketches[tile], texts[tile])
                for tile in tiles
            ]
        )
        yield pa.record_batch([old_roots, new_roots], ["node", "root"]).filter(
            old_roots != new_roots
        )
