"""The parts of a path-template tree that fit a task: grown and walked to any depth in one go.

A *node* is a ``host`` and the ``template`` that leads to it; a path shape that has reached a node
carries its further segments as ``rest``. A subtree is one row, the list of its edges. Edges join
numbers rather than templates, so a subtree stays as small as its paths however deep they go.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from scoreloom.llm.workspace import Materializer
from scoreloom.operators.joins import lookup_join

NODE_KEY = ["host", "template"]
WILDCARD = "*"

# The edge with a null segment is taken by every segment that has none of its own.
_EDGES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "parent": pa.int32(),
            "segment": pa.string(),
            "child": pa.int32(),
            "branch": pa.string(),
        }
    )
)


class UrlCounts(NamedTuple):
    """The URLs that pass through a segment, those of them with a label, and the bad ones."""

    n_urls: int
    n_labels: int
    n_bad: int


# Given the frequent segments below a node, the branch that each of them leads to.
SiblingMerger = Callable[[dict[str, UrlCounts]], dict[str, str]]


def find_hot_nodes(shapes: DataFrame, max_shapes: int) -> DataFrame:
    """The nodes below which more than ``max_shapes`` shapes go on, with their ``n_shapes``."""
    counted = (
        shapes.where("size(rest) > 0")
        .groupBy(*NODE_KEY)
        .agg(count("*").alias("n_shapes"))
    )
    return counted.where(col("n_shapes") > max_shapes)


def build_subtrees(
    shapes: DataFrame, min_urls: int, merger: SiblingMerger
) -> DataFrame:
    """The ``edges`` below each node that has a frequent segment. No node may be crowded."""
    grow = arrow_udf(
        lambda paths: _build_subtree_batch(min_urls, merger, paths),
        from_arrow_type(_EDGES_ARROW_TYPE),
    )
    # Otherwise the filter on its result would be given a call of its own.
    grow = grow.asNondeterministic()
    return (
        shapes.where("size(rest) > 0")
        .groupBy(*NODE_KEY)
        .agg(
            F.sum("n_urls").alias("n_urls"),
            collect_list(struct("rest", *UrlCounts._fields)).alias("paths"),
        )
        .where(col("n_urls") >= min_urls)
        .select(*NODE_KEY, grow("paths").alias("edges"))
        .where("size(edges) > 0")
    )


def match_subtrees(
    shapes: DataFrame, subtrees: DataFrame, max_shapes: int, store: Materializer
) -> DataFrame:
    """Extend every shape's ``template`` by its whole ``rest``; off the tree, by wildcards.

    Shapes meet their subtree in bundles of about ``max_shapes``, so a node that many new shapes
    reach is spread over tasks, and a subtree is copied per bundle rather than per shape.
    """
    carried = [name for name in shapes.columns if name not in (*NODE_KEY, "rest")]
    n_bundles = coalesce(ceil(col("n_shapes") / max_shapes), lit(1))
    crowded = store(find_hot_nodes(shapes, max_shapes))
    bundles = (
        lookup_join(shapes.where("size(rest) > 0"), crowded, NODE_KEY, "left")
        .groupBy(*NODE_KEY, pmod(xxhash64("shape"), n_bundles).alias("bundle"))
        .agg(collect_list(struct("rest", *carried)).alias("paths"))
    )
    walk = arrow_udf(_match_subtree_batch, "ARRAY<STRING>")
    walked = (
        lookup_join(bundles, subtrees, NODE_KEY, "left")
        .withColumn("endings", walk("edges", "paths.rest"))
        .select(*NODE_KEY, inline(arrays_zip("paths", "endings")))
        .select("host", concat("template", "endings").alias("template"), "paths.*")
    )
    return walked.unionByName(shapes.where("size(rest) = 0")).drop("rest")


def _build_subtree_batch(
    min_urls: int, merger: SiblingMerger, subtrees: pa.Array
) -> pa.Array:
    return pa.array(
        map(partial(_build_subtree, min_urls, merger), subtrees), _EDGES_ARROW_TYPE
    )


def _build_subtree(
    min_urls: int, merger: SiblingMerger, subtree: pa.ListScalar
) -> list[tuple]:
    edges, n_nodes = [], 1
    waiting = [
        (0, 0, [(path.pop("rest"), UrlCounts(**path)) for path in subtree.as_py()])
    ]
    while waiting:
        node, depth, paths = waiting.pop()
        through = defaultdict(list)
        for path in paths:
            if depth < len(path[0]):
                through[path[0][depth]].append(path)
        totals = {segment: _sum_url_counts(own) for segment, own in through.items()}
        named = merger(
            {segment: own for segment, own in totals.items() if own.n_urls >= min_urls}
        )
        members = defaultdict(list)
        for segment in sorted(through):
            members[named.get(segment, WILDCARD)].append(segment)
        for child, (branch, segments) in enumerate(members.items(), n_nodes):
            edges += [
                (node, segment, child, branch)
                for segment in segments
                if segment in named
            ]
            if sum(totals[segment].n_urls for segment in segments) >= min_urls:
                if branch == WILDCARD:
                    edges.append((node, None, child, branch))
                pooled = [path for segment in segments for path in through[segment]]
                waiting.append((child, depth + 1, pooled))
        n_nodes += len(members)
    return edges if any(segment is not None for _, segment, _, _ in edges) else []


def _sum_url_counts(paths: Iterable[tuple[list[str], UrlCounts]]) -> UrlCounts:
    return UrlCounts(*map(sum, zip(*(totals for _, totals in paths))))


def _match_subtree_batch(subtrees: pa.Array, bundles: pa.Array) -> pa.Array:
    return pa.array(map(_match_subtree, subtrees, bundles), pa.list_(pa.string()))


def _match_subtree(subtree: pa.ListScalar, bundle: pa.ListScalar) -> list[str]:
    steps = {
        (edge["parent"], edge["segment"]): (edge["child"], edge["branch"])
        for edge in subtree.as_py() or ()
    }
    endings = []
    for segments in bundle.as_py():
        node, branches = 0, [""]
        for segment in segments:
            node, branch = steps.get((node, segment)) or steps.get(
                (node, None), (None, WILDCARD)
            )
            branches.append(branch)
        endings.append("/".join(branches))
    return endings
