"""Infer one wrapper per host from all of its pages and use it to extract their main text.

1. Reduce each page to its *layout*: its pattern with repetitions collapsed. Pages with the same
   host and layout are aggregated map-side, along with the evidence (content statistics) per slot.
2. Align a host's layouts sequentially to build its wrapper. This runs in two stages, first within
   salted partitions and then across them, to spread a large host over many tasks. Elements whose
   label appears in only one layout have nothing to align with and are pruned; that layout already
   holds all their evidence. This stops the wrapper from growing when every page has a unique id.
3. Match each layout against the wrapper to select its content slots. For a large wrapper, the
   layout is joined only to the pieces it can match.
4. Read the pages again and concatenate the text blocks in the selected slots.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from scoreloom.llm.batches import make_text_udf
from scoreloom.llm.documents import unwrap_rows, sanitize_text
from scoreloom.llm.extraction.content import select_content_slots
from scoreloom.llm.extraction.markup import parse
from scoreloom.llm.extraction.patterns import Evidence, Node
from scoreloom.llm.extraction.pieces import assemble_wrapper, label_paths, split
from scoreloom.llm.urls import url_host
from scoreloom.llm.workspace import workspace
from scoreloom.operators.joins import lookup_join
from scoreloom.runtime import checkpoint_to_shared_dir

MAX_WRAPPER_NODES = 2000
_N_SALTS = 1024
_WRAPPERS_PER_BATCH = 64
_SUMMARY_SCHEMA = "STRUCT<pattern: STRING, page: BIGINT, slots: ARRAY<ARRAY<BIGINT>>>"
_SUMMARY_ARROW_TYPE = pa.struct(
    {
        "pattern": pa.string(),
        "page": pa.int64(),
        "slots": pa.list_(pa.list_(pa.int64())),
    }
)
_FOLDED_SCHEMA = "host STRING, part BIGINT, path BIGINT, pattern STRING"
_FOLDED_ARROW_SCHEMA = pa.schema(
    {"host": "string", "part": "int64", "path": "int64", "pattern": "string"}
)
_CONTENT_SCHEMA = (
    "STRUCT<pattern: STRING, blocks: ARRAY<STRUCT<slot: INT, text: STRING>>>"
)
_CONTENT_ARROW_TYPE = pa.struct(
    {
        "pattern": pa.string(),
        "blocks": pa.list_(pa.struct({"slot": "int32", "text": "string"})),
    }
)


def extract_main_text(
    pages: DataFrame, max_wrapper_nodes: int = MAX_WRAPPER_NODES
) -> DataFrame:
    """Replace the ``html`` column with the main ``text`` and its ``n_chars``. Requires ``url``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are joined with newlines (``<br>`` also ends a block). No rows are dropped: null or
    empty HTML yields an empty string, and pages without a host share one wrapper. Wrappers with
    more than ``max_wrapper_nodes`` nodes are split before the join, without affecting the output.
    """
    with workspace(pages.sparkSession, "main-text") as store:
        layouts = store(_aggregate_layouts(pages))
        wrappers = store(
            _build_wrappers(_prune_unshared_elements(layouts), max_wrapper_nodes)
        )
        plans = checkpoint_to_shared_dir(_build_extraction_plans(layouts, wrappers))

    content = make_text_udf(_parse_contents, _CONTENT_SCHEMA)(
        sanitize_text("html")
    ).alias("content")
    parsed_pages = pages.select(
        struct("*").dropFields("html").alias("row"), content
    ).select("row", "content.blocks", _layout(url_host("row.url"), "content.pattern"))
    content_blocks = F.filter(
        "blocks", lambda block: array_contains("chosen", block["slot"])
    )
    texts = lookup_join(parsed_pages, plans, ["layout"], "left").select(
        "row", array_join(content_blocks["text"], "\n").alias("text")
    )
    return unwrap_rows(texts, text=col("text"), n_chars=length("text").cast("long"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return a human-readable ``wrapper`` expression per ``host`` that covers all its pages."""
    wrappers = _build_wrappers(_aggregate_layouts(pages)).drop("path")
    return wrappers.withColumn(
        "wrapper", make_text_udf(_format_wrappers, "STRING")("wrapper")
    )


def _layout(host: Column | str, pattern: str) -> Column:
    return xxhash64(host, pattern).alias("layout")


def _aggregate_layouts(pages: DataFrame) -> DataFrame:
    """Return one ``pattern`` per ``host`` and ``layout``, with evidence aggregated over pages."""
    summary = make_text_udf(_summarize_pages, _SUMMARY_SCHEMA)(sanitize_text("html"))
    evidence = expr(
        "array(count(*), sum(filling[0]), sum(filling[1]),"
        " min(filling[2]), max(filling[2]), min(page), max(page))"
    )
    return (
        pages.select(url_host("url").alias("host"), summary.alias("summary"))
        .select("host", "summary.*", _layout("host", "summary.pattern"))
        .select("*", posexplode_outer("slots").alias("slot", "filling"))
        .groupBy(
            "host", "layout", "slot", expr("if(slot > 0, NULL, pattern) AS pattern")
        )
        .agg(evidence.alias("evidence"))
        .groupBy("host", "layout")
        .agg(
            F.max("pattern").alias("pattern"),
            expr(
                "sort_array(collect_list(struct(slot, evidence))).evidence AS evidence"
            ),
        )
        .withColumn(
            "pattern", make_text_udf(_attach_evidence, "STRING")("pattern", "evidence")
        )
        .drop("evidence")
    )


def _prune_unshared_elements(layouts: DataFrame) -> DataFrame:
    """Remove elements whose label appears in only one of the host's layouts."""
    # In a pattern's JSON, each node is a list that starts with its label.
    labels = array_distinct(regexp_extract_all("pattern", lit(r'\["([^"(]+)"')))
    unshared_labels = (
        layouts.select("host", "layout", explode(labels).alias("label"))
        .groupBy("host", "label")
        .agg(count("*").alias("n_layouts"), F.min("layout").alias("layout"))
        .filter("n_layouts = 1")
        .groupBy("layout")
        .agg(collect_list("label").alias("private"))
    )
    pruned = make_text_udf(_prune_patterns, "STRING")(
        "pattern", coalesce("private", array())
    )
    return layouts.join(unshared_labels, "layout", "left").select(
        "host", "layout", pruned.alias("pattern")
    )


def _build_wrappers(layouts: DataFrame, split_above: int | None = None) -> DataFrame:
    """Build each host's ``wrapper``: one row with a null ``path``, or one per label path if split.

    Layouts are aligned in hash order, so the result does not depend on the input row order.
    """

    def merge_by_part(patterns: DataFrame, split_above: int | None = None) -> DataFrame:
        sorted_df = patterns.repartition("host", "part").sortWithinPartitions(
            "host", "part", "rank"
        )
        return sorted_df.mapInArrow(
            partial(_merge_patterns, split_above), _FOLDED_SCHEMA
        )

    salt = f"pmod(layout, {_N_SALTS}) AS part"
    partial_wrappers = merge_by_part(
        layouts.selectExpr("host", salt, "layout AS rank", "pattern")
    )
    partial_wrappers = partial_wrappers.selectExpr(
        "host", "0L AS part", "part AS rank", "pattern"
    )
    return merge_by_part(partial_wrappers, split_above).selectExpr(
        "host", "path", "pattern AS wrapper"
    )


def _merge_patterns(
    split_above: int | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each sorted group of patterns into one, keeping only the running wrapper in memory."""

    def merge_group(rows: Iterator[dict]) -> Iterable[tuple[int | None, str]]:
        wrapper = Node.from_json(next(rows)["pattern"])
        for row in rows:
            wrapper.absorb(Node.from_json(row["pattern"]))
        is_large = (
            split_above is not None and sum(1 for _ in wrapper.walk()) > split_above
        )
        return split(wrapper) if is_large else [(None, wrapper.to_json())]

    rows = (row for batch in batches for row in batch.to_pylist())
    wrappers = (
        {"host": host, "part": part, "path": path, "pattern": pattern}
        for (host, part), group in groupby(
            rows, key=lambda row: (row["host"], row["part"])
        )
        for path, pattern in merge_group(group)
    )
    while chunk := list(islice(wrappers, _WRAPPERS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _FOLDED_ARROW_SCHEMA)


def _build_extraction_plans(layouts: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return the slot indices (``chosen``) that the host's wrapper selects for each ``layout``."""
    unsplit = wrappers.filter("path IS NULL")
    pieces = wrappers.filter("path IS NOT NULL")
    selected_slots = make_text_udf(_select_slots, "ARRAY<INT>")("wrapper", "pattern")
    plans = lookup_join(layouts, unsplit, ["host"]).select(
        "layout", selected_slots.alias("chosen")
    )
    if pieces.isEmpty():
        return plans

    paths = make_text_udf(_extract_label_paths, "ARRAY<BIGINT>")("pattern")
    layout_paths = (
        lookup_join(layouts, pieces.select("host").distinct(), ["host"], "semi")
        .select("*", posexplode(paths).alias("number", "path"))
        .selectExpr(
            "host", "layout", "path", "if(number > 0, NULL, pattern) AS pattern"
        )
    )
    selected_slots = make_text_udf(_select_slots_from_pieces, "ARRAY<INT>")(
        "pattern", "pieces"
    )
    return plans.unionByName(
        lookup_join(layout_paths, pieces, ["host", "path"])
        .groupBy("layout")
        .agg(F.max("pattern").alias("pattern"), collect_list("wrapper").alias("pieces"))
        .select("layout", selected_slots.alias("chosen"))
    )


def _map_rows(func: Callable, return_type: pa.DataType, *columns: pa.Array) -> pa.Array:
    return pa.array(
        list(map(func, *(column.to_pylist() for column in columns))), return_type
    )


def _summarize_pages(pages: pa.Array) -> pa.Array:
    def summarize_page(html: str) -> dict:
        pattern, blocks = parse(html)
        slot_stats = []
        for slot in pattern.slots():
            texts, link_chars, _ = zip(
                *(blocks[block_idx] for block_idx in slot.blocks)
            )
            slot_stats.append(
                [sum(map(len, texts)), sum(link_chars), _hash("\n".join(texts))]
            )
        # Treat pages with the same longest block as duplicates, so they don't count as evidence
        # that a slot's text is constant.
        longest = max(
            ["", *(block.text for block in blocks if not block.in_furniture)], key=len
        )
        return {
            "pattern": pattern.to_json(),
            "page": _hash(longest),
            "slots": slot_stats,
        }

    return _map_rows(summarize_page, _SUMMARY_ARROW_TYPE, pages)


def _attach_evidence(patterns: pa.Array, evidence: pa.Array) -> pa.Array:
    def annotate_pattern(pattern_json: str, slot_stats: list[list[int]]) -> str:
        pattern = Node.from_json(pattern_json)
        for slot, values in zip(pattern.slots(), slot_stats):
            slot.evidence = Evidence(*values)
        return pattern.to_json()

    return _map_rows(annotate_pattern, pa.string(), patterns, evidence)


def _prune_patterns(patterns: pa.Array, labels: pa.Array) -> pa.Array:
    def prune_pattern(pattern_json: str, unshared_labels: list[str]) -> str:
        pattern = Node.from_json(pattern_json)
        pattern.prune(set(unshared_labels))
        return pattern.to_json()

    return _map_rows(prune_pattern, pa.string(), patterns, labels)


def _select_slots(wrappers: pa.Array, patterns: pa.Array) -> pa.Array:
    parsed_wrappers = {
        text: Node.from_json(text) for text in wrappers.unique().to_pylist()
    }

    def select_for_layout(wrapper_json: str, pattern_json: str) -> list[int]:
        return select_content_slots(
            Node.from_json(pattern_json), parsed_wrappers[wrapper_json]
        )

    return _map_rows(select_for_layout, pa.list_(pa.int32()), wrappers, patterns)


def _extract_label_paths(patterns: pa.Array) -> pa.Array:
    def get_distinct_paths(pattern_json: str) -> list[int]:
        return sorted(set(label_paths(Node.from_json(pattern_json)).values()))

    return _map_rows(get_distinct_paths, pa.list_(pa.int64()), patterns)


def _select_slots_from_pieces(patterns: pa.Array, pieces: pa.Array) -> pa.Array:
    def select_for_layout(pattern_json: str, layout_pieces: list[str]) -> list[int]:
        return select_content_slots(
            Node.from_json(pattern_json), assemble_wrapper(layout_pieces)
        )

    return _map_rows(select_for_layout, pa.list_(pa.int32()), patterns, pieces)


def _parse_contents(pages: pa.Array) -> pa.Array:
    def parse_page(html: str) -> dict:
        pattern, blocks = parse(html)
        slot_by_block = {
            block: i for i, slot in enumerate(pattern.slots()) for block in slot.blocks
        }
        ordered_blocks = [
            (slot_by_block[i], block.text) for i, block in enumerate(blocks)
        ]
        return {"pattern": pattern.to_json(), "blocks": ordered_blocks}

    return _map_rows(parse_page, _CONTENT_ARROW_TYPE, pages)


def _format_wrappers(wrappers: pa.Array) -> pa.Array:
    return _map_rows(
        lambda wrapper_json: str(Node.from_json(wrapper_json)), pa.string(), wrappers
    )


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1
