"""Split a large wrapper into one piece per *label path*: a hash of the labels from root to node.

Nodes only match when they have the same label path, and nodes on other paths do not affect the
alignment. Matching a page against the pieces for its paths is therefore equivalent to matching it
against the full wrapper.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator

from xxhash import xxh3_64_intdigest

from scoreloom.llm.extraction.patterns import Evidence, Node


def label_paths(pattern: Node) -> dict[Node, int]:
    """Map each node to its label path.

    Paths omit groups, because a page may contain a single, ungrouped occurrence of one.
    """
    paths = {pattern: 0}
    for node in pattern.walk():
        for child in node.children:
            child_path = xxh3_64_intdigest(child.label.encode(), paths[node]) >> 1
            paths[child] = paths[node] if child.is_group else child_path
    return paths


def split(wrapper: Node) -> Iterator[tuple[int, str]]:
    """Yield each label path with its nodes as JSON. Groups use the path of their first member."""
    paths = label_paths(wrapper)
    parent_ids = {wrapper: None}
    pieces = defaultdict(list)
    for node_id, node in enumerate(wrapper.walk()):
        parent_ids.update(dict.fromkeys(node.children, node_id))
        entry = (
            node_id,
            parent_ids.pop(node),
            node.label,
            node.optional,
            node.repeated,
            node.evidence,
        )
        pieces[paths[node.children[0] if node.is_group else node]].append(entry)
    for path, entries in pieces.items():
        yield path, json.dumps(entries, separators=(",", ":"))


def assemble_wrapper(pieces: Iterable[str]) -> Node:
    """Rebuild a partial wrapper from pieces, dropping nodes that are unreachable from the root."""
    entries = sorted(entry for piece in pieces for entry in json.loads(piece))
    nodes = {None: Node("")}
    for node_id, parent_id, label, optional, repeated, evidence in entries:
        if parent_id in nodes:
            nodes[node_id] = Node(
                label, [], optional, repeated, evidence and Evidence(*evidence)
            )
            nodes[parent_id].children.append(nodes[node_id])
    return nodes[0]
