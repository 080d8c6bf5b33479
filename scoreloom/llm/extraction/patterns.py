"""Union-free regular expressions over markup (Crescenzi, Mecca and Merialdo, 2001).

A pattern is a sequence of *elements* (start tag, nested pattern, end tag), text *slots* and
*groups*, any of which may be optional or repeated. Alternation is not supported. Two patterns are
merged by aligning them: differing texts share a slot, nodes present in only one pattern become
optional, and consecutive repeats become a repeated group.

Unclosed tags can nest thousands of levels deep, so all pattern traversals must be iterative.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

SLOT = "#text"


class Evidence(NamedTuple):
    """Aggregated content statistics for a slot.

    The ``least_*`` and ``greatest_*`` fields are the min and max hashes of the slot's text and of
    the content of its pages.
    """

    n_pages: int
    n_chars: int
    n_link_chars: int
    least_text: int
    greatest_text: int
    least_page: int
    greatest_page: int

    def merged(self, other: "Evidence") -> "Evidence":
        reducers = sum, sum, sum, min, max, min, max
        return Evidence(
            *(reducer(pair) for reducer, pair in zip(reducers, zip(self, other)))
        )


@dataclass(eq=False)
class Node:
    """An element, slot or group. A group's label lists its members' labels in parentheses."""

    label: str
    children: list["Node"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    # Slots carry evidence in a wrapper, and text block indices in a single page's pattern.
    evidence: Evidence | None = None
    blocks: list[int] = field(default_factory=list)

    @property
    def is_group(self) -> bool:
        return self.label.startswith("(")

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order (pre-order)."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)

    def slots(self) -> list["Node"]:
        return [node for node in self.walk() if node.label == SLOT]

    def absorb(self, other: "Node") -> None:
        """Merge a pattern with the same label into this one. Do not reuse ``other`` afterwards."""
        stack = [(self, other)]
        while stack:
            node, other = stack.pop()
            node.optional |= other.optional
            node.repeated |= other.repeated
            if node.label == SLOT:
                node.blocks += other.blocks
                node.evidence = node.evidence and node.evidence.merged(other.evidence)
                continue
            pairs = align(node.children, other.children)
            if not all(left and right for left, right in pairs):
                left = _wrap_known_groups(other.children, node.children)
                pairs = align(left, _wrap_known_groups(node.children, other.children))
            node.children = [left or right for left, right in pairs]
            for child, (left, right) in zip(node.children, pairs):
                if left and right:
                    stack.append((left, right))
                else:
                    child.optional = True

    def match(self, page: "Node") -> Iterator[tuple["Node", "Node"]]:
        """Yield the matching ``(wrapper node, page node)`` pairs for a page's pattern."""
        stack = [(self, page)]
        while stack:
            wrapper_node, node = stack.pop()
            yield wrapper_node, node
            pairs = align(
                wrapper_node.children,
                _wrap_known_groups(wrapper_node.children, node.children),
            )
            stack += filter(all, reversed(pairs))

    def prune(self, labels: set[str]) -> None:
        """Remove elements with the given labels, and any groups they are members of."""
        for node in self.walk():
            members = {
                child: child.label.strip("()").split() for child in node.children
            }
            node.children = [
                child for child in node.children if labels.isdisjoint(members[child])
            ]

    def to_json(self) -> str:
        """Serialise to a flat list of nodes in document order, each with its child count."""
        return json.dumps(
            [node._as_list() for node in self.walk()], separators=(",", ":")
        )

    @classmethod
    def from_json(cls, text: str) -> "Node":
        stack = []
        for label, n_children, optional, repeated, *evidence_values in reversed(
            json.loads(text)
        ):
            children = [stack.pop() for _ in range(n_children)]
            evidence = Evidence(*evidence_values) if evidence_values else None
            stack.append(cls(label, children, bool(optional), bool(repeated), evidence))
        return stack.pop()

    def __str__(self) -> str:
        """Format the pattern as an expression, e.g. ``<ul><li>#text</>+</>?``."""
        parts, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
                continue
            quantifier = ("", "?", "+", "*")[node.optional + 2 * node.repeated]
            if node.label == SLOT:
                parts.append(SLOT + quantifier)
            else:
                start, end = ("(", ")") if node.is_group else (f"<{node.label}>", "</>")
                stack += [end + quantifier, *reversed(node.children), start]
        return "".join(parts)

    def _as_list(self) -> list:
        flags = int(self.optional), int(self.repeated)
        return [self.label, len(self.children), *flags, *(self.evidence or ())]


class RepetitionFolder:
    """Appends nodes to a sequence, collapsing any trailing repetition after each append."""

    def __init__(self, sequence: list[Node]) -> None:
        self._sequence = sequence
        # Groups do not nest, so only nodes after the last group can form a new one. Among those,
        # a repeat can only start right after an earlier occurrence of the last two labels.
        self._n_settled = 0
        self._places: dict[tuple[str, str], list[int]] = {}

    def append(self, node: Node) -> None:
        sequence = self._sequence
        if sequence and sequence[-1].label == node.label:
            sequence[-1].absorb(node)
            sequence[-1].repeated = True
            return
        sequence.append(node)
        if len(sequence) - self._n_settled > 1 and (size := self._repeated_size()):
            trailing_group = _make_group(sequence[-size:])
            del sequence[-size:]
            if not sequence[-1].is_group:
                sequence[-size:] = [_make_group(sequence[-size:])]
            self._n_settled, self._places = len(sequence), {}
            self.append(trailing_group)

    def _repeated_size(self) -> int:
        """Return the length of the suffix that repeats the preceding nodes or last group, or 0."""
        sequence = self._sequence
        n_ungrouped = len(self._sequence) - self._n_settled
        positions = self._places.setdefault(
            (sequence[-2].label, sequence[-1].label), []
        )
        for size in (len(sequence) - position for position in reversed(positions)):
            if 2 * size > n_ungrouped:
                break
            if all(
                sequence[-n].label == sequence[-n - size].label
                for n in range(3, size + 1)
            ):
                return size
        positions.append(len(sequence))
        if (
            self._n_settled
            and len((group := sequence[-n_ungrouped - 1]).children) == n_ungrouped
        ):
            return (
                n_ungrouped
                if group.label == _make_group(sequence[-n_ungrouped:]).label
                else 0
            )
        return 0


def align(left: list[Node], right: list[Node]) -> list[tuple[Node | None, Node | None]]:
    """Align nodes by longest common subsequence of labels; unmatched nodes pair with ``None``."""
    if len(left) == len(right) and all(a.label == b.label for a, b in zip(left, right)):
        return list(zip(left, right))
    # Bit-parallel LCS: each DP row is an integer with a zero bit wherever the length increases.
    # The table is filled backwards so that a forward traceback matches nodes as early as possible.
    # Labels found only on the left get no bit, because a wrapper can have very many of them.
    right_labels = {node.label for node in right}
    shared_labels = [
        node.label for node in reversed(left) if node.label in right_labels
    ]
    label_masks: dict[str, int] = {}
    for bit, label in enumerate(shared_labels):
        label_masks[label] = label_masks.get(label, 0) | 1 << bit
    rows = [(1 << len(shared_labels)) - 1]
    for node in reversed(right):
        matches = rows[-1] & label_masks.get(node.label, 0)
        rows.append(((rows[-1] + matches) | (rows[-1] - matches)) & rows[0])

    pairs = []
    left_stack = left[::-1]
    right_stack = right[::-1]
    while left_stack or right_stack:
        if left_stack and left_stack[-1].label not in right_labels:
            pairs.append((left_stack.pop(), None))
        elif (
            left_stack and right_stack and left_stack[-1].label == right_stack[-1].label
        ):
            pairs.append((left_stack.pop(), right_stack.pop()))
            shared_labels.pop()
        elif left_stack and rows[len(right_stack)] >> (len(shared_labels) - 1) & 1:
            pairs.append((left_stack.pop(), None))
            shared_labels.pop()
        else:
            pairs.append((None, right_stack.pop()))
    return pairs


def _make_group(members: list[Node]) -> Node:
    return Node(f"({' '.join(member.label for member in members)})", members)


def _wrap_known_groups(known_nodes: list[Node], sequence: list[Node]) -> list[Node]:
    """Return ``sequence`` with each ungrouped occurrence of a known group wrapped as that group."""
    for labels in dict.fromkeys(
        node.label[1:-1] for node in known_nodes if node.is_group
    ):
        members, regrouped = labels.split(" "), []
        for node in sequence:
            regrouped.append(node)
            if [item.label for item in regrouped[-len(members) :]] == members:
                regrouped[-len(members) :] = [_make_group(regrouped[-len(members) :])]
        sequence = regrouped
    return sequence
