"""Select the slots of a page's pattern that contain its main text.

Statistics from the host's wrapper exclude template text (slots that are identical across pages with
different content) and link-heavy slots. Markup excludes boilerplate. Of what remains, the article
is the element marked up as such, or else the smallest element containing the headline and the
prose. Repeated records that follow the prose and each start with a short byline are treated as
reader comments. A heading followed only by a list of links is removed along with that list.

Inside the article, weak signals are not enough to remove text. A class or id that only contains a
boilerplate word also needs support from the wrapper statistics. Headings above kept text, cells of
kept tables and paragraphs without a class or id among kept ones are retained, even if they are
identical on every page.
"""

from collections.abc import Callable, Iterator
from itertools import islice

from scoreloom.llm.extraction.markup import tag_of
from scoreloom.llm.extraction.patterns import SLOT, Node

# Elements that are parts of an article, rather than containers of one.
_TEXT_TAGS = {SLOT, *"blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre ul".split()}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_TABLE_TAGS = {"caption", "table", "tbody", "td", "tfoot", "th", "thead", "tr"}
_FLOW_TAGS = {
    *_TEXT_TAGS,
    *_TABLE_TAGS,
    "dd",
    "dt",
    "figcaption",
    "li",
    "section",
    "summary",
}
_LANDMARKS = {"article", "main"}
_RECORD_TAGS = {"article", "div", "li"}

_MAX_LINK_DENSITY = 0.6
# Minimum fraction of the prose an element needs to be the article, with and without a headline.
_MIN_SHARE_WITH_HEADLINE = 0.2
_MIN_SHARE_WITHOUT_HEADLINE = 0.6
# Maximum fraction of a comment taken up by its byline (author name and date).
_MAX_BYLINE_SHARE = 0.2


def select_content_slots(page: Node, wrapper: Node) -> list[int]:
    """Return the indices of the slots to keep, in page order. Modifies ``page`` destructively."""
    slots = page.slots()
    link_heavy_slots = {slot for slot in slots if _is_link_heavy(slot)}
    records = {node for node in page.walk() if node.repeated and node.label != SLOT}
    for wrapper_node, node in wrapper.match(page):
        if node.label == SLOT:
            # The wrapper already counts this pattern's pages; only the min/max bounds may be new.
            bounds = node.evidence._replace(n_pages=0, n_chars=0, n_link_chars=0)
            node.evidence = wrapper_node.evidence.merged(bounds)
        elif wrapper_node.repeated:
            records.add(node)
    comment_slots = _find_comment_slots(page, records)
    _resolve_boilerplate_hints(page, comment_slots)
    _remove_boilerplate(page)
    children_by_node = {
        node: _flatten_child_groups(node) for node in page.walk() if not node.is_group
    }
    excluded_slots = {slot for slot in link_heavy_slots if _is_link_heavy(slot)} | set(
        filter(_is_template_text, slots)
    )
    content_nodes = _find_with_ancestors(
        page, lambda node: node.label == SLOT and node not in excluded_slots
    )
    link_lists = {node for node in page.walk() if _is_link_list(node, content_nodes)}
    excluded_slots |= _find_hinted_headings(page)
    _remove_nodes(page, excluded_slots - _find_headline_slots(page))
    _remove_nodes(
        page, {node for node in _find_outermost(page, "h1") if not node.slots()}
    )
    article = _find_article(page, comment_slots)
    kept_slots = set(article.slots()) - _find_trailing_boilerplate(
        article, comment_slots, link_lists
    )
    kept_slots |= _find_supporting_slots(article, children_by_node, kept_slots)
    return [index for index, slot in enumerate(slots) if slot in kept_slots]


def _is_link_heavy(slot: Node) -> bool:
    return slot.evidence.n_link_chars > _MAX_LINK_DENSITY * slot.evidence.n_chars


def _is_template_text(slot: Node) -> bool:
    stats = slot.evidence
    return (
        stats.least_text == stats.greatest_text
        and stats.least_page != stats.greatest_page
    )


def _is_link_list(node: Node, content_nodes: set[Node]) -> bool:
    """Return whether the node's only non-heading child is a list with no content slots."""
    non_headings = [child for child in node.children if tag_of(child) not in _HEADINGS]
    return (
        len(non_headings) == 1
        and tag_of(non_headings[0]) in ("ol", "ul")
        and non_headings[0] not in content_nodes
    )


def _find_comment_slots(page: Node, records: set[Node]) -> set[Node]:
    """Return the slots of records that start with a byline.

    Unlike a comment, an article section has a heading or starts directly with its prose.
    """
    prose_lengths = _prose_length_by_node(page)
    nodes_with_title = _find_with_ancestors(page, _make_tag_predicate("h1", "h2"))
    first_slot = {}
    heading_first_nodes = set()
    comment_nodes = set()
    for node in _walk_bottom_up(page):
        if node.label == SLOT:
            first_slot[node] = node
        elif first_child := next(filter(first_slot.get, node.children), None):
            first_slot[node] = first_slot[first_child]
            if first_child in heading_first_nodes or tag_of(node) in _HEADINGS:
                heading_first_nodes.add(node)
            elif (
                node in records
                and node not in nodes_with_title
                and tag_of(node) in _RECORD_TAGS
            ):
                if (
                    prose_lengths[first_slot[node]]
                    < _MAX_BYLINE_SHARE * prose_lengths[node]
                ):
                    comment_nodes.add(node)
    return {
        node
        for node in _find_with_descendants(page, lambda node: node in comment_nodes)
        if node.label == SLOT
    }


def _begins_with_heading(node: Node) -> bool:
    """Return whether the node's first text is a heading, ignoring headings already excluded."""
    nodes_with_text = _find_with_ancestors(node, _make_tag_predicate(SLOT))
    text_nodes = filter(
        _make_tag_predicate(SLOT, *_HEADINGS),
        (descendant for descendant in node.walk() if descendant in nodes_with_text),
    )
    return tag_of(next(text_nodes, node)) in _HEADINGS


def _find_headline_slots(page: Node) -> set[Node]:
    """Return the ``h1`` slots, except the site name (template text outside any landmark)."""
    landmark_slots = _find_slots_within(page, _LANDMARKS)
    return {
        s
        for s in _find_slots_within(page, {"h1"})
        if s in landmark_slots or not _is_template_text(s)
    }


def _find_trailing_boilerplate(
    article: Node, comment_slots: set[Node], link_lists: set[Node]
) -> set[Node]:
    """Return the slots of link lists and mostly-comment containers that follow some prose."""
    trailing_slots, follows_prose = set(), False
    for child in article.children:
        is_comment_thread = _prose_length_in_slots(
            child, comment_slots
        ) > _MIN_SHARE_WITHOUT_HEADLINE * _prose_length(child)
        if (
            follows_prose
            and (is_comment_thread or child in link_lists)
            and tag_of(child) not in _TEXT_TAGS
        ):
            trailing_slots.update(child.slots())
        follows_prose |= _prose_length(child) > 0 and tag_of(child) not in _HEADINGS
    return trailing_slots


def _find_supporting_slots(
    article: Node, children_by_node: dict[Node, list[Node]], kept_slots: set[Node]
) -> set[Node]:
    """Return slots that were excluded as template text or links but belong to the kept text.

    ``children_by_node`` maps each node to its children before those slots were removed, with
    parents ordered first.
    """
    kept_nodes = set(kept_slots)
    heading_nodes = set()
    link_nodes = set()
    for node, children in reversed(children_by_node.items()):
        if not kept_nodes.isdisjoint(children):
            kept_nodes.add(node)
        if (
            tag_of(node) in (*_HEADINGS, "th")
            or children
            and heading_nodes.issuperset(children)
        ):
            heading_nodes.add(node)
        elif (
            not link_nodes.isdisjoint(children)
            or node.label == SLOT
            and _is_link_heavy(node)
        ):
            link_nodes.add(node)

    restored, containers = [], [article]
    for container in containers:
        children = children_by_node.get(container, [])
        kept_indices = [
            index for index, child in enumerate(children) if child in kept_nodes
        ]
        containers += [children[index] for index in kept_indices]
        has_explicit_bounds = (
            tag_of(article) == "article" or tag_of(container) in _FLOW_TAGS
        )
        next_heading_level = "h0"
        for index, child in reversed(list(enumerate(children)) if kept_indices else []):
            if child in heading_nodes and tag_of(child) not in _TABLE_TAGS:
                # A heading covers the text up to the next heading of the same or a higher level.
                level = tag_of(child) if tag_of(child) in _HEADINGS else "h6"
                should_keep = level < next_heading_level
                next_heading_level = min(level, next_heading_level)
            else:
                is_plain = child.label in _FLOW_TAGS or tag_of(child) in _TABLE_TAGS
                is_inside = (
                    has_explicit_bounds or kept_indices[0] < index < kept_indices[-1]
                )
                should_keep = (
                    child in kept_nodes
                    or is_plain
                    and is_inside
                    and child not in link_nodes
                )
                next_heading_level = "h7" if should_keep else next_heading_level
            if should_keep and child not in kept_nodes and tag_of(child) != "h1":
                restored.append(child)
    for child in restored:
        restored += children_by_node[child]
    return {node for node in restored if node.label == SLOT}


def _flatten_child_groups(node: Node) -> list[Node]:
    return [
        member
        for child in node.children
        for member in (child.children if child.is_group else [child])
    ]


def _resolve_boilerplate_hints(page: Node, comment_slots: set[Node]) -> None:
    """Promote the weak hint ``~`` to the likely-boilerplate marker ``?``.

    An element that could be part of the article is promoted only if most of its text is links,
    template text or comments.
    """
    hinted_nodes = [node for node in page.walk() if node.label.endswith("~")]
    if not hinted_nodes:
        return
    headline_parents = {
        n for n in islice(page.walk(), 1, None) if "h1" in map(tag_of, n.children)
    }
    article_region = _find_with_descendants(
        page, lambda node: tag_of(node) in _LANDMARKS or node in headline_parents
    )
    article_descendants = {child for node in article_region for child in node.children}
    content_scores = {}
    for node in _walk_bottom_up(page):
        if stats := node.evidence:
            is_content = not (
                _is_link_heavy(node) or _is_template_text(node) or node in comment_slots
            )
            content_scores[node] = (
                (1 if is_content else -1) * stats.n_chars / stats.n_pages
            )
        elif tag_of(node) in (*_HEADINGS, "th"):
            content_scores[node] = 0
        else:
            content_scores[node] = sum(map(content_scores.get, node.children))
    for node in hinted_nodes:
        may_be_content = (
            node in article_descendants or tag_of(node) in _FLOW_TAGS | _LANDMARKS
        )
        if content_scores[node] < 0 or not may_be_content:
            node.label = f"{node.label[:-1]}?"


def _find_hinted_headings(page: Node) -> set[Node]:
    """Return the slots of ``~`` headings. Like template headings, they stay only above kept text."""
    hinted_nodes = _find_with_descendants(
        page, lambda node: node.label.endswith("~") and tag_of(node) in _HEADINGS
    )
    return {node for node in hinted_nodes if node.label == SLOT}


def _remove_boilerplate(page: Node) -> None:
    """Remove elements marked as boilerplate, in place.

    An element marked ``?`` is kept if the page would otherwise lose its only landmark or all its
    prose. The latter happens when a layout container is named after the boilerplate it contains,
    e.g. ``sidebar-right``.
    """
    _hoist_headlines(page)
    column_layouts = {node for node in page.walk() if _has_article_and_sidebar(node)}
    _remove_nodes(page, {node for node in page.walk() if node.label.endswith("!")})
    flagged = {node for node in page.walk() if node.label.endswith("?")}
    flagged_descendants = {
        child
        for node in _find_with_descendants(page, lambda n: n in flagged)
        for child in node.children
    }
    unflagged = set(page.walk()) - flagged - flagged_descendants
    unflagged_tags = set(map(tag_of, unflagged))
    unflagged_slots = [node for node in unflagged if node.label == SLOT]
    if not unflagged_tags & _LANDMARKS and all(
        _is_link_heavy(s) or _is_template_text(s) for s in unflagged_slots
    ):
        flagged -= {
            node for node in flagged - flagged_descendants if _is_layout_container(node)
        }
    if not unflagged_tags & {"article", "h1"}:
        flagged = (
            flagged
            - column_layouts
            - _find_with_ancestors(page, _make_tag_predicate("h1"))
        )
    _remove_nodes(
        page, flagged - _find_with_ancestors(page, _make_tag_predicate("main"))
    )


def _has_article_and_sidebar(node: Node) -> bool:
    has_sidebar = any(
        tag_of(child) == "aside" or "sidebar" in child.label for child in node.children
    )
    return has_sidebar and any(tag_of(child) == "article" for child in node.children)


def _is_layout_container(node: Node) -> bool:
    """Return whether the node has boilerplate beside an unflagged container led by a heading."""
    unflagged = [child for child in node.children if not child.label.endswith("?")]
    containers = (child for child in unflagged if tag_of(child) not in _TEXT_TAGS)
    return len(unflagged) < len(node.children) and any(
        map(_begins_with_heading, containers)
    )


def _hoist_headlines(page: Node) -> None:
    """Replace each article header with its headline, so the headline survives boilerplate removal.

    An article header is either inside a landmark or, on pages without one, directly above the text
    in its container.
    """
    landmark_nodes = _find_with_descendants(page, _make_tag_predicate(*_LANDMARKS))
    nodes_with_h1 = _find_with_ancestors(page, _make_tag_predicate("h1"))
    for parent in islice(page.walk(), 1, None):
        for header in list(filter(_is_header, parent.children)):
            index = parent.children.index(header)
            following = parent.children[index + 1 :]
            has_other_headline = any(
                sibling in nodes_with_h1
                for sibling in parent.children
                if sibling is not header
            )
            precedes_text = any(map(_is_text, following[:1]))
            if not has_other_headline and (
                parent in landmark_nodes or not landmark_nodes and precedes_text
            ):
                headlines = list(_find_outermost(header, "h1")) or _find_outermost(
                    header, "h2"
                )
                parent.children[index : index + 1] = headlines


def _is_text(node: Node) -> bool:
    return (
        all(map(_is_text, node.children))
        if node.is_group
        else tag_of(node) in _TEXT_TAGS
    )


def _is_header(node: Node) -> bool:
    """Return whether the node is a header, by tag or by a class or id such as ``entry-header``."""
    return tag_of(node) == "header" or node.label.endswith("-header?")


def _find_article(page: Node, comment_slots: set[Node]) -> Node:
    scope = max(_find_outermost(page, "main"), key=_prose_length, default=page)
    declared = max(
        _find_outermost(scope, "article"), key=_article_rank_key, default=None
    )
    is_teaser_list = (
        declared
        and declared.repeated
        and _prose_length(declared) < _MIN_SHARE_WITHOUT_HEADLINE * _prose_length(scope)
    )
    inferred = _narrow_to_article(
        scope, _prose_length(scope), _prose_length_in_slots(scope, comment_slots)
    )
    if not declared or is_teaser_list or _should_prefer_inferred(inferred, declared):
        return inferred
    # Articles nested in an article that has its own text are treated as comments.
    nested_articles = {
        inner
        for child in declared.children
        for inner in _find_outermost(child, "article")
    }
    if sum(len(inner.slots()) for inner in nested_articles) < len(declared.slots()):
        _remove_nodes(declared, nested_articles)
    if (
        scope is not page
        and declared in scope.children
        and "h1" not in _collect_tags(declared)
    ):
        preceding = scope.children[: scope.children.index(declared)]
        declared.children[:0] = [node for node in preceding if tag_of(node) == "h1"]
    return declared


def _should_prefer_inferred(inferred: Node, declared: Node) -> bool:
    """Return whether the declared article is only a teaser beside the headline and a longer text."""
    is_separate = declared not in set(inferred.walk()) and "h1" not in _collect_tags(
        declared
    )
    return (
        is_separate
        and "h1" in _collect_tags(inferred)
        and _prose_length(inferred) > _prose_length(declared)
    )


def _narrow_to_article(node: Node, total_length: float, comment_length: float) -> Node:
    """Descend while a single container holds the article, regardless of comment length."""
    prose_lengths = _prose_length_by_node(node)
    nodes_with_h1 = _find_with_ancestors(node, _make_tag_predicate("h1"))
    while True:
        containers = [
            child
            for child in node.children
            if not (child.repeated or child.is_group or tag_of(child) in _TEXT_TAGS)
        ]
        if node in nodes_with_h1:
            min_length = _MIN_SHARE_WITH_HEADLINE * (total_length - comment_length)
            candidates = [
                child
                for child in containers
                if child in nodes_with_h1 and prose_lengths[child] > min_length
            ]
        elif any(
            tag_of(child) in _TEXT_TAGS and prose_lengths[child]
            for child in node.children
        ):
            candidates = []
        else:
            candidates = [
                child
                for child in containers
                if prose_lengths[child] > _MIN_SHARE_WITHOUT_HEADLINE * total_length
            ]
        best = max(candidates, key=prose_lengths.get, default=None)
        if best is None or _has_continuation(best, node):
            return node
        node = best


def _has_continuation(child: Node, parent: Node) -> bool:
    """Return whether an unnamed ``div`` is followed by another led by a page-specific heading."""
    following = parent.children[parent.children.index(child) + 1 :]
    return child.label.startswith("div/") and any(
        sibling.label.startswith("div/") and _begins_with_heading(sibling)
        for sibling in following
    )


def _article_rank_key(node: Node) -> tuple[bool, bool, float]:
    return "h1" in _collect_tags(node), not node.repeated, _prose_length(node)


def _prose_length(node: Node) -> float:
    """Return the node's mean character count over the host's pages, excluding links and headlines."""
    return _prose_length_by_node(node)[node]


def _prose_length_by_node(root: Node) -> dict[Node, float]:
    prose_lengths = {}
    for node in _walk_bottom_up(root):
        if stats := node.evidence:
            prose_lengths[node] = (stats.n_chars - stats.n_link_chars) / stats.n_pages
        else:
            prose_lengths[node] = (
                0
                if tag_of(node) == "h1"
                else sum(map(prose_lengths.get, node.children))
            )
    return prose_lengths


def _prose_length_in_slots(node: Node, slots: set[Node]) -> float:
    return sum(_prose_length(slot) for slot in node.slots() if slot in slots)


def _find_outermost(root: Node, tag: str) -> Iterator[Node]:
    stack = [root]
    while stack:
        node = stack.pop()
        if tag_of(node) == tag:
            yield node
        else:
            stack += reversed(node.children)


def _find_slots_within(page: Node, tags: set[str]) -> set[Node]:
    return {
        node
        for node in _find_with_descendants(page, _make_tag_predicate(*tags))
        if node.label == SLOT
    }


def _make_tag_predicate(*tags: str) -> Callable[[Node], bool]:
    return lambda node: tag_of(node) in tags


def _find_with_descendants(root: Node, predicate: Callable[[Node], bool]) -> set[Node]:
    """Return the nodes matching ``predicate`` and all their descendants."""
    matches = set()
    for node in root.walk():
        if node in matches or predicate(node):
            matches.update([node, *node.children])
    return matches


def _find_with_ancestors(root: Node, predicate: Callable[[Node], bool]) -> set[Node]:
    """Return the nodes matching ``predicate`` and all their ancestors."""
    matches = set()
    for node in _walk_bottom_up(root):
        if predicate(node) or not matches.isdisjoint(node.children):
            matches.add(node)
    return matches


def _walk_bottom_up(root: Node) -> Iterator[Node]:
    return reversed(list(root.walk()))


def _remove_nodes(root: Node, nodes_to_remove: set[Node]) -> None:
    for node in root.walk():
        node.children = [
            child for child in node.children if child not in nodes_to_remove
        ]


def _collect_tags(node: Node) -> set[str]:
    return set(map(tag_of, node.walk()))
