"""Parse possibly malformed HTML into text blocks and a pattern tree of its block-level tags.

An element's label is its tag plus its first class or id, with serial numbers stripped. The label
ends in ``!`` if the markup declares the element to be boilerplate, in ``?`` if a class or id
indicates boilerplate (e.g. ``share-bar``), and in ``~`` if one only contains a boilerplate word
(e.g. ``side-effects``). A ``div`` with no class or id is distinguished from its siblings by its
first child, e.g. ``div/ul``.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

from scoreloom.llm.extraction.patterns import SLOT, RepetitionFolder, Node

# HTML element categories.
_BLOCK_TAGS = set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = {"br", "hr"}
_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe|noframes|noscript|script|style|textarea|title"
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Start tags that implicitly close an open element; any block-level tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["p", *_HEADINGS], _HEADINGS),
}

# Boilerplate indicators: tags, ARIA roles, and words commonly used in class names and ids.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_ADVERT_WORDS = set("ad ads adsbygoogle adsense advert advertisement adverts".split())
_STRONG_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "breadcrumb breadcrumbs disqus masthead navbar newsletter pager pagination popup promo sidebar "
    "signup sponsored toolbar topbar".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | set(
    "advertising alert banner comment comments consent cookie cookies copyright foot footer gdpr "
    "header menu modal nav navigation notice related replies reply share sharing side social "
    "sponsor subscribe widget".split()
)
# Words that describe the position or form of boilerplate and say nothing about a topic.
_LAYOUT_WORDS = set(
    "area article articles bar block body bottom box btn button buttons col column container "
    "content entry form global icon icons inner item items layout left link links list main page "
    "panel post posts primary reader right row secondary section site slot stories thread tools "
    "top unit user wrap wrapper zone".split()
)
# Class names with these prefixes or suffixes describe the page rather than the element.
_MODIFIER_CLASS = re.compile(
    "^(?:category|has|no|tag|with)-|-(?:closed|disabled|enabled|free|open)$"
)

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_TOKEN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_RAW_TEXT_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    "class|id|role|hidden|style|itemprop|label|data-ad-", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LABEL_WORD = re.compile("(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]*")
# A class like c2 identifies a template position, whereas post-2 and post2041 are instance ids.
_SERIAL_NUMBER = re.compile("[-_][0-9]+|[0-9]{3,}")
_TAG = re.compile("[^./!?~]*")
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    text: str
    n_link_chars: int
    in_furniture: bool


class _OpenElement(NamedTuple):
    tag: str
    # The node that receives this element's content, or None if the content is never shown.
    node: Node | None
    content: RepetitionFolder | None
    in_furniture: bool


def parse(page_html: str) -> tuple[Node, list[Block]]:
    """Return the page's pattern, with repetitions collapsed, and the blocks its slots refer to."""
    builder = _PatternBuilder()
    tokens = _TOKEN.split(page_html)
    builder.add_text(tokens[0])
    for slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


def tag_of(node: Node) -> str:
    """Return the tag name from a node's label."""
    return _TAG.match(node.label)[0]


class _PatternBuilder:
    def __init__(self) -> None:
        body = Node("body")
        self._stack = [_OpenElement("", body, RepetitionFolder(body.children), False)]
        self._n_open: Counter[str] = Counter()
        self._blocks: list[Block] = []
        self._texts: list[str] = []
        self._n_link_chars = 0
        self._link_depth = 0

    def add_text(self, text: str) -> None:
        if self._stack[-1].node:
            # Truncate long character references: Python rejects integers with thousands of digits.
            text = (
                html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._texts.append(text)
            self._n_link_chars += len(text.strip()) if self._link_depth else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag in _BREAK_TAGS:
            self._end_text()
        elif tag not in _IGNORED_TAGS:
            label = _build_label(tag, attributes)
            # In code blocks, class names are for syntax highlighting and don't indicate boilerplate.
            markers = ("!",) if self._n_open["pre"] else ("!", "?")
            should_skip = label is None or label.endswith(markers) or self._n_open[tag]
            if should_skip and not attributes.endswith("/"):
                self._push(tag, None, True)
            if tag == "a" and "href" in attributes.lower():
                self._link_depth = len(self._stack)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_text()

    def finish(self) -> tuple[Node, list[Block]]:
        while len(self._stack) > 1:
            self._pop()
        self._end_text()
        return self._stack[0].node, self._blocks

    def _start_block(self, tag: str, attributes: str) -> None:
        while self._stack[-1].tag == "p" or self._stack[
            -1
        ].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        self._end_text()
        parent = self._stack[-1].node
        label = _build_label(tag, attributes)
        is_boilerplate = label is None or label.endswith(("!", "?"))
        if parent is None or label is None:
            self._push(tag, None, True)
        else:
            self._push(tag, Node(label), is_boilerplate)

    def _push(self, tag: str, node: Node | None, is_boilerplate: bool) -> None:
        self._n_open[tag] += 1
        content = node and RepetitionFolder(node.children)
        self._stack.append(
            _OpenElement(
                tag, node, content, is_boilerplate or self._stack[-1].in_furniture
            )
        )

    def _pop(self) -> str:
        self._end_text()
        tag, node, *_ = self._stack.pop()
        self._n_open[tag] -= 1
        if self._link_depth > len(self._stack):
            self._link_depth = 0
        # Keep empty landmarks, since they still mark where the main text would be.
        if node and (node.children or tag in ("article", "main")):
            if node.label == "div":
                first_child = next(
                    descendant
                    for descendant in node.children[0].walk()
                    if not descendant.is_group
                )
                node.label = f"div/{tag_of(first_child)}"
            self._stack[-1].content.append(node)
        return tag

    def _end_text(self) -> None:
        _, node, content, in_boilerplate = self._stack[-1]
        if node and self._texts:
            if text := " ".join("".join(self._texts).split()):
                content.append(Node(SLOT, blocks=[len(self._blocks)]))
                self._blocks.append(
                    Block(text, min(self._n_link_chars, len(text)), in_boilerplate)
                )
            self._texts, self._n_link_chars = [], 0


def _build_label(tag: str, attributes: str) -> str | None:
    """Return the element's label, or None if it is hidden or not a text element."""
    if tag in _NON_TEXT_TAGS:
        return None
    marker = "!" if tag in _BOILERPLATE_TAGS else "?" if tag == "form" else ""
    if "-" not in tag and not _RELEVANT_ATTRIBUTE.search(attributes):
        return tag + marker
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        return None
    role = values.get("role", "").lower()
    tag = role if role in ("article", "main") else tag
    names = [
        *values.get("class", "").split(),
        *re.sub("[0-9]", "-", values.get("id", "")).split(),
    ]
    names = [
        name
        for name in names + [tag] * ("-" in tag)
        if not _MODIFIER_CLASS.search(name)
    ]
    if role in _BOILERPLATE_ROLES:
        marker = "!"
    elif not marker:
        marker = _get_boilerplate_marker(tag, names, values)
    name = (
        "-".join(_LABEL_WORD.findall(_SERIAL_NUMBER.sub("-", names[0])))
        if names
        else ""
    )
    return f"{tag}.{name.lower()}{marker}" if name else tag + marker


def _get_boilerplate_marker(
    tag: str, names: list[str], attributes: dict[str, str]
) -> str:
    """Return ``?``, ``~`` or an empty string, based on the element's names and attributes.

    Free text such as an ARIA label counts only if it exactly matches a boilerplate word.
    """
    labels = {attributes.get(name, "").lower() for name in ("aria-label", "itemprop")}
    if labels & _BOILERPLATE_WORDS or any(
        name.startswith("data-ad-") for name in attributes
    ):
        return "?"
    tokenized_names = [
        {word.lower() for word in _NAME_WORD.findall(name)} for name in names
    ]
    keywords = (
        _BOILERPLATE_WORDS - {"header"} if tag in _HEADINGS else _BOILERPLATE_WORDS
    )
    if not (matching_names := [words for words in tokenized_names if words & keywords]):
        return ""
    return (
        "?"
        if any(_is_boilerplate_name(tag, words, attributes) for words in matching_names)
        else "~"
    )


def _is_boilerplate_name(tag: str, words: set[str], attributes: dict[str, str]) -> bool:
    """Return whether a name with a boilerplate word is unlikely to describe the element's topic."""
    # Headings and sections get anchor ids derived from their titles, and tables have headers too.
    if tag in _HEADINGS or tag in ("caption", "tfoot", "th", "thead", "tr"):
        return words <= _ADVERT_WORDS
    if (
        tag == "section"
        and "class" not in attributes
        and not words & {"comment", "comments"}
    ):
        return words <= _STRONG_BOILERPLATE_WORDS
    if tag not in _BLOCK_TAGS and len(words) == 1:
        return words <= _STRONG_BOILERPLATE_WORDS
    return (
        bool(words & _STRONG_BOILERPLATE_WORDS)
        or words - _LAYOUT_WORDS <= _BOILERPLATE_WORDS
    )
