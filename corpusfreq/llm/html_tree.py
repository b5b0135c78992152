"""Build a lightweight element tree from the events of the standard library's HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML elements grouped by their role in a page's text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol section summary table
    tbody td tfoot th thead tr ul""".split()
)
HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_LINE_BREAK_TAGS = BLOCK_TAGS | {"br", "hr"}
_NON_NODE_TAGS = frozenset(
    """abbr area b base big body br cite code col em embed font head hr html i img input kbd link
    mark meta param q s small source strong sub sup track tt u var wbr""".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{1000,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Node:
    """An HTML element, numbered in document order so its subtree spans ``number`` to ``end - 1``.

    ``chars`` and ``tags`` count only the node's direct content, including formatting-only tags.
    """

    number: int
    tag: str
    attributes: dict[str, str | None]
    parent: Node | None = None
    block: int = 0
    is_unseen: bool = False
    is_implied: bool = False
    ends_sentence: bool = False
    end: int = 0
    chars: int = 0
    tags: int = 0

    @property
    def looks(self) -> tuple[str, str | None]:
        return self.tag, self.attributes.get("class")

    def holds(self, other: Node) -> bool:
        return self.number <= other.number < self.end


class PageTree(HTMLParser):
    """A parsed page: ``nodes`` under a single body node and visible text as ``(node, text)`` pairs.

    Optional end tags are inferred and unmatched ones are ignored. Bare text in a container is
    wrapped in an implicit paragraph. A space is inserted at every block boundary.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.nodes = [Node(0, "body", {})]
        self.pieces: list[tuple[Node | None, str]] = []
        self._current = self.nodes[0]
        self._open: Counter[str] = Counter()
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
        self.close()
        self._close(self.nodes[0])
        self.chars = self.subtree_sums([node.chars for node in self.nodes])
        self.headlines = self.subtree_sums([node.tag == "h1" for node in self.nodes])

    def subtree_sums(self, values: list[int]) -> list[int]:
        """Add the values of all descendants to each node's value, in place."""
        for node in self.nodes[:0:-1]:
            values[node.parent.number] += values[node.number]
        return values

    def inherited(self, flags: list[bool]) -> list[bool]:
        """Propagate each node's flag to all its descendants, in place."""
        for node in self.nodes[1:]:
            flags[node.number] = flags[node.number] or flags[node.parent.number]
        return flags

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _LINE_BREAK_TAGS and not self._current.is_unseen:
            self.pieces.append((None, " "))
        if tag in BLOCK_TAGS or tag == "hr":
            block = self.nodes[self._current.block]
            while block.tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
                block = self.nodes[self._current.block]
        elif tag == self._current.tag == "a":
            self._close(self._current)
        self._current.tags += 1
        if tag not in _NON_NODE_TAGS:
            self._add(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in _LINE_BREAK_TAGS and not self._current.is_unseen:
            self.pieces.append((None, " "))
        if self._open[tag]:
            node = self._current
            while node.tag != tag:
                node = node.parent
            self._close(node)

    def handle_data(self, data: str) -> None:
        if self._current.is_unseen:
            return
        text = data.strip()
        if text:
            if self.nodes[self._current.block].tag not in PARAGRAPH_TAGS:
                self._add("p", {})
                self._current.is_implied = True
            self._current.chars += len(text)
            self._current.ends_sentence = text[-1] in ".!?"
        self.pieces.append((self._current if text else None, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base method may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _add(self, tag: str, attributes: dict[str, str | None]) -> None:
        number, parent = len(self.nodes), self._current
        has_hidden_attr = bool(attributes) and (
            "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        block = number if tag in BLOCK_TAGS or tag in HIDDEN_TAGS else parent.block
        is_hidden = parent.is_unseen or tag in HIDDEN_TAGS or has_hidden_attr
        self._current = Node(number, tag, attributes, parent, block, is_hidden)
        self.nodes.append(self._current)
        self._open[tag] += 1

    def _close(self, node: Node) -> None:
        while self._current is not node.parent:
            self._current.end = len(self.nodes)
            self._open[self._current.tag] -= 1
            self._current = self._current.parent
