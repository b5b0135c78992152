"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by its link ratio. The article is the subtree
with the largest sum of child densities. The minimum density on the path from that subtree to the
body is the threshold for siblings along the path, such as a lead or a second column. The container
that starts with the headline is kept in full, including short lines. Menus, ads, comments and other
boilerplate count as links and are excluded. The whole body is searched because pages also use
``article`` and ``main`` for teasers and individual sections.

Extraction is a projection and requires no shuffle.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame

from corpusfreq.llm.frames import apply_text_udf
from corpusfreq.llm.html_furniture import find_boilerplate
from corpusfreq.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Node, PageTree

MAX_LINK_SHARE = 0.6
MIN_COLUMN_SHARE = 0.2

_BODY_TEXT_TAGS = PARAGRAPH_TAGS | {"blockquote", "dl", "figure", "ol", "table", "ul"}
_CONTAINER_TAGS = frozenset({"div", "ol", "section", "table", "ul"})


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add or replace ``text`` with the :func:`main_text` of each page, preserving other columns.

    Null or empty markup and boilerplate-only pages produce an empty string. Malformed markup is
    parsed on a best-effort basis. Rows are processed one at a time.
    """

    def extract_batch(markup: pa.Array) -> list[str]:
        return [main_text(page) for page in markup.to_pylist()]

    return pages.withColumn("text", apply_text_udf(extract_batch, "string", html))


def main_text(html: str) -> str:
    """Return the article text in document order, with entities decoded and whitespace collapsed."""
    tree = PageTree(html)
    densities = _Densities(tree)
    roots = densities.article_roots()
    is_content = [0 in roots]
    for node in tree.nodes[1:]:
        is_link_container = node.tag in _CONTAINER_TAGS and densities.is_mostly_links(
            node
        )
        is_inherited = is_content[node.parent.number] and not is_link_container
        is_content.append(
            not densities.is_furniture[node.number]
            and (node.number in roots or is_inherited)
        )
    fragments = (
        text for node, text in tree.pieces if node is None or is_content[node.number]
    )
    return " ".join("".join(fragments).split())


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag times a log factor that falls to 0 for link-only content."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_weight = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    # Adding 1 keeps the log base above 1 on a page without links.
    return (
        chars
        / tags
        * math.log(max(inverse_link_ratio, 1), math.log(link_weight + math.e + 1))
    )


class _Densities:
    """Subtree statistics, text densities and child density sums, indexed by node number."""

    def __init__(self, tree: PageTree) -> None:
        self._nodes = nodes = tree.nodes
        self._chars = tree.chars
        self._headlines = tree.headlines
        self.is_furniture = find_boilerplate(tree)
        in_link = tree.inherited(
            [node.tag == "a" and "href" in node.attributes for node in nodes]
        )
        direct_chars = [
            node.chars * (not self.is_furniture[node.number]) for node in nodes
        ]
        self._links = tree.subtree_sums(
            [n * link for n, link in zip(direct_chars, in_link)]
        )
        self._prose = tree.subtree_sums(
            [n * (not link) for n, link in zip(direct_chars, in_link)]
        )
        self._link_lines = tree.subtree_sums(
            [
                node.tag in PARAGRAPH_TAGS and self.is_mostly_links(node)
                for node in nodes
            ]
        )

        link_chars = [chars - prose for chars, prose in zip(self._chars, self._prose)]
        tags = tree.subtree_sums([node.tags for node in nodes])
        link_tags = tree.subtree_sums([node.tag == "a" for node in nodes])
        page_link_ratio = link_chars[0] / max(self._chars[0], 1)
        self._density = [
            composite_density(*counts, page_link_ratio)
            for counts in zip(self._chars, tags, link_chars, link_tags)
        ]
        self._density_sum = [0.0] * len(nodes)
        for node in nodes[1:]:
            if self._prose[node.number]:
                self._density_sum[node.parent.number] += self._density[node.number]

    def is_mostly_links(self, node: Node) -> bool:
        link_chars = self._links[node.number]
        return link_chars > MAX_LINK_SHARE * (link_chars + self._prose[node.number])

    def article_roots(self) -> set[int]:
        """Return the node numbers of the densest subtree and related siblings along its path."""
        candidates = [node for node in self._nodes if self._prose[node.number]]
        if not candidates:
            return set()
        densest = self._densest(candidates)
        path = [densest]
        while path[-1].parent:
            path.append(path[-1].parent)
        threshold = min(self._density[node.number] for node in path)

        headline = self._headline_before(densest, candidates)
        path_child_by_parent = {node.parent: node for node in path[:-1]}
        roots = {densest.number, headline.number}
        for node in candidates:
            sibling = path_child_by_parent.get(node.parent)
            if sibling in (None, node) or self.is_mostly_links(node):
                continue
            is_lead = headline.number < node.end <= densest.number
            is_continuation = sibling is densest and node.tag in _BODY_TEXT_TAGS
            is_same_flow = is_continuation and densest.tag in _BODY_TEXT_TAGS
            is_under_headline = node.parent.parent and self._is_headed(
                node.parent, headline
            )
            if (
                is_same_flow
                or is_under_headline
                or is_lead
                and node.tag in PARAGRAPH_TAGS
            ):
                roots.add(node.number)
            elif self._density[node.number] >= threshold:
                if is_lead or is_continuation or self._is_further_part(node, sibling):
                    roots.add(node.number)
        return roots

    def _densest(self, nodes: list[Node]) -> Node:
        """Return the container with the largest density sum in the whole body.

        The containers around a short article can together outscore its paragraphs. If the best
        match is only a wrapper, prefer its highest-scoring titled descendant and leave the other
        containers to the density threshold.
        """
        containers = [
            node for node in nodes if self._nodes[node.block].tag not in PARAGRAPH_TAGS
        ]
        best = max(
            containers,
            key=lambda node: self._density_sum[node.number],
            default=nodes[0],
        )
        descendants = [node for node in nodes if node is not best and best.holds(node)]
        blocks = (
            node
            for node in descendants
            if node.parent is best and node.tag in _BODY_TEXT_TAGS
        )
        min_chars = MIN_COLUMN_SHARE * self._prose[best.number]
        if (
            self._is_titled(best)
            or sum(self._prose[node.number] for node in blocks) >= min_chars
        ):
            return best
        candidates = [
            node for node in descendants if self._prose[node.number] >= min_chars
        ]
        best_inner = max(
            candidates, key=lambda node: self._density_sum[node.number], default=best
        )
        titled = (
            node
            for node in candidates
            if node.holds(best_inner) and self._is_titled(node)
        )
        return max(
            titled, key=lambda node: self._density_sum[node.number], default=best
        )

    def _is_titled(self, node: Node) -> bool:
        title = self._opening(node)
        return title is not node and title.tag in ("h1", "h2")

    def _is_headed(self, node: Node, headline: Node) -> bool:
        return headline.tag in HEADING_TAGS and self._opening(node) is headline

    def _opening(self, node: Node) -> Node:
        """Return the first descendant that is not a header wrapper, or ``node`` if none exists."""
        descendants = (
            self._nodes[number] for number in range(node.number + 1, node.end)
        )
        return next(
            (first for first in descendants if first.tag not in ("header", "hgroup")),
            node,
        )

    def _is_further_part(self, node: Node, sibling: Node) -> bool:
        """Return whether a container has enough body text or matches its sibling's markup."""
        has_enough_text = (
            self._prose[node.number] >= MIN_COLUMN_SHARE * self._prose[sibling.number]
        )
        if has_enough_text and not self._link_lines[node.number]:
            return True
        is_section = (
            node.tag == "section" or self._is_titled(node) and self._is_titled(sibling)
        )
        return node.looks == sibling.looks and (
            "class" in node.attributes or is_section
        )

    def _headline_before(self, densest: Node, nodes: list[Node]) -> Node:
        """Return the heading preceding a subtree with no ``h1``, falling back to the subtree."""
        preceding = [node for node in nodes if node.end <= densest.number]
        if self._headlines[densest.number] or not preceding:
            return densest
        last = self._nodes[preceding[-1].block]
        fallback = (
            last if last.tag in HEADING_TAGS and last.parent.holds(densest) else densest
        )
        headlines = (node for node in reversed(preceding) if node.tag == "h1")
        return next(
            (node for node in headlines if not self._is_teaser(node, densest)), fallback
        )

    def _is_teaser(self, headline: Node, densest: Node) -> bool:
        """Return whether a headline's container links elsewhere and is outside a titled article."""
        container = headline.parent
        is_separate = self._is_titled(densest) and not container.holds(densest)
        return (
            is_separate
            and container.tag != "header"
            and self._link_lines[container.number] > 0
        )
