"""Boilerplate detection: identify the non-article parts of a page from their markup."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict

from corpusfreq.llm.html_tree import HEADING_TAGS, Node, PageTree

MAX_SIGNATURE_CHARS = 50

# Tags and class, id or role keywords that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adslot advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright crumbs
    dialog disclaimer disqus foot footer gdpr masthead menu menubar modal nav navbar navi navigation
    newsletter notice overlay pagination paywall popup promo rail recommended related replies reply
    responses share sharing side sidebar sidenav signup social sponsor sponsored submenu subscribe
    toolbar topbar topnav trending widget""".split()
)

# Class names with these prefixes describe a state or a topic, e.g. "has-sidebar".
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_COMMENT_ENTRY_TAGS = frozenset({"article", "div", "li"})


def find_boilerplate(tree: PageTree) -> list[bool]:
    """Flag hidden nodes, user comments, and marked boilerplate that does not wrap the article."""
    nodes = tree.nodes
    main_counts = tree.subtree_sums([node.tag == "main" for node in nodes])
    in_content = tree.inherited([node.tag in ("article", "main") for node in nodes])
    article_start = next(
        (node for node in nodes if node.tag in ("article", "h1", "h2")), nodes[0]
    )
    comments = _find_unmarked_comments(tree)
    is_boilerplate = [False]
    for node in nodes[1:]:
        contains_most_text = 2 * tree.chars[node.number] > tree.chars[0]
        contains_start = tree.headlines[node.number] or node.holds(article_start)
        wraps_article = (
            main_counts[node.number] or contains_most_text and contains_start
        )
        is_exempt = wraps_article or nodes[node.block].tag == "pre"
        is_marked = not is_exempt and _has_boilerplate_marker(
            node, in_content[node.number]
        )
        is_boilerplate.append(node.is_unseen or is_marked or node in comments)
    return tree.inherited(is_boilerplate)


def _find_unmarked_comments(tree: PageTree) -> set[Node]:
    """Find similar siblings after the first body text, each a signature followed by text blocks."""
    nodes = tree.nodes
    text_ids = [node.number for node in nodes if node.chars]
    start = next(
        (n for n in text_ids if nodes[n].chars > MAX_SIGNATURE_CHARS), len(nodes)
    )
    in_article = tree.inherited([node.tag == "article" for node in nodes])
    sibling_groups = defaultdict(list)
    for node in nodes[start:]:
        # By HTML convention, a comment inside an article is a nested article element.
        if node.tag in _COMMENT_ENTRY_TAGS and (
            node.tag == "article" or not in_article[node.number]
        ):
            first = bisect_left(text_ids, node.number)
            end = bisect_left(text_ids, node.end)
            if end - first > 1 and _has_comment_signature(
                nodes, node, text_ids[first], text_ids[end - 1]
            ):
                sibling_groups[
                    node.parent, node.looks, text_ids[first] - node.number
                ].append(node)
    return {
        node
        for entries in sibling_groups.values()
        if len(entries) > 1
        for node in entries
    }


def _has_comment_signature(
    nodes: list[Node], entry: Node, first_text: int, last_text: int
) -> bool:
    first, last = nodes[first_text], nodes[last_text]
    ends_inline = last.is_implied and last.parent.block == entry.number
    is_label = first.chars <= MAX_SIGNATURE_CHARS and not first.ends_sentence
    return is_label and not ends_inline and nodes[first.block].tag not in HEADING_TAGS


def _has_boilerplate_marker(node: Node, in_article: bool) -> bool:
    if not node.attributes:
        return node.tag in BOILERPLATE_TAGS or node.tag == "header" and not in_article
    # A heading's id is usually a slug of its title, so it can contain any word.
    keys = (
        ("class", "role")
        if in_article and node.tag in HEADING_TAGS
        else ("class", "role", "id")
    )
    names = " ".join(node.attributes.get(key) or "" for key in keys).split()
    names = " ".join(name for name in names if not name.startswith(_MODIFIER_PREFIXES))
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    if (node.tag == "header" or "header" in words) and not in_article:
        return words.isdisjoint(_ARTICLE_WORDS)
    return node.tag in BOILERPLATE_TAGS or not words.isdisjoint(BOILERPLATE_WORDS)
