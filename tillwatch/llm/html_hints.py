"""Boilerplate detection heuristics that weight each node's text density using HTML markup.

Only tags and roles that explicitly mark a menu, sidebar, footer or form get a factor of zero.
Classes, ids and structure only adjust a block's weight, so its text density still decides.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise, zip_longest

from tillwatch.llm.html_tree import HEADING_TAGS, Node

MAIN_CONTENT_FACTOR = 4.0
POSSIBLE_BOILERPLATE_FACTOR = 0.3
REPEATED_RECORD_FACTOR = 0.1
BOILERPLATE_FACTOR = 0.002

# Minimum fraction of link text for a block with multiple links to count as a menu.
MENU_LINK_DENSITY = 0.8

BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation".split()
)
# Class and id tokens: boilerplate, ambiguous (could also be a topic), layout and article content.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment
    commentlist comments disqus footer masthead menubar nav navbar pager pagination popup promo
    replies sidebar signup sponsored toolbar topbar""".split()
)
AMBIGUOUS_WORDS = frozenset(
    """advertising alert consent cookie cookies copyright dialog foot gdpr login menu modal
    navigation newsletter notice related reply share sharing social sponsor subscribe
    widget""".split()
)
LAYOUT_WORDS = frozenset(
    """area bar block bottom box buttons container inner item left links list main page right site
    slot top unit wrap wrapper""".split()
)
ARTICLE_WORDS = frozenset("article content entry post section story".split())
# Tokens that mark a class or id as a state or topic, e.g. "has-sidebar" or "tag-cookies".
QUALIFIERS = frozenset("category has no tag with without".split())

_BOILERPLATE_HINT_WORDS = BOILERPLATE_WORDS | AMBIGUOUS_WORDS
_KNOWN_WORDS = _BOILERPLATE_HINT_WORDS | LAYOUT_WORDS | ARTICLE_WORDS
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Headings of comment or related-article sections, in English, German, French and Spanish.
_APPENDIX_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader )?comments?|replies|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|kommentare|commentaires|comentarios)(?: \(\d+\))?:?",
    re.IGNORECASE,
)


def is_main(node: Node) -> bool:
    return node.tag == "main" or node.role == "main"


def is_menu(node: Node) -> bool:
    """Return whether a block is a list of links or a div wrapping a single link."""
    if node.tag == "div" and node.tags == node.link_tags == 1:
        return node.link_chars == node.chars
    is_list = (
        node.tag not in ("", "p", "article", "main", "body") and node.link_tags > 1
    )
    return is_list and node.link_chars >= MENU_LINK_DENSITY * node.chars


def _tokenize_names(names: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(names)}


def _name_factor(node: Node) -> float:
    """Return the class/id/role factor, lowest for pure boilerplate names such as "ad-slot"."""
    names = [
        words
        for words in map(_tokenize_names, node.names.split())
        if not words & QUALIFIERS
    ]
    hints = [words for words in names if words & _BOILERPLATE_HINT_WORDS]
    if node.tag in HEADING_TAGS or any(
        words & ARTICLE_WORDS for words in names if words not in hints
    ):
        return 1.0
    if any(
        words <= _KNOWN_WORDS and (len(words) > 1 or words <= BOILERPLATE_WORDS)
        for words in hints
    ):
        return BOILERPLATE_FACTOR
    is_prose = node.tag != "div" and 4 * node.link_chars < node.chars
    return POSSIBLE_BOILERPLATE_FACTOR if hints and not is_prose else 1.0


def _has_byline(node: Node) -> bool:
    ends = (
        child
        for child in (node.children[0], node.children[-1])
        if child.tag not in HEADING_TAGS
    )
    return any(child.link_tags and 4 * child.chars <= node.chars for child in ends)


def _find_repeated_records(parent: Node) -> list[Node]:
    """Return children that share a structure and start or end with a short link, e.g. comments."""
    by_structure = defaultdict(list)
    for node in parent.children:
        if (
            node.tag in ("article", "div", "li")
            and len(node.children) > 1
            and _has_byline(node)
        ):
            by_structure[
                node.tag, *((child.tag, child.names) for child in node.children)
            ].append(node)
    return [node for group in by_structure.values() if len(group) > 1 for node in group]


def _find_appendices(parent: Node) -> Iterator[Node]:
    """Yield headings such as "3 Comments" and the blocks that follow them.

    A heading followed by a paragraph is treated as article content and skipped.
    """
    in_appendix = False
    for node, next_node in zip_longest(parent.children, parent.children[1:]):
        if node.tag in HEADING_TAGS:
            precedes_container = (
                next_node and next_node.tag not in ("", "p", "pre") and node.tag != "h1"
            )
            text = "".join(child.text for child in node.children)
            in_appendix = precedes_container and _APPENDIX_HEADING.fullmatch(text)
        in_appendix = in_appendix and node.tag != "p"
        if in_appendix:
            yield node


def _ancestors(nodes: list[Node]) -> set[Node]:
    ancestors = set()
    for node in nodes:
        while (node := node.parent) and node not in ancestors:
            ancestors.add(node)
    return ancestors


def _find_wrappers(nodes: list[Node], title_ancestors: set[Node]) -> set[Node]:
    """Return the title's ancestors, or else forms and sidebar layouts around the first heading."""
    if title_ancestors:
        return title_ancestors
    heading_ancestors = _ancestors(
        [node for node in nodes if node.tag in HEADING_TAGS][:1]
    )
    return {
        node
        for node in heading_ancestors
        if (node.tag == "form" or "sidebar" in node.names)
        and any(map(is_menu, node.children))
    }


def _find_boilerplate_exemptions(
    nodes: list[Node], title_ancestors: set[Node]
) -> Iterator[Node]:
    """Yield boilerplate false positives: wrappers around most of the text, and article headers."""
    body = nodes[0]
    for node in _find_wrappers(nodes, title_ancestors):
        has_most_text = (
            2 * (node.chars - node.link_chars) > body.chars - body.link_chars
        )
        if has_most_text and node.tag in ("article", "div", "form", "main", "section"):
            yield node
        for header, next_node in pairwise(node.children if node is not body else ()):
            precedes_prose = (header.tag, next_node.tag) == (
                "header",
                "p",
            ) and not header.link_tags
            if precedes_prose and header in title_ancestors:
                yield header


def density_factors(nodes: list[Node]) -> dict[Node, float]:
    """Return each node's factor: the minimum over it and its ancestors, boosted in main content."""
    title_ancestors = _ancestors(
        [node for node in nodes if node.tag == "h1" or is_main(node)]
    )
    exempt = set(_find_boilerplate_exemptions(nodes, title_ancestors))
    min_factors: dict[Node | None, float] = {None: 1.0}
    structure_factors = {}
    in_article = set()
    in_main = set()
    for node in nodes:
        parent = node.parent
        words = _tokenize_names(node.names) if node.names else frozenset()
        if (
            parent in in_article
            or node.tag == "article"
            or is_main(node)
            or words & ARTICLE_WORDS
        ):
            in_article.add(node)
        if (
            parent in in_main
            or is_main(node)
            or (node.tag == "article" and node in title_ancestors)
        ):
            in_main.add(node)
        is_site_header = (
            node.tag == "header" or "header" in words
        ) and node not in in_article
        if node in exempt:
            factor = 1.0
        elif (
            is_site_header
            or node.tag in BOILERPLATE_TAGS
            or node.role in BOILERPLATE_ROLES
        ):
            factor = 0.0
        else:
            factor = _name_factor(node) if words else 1.0
        structure_factor = (
            1.0 if node in title_ancestors else structure_factors.get(node, 1.0)
        )
        min_factors[node] = min(min_factors[parent], factor, structure_factor)
        if len(node.children) > 1 and min_factors[node]:
            structure_factors |= dict.fromkeys(
                _find_repeated_records(node) if node.link_tags > 1 else (),
                REPEATED_RECORD_FACTOR,
            )
            structure_factors |= dict.fromkeys(
                _find_appendices(node), BOILERPLATE_FACTOR
            )
    return {
        node: min_factors[node] * (MAIN_CONTENT_FACTOR if node in in_main else 1)
        for node in nodes
    }
