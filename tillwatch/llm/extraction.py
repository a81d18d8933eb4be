"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by its link ratio. The node with the largest
sum of child densities is the main content node (``Densities.heart``). The minimum density on the
path from the body to that node is the threshold for any additional content. Markup hints are
applied only as density multipliers; see ``html_hints``.
"""

from collections.abc import Iterator
from itertools import takewhile
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillwatch.llm.html_hints import density_factors, is_main, is_menu
from tillwatch.llm.html_tree import HEADING_TAGS, Node, parse

PROSE_TAGS = frozenset(
    "blockquote dl figure header hgroup ol p pre section table ul".split()
)
# Minimum density sum, relative to the main content node's, for another region to count as content.
REGION_SHARE = 0.5
# Keep a down-weighted node inside the content if it exceeds this fraction of the main node's density.
INSET_SHARE = 0.1


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that grows as the link ratio falls."""
    if not node.chars:
        return 0.0
    tags = node.tags or 1
    link_chars = node.link_chars or 1
    non_link_chars = node.chars - node.link_chars or 1
    base = log(
        node.chars / non_link_chars * link_chars + page_link_ratio * node.chars + e
    )
    return (
        node.chars
        / tags
        * log(node.chars / link_chars * tags / (node.link_tags or 1), base)
    )


class Densities:
    """Each node's density, its child density sum, and the node with the largest sum in its subtree."""

    def __init__(self, nodes: list[Node]):
        link_ratio = nodes[0].link_chars / (nodes[0].chars or 1)
        self.factors = density_factors(nodes)
        self.own = {
            node: factor and factor * composite_density(node, link_ratio)
            for node, factor in self.factors.items()
        }
        self.sums = dict.fromkeys(nodes, 0.0)
        self.best = {node: node for node in nodes}
        for node in reversed(nodes):
            if node.tags > node.link_tags:
                self.sums[node] = sum(self.own[child] for child in node.children)
                candidates = [node, *(self.best[child] for child in node.children)]
                self.best[node] = max(candidates, key=self.sums.get)
        self.heart = self.best[nodes[0]]

    def is_too_thin(self, node: Node) -> bool:
        """Return whether a node is down-weighted (e.g. an ad) and far sparser than the main node."""
        is_downweighted = node.parent and self.factors[node] < self.factors[node.parent]
        return (
            bool(is_downweighted)
            and self.own[node] <= INSET_SHARE * self.own[self.heart]
        )


def _nodes_starting_with_title(nodes: list[Node]) -> set[Node]:
    title_nodes = set()
    for node in reversed(nodes):
        if node.tag == "h1" or (node.children and node.children[0] in title_nodes):
            title_nodes.add(node)
    return title_nodes


def _sibling_content(path: list[Node], title_nodes: set[Node]) -> Iterator[Node]:
    """Yield titles and paragraphs near the main node that may be too short to qualify by density."""
    if article := next((node for node in path if node.tag == "article"), None):
        yield article
        return
    for node in takewhile(lambda n: n.parent and not is_main(n), path):
        siblings = node.parent.children
        is_top_level = node.parent.parent is None
        for sibling in siblings:
            same_markup = node.names and (sibling.tag, sibling.names) == (
                node.tag,
                node.names,
            )
            if sibling is not node and (
                same_markup or (sibling.tag in PROSE_TAGS and not is_top_level)
            ):
                yield sibling
        # Stop at a menu: a heading above it is the site name, not the article title.
        if node not in title_nodes:
            preceding = takewhile(
                lambda n: not is_menu(n), siblings[: siblings.index(node)][::-1]
            )
            yield from (
                n for n in preceding if n.tag in HEADING_TAGS or n in title_nodes
            )
        if node.tag == "div" and len(siblings) > 1:
            return


def _content_roots(nodes: list[Node], densities: Densities) -> set[Node]:
    """Return the main node, its sibling content, and the best node of each qualifying region."""
    path = [densities.heart]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(densities.own[node] for node in path)
    min_density_sum = REGION_SHARE * densities.sums[densities.heart]
    roots, stack = {densities.heart}, [nodes[0]]
    while stack:
        node = stack.pop()
        if node not in roots and densities.own[node] >= threshold:
            if densities.sums[densities.best[node]] >= min_density_sum:
                roots.add(densities.best[node])
            stack.extend(node.children)
    return roots.union(_sibling_content(path, _nodes_starting_with_title(nodes)))


def extract_page_text(html: str | None) -> str:
    """Extract a page's article text, with one line per block."""
    nodes = parse(html or "")
    densities = Densities(nodes)
    roots = _content_roots(nodes, densities)
    content = set()
    for node in nodes:
        if node in roots or node.parent in content:
            if not (is_menu(node) or densities.is_too_thin(node)):
                content.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``. Requires no shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Elements whose tag or role marks them as menus, site headers, footers, sidebars,
    dialogs or forms are always excluded. Notices, ads and comments are filtered by their
    down-weighted density, and no part of a sentence is dropped because of its CSS class.

    Returns one row per input row, including duplicates. Null or empty HTML, or a page without an
    article, produces an empty string. Pages of any length and depth are parsed in full, in linear
    time. Ties in density sum go to the outermost node, then the earliest. Other columns are
    preserved, but an existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        sources = (page.as_py() or b"" for page in html)
        texts = [
            extract_page_text(source.decode("utf-8-sig", "replace"))
            for source in sources
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract_text_udf(col("html").cast("binary")))
