"""Lenient HTML parser that builds a tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
LINE_BREAK_TAGS = frozenset({"br", "hr"})
NODELESS_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Node:
    """A block element, or a text node if ``tag`` is empty. Counts include all descendants."""

    def __init__(
        self, tag: str, parent: "Node | None", names: str = "", text: str = ""
    ):
        self.tag = tag
        self.parent = parent
        self.names = names
        self.text = text
        self.children: list[Node] = []
        self.role = ""
        self.chars = len(text)
        self.link_chars = self.tags = self.link_tags = 0
        if parent:
            parent.children.append(self)


def _decode_entities(text: str) -> str:
    # Truncate numeric references: Python rejects integers with thousands of digits, and eight
    # digits already exceed the largest code point.
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)


def _parse_attributes(attributes: str) -> tuple[str, str, bool]:
    """Return an element's joined class/id/role names, its role, and whether it is hidden."""
    parsed = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(parsed[name] for name in ("class", "id", "role") if name in parsed)
    hidden = "hidden" in parsed or bool(_HIDDEN_STYLE.search(parsed.get("style", "")))
    return names, parsed.get("role", ""), hidden


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", None)]
        # Stack of open elements: (tag, block that receives its text, whether the text is hidden).
        self.stack = [("body", self.nodes[0], False)]
        self.open = Counter()
        self.run = []
        self.run_link_chars = 0
        self.run_links = 0

    def add_text(self, text: str) -> None:
        if not self.stack[-1][2]:
            self.run.append(_decode_entities(text) if "&" in text else text)
            if self.open["a"]:
                self.run_link_chars += len(self.run[-1].strip())

    def end_run(self) -> None:
        if self.run and (text := " ".join("".join(self.run).split())):
            leaf = Node("", self.stack[-1][1], text=text)
            leaf.link_chars = min(self.run_link_chars, leaf.chars)
            leaf.tags = leaf.link_tags = self.run_links
            self.nodes.append(leaf)
        self.run, self.run_link_chars, self.run_links = [], 0, 0

    def start(self, tag: str, attributes: str) -> None:
        names, role, hidden = (
            _parse_attributes(attributes) if attributes else ("", "", False)
        )
        if tag in BLOCK_TAGS:
            self.end_run()
            while (
                current := self.stack[-1][1].tag
            ) == "p" or current in IMPLIED_END_TAGS.get(tag, ()):
                self.end(current)
            _, parent, parent_hidden = self.stack[-1]
            block = Node(tag, parent, names)
            block.role = role
            self.nodes.append(block)
        else:
            if tag == "a":
                self.end(tag)
                if "href" not in attributes.lower():
                    return
            elif attributes.endswith("/"):
                return
            _, block, parent_hidden = self.stack[-1]
            hidden = hidden or tag in NON_PROSE_TAGS
            self.run_links += tag == "a"
        self.stack.append((tag, block, parent_hidden or hidden))
        self.open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self.stack[-1][1].tag in HEADING_TAGS:
            tag = self.stack[-1][1].tag
        closed_tag = None
        while self.open[tag] and closed_tag != tag:
            closed_tag = self.stack[-1][0]
            if closed_tag in BLOCK_TAGS:
                self.end_run()
            self.stack.pop()
            self.open[closed_tag] -= 1


def parse(html: str) -> list[Node]:
    """Parse HTML into a list of nodes in document order, starting with the body.

    Tolerates malformed markup and any nesting depth. Inline elements are merged into the
    surrounding text node, which also counts their links. Text in comments, scripts, styles, form
    controls and hidden elements is dropped.
    """
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in LINE_BREAK_TAGS:
            builder.end_run()
        elif closing:
            builder.end(tag)
        elif tag and tag not in NODELESS_TAGS:
            builder.start(tag, attributes)
    builder.add_text(html[position:])
    builder.end_run()
    for node in builder.nodes[:0:-1]:
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + bool(node.tag)
        parent.link_tags += node.link_tags
    return builder.nodes
