import random
import re
import time
import timeit
from html import unescape
from math import e, log
from xml.etree import ElementTree

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    sorted_tuples,
    make_prose,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tillwatch.llm import extraction, queries
from tillwatch.llm.extraction import (
    Densities,
    composite_density,
    extract_main_text,
    extract_page_text,
)
from tillwatch.llm.html_tree import Node, parse

ARTICLE_PARAGRAPHS = [make_prose(seed, 60) for seed in range(4)]
PARAGRAPHS_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Topic {n}</a>' for n in range(9)) + "</ul>"
)
COMMENT_HTML = (
    f'<div><div><a href="/u">Ann</a> wrote:</div><p>{make_prose(8, 70)}</p></div>'
)
ARTICLE_TEXT = "\n".join(["Title", *ARTICLE_PARAGRAPHS])


def test_composite_density_matches_formula():
    node = Node("div", None)
    node.chars, node.tags, node.link_chars, node.link_tags = 100, 4, 20, 2
    base = log(100 / 80 * 20 + 0.1 * 100 + e)
    assert composite_density(node, 0.1) == pytest.approx(25 * log(5 * 2) / log(base))


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS_HTML}</div><div><h1>Title</h1>{PARAGRAPHS_HTML}</div><div>Contact us{LINKS_HTML}</div>",
        f"<div>{make_prose(9, 25)}</div><div>{LINKS_HTML}</div><div><h1>Title</h1>{PARAGRAPHS_HTML}</div>",
        f"<table><tr><td>{LINKS_HTML}<td><h1>Title</h1>{PARAGRAPHS_HTML}<td>Buy now</table>",
        f"<div>{LINKS_HTML}</div><div><h1>Title</h1><div>{PARAGRAPHS_HTML}</div></div><p>Imprint</p>",
        f"{LINKS_HTML}<div><div><h1>Title</h1></div><div><div>{PARAGRAPHS_HTML}</div></div></div>",
        f"{LINKS_HTML}<h1>Title</h1>{PARAGRAPHS_HTML}{LINKS_HTML}",
        f"<div><h1>Site</h1></div>{LINKS_HTML}<div><h2>Title</h2>{PARAGRAPHS_HTML}</div><h3>More</h3>",
        f"{LINKS_HTML}<div class='post'><header><h1>Title</h1></header>{PARAGRAPHS_HTML}</div>",
        f"{LINKS_HTML}<div><h1>Title</h1>{PARAGRAPHS_HTML}</div><div><h3>Replies</h3>{COMMENT_HTML * 12}</div>",
        f"{LINKS_HTML}<div><header><h1>Title</h1></header>{PARAGRAPHS_HTML}</div>",
        f"<form><div><h2>Title</h2>{PARAGRAPHS_HTML}</div>{LINKS_HTML}</form>",
        f"<div class='content-sidebar-wrap'><div><h2>Title</h2>{PARAGRAPHS_HTML}</div>{LINKS_HTML}</div>",
        f"<div><h1>Title</h1><div><a href='/shop'>Buy now</a></div>{PARAGRAPHS_HTML}</div>",
        f"<div><h1>Title</h1>{PARAGRAPHS_HTML}<h2>2 Comments</h2><div>{PARAGRAPHS_HTML * 2}</div></div>",
        f"<nav>{LINKS_HTML}</nav><div class='post comments-open'><h2>Title</h2>{PARAGRAPHS_HTML}</div>",
        f"<h1>Title</h1><div class='entry-content share-enabled'>{PARAGRAPHS_HTML}</div>",
    ],
)
def test_extracts_article_without_semantic_markup(page):
    assert extract_page_text(page) == ARTICLE_TEXT


def test_extracts_article_split_across_two_regions():
    page = f"<div>{LINKS_HTML}</div><div>{PARAGRAPHS_HTML}</div><div>{LINKS_HTML}</div><div>{PARAGRAPHS_HTML}</div>"
    assert extract_page_text(page) == "\n".join(ARTICLE_PARAGRAPHS * 2)


def test_removes_tagged_boilerplate_even_if_longer_than_article():
    page = f"""<head><title>Site</title><style>p{{}}</style></head><body class="has-sidebar">
        <header><h1>Site</h1></header><div class="cookieBanner">{make_prose(7, 90)}</div>
        <main><article><header><h1>Title</h1></header><script>a="</p>x"</script><!-- <p>no -->
        {PARAGRAPHS_HTML}<div class="ad-slot">Buy</div><form>Name <input></form><p hidden>Secret</p>
        <section id="comments">{PARAGRAPHS_HTML * 3}</section></article></main>
        <aside>{PARAGRAPHS_HTML * 2}</aside><footer>End</footer>"""
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("opening", ["article", "main", "div role='main'"])
def test_prefers_semantic_markup_unless_other_text_is_much_denser(opening):
    def make_page(body: str) -> str:
        article_html = f"<{opening}><h1>Title</h1>{body}</{opening.split()[0]}>"
        return (
            f"{article_html}<div>{PARAGRAPHS_HTML}<p>{ARTICLE_PARAGRAPHS[0]}</p></div>"
        )

    assert extract_page_text(make_page(PARAGRAPHS_HTML)) == ARTICLE_TEXT
    assert extract_page_text(make_page("<p>Brief.</p>")).endswith(
        "\n".join([*ARTICLE_PARAGRAPHS, ARTICLE_PARAGRAPHS[0]])
    )


SHARE_PRICE_HTML = 'The <span class="share-price">42 dollars</span> beat the <a class="related" href=/>record'
LIST_ITEMS_HTML = "".join(
    f"<li><h3><a href=/>Item</a></h3><p>{paragraph}</p></li>"
    for paragraph in ARTICLE_PARAGRAPHS
)


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (f"<p>{SHARE_PRICE_HTML}</a>.</p>", ["The 42 dollars beat the record."]),
        ('<section id="social-history"><p>Then.</p></section>', ["Then."]),
        (
            '<section id="cookies"><h2>Cookies</h2><p>Bake.</p></section>',
            ["Cookies", "Bake."],
        ),
        (f'<div class="related-work">{PARAGRAPHS_HTML}</div>', ARTICLE_PARAGRAPHS),
        (
            f"<ul>{LIST_ITEMS_HTML}</ul>",
            [
                block
                for paragraph in ARTICLE_PARAGRAPHS
                for block in ("Item", paragraph)
            ],
        ),
        ('<div class="share">Tell a friend</div>', []),
    ],
    ids=["sentence", "topic", "recipe", "dense box", "list", "thin box"],
)
def test_keeps_content_with_boilerplate_like_attributes_or_structure(
    box, markup, blocks
):
    page = (
        f"<nav>{LINKS_HTML}</nav><{box}><h1>Title</h1>{PARAGRAPHS_HTML}{markup}</{box}>"
    )
    assert extract_page_text(page) == "\n".join([ARTICLE_TEXT, *blocks])


def test_main_content_node_has_largest_density_sum():
    def make_random_markup(depth: int) -> str:
        if depth == 0 or rng.random() < 0.3:
            link = f"<a href='/'>{'y' * rng.randint(1, 40)}</a>" * rng.randint(0, 1)
            return f"<p>{'x' * rng.randint(1, 300)}{link}</p>"
        children = "".join(
            make_random_markup(depth - 1) for _ in range(rng.randint(1, 4))
        )
        return f"<section>{children}</section>"

    def get_text(element) -> str:
        return "".join(element.itertext())

    def compute_density(element, page) -> float:
        link_chars, page_link_chars = (
            sum(len(a.text) for a in el.iter("a")) for el in (element, page)
        )
        chars = len(get_text(element))
        tags = len(list(element.iter())) - 1 or 1
        link_tags = len(list(element.iter("a"))) or 1
        link_ratio = page_link_chars / len(get_text(page))
        base = log(
            chars / (chars - link_chars) * (link_chars or 1) + link_ratio * chars + e
        )
        return (
            chars / tags * log(chars / (link_chars or 1) * tags / link_tags) / log(base)
        )

    rng = random.Random(0)
    for _ in range(100):
        html = f"<body>{make_random_markup(4)}{make_random_markup(3)}</body>"
        page = ElementTree.fromstring(html)
        sums = [
            sum(compute_density(child, page) for child in el)
            for el in (page, *page.iter("section"))
        ]
        nodes = parse(html)
        containers = [node for node in nodes if node.tag in ("body", "section")]
        assert Densities(nodes).heart is containers[sums.index(max(sums))]


def test_misses_article_when_density_is_constant(monkeypatch):
    page = f"<div>{'<div>Opening hours</div>' * 50}</div><article>{PARAGRAPHS_HTML}</article>"
    assert extract_page_text(page) == "\n".join(ARTICLE_PARAGRAPHS)
    monkeypatch.setattr(extraction, "composite_density", lambda *_: 1.0)
    assert ARTICLE_PARAGRAPHS[0] not in extract_page_text(page)


def test_sample_pages_yield_same_text_without_article_tag(sample_dir):
    for (html,) in read_sample_rows(sample_dir, "pages", "html"):
        assert extract_page_text(html.replace("article>", "div>")) == extract_page_text(
            html
        )


def test_runtime_scales_linearly_with_nesting_depth():
    def time_extraction(depth: int) -> float:
        page = "<div>" * depth + f"<h2>Title</h2>{PARAGRAPHS_HTML}"
        return min(
            timeit.repeat(
                lambda: extract_page_text(page), timer=time.process_time, number=1
            )
        )

    assert time_extraction(16_000) < 24 * time_extraction(2000)


def test_keeps_article_section_titled_comments():
    page = f"<article><h1>Title</h1><h2>Comments</h2>{PARAGRAPHS_HTML}</article>"
    assert extract_page_text(page) == "\n".join(
        ["Title", "Comments", *ARTICLE_PARAGRAPHS]
    )


def test_boilerplate_only_page_yields_empty_text():
    assert (
        extract_page_text(
            f"<nav>{LINKS_HTML}</nav><form><h2>Sign up</h2>{PARAGRAPHS_HTML}</form>"
        )
        == ""
    )


def test_form_wrapping_entire_page_is_not_boilerplate():
    assert (
        extract_page_text(
            f"<form>{LINKS_HTML}<div><h1>Title</h1>{PARAGRAPHS_HTML}</div></form>"
        )
        == ARTICLE_TEXT
    )


def test_blocks_are_decoded_trimmed_and_joined():
    page = """<article><h2> A&amp;B&#33; </h2><p>One <b>bo</b>ld\n\t<a href="a>b">link</a>
        <p>1 < 2 &lt;p&gt;<br>next<ul><li>x<li>y</ul><p></p></article>"""
    assert extract_page_text(page) == "A&B!\nOne bold link\n1 < 2 <p>\nnext\nx\ny"


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_page_text("<div>" * 20_000 + "Deep") == "Deep"
    assert extract_page_text(
        f"<article>{PARAGRAPHS_HTML * 2000}</article>"
    ) == "\n".join(ARTICLE_PARAGRAPHS * 2000)
    assert extract_page_text("<p>&#" + "9" * 9000 + ";") == "\ufffd"


@given(
    st.lists(
        st.sampled_from(
            "< > </ p a div li h1 href = \" ' & # 1 <!-- script br x".split()
        )
    )
)
def test_handles_malformed_html(parts):
    assert all(
        line == line.strip() for line in extract_page_text("".join(parts)).splitlines()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, None), (2, ""), (None, "<nav>Menu</nav>"), (3, "Plain"), (3, "Plain")]
    pages_df = with_conflicting_columns(table(spark, "page_id long, html string", rows))
    result_df = extract_main_text(pages_df.selectExpr("*", "1 AS text")).select(
        "page_id", "text"
    )
    expected = [(1, ""), (2, ""), (None, ""), (3, "Plain"), (3, "Plain")]
    assert sorted_tuples(result_df.collect()) == sorted_tuples(expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, html in read_sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted_tuples(
        queries.extract_main_texts(spark, sample_dir).collect()
    ) == sorted_tuples(expected)
