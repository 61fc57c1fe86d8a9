"""Tests for tree matching and main-text extraction, using synthetic pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm import queries
from pricewright.llm.dom import Node, parse_html
from pricewright.llm.html_extraction import SiteTemplate, extract_main_text, match_trees
from tests.llm.support import LONG_TEXT, data_dir, documents, generate_text, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
MARKUP = st.sampled_from(
    [
        *"<p> </p> <div> </div> <h1> <article> <main> <li> <td> <nav> <svg> <script> <!--".split()
    ]
    + ["<a href>", *'xy <>&"']
)
TREES = st.recursive(
    st.builds(Node, st.sampled_from("ab")),
    lambda subtrees: st.builds(
        Node, st.sampled_from("ab"), children=st.lists(subtrees, max_size=3)
    ),
    max_leaves=8,
)


def extract_texts(*pages: str) -> list[str]:
    trees = [parse_html(page) for page in pages]
    template = SiteTemplate(trees)
    return [template.extract(tree)[0] for tree in trees]


def make_story(page_id: int) -> list[str]:
    return [
        f"Story {page_id}",
        *(generate_text((page_id, n), 40) for n in range(2 + page_id % 3)),
    ]


def make_non_semantic_page(page_id: int) -> str:
    """Build a page without semantic markup, so its template must be inferred from other pages."""
    title, *paragraphs = make_story(page_id)
    offer = "<table><tr><td>Today only: free shipping</table>" * (page_id % 2)
    return f"""<div>The Daily Example</div>{offer}
        <div><a href=/>Home</a> <a href=/a>{page_id}</a></div>
        <div><div><h1>{title}</h1><p>{"<p>".join(paragraphs)}<p>Tell a friend about us.</div>
        <div>Buy {generate_text(-page_id, 6)}</div></div><div>{generate_text("small print", 300)}</div>"""


@settings(deadline=None, database=None)
@given(TREES, TREES)
def test_match_trees_finds_maximum_ordered_matching(left_tree, right_tree):
    def count_tree_matches(left, right):
        return left.label == right.label and 1 + count_forest_matches(
            left.children, right.children
        )

    def count_forest_matches(left_nodes, right_nodes):
        if not left_nodes or not right_nodes:
            return 0
        paired = count_tree_matches(
            left_nodes[0], right_nodes[0]
        ) + count_forest_matches(left_nodes[1:], right_nodes[1:])
        return max(
            paired,
            count_forest_matches(left_nodes[1:], right_nodes),
            count_forest_matches(left_nodes, right_nodes[1:]),
        )

    assert len(match_trees(left_tree, right_tree)) == count_tree_matches(
        left_tree, right_tree
    )


def test_fully_aligns_wide_child_lists():
    children = [Node("div", str(n)) for n in range(200)]
    subset = [Node(*child.label) for child in children[70:]]
    pairs = match_trees(Node("html", children=children), Node("html", children=subset))
    assert len(pairs) == 1 + len(subset) and all(a.label == b.label for a, b in pairs)


def test_removes_repeated_block_regardless_of_template_width():
    def make_page(name: str) -> str:
        sections = (
            f"<h2 id={name}x{n}>{name} {n}</h2><p>{generate_text((name, n), 30)}"
            for n in "abcdefgh"
        )
        return f"<article>{''.join(sections)}<div class=box>Tell a friend about us.</div></article>"

    for text in extract_texts(*map(make_page, "abcdefghijklmnop")):
        assert "Tell a friend" not in text and len(text.splitlines()) == 16


@pytest.mark.parametrize("depth", [3, 130, 3_000])
def test_removes_hidden_and_boilerplate_elements_at_any_depth(depth):
    def make_page(page_id: int) -> str:
        title, *paragraphs = make_story(page_id)
        return f"""{"<div>" * depth}<form><nav>Menu {page_id}</nav><h1>{title}</h1>
            <div hidden><div>No</div>Never {page_id}</div><span class=ad>Buy {page_id}</span>
            {"<div>" * page_id}<p>{"<p>".join(paragraphs)}<div class=advert>Sale {page_id}</div>"""

    assert extract_texts(make_page(0), make_page(1)) == [
        "\n".join(make_story(n)) for n in range(2)
    ]


def test_infers_template_from_pages_of_same_host(spark, small_pieces):
    pages = [
        (n, f"http://daily.test/{n}", make_non_semantic_page(n)) for n in range(60)
    ]
    actual = extract_main_text(
        documents(spark, pages, PAGES_SCHEMA), cohort_pages=20
    ).collect()
    assert {row.page_id: row.text for row in actual} == {
        n: "\n".join(make_story(n)) for n in range(60)
    }
    assert min(row.template_blocks for row in actual) == 3
    assert extract_texts(make_non_semantic_page(0)) != ["\n".join(make_story(0))]


def test_removes_boilerplate_by_tag_and_attribute_from_single_page():
    page = """<!DOCTYPE html><title>Tab</title><body class="has-sidebar"><form><header><h1>Site</h1>
        </header><div class="page with-comments"><nav>Menu</nav><div id=cookieNotice>Agree</div>
        <article><header><h1><a href=/x>A &amp; B</a></h1></header><p>One&nbsp;<b>bo</b>ld
        \t&#x4E2D; <span class="ad">Buy <span>it</span> now</span>1 < 2<br>Two<p hidden>No</p>
        <script>"</p>"</script><!-- <p>No</p> --><ul><li>x<li>y <a href="?a>b">z</a> and so on</ul>
        <form><p>Name<input></form><button>Like</button><p>Last
        <section class="comments"><article><p>A reader's long, long reply</p></article></section>
        </article><aside>More</aside></div><footer>Legal</footer></form>"""
    assert extract_texts(page) == [
        "A & B\nOne bold 中 1 < 2\nTwo\nx\ny z and so on\nLast"
    ]


def test_headline_identifies_article_among_long_non_semantic_siblings():
    title, *paragraphs = make_story(0)
    page = f"""<div class="content-sidebar-wrap"><div class=a><div class="post-header"><h1>{title}
        </h1></div><p>{"<p>".join(paragraphs)}</div><div class=b><p>{generate_text("replies", 90)}</div>
        <div class=c>{generate_text("teasers", 40)}</div></div>"""
    assert extract_texts(page) == ["\n".join(make_story(0))]


LAYOUTS = {
    "captioned comments": "<div><h1>{title}</h1>{body}</div><div><h3>2 Comments</h3>{other}</div>",
    "comments within": "<article><h1>{title}</h1>{body}<div><h2>Kommentare:</h2>{other}</article>",
    "article within": "<article><h1>{title}</h1>{body}<div><article>{other}</article></article>",
    "run-together names": "<article><h1>{title}</h1><div id=topadbox>{other}</div>{body}",
    "topics as classes": '<article class="tag-cookies comments-open"><h2>{title}</h2>{body}',
    "split by an advert": "<main><h1>{title}</h1><div id=a>{lead}</div><div id=ad>{other}</div>"
    "<div id=b>{rest}</div></main>",
    "subheading": "<article><h1>{title}</h1><div class=subheader>{lead}</div>{rest}</article>",
    "teaser": "<div id=a><h1>{title}</h1></div><div id=b>{body}</div><div><p>More on {title}</div>",
    "linked quotation": "<article><h1>{title}</h1><div><a href=/>{lead}</a></div>{rest}</article>",
}


@pytest.mark.parametrize("pages", [1, 3, 12])
@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout, pages):
    def make_page(page_id: int) -> str:
        title, *paragraphs = make_story(page_id)
        lead, *rest = (f"<p>{paragraph}</p>" for paragraph in paragraphs)
        rest = "".join(rest)
        boilerplate = f"<p>{generate_text(-page_id - 1, 300)}</p>"
        return layout.format(
            title=title, lead=lead, rest=rest, body=lead + rest, other=boilerplate
        )

    assert extract_texts(*map(make_page, range(pages))) == [
        "\n".join(make_story(n)) for n in range(pages)
    ]


def test_excludes_mostly_static_sidebar():
    def make_page(page_id: int) -> str:
        title, *paragraphs = make_story(page_id)
        return f"""<div class=col><h1>{title}</h1><p>{"<p>".join(paragraphs)}</div>
            <div class=col><p>{generate_text("about us", 40)}<p>Visitor number {page_id}</div>"""

    assert extract_texts(*map(make_page, range(3))) == [
        "\n".join(make_story(n)) for n in range(3)
    ]


@pytest.mark.parametrize(
    "opening",
    [
        "<div><h2>Comment</h2>",
        "<div><p>Welcome</div><h1>Title</h1><div><h2>Comment</h2>",
        "<h1>Title</h1><p>In short<div><p>Advertisement",
    ],
)
def test_keeps_body_that_starts_with_boilerplate_caption(opening):
    _, *paragraphs = make_story(2)
    [text] = extract_texts(f"{opening}<p>{'<p>'.join(paragraphs)}</div>")
    assert text.endswith("\n".join(paragraphs))


@pytest.mark.parametrize("pages", [2, 8])
def test_near_duplicate_pages_keep_shared_paragraphs(pages):
    stories = [[*make_story(1), f"Update {n}"] for n in range(pages)]
    actual = extract_texts(
        *(f"<div>Logo</div><div><p>{'<p>'.join(story)}</div>" for story in stories)
    )
    assert actual == ["\n".join(story) for story in stories]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(MARKUP, max_size=30), min_size=1))
def test_malformed_html_yields_trimmed_non_empty_blocks(page_fragments):
    for text in extract_texts(*map("".join, page_fragments)):
        assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "bare text": "bare text",
        "<p>cut <a href='x": "cut",
        "<div>" * 5_000 + "deep" + "</div>" * 5_000: "deep",
        "<table>" + "<tr><td>a<td>b" * 5_000: "\n".join(["a", "b"] * 5_000),
        f"<p>{LONG_TEXT}": LONG_TEXT,
    }
    urls = [None, "no scheme", None]
    rows = [(n, url, page) for n, page in enumerate(cases) for url in urls]
    pages = documents(spark, rows, PAGES_SCHEMA)

    actual = extract_main_text(
        pages.union(documents(spark, [(None, "a://b", "x")], PAGES_SCHEMA))
    )

    texts = [row.text for row in actual.sort("page_id").collect()]
    assert texts == ["x", *(text for text in cases.values() for _ in urls)]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_query_returns_article_text_blocks(spark):
    expected = []
    for page in table("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:h1|p|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        map(tuple, queries.page_texts(spark, data_dir()).collect())
    ) == sorted(expected)
