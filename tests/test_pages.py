from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import DAY, DEFAULT_TIMESTAMP
from tests.comparing import assert_same_rows, collect_sorted_rows
from tillstar.operators import expand
from tillstar.plans.social import queries
from tillstar.plans.social.pages import (
    SEARCH_RESULTS_LAYOUT,
    SEE_MORE_MARKERS,
    PostLayout,
    search_page_posts,
)
from tillstar.schemas import SEARCH_PAGES
from tillstar.session import create_small_dataframe
from tillstar.sources import markup
from tillstar.sources.markup import Selector
from tillstar.sources.pages import explode_elements
from tillstar.streaming.queries import stream_keyword_posts

HTML_FRAGMENTS = [
    *[
        "<p>",
        "</p>",
        "</P >",
        "<p/>",
        "<P CLASS=a>",
        "<p\nclass = 'b a' />",
        '<p title="x > class=a" class="&#97;">',
    ],
    *[
        '<p data-class="a" href=/x/>',
        "<B>",
        "</b>",
        "<br>",
        "</br>",
        "<!--<p>-->",
        "<!DOCTYPE html>",
        "<?x?>",
    ],
    *[
        "<script>'</p><p>'</script>",
        '<STYLE a=">">p</style >',
        "x",
        " ",
        "\n",
        "&lt;",
        "&nbsp;",
        "& ",
        "<3",
        ">",
    ],
]


class Node(NamedTuple):
    """A DOM node built with Python's HTML parser, used as a reference for the library's single-pass parser."""

    tag: str
    classes: list[str]
    children: list

    def find(self, selector: Selector) -> Iterator["Node"]:
        required = (selector.classes or "").split()
        for child in self.children:
            if isinstance(child, Node):
                has_classes = (
                    required == child.classes
                    if len(required) > 1
                    else set(required) <= set(child.classes)
                )
                if child.tag == selector.tag and has_classes:
                    yield child
                yield from child.find(selector)

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def first_text(self) -> str | None:
        return next((child for child in self.children if isinstance(child, str)), None)

    def fields(self, selectors: dict[str, Selector]) -> list[str]:
        return [
            next((match.text() for match in self.find(selector)), "")
            for selector in selectors.values()
        ]


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack, self.text = [Node("", [], [])], ""

    def handle_data(self, data):
        if self.stack[-1].tag not in ("script", "style"):
            self.text += data

    def handle_comment(self, data):
        text, self.text = self.text, ""
        if text:
            self.stack[-1].children.append(
                text if text.strip(" \t\r\n\f") else "\n" if "\n" in text else " "
            )

    handle_decl = handle_pi = handle_comment

    def handle_starttag(self, tag, attrs):
        self.handle_comment("")
        node = Node(tag, (dict(attrs).get("class") or "").split(), [])
        self.stack[-1].children.append(node)
        if tag not in ("br", "img", "input", "meta"):
            self.stack.append(node)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        self.handle_comment("")
        if tag in [node.tag for node in self.stack]:
            while self.stack.pop().tag != tag:
                pass


def parse_tree(page: str | None) -> Node:
    builder = TreeBuilder()
    builder.feed(f"{page or ''}<!-- end -->")
    return builder.stack[0]


def matches(
    data_dir: str, table: str, selector: Selector
) -> Iterator[tuple[dict, int, Node]]:
    for page in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
        for index, node in enumerate(parse_tree(page["html"]).find(selector)):
            yield page, index, node


@pytest.mark.parametrize(
    ("page", "values"),
    [
        ('<div class="p q"><div class="c">a <b>b</b> &amp; ค</div></div>', ["a b & ค"]),
        (
            '<DIV class=" p  q"><div class="c">1</div><div class="c">2</div></div>',
            ["1"],
        ),
        ('<div class="p q"><div class="z c">x<div>y</div>z</div></div>', ["xyz"]),
        ('<div class="p q"></div><div class="c">outside</div>', [""]),
        ('<div class="q p"></div><div class="p q r"></div><div class="P q"></div>', []),
        (
            '<div class="p q"><div class="p q"><div class="c">n</div></div></div>',
            ["n", "n"],
        ),
        ('<div class="p q"><div class="c">a<!-- x --><script>s</script><br>b', ["ab"]),
        ('<div class="p q"><div class="c"> \n <i>a</i>\t\t</em>1 < 2', ["\na 1 < 2"]),
        ('<!-- <div class="p q"> --><script><div class="p q"></script>', []),
        (
            '<![oops]><div class="p q"><div class="c">&#' + "9" * 5000 + ";!",
            ["\N{REPLACEMENT CHARACTER}!"],
        ),
        ("", []),
        (None, []),
    ],
    ids=lambda value: str(value)[:40],
)
def test_records(page, values):
    assert list(
        markup.records(page, Selector("div", "p q"), [Selector("div", "c")])
    ) == list(enumerate(values))


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=10),
    st.sampled_from([Selector("p"), Selector("p", "a")]),
)
def test_elements_match_reference_parser_on_malformed_html(tokens, selector):
    page = "".join(tokens)
    expected = [
        (index, node.text(), node.first_text())
        for index, node in enumerate(parse_tree(page).find(selector))
    ]
    assert list(markup.elements(page, selector)) == expected


@settings(database=None, deadline=None)
@given(st.text("<>![]-/&#;x1p=\"' ?"))
def test_parser_does_not_raise_on_arbitrary_input(page):
    list(markup.elements(page, Selector("p")))


def test_explode_elements_preserves_page_id_across_batches(spark, monkeypatch):
    monkeypatch.setattr(expand, "BATCH_ROWS", 3)
    pages = create_small_dataframe(
        spark, [(n, f"<p>{n}</p>" * n) for n in range(30)], "page_id int, html string"
    )
    expected = [
        (page_id, index, str(page_id))
        for page_id in range(30)
        for index in range(page_id)
    ]
    assert (
        collect_sorted_rows(explode_elements(pages, Selector("p")).drop("first_text"))
        == expected
    )


def test_extracts_posts_from_search_pages(spark, small_dir):
    post_matches = list(matches(small_dir, "search_pages", SEARCH_RESULTS_LAYOUT.post))
    posts = [
        (page["page_id"], index, *node.fields(SEARCH_RESULTS_LAYOUT.fields))
        for page, index, node in post_matches
    ]
    assert_same_rows(queries.extract_posts(spark, small_dir), posts)
    assert_same_rows(
        queries.distinct_created_labels(spark, small_dir), {post[-1:] for post in posts}
    )

    pages = {
        page["page_id"]: page
        for page in pq.read_table(f"{small_dir}/search_pages.parquet").to_pylist()
    }
    counts = [
        (page_id, page["url"], sum(post[0] == page_id for post in posts))
        for page_id, page in pages.items()
    ]
    assert_same_rows(queries.count_posts(spark, small_dir), counts)
    captions = [
        (page_id, index, pages[page_id]["captured_at"], caption)
        for page_id, index, caption, *_ in posts
    ]
    assert_same_rows(
        stream_keyword_posts(spark, small_dir),
        [row for row in captions if "velquo" in row[-1].lower()],
    )


def test_search_page_posts_parses_all_date_label_formats(spark):
    fields = {
        "caption": Selector("p"),
        "influencer": Selector("a"),
        "created": Selector("i"),
    }
    layout = PostLayout(Selector("li"), fields)
    labels = ["2024-03-05", "5 มีนาคม 2567", "13h", "12h", "2d", "2024-02-30", ""]
    page = "".join(
        f"<li><p>#ACME</p><i>{label}</i></li><li><p>other</p><i>{label}</i></li>"
        for label in labels
    )
    pages = create_small_dataframe(
        spark,
        [(1, None, DEFAULT_TIMESTAMP, page), (2, None, DEFAULT_TIMESTAMP, None)],
        SEARCH_PAGES,
    )
    assert collect_sorted_rows(search_page_posts(pages, "acme", DAY, DAY, layout)) == [
        (1, n, DAY, "", "#ACME") for n in (0, 2, 4)
    ]


def test_finds_truncated_posts(spark, small_dir):
    span_matches = matches(small_dir, "search_pages", Selector("span"))
    spans = [
        (page["page_id"], index, node.first_text())
        for page, index, node in span_matches
    ]
    buttons = [
        span
        for span in spans
        if any(marker in (span[2] or "") for marker in SEE_MORE_MARKERS)
    ]
    assert_same_rows(queries.find_truncated(spark, small_dir), buttons)


def test_extracts_elements_and_records_from_generic_pages(spark, small_dir):
    paragraphs = matches(small_dir, "pages", queries.PARAGRAPH)
    expected = [
        (page["page_id"], index, node.text(), node.first_text())
        for page, index, node in paragraphs
    ]
    assert_same_rows(queries.explode_elements(spark, small_dir), expected)
    bodies = matches(small_dir, "pages", queries.ARTICLE_BODY)
    expected = [
        (page["page_id"], index, *node.fields(queries.ARTICLE_FIELDS))
        for page, index, node in bodies
    ]
    assert_same_rows(queries.extract_records(spark, small_dir), expected)
