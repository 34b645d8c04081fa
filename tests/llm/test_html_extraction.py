"""Tests for main text extraction from synthetic layouts, malformed HTML and sample pages."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from songmart.llm import html_extraction
from songmart.llm.html_extraction import extract_main_text, main_text
from songmart.llm.queries import page_texts, read_table
from tests.llm.corpus import table, with_conflicting_columns
from tests.support.shops import rows_of

PAGE_SCHEMA = "page_id long, url string, html string"

ARTICLE_LINES = [
    f"Part {n} tells of the harbour, its boats, and the weather. It ends."
    for n in range(5)
]
ARTICLE_HTML = "".join(f"<p>{line}</p>" for line in ARTICLE_LINES)
LINKS_HTML = (
    "<ul>" + "<li><a href='/'>Another story, well worth reading.</a>" * 12 + "</ul>"
)
COMMENTS_HTML = (
    "<div><p>I disagree, strongly. Here is why, at length, and once more.</p></div>"
    * 20
)
MARKUP_PARTS = [" ", *"< > </ <! <![ -- p div li td a script h1 & # ; = ' x".split()]


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{LINKS_HTML}</nav><article><h1>Title</h1>{ARTICLE_HTML}</article><footer>All ours.</footer>",
        f"<div class=a>{LINKS_HTML}</div><div class=b>Buy now, today!</div>"
        f"<div class=c><h1>Title</h1>{ARTICLE_HTML}</div><div class=d>All ours.</div>",
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header>"
        f"<div class=body>{ARTICLE_HTML}</div>{LINKS_HTML}</article><section>{COMMENTS_HTML}</section>",
        f"<form><div class='page with-sidebar'><div id=post><h1>Title</h1>{ARTICLE_HTML}"
        f"<div id=userComments>{COMMENTS_HTML}</div></div><div class=sidebar>{ARTICLE_HTML}</div></div></form>",
        f"<title>Tab</title><script>let p = '<p>Code.</p>'</script><h1>Title</h1>{ARTICLE_HTML}"
        "<p hidden>Unseen.</p><form><p>Your name, please.</p></form><!-- <p>Old.</p> -->",
        f"<table><tr><td>{LINKS_HTML}<td><h1>Title</h1>{ARTICLE_HTML}</table>",
    ],
    ids=["semantic", "unnamed", "comments", "wrapped", "flat", "table"],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page).split("\n") == ["Title", *ARTICLE_LINES]


@pytest.mark.parametrize(
    "page",
    [
        f"<article class='post tag-social has-comments'>{ARTICLE_HTML}</article>",
        f"<div class='page with-sidebar'><div>{ARTICLE_HTML}</div><div class=sidebar>{ARTICLE_HTML}</div></div>",
        f"<article>{ARTICLE_HTML}<section><article>{COMMENTS_HTML}</article></section></article>",
        f"<div>{ARTICLE_HTML}</div><ol class=commentlist><li>{COMMENTS_HTML}</ol><div role=dialog>{ARTICLE_HTML}</div>",
        "<div><a href=/>Home</a> <a href=/>News</a></div>"
        + ARTICLE_HTML.replace("p>", "div>"),
        ARTICLE_HTML.replace(
            "</p>", " <span class=ad>Buy now!</span></p><label>Your name</label>"
        ),
    ],
    ids=["tagged", "no headline", "nested articles", "named", "link bar", "inline"],
)
def test_extracts_full_article_without_boilerplate(page):
    assert main_text(page).split("\n") == ARTICLE_LINES


@pytest.mark.parametrize(
    "page, stories",
    [
        (
            f"<article><h1>Title</h1>{ARTICLE_HTML}<section id=related-work>{ARTICLE_HTML}</section></article>",
            2,
        ),
        (
            f"<article><h1>Title</h1>{ARTICLE_HTML}<div class=notice>{ARTICLE_HTML}</div></article>",
            2,
        ),
        (
            f"<h1>Title</h1><div class='widget Blog'>{ARTICLE_HTML}<div id=comments>{COMMENTS_HTML}</div>",
            1,
        ),
        (f"<h1>Title</h1><div class=content-sidebar>{ARTICLE_HTML}</div>", 1),
    ],
    ids=["section", "notice", "widget", "wrapper"],
)
def test_text_ratios_override_misleading_class_or_id(page, stories):
    assert main_text(page).split("\n") == ["Title", *ARTICLE_LINES * stories]


def test_excludes_boilerplate_by_class_or_id_with_or_without_article():
    asides = "<div class=ad>Buy now, today!</div><p class=share>Share this</p>"
    page = f"<article>{ARTICLE_HTML}{asides}<section id=comments>{COMMENTS_HTML}</section></article>"
    assert main_text(page).split("\n") == ARTICLE_LINES
    assert main_text(f"<nav>{LINKS_HTML}</nav>{asides}<footer>All ours.</footer>") == ""


def test_text_ratios_extract_sample_articles_without_boilerplate_hints(
    training_dir, monkeypatch
):
    pages = pq.read_table(f"{training_dir}/pages.parquet")["html"].to_pylist()
    articles = list(map(main_text, pages))
    for hint_attr in ("_ASIDE_TAGS", "_ASIDE_NAMES", "_DOUBTFUL_NAMES"):
        monkeypatch.setattr(html_extraction, hint_attr, frozenset())
    assert list(map(main_text, pages)) == articles


@pytest.mark.parametrize("unfinished", ["<a ", "<!-- >", "</p ", "<?", "<a b='"])
def test_drops_unterminated_markup_within_time_limit(unfinished):
    start = time.monotonic()
    assert main_text(ARTICLE_HTML + unfinished * 30_000).split("\n") == ARTICLE_LINES
    assert time.monotonic() - start < 5


def test_preserves_trailing_text():
    assert [main_text(page) for page in ("<p>R&D", "<p>1 < 2 <")] == ["R&D", "1 < 2 <"]


def test_preserves_short_blocks_between_paragraphs():
    items = "".join(f"<li>item {i}" for i in range(30))
    page = f"<div>{ARTICLE_HTML}<h2>Part two</h2><ul>{items}</ul><blockquote>So</blockquote>{ARTICLE_HTML}</div>"
    short_blocks = ["Part two", *(f"item {i}" for i in range(30)), "So"]
    assert main_text(page).split("\n") == [
        *ARTICLE_LINES,
        *short_blocks,
        *ARTICLE_LINES,
    ]


def test_preserves_short_article_sections():
    items = "<li>item" * 9
    page = (
        f"<article><div class=lead>Lead</div><section id=one>{ARTICLE_HTML}</section><section id=two>"
        f"<ul>{items}</ul><h2 id=related-work>End</h2></section></article><div>Next, please.</div>"
    )
    assert main_text(page).split("\n") == ["Lead", *ARTICLE_LINES, *["item"] * 9, "End"]


def test_keeps_heading_outside_article_body_and_drops_adjacent_boilerplate():
    page = f"<div>Buy now!</div><h1>Title</h1><div class=text>{ARTICLE_HTML}</div>"
    assert main_text(page).split("\n") == ["Title", *ARTICLE_LINES]


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> Fish&nbsp;&amp;\n\t<b>ch</b>ips &lt;i&gt; &#x1F3B5;&amp;lt; <p><b>Open<br><p>Next"
    assert main_text(page) == "Fish & chips <i> \U0001f3b5&lt;\nOpen\nNext"


@pytest.mark.parametrize(
    "page", ["", " ", "<html><body></body></html>", f"<div>{LINKS_HTML}</div>"]
)
def test_page_without_article_returns_empty_string(page):
    assert main_text(page) == ""


def test_parses_large_and_deeply_nested_pages_without_truncation():
    assert main_text(ARTICLE_HTML * 4000).count("\n") == 5 * 4000 - 1
    assert main_text("<div>" * 20_000 + "Deep." + "</span>" * 20_000) == "Deep."
    assert main_text("<![odd]><p>a &#" + "9" * 5000 + ";") == "a \ufffd"


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(MARKUP_PARTS)))
def test_arbitrary_markup_yields_nonempty_normalized_lines(parts):
    text = main_text("".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_nulls_duplicates_and_extra_columns(spark):
    rows = [
        (1, None, None),
        (2, "u", "<p>Hi</p>"),
        (2, "u", "<p>Hi</p>"),
        (None, "v", "plain"),
    ]
    pages = with_conflicting_columns(table(spark, rows, PAGE_SCHEMA)).withColumnRenamed(
        "size", "text"
    )
    actual = rows_of(extract_main_text(pages).select("page_id", "text", "row"))
    assert actual == [
        (None, "plain", "row"),
        (1, "", "row"),
        (2, "Hi", "row"),
        (2, "Hi", "row"),
    ]
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, training_dir):
    pages = read_table(spark, training_dir, "pages")
    rows = page_texts(spark, training_dir).join(pages.drop("url"), "page_id").collect()
    assert len(rows) == pages.count()
    for row in rows:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        blocks = filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        assert (row.text, row.n_chars) == ("\n".join(blocks), len(row.text))
