"""Tests for main text extraction, using pages with known article text."""

import html
import re

import pytest

from tests.helpers import read_parquet_rows
from tests.llm.corpora import add_conflicting_columns
from tests.llm.sites import LAYOUTS, make_page
from vialflow.llm.html_extraction import (
    infer_templates,
    build_equivalence_classes,
    extract_main_text,
)
from vialflow.llm.page_articles import extract_article_blocks
from vialflow.llm.page_outline import parse_outline
from vialflow.llm.queries import page_texts

PAGES_SCHEMA = "page_id long, url string, html string"
PAGES_PER_SITE = 30
LAYOUTS_WITH_SEMANTIC_HINTS = (
    "semantic",
    "named divs",
    "columns wrapper",
    "form before comments",
    "state in name",
    "joined names",
    "labelled boxes",
)


def extract_texts(
    spark, pages: list[str], url: str = "http://one.example/"
) -> list[str]:
    df = spark.createDataFrame(
        [(i, url, page) for i, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [row.text for row in sorted(extract_main_text(df).collect())]


@pytest.fixture(scope="module")
def extracted(spark) -> dict:
    rows = [
        (i, f"https://{layout.replace(' ', '-')}.example/{i}", make_page(layout, i)[0])
        for layout in LAYOUTS
        for i in range(PAGES_PER_SITE)
    ]
    return {
        row.url: row
        for row in extract_main_text(
            spark.createDataFrame(rows, PAGES_SCHEMA)
        ).collect()
    }


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(extracted, layout):
    for i in range(PAGES_PER_SITE):
        row = extracted[f"https://{layout.replace(' ', '-')}.example/{i}"]
        assert (row.text, row.by_template) == (make_page(layout, i)[1], True)


@pytest.mark.parametrize("layout", LAYOUTS_WITH_SEMANTIC_HINTS)
def test_page_without_template_uses_semantic_hints(layout):
    for i in range(PAGES_PER_SITE):
        page, article = make_page(layout, i)
        blocks, by_template = extract_article_blocks(parse_outline(page), None)
        assert (" ".join(blocks), by_template) == (article, False)


@pytest.mark.usefixtures("as_if_large")
def test_stored_page_text_matches_article_element(spark, medium_dir):
    expected = {}
    for page in read_parquet_rows(medium_dir, "pages"):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected[page["page_id"]] = page["url"], text, len(text)
    assert {
        row.page_id: row[1:4] for row in page_texts(spark, medium_dir).collect()
    } == expected


def test_tokens_with_same_occurrence_vector_form_equivalence_class(spark):
    pages = [
        "<div>" + "<li><p>x</p>" * n_items + "</div>" + "<h2>News</h2>" * (n_items > 1)
        for n_items in (1, 2, 3)
    ]
    df = spark.createDataFrame(
        [(i, "http://a.example", page) for i, page in enumerate(pages)], PAGES_SCHEMA
    )
    rows = build_equivalence_classes(df).collect()
    classes = [
        sorted((token.kind, token.pages, token.most) for token in row.tokens)
        for row in rows
    ]
    assert sorted(classes) == [
        [("box", 3, 1), ("element", 3, 1)],
        [("element", 3, 3), ("element", 3, 3), ("text", 3, 3)],
        [("heading", 2, 1), ("text", 2, 1)],
    ]


def test_precomputed_template_applies_to_new_pages(spark):
    rows = [
        (i, "//WWW.a.example:80/", make_page("opaque divs", i)[0]) for i in range(20)
    ]
    page, article = make_page("opaque divs", 99)
    new_df = spark.createDataFrame(
        [(99, "https://user@www.a.example?x", page)], PAGES_SCHEMA
    )
    assert (
        extract_main_text(
            new_df, infer_templates(spark.createDataFrame(rows, PAGES_SCHEMA))
        )
        .first()
        .text
        == article
    )


@pytest.mark.parametrize("other", ["no headline", "unlike parts"])
def test_handles_host_with_two_layouts(spark, other):
    pages = [make_page(layout, i) for layout in (other, "semantic") for i in range(15)]
    assert extract_texts(spark, [page for page, _ in pages]) == [
        article for _, article in pages
    ]


@pytest.mark.usefixtures("as_if_large")
def test_infers_template_for_rare_layout_on_large_host(spark, tmp_path):
    pages = [make_page("opaque divs", i) for i in range(20)]
    pages += [make_page("semantic", i) for i in range(1980)]
    df = spark.createDataFrame(
        [(i, "http://a.example/", page) for i, (page, _) in enumerate(pages)],
        PAGES_SCHEMA,
    )
    actual = [
        (row.text, row.by_template) for row in sorted(extract_main_text(df).collect())
    ]
    assert actual == [(article, True) for _, article in pages]

    infer_templates(df).write.parquet(templates_path := str(tmp_path / "templates"))
    page, article = make_page("opaque divs", 99)
    new_df = spark.createDataFrame([(2000, "http://a.example/", page)], PAGES_SCHEMA)
    assert (
        extract_main_text(new_df, spark.read.parquet(templates_path)).first().text
        == article
    )


def test_large_container_on_few_pages_does_not_affect_other_pages(spark):
    pages = [make_page("no headline", i) for i in range(150)]
    outliers = [
        pages[i][0].replace(
            "<body>", f"<body><main>{f'<p>Words of {i}.</p>' * 90}</main>"
        )
        for i in (0, 1)
    ]
    assert extract_texts(spark, [*outliers, *(page for page, _ in pages[2:])])[2:] == [
        text for _, text in pages[2:]
    ]


def test_outlier_page_falls_back_to_single_page_extraction(spark):
    pages = [make_page("no headline", i) for i in range(60)]
    outlier = pages[0][0].replace(
        "<body>", f"<body><main>{'<p>Words of its own.</p>' * 50}</main>"
    )
    assert extract_texts(spark, [outlier, *(page for page, _ in pages)])[0] == " ".join(
        ["Words of its own."] * 50
    )


def test_page_missing_main_slot_returns_empty_text(spark):
    pages = [make_page("no headline", i) for i in range(15)]
    no_article = re.sub('<div class="d">.*?</div>', "", pages[0][0], flags=re.DOTALL)
    assert extract_texts(spark, [*(page for page, _ in pages), no_article]) == [
        *(article for _, article in pages),
        "",
    ]


def test_duplicate_pages_and_shared_passages_are_not_treated_as_boilerplate(spark):
    page, article = make_page("semantic", 3)
    assert extract_texts(spark, [page] * 10) == [article] * 10
    bodies = [
        f"<h1>Story {i}</h1><p>Own words {i}.</p>"
        + "<p>A famous line.</p>" * (i % 4 > 0)
        for i in range(20)
    ]
    expected = [
        f"Story {i} Own words {i}." + " A famous line." * (i % 4 > 0) for i in range(20)
    ]
    assert (
        extract_texts(spark, [f"<article>{body}</article>" for body in bodies])
        == expected
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("plain text", ["plain text"]),
        (
            "<p>a &amp;amp; &lt;b&gt; &eacute;&#233;&#xE9;&nbsp; 1 < 2</p>",
            ["a &amp; <b> ééé 1 < 2"],
        ),
        (
            "<p>in<b>line</b><br>next<p>unclosed <i>tags",
            ["inline", "next", "unclosed tags"],
        ),
        ("<p title='a > b'>x<!-- <p>no</p> -->y</p><!-- never closed <p>z", ["xy"]),
        (
            "<p>x</p><SCRIPT>'<p>no</p>'</Script ><p hidden>no</p><p style='display: none'>no</p><style>no",
            ["x"],
        ),
        (
            "</div></p><p>x<button>no</button><svg><text>no</text></svg></p><a href='cut off",
            ["x"],
        ),
        ("<h2>Mismatched</h3><p>x</p>", ["Mismatched", "x"]),
        ("<nav>only a menu</nav>", []),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("&#" + "9" * 6000 + "; &#" + "0" * 6000 + "65;", ["\ufffd A"]),
        ("".join(f'<div id="line{i}">x</div>' for i in range(5000)), ["x"] * 5000),
        (
            "<title>Top</title><my-app class=nav-open><div class=sidebar-left><h2>Top</h2><p>x",
            ["Top", "x"],
        ),
        (
            "<h1>Comments</h1><p>x<h2>Related work</h2><p class=subhead>y",
            ["Comments", "x", "Related work", "y"],
        ),
    ],
    ids=range(13),
)
def test_handles_malformed_and_unusual_markup(page, blocks):
    assert extract_article_blocks(parse_outline(page), None)[0] == blocks


@pytest.mark.parametrize("opening", ["<div>", '<div class="para">'])
def test_removes_boilerplate_after_many_unclosed_elements(opening):
    # The malformed page is synthetic test data.
    lines = [f"Paragraph {i} of the story." for i in range(1000)]
    trailer = '<nav>Home</nav><p hidden>Unseen</p><div class="comments">Nice</div><p>The end.</p><footer>Us</footer>'
    page = f"<h1>Top</h1>{''.join(opening + line for line in lines)}{trailer}"
    assert extract_article_blocks(parse_outline(page), None)[0] == [
        "Top",
        *lines,
        "The end.",
    ]


def test_extraction_continues_after_deeply_nested_elements():
    nested_divs = "<div>" * 300 + "Deep." + "</div>" * 300
    intro = "The story begins with a long first paragraph."
    page = f'<div class="post"><h1>Top</h1><p>{intro}</p>{nested_divs}<p>The end.</p></div><footer>Us</footer>'
    assert extract_article_blocks(parse_outline(page), None)[0] == [
        "Top",
        intro,
        "Deep.",
        "The end.",
    ]


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + "<p>ten chars\U0001f600</p>" * 30_000 + "</article>"
    duplicate_row = (3, "http://a.example/", "<p>twice</p>")
    rows = [
        (1, None, "<p>no url</p>"),
        (2, "http://a.example/", None),
        duplicate_row,
        duplicate_row,
    ]
    rows += [(None, "junk", ""), (4, "", long_page)]
    pages = add_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "host template text n_chars blocks"
    )
    actual = sorted(
        (row.page_id or 0, row.text[:10], row.n_chars)
        for row in extract_main_text(pages).collect()
    )
    assert actual.pop() == (4, "ten chars\U0001f600", 329_999)
    assert actual == [(0, "", 0), (1, "no url", 6), (2, "", 0), *[(3, "twice", 5)] * 2]
    assert extract_main_text(pages.limit(0)).collect() == []
