"""Tests for main text extraction and site template removal. All sites are synthetic."""

from __future__ import annotations

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import collect_sorted
from wayline.llm.corpus import SCHEMAS
from wayline.llm.html_extraction import extract_main_text
from wayline.llm.html_page import Page
from wayline.llm.jobs import page_texts
from wayline.sources.tables import create_local_dataframe

FRAGMENTS = '<p> </p> <div </div> <a> <nav> <article> <li> <!-- --> <script> = " > < & x \0'.split()


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    df = create_local_dataframe(
        spark,
        [(page_id, *page) for page_id, page in enumerate(pages)],
        SCHEMAS["pages"],
    )
    return [
        text for _, text in collect_sorted(extract_main_text(df), "page_id", "text")
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x41; &bogus; 1 < 2</p>",
            "a &lt; b éA &bogus; 1 < 2",
        ),
        (
            "<h1> One\n\ttwo </h1><p>un<b>bro</b>ken<p>next<br>line",
            "One two\nunbroken\nnext\nline",
        ),
        (
            '<title>t</title><style>p{}</style><SCRIPT>"</p>"</script >a<!-- <p>b -->c<script>open',
            "ac",
        ),
        ("<p title='a>b' data-x=\"<p>\">text</p><img alt=x><![CDATA[x]]>", "text"),
        (
            "<header>h</header><nav>n</nav><p>text<aside>a</aside><form>f</form><footer>f",
            "text",
        ),
        (
            "<div class='x cookie-notice'>c</div><div id=comments><p>c</div><div class=shadow>text</div>",
            "text",
        ),
        (
            "<div role=navigation>n</div><p hidden>h<p style='display: none'>h<p>text",
            "text",
        ),
        (
            "<ul><li><a href=/>Home</a> |<li><a>News</a></ul><ul><li>see <a>this</a><li>that</ul>",
            "see this\nthat",
        ),
        (
            "out<article><header><h1>T</h1></header><p>a<span class=ad>x</span>b</article>out",
            "T\nab",
        ),
        (
            "<body class=sidebar><form><div class=has-sidebar><main>text</main></div></form>rest",
            "text",
        ),
        ("<article>post<article class=comment>reply</article></article>", "post"),
        (
            "<div id=site-header>Site</div><header class=post-header><h1>T</h1></header><p>text",
            "T\ntext",
        ),
        ("<p>out<div role=main><div class=header>T</div>text</div>", "T\ntext"),
        ("<aside><article>teaser</article></aside><div>text</div>", "text"),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></b>d<svg/>e", "a\nb\nc\nde"),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert Page(html).main_text([]) == text


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = Page(" ".join(fragments)).main_text([])
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_parses_deeply_nested_and_unclosed_markup_in_linear_time():
    assert Page("<div><b>" * 50_000 + "deep" + "</i>" * 50_000).main_text([]) == "deep"
    assert Page("text" + '<a b="' * 100_000).main_text([]) == "text"


def test_decodes_numeric_character_references_of_any_length():
    assert (
        Page(f"&#{'0' * 5000}65; &#{'9' * 5000}; &#0;").main_text([])
        == "A \ufffd \ufffd"
    )


def test_removes_unmarked_subtrees_repeated_within_host(spark, as_on_a_cluster):
    def make_page(i: int) -> str:
        return f"<div class=c{i}><div>Our <b>shop</b></div><p>{generate_text(i, 9)}</p></div><p>Call  us</p>"

    urls = [f"HTTPS://user@Big.example:8080/{i}" for i in range(5)] + [
        "http://big.example?x"
    ]
    urls += ["http://small.example/", None, "no url", "no url", "no url"]
    actual = extract_texts(spark, [(url, make_page(i)) for i, url in enumerate(urls)])
    assert actual[:6] == [generate_text(i, 9) for i in range(6)]
    assert actual[6:] == [
        f"Our shop\n{generate_text(i, 9)}\nCall us" for i in range(6, 11)
    ]


def test_removes_small_section_menu_but_keeps_equally_rare_text(spark):
    section = "<div><a>Chess</a> | <a>Go</a></div><p>A shared line</p>"
    actual = extract_texts(
        spark,
        [
            ("http://a.example/", section * (n < 4) + f"<p>{generate_text(n, 9)}")
            for n in range(50)
        ],
    )
    assert actual == [
        "A shared line\n" * (n < 4) + generate_text(n, 9) for n in range(50)
    ]


def test_removes_large_section_notices_despite_low_share_of_host_pages(
    spark, as_on_a_cluster
):
    large_host_url, cases = "http://big.example/", []
    for section, size in enumerate([150, 100, 99]):
        notice = f"Notice of section {section}"
        for body in (generate_text((section, i), 9) for i in range(size)):
            cases.append(
                (
                    large_host_url,
                    f"<div>{notice}</div><p>{body}",
                    body if size >= 100 else f"{notice}\n{body}",
                )
            )
    cases += [
        (large_host_url, f"<p>{generate_text(i, 9)}", generate_text(i, 9))
        for i in range(700)
    ]
    cases += [
        cases[0],
        *[(large_host_url, "<p>The same story", "The same story")] * 120,
        (
            large_host_url,
            "<article><div>Notice of section 0</div>quoted</article>",
            "Notice of section 0\nquoted",
        ),
        ("http://other.example/", cases[0][1], f"Notice of section 0\n{cases[0][2]}"),
        (None, cases[0][1], f"Notice of section 0\n{cases[0][2]}"),
    ]
    assert extract_texts(spark, [(url, html) for url, html, _ in cases]) == [
        text for _, _, text in cases
    ]


def test_removes_sitewide_boilerplate_from_article_but_keeps_shared_passage(spark):
    bodies = [
        f"{generate_text(i, 9)}<p>A famous quote" if i % 2 else generate_text(i, 9)
        for i in range(10)
    ]
    actual = extract_texts(
        spark,
        [
            ("http://a.example/", f"<article><p>{body}<p>Follow us</article>")
            for body in bodies
        ],
    )
    assert actual == [body.replace("<p>", "\n") for body in bodies]


def test_duplicate_pages_are_not_treated_as_template(spark):
    texts = ["The same story"] * 30 + [generate_text(i, 5) for i in range(3)]
    assert (
        extract_texts(
            spark,
            [("http://a.example/", f"<p>{text}</p><p>Imprint</p>") for text in texts],
        )
        == texts
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    rows = [
        (1, "http://a.example/", None),
        (2, None, ""),
        (None, "", "🙂 bare"),
        (3, "u", long_text),
        (3, "u", long_text),
    ]
    result = extract_main_text(
        with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMAS["pages"]))
    )
    expected = [
        (None, "🙂 bare", 6),
        (1, "", 0),
        (2, "", 0),
        (3, long_text, len(long_text)),
        (3, long_text, len(long_text)),
    ]
    assert collect_sorted(result, "page_id", "text", "n_chars") == expected


def test_job_extracts_articles_from_sample_data(spark, data_root):
    expected = []
    for page_id, url, html in read_sample_rows(
        data_root / "sf0.1", "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            html.split("<article>")[1].split("</article>")[0].replace("<b>", ""),
        )
        expected.append(
            (
                page_id,
                url,
                "\n".join(
                    filter(
                        None, (" ".join(unescape(block).split()) for block in blocks)
                    )
                ),
            )
        )
    result = page_texts(spark, str(data_root / "sf0.1"))
    assert collect_sorted(result, "page_id", "url", "text") == sorted(expected)
    assert not result.filter("n_template_elements > 0").isEmpty()


def test_handles_empty_input(spark):
    assert extract_texts(spark, []) == []
