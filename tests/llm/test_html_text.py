import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecraft.llm import html_text, jobs
from tablecraft.llm.html_text import extract_main_text, main_text, surge_and_dive
from tests.llm.support import random_words, run_sql, text, with_conflicting_columns
from tests.support import assert_rows, make_df

FIRST = text(random_words(1, 50))
SECOND = text(random_words(2, 40))
CLUTTER = text(random_words(3, 12))
MENU = "<ul>" + '<li><a href="/x">A rather long entry of a menu</a>' * 30 + "</ul>"
BODY = f"<h1>Title</h1><p>{FIRST}<p>Short.</p><p>{SECOND}</p><p>End"
H2_BODY = BODY.replace("h1>", "h2>")
ARTICLE = f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd"

LAYOUTS = {
    "bare": BODY,
    "named parts": f"""
        <html><head><title>{CLUTTER}</title><style>p {{}}</style></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav>{MENU}</nav><div id="cookieNotice"><p>{FIRST * 3}</p></div>
        <div class="content with-sidebar">{BODY}</div><aside>{SECOND}</aside>
        <section class="comments"><article><p>{FIRST * 9}</p></article></section>
        <form><label>{CLUTTER}</label></form><footer>{CLUTTER}</footer>""",
    "nameless parts": f"""
        <div class="a1">{MENU}</div><div class="a2">{CLUTTER}</div><div class="a3">{BODY}</div>
        <div class="a4"><p>{CLUTTER}</p><p>{CLUTTER}</p></div><div class="a5">{CLUTTER}</div>""",
    "plain divisions": f"<div>{MENU}</div><div>{CLUTTER}</div><div>{BODY}</div><div><p>{CLUTTER}</p></div>",
    "longer nameless comments": f'<div class="a1">{BODY}</div><div class="a2">{f"<p>{CLUTTER}" * 20}</div>',
    "headline apart": f'<div class="a1"><h1>Title</h1></div><div class="a2">{BODY.partition("</h1>")[2]}</div>',
    "misleading name": f'<div class="page sidebar-left"><div class="sidebar">{CLUTTER}</div>{BODY}</div>',
    "dips": f"""
        <div class="a1">{CLUTTER}</div><div class="a2"><h1>Title</h1><p>{FIRST}</p>{MENU}
        <table><tr><td>Short.</td><td>{SECOND}</td></tr></table>{MENU}<p>End</div><div class="a3">{CLUTTER}</div>""",
    "table": f"<table><tr><td>{MENU}{CLUTTER}<td>{BODY}<td><p>{CLUTTER}</p></table>",
    "wrapped in a form": f"<form>{CLUTTER}<article>{BODY}</article></form>",
    "interrupted": f"""
        <div>{FIRST * 5}</div><article><header><h1>Title</h1>by someone</header><div><div><p>{FIRST}</p></div></div>
        <div class="ad-slot">{CLUTTER}</div><p>Short.</p><p hidden>{CLUTTER}</p><blockquote>{SECOND}</blockquote>
        <script>document.write("</p></article>")</script><!-- <p>{CLUTTER}</p> --><p>End</article>
        <article>{CLUTTER}</article>""",
    "a division per paragraph": f"""
        <div class="a1">{CLUTTER}</div>
        <div class="a2">{"".join(f"<div>{line}</div>" for line in ARTICLE.splitlines())}</div>""",
    "teaser after the main part": f"<main>{BODY}</main><article><p>{CLUTTER}</p></article>",
    "teaser in the main part": f"<main>{BODY}<article><p>{CLUTTER}</p></article></main>",
    "teaser before a division": f"<article><h1>Other</h1><p>{CLUTTER}</p></article><div>{BODY}</div>",
    "comments as articles": f"<div>{BODY}</div><div>{f'<article><p>{SECOND}</p></article>' * 9}</div>",
    "story outside the main part": f"<main><p>{CLUTTER}</p></main><div>{BODY}</div>",
    "article amid the story": f"<h1>Title</h1><p>{FIRST}<p>Short.</p><article><p>{SECOND}</p></article><p>End",
    "loose text around the article": f"<p>{CLUTTER}</p><article>{BODY}</article><p>{CLUTTER}</p>",
    "sections named like furniture": f"""
        <article><h1>Title</h1><section id="binary-search"><p>{FIRST}<p><span class="hljs-comment">Short.</span>
        </section><section id="social-history"><p>{SECOND}<p>End</section></article>""",
    "such sections in the main part": f"""
        <main><h1>Title</h1><section id="intro"><p>{FIRST}<p>Short.</section>
        <section id="binary-search"><p>{SECOND}<p>End</section></main><footer>{CLUTTER}</footer>""",
    "article named like furniture": f'<article class="post comments-open">{H2_BODY}</article><aside>{FIRST}</aside>',
    "nothing but a form": f"<form><nav>{CLUTTER}</nav><div>{H2_BODY}</div><footer>{CLUTTER}</footer></form>",
    "lead in the header": f"<article><header><h2>Title</h2><p>{FIRST}</header><p>Short.<p>{SECOND}<p>End</article>",
    "comments at the end of the article": f'<article>{BODY}<div id="comments"><p>{FIRST * 9}</div></article>',
}


@pytest.mark.parametrize("page", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_article_from_each_layout(page):
    assert extract_main_text(page) == ARTICLE


@pytest.mark.parametrize("page", LAYOUTS.values(), ids=LAYOUTS)
def test_deeply_nested_wrappers_do_not_affect_extraction(page):
    assert extract_main_text("<div>" * 500 + page) == ARTICLE


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(1, 200), min_size=1, max_size=6), min_size=1, max_size=6
    )
)
def test_non_semantic_section_selection_matches_naive_sliding_window(sections):
    page = "".join(
        f'<div class="p{i}">{"".join("<p>" + "x" * n for n in section)}</div>'
        for i, section in enumerate(sections)
    )
    lengths = [
        (i, length)
        for i, section in enumerate(sections)
        for length in [0, 0, 0, *section]
    ]
    window_sums = [
        (i, sum(length for _, length in lengths[pos : pos + 3]))
        for pos, (i, _) in enumerate(lengths)
    ]
    sums_by_section = [
        [total for i, total in window_sums if i == section_index]
        for section_index in range(len(sections))
    ]
    best_total, best_peak = max((sum(sums), max(sums)) for sums in sums_by_section)
    selected = [
        i
        for i, sums in enumerate(sums_by_section)
        if sum(sums) >= 0.6 * best_total and max(sums) >= 0.6 * best_peak
    ]
    assert extract_main_text(page).split() == [
        "x" * length
        for section in sections[selected[0] : selected[-1] + 1]
        for length in section
    ]


def test_disabling_surge_and_dive_leaves_boilerplate_in_sample_pages(
    sample_dir, monkeypatch
):
    articles_by_page = {
        page: extract_main_text(page)
        for (page,) in run_sql(sample_dir, "SELECT html FROM pages")[1]
    }
    monkeypatch.setattr(
        html_text, "surge_and_dive", lambda weights, _: (0, len(weights))
    )
    assert all(
        len(extract_main_text(page)) > len(article)
        for page, article in articles_by_page.items()
        if article
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p> a &amp;amp; <b>b</b>old&nbsp;&#233;\n\t&lt;p&gt; 1 < 2 </P>",
            "a &amp; bold é <p> 1 < 2",
        ),
        (
            '<p title="a > b">one<BR/>two <a href=/x/>linked</a> words</p>',
            "one\ntwo linked words",
        ),
        ("<p>kept</p><script>never closed <p>lost", "kept"),
        ("<p>kept</p><!-- never closed <p>lost", "kept"),
        ('</div></b><p>kept</p><img src="cut off', "kept"),
        (f'<nav>{MENU}</nav><div class="ad">{CLUTTER}</div><article> </article>', ""),
        (MENU, ""),
        (
            f'<article><p>one</p><p><a href="/x">a link</a></p><p>two</p>{MENU}</article>',
            "one\na link\ntwo",
        ),
        (
            '<div class="post-header"><h1>Title</h1>by someone</div><p>text</p>',
            "Title\ntext",
        ),
    ],
)
def test_handles_entities_whitespace_and_malformed_html(page, expected):
    assert extract_main_text(page) == expected


def test_selected_range_spans_first_to_last_dense_region():
    weights = [9, 0, 0, 0, 2, 90, 0, 1, 0, 0, 0, 5, 0, 0, 0, 80, 3, 0, 0, 0, 20]
    start, end = surge_and_dive(weights)
    assert [weight for weight in weights[start:end] if weight] == [2, 90, 1, 5, 80, 3]


def test_surge_share_controls_inclusion_of_text_outside_article():
    page = f"<article><p>{FIRST}</p></article><div><p>{SECOND}</p></div>"
    assert extract_main_text(page, surge_share=0.9) == FIRST
    assert extract_main_text(page, surge_share=0.3) == f"{FIRST}\n{SECOND}"


def test_keeps_equal_length_text_and_lead_outside_article():
    assert (
        extract_main_text(f"<div>{FIRST}</div><article>{FIRST}</article>")
        == f"{FIRST}\n{FIRST}"
    )
    assert (
        extract_main_text(f"<h1>Title</h1><p>{CLUTTER}</p><article>{FIRST}</article>")
        == f"Title\n{CLUTTER}\n{FIRST}"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "<div",
                "<p>",
                "</p>",
                "<nav>",
                "<!--",
                '="',
                "&#",
                "x",
                " ",
                "\n",
            ]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_normalized_lines(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_main_text("".join(fragments)).splitlines()
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<b>", "</i>", '<a b="', "<a b='\"", "<!", "<p><b>x", "&#" + "9" * 5000],
)
def test_pathological_html_does_not_fail_or_take_quadratic_time(unit):
    assert len(extract_main_text(unit * (300_000 // len(unit)))) < 300_000


def test_handles_null_duplicate_and_very_long_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, BODY),
        (None, BODY),
        (3, f"<p>{FIRST}</p>" * 5000),
    ]
    pages = with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, html string")
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, ARTICLE),
        (None, ARTICLE),
        (3, "\n".join([FIRST] * 5000)),
    ]
    assert_rows(pages.select("page_id", main_text("html")), expected)
    assert pages.limit(0).select(main_text("html")).collect() == []


def test_job_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    _, pages = run_sql(sample_dir, "SELECT page_id, url, html FROM pages")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows(jobs.page_texts(spark, sample_dir), expected)
