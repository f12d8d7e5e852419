"""Tests for per-host wrapper induction and boilerplate-free article extraction."""

import html
import re
from functools import reduce

import pytest
from pyspark.sql.functions import lit

from feedloom.llm import queries
from feedloom.llm.articles import extract_article_text
from feedloom.llm.html_tree import parse
from feedloom.llm.main_texts import extract_main_texts, infer_wrappers
from feedloom.llm.wrappers import Term
from feedloom.sources.tables import create_small_df
from tests.building import collect_sorted_rows
from tests.llm.texts import read_column_by_id, generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic site templates.
SEMANTIC_TEMPLATE = """<header><h1>Site</h1></header><div id="cookieBar">We use cookies.</div>
<div class="wrap has-sidebar"><main><article><header><h1>{title}</h1></header>{body}
<div class="ad-slot">{advert}</div><form><label>Mail</label><input></form></article>
<section id="comments">{comments}</section></main><aside>{advert}</aside></div>
<footer>Foot</footer>"""
PLAIN_DIV_TEMPLATE = """<div><a href="/">Home</a> <a href="/n">{advert}</a></div><div>{about}</div>
<div><h1>{title}</h1>{body}<p>Tell your friends.</p></div>
<div>{comments}</div><div>{advert}</div>"""
TABLE_TEMPLATE = """<table><tr><td class="c1">{about}<td class="k7"><h1>{title}</h1>
<div class="x9">{body}</div><div class="zz">{advert}</div></table>"""

# Synthetic layouts in which the parts of an article are not siblings under a single element.
SPLIT_CONTENT_TEMPLATES = {
    "lead": "<div class=a><h1>{0}</h1><div class=b>{1}</div><div class=c><p>{2}<p>{3}</div></div>",
    "advert_early": """<div class=a><h1>{0}</h1><div class=b><p>{1}</div><div class=ad>{4}</div>
        <div class=b><p>{2}<p>{3}</div></div>""",
    "advert_late": """<div class=a><h1>{0}</h1><div class=b><p>{1}<p>{2}</div>
        <div class=ad>{4}</div><div class=b><p>{3}</div></div>""",
    "sections": """<main><h1>{0}</h1><section id=one><p>{1}</section>
        <section id=two><p>{2}</section><section id=end><p>{3}</section></main>""",
    "header": "<div class=a><header><h1>{0}</h1></header><div><p>{1}<p>{2}<p>{3}</div></div>",
    "named_header": """<div class=a><div class=entry-header><h1>{0}</h1></div>
        <div><p>{1}<p>{2}<p>{3}</div></div>""",
    "second_level": "<div class=a><h2>{0}</h2><div class=c><p>{1}<p>{2}<p>{3}</div></div>",
    "inner_articles": """<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}
        <section><article><b>Ann</b><p>{4}</article></section></article>""",
    "has_sidebar": """<div class=has-sidebar><div class=a><h1>{0}</h1>
        <div>{1}<br>{2}<br>{3}</div></div><div class=sidebar>{4}</div></div>""",
    "tagged": '<article class="tag-cookies comments-open"><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article>',
}


def render_page(template, page_id):
    paragraphs = [generate_text(100 * page_id + n, 50) for n in range(page_id % 4 + 1)]
    comments = (
        f"<div><h4>Reader</h4><p>{generate_text(page_id - 50 * n, 20)}</div>"
        for n in range(3)
    )
    page = template.format(
        title=f"Title {page_id}",
        body="".join(f"<p>{paragraph}" for paragraph in paragraphs),
        advert=generate_text(7000 + page_id, 6),
        about=generate_text(8000, 400),
        comments="".join(comments),
    )
    return page, " ".join([f"Title {page_id}", *paragraphs])


def induce_wrapper(*pages):
    def merge_wrappers(wrapper, other):
        wrapper.generalize(other)
        return Term.from_json(wrapper.to_json())

    return reduce(merge_wrappers, (Term.of(parse(page)) for page in pages))


def test_query_extracts_article_from_each_page(spark, tables):
    expected = []
    for page_id, page in read_column_by_id(tables, "pages", "html").items():
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, tables).drop("url")) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "pages, expected",
    [
        (["<h1>a</h1><pre>b</pre>", "<h1>c</h1>"], "h1 pre?"),
        (["<pre>a</pre><pre>b</pre>"] * 2, "pre pre"),
        (["<pre>a</pre>", "<pre>a</pre><pre>b</pre><pre>c</pre>"], "(pre)+"),
        (["<dt>a<dd>b<dt>c<dd>d", "<dt>e<dd>f"], "(dt? dd?)+"),
        (["<h1>a</h1><p>b<p>c", "<h1>d</h1>"], "h1 (p)*"),
        (["<p>a<p>b", "<p>c<pre>d</pre><p>e"], "(p? pre?)+"),
    ],
)
def test_mismatches_become_optional_or_repeated(pages, expected):
    assert str(induce_wrapper(*pages)).replace("[#text]", "") == f"page[{expected}]"


def test_variable_text_becomes_slot():
    wrapper = induce_wrapper("<h1>Site</h1><p>one", "<h1>Site</h1><p>two")
    headline, paragraph = (term.children[0] for term in wrapper.children)
    assert headline.always_holds("Site") and not paragraph.constants


@pytest.mark.parametrize(
    "template", [SEMANTIC_TEMPLATE, PLAIN_DIV_TEMPLATE, TABLE_TEMPLATE], ids=range(3)
)
def test_extracts_articles_across_templates(template):
    pages, expected = zip(*(render_page(template, page_id) for page_id in range(8)))
    wrapper = induce_wrapper(*pages)
    assert (
        tuple(extract_article_text(parse(page), wrapper) for page in pages) == expected
    )


@pytest.mark.parametrize("layout", SPLIT_CONTENT_TEMPLATES)
def test_extracts_full_article_split_across_elements(layout):
    template = f"<header><h1>Site</h1></header>{SPLIT_CONTENT_TEMPLATES[layout]}<footer>Foot</footer>"
    page_parts = [
        [
            generate_text(1000 * n + num_words, num_words)
            for num_words in (6, 25, 220, 40, 20)
        ]
        for n in range(6)
    ]
    pages = [template.format(*parts) for parts in page_parts]
    wrapper = induce_wrapper(*pages)
    actual = [extract_article_text(parse(page), wrapper) for page in pages]
    assert actual == [" ".join(parts[:4]) for parts in page_parts]


@pytest.mark.parametrize("copies", [1, 6])
def test_handles_host_with_single_article(copies):
    page, expected = render_page(SEMANTIC_TEMPLATE, 1)
    assert (
        extract_article_text(parse(page), induce_wrapper(*[page] * copies)) == expected
    )


# Synthetic, deliberately malformed HTML.
@pytest.mark.parametrize(
    "page, expected",
    [
        ("<P>un<b>broken</B><br>next\n line<p>block", "unbroken next line block"),
        ("a &lt;b&gt; &#233;&amp;amp;", "a <b> é&amp;"),
        (
            "<script>'</p><p>no'</script><!-- <p>no --><p title='a > b'>1 < 2<style>x",
            "1 < 2",
        ),
        (
            "<p>kept<span class=ad><span>no</span>no</span> too</div></p><a href='cut",
            "kept too",
        ),
        ("<nav>only a menu</nav><p hidden>no</p>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("text" + "<a b=" * 50_000, "text"),
        (f"a&#{'9' * 5000};", "a\ufffd"),
    ],
    ids=range(8),
)
def test_handles_malformed_html(page, expected):
    assert extract_article_text(parse(page), induce_wrapper(page)) == expected


def test_infers_one_wrapper_per_hot_host_from_all_pages(spark):
    rows = [
        (n, f"https://{'AB'[n % 2]}.example:80/", render_page(PLAIN_DIV_TEMPLATE, n)[0])
        for n in range(60)
    ]
    wrappers_df = infer_wrappers(
        create_small_df(spark, rows, PAGE_SCHEMA).repartition(7)
    )
    page_counts = [
        (host, Term.from_json(wrapper).pages)
        for host, wrapper in collect_sorted_rows(wrappers_df)
    ]
    assert page_counts == [("a.example", 30), ("b.example", 30)]


def test_handles_edge_case_rows(spark, either_size):
    paragraphs = [generate_text(n, 8) for n in range(10_000)]
    url = "http://a.example/"
    rows = [
        (0, url, None),
        (1, url, ""),
        (2, None, "<p>é🙂"),
        (2, None, "<p>é🙂"),
        (None, "?", "x"),
    ]
    rows.append((3, url, "".join(f"<p>{paragraph}" for paragraph in paragraphs)))
    extra_columns = dict.fromkeys(["host", "wrapper", "text"], lit("extra"))
    result_df = extract_main_texts(
        create_small_df(spark, rows, PAGE_SCHEMA).withColumns(extra_columns)
    )
    texts = [
        (None, "x"),
        (0, ""),
        (1, ""),
        (2, "é🙂"),
        (2, "é🙂"),
        (3, " ".join(paragraphs)),
    ]
    expected = [(page_id, text, len(text), "extra") for page_id, text in texts]
    assert (
        collect_sorted_rows(result_df, "page_id", "text", "n_chars", "host") == expected
    )


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(extract_main_texts(create_small_df(spark, [], PAGE_SCHEMA)))
        == []
    )
