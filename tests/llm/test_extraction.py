import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickloom.llm import extraction, queries
from clickloom.llm.extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from clickloom.llm.markup import parse
from clickloom.llm.wrappers import MAX_TERMS, dumps, loads, build_page_wrapper
from tests.llm.texts import (
    LONG_TEXT,
    collect_sorted_by_id,
    generate_fuzz_texts,
    prose,
    generate_words,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def infer_wrapper_pattern(*pages):
    wrapper, *others = (build_page_wrapper(parse(page)) for page in pages)
    for other in others:
        wrapper.absorb(loads(dumps(other)))
    return str(wrapper).removeprefix("<html>").removesuffix("</html>")


def test_wrapper_infers_slots_optional_and_repeated_groups():
    assert (
        infer_wrapper_pattern("<h1>Shop</h1><p>a</p>", "<h1>Shop</h1><p>b</p>")
        == "<h1>#text</h1><p>#slot</p>"
    )
    assert (
        infer_wrapper_pattern("<h1>a</h1><p>b</p>", "<h1>a</h1><h2>c</h2><p>b</p>")
        == "<h1>#text</h1>(<h2>#text</h2>)?<p>#text</p>"
    )
    assert (
        infer_wrapper_pattern("<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>")
        == "<ul>(<li>#slot</li>)+</ul>"
    )
    definition_lists = "<dl><dt>Name<dd>a<dt>Name<dd>b</dl>", "<dl><dt>Name<dd>c</dl>"
    assert (
        infer_wrapper_pattern(*definition_lists)
        == "<dl>(<dt>#text</dt><dd>#slot</dd>)+</dl>"
    )
    assert (
        infer_wrapper_pattern("<h2>a</h2><p>b</p><h2>c</h2>")
        == "(<h2>#slot</h2>(<p>#text</p>)?)+"
    )
    assert infer_wrapper_pattern("<h2>a</h2><p>b</p>", "<p>c</p><h2>d</h2>").endswith(
        ")+"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("just  text", "just text"),
        ("<nav><a href=/>Home</a></nav><footer>Imprint</footer>", ""),
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#x1F600; &lt;p&gt; 1 < 2</p>",
            "a &amp; b é😀 <p> 1 < 2",
        ),
        (
            "<P>in<B>line</B>\n <a href='x>y'>link</a><br>on<p>next<hr>last",
            "inline link on\nnext\nlast",
        ),
        (
            '<title>t</title><script>"</p><p>no"</script><p>a<!-- <p>no --><style>p{}</style>b</p>',
            "ab",
        ),
        (
            "<article><p>a<span class=ad>no</span> b<button>no</button></p><p hidden>no</p></article>",
            "a b",
        ),
        (
            "<article><header><h1>T</h1><p>by me</p></header><p>a</p><form><p>no</p></form></article>",
            "T\na",
        ),
        (
            "<article><h1>T</h1><div class=ad-slot>no</div><ul><li>a<li>b</ul><div id=comments>no</div>",
            "T\na\nb",
        ),
        (
            "<article><h1>T</h1><p><a href=/>only a link</a></p><p>a</p><p>a</p></article>",
            "T\nonly a link\na\na",
        ),
        (
            "<form><div class='page has-sidebar'><h1>T</h1><p>a</p></div><div class=sideBar2></div></form>",
            "T\na",
        ),
        ("<div class=sidebar-layout><main><p>a</p></main><aside>no</aside></div>", "a"),
        (
            "<div><h1>Site</h1></div><article><h2>T</h2><p>a longer story</p></article>",
            "T\na longer story",
        ),
        ("</div></p><p>a</p><!-- never closed <p>b", "a"),
        ("<div>" * 5_000 + "deep" + "</div>" * 5_000, "deep"),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_page_text_without_wrapper(page, text):
    assert extract_page_text(page) == text


def test_alignment_and_extraction_handle_malformed_html():
    fragments = [
        "<div>",
        "</div>",
        "<p>",
        "</p>",
        "<h1>",
        "<ul><li>",
        "<article>",
        "</article>",
        "<nav>",
        "<",
        '"',
        "a ",
        "b",
    ]
    wrapper = build_page_wrapper(parse(""))
    for page in generate_fuzz_texts(fragments, 400, 30):
        wrapper.absorb(build_page_wrapper(parse(page)))
        wrapper.trim()
        assert "<p>" not in extract_page_text(page, wrapper)
    assert len(list(wrapper.terms())) <= MAX_TERMS


def make_unmarked_page(number):
    """Return HTML and expected text for an article that can only be identified by comparing pages from its host."""
    article_lines = [
        prose(4, number),
        *(prose(3 + 9 * k, 100 * number + k) for k in range(1 + number % 5)),
    ]
    menu = "".join(
        f"<li><a href=/{word}>{word}</a>" for word in generate_words(8, -number)
    )
    quote = f"<blockquote>{prose(5, 7_000 + number)}</blockquote>" * (number % 3 == 0)
    body = f"<h1>{article_lines[0]}</h1>{''.join(f'<p>{line}</p>' for line in article_lines[1:])}{quote}"
    page = (
        f"<div class=a><h1>The Site</h1><ul>{menu}</ul></div><div class=b><p>{prose(150, 1)}</p></div>"
        f"<div class='c n{number}'>{body}<div class=d>Thanks for reading!</div></div><div class=e>{prose(3, number)}</div>"
    )
    return page, "\n".join(
        article_lines + [prose(5, 7_000 + number)] * (number % 3 == 0)
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_wrapper_extracts_article_without_semantic_markup(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr(extraction, "can_broadcast", lambda size: broadcast)
    cases = [make_unmarked_page(number) for number in range(2, 42)]
    rows = [
        (i, f"https://{'SITE' if i % 2 else 'site'}.example:80/{i}", page)
        for i, (page, _) in enumerate(cases)
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA)
    assert extract_page_text(cases[0][0]) != cases[0][1]
    assert [row.text for row in collect_sorted_by_id(extract_main_text(pages_df))] == [
        article for _, article in cases
    ]
    ((host, _, pattern),) = infer_wrappers(pages_df).collect()
    assert (
        host == "site.example"
        and "<h1>#slot</h1>(<p>#slot</p>)+(<blockquote>#slot</blockquote>)?" in pattern
    )


def make_slug(number):
    """Encode a number as a unique slug, using only letters because labels ignore digits."""
    return str(number).translate(str.maketrans("0123456789", "bcdfghjklm"))


def page_with_own_id(number):
    """Return HTML and expected text for a synthetic page whose article section has a unique ID."""
    headline = prose(4, number)
    body = prose(40, -number - 1)
    menu = "".join(f"<li><a href=/{word}>{word}</a>" for word in generate_words(8, 0))
    page = (
        f"<div class=content><ul>{menu}</ul>"
        f"<section id=story-{make_slug(number)}><h1>{headline}</h1><p>{body}</p></section></div>"
        f"<div class=teaser>{prose(5, 50_000 + number)}</div>"
    )
    return page, f"{headline}\n{body}"


def make_single_host_df(spark, pages):
    return spark.createDataFrame(
        [(i, f"https://site.example/{i}", page) for i, page in enumerate(pages)],
        PAGE_SCHEMA,
    )


def build_untrimmed_wrapper(pages):
    wrapper, *others = (build_page_wrapper(parse(page)) for page in pages)
    for other in others:
        wrapper.absorb(other)
    assert len(list(wrapper.terms())) > MAX_TERMS
    return wrapper


@pytest.mark.parametrize("n_pages", [50, 20_000])
def test_extracts_articles_with_unique_ids_on_small_and_large_hosts(spark, n_pages):
    pages, articles = zip(*map(page_with_own_id, range(n_pages)))
    extracted = collect_sorted_by_id(
        extract_main_text(make_single_host_df(spark, pages))
    )
    assert (
        sum(
            row.text == article
            for row, article in zip(extracted, articles, strict=True)
        )
        == n_pages
    )


def test_trimming_branches_preserves_parent_counts():
    pages, articles = zip(*map(page_with_own_id, range(150)))
    wrapper = build_untrimmed_wrapper(pages)
    wrapper.trim()
    deserialized = loads(dumps(wrapper))
    assert (
        sum(
            extract_page_text(page, deserialized) == article
            for page, article in zip(pages, articles)
        )
        == 150
    )
    assert deserialized.tally == build_untrimmed_wrapper(
        pages
    ).tally and "#rest" in str(deserialized)


@pytest.mark.parametrize("broadcast", [True, False])
def test_preserves_templates_for_many_rare_layouts(spark, monkeypatch, broadcast):
    monkeypatch.setattr(extraction, "can_broadcast", lambda size: broadcast)
    articles = [(prose(4, number), prose(20, -number - 1)) for number in range(600)]
    pages = [
        f"<div class=about-{make_slug(i % 200)}><p>{prose(80, 9_000 + i % 200)}</p></div>"
        f"<div class=desk-{make_slug(i % 200)}><h1>{headline}</h1><p>{body}</p></div>"
        for i, (headline, body) in enumerate(articles)
    ]
    extracted = collect_sorted_by_id(
        extract_main_text(make_single_host_df(spark, pages))
    )
    assert (
        sum(
            row.text == "\n".join(article)
            for row, article in zip(extracted, articles, strict=True)
        )
        == 600
    )


def test_persisted_large_wrapper_matches_untrimmed_on_seen_and_unseen_pages(
    spark, tmp_path
):
    # The malformed HTML is synthetic test data.
    fragments = [
        "<div>",
        "</div>",
        "<p>",
        "<h1>",
        "</h1>",
        "<ul><li>",
        "<article>",
        "<a href=/>link</a>",
    ]
    fragments += [
        "a ",
        "b",
        "long text",
        *(f"<div class={make_slug(number)}>" for number in range(6)),
    ]
    fuzz_pages = generate_fuzz_texts(fragments, 900, 30)
    wrapper = build_untrimmed_wrapper(fuzz_pages[:600])
    other_pages_df = spark.createDataFrame(
        [(-2, None, "<p>no host"), (-1, "//small.example", "<p>small host")],
        PAGE_SCHEMA,
    )
    infer_wrappers(
        make_single_host_df(spark, fuzz_pages[:600]).union(other_pages_df)
    ).write.parquet(wrappers_path := str(tmp_path / "wrappers"))
    fuzz_pages += [None, "", *fuzz_pages[:5]]
    pages_df = make_single_host_df(spark, fuzz_pages).union(other_pages_df)
    pages_df = pages_df.withColumns(
        {name: F.lit("own") for name in ("host", "wrapper", "page")}
    )
    extracted = collect_sorted_by_id(
        extract_main_text(pages_df, spark.read.parquet(wrappers_path))
    )
    assert [row.text for row in extracted] == [
        "no host",
        "small host",
        *(extract_page_text(page, wrapper) for page in fuzz_pages),
    ]
    assert {(row.host, row.wrapper, row.page) for row in extracted} == {
        ("own", "own", "own")
    }


def test_handles_duplicates_nulls_long_pages_and_extra_columns(spark):
    duplicate_row = (
        1,
        "http://copies.example/",
        "<article><h1>Same</h1><p>Always the same story</p></article>",
    )
    rows = [
        (None, None, "<p>no host</p>"),
        *[duplicate_row] * 3,
        (2, "http://a.example", None),
        (3, "nonsense", f"<p>{LONG_TEXT}"),
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(
        {name: F.lit("own") for name in ("host", "wrapper", "text")}
    )
    extracted = collect_sorted_by_id(extract_main_text(pages_df))
    assert [row.text for row in extracted] == [
        "no host",
        *["Same\nAlways the same story"] * 3,
        "",
        LONG_TEXT,
    ]
    assert {(row.host, row.wrapper) for row in extracted} == {("own", "own")}
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, corpus_source):
    pages = (
        pq.read_table(f"{corpus_source}/pages.parquet")
        .sort_by("page_id")["html"]
        .to_pylist()
    )
    for row, page in zip(
        collect_sorted_by_id(queries.page_texts(spark, corpus_source)),
        pages,
        strict=True,
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        expected = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert (row.text, row.n_chars) == (expected, len(expected))
