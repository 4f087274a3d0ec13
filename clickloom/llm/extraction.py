"""Extract the main text of web pages using a wrapper inferred from all pages of the same host.

Each task aligns its pages into partial wrappers. These are merged by host and salt and then by
host, so inference shuffles only wrappers, and a host of any size is distributed across all tasks.
The wrapper identifies template text, link-heavy sections and the prose that varies between pages.
Markup such as <nav> or class="advert" identifies the remaining boilerplate.

If a host's wrapper is too large for a single row, its pages are reprocessed with `term_rows`, which
yields the same text as an untrimmed wrapper would.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.llm import term_rows
from clickloom.llm.batches import map_batches, map_column, slice_batches
from clickloom.llm.columns import make_struct, unused_column_name
from clickloom.llm.markup import TEXT_TAG, Node, parse
from clickloom.llm.wrappers import Term, dumps, loads, build_page_wrapper
from clickloom.operators.joins import (
    broadcast_if_small,
    can_broadcast,
    lookup,
    estimate_row_bytes,
)
from clickloom.session import materialize

NUM_SALT_BUCKETS = 32

# A branch must exceed this fraction of its parent's prose to count as the main content.
MAIN_CONTENT_RATIO = 0.6

# Outside an <article>, a branch whose link density exceeds this threshold is treated as a menu.
MENU_LINK_DENSITY = 0.6

_WRAPPER_SCHEMA = "host string, wrapper string, expression string, is_trimmed boolean"
_HOSTS_AT_ONCE, _TRIM_EVERY = 500, 16
_LAYOUT_TAGS = {
    "div",
    "section",
    "main",
    "article",
    "center",
    "form",
    "table",
    "tr",
    "td",
}


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a `wrapper` and its human-readable `expression` for each host in `pages` (url, html).

    If a wrapper had to be trimmed, its host gets an additional row, with a null expression, for
    each term of the untrimmed wrapper. Callers must store all rows.
    """
    host_pages_df = pages.select(_extract_host().alias("host"), "html").dropna()
    partial_df = map_batches(host_pages_df, _build_partial_wrappers, _WRAPPER_SCHEMA)
    for partition_keys in (
        ["host", F.pmod(F.xxhash64("wrapper"), F.lit(NUM_SALT_BUCKETS))],
        ["host"],
    ):
        partitioned_df = (
            partial_df.drop("expression")
            .repartition(*partition_keys)
            .sortWithinPartitions("host", "wrapper")
        )
        partial_df = map_batches(
            partitioned_df, _merge_partial_wrappers, _WRAPPER_SCHEMA
        )
    merged_df = materialize(partial_df, "wrappers")
    wrappers_df = merged_df.drop("is_trimmed")
    trimmed_hosts_df = merged_df.where("is_trimmed").select("host")
    if trimmed_hosts_df.isEmpty():
        return wrappers_df
    reprocess_df = lookup(
        host_pages_df, broadcast_if_small(trimmed_hosts_df), ["host"], "semi"
    )
    terms_df = map_batches(
        reprocess_df, _extract_page_terms, from_arrow_schema(term_rows.TERMS_SCHEMA)
    )
    return wrappers_df.unionByName(
        term_rows.aggregate_terms(terms_df), allowMissingColumns=True
    )


def extract_main_text(
    pages: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Replace `html` with `text`: the article's blocks in page order, one per line, with whitespace collapsed.

    Wrappers are inferred from `pages` unless `wrappers_df` is given. Pages without a host or wrapper,
    and subtrees missing from the wrapper, fall back to their own statistics. Null or empty html and
    pages without an article yield empty text. Every row is processed in full, and duplicate rows
    are preserved. Ties between branches go to the first.
    """
    host_col = unused_column_name(pages, "host")
    wrapper_col = unused_column_name(pages, "wrapper")
    wrapper_rows_df = (
        infer_wrappers(pages) if wrappers_df is None else wrappers_df
    ).select("host", "wrapper")
    wrapper_rows_df = materialize(wrapper_rows_df, "wrappers")
    is_term = F.col("wrapper").startswith(term_rows.TERMS_PREFIX)
    host_wrappers_df = wrapper_rows_df.where(~is_term).toDF(host_col, wrapper_col)
    terms_df = wrapper_rows_df.where(is_term)
    if can_broadcast(host_wrappers_df.agg(F.sum(estimate_row_bytes())).first()[0] or 0):
        host_wrappers_df = F.broadcast(host_wrappers_df)
    host_pages_df = pages.withColumn(host_col, _extract_host())
    if terms_df.isEmpty():
        joined_df = lookup(host_pages_df, host_wrappers_df, [host_col])
    else:
        trimmed_hosts_df = broadcast_if_small(
            materialize(terms_df.select("host").distinct().toDF(host_col), "hosts")
        )
        joined_df = lookup(
            lookup(host_pages_df, trimmed_hosts_df, [host_col], "anti"),
            host_wrappers_df,
            [host_col],
        )
        joined_df = joined_df.union(
            _with_matching_terms(
                lookup(host_pages_df, trimmed_hosts_df, [host_col], "semi"),
                terms_df,
                wrapper_col,
            )
        )
    joined_df = joined_df.withColumn(
        "html", make_struct(html=F.col("html"), wrapper=F.col(wrapper_col))
    ).drop(host_col, wrapper_col)
    return map_column(joined_df, "html", _extract_text_batch, "text string")


def extract_page_text(html: str | None, wrapper: Term | None = None) -> str:
    """Extract the main text of a single page."""
    return _extract_tree_text(_parse_content_tree(html), wrapper)


def _parse_content_tree(html: str | None) -> Node:
    return _remove_boilerplate(parse(html))


def _extract_tree_text(root: Node, wrapper: Term | None) -> str:
    node = root
    term = wrapper or build_page_wrapper(root)
    in_article = False
    while not in_article and (branch := _find_main_branch(node, term)):
        node, term = branch
        in_article = node.tag == "article"
    return "\n".join(_iter_text_blocks(node, term, in_article, term.occurrences))


def _extract_host() -> Column:
    return F.nullif(
        F.lower(
            F.regexp_extract("url", r"^\s*(?:\w+:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
        ),
        F.lit(""),
    )


def _with_matching_terms(
    pages: DataFrame, terms_df: DataFrame, wrapper: str
) -> DataFrame:
    """Add a column, named by `wrapper`, holding the host's terms that match each page."""
    page_key_col = unused_column_name(pages, "page")
    page_hash = F.sha2(F.concat_ws("/", _extract_host(), "html"), 256)
    keyed_pages_df = pages.select(
        _extract_host().alias("host"), page_hash.alias("page"), "html"
    )
    page_wrappers_df = term_rows.get_wrappers_by_page(
        map_column(keyed_pages_df, "html", _extract_term_paths, "places array<string>"),
        terms_df,
    )
    return lookup(
        pages.withColumn(page_key_col, page_hash),
        page_wrappers_df.toDF(page_key_col, wrapper),
        [page_key_col],
    ).drop(page_key_col)


def _extract_page_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        wrappers = (
            build_page_wrapper(_parse_content_tree(html))
            for html in batch["html"].to_pylist()
        )
        yield term_rows.wrappers_to_term_batch(zip(batch["host"].to_pylist(), wrappers))


def _extract_term_paths(pages: pa.Array) -> pa.Array:
    return pa.array(
        [
            sorted(term_rows.collect_path_hashes(_parse_content_tree(html)))
            for html in pages.to_pylist()
        ],
        pa.list_(pa.string()),
    )


def _build_partial_wrappers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, Term] = {}
    for batch in slice_batches(batches, "html"):
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            wrappers[host] = _generalise_wrapper(
                wrappers.get(host), build_page_wrapper(_parse_content_tree(html))
            )
            if len(wrappers) == _HOSTS_AT_ONCE:
                yield _wrappers_to_batch(wrappers)
                wrappers = {}
    yield _wrappers_to_batch(wrappers)


def _merge_partial_wrappers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_host_wrappers(host_rows: Iterable[tuple[str, str]]) -> Term:
        wrapper = None
        for _, serialised in host_rows:
            wrapper = _generalise_wrapper(wrapper, loads(serialised))
        return wrapper

    rows = (
        row
        for batch in batches
        for row in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist())
    )
    host_wrappers = (
        (host, merge_host_wrappers(host_rows))
        for host, host_rows in groupby(rows, itemgetter(0))
    )
    while wrappers := dict(islice(host_wrappers, _HOSTS_AT_ONCE)):
        yield _wrappers_to_batch(wrappers)


def _generalise_wrapper(wrapper: Term | None, other: Term) -> Term:
    if wrapper is None:
        return other
    wrapper.absorb(other)
    if other.occurrences > 1 or wrapper.occurrences % _TRIM_EVERY == 0:
        wrapper.trim()
    return wrapper


def _wrappers_to_batch(wrappers: dict[str, Term]) -> pa.RecordBatch:
    for wrapper in wrappers.values():
        wrapper.trim()
    columns = {
        "host": wrappers,
        "wrapper": map(dumps, wrappers.values()),
        "expression": map(str, wrappers.values()),
    }
    batch = pa.record_batch(
        {name: pa.array(list(values), pa.string()) for name, values in columns.items()}
    )
    is_trimmed = [
        any(term.rest for term in wrapper.terms()) for wrapper in wrappers.values()
    ]
    return batch.append_column("is_trimmed", pa.array(is_trimmed, pa.bool_()))


def _extract_text_batch(pages: pa.StructArray) -> pa.Array:
    def extract_text(root: Node, wrapper: str | None) -> str:
        if wrapper and wrapper.startswith(term_rows.TERMS_PREFIX):
            return _extract_tree_text(root, term_rows.match_page_wrapper(root, wrapper))
        return _extract_tree_text(
            root, _load_wrapper_cached(wrapper) if wrapper else None
        )

    rows = zip(pages.field("html").to_pylist(), pages.field("wrapper").to_pylist())
    return pa.array(
        [extract_text(_parse_content_tree(html), wrapper) for html, wrapper in rows],
        pa.string(),
    )


_load_wrapper_cached = lru_cache(maxsize=256)(loads)


def _contains_tag(node: Node, tag: str) -> bool:
    return node.tag == tag or any(_contains_tag(child, tag) for child in node.children)


def _remove_boilerplate(node: Node, in_article: bool = False) -> Node:
    """Remove nodes marked as boilerplate, keeping main-content containers and article headlines."""
    content_nodes = []
    for child in node.children:
        if (
            not child.is_furniture
            or _contains_tag(child, "main")
            or (_contains_tag(child, "h1") and _is_article_container(child))
        ):
            content_nodes.append(
                _remove_boilerplate(
                    child, in_article or child.tag in ("article", "main")
                )
            )
        elif in_article and "header" in child.label:
            content_nodes += [
                grandchild for grandchild in child.children if grandchild.tag == "h1"
            ]
    node.children = [child for child in content_nodes if child.text or child.children]
    return node


def _is_article_container(node: Node) -> bool:
    return node.tag == "form" or (
        node.tag in _LAYOUT_TAGS and _contains_tag(node, "article")
    )


def _match_children(node: Node, term: Term) -> list[tuple[Node, Term]]:
    """Pair each child node with its wrapper term."""
    terms_by_label = term.children
    if any(child.label not in terms_by_label for child in node.children):
        terms_by_label = build_page_wrapper(node).children | terms_by_label
    return [(child, terms_by_label[child.label]) for child in node.children]


def _find_main_branch(node: Node, term: Term) -> tuple[Node, Term] | None:
    """Return the child containing the main text and its term, or None if no single child contains it."""
    branches = _match_children(node, term)
    layout_branches = [
        (child, child_term)
        for child, child_term in branches
        if child.tag in _LAYOUT_TAGS
    ]
    headline_nodes = [
        child
        for child, child_term in branches
        if _contains_tag(child, "h1") and _has_article_headline(child_term)
    ]
    for landmark in ("main", "article"):
        landmark_branches = [
            (child, child_term)
            for child, child_term in layout_branches
            if _contains_tag(child, landmark)
        ]
        headline_branches = [
            (child, child_term)
            for child, child_term in landmark_branches
            if any(child is other for other in headline_nodes)
        ]
        if len(headline_branches) == 1 or (
            len(landmark_branches) == 1 and (landmark == "main" or not headline_nodes)
        ):
            return (headline_branches or landmark_branches)[0]
    terms_by_label = {child_term.label: child_term for _, child_term in branches}
    # Normalise by the number of pages containing the term, so a host's rarer layouts get equal weight.
    weights = {
        label: child_term.tally.prose / min(child_term.occurrences, term.occurrences)
        for label, child_term in terms_by_label.items()
    }
    child, child_term = max(
        layout_branches,
        key=lambda branch: weights[branch[1].label],
        default=(None, None),
    )
    if child is None or weights[child_term.label] <= MAIN_CONTENT_RATIO * sum(
        weights.values()
    ):
        return None
    has_unique_label = sum(other.label == child.label for other in node.children) == 1
    has_full_article = _contains_tag(child, "article") or all(
        other is child for other in headline_nodes
    )
    return (child, child_term) if has_unique_label and has_full_article else None


def _has_article_headline(term: Term) -> bool:
    """Return whether an <h1> under the term is an article headline rather than the site name."""
    return term.tally.headline_prose > 0


def _is_menu(term: Term) -> bool:
    return term.tally.link_chars > MENU_LINK_DENSITY * term.tally.chars


def _is_template(term: Term, n_pages: int) -> bool:
    """Return whether a term contains only static text and occurs on at least half of the pages."""
    return (
        2 * term.occurrences >= n_pages
        and term.tally.chars > 0
        and term.tally.slot_chars == 0
    )


def _iter_text_blocks(
    node: Node, term: Term, in_article: bool, n_pages: int
) -> Iterator[str]:
    """Yield the main branch's text blocks. Inside an <article>, keep links and all plain headings and paragraphs."""
    for child, child_term in _match_children(node, term):
        is_plain = child.label == child.tag and child.tag not in _LAYOUT_TAGS
        if not (in_article and is_plain) and _is_template(child_term, n_pages):
            continue
        if child.tag == TEXT_TAG:
            yield child.text
        elif in_article or child.tag == "h1" or not _is_menu(child_term):
            yield from _iter_text_blocks(
                child, child_term, in_article or child.tag == "article", n_pages
            )
