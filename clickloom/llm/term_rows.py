"""Distributed representation of arbitrarily large wrappers, with one row per term.

On sites with generated ids or class names, the wrapper grows with the number of pages, so it cannot be
loaded by one task or attached to each page. Each term is keyed by `place`, a hash of its label path.
Statistics are aggregated by path hash across all pages, and each page looks up only its own paths.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from clickloom.llm.markup import TEXT_TAG, Node
from clickloom.llm.wrappers import CharCounts, Term
from clickloom.operators.joins import lookup

# `holders` lists the path hashes a term contributes to, root first. For the first `n_headlined`, it is in an <h1>.
TERMS_SCHEMA = pa.schema(
    {"host": pa.string(), "place": pa.string(), "holders": pa.list_(pa.string())}
    | dict.fromkeys(
        ["n_headlined", "occurrences", "chars", "link_chars", "literal", "story"],
        pa.int64(),
    )
)

# Terms are serialized as a JSON object of statistics keyed by path hash, whereas a whole wrapper is a JSON array.
TERMS_PREFIX = "{"


def wrappers_to_term_batch(wrappers: Iterable[tuple[str, Term]]) -> pa.RecordBatch:
    """Flatten (host, untrimmed wrapper) pairs into a record batch with `TERMS_SCHEMA`."""

    def iter_rows(
        host: str, term: Term, ancestors: list[str], h1_depth: int
    ) -> Iterator[tuple]:
        path = [*ancestors, _hash_path(ancestors[-1] if ancestors else "", term.label)]
        h1_depth = len(path) if term.label == "h1" else h1_depth
        stats = term.occurrences, term.chars, term.link_chars, term.literal, term.story
        yield host, path[-1], (
            path if term.label == TEXT_TAG else path[-1:]
        ), h1_depth, *stats
        for child in term.children.values():
            yield from iter_rows(host, child, path, h1_depth)

    return pa.record_batch(
        [
            *zip(
                *(
                    row
                    for host, wrapper in wrappers
                    for row in iter_rows(host, wrapper, [], 0)
                )
            )
        ],
        TERMS_SCHEMA,
    )


def aggregate_terms(terms: DataFrame) -> DataFrame:
    """Aggregate `TERMS_SCHEMA` rows into one (host, wrapper) row per path, with occurrence and character counts."""

    def is_constant(name: str) -> Column:
        return (F.count(name) == F.count("*")) & (F.min(name) == F.max(name))

    merged = terms.groupBy("host", "place", "holders", "n_headlined").agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "chars", "link_chars")),
        (is_constant("story") | ~is_constant("literal")).alias("is_slot"),
    )
    is_slot = F.col("is_slot")
    non_link_chars = F.col("chars") - F.col("link_chars")
    occurrences = F.when(F.col("holder") == F.col("place"), F.col("occurrences"))
    char_counts = CharCounts(
        chars=F.col("chars"),
        link_chars=F.col("link_chars"),
        slot_chars=F.when(is_slot, F.col("chars")),
        prose=F.when(is_slot, non_link_chars),
        headline_prose=F.when(
            is_slot & (F.col("depth") < F.col("n_headlined")), non_link_chars
        ),
    )
    stats = F.array(
        *(F.coalesce(F.sum(metric), F.lit(0)) for metric in (occurrences, *char_counts))
    )
    exploded = merged.select("*", F.posexplode("holders").alias("depth", "holder"))
    wrapper_json = F.to_json(F.create_map("holder", stats)).alias("wrapper")
    return exploded.groupBy("host", "holder").agg(wrapper_json).drop("holder")


def get_wrappers_by_page(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Join `pages` (host, page, places) to the output of `aggregate_terms` and return one `wrapper` per `page`."""
    entries = F.explode(F.from_json("wrapper", "map<string, array<long>>")).alias(
        "place", "figures"
    )
    page_paths = pages.select(
        "host", "page", F.explode("places").alias("place")
    ).distinct()
    matched = lookup(
        page_paths, terms.select("host", entries), ["host", "place"], "inner"
    )
    stats_by_path = F.map_from_entries(F.collect_list(F.struct("place", "figures")))
    return matched.groupBy("page").agg(F.to_json(stats_by_path).alias("wrapper"))


def collect_path_hashes(node: Node, parent_hash: str = "") -> set[str]:
    path_hash = _hash_path(parent_hash, node.label)
    return {path_hash}.union(
        *(collect_path_hashes(child, path_hash) for child in node.children)
    )


def match_page_wrapper(page: Node, terms_json: str) -> Term:
    """Return the subtree of the host's wrapper that matches a page. Counts still refer to the full wrapper."""
    stats_by_path = json.loads(terms_json)

    def add_node(
        node: Node, siblings: dict[str, Term], parent_hash: str
    ) -> dict[str, Term]:
        if (path_hash := _hash_path(parent_hash, node.label)) in stats_by_path:
            occurrences, *char_counts = stats_by_path[path_hash]
            term = siblings.setdefault(
                node.label,
                Term(node.label, occurrences, known_tally=CharCounts(*char_counts)),
            )
            for child in node.children:
                add_node(child, term.children, path_hash)
        return siblings

    return add_node(page, {}, "")[page.label]


def _hash_path(parent_hash: str, label: str) -> str:
    return xxh3_128_hexdigest(f"{parent_hash}/{label}".encode())
