"""Wrapper induction: infer a union-free regular expression for a site by aligning pages from the same host.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). A wrapper is initialized from one page and
generalized at each mismatch with another page: differing text becomes a slot, recurring tags become a
repeated group, and tags missing from one side become optional. Two wrappers are aligned the same way
as a wrapper and a page, so partial wrappers can be built independently and then merged.

Labels are unique among siblings, so a page is matched in a single pass without backtracking.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from typing import NamedTuple

from xxhash import xxh32_intdigest

from clickloom.llm.markup import TEXT_TAG, Node

# Maximum number of terms in a single wrapper tree. Larger wrappers are stored in full as `term_rows`.
MAX_TERMS = 500


class CharCounts(NamedTuple):
    """Character counts for a subtree, summed over all occurrences. `prose` counts non-link characters in slots."""

    chars: int = 0
    link_chars: int = 0
    slot_chars: int = 0
    prose: int = 0
    headline_prose: int = 0


@dataclass(slots=True)
class Term:
    """A wrapper node (a tag with its content expression, or a text node) with statistics over all occurrences.

    `literal` is the hash of the text, and `story` is the hash of the headlines and longest text block
    of the pages containing the term; each becomes None once occurrences disagree. `groups` lists the
    repeated groups among the children as (first label, last label) pairs.
    `rest` holds the character counts of pruned children.
    """

    label: str
    occurrences: int = 1
    chars: int = 0
    link_chars: int = 0
    literal: int | None = None
    story: int | None = None
    optional: bool = False
    groups: list[tuple[str, str]] = field(default_factory=list)
    children: dict[str, Term] = field(default_factory=dict)
    rest: CharCounts | None = None
    known_tally: CharCounts | None = field(default=None, compare=False, repr=False)

    @property
    def is_template_text(self) -> bool:
        """Whether this text is constant across pages with different main content. Duplicate pages do not count."""
        return self.literal is not None and self.story is None

    @property
    def tally(self) -> CharCounts:
        """Total character counts for this term and its descendants, including pruned subtrees."""
        if self.known_tally is None:
            slot_counts = (
                ()
                if self.is_template_text
                else (self.chars, self.chars - self.link_chars)
            )
            child_counts = (child.tally for child in self.children.values())
            total = _sum_char_counts(
                CharCounts(self.chars, self.link_chars, *slot_counts),
                self.rest,
                *child_counts,
            )
            self.known_tally = (
                total._replace(headline_prose=total.prose)
                if self.label == "h1"
                else total
            )
        return self.known_tally

    def absorb(self, other: Term) -> None:
        """Merge `other` into this term in place, generalizing it to match both. `other` must not be reused."""
        self.occurrences += other.occurrences
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.literal = self.literal if self.literal == other.literal else None
        self.story = self.story if self.story == other.story else None
        self.optional |= other.optional
        self.known_tally = None
        if other.rest:
            self.rest = _sum_char_counts(self.rest, other.rest)
        if list(self.children) == list(other.children) and self.groups == other.groups:
            for label, child in other.children.items():
                self.children[label].absorb(child)
        else:
            self._fold(
                _align_terms(self.children, other.children), self.groups + other.groups
            )

    def _fold(self, sequence: list[Term], known_groups: list[tuple[str, str]]) -> None:
        """Rebuild the children from `sequence`. A duplicate label starts a repeated group at its first occurrence."""
        self.children, index_by_label, spans = {}, {}, []
        prev_index = -1
        for term in sequence:
            if term.label in index_by_label:
                index = index_by_label[term.label]
                members = list(self.children.values())
                # Members skipped in this repetition of the group are optional.
                for skipped in members[
                    prev_index + 1 : index if index > prev_index else None
                ]:
                    skipped.optional = True
                self.children[term.label].absorb(term)
                if index <= prev_index:
                    spans.append((index, len(index_by_label) - 1))
            else:
                if prev_index < len(index_by_label) - 1:
                    for skipped in list(self.children.values())[prev_index + 1 :]:
                        skipped.optional = True
                index = index_by_label[term.label] = len(index_by_label)
                self.children[term.label] = term
            prev_index = index
        members = list(self.children.values())
        for skipped in members[prev_index + 1 :]:
            skipped.optional = True
        spans += [
            sorted((index_by_label[first], index_by_label[last]))
            for first, last in known_groups
        ]
        self.groups = [
            (members[first].label, members[last].label)
            for first, last in _merge_overlapping_spans(spans, members)
        ]

    def terms(self) -> Iterator[Term]:
        yield self
        for child in self.children.values():
            yield from child.terms()

    def trim(self) -> None:
        """Collapse the rarest subtrees into their parents to fit `MAX_TERMS`, e.g. for auto-generated class names."""
        counts = sorted((term.occurrences for term in self.terms()), reverse=True)
        if len(counts) > MAX_TERMS:
            for term in self.terms():
                if rare_labels := [
                    label
                    for label, child in term.children.items()
                    if child.occurrences <= counts[MAX_TERMS]
                ]:
                    term.rest = _sum_char_counts(
                        term.rest,
                        *(term.children.pop(label).tally for label in rare_labels),
                    )
                term.groups = [
                    group for group in term.groups if term.children.keys() >= set(group)
                ]

    def __str__(self) -> str:
        """Render the expression, e.g. `<article><h1>#slot</h1>(<p>#slot</p>)+(<div.share>#text</div>)?</article>`."""
        if self.label == TEXT_TAG:
            return "#slot" if self.literal is None else TEXT_TAG
        group_starts = {first for first, _ in self.groups}
        group_ends = {last for _, last in self.groups}
        content = (
            "(" * (label in group_starts)
            + (f"({child})?" if child.optional else str(child))
            + ")+" * (label in group_ends)
            for label, child in self.children.items()
        )
        name = self.label.partition(">")[0]
        return f"<{name}>{''.join(content)}{'#rest' if self.rest else ''}</{name.partition('.')[0]}>"


def build_page_wrapper(page: Node) -> Term:
    """Build the most specific wrapper that matches a single page."""
    blocks = list(_iter_text_blocks(page))
    longest_text = max((text for _, text in blocks), key=len, default="")
    content_hash = xxh32_intdigest(
        "\n".join(
            [longest_text, *(text for tag, text in blocks if tag == "h1")]
        ).encode()
    )

    def build_term(node: Node) -> Term:
        if node.tag == TEXT_TAG:
            return Term(
                TEXT_TAG,
                1,
                len(node.text),
                node.link_chars,
                xxh32_intdigest(node.text.encode()),
                content_hash,
            )
        term = Term(node.label, story=content_hash)
        if len(node.children) == 1:
            term.children[node.children[0].label] = build_term(node.children[0])
        else:
            term._fold([*map(build_term, node.children)], [])
        return term

    return build_term(page)


def _iter_text_blocks(node: Node) -> Iterator[tuple[str, str]]:
    """Yield a (parent tag, text) pair for each text node."""
    for child in node.children:
        yield from [(node.tag, child.text)] if child.text else _iter_text_blocks(child)


def dumps(wrapper: Term) -> str:
    def serialize_term(term: Term) -> list:
        scalar_fields = [
            term.occurrences,
            term.chars,
            term.link_chars,
            term.literal,
            term.story,
            term.optional,
        ]
        return [
            term.label,
            *scalar_fields,
            term.groups,
            [*map(serialize_term, term.children.values())],
            *(term.rest or ()),
        ]

    return json.dumps(serialize_term(wrapper), separators=(",", ":"))


def loads(text: str) -> Term:
    def deserialize_term(fields: list) -> Term:
        scalar_fields, (groups, children, *pruned_counts) = fields[:7], fields[7:]
        terms = {child[0]: deserialize_term(child) for child in children}
        return Term(
            *scalar_fields,
            [*map(tuple, groups)],
            terms,
            CharCounts(*pruned_counts) if pruned_counts else None,
        )

    return deserialize_term(json.loads(text))


def _sum_char_counts(*counts: CharCounts | None) -> CharCounts:
    return CharCounts(*map(sum, zip(*filter(None, counts))))


def _align_terms(left: dict[str, Term], right: dict[str, Term]) -> list[Term]:
    """Align two term sequences into one, merging matched terms and marking unmatched terms as optional."""
    left_labels = list(left)
    right_labels = list(right)
    aligned = []
    for label in left.keys() & right.keys():
        left[label].absorb(right[label])
    for opcode, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, left_labels, right_labels, False
    ).get_opcodes():
        for label in left_labels[left_start:left_end]:
            left[label].optional |= opcode != "equal"
            aligned.append(left[label])
        for label in right_labels[right_start:right_end] if opcode != "equal" else ():
            # A term at different positions on each side is emitted twice; zero the copy to avoid double counting.
            term = _copy_without_counts(left[label]) if label in left else right[label]
            term.optional = True
            aligned.append(term)
    return aligned


def _copy_without_counts(term: Term) -> Term:
    children = {
        label: _copy_without_counts(child) for label, child in term.children.items()
    }
    return Term(
        term.label,
        0,
        0,
        0,
        term.literal,
        term.story,
        term.optional,
        term.groups,
        children,
    )


def _merge_overlapping_spans(spans: list, members: list[Term]) -> list[list[int]]:
    """Merge overlapping spans, marking members outside their intersection as optional."""
    merged = []
    for first, last in sorted(set(map(tuple, spans))):
        if merged and first <= merged[-1][1]:
            start, end = merged[-1]
            for member in (
                members[start:first] + members[min(end, last) + 1 : max(end, last) + 1]
            ):
                member.optional = True
            merged[-1][1] = max(end, last)
        else:
            merged.append([first, last])
    return merged
