"""Parse possibly malformed HTML into a well-formed tree of block elements and text blocks.

Inline elements are flattened into the surrounding text, and content a browser would not render is dropped.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

TEXT_TAG = "#text"

# Tags beyond this depth still end a text block, but are not nested further.
MAX_DEPTH = 80

_CONTAINER_TAGS = {"div", "section", "td", "center", "article", "main"}
_BOILERPLATE_TAGS = {
    "nav",
    "menu",
    "header",
    "footer",
    "aside",
    "form",
    "dialog",
    "search",
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | _HEADING_TAGS
    | {
        "p",
        "pre",
        "blockquote",
        "ul",
        "ol",
        "li",
        "dl",
        "dt",
        "dd",
        "table",
        "caption",
        "tr",
        "th",
        "figure",
        "figcaption",
        "address",
        "details",
        "summary",
        "fieldset",
        "hgroup",
    }
)
_NON_TEXT_TAGS = {
    "svg",
    "template",
    "button",
    "select",
    "object",
    "canvas",
    "video",
    "audio",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_DOCUMENT_TAGS = {"html", "head", "body"}

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = {
    "nav",
    "navbar",
    "navigation",
    "menu",
    "breadcrumb",
    "breadcrumbs",
    "pagination",
    "pager",
    "header",
    "masthead",
    "topbar",
    "footer",
    "contentinfo",
    "copyright",
    "sidebar",
    "aside",
    "complementary",
    "widget",
    "related",
    "recommended",
    "notice",
    "alert",
    "cookie",
    "cookies",
    "consent",
    "gdpr",
    "popup",
    "modal",
    "dialog",
    "ad",
    "ads",
    "advert",
    "adverts",
    "advertisement",
    "banner",
    "promo",
    "sponsor",
    "sponsored",
    "newsletter",
    "subscribe",
    "signup",
    "login",
    "share",
    "sharing",
    "social",
    "comment",
    "comments",
    "reply",
    "replies",
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![a-z!?/]))++)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?
    | <!--.*?(?:-->|\Z)
    | <[^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|no|is|tag|category|author)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*+"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Node:
    """An element or text block, identified across pages by its `label`."""

    tag: str
    label: str
    is_furniture: bool = False
    text: str = ""
    link_chars: int = 0
    children: list[Node] = field(default_factory=list)


def parse(page_html: str | None) -> Node:
    """Parse any input into a tree, inferring missing end tags and ignoring unmatched ones."""
    builder = _TreeBuilder()
    for token in _TOKEN_PATTERN.finditer(page_html or ""):
        text, _, closing, tag, attributes = token.groups()
        if text:
            builder.add_text(text)
        elif closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    return builder.finish()


@lru_cache(maxsize=4096)
def _classify_start_tag(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return (label, is_boilerplate, is_hidden) for a start tag."""
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(
        attr_values.get(name, "") for name in ("id", "class", "role")
    )
    words = sorted(
        {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _GENERATED_NAME_PATTERN.sub(
                    "", _STATE_CLASS_PATTERN.sub("", identifiers)
                )
            )
        }
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or (
        tag != "main" and not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    )
    is_hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
    )
    # A heading's id is usually derived from its text, so label headings by tag only.
    if tag in _HEADING_TAGS:
        return tag, False, is_hidden
    return ".".join([tag, *words]), is_boilerplate, is_hidden


class _TreeBuilder:
    def __init__(self):
        self.path = [Node("html", "html")]
        self.too_deep: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars, self.in_link = 0, False
        # Tag and nesting depth of the inline element whose content is currently being skipped.
        self.muted_tag, self.muted = "", 0

    def add_text(self, raw_text: str) -> None:
        if not self.muted:
            self.pieces.append(text := html.unescape(raw_text))
            self.link_chars += self.in_link * len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if self.muted and (tag not in _BLOCK_TAGS or self.muted_tag in _NON_TEXT_TAGS):
            self.muted += tag == self.muted_tag
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif tag == "hr":
            self._end_text()
        elif tag == "br":
            self.pieces.append(" ")
        elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            if not attributes.endswith("/") and (
                tag in _NON_TEXT_TAGS or any(_classify_start_tag(tag, attributes)[1:])
            ):
                self.muted_tag, self.muted = tag, 1
            elif tag == "a":
                self.in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if self.muted and (tag not in _BLOCK_TAGS or self.muted_tag in _NON_TEXT_TAGS):
            self.muted -= tag == self.muted_tag
        elif tag == "a":
            self.in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_text()
            if self.too_deep[tag]:
                self.too_deep[tag] -= 1
            elif any(node.tag == tag for node in reversed(self.path)):
                while self._pop().tag != tag:
                    pass

    def finish(self) -> Node:
        self._end_text()
        while len(self.path) > 1:
            self._pop()
        return self.path[0]

    def _open_block(self, tag: str, attributes: str) -> None:
        self._end_text()
        while (
            (current_tag := self.path[-1].tag) == "p"
            or current_tag in _HEADING_TAGS
            or current_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        label, is_boilerplate, is_hidden = _classify_start_tag(tag, attributes)
        if len(self.path) > MAX_DEPTH + (is_boilerplate or is_hidden):
            self.too_deep[tag] += 1
            return
        node = Node(tag, label, is_boilerplate)
        if not is_hidden:
            self.path[-1].children.append(node)
        self.path.append(node)

    def _pop(self) -> Node:
        node = self.path.pop()
        siblings = self.path[-1].children
        if not node.children and siblings and siblings[-1] is node:
            siblings.pop()
        elif node.children and node.label in _CONTAINER_TAGS:
            # Anonymous containers would share a label, so disambiguate them by their first child.
            first_child = node.children[0]
            node.label += (
                ">a"
                if first_child.link_chars * 2 > len(first_child.text)
                else f">{first_child.tag}"
            )
        return node

    def _end_text(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.path[-1].children.append(
                Node(TEXT_TAG, TEXT_TAG, False, text, min(self.link_chars, len(text)))
            )
        self.pieces, self.link_chars, self.muted = [], 0, 0
