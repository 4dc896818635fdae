"""Parse an HTML page into text blocks and a tree of block-level elements."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from tallyveil.llm.markup_hints import (
    HEADING_TAGS,
    NO_HINTS,
    Hints,
    is_boilerplate_heading,
    is_custom_boilerplate_tag,
    parse_hints,
)

# HTML tags by category: text structure, page layout, boilerplate, elements whose content is not
# readable text, and void elements.
TEXT_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
LAYOUT_TAGS = frozenset("article center div fieldset main".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe label noframes noscript object script select style svg "
    "template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_TAGS = TEXT_TAGS | LAYOUT_TAGS | BOILERPLATE_TAGS

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Every page has exactly one of each, even if the markup omits them.
_ROOT_TAGS = frozenset({"html", "head", "body"})


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element and its hints. ``first_block`` is the number of preceding blocks."""

    parent: Element | None
    tag: str
    name: str = ""
    furniture: bool = False
    article: bool = False
    opening: bool = False
    first_block: int = 0
    children: int = 0


class Block(NamedTuple):
    """A block of text. ``unlinked`` is the number of characters outside links."""

    element: Element
    text: str
    unlinked: int


class _OpenTag(NamedTuple):
    """A parser stack entry: an open tag and the innermost block-level element at that point."""

    tag: str
    element: Element
    unread: bool
    linked: bool


class Page(HTMLParser):
    """Parse a page into ``blocks`` and ``elements``, in document order. Accepts any string."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element(None, "body")]
        self._stack = [_OpenTag("", self.elements[0], False, False)]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0
        self.feed(_preprocess_html(html))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in _ROOT_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        hints = parse_hints(tag, dict(attrs)) if attrs else NO_HINTS
        if tag in BLOCK_TAGS:
            self._start_block(tag, hints)
        elif is_custom_boilerplate_tag(tag):
            self._start_block(tag, hints._replace(furniture=True))
        else:
            _, element, skip_text, in_link = self._stack[-1]
            # Ignore the hint inside code, where syntax highlighters emit spans of class "comment".
            is_boilerplate = hints.furniture and not (
                self._depths["pre"] or self._depths["code"]
            )
            skip_text = (
                skip_text or hints.hidden or is_boilerplate or tag in SKIPPED_TAGS
            )
            in_link = in_link or tag == "a" and any(key == "href" for key, _ in attrs)
            self._stack.append(_OpenTag(tag, element, skip_text, in_link))
        self._depths[tag].append(len(self._stack) - 1)

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if tag in BLOCK_TAGS or is_custom_boilerplate_tag(tag):
            self._end_block()
        elif self._stack[depth].element is not self._stack[-1].element:
            # A misnested inline end tag keeps its inner blocks open and is popped when they close.
            self._stack[self._depths[tag].pop()] = self._stack[depth]._replace(tag="")
            return
        for closed in self._stack[depth:]:
            if closed.tag:
                self._depths[closed.tag].pop()
        while depth > 1 and not self._stack[depth - 1].tag:
            depth -= 1
        del self._stack[depth:]

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.unread:
            self._parts.append(data)
            # Headlines often link to their own page, so don't count them as link text.
            if current.linked and current.element.tag != "h1":
                self._link_chars += len(data.strip())

    def _start_block(self, tag: str, hints: Hints) -> None:
        self._end_block()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            parent_tag := self._stack[-1].element.tag
        ) == "p" or parent_tag in tags_to_close:
            self.handle_endtag(parent_tag)
        is_boilerplate = hints.furniture or tag in BOILERPLATE_TAGS
        if tag in ("article", "header") and self._depths["article"]:
            # Inside an <article>, a <header> is content and a nested <article> is a user comment.
            is_boilerplate = tag == "article"
        outer = self._stack[-1]
        outer.element.children += 1
        node = Element(
            outer.element, tag, hints.name, is_boilerplate, hints.article, hints.opening
        )
        node.first_block = len(self.blocks)
        self.elements.append(node)
        self._stack.append(
            _OpenTag(tag, node, outer.unread or hints.hidden, outer.linked)
        )

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1].element
            if is_boilerplate_heading(element.tag, text):
                self._mark_announced(element)
            self.blocks.append(
                Block(element, text, max(0, len(text) - self._link_chars))
            )
        self._parts, self._link_chars = [], 0

    def _mark_announced(self, element: Element) -> None:
        """Flag the element, and a heading's parent, as boilerplate if this is their first block."""
        for node in (
            (element, element.parent) if element.tag in HEADING_TAGS else (element,)
        ):
            node.furniture |= node.first_block == len(self.blocks)


def _preprocess_html(html: str) -> str:
    """Sanitize input the parser rejects: marked sections and oversized character references."""
    html = html.replace("<![", "<!-[")
    return re.sub(
        r"&#(\d{9,})", lambda match: "&#" + match[1].lstrip("0")[:8].zfill(1), html
    )
