"""Heuristics that classify HTML elements by their attributes, tag names and heading text."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Keywords that indicate boilerplate in a class, id, role or custom tag, and their common
# suffixes, as in "commentlist".
BOILERPLATE_NAMES = (
    "ad ads adsbygoogle advert advertisement adverts alert aside banner breadcrumb breadcrumbs "
    "byline comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion disqus foot footer gdpr header login masthead menu modal nav navigation "
    "newsletter notice pagination popup promo recommended related replies reply respond responses "
    "search share sharing side signup social sponsor sponsored subscribe toolbar topbar trending "
    "widget"
).split()
NAME_SUFFIXES = (
    "area bar block box container form links list slot unit wrap wrapper".split()
)

_BOILERPLATE_NAME = re.compile(
    rf"\b(?:{'|'.join(BOILERPLATE_NAMES)})(?:{'|'.join(NAME_SUFFIXES)})?\d*\b"
)
_ARTICLE_NAME = re.compile(r"(?:article|entry|post|story)-(?:body|content|text)")
# Names of the elements that start an article: its headline and lead paragraph.
_OPENING_NAME = re.compile(
    r"(?:(?:article|entry|post|story)-)?(?:dek|headline|intro|lead|lede|standfirst|subtitle|title)"
)
# A name such as "has-sidebar" or "comments-open" describes the page, not the element.
_PAGE_MODIFIER = re.compile(r"\b(?:has|no|with|without|open|enabled|layout)\b")

# Patterns matched against the full text of boilerplate section headings and mandatory ad labels.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|responses)(?: \(\d+\))?|leave a (?:comment|reply)|"
    r"(?:more|popular|recent|related) (?:articles|posts|stories)|share this|you may also like",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile(
    r"advertisement|sponsored(?: content| links)?", re.IGNORECASE
)


class Hints(NamedTuple):
    """Markup hints for an element.

    ``name`` is its class, falling back to its id and then its role. Ids ending in a digit are
    treated as serial numbers and skipped. ``furniture`` flags boilerplate.
    """

    name: str = ""
    furniture: bool = False
    article: bool = False
    opening: bool = False
    hidden: bool = False


NO_HINTS = Hints()


def parse_hints(tag: str, attributes: dict[str, str | None]) -> Hints:
    classes, element_id, role = (
        attributes.get(key) or "" for key in ("class", "id", "role")
    )
    if tag in HEADING_TAGS:
        # Ignore heading ids, which are slugs of the heading text, such as "binary-search".
        element_id = ""
    name_hints = _classify_names(
        f"{classes} {element_id} {role} {attributes.get('itemprop', '')}"
    )
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return Hints(
        name=classes
        or (role if not element_id or element_id[-1].isdigit() else element_id),
        furniture=name_hints.furniture or attributes.get("aria-hidden") == "true",
        article=name_hints.article or role in ("article", "main"),
        opening=name_hints.opening,
        hidden="hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style,
    )


def is_custom_boilerplate_tag(tag: str) -> bool:
    """Return whether a tag is a custom boilerplate element, such as "cookie-banner"."""
    return "-" in tag and _classify_names(tag).furniture


def is_boilerplate_heading(tag: str, text: str) -> bool:
    """Return whether a block is a heading for comments or related content, or an ad label."""
    if tag in HEADING_TAGS and tag != "h1" and _BOILERPLATE_HEADING.fullmatch(text):
        return True
    return tag != "h1" and bool(_ADVERT_LABEL.fullmatch(text))


@lru_cache(maxsize=4096)
def _classify_names(names: str) -> Hints:
    """Check whether any name indicates boilerplate, an article body, or a headline or lead."""
    kebab_case = re.sub(r"_+|(?<=[a-z])(?=[A-Z])", "-", names).lower()
    element_names = [
        name for name in kebab_case.split() if not _PAGE_MODIFIER.search(name)
    ]
    return Hints(
        furniture=any(map(_BOILERPLATE_NAME.search, element_names)),
        article=any(map(_ARTICLE_NAME.fullmatch, element_names)),
        opening=any(map(_OPENING_NAME.fullmatch, element_names)),
    )
