"""Group a page's HTML elements by their tag path from the root."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable
from dataclasses import dataclass

from tallyveil.llm.html_blocks import BOILERPLATE_TAGS, LAYOUT_TAGS, Element, Page

# Thresholds on an element's fraction of the page text. Above WRAPPER_SHARE, an element containing
# the headline is not boilerplate, regardless of its name. At or above HEADLINED_SHARE, the
# headline's parent counts as an article.
WRAPPER_SHARE = 0.5
HEADLINED_SHARE = 0.2

# How strongly the markup signals that a path is main content, from weakest to strongest.
UNMARKED, MARKED, HEADLINED_ARTICLE = range(3)


@dataclass(eq=False, slots=True)
class TagPath:
    """A tag path, whose last tag may be boilerplate (``furniture``) or a layout ``region``.

    ``featured`` is the strongest main-content signal of any tag on the path.
    """

    parent: TagPath | None
    tag: str
    furniture: bool = False
    region: bool = False
    featured: int = UNMARKED


def is_text_section(element: Element | None) -> bool:
    """Return whether this is an unnamed section below the top level, which only subdivides text."""
    return bool(
        element
        and element.tag == "section"
        and not element.name
        and element.parent.parent
    )


def tag_paths(page: Page) -> dict[Element, TagPath]:
    """Map each element to its tag path, with parents ordered before their children."""
    root, *descendants = page.elements
    text_chars = Counter()
    link_chars = Counter()
    headline_ancestors = set()
    for block in page.blocks:
        text_chars[block.element] += block.unlinked
        link_chars[block.element] += len(block.text) - block.unlinked
    for element in reversed(descendants):
        text_chars[element.parent] += text_chars[element]
        link_chars[element.parent] += link_chars[element]
        if element.tag in ("h1", "main") or element in headline_ancestors:
            headline_ancestors.add(element.parent)
    headline_containers = _find_headline_containers(descendants)

    paths = {root: TagPath(None, root.tag)}
    path_cache = {}
    for element in descendants:
        tag = element.tag
        parent = paths[element.parent]
        text_share = text_chars[element] / max(text_chars[root], 1)
        wraps_page = text_share > WRAPPER_SHARE and tag not in BOILERPLATE_TAGS - {
            "form"
        }
        is_article_header = element in headline_ancestors and parent.featured
        is_boilerplate = element.furniture and not (
            is_article_header or wraps_page and element in headline_ancestors
        )
        if tag == "article" and element in headline_ancestors:
            content_signal = HEADLINED_ARTICLE
        elif tag in ("article", "main") or element.article:
            content_signal = MARKED
        else:
            content_signal = (
                MARKED
                if element in headline_containers and text_share >= HEADLINED_SHARE
                else UNMARKED
            )
        in_article = (
            is_article_header
            or parent.featured
            and (element.article or element.opening)
        )
        is_region = _is_region(element) and not in_article
        key = (
            parent,
            tag,
            is_boilerplate,
            is_region,
            max(content_signal, parent.featured),
        )
        label = _label(element, mostly_links=link_chars[element] > text_chars[element])
        if (key, label) not in path_cache:
            path_cache[key, label] = TagPath(*key)
        paths[element] = path_cache[key, label]
    return paths


def _find_headline_containers(elements: list[Element]) -> set[Element]:
    """Return the elements that contain a headline, directly or in a wrapper named as a headline.

    The site name may also appear in such a wrapper, before the real headline or a marked article.
    Only the last headline's wrapper therefore counts, and only if the page has no article markup.
    """
    containers = [element.parent for element in elements if element.tag == "h1"]
    has_article_markup = any(
        element.article or element.tag in ("article", "main") for element in elements
    )
    if containers and containers[-1].opening and not has_article_markup:
        containers.append(containers[-1].parent)
    return set(containers)


def _is_region(element: Element) -> bool:
    return (
        element.tag in LAYOUT_TAGS
        or element.tag == "section"
        and not is_text_section(element)
    )


def _label(element: Element, mostly_links: bool) -> Hashable:
    """Return a key that distinguishes an element from siblings with the same tag.

    Layout tags carry little meaning on their own, so they are keyed by name, or by identity if they
    are unnamed and contain multiple blocks. Link lists are keyed separately from text lists.
    """
    if _is_region(element) or element.tag == "td":
        return element.name or (element if element.children > 1 else None)
    return mostly_links if element.tag in ("ol", "ul") else None
