"""Extract the main text of web pages using tag-path ratios (based on Wu et al., 2013).

Article paragraphs share a tag path and have high text and punctuation density, unlike menus,
teasers and comments. The ratios are computed per path and combined into one score. Scores are then
smoothed across similar paths, and paths that score close to the maximum are classified as content.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tallyveil.llm.html_blocks import Block, Page
from tallyveil.llm.tag_paths import TagPath, is_text_section, tag_paths
from tallyveil.llm.tasks import map_texts

# Sentence punctuation: Latin, then Chinese and Japanese, Arabic and Devanagari.
PUNCTUATION = ".,;:!?。，、！？،؟।"

# Score multipliers for paths under an element marked as boilerplate, and for paths outside the
# article on pages that mark one.
BOILERPLATE_WEIGHT = 0.01
OUTSIDE_WEIGHT = 0.1
# Fraction of a score propagated between paths that differ by one tag: NEAR for a tag within body
# text, FAR for a tag that separates page regions.
NEAR, FAR = 0.95, 0.2
# The score of a single letter. A page whose paths all score lower has no main text.
MIN_SCORE = 1.0


def extract_main_text(pages: DataFrame, threshold: float = 0.55) -> DataFrame:
    """Add ``text``, the main text of each full ``html`` page, and ``n_chars``, its code point count.

    A path is content if its smoothed score is at least ``threshold`` times the page's maximum. Its
    blocks are joined with newlines in document order, with character references decoded and
    whitespace collapsed. Existing columns with the same names are overwritten.

    Null, empty and boilerplate-only pages yield ''. Malformed HTML is parsed on a best-effort
    basis, with no length or depth limit. Tied paths are all kept. Pages are processed
    independently, so duplicate rows get the same result and no shuffle is needed.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, threshold) for html in batch.to_pylist()], pa.string()
        )

    text = map_texts(pages.sparkSession, extract_batch, "string", "html")
    return pages.withColumns({"text": text, "n_chars": length(text).cast("long")})


def main_text(html: str, threshold: float = 0.55) -> str:
    page = Page(html)
    path_by_element = tag_paths(page)
    blocks_by_path = defaultdict(list)
    for block in page.blocks:
        blocks_by_path[path_by_element[block.element]].append(block)
    paths = list(dict.fromkeys(path_by_element.values()))
    weights = _markup_weights(paths)
    scores = {
        path: weights[path] * _fused_ratios(blocks)
        for path, blocks in blocks_by_path.items()
    }
    max_score = max(scores.values(), default=0.0)
    if max_score < MIN_SCORE:
        return ""
    smoothed = _smooth_scores(paths, scores)
    # Discount by link density so that smoothing does not boost link lists next to the article.
    content_paths = {
        path
        for path, blocks in blocks_by_path.items()
        if max(scores[path], smoothed[path] * _non_link_text_ratio(blocks))
        >= threshold * max_score
    }
    return "\n".join(
        block.text
        for block in page.blocks
        if path_by_element[block.element] in content_paths
    )


def _fused_ratios(blocks: list[Block]) -> float:
    """Return the geometric mean of text and punctuation per block and (weighted 2x) per parent.

    The per-parent ratios distinguish an article, whose paragraphs share a parent, from comments.
    """
    text = "".join(block.text for block in blocks)
    num_chars = sum(block.unlinked for block in blocks)
    num_punct = 1 + sum(map(text.count, PUNCTUATION))
    parents = {block.element.parent for block in blocks}
    num_blocks = len(blocks)
    num_parents = len(
        {node.parent if is_text_section(node) else node for node in parents}
    )
    return (
        num_chars
        / num_blocks
        * num_punct
        / num_blocks
        * (num_chars / num_parents * num_punct / num_parents) ** 2
    ) ** (1 / 6)


def _non_link_text_ratio(blocks: list[Block]) -> float:
    return sum(block.unlinked for block in blocks) / sum(
        len(block.text) for block in blocks
    )


def _markup_weights(paths: list[TagPath]) -> dict[TagPath, float]:
    """Weight each path using markup hints. The weights bias scores and are not a hard filter."""
    weights = {None: 1.0}
    for path in paths:
        weights[path] = weights[path.parent] * (
            BOILERPLATE_WEIGHT if path.furniture else 1
        )
    strongest_hint = max(path.featured for path in paths if weights[path] == 1)
    return {
        path: weights[path] * (OUTSIDE_WEIGHT if path.featured < strongest_hint else 1)
        for path in paths
    }


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Assign each path the maximum score over all paths, decayed for each tag by which they differ.

    This keeps headings, lists and tables together with the surrounding paragraphs. The paths form
    a tree, so one bottom-up pass and one top-down pass cover all pairs.
    """
    root, *descendants = paths
    in_article, edge_weights = {root: False}, {}
    for path in descendants:
        in_article[path] = in_article[path.parent] or path.parent.tag == "article"
        edge_weights[path] = FAR if path.region and not in_article[path] else NEAR
        if path.furniture:
            edge_weights[path] = BOILERPLATE_WEIGHT

    smoothed = dict.fromkeys(paths, 0.0) | scores
    for path in reversed(descendants):
        weight = edge_weights[path]
        if path.parent.featured and not path.furniture:
            # Propagate paragraph scores to the article's headline regardless of nesting depth.
            weight = NEAR
        elif path.tag == "td":
            weight = min(weight, FAR)
        smoothed[path.parent] = max(smoothed[path.parent], smoothed[path] * weight)
    for path in descendants:
        smoothed[path] = max(smoothed[path], smoothed[path.parent] * edge_weights[path])
    return smoothed
