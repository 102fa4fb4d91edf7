"""Main text extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a tag path from the page root and tend to be long and punctuated, unlike boilerplate
such as menus and notices. Scores are therefore computed per path rather than per block. The best path identifies
the article's container, and smoothing propagates its score to the headings, lists and one-word paragraphs inside.
"""

import math
import re
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from linkloom.llm.batches import apply_text_udf
from linkloom.llm.columns import with_struct_fields
from linkloom.llm.html_blocks import (
    HEADING_TAGS,
    NAMED,
    Block,
    TagPath,
    iter_text_blocks,
)
from linkloom.llm.texts import Texts

# Clause and sentence terminators in Latin, Arabic, Devanagari and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?،؟।。，、；：！？]")

# Gaussian smoothing weights, keyed by the offset of the neighbouring block.
_GAUSSIAN_KERNEL = {
    offset: math.exp(-((offset / 3) ** 2) / 2)
    for offset in (-4, -3, -2, -1, 1, 2, 3, 4)
}

# Score multiplier for blocks outside the container.
_DISTANCE_DISCOUNT = 0.3

# Score multiplier for a path inside an `article` element, applied again if the path is related to the page title.
_ARTICLE_BOOST = 10

# Maximum number of blocks, such as a date and a byline, between a title and its article.
_BYLINE_BLOCKS = 3

_MAX_RELATED_DEPTH = 16


class _BlockGroup(NamedTuple):
    """Grouping key for blocks: their tag path and whether they are `inside` the container."""

    path: TagPath
    inside: bool


def extract_main_text(pages: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Add a `text` column with the article extracted from each page's full `html`, one line per block.

    A path counts as content if its smoothed score is at least `threshold` times the page's best path score. `text`
    is empty if `html` is null or the page has no article, meaning every path scores below a single non-link character.
    """

    def extract(texts: Texts) -> list[pa.Array]:
        return [
            pa.array(
                [
                    extract_page_text(html.decode(errors="replace"), threshold)
                    for html in texts
                ],
                pa.string(),
            )
        ]

    return with_struct_fields(pages, apply_text_udf("html", extract, "text string"))


def extract_page_text(html: str, threshold: float) -> str:
    """Return the text of the blocks on a page's content paths, one line per block."""
    blocks = list(iter_text_blocks(html))
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    title = _find_title(blocks)
    scores = {
        path: _content_density_score(members) * _path_prior(path, title)
        for path, members in blocks_by_path.items()
    }

    best_path = max(scores, key=scores.get, default=None)
    if best_path is None or scores[best_path] < 1:
        return ""
    groups = _group_blocks(blocks, best_path, scores)

    def base_score(group: _BlockGroup) -> float:
        """Return the unsmoothed score: normalised for block count inside the container, discounted outside it."""
        count_factor = math.sqrt(
            len(blocks_by_path[best_path]) / len(blocks_by_path[group.path])
        )
        return scores[group.path] * (
            count_factor if group.inside else _DISTANCE_DISCOUNT
        )

    smoothed = _smooth_scores(
        groups, {group: base_score(group) for group in set(groups)}, best_path
    )
    selected = [
        i
        for i, group in enumerate(groups)
        if smoothed[group] >= threshold * scores[best_path]
    ]
    headline = (
        [title.text]
        if title
        and selected
        and _title_precedes_content(title, blocks, selected[0], best_path)
        else []
    )
    return "\n".join(headline + [blocks[i].text for i in selected])


def _find_title(blocks: list[Block]) -> Block | None:
    """Return the first `h1` in an article, else in the main section, else without a link (e.g. to the home page)."""
    headings = (
        block
        for block in blocks
        if block.path.tag == "h1" and (block.path.article or block.path.odds > NAMED)
    )
    candidates = [
        block
        for block in headings
        if block.path.article or block.path.in_main or not block.linked
    ]
    return min(
        candidates,
        key=lambda h: (h.path.odds <= NAMED, not h.path.article, not h.path.in_main),
        default=None,
    )


def _title_precedes_content(
    title: Block, blocks: list[Block], content_start: int, best_path: TagPath
) -> bool:
    """Check whether the title is just above content that lacks a heading, within the container or its parent."""
    if blocks[content_start].path.tag in HEADING_TAGS and not best_path.article:
        return False
    is_near = (
        _is_related_path(best_path, title.path)
        or best_path.depth > 2
        and _is_related_path(best_path.parent, title.path)
    )
    return (
        is_near
        and title in blocks[max(content_start - 1 - _BYLINE_BLOCKS, 0) : content_start]
    )


def _content_density_score(blocks: list[Block]) -> float:
    """Return sqrt(text per block * (1 + punctuation per block) * total text) for a path, or 0 if it is mostly links."""
    link_chars = sum(block.linked for block in blocks)
    plain_chars = sum(len(block.text) for block in blocks) - link_chars
    if 2 * plain_chars < link_chars:
        return 0.0
    n_punctuation = sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    return math.sqrt(
        plain_chars / len(blocks) * (1 + n_punctuation / len(blocks)) * plain_chars
    )


def _path_prior(path: TagPath, title: Block | None) -> float:
    """Return a prior based on the path's markup, since a notice or comment can be longer than a short article."""
    n_boosts = bool(path.article) + bool(title and _is_related_path(title.path, path))
    return path.odds * _ARTICLE_BOOST**n_boosts


def _group_blocks(
    blocks: list[Block], best_path: TagPath, scores: dict[TagPath, float]
) -> list[_BlockGroup]:
    """Return each block's group. The container is the best path's article or, if it has none, its blocks' parents."""
    if best_path.article:
        return [
            _BlockGroup(block.path, block.path.article is best_path.article)
            for block in blocks
        ]

    is_inside = {None: False} | {
        block.element.parent or block.element: True
        for block in blocks
        if block.path is best_path
    }
    groups, content_started = [], False
    for block in blocks:
        ancestors = [block.element]
        while ancestors[-1] not in is_inside:
            ancestors.append(ancestors[-1].parent)
        is_inside |= dict.fromkeys(ancestors, is_inside[ancestors[-1]])
        # The container may also hold a menu: exclude links before the first paragraph or directly in the page body.
        content_started |= block.path is best_path and best_path.depth > 1
        groups.append(
            _BlockGroup(
                block.path,
                is_inside[block.element]
                and (content_started or scores[block.path] > 0),
            )
        )
    return groups


def _smooth_scores(
    groups: list[_BlockGroup], base_scores: dict[_BlockGroup, float], best_path: TagPath
) -> dict[_BlockGroup, float]:
    """Raise each group's score to the highest weighted score among nearby blocks on related paths.

    This recovers an article's headings, lists and links, whose own ratios are low. Scores never propagate to a path
    with lower prior odds. Unless the container is the whole page, the best path's score propagates throughout it,
    even across long runs of short blocks.
    """
    smoothed = dict(base_scores)

    def propagate(source: _BlockGroup, target: _BlockGroup, weight: float) -> None:
        if (
            weight * base_scores[source] > smoothed[target]
            and source.inside == target.inside
        ):
            if target.path.odds >= source.path.odds and _is_related_path(
                source.path, target.path
            ):
                smoothed[target] = weight * base_scores[source]

    for i, group in enumerate(groups):
        if best_path.depth > 1:
            propagate(_BlockGroup(best_path, True), group, _GAUSSIAN_KERNEL[1])
        for offset, weight in (
            _GAUSSIAN_KERNEL.items() if group.inside or base_scores[group] else ()
        ):
            if 0 <= i + offset < len(groups):
                propagate(groups[i + offset], group, weight)
    return smoothed


def _is_related_path(source: TagPath, path: TagPath) -> bool:
    """Check whether `path` is in the same article as `source`, or at most `_MAX_RELATED_DEPTH` below its parent."""
    if source.article and source.article is path.article:
        return True
    container = source.parent or source
    for _ in range(min(path.depth - container.depth, _MAX_RELATED_DEPTH)):
        path = path.parent
    return path is container
