"""Main text extraction from web pages using tag-path ratios.

The blocks of an article share a few tag paths, and those paths contain long, punctuated text (Wu et
al., "Web news extraction via path ratios", 2013). Text length and punctuation are aggregated per
path, combined into one score, smoothed over neighbouring paths and compared with a threshold.
Elements that the markup identifies as non-content, such as scripts, menus and ads, are excluded.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazeline.llm.html_blocks import (
    HEADINGS,
    TEXT_TAGS,
    TextBlock,
    TagPath,
    parse_blocks,
)
from hazeline.llm.texts import Texts, with_text_columns

# Sentence and clause punctuation in Latin, CJK, Arabic and Indic scripts.
PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؛؟।]")
# Gaussian weights (standard deviation of 0.5 levels) for paths 0, 1 and 2 regions apart.
_SMOOTHING_KERNEL = tuple(math.exp(-2 * distance**2) for distance in range(3))


@dataclass(slots=True)
class _PathStats:
    blocks: int = 0
    chars: int = 0
    plain_chars: int = 0
    marks: int = 0

    def add(self, block: TextBlock) -> None:
        self.blocks += 1
        self.chars += len(block.text)
        self.plain_chars += len(block.text) - block.link_chars
        self.marks += len(PUNCTUATION.findall(block.text))

    def fused(self) -> float:
        """Return the geometric mean of total and per-block text length and punctuation count."""
        length = self.plain_chars
        punct_count = self.marks + 1
        return (
            length * (length / self.blocks) * punct_count * (punct_count / self.blocks)
        ) ** 0.25


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Extract the main text of each ``html`` page into a ``text`` column, without a shuffle.

    A tag path counts as content if its smoothed score is at least ``threshold`` times the page's
    highest score. Character references are decoded, whitespace is collapsed, and blocks are joined
    with a single space in document order. Malformed, truncated, very long and deeply nested markup
    is parsed in full. A null or empty page, or one without main text, produces an empty string.
    Ids are not used, so rows with null ids and duplicate rows are preserved. Empty input produces
    empty output.
    """

    def extract_chunk(chunk: Texts) -> Sequence:
        decoded_pages = (
            page.decode(errors="replace") for page in chunk.to_arrow().to_pylist()
        )
        return [[extract_page_text(html, threshold) for html in decoded_pages]]

    return with_text_columns(pages, col("html"), extract_chunk, "text string")


def extract_page_text(html: str, threshold: float = 0.4) -> str:
    """Return the text of a page's content blocks and the headings that introduce them."""
    blocks, paths = parse_blocks(html)
    path_stats: dict[TagPath, _PathStats] = defaultdict(_PathStats)
    for block in blocks:
        path_stats[block.path].add(block)
    scores = _smooth_path_scores(path_stats, paths)
    min_score = threshold * max(scores.values(), default=0)
    content_blocks, in_content = [], False
    for block in reversed(blocks):
        path = block.path
        is_content_heading = (
            in_content
            and path.tag in HEADINGS
            and _is_near_content(path, content_blocks[-1].path)
        )
        in_content = is_content_heading or 0 < min_score <= scores[path]
        if in_content:
            content_blocks.append(block)
    return " ".join(block.text for block in reversed(content_blocks))


def _is_near_content(heading: TagPath, content: TagPath) -> bool:
    """Check if the heading's parent or non-root grandparent is a near ancestor of ``content``."""
    ancestors = []
    while content.parent is not None and len(ancestors) < len(_SMOOTHING_KERNEL):
        content = content.parent
        ancestors.append(content)
    grandparent = heading.parent.parent
    return heading.parent in ancestors or (
        grandparent in ancestors and grandparent.parent is not None
    )


def _smooth_path_scores(
    path_stats: dict[TagPath, _PathStats], paths: list[TagPath]
) -> dict[TagPath, float]:
    """Smooth each path's score over neighbouring paths, with weights decaying by region distance.

    This lets headings, lists and tables share the score of the surrounding paragraphs. Each
    smoothed score is then scaled by the path's fraction of non-link text.
    """
    region_by_path: dict[TagPath, TagPath] = {}
    for path in paths:
        region_by_path[path] = path.article or (
            region_by_path[path.parent] if path.tag in TEXT_TAGS else path
        )
    smoothed: dict[TagPath | None, float] = defaultdict(float)
    for path, stats in path_stats.items():
        region = region_by_path[path]
        score = stats.fused()
        for weight, next_weight in zip(_SMOOTHING_KERNEL, (*_SMOOTHING_KERNEL[1:], 0)):
            smoothed[region] += score * (weight - next_weight)
            region = region.parent or region
    for path in paths:
        smoothed[path] += smoothed[path.parent]
    return {
        path: smoothed[path] * stats.plain_chars / stats.chars
        for path, stats in path_stats.items()
    }
