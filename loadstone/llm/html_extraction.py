"""Extract the main text of web pages using tag-path ratios (Wu et al., "Web News Extraction via Path Ratios", 2013).

Content is concentrated on a few root-to-leaf tag paths with long, punctuated text. Text length and
punctuation counts are aggregated per path, then smoothed over the tree so that an article's headings,
lists and short lines inherit the statistics of its paragraphs. The two features are fused into one
score, and blocks are kept if their path scores close enough to the page's best.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from loadstone.llm.html_blocks import HEADING_TAGS, Page, TagPath, parse_page
from loadstone.llm.tasks import apply_text_udf

# Tags, and tokens in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar""".split()
)

# Tokens that identify the article container on pages that do not use an <article> element.
ARTICLE_NAMES = frozenset("article entry post story".split())

# Paths with a mean block length below this, such as menus, are down-weighted proportionally.
MIN_PROSE_LENGTH = 60
MAX_LINK_DENSITY = 0.7

# Layout elements that divide a page into regions, and the fraction of a region's total propagated to its parent.
REGION_TAGS = frozenset("article center div form main section td".split())
DECAY = 0.15

_PUNCTUATION_PATTERN = re.compile("[.,;:!?…。、，！？؟।]")


@dataclass
class _PathStats:
    blocks: int = 0
    length: int = 0
    linked: int = 0
    punctuation: int = 0


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Add a ``text`` column with the main content extracted from the ``html`` column.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles are removed.
    Whitespace and line breaks within a block collapse to one space; blocks are joined by newlines.
    A path counts as content if its score is at least ``threshold`` times the best path's score.

    Pages that are null, empty or have no content give an empty string. Each page is parsed in full
    and independently, so duplicate rows are preserved and other columns pass through unchanged.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, threshold) for html in html_batch.to_pylist()],
            html_batch.type,
        )

    return pages.withColumn("text", apply_text_udf(extract_batch, "string", "html"))


def extract_page_text(html: str, threshold: float = 0.3) -> str:
    """Extract the main text from a single HTML page."""
    page = parse_page(html)
    stats_by_path = defaultdict(_PathStats)
    for block in page.blocks:
        stats = stats_by_path[block.path]
        stats.blocks += 1
        stats.length += len(block.text)
        stats.linked += block.linked
        stats.punctuation += len(_PUNCTUATION_PATTERN.findall(block.text))

    boilerplate_paths = _find_boilerplate_paths(page, stats_by_path)
    scores = _compute_fused_scores(
        page,
        {
            path: stats
            for path, stats in stats_by_path.items()
            if path not in boilerplate_paths
        },
    )
    min_score = threshold * max(scores.values(), default=0)
    content_paths = {
        path for path, score in scores.items() if score > 0 and score >= min_score
    }
    return "\n".join(block.text for block in page.blocks if block.path in content_paths)


def _find_boilerplate_paths(
    page: Page, stats_by_path: dict[TagPath, _PathStats]
) -> set[TagPath]:
    """Return the paths that pass through an element marked as boilerplate.

    An article's own header is exempt. So is a form or an element with a boilerplate name if it wraps
    the content: it contains ``body`` or ``main``, or it contains an ``h1`` and either is an ``article``
    or holds most of the text.
    """
    subtree_lengths = defaultdict(int)
    subtree_tags = defaultdict(set)
    for path in reversed(page.paths):
        subtree_lengths[path] += (
            stats_by_path[path].length if path in stats_by_path else 0
        )
        subtree_lengths[path.parent] += subtree_lengths[path]
        subtree_tags[path] |= {path.tag} & {"body", "main", "h1"}
        subtree_tags[path.parent] |= subtree_tags[path]

    boilerplate_paths = set()
    content_paths = _find_paths_inside(
        page, lambda path: path.tag == "main" or _is_article(path)
    )
    for path in page.paths:
        exempt_markers = {"header"} if path in content_paths else set()
        is_main_container = (
            path.tag == "article"
            or 2 * subtree_lengths[path] > subtree_lengths[page.paths[0]]
        )
        wraps_content = subtree_tags[path] - {"h1"} or (
            subtree_tags[path] and is_main_container
        )
        has_boilerplate_hint = (
            path.tag == "form" or (path.names & BOILERPLATE_NAMES) - exempt_markers
        )
        if (
            path.parent in boilerplate_paths
            or path.tag in BOILERPLATE_TAGS - exempt_markers
            or (has_boilerplate_hint and not wraps_content)
        ):
            boilerplate_paths.add(path)
    return boilerplate_paths


def _is_article(path: TagPath) -> bool:
    return path.tag == "article" or (
        path.tag in ("div", "section") and bool(path.names & ARTICLE_NAMES)
    )


def _find_paths_inside(
    page: Page, is_container: Callable[[TagPath], bool]
) -> set[TagPath]:
    descendants = set()
    for path in page.paths[1:]:
        if is_container(path.parent) or path.parent in descendants:
            descendants.add(path)
    return descendants


def _compute_fused_scores(
    page: Page, stats_by_path: dict[TagPath, _PathStats]
) -> dict[TagPath, float]:
    """Score paths by the geometric mean of smoothed length and punctuation, skipping link-heavy non-heading paths."""
    lengths, punctuation_counts = {}, {}
    for path, stats in stats_by_path.items():
        if stats.linked <= MAX_LINK_DENSITY * stats.length or path.tag in HEADING_TAGS:
            weight = min(stats.length / stats.blocks / MIN_PROSE_LENGTH, 1) * (
                1 - stats.linked / stats.length
            )
            lengths[path], punctuation_counts[path] = weight * stats.length, weight * (
                stats.punctuation + stats.blocks
            )
    smoothed_lengths = _smooth_over_tree(page, lengths)
    smoothed_punctuation = _smooth_over_tree(page, punctuation_counts)
    return {
        path: math.sqrt(smoothed_lengths[path] * smoothed_punctuation[path])
        for path in lengths
    }


def _smooth_over_tree(page: Page, values: dict[TagPath, float]) -> dict[TagPath, float]:
    """Sum the values up the tree, then give each path the maximum total among itself and its ancestors.

    Text elements, lists, tables and anything inside an article propagate their full total. Layout
    elements propagate their total scaled by ``DECAY``, which keeps page regions separate.
    """
    totals = defaultdict(float, values)
    article_paths = _find_paths_inside(page, _is_article)
    for path in reversed(page.paths[1:]):
        is_region_boundary = path.tag in REGION_TAGS and path not in article_paths
        totals[path.parent] += totals[path] * (DECAY if is_region_boundary else 1)
    for path in page.paths[1:]:
        totals[path] = max(totals[path], totals[path.parent])
    return totals
