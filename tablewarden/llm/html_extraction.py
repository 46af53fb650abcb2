"""Main-text extraction using tag-path ratios, based on Wu, Li, Hu and Wu (2013).

Article content is concentrated in a few tag paths with high text and punctuation density per block,
while boilerplate such as menus and notices is spread over many low-density paths.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tablewarden.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    TagPath,
    extract_text_blocks,
)
from tablewarden.llm.runtime import arrow_column
from tablewarden.llm.texts import to_utf8_bytes

# Smoothing: the fraction of a score that propagates to inner and to outer containers.
INWARD, OUTWARD = 0.8, 0.3
# Fusion: the decay factor per container between a path and its title or the best path.
DISTANCE_DECAY = 0.75
# Fusion: the decay factor per paragraph between a title and the path, except the first, which may be a summary.
LATE_POSITION_PENALTY = 0.6
# Fusion: weights for a path with no preceding title, with no article markup, and in a post or outside the article.
UNTITLED, UNMARKED, ASIDE = 0.4, 0.25, 0.1
# Minimum number of characters in a paragraph, and of links in a menu.
PARAGRAPH_CHARS, MENU_LINKS = 60, 3
# Blocks that count as article content even when they are a single link. Other links are treated as menu items.
PROSE_TAGS = HEADING_TAGS | {"blockquote", "figcaption", "p"}

_PUNCTUATION_PATTERN = regex.compile(r"\p{Terminal_Punctuation}")


def extract_main_text(pages: DataFrame, *, threshold: float = 0.4) -> DataFrame:
    """Add a ``text`` column with the article in ``html``, one block per line and with boilerplate removed.

    Text length and punctuation are summed per tag path, converted to ratios, fused into one score and
    smoothed over neighbouring paths. The blocks of every path that reaches ``threshold`` times the
    best score are kept in full and in page order, with entities decoded and whitespace collapsed.
    Paths marked up as menus, footers, adverts, comments or similar are excluded. Without such markup,
    the article is the content that shares a container with the title and the best path; repeated posts
    with bylines after its last paragraph are treated as user comments. Ties go to the first path.

    Null or empty ``html``, or a page without an article, yields empty text. Malformed markup is parsed
    on a best-effort basis, and long pages are not truncated. Rows are processed independently, including
    duplicates. An existing ``text`` column is overwritten and all other columns are preserved.
    Empty input yields empty output. No shuffle is required.
    """

    def extract_batch(column: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(page.decode(errors="replace"), threshold)
                for page in column.to_pylist()
            ],
            "string",
        )

    return pages.withColumn(
        "text",
        arrow_column(
            pages.sparkSession, extract_batch, "string", to_utf8_bytes("html")
        ),
    )


def extract_page_text(page: str, threshold: float = 0.4) -> str:
    blocks = extract_text_blocks(page)
    path_stats = _compute_path_stats(blocks)
    raw_scores = {
        path: stats.evidence * _position_weight(path, stats.lead_in)
        for path, stats in path_stats.items()
    }
    if not any(raw_scores.values()):
        return ""
    best_path = max(raw_scores, key=raw_scores.get)
    article = _Story.around(best_path, path_stats[best_path])
    scores = _smooth_article_scores(
        _smooth_container_scores(_fuse_scores(raw_scores, article)), article, path_stats
    )
    content_paths = {
        path
        for path, score in scores.items()
        if score >= threshold and not _is_menu(path)
    }
    content_paths -= _find_orphaned_headings(
        content_paths, {block.path for block in blocks}
    )
    return "\n".join(block.text for block in blocks if block.path in content_paths)


class _TitleContext(NamedTuple):
    """The last ``h1`` before a block, its block index, and counts of the content between the two."""

    title: TagPath | None = None
    place: int = 0
    in_masthead: bool = False
    paragraphs: int = 0
    headings: int = 0
    leading_links: int = 0

    @property
    def has_menu(self) -> bool:
        return self.leading_links >= MENU_LINKS


@dataclass(slots=True)
class _PathStats:
    """Totals over one path's blocks, its first and last block indices, and the first block's title context."""

    lead_in: _TitleContext
    first: int
    last: int = 0
    blocks: int = 0
    chars: int = 0
    marks: int = 1

    def add(self, block_index: int, text: str) -> None:
        self.last = block_index
        self.blocks += 1
        self.chars += len(text)
        self.marks += len(_PUNCTUATION_PATTERN.findall(text))

    @property
    def evidence(self) -> float:
        """The geometric mean of four features: character and punctuation counts, each in total and per block."""
        return (
            self.chars
            * self.marks
            * (self.chars / self.blocks)
            * (self.marks / self.blocks)
        ) ** 0.25


class _Story(NamedTuple):
    """The detected article: its best path, its title and enclosing element if known, and its block index range."""

    best: TagPath
    title: TagPath | None
    body: TagPath | None
    places: range

    @classmethod
    def around(cls, best_path: TagPath, stats: _PathStats) -> "_Story":
        context = stats.lead_in
        title = stats.lead_in.title
        body = (
            best_path.article
            if best_path.article and best_path.article.tag == "article"
            else None
        )
        common_container = title and next(
            container
            for container in title.containers
            if container in best_path.containers
        )
        if not title or _is_site_title(context, common_container):
            return cls(best_path, None, body, range(stats.first, stats.last))
        if (
            not body
            and common_container.parent
            and (common_container is best_path.containers[0] or not context.has_menu)
        ):
            body = common_container
        return cls(
            best_path,
            title,
            body,
            range(stats.first if context.has_menu else context.place, stats.last),
        )


def _is_site_title(context: _TitleContext, common_container: TagPath) -> bool:
    """Return whether the title is too far from the text to be its headline. ``common_container`` encloses both."""
    at_page_level = not common_container.parent
    if context.in_masthead:
        return context.has_menu or context.headings > 0 or at_page_level
    in_separate_container = common_container is not context.title.containers[0]
    return in_separate_container and (
        context.has_menu or (context.headings > 0 and at_page_level)
    )


def _compute_path_stats(blocks: list[Block]) -> dict[TagPath, _PathStats]:
    """Aggregate block statistics for every path that is not marked up as boilerplate."""
    boilerplate = _find_boilerplate_paths(blocks)
    path_stats = {}
    context = _TitleContext()
    for block_index, (path, text) in enumerate(blocks):
        if path.tag == "h1" and all(node.is_masthead for node in boilerplate[path]):
            context = _TitleContext(
                path, block_index, in_masthead=bool(boilerplate[path])
            )
        if path.tag == "a" and not context.paragraphs:
            context = context._replace(leading_links=context.leading_links + 1)
        if boilerplate[path]:
            continue
        path_stats.setdefault(path, _PathStats(context, block_index)).add(
            block_index, text
        )
        if path.tag in HEADING_TAGS:
            context = context._replace(headings=context.headings + (path.tag != "h1"))
        elif path.tag != "a" and len(text) >= PARAGRAPH_CHARS:
            context = context._replace(paragraphs=context.paragraphs + 1)
    return path_stats


def _find_boilerplate_paths(blocks: list[Block]) -> dict[TagPath, list[TagPath]]:
    """Map each path to its boilerplate nodes. Boilerplate labels on wrappers of the main content are ignored."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.path] += len(block.text)
    candidate_paths = [path for path in char_counts if not path.excluded]
    subtree_chars = Counter()
    title_ancestors = set()
    wrappers = set()
    for path in candidate_paths:
        subtree_chars.update(dict.fromkeys(path.lineage, char_counts[path]))
        title_ancestors.update(path.lineage if path.tag == "h1" else ())
        wrappers.update(*(node.lineage for node in path.lineage if node.tag == "main"))
    unflagged_paths = [
        path
        for path in candidate_paths
        if not any(node.suspect for node in path.lineage)
    ]
    unflagged_chars = sum(
        char_counts[path]
        for path in unflagged_paths
        if path.tag != "a" and path.tag not in HEADING_TAGS
    )
    wrappers.update(
        path
        for path in title_ancestors
        if path.tag != "header" and subtree_chars[path] > unflagged_chars
    )
    wrappers.update(
        path
        for path in subtree_chars
        if path.tag == "article" and (path in title_ancestors or not unflagged_chars)
    )
    return {
        path: [
            node
            for node in path.lineage
            if node.excluded or (node.suspect and node not in wrappers)
        ]
        for path in char_counts
    }


def _position_weight(path: TagPath, context: _TitleContext) -> float:
    """Estimate how likely a path is to be article content from its position alone."""
    if path.tag == "a":
        return 0.0
    title = context.title
    weight = ASIDE if path.in_post else 1.0
    if title and title.article:
        weight *= 1.0 if title.article in path.lineage else ASIDE
    elif not path.article:
        weight *= UNMARKED
    if not title:
        return weight * UNTITLED
    paragraph_gap = (
        0 if context.in_masthead or context.has_menu else max(0, context.paragraphs - 1)
    )
    return weight * max(
        ASIDE,
        DISTANCE_DECAY ** _tree_distance(title, path)
        * LATE_POSITION_PENALTY**paragraph_gap,
    )


def _fuse_scores(
    raw_scores: dict[TagPath, float], article: _Story
) -> dict[TagPath, float]:
    """Normalize each path's score by the best score and weight it by proximity to the best path."""
    best_score = raw_scores[article.best]
    article_root = article.best.article or article.body or article.best.lineage[-1]
    return {
        path: score
        / best_score
        * DISTANCE_DECAY ** _tree_distance(article.best, path)
        * (1.0 if article_root in path.lineage else ASIDE)
        for path, score in raw_scores.items()
    }


def _smooth_container_scores(scores: dict[TagPath, float]) -> dict[TagPath, float]:
    """Propagate scores through the container tree, so headings and short lines are kept with their paragraphs."""
    container_max = defaultdict(float)
    subtree_max = defaultdict(float)
    for path, score in scores.items():
        container_max[path.containers[0]] = max(
            container_max[path.containers[0]], score
        )
        for container in path.containers:
            subtree_max[container] = max(subtree_max[container], score)
    smoothed = {}
    for path in scores:
        # The root encloses everything, so its containers do not inherit its score. Posts inherit no outer scores.
        ancestors = path.containers[: 1 if path.in_post else -1] or path.containers
        inherited_score = max(
            container_max[container] * INWARD**distance
            for distance, container in enumerate(ancestors)
        )
        smoothed[path] = max(inherited_score, subtree_max[ancestors[0]] * OUTWARD)
    return smoothed


def _smooth_article_scores(
    scores: dict[TagPath, float], article: _Story, path_stats: dict[TagPath, _PathStats]
) -> dict[TagPath, float]:
    """Propagate the best score to the article's title, paths starting in its block range, and the rest of its body."""
    article_paths = [
        path
        for path, stats in path_stats.items()
        if stats.first in article.places
        or (article.body in path.lineage and not path.in_post)
    ]
    return scores | {
        path: max(scores.get(path, 0.0), INWARD)
        for path in (article.title, *article_paths)
        if path
    }


def _find_orphaned_headings(
    content_paths: set[TagPath], all_paths: set[TagPath]
) -> set[TagPath]:
    """Find subheadings of elements whose other blocks were all dropped, such as a comment section's heading."""
    subheadings = {
        path for path in content_paths if path.tag in HEADING_TAGS and path.tag != "h1"
    }
    pruned_nodes = {node for path in all_paths - content_paths for node in path.lineage}
    pruned_nodes -= {
        node for path in content_paths - subheadings for node in path.lineage
    }
    return {path for path in subheadings if path.parent in pruned_nodes}


def _is_menu(path: TagPath) -> bool:
    return path.tag == "a" and path.parent.tag not in PROSE_TAGS


def _tree_distance(left: TagPath, right: TagPath) -> int:
    return len(set(left.containers).symmetric_difference(right.containers))
