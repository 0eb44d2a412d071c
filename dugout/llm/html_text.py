"""Extract a page's article using tag-path ratios (based on Wu, Li, Hu and Wu, CIKM 2013).

An article's blocks share a few root-to-leaf tag paths that are rich in text and punctuation, both
in total and per block. The paths of menus and notices have little of either. The algorithm:

1. Aggregate text length and punctuation per tag path. Linked text is not counted.
2. Fuse the totals and per-block ratios into one score per path, weighted by the path's location and
   the names of its elements (see ``html_paths``).
3. Smooth the scores: neighbouring blocks in the same container boost a path, which picks up the
   article's headings, lists and quotations.
4. Select all blocks of the paths that reach a given fraction of the best score.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

from pyspark.sql import Column

from dugout.llm.batches import make_text_udf
from dugout.llm.html_blocks import HEADING_TAGS, Block, Element, parse_page
from dugout.llm.html_paths import ARTICLE_TAGS, TagPath, build_tag_paths

Scores = dict[TagPath, float]

THRESHOLD = 0.3

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？]")
# Gaussian kernel over the distance between blocks in page order.
_NEIGHBOUR_WEIGHTS = {
    offset: math.exp(-(offset**2) / 18) for offset in (-3, -2, -1, 1, 2, 3)
}
_CONTAINER_EXIT_DECAY = 0.2
_WEIGHT_OUTSIDE_ARTICLE = 0.1
_WEIGHT_OUTSIDE_CORE = 0.5
_WEIGHT_IN_RECORDS = 0.05
_WEIGHT_SUSPECTED_BOILERPLATE = 0.02
_WEIGHT_INTO_INSET = 0.2
# Suspected boilerplate is compared with at least a short sentence's score, even on a sparse page.
_MIN_COMPETING_SCORE = 3.0
# Containers that structure text rather than page layout.
_TEXT_CONTAINER_TAGS = frozenset("blockquote dd dl li ol section ul".split())


@dataclass(slots=True)
class _PathTotals:
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0

    @property
    def unlinked_share(self) -> float:
        return max(0.0, 1 - self.link_chars / self.chars)

    @property
    def fused(self) -> float:
        """The geometric mean of text length, punctuation count and their per-block averages."""
        length = self.chars * self.unlinked_share
        punctuation = self.marks + 1
        return (
            length * punctuation * (length / self.blocks) * (punctuation / self.blocks)
        ) ** 0.25


def main_text(markup: Column | str, threshold: float = THRESHOLD) -> Column:
    """Apply ``extract`` to an HTML column. The result depends on no other row or column."""
    return make_text_udf(
        lambda pages: [extract(page, threshold) for page in pages.to_pylist()], "string"
    )(markup)


def extract(markup: str | None, threshold: float = THRESHOLD) -> str:
    """Return the article's blocks in page order, separated by blank lines.

    Null input or a page with no article returns an empty string. Character references are decoded
    and whitespace within a block is collapsed to one space. Time and memory are linear in the page
    length, regardless of nesting. Paths with equal scores are treated the same.
    """
    page = parse_page(markup or "")
    paths = build_tag_paths(page)
    blocks = [block for block in page.blocks if block.element in paths]
    totals = _aggregate_by_path(blocks, paths)
    scores = _smooth_scores(
        _compute_neighbour_weights(blocks, paths), totals, _compute_path_scores(totals)
    )
    best_score = max(scores.values(), default=0)
    selected = {
        path
        for path, score in scores.items()
        if score > 0
        and score >= threshold * max(best_score, path.in_doubt * _MIN_COMPETING_SCORE)
    }
    return "\n\n".join(
        block.text for block in blocks if paths[block.element] in selected
    )


def _aggregate_by_path(
    blocks: list[Block], paths: dict[Element, TagPath]
) -> dict[TagPath, _PathTotals]:
    totals = defaultdict(_PathTotals)
    for block in blocks:
        path_totals = totals[paths[block.element]]
        path_totals.blocks += 1
        path_totals.chars += len(block.text)
        path_totals.link_chars += block.link_chars
        path_totals.marks += len(_PUNCTUATION.findall(block.text))
    return dict(totals)


def _compute_path_scores(totals: dict[TagPath, _PathTotals]) -> Scores:
    """Compute each path's score before smoothing."""
    has_article = any(path.in_article for path in totals)
    return {
        path: path_totals.fused
        * (_WEIGHT_OUTSIDE_ARTICLE if has_article and not path.in_article else 1)
        * (1 if path.in_core else _WEIGHT_OUTSIDE_CORE)
        * (_WEIGHT_IN_RECORDS if path.in_record else 1)
        * (_WEIGHT_SUSPECTED_BOILERPLATE if path.in_doubt else 1)
        for path, path_totals in totals.items()
    }


def _compute_neighbour_weights(
    blocks: list[Block], paths: dict[Element, TagPath]
) -> dict[TagPath, Scores]:
    """Map each path to the paths it can boost, with the weight between their closest blocks.

    Suspected boilerplate is excluded from smoothing, so it is scored on its own ratios only.
    """
    elements = [block.element for block in blocks if not paths[block.element].in_doubt]
    neighbour_weights = defaultdict(dict)
    for i, element in enumerate(elements):
        path = paths[element]
        for offset, weight in _NEIGHBOUR_WEIGHTS.items():
            source = (
                elements[i + offset] if 0 <= i + offset < len(elements) else element
            )
            if paths[source] is not path:
                target_weights = neighbour_weights[paths[source]]
                target_weights[path] = max(
                    target_weights.get(path, 0),
                    weight * _container_affinity(element, source, paths),
                )
    return neighbour_weights


def _smooth_scores(
    neighbour_weights: dict[TagPath, Scores],
    totals: dict[TagPath, _PathTotals],
    raw_scores: Scores,
) -> Scores:
    """Raise each path's score to its strongest neighbour's weighted score, highest scores first."""
    smoothed, tiebreaker = {}, count()
    heap = sorted(
        (-score, next(tiebreaker), path) for path, score in raw_scores.items()
    )
    while heap:
        neg_score, _, source = heappop(heap)
        if source not in smoothed:
            smoothed[source] = -neg_score
            for path, weight in neighbour_weights.get(source, {}).items():
                factor = weight * totals[path].unlinked_share
                heappush(heap, (neg_score * factor, next(tiebreaker), path))
    return smoothed


def _container_affinity(
    element: Element, source: Element, paths: dict[Element, TagPath]
) -> float:
    """Return 1 if ``element`` is in the container of ``source``, decaying per container exited.

    Containers nested in the article are not counted, and a heading may precede its text's container.
    """
    container = source.parent or source
    ancestor = element
    num_exits = (
        -1 if element.tag in HEADING_TAGS and element.start < source.start else 0
    )
    while ancestor is not container:
        if ancestor.depth > container.depth:
            ancestor = ancestor.parent
        else:
            num_exits += not _is_inner_container(container, paths.get(container.parent))
            container = container.parent
    is_inset = paths[element].is_inset and element.tag not in HEADING_TAGS
    return _CONTAINER_EXIT_DECAY ** max(num_exits, 0) * (
        _WEIGHT_INTO_INSET if is_inset else 1
    )


def _is_inner_container(container: Element, parent_path: TagPath | None) -> bool:
    if not parent_path or container.tag in ARTICLE_TAGS:
        return False
    return parent_path.in_article or (
        parent_path.in_core and container.tag in _TEXT_CONTAINER_TAGS
    )
