"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

Article paragraphs lie on root-to-leaf tag paths with a lot of text and punctuation per node, while menus, buttons and
short comments have little. Both ratios are computed per path, smoothed so that headings, lists and tables benefit from
the surrounding prose, then combined and thresholded. Only blocks on paths that pass the threshold (content blocks) are
kept, even inside an article element. The article is the region led by its headline that spans all sibling content.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from whistlebook.llm.html_blocks import HEADINGS, TEXT_TAGS, Block, Element, Page
from whistlebook.llm.html_hints import compute_text_weights

PUNCTUATION = ".,;:!?。，、！？"

# A block within body text gets at least this fraction of the ratios of the neighbouring prose.
SMOOTHING_FACTOR = 0.9

# Threshold bounds: the combined ratio of one character (the minimum to pass) and of two short sentences (always pass).
_LEAST_RATIO, _PROSE_RATIO = 1.0, 14.0

# Siblings on the same tag path are treated as a link list if their fraction of non-link text is below this.
_MIN_NON_LINK_RATIO = 0.4

# Blocks to search for content after a headline, and a region's score multiplier (once for a headline, once for its tag).
_HEADLINE_REACH, _REGION_BONUS = 5, 3


class Path(NamedTuple):
    """A tag path's id, whether its text is mostly links, and the text weight derived from the page's markup hints."""

    number: int
    is_linked: bool
    weight: float


def main_text(html: Column | str, threshold: float = 0.5) -> Column:
    """Extract a page's article text, one block per line in page order, with entities decoded and whitespace collapsed.

    A path passes if its combined ratio reaches that of prose or `threshold` times the page's maximum. Ties between
    regions go to the first. Null, empty and textless pages return an empty string, and long pages are not truncated.
    Rows are processed independently: duplicates get the same result, empty input stays empty and no other column is read.
    """

    @F.arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        articles = (
            extract_article_blocks(Page(page or ""), threshold)
            for page in pages.to_pylist()
        )
        return pa.array(
            ["\n".join(block.text for block in blocks) for blocks in articles],
            pa.string(),
        )

    return extract_main_text(html)


def extract_article_blocks(page: Page, threshold: float = 0.5) -> list[Block]:
    """Return the blocks that make up the page's article."""
    paths = block_paths(page)
    ratios = path_ratios(page, paths)
    min_ratio = max(
        min(threshold * max(ratios.values(), default=0), _PROSE_RATIO), _LEAST_RATIO
    )
    is_content = [ratios[path] >= min_ratio for path in paths]
    if not any(is_content):
        return []
    region = _CandidateRegions(page, paths, is_content).best()
    indices = [i for i in region if is_content[i]]
    # Drop trailing headings that only introduce rejected blocks.
    while (
        len(indices) > 1
        and page.blocks[indices[-1]].element.tag in HEADINGS
        and indices[-1] + 1 in region
    ):
        indices.pop()
    return [page.blocks[i] for i in indices]


def block_paths(page: Page) -> list[Path]:
    """Return the tag path of each block."""
    weights = compute_text_weights(page)
    non_link_margins = Counter()
    for block in page.blocks:
        margin = block.plain_chars / len(block.text) - _MIN_NON_LINK_RATIO
        non_link_margins[block.element.parent, block.element.path] += margin
    elements = (block.element for block in page.blocks)
    return [
        Path(el.path, non_link_margins[el.parent, el.path] < 0, weights[el])
        for el in elements
    ]


def path_ratios(page: Page, paths: Sequence[Path]) -> dict[Path, float]:
    """Return, for each path, the geometric mean of its smoothed per-node text length and (1 + punctuation count).

    Link text is excluded from the length, and the remaining text is scaled by the path's weight.
    """
    length = _smooth_path_counts(
        page, paths, (block.plain_chars for block in page.blocks)
    )
    punct = _smooth_path_counts(
        page,
        paths,
        (1 + sum(map(block.text.count, PUNCTUATION)) for block in page.blocks),
    )
    return {path: (length[path] * punct[path]) ** 0.5 for path in length}


def _mean_by_path(paths: Sequence[Path], values: Iterable[float]) -> dict[Path, float]:
    totals = dict.fromkeys(paths, 0.0)
    for path, value in zip(paths, values):
        totals[path] += value
    return {path: totals[path] / count for path, count in Counter(paths).items()}


def _smooth_path_counts(
    page: Page, paths: Sequence[Path], counts: Iterable[int]
) -> dict[Path, float]:
    """Return each path's mean count per node, after smoothing every block up towards its highest-scoring neighbour.

    A block's neighbours are all blocks in its container. For body text tags they also include the lower-scoring of the
    two blocks adjacent to that container and, except for paragraphs, all blocks in the container's parent. Link lists
    and blocks down-weighted by markup hints are not smoothed.
    """
    path_means = _mean_by_path(paths, counts)
    base_ratios = [path_means[path] * path.weight for path in paths] + [0.0]
    subtree_max = dict.fromkeys([None, *page.elements], 0.0)
    for block, ratio in zip(page.blocks, base_ratios):
        subtree_max[block.element] = max(subtree_max[block.element], ratio)
    for element in reversed(page.elements):
        subtree_max[element.parent] = max(
            subtree_max[element.parent], subtree_max[element]
        )

    def smooth_block(i: int) -> float:
        tag = page.blocks[i].element.tag
        container = page.blocks[i].element.container
        if (
            paths[i].weight < 1
            or paths[i].is_linked
            and tag not in HEADINGS | {"p", "blockquote"}
        ):
            return base_ratios[i]
        neighbour_max = subtree_max[container]
        if tag in TEXT_TAGS and not paths[i].is_linked:
            adjacent_min = min(
                base_ratios[container.first - 1], base_ratios[container.end]
            )
            neighbour_max = max(
                neighbour_max,
                adjacent_min,
                0 if tag == "p" else subtree_max[container.parent],
            )
        return max(base_ratios[i], SMOOTHING_FACTOR * neighbour_max)

    return _mean_by_path(paths, map(smooth_block, range(len(paths))))


class _CandidateRegions:
    """Candidate article regions of a page, scored by the length of their content text."""

    def __init__(
        self, page: Page, paths: Sequence[Path], is_content: Sequence[bool]
    ) -> None:
        self._page, self._paths = page, paths
        is_heading = [block.element.tag in HEADINGS for block in page.blocks]
        self._text = [
            content * (not heading) * block.plain_chars
            for block, content, heading in zip(page.blocks, is_content, is_heading)
        ]
        breaks = (
            heading or not content for content, heading in zip(is_content, is_heading)
        )
        self._text_before = [0, *accumulate(self._text)]
        self._breaks_before = [0, *accumulate(breaks)]
        self._n_alike = Counter(
            (el.parent, el.path)
            for el in page.elements
            if el.names and self._text_in(el)
        )
        self._grown: dict[Element, Element] = {}
        self._holder: dict[Element, Element] = {}
        self._survey()

    def best(self) -> range:
        """Return the best region's block indices. If it is the whole page, stop after the last prose container."""
        blocks = self._page.blocks
        body = self._page.elements[0]
        chars_by_container = Counter()
        chars_by_path = Counter()
        for block, path, n_chars in zip(blocks, self._paths, self._text):
            chars_by_container[block.element.container] += n_chars
            chars_by_path[path] += n_chars
        headline_regions = dict.fromkeys(
            self._grown[self._holder[blocks[i].element]] for i in self._headlines()
        )

        def score(region: Element) -> int:
            return self._text_in(region) * _REGION_BONUS ** (
                (region in headline_regions) + (region.tag in ("article", "main"))
            )

        region = max(
            [
                *headline_regions,
                self._grown[max(chars_by_container, key=chars_by_container.get)],
            ],
            key=score,
        )
        if region is not body:
            return range(region.first, region.end)
        prose_path = max(chars_by_path, key=chars_by_path.get)
        return range(
            max(
                block.element.container.end
                for block, path in zip(blocks, self._paths)
                if path == prose_path
            )
        )

    def _text_in(self, element: Element) -> int:
        return self._text_before[element.end] - self._text_before[element.first]

    def _headlines(self) -> list[int]:
        """Return the indices of h1 blocks closely followed by content text, falling back to h2 blocks."""
        full_weight_indices = [
            i for i, path in enumerate(self._paths) if path.weight == 1
        ]
        ends = [
            *full_weight_indices[_HEADLINE_REACH:],
            *[len(self._paths)] * _HEADLINE_REACH,
        ]
        candidates = [
            i
            for i, end in zip(full_weight_indices, ends)
            if self._text_before[end] > self._text_before[i]
        ]
        h1_indices, h2_indices = (
            [i for i in candidates if self._page.blocks[i].element.tag == tag]
            for tag in ("h1", "h2")
        )
        return h1_indices or h2_indices

    def _survey(self) -> None:
        """Precompute each element's nearest ancestor-or-self with content text, and the region it expands to.

        An article or main element is never split. Otherwise, an element merges into its nearest ancestor with more
        content if that ancestor more than doubles the text, adds a similar sibling, or adds only uninterrupted prose.
        """
        body = self._page.elements[0]
        semantic_root = {body: None}
        larger_ancestor = {body: None}
        is_repeated = {body: False}
        self._grown[body] = self._holder[body] = body
        for element in self._page.elements[1:]:
            parent = element.parent
            n_chars = self._text_in(element)
            self._holder[element] = element if n_chars else self._holder[parent]
            is_in_article = (
                semantic_root[parent] and semantic_root[parent].tag == "article"
            )
            semantic_root[element] = (
                element
                if element.tag in ("article", "main") and not is_in_article
                else semantic_root[parent]
            )
            has_all_parent_text = n_chars == self._text_in(parent)
            outer = larger_ancestor[element] = (
                larger_ancestor[parent] if has_all_parent_text else parent
            )
            is_repeated[element] = (
                is_repeated[parent]
                if has_all_parent_text
                else self._n_alike[parent, element.path] > 1
            )
            should_merge = outer and (
                is_repeated[element]
                or self._text_in(outer) > 2 * n_chars
                or self._runs_on(element, outer)
            )
            enclosing_root = (
                semantic_root[element]
                if semantic_root[element] is not element
                else None
            )
            self._grown[element] = (
                self._grown[enclosing_root or outer]
                if enclosing_root or should_merge
                else element
            )

    def _runs_on(self, inner: Element, outer: Element) -> bool:
        break_counts = [
            self._breaks_before[i]
            for i in (outer.first, inner.first, inner.end, outer.end)
        ]
        before, _, after = (
            later - earlier for earlier, later in pairwise(break_counts)
        )
        return before + after == 0
