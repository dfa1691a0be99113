"""Weight a page's text using boilerplate hints in its markup. Tag-path ratios make the final classification."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import accumulate

from whistlebook.llm.html_blocks import (
    ADVERT_WORDS,
    TEXT_TAGS,
    Block,
    Element,
    Page,
    match_name_keywords,
)

# Tags that HTML defines as peripheral to the content, and class, id and role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies footer gdpr "
    "header hidden masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share sidebar social subscribe toolbar widget".split()
)

# A generic container with one of these name prefixes is boilerplate, unless the suffix only describes page state.
_BOILERPLATE_PREFIX = re.compile(
    r"(?<!\S)(ads?|advert\w*?|comments?|consent|cookies?|footer|nav|newsletter|promo|sidebar)[-_]"
    r"(?!free|open|closed|enabled|disabled)"
)
_ARTICLE_HEADER = re.compile("article|content|entry|post|story")

# Text weights for elements with a boilerplate name, and for similar siblings that each start with a byline.
_NAMED_WEIGHT, _SIGNED_WEIGHT = 0.01, 0.1
_MAX_BYLINE_LENGTH = 40


def compute_text_weights(page: Page) -> dict[Element, float]:
    """Compute a text weight from 0 to 1 for each element. An element's weight propagates to its descendants.

    Boilerplate hints are ignored on an article's own header, and on wrappers, which contain most of the text along
    with a headline or the main element.
    """
    cumulative_chars = [0, *accumulate(block.plain_chars for block in page.blocks)]
    with_h1_or_main = set()
    in_article = set()
    byline_entries = _find_byline_entries(page)
    for element in reversed(page.elements):
        if element.tag in ("h1", "main") or element in with_h1_or_main:
            with_h1_or_main |= {element, element.parent}

    weights = {page.elements[0]: 1.0}
    for element in page.elements[1:]:
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        tags = {element.tag} & _BOILERPLATE_TAGS
        words = match_name_keywords(element.names, _BOILERPLATE_WORDS)
        if element.tag in ("div", "ol", "ul"):
            words.update(_BOILERPLATE_PREFIX.findall(element.names))
        has_most_text = (
            2 * (cumulative_chars[element.end] - cumulative_chars[element.first])
            > cumulative_chars[-1]
        )
        is_wrapper = element in with_h1_or_main and has_most_text and tags <= {"form"}
        is_own_header = tags | words == {"header"} and (
            element in in_article or _ARTICLE_HEADER.search(element.names)
        )
        if is_wrapper or is_own_header:
            weight = 1.0
        elif tags or element.hidden:
            weight = 0.0
        else:
            # HTML uses nested articles for comments on the enclosing article.
            is_nested = (
                element.tag == "article"
                and element.parent in in_article
                and not has_most_text
            )
            weight = (
                _NAMED_WEIGHT
                if words
                else _SIGNED_WEIGHT if is_nested or element in byline_entries else 1.0
            )
        weights[element] = min(weight, weights[element.parent])
    return _downweight_outside_content(page, weights)


def _downweight_outside_content(
    page: Page, weights: dict[Element, float]
) -> dict[Element, float]:
    """Downweight elements outside the main content, if it is marked up. Headlines are exempt if the content has none.

    In order of preference, the content is an article with a headline, one with most of the text, or the main element.
    """
    cumulative_chars = [
        0,
        *accumulate(
            block.plain_chars * weights[block.element] for block in page.blocks
        ),
    ]
    with_headline = set()
    for element in reversed(page.elements):
        if element.tag == "h1" or element in with_headline:
            with_headline |= {element, element.parent}

    def count_weighted_chars(element: Element) -> float:
        return cumulative_chars[element.end] - cumulative_chars[element.first]

    articles = [
        element
        for element in page.elements
        if element.tag == "article" and weights[element] == 1
    ]
    candidates = (
        [article for article in articles if article in with_headline]
        or [
            article
            for article in articles
            if 2 * count_weighted_chars(article) > cumulative_chars[-1]
        ]
        or [
            element
            for element in page.elements
            if element.tag == "main" and count_weighted_chars(element)
        ]
    )
    if not candidates:
        return weights
    content = max(candidates, key=count_weighted_chars)

    def is_content(element: Element) -> bool:
        is_within = content.first <= element.first and element.end <= content.end
        return is_within or element.tag == "h1" and content not in with_headline

    return {
        element: weight if is_content(element) else weight * _NAMED_WEIGHT
        for element, weight in weights.items()
    }


def _find_byline_entries(page: Page) -> set[Element]:
    """Find similar multi-block siblings that each start with a name or a link, such as comments and teasers."""

    def is_byline(block: Block) -> bool:
        is_label = (
            block.element.tag not in TEXT_TAGS and len(block.text) <= _MAX_BYLINE_LENGTH
        )
        return (
            is_label
            and block.text[0].isalpha()
            or block.element.tag == "p"
            and not block.plain_chars
        )

    siblings_by_path = defaultdict(list)
    for element in page.elements:
        if element.end - element.first > 1:
            siblings_by_path[element.parent, element.path].append(element)
    groups = (group for group in siblings_by_path.values() if len(group) > 1)
    bylined = (
        group
        for group in groups
        if all(is_byline(page.blocks[element.first]) for element in group)
    )
    uniform = (
        group
        for group in bylined
        if len({page.blocks[element.first].element.path for element in group}) == 1
    )
    headlines = [
        0,
        *accumulate(block.element.tag in ("h1", "h2") for block in page.blocks),
    ]
    return {
        element
        for group in uniform
        for element in group
        if headlines[element.first] == headlines[element.end]
    }
