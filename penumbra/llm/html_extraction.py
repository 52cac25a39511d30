"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors
with decreasing weight. A container's score is discounted by its link density. The highest-scoring
container is kept, together with any siblings that appear to continue the article.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column

from penumbra.functions.expressions import ColumnOrName
from penumbra.llm.html_clutter import (
    is_menu,
    is_teaser,
    remove_boilerplate,
    find_unlabelled_comments,
    collect_subtrees,
)
from penumbra.llm.html_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    parse_page,
)
from penumbra.llm.texts import make_text_udf

COMMAS = ",،、，"
FULL_PARAGRAPH_CHARS = 25
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_FACTOR = 1.25
TITLE_FACTOR = 2
ARTICLE_FACTOR = 2
ARTICLE_TAG_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10
MIN_SIBLING_CHARS = 80
MAX_SIBLING_LINK_DENSITY = 0.25
EMBEDDED_CONTENT_TAGS = {"blockquote", "dl", "figure", "ol", "ul"}


def extract_main_text(html: ColumnOrName) -> Column:
    """Extract a page's article text, without menus, notices, adverts, forms, scripts or comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a single space in document order. The result is empty if the page is null, empty or only
    boilerplate. Score ties go to the first container. No shuffle is needed.
    """
    return make_text_udf(
        lambda pages: pa.array(map(extract, pages), pa.string()), "string"
    )(html)


def extract(html: str) -> str:
    """Extract the main text of a single page; see :func:`extract_main_text`."""
    elements, blocks = parse_page(html)
    blocks = remove_boilerplate(elements, blocks)
    if not blocks:
        return ""
    _accumulate_char_counts(elements, blocks)
    _score_blocks(_select_scoring_blocks(elements, blocks))
    top_candidate = _expand_to_article(
        max((element for element in elements if element.points), key=_adjusted_score)
    )
    if top_candidate.link_density == 1:
        return ""

    top_index = elements.index(top_candidate)
    content_elements = {top_candidate}
    for index, element in enumerate(elements):
        if element.parent in content_elements:
            if not is_menu(element):
                content_elements.add(element)
        elif element.parent is top_candidate.parent and _is_article_continuation(
            top_candidate, element, before=index < top_index
        ):
            content_elements.add(element)
    return " ".join(block.text for block in blocks if block.element in content_elements)


def _accumulate_char_counts(elements: list[Element], blocks: list[Block]) -> None:
    for block in blocks:
        block.element.chars += len(block.text)
        block.element.link_chars += block.link_chars
        for element in takewhile(
            lambda node: not node.opening, _iter_self_and_ancestors(block.element)
        ):
            element.opening = block
    for element in elements[:0:-1]:
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _select_scoring_blocks(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Select the blocks to score, restricted to those inside ``main`` if it has any.

    Comments are excluded unless there is no other substantial text.
    """
    main_elements = collect_subtrees(
        elements, {element for element in elements if element.tag == "main"}
    )
    blocks = [block for block in blocks if block.element in main_elements] or blocks
    comments = find_unlabelled_comments(elements)
    non_comment_blocks = [block for block in blocks if block.element not in comments]
    has_prose = any(
        element.tag not in HEADING_TAGS and len(text) - link_chars > MIN_SIBLING_CHARS
        for element, text, link_chars in non_comment_blocks
    )
    return non_comment_blocks if has_prose else blocks


def _score_blocks(blocks: list[Block]) -> None:
    for element, text, _ in blocks:
        score = 1 + sum(map(text.count, COMMAS)) + min(len(text) / 100, 3)
        score *= min(len(text) / FULL_PARAGRAPH_CHARS, 1)
        is_text_only = element.chars == len(text) and not element.is_content
        is_paragraph = element.parent and (
            element.tag in PARAGRAPH_TAGS or is_text_only
        )
        containers = _iter_self_and_ancestors(
            element.parent if is_paragraph else element
        )
        for weight, container in zip(ANCESTOR_WEIGHTS, containers):
            container.points += weight * score


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _adjusted_score(element: Element) -> float:
    """Return a container's score, boosted by markup hints and discounted by link density."""
    first_element = element.opening.element
    score = element.points * (CONTENT_FACTOR if element.is_content else 1)
    if first_element.tag == "h1" and first_element.parent is element:
        score *= TITLE_FACTOR
    if element.is_article and not is_teaser(element):
        score = score * ARTICLE_FACTOR + ARTICLE_TAG_BONUS * (element.tag == "article")
    return score * (1 - element.link_density)


def _expand_to_article(top_candidate: Element) -> Element:
    """Return the nearest enclosing article, or else the outermost wrapper that adds no text."""
    ancestors = list(_iter_self_and_ancestors(top_candidate))
    articles = [element for element in ancestors if element.tag == "article"]
    if articles:
        return articles[0]
    container = next(
        element for element in ancestors if element.tag not in ("tr", "tbody", "li")
    )
    return [element for element in ancestors if element.chars == container.chars][-1]


def _is_article_continuation(
    top_candidate: Element, sibling: Element, before: bool
) -> bool:
    """Return whether a sibling of the top candidate is its title or part of the same article."""
    if not sibling.chars or sibling.link_density > MAX_SIBLING_LINK_DENSITY:
        return False
    if sibling.tag in HEADING_TAGS:
        return before
    first_element, text, _ = sibling.opening
    if first_element.tag == "h1" and sibling.chars == len(text):
        return before and top_candidate.opening.element.tag not in HEADING_TAGS
    if top_candidate.tag in ("article", "main") and sibling.tag != top_candidate.tag:
        return False
    if sibling.tag in PARAGRAPH_TAGS:
        return sibling.chars > MIN_SIBLING_CHARS
    starts_with_prose = (
        first_element.tag not in HEADING_TAGS and len(text) > MIN_SIBLING_CHARS
    )
    if sibling.tag in EMBEDDED_CONTENT_TAGS:
        return starts_with_prose
    if (
        top_candidate.tag == sibling.tag != "article"
        and top_candidate.classes == sibling.classes
    ):
        if (
            top_candidate.classes
            or top_candidate.tag == "section"
            or (first_element.tag == "p" and starts_with_prose)
        ):
            return True
    score = sibling.points * (1 - sibling.link_density)
    return score >= max(MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * top_candidate.points)
