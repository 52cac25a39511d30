"""Detect boilerplate around an article from element names, headings and page structure."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from penumbra.llm.html_tree import HEADING_TAGS, Block, Element

PROSE_CHARS = 100
BYLINE_CHARS = 60
MENU_LINK_DENSITY = 0.6
MENU_LINKS = 3
# Matches comment section headings in English, German, French and Spanish.
COMMENT_HEADING = re.compile(
    r"(\d+ |readers?'? |user )?(comments?|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?"
    r"|\d+ (responses?|reply|replies)|leave a (comment|reply)",
    re.IGNORECASE,
)
BYLINE_PATTERN = re.compile(r"\d|:$")


def remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop blocks that are inside a boilerplate element or under a comment section heading.

    An element that contains the title and most of the prose is treated as a page wrapper and kept,
    regardless of its name. A nested article is treated as a comment, following the HTML standard.
    """
    prose_chars = Counter()
    for block in blocks:
        if block.element.tag not in HEADING_TAGS and len(block.text) >= PROSE_CHARS:
            prose_chars[block.element] += len(block.text) - block.link_chars
    for element in elements[:0:-1]:
        prose_chars[element.parent] += prose_chars[element]
    title_containers = _find_elements_containing(elements, {"h1", "main"})
    heading_containers = _find_elements_containing(elements, {"h1", "h2", "main"})
    article_elements = collect_subtrees(
        elements, {element for element in elements if element.tag == "article"}
    )

    boilerplate = set()
    for element in elements:
        has_title = element in (
            heading_containers if element.tag == "form" else title_containers
        )
        is_page_wrapper = (
            has_title and 2 * prose_chars[element] > prose_chars[elements[0]]
        )
        is_comment = (
            element.tag == "article"
            and element.parent in article_elements
            and not has_title
        )
        if (
            element.parent in boilerplate
            or is_comment
            or (element.is_clutter and not is_page_wrapper)
        ):
            boilerplate.add(element)
    return _drop_comment_sections(
        elements, [block for block in blocks if block.element not in boilerplate]
    )


def find_unlabelled_comments(elements: list[Element]) -> set[Element]:
    """Return elements that are structured like comments, along with their descendants.

    A thread is two or more siblings with the same tag and classes that all start with a byline.
    """
    sibling_groups = defaultdict(list)
    for element in elements:
        if element.chars and element.tag in (
            "div",
            "li",
            "article",
            "section",
            "blockquote",
        ):
            sibling_groups[element.parent, element.tag, element.classes].append(element)
    threads = (
        posts
        for posts in sibling_groups.values()
        if len(posts) > 1 and all(map(_has_byline, posts))
    )
    return collect_subtrees(elements, {post for posts in threads for post in posts})


def is_menu(element: Element) -> bool:
    """Return whether an element is a list or row that consists mostly of links."""
    is_list = (
        element.tag in ("div", "section", "ul", "ol", "table")
        or element.links >= MENU_LINKS
    )
    return is_list and element.link_density > MENU_LINK_DENSITY


def is_teaser(element: Element) -> bool:
    """Return whether an element starts with a subheading (h2-h6) that is mostly link text."""
    first_block = element.opening
    return first_block.element.tag in HEADING_TAGS - {
        "h1"
    } and 2 * first_block.link_chars > len(first_block.text)


def collect_subtrees(elements: list[Element], roots: set[Element]) -> set[Element]:
    """Return ``roots`` and all their descendants."""
    found = set(roots)
    for element in elements if found else ():
        if element.parent in found:
            found.add(element)
    return found


def _find_elements_containing(elements: list[Element], tags: set[str]) -> set[Element]:
    found = {element for element in elements if element.tag in tags}
    for element in elements[:0:-1]:
        if element in found:
            found.add(element.parent)
    return found


def _drop_comment_sections(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop each comment section heading and all blocks after it in the same container."""
    cutoffs = {}
    for index, (element, text, _) in enumerate(blocks):
        if (
            index
            and element.tag in HEADING_TAGS - {"h1"}
            and COMMENT_HEADING.fullmatch(text)
        ):
            cutoffs.setdefault(element.parent, index)
    if not cutoffs:
        return blocks
    for element in elements:
        cutoffs[element] = min(
            cutoffs.get(node, len(blocks)) for node in (element, element.parent)
        )
    return [
        block for index, block in enumerate(blocks) if index < cutoffs[block.element]
    ]


def _has_byline(post: Element) -> bool:
    """Return whether a post starts with a byline followed by more text.

    A byline is a short non-heading line with a link, a digit (as in a date) or a trailing colon.
    """
    element, text, link_chars = post.opening
    is_short_line = element.tag not in HEADING_TAGS and len(text) <= min(
        BYLINE_CHARS, post.chars - 1
    )
    return is_short_line and bool(link_chars or BYLINE_PATTERN.search(text))
