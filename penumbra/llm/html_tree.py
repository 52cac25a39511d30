"""Parse HTML, including malformed markup, into elements and blocks of visible text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd caption figcaption address summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "html body main article section div center blockquote figure details hgroup hr ul ol dl menu"
    " table thead tbody tfoot tr td th nav header footer aside form fieldset dialog".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Inline formatting tags. They are often misnested, so their end tags must not close other elements.
FORMATTING_TAGS = set("b big code em font i s small strike strong sub sup tt u".split())
INVISIBLE_TAGS = set(
    "title script style noscript template svg canvas iframe object audio video button select"
    " textarea".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a tag, class, id or role that identify boilerplate or article content.
# The stems also match inside longer words, as in "mainmenu".
BOILERPLATE_WORDS = set(
    "ad ads alert aside complementary contentinfo dialog discussion foot gdpr header modal pager"
    " promo related replies reply respond responses share sharing side social".split()
)
BOILERPLATE_STEMS = re.compile(
    r"advert|banner|breadcrumb|comment(?!ary)|consent|cookie|copyright|disqus|footer|masthead|menu"
    r"|nav(bar|igation|\b)|newsletter|notice|pagination|popup|sidebar|signup|sponsor|subscribe\b"
    r"|toolbar|topbar|widget|^ads?(block|box|by|container|ense|slot|space|unit|wrap)"
)
# Inside an article, these words identify its sections rather than boilerplate.
ARTICLE_PARTS = {"discussion", "header"}
ARTICLE_WORDS = {"article", "entry", "post", "story"}
CONTENT_WORDS = ARTICLE_WORDS | {"body", "content", "main", "text"}
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate the element's own role.
MODIFIER_CLASS = re.compile(r"(?<!\S)(has|with|without|no|category|tag|topic)[-_]\S*")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block-level element. The fields from ``chars`` onwards are populated during scoring."""

    tag: str
    parent: Element | None = None
    classes: str = ""
    is_clutter: bool = False
    is_content: bool = False
    is_article: bool = False
    links: int = 0
    chars: int = 0
    link_chars: int = 0
    opening: Block | None = None
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)


class Block(NamedTuple):
    """A run of text between block-level tags, with whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    in_link: bool = False
    in_article: bool = False
    hidden: bool = False


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements and blocks in document order. The first element is a synthetic root."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("")]
        self.blocks: list[Block] = []
        self._stack = [_OpenTag("", self.elements[0])]
        self._open_tags: Counter[str] = Counter()
        self._words: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while (current_tag := self._stack[-1].element.tag) in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                if self._stack[-1].tag in INVISIBLE_TAGS:
                    break
                self.handle_endtag(current_tag)
            if not self._stack[-1].hidden:
                self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        open_tag = self._opened(tag, {name: value or "" for name, value in attrs})
        if open_tag.hidden or tag not in FORMATTING_TAGS:
            self._stack.append(open_tag)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._stack[-1].hidden:
            self.end_block()
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            if self._stack[-1].tag in BLOCK_TAGS and not self._stack[-1].hidden:
                self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._words.append(data)
            self._link_chars += len(data.strip()) if self._stack[-1].in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; some Python versions raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._words).split()):
            element = self._stack[-1].element
            self.blocks.append(Block(element, text, min(self._link_chars, len(text))))
        self._words, self._link_chars = [], 0

    def _opened(self, tag: str, attributes: dict[str, str]) -> _OpenTag:
        parent = self._stack[-1]
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        # Classes on <html> and <body> describe the page layout, not the element's role.
        role_names = "" if tag in ("html", "body") else MODIFIER_CLASS.sub("", names)
        words = {tag, *map(str.lower, NAME_WORD.findall(role_names))}
        is_article = bool(words & ARTICLE_WORDS)
        in_article = parent.in_article or is_article or tag == "main"
        if in_article:
            words -= ARTICLE_PARTS
        is_boilerplate = tag == "form" or any(
            word in BOILERPLATE_WORDS or BOILERPLATE_STEMS.search(word)
            for word in words
        )
        is_hidden = (
            tag in INVISIBLE_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        element = parent.element
        if tag in BLOCK_TAGS:
            classes = attributes.get("class", "")
            is_content = bool(words & CONTENT_WORDS)
            element = Element(
                tag, parent.element, classes, is_boilerplate, is_content, is_article
            )
            self.elements.append(element)
        elif is_boilerplate and element.tag != "pre":
            is_hidden = True
        is_link = tag == "a" and "href" in attributes
        element.links += is_link
        return _OpenTag(
            tag,
            element,
            parent.in_link or is_link,
            in_article,
            parent.hidden or is_hidden,
        )
