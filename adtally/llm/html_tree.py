"""Parse HTML, including malformed markup, into a tree of block elements and their text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Paragraph-level elements, which cannot be article containers.
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd figcaption caption address summary".split()
)

_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with no readable text. The content of raw text elements is also not parsed as markup.
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "iframe",
    "noscript",
    "noframes",
)
_NON_CONTENT_TAGS = frozenset(
    (*_RAW_TEXT_TAGS, *"template svg canvas object video audio select button".split())
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Inline elements are not in the tree, so those with these classes must be filtered during parsing.
_ADVERT_CLASSES = frozenset("ad ads advert advertisement sponsored".split())


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``names`` holds its class, id and role, separated by spaces."""

    tag: str
    names: str
    parent: Element | None
    is_unseen: bool


class Block(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int


class Page(NamedTuple):
    """A page's elements (parents before children) and visible blocks, both in document order."""

    elements: list[Element]
    blocks: list[Block]

    def per_subtree(self, metric: Callable[[Block], int]) -> Counter:
        """Sum ``metric`` over each element's subtree, omitting elements that contain no text."""
        totals = Counter()
        for block in self.blocks:
            totals[block.element] += metric(block)
        for element in reversed(self.elements):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals


def with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all of their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def parse_page(html: str) -> Page:
    """Parse an HTML string into a ``Page``."""
    parser = _PageParser()
    parser.feed(html)
    # Unparsed input starting with "<" is a truncated tag or comment, so don't flush it as text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    return Page(parser.elements, parser.blocks)


class _PageParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self):
        super().__init__()
        self._current = Element("body", "", None, False)
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_holder: Element | None = None
        self.elements = [self._current]
        self.blocks: list[Block] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = tag in _NON_CONTENT_TAGS or (
            bool(attributes) and _is_hidden(tag, attributes)
        )
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
        elif tag in ("html", "head", "body"):
            self.end_block()
        elif is_hidden or tag not in _INLINE_TAGS:
            self._open(tag, attributes, is_hidden)
        elif tag == "a":
            self._link_holder = self._current if "href" in attributes else None
        elif self._open_tags[tag]:
            # Track this element so its end tag doesn't close a hidden ancestor with the same tag.
            self._open(tag, attributes, is_hidden)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                continue
        elif tag == "a":
            self._link_holder = None
        elif tag not in _INLINE_TAGS:
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._pieces.append(data)
            if self._link_holder:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a browser does. ``HTMLParser`` fails on most such sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text into a block for the current element."""
        if self._pieces:
            if text := b" ".join("".join(self._pieces).encode().split()).decode():
                self.blocks.append(
                    Block(self._current, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _open(self, tag: str, attributes: dict[str, str], is_hidden: bool) -> None:
        if tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(
                tag, HEADING_TAGS if tag in PARAGRAPH_TAGS else ()
            )
            while self._current.tag == "p" or self._current.tag in tags_to_close:
                self._close()
        is_hidden = is_hidden or self._current.is_unseen
        if not is_hidden:
            self.end_block()
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        self._current = Element(tag, names, self._current, is_hidden)
        self._open_tags[tag] += 1
        self.elements.append(self._current)

    def _close(self) -> str:
        closed = self._current
        if not closed.is_unseen:
            self.end_block()
        if self._link_holder is closed:
            self._link_holder = None
        self._open_tags[closed.tag] -= 1
        self._current = closed.parent
        return closed.tag


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        or (
            tag in _INLINE_TAGS
            and not _ADVERT_CLASSES.isdisjoint(attributes.get("class", "").split())
        )
    )
