"""Detect the boilerplate around a page's article using tags, attributes and text patterns."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache

from adtally.llm.html_tree import HEADING_TAGS, Element, Page, with_ancestors

_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog search".split())
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr "
    "header login masthead menu menubar modal nav navbar navigation newsletter notice overlay "
    "pager pagination popup promo recommended related share sharing side sidebar signup skip "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*(advertisement|(reader )?comments?|leave a (comment|reply)|related \w+"
    r"|\d (responses?|reply|replies))[\W\d]*",
    re.IGNORECASE,
)
_BYLINE_PATTERN = re.compile(r".{1,60} (says|wrote|commented):", re.IGNORECASE)
_REPLY_LINK_PATTERN = re.compile(r"\W{0,3}reply\W{0,3}", re.IGNORECASE)
_ARTICLE_WORDS = frozenset(
    "article blog body content entry main post story text".split()
)
# A name with one of these before its last word describes the page or its topic, not the element.
_MODIFIERS = frozenset("category has is no tag with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def remove_boilerplate(page: Page) -> Page:
    """Remove boilerplate blocks. Article wrappers are kept regardless of their names."""
    char_counts = page.per_subtree(lambda block: len(block.text))
    visible = [element for element in page.elements if element in char_counts]
    main_containers = with_ancestors(
        element for element in visible if element.tag == "main"
    )
    h1_containers = with_ancestors(
        element for element in visible if element.tag == "h1"
    )
    article_containers = with_ancestors(filter(is_named_as_article, visible))
    flagged_by_text = _find_boilerplate_by_heading(page) | _find_comment_threads(
        page, char_counts
    )
    in_article = set()
    boilerplate = set()

    def is_article_wrapper(element: Element) -> bool:
        has_most_text = 2 * char_counts[element] > char_counts[
            visible[0]
        ] and element.tag in ("div", "form")
        if element in main_containers or element.parent is None:
            return True
        if element in h1_containers:
            return has_most_text or element in in_article
        return (
            has_most_text
            and element in article_containers
            and not _tokenize_names(element.names) & _COMMENT_WORDS
        )

    for element in visible:
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        has_boilerplate_name = (
            element.tag in _BOILERPLATE_TAGS
            or _tokenize_names(element.names) & _BOILERPLATE_WORDS
        )
        is_flagged = has_boilerplate_name or element in flagged_by_text
        if element.parent in boilerplate or (
            is_flagged and not is_article_wrapper(element)
        ):
            boilerplate.add(element)
    return Page(
        visible, [block for block in page.blocks if block.element not in boilerplate]
    )


def is_named_as_article(element: Element) -> bool:
    """Return whether the tag or names indicate an article and no name has a boilerplate word."""
    words = _tokenize_names(element.names)
    has_article_name = element.tag in ("article", "main") or bool(
        words & _ARTICLE_WORDS
    )
    return has_article_name and words.isdisjoint(_BOILERPLATE_WORDS)


def _find_boilerplate_by_heading(page: Page) -> set[Element]:
    """Find elements that start with a boilerplate heading such as "12 comments"."""
    boilerplate, seen = set(), set()
    for element, text, _ in page.blocks:
        is_leading_heading = element.tag in HEADING_TAGS and element.parent not in seen
        if is_leading_heading and _BOILERPLATE_HEADING_PATTERN.fullmatch(text):
            boilerplate.add(element.parent)
        while element and element not in seen:
            seen.add(element)
            element = element.parent
    return boilerplate


def _find_comment_threads(page: Page, char_counts: Counter) -> set[Element]:
    """Find reader comments: matching siblings that each have a leading byline or a reply link."""
    sibling_groups = defaultdict(set)
    seen = set()
    wrappers = _find_outermost_wrappers(page, char_counts)
    for element, text, link_chars in page.blocks:
        is_reply_link = link_chars and _REPLY_LINK_PATTERN.fullmatch(text)
        if is_reply_link or _BYLINE_PATTERN.fullmatch(text):
            comment = wrappers[element]
            if comment.parent and char_counts[comment] == len(text):
                comment = wrappers[comment.parent]
            if is_reply_link or comment not in seen:
                sibling_groups[comment.parent, comment.tag, comment.names].add(comment)
        while element and element not in seen:
            seen.add(element)
            element = element.parent
    return {
        comment
        for group in sibling_groups.values()
        if len(group) > 1
        for comment in group
    }


def _find_outermost_wrappers(
    page: Page, char_counts: Counter
) -> dict[Element, Element]:
    """Map each element to its outermost ancestor with no additional text, or to itself if none."""
    wrappers = {}
    for element in page.elements:
        is_wrapped = (
            element.parent and char_counts[element.parent] == char_counts[element]
        )
        wrappers[element] = wrappers[element.parent] if is_wrapped else element
    return wrappers


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    tokens = set()
    for name in names.split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if _MODIFIERS.isdisjoint(words[:-1]):
            tokens.update(words)
    return frozenset(tokens)
