"""Extract the main article text from web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weights. A container's score is discounted by its link density. The highest-scoring
container is selected, along with any siblings that appear to continue the article.
"""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.furniture import is_named_as_article, remove_boilerplate
from adtally.llm.html_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Page,
    parse_page,
    with_ancestors,
)
from adtally.llm.rows import wrap_rows, unwrap_rows
from adtally.llm.tasks import to_python_strings, make_text_udf

_PROSE_TAGS = PARAGRAPH_TAGS | {"blockquote", "dl", "figure", "ol", "ul"}
_COMMAS = ",،、，"

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_ARTICLE_FACTOR = 3
# Base score for an article element with a headline, so that short articles still rank first.
_HEADED_ARTICLE_SCORE = 25
# The first paragraph of at least this length after a headline is likely the article's lead.
_LEAD_CHARS = 50
_LEAD_FACTOR = 2
# Minimum fraction of the best score for a sibling, with and without a matching tag and names.
_MATCHING_CONTAINER_SCORE_RATIO = 0.2
_SIBLING_SCORE_RATIO = 0.5
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.5
_INDEX_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the article in each page's ``html`` as ``text``, and its length as ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, hidden elements and reader
    comments are excluded. Character references are decoded, ASCII whitespace is collapsed, and
    blocks are joined in document order by a single space. Rows are processed independently, with no
    limit on length or nesting depth. A null page, or one without an article, gives an empty string.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, to_python_strings(html_batch)), pa.string())

    text = make_text_udf(pages.sparkSession, extract_batch, "string")("html")
    extracted = wrap_rows(pages, text.alias("text"))
    return unwrap_rows(extracted, "text", n_chars=F.length("text").cast("bigint"))


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    return " ".join(_ScoredTree(remove_boilerplate(parse_page(html))).article())


class _ScoredTree:
    """A parsed page with a content score for each container."""

    def __init__(self, page: Page):
        self._elements, self._blocks = page
        self._chars = page.per_subtree(lambda block: len(block.text))
        self._link_chars = page.per_subtree(lambda block: block.link_chars)
        self._headed = with_ancestors(
            b.element for b in self._blocks if b.element.tag == "h1"
        )
        self._scores = self._score_containers()

    def article(self) -> list[str]:
        best = max(self._scores, key=self._scores.get, default=None)
        if best is None or self._link_density(best) > _INDEX_LINK_DENSITY:
            return []
        best = self._whole_of(best)
        selected = {best}
        for element in self._elements:
            if element.parent in selected:
                is_menu = self._link_density(element) > _MENU_LINK_DENSITY
                if (
                    element.tag in PARAGRAPH_TAGS
                    or element.tag in ("td", "th", "tr")
                    or not is_menu
                ):
                    selected.add(element)
            elif element.parent is best.parent and self._continues(best, element):
                selected.add(element)
        return [block.text for block in self._blocks if block.element in selected]

    def _score_containers(self) -> Counter:
        scores = Counter()
        lead_containers = set()
        awaiting_lead = False
        paragraph_divs = self._divs_used_as_paragraphs()
        for element, text, link_chars in self._blocks:
            is_paragraph = element.tag in PARAGRAPH_TAGS or element in paragraph_divs
            ancestor = element.parent if is_paragraph else element
            non_link_chars = len(text) - link_chars
            if element.tag in HEADING_TAGS:
                awaiting_lead |= element.tag == "h1"
            elif awaiting_lead and non_link_chars >= _LEAD_CHARS:
                awaiting_lead = False
                lead_containers.add(ancestor)
            block_score = min(non_link_chars / _FULL_PARAGRAPH_CHARS, 1) + min(
                non_link_chars / 100, 3
            )
            block_score += sum(map(text.count, _COMMAS))
            for weight in _ANCESTOR_WEIGHTS:
                if ancestor:
                    scores[ancestor] += weight * block_score
                    ancestor = ancestor.parent
        for element in scores:
            if element.tag == "article" and element in self._headed:
                scores[element] += _HEADED_ARTICLE_SCORE
            scores[element] *= 1 - self._link_density(element)
            scores[element] *= _ARTICLE_FACTOR if is_named_as_article(element) else 1
            scores[element] *= _LEAD_FACTOR if element in lead_containers else 1
        return scores

    def _divs_used_as_paragraphs(self) -> set[Element]:
        """Find adjacent sibling divs that have the same names and contain one block each."""
        paragraph_divs = set()
        for pair in pairwise(self._blocks):
            left, right = (block.element for block in pair)
            are_matching_divs = (
                left.tag == "div"
                and left.parent is right.parent
                and _have_same_tag_and_names(left, right)
            )
            if are_matching_divs and all(
                len(block.text) == self._chars[block.element] for block in pair
            ):
                paragraph_divs.update((left, right))
        return paragraph_divs

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / (self._chars[element] or 1)

    def _whole_of(self, best: Element) -> Element:
        """Return the article element enclosing ``best``, falling back to its outermost wrapper."""
        ancestor = best
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        if ancestor:
            return ancestor
        while best.parent and self._chars[best.parent] == self._chars[best]:
            self._scores[best.parent] = self._scores[best]
            best = best.parent
        return best

    def _continues(self, best: Element, sibling: Element) -> bool:
        """Return whether a sibling of the best container belongs to the same article."""
        if self._link_density(sibling) >= _PROSE_LINK_DENSITY:
            return False
        is_matching = _have_same_tag_and_names(best, sibling)
        min_score = (
            _MATCHING_CONTAINER_SCORE_RATIO if is_matching else _SIBLING_SCORE_RATIO
        ) * self._scores[best]
        meets_min_score = self._scores[sibling] >= min_score
        if best.tag in ("article", "main"):
            return sibling.tag == "h1" or (is_matching and meets_min_score)
        is_article_section = is_matching and (bool(best.names) or best.tag == "section")
        is_prose = sibling.tag in _PROSE_TAGS and best not in self._headed
        return meets_min_score or is_article_section or is_prose


def _have_same_tag_and_names(left: Element, right: Element) -> bool:
    return (left.tag, left.names) == (right.tag, right.names)
