"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011).
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.batches import text_chunks
from wardlens.llm.dom import BLOCK_TAGS, COMMENT_WORDS, HEADING_TAGS, Element, parse
from wardlens.llm.frames import text_column

# Block tags that occur within body text and are therefore never the root of an article.
ARTICLE_PART_TAGS = HEADING_TAGS | {
    "blockquote",
    "dd",
    "dl",
    "figure",
    "li",
    "ol",
    "p",
    "pre",
    "table",
    "tbody",
    "thead",
    "tr",
    "ul",
}
# Density sum multiplier for ``article`` elements and elements that contain a title and paragraphs.
ARTICLE_WEIGHT = 4
# Minimum density sum, relative to the densest element, for a generic block to count as an article continuation.
CONTINUATION_SHARE = 0.3
# A block with multiple links is a link list if link text exceeds this fraction of its text.
LINK_LIST_SHARE = 0.7


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add or replace ``text_col`` with the main text of each full page, preserving all rows and other columns.

    Blocks are joined with newlines in document order, with character references decoded and whitespace collapsed.
    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis.
    Density ties go to the first candidate. Rows are processed independently, so duplicate rows and empty DataFrames
    need no special handling.
    """

    def extract(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in text_chunks(arrays):
            yield pa.array(
                [main_text(html or "") for html in chunk.to_pylist()], pa.string()
            )

    return pages.withColumn(
        text_col,
        F.arrow_udf(extract, "string").asNondeterministic()(text_column(html_col)),
    )


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    elements, texts = parse(html)
    is_content = DensityTree(elements, texts).content()
    parts = (text for index, text in texts if text is None or is_content[index])
    blocks = (
        "".join(block)
        for is_break, block in groupby(parts, lambda text: text is None)
        if not is_break
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def composite_density(
    n_chars: int, n_tags: int, n_link_chars: int, n_links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that penalizes links. Zero tag and link counts become 1."""
    if not n_chars:
        return 0.0
    n_tags = max(n_tags, 1)
    base = math.log(
        n_chars / max(n_chars - n_link_chars, 1) * max(n_link_chars, 1)
        + page_link_ratio * n_chars
        + math.e
    )
    return (
        n_chars
        / n_tags
        * math.log(n_chars / max(n_link_chars, 1) * n_tags / max(n_links, 1), base)
    )


class DensityTree:
    """Per-element counts and text densities. Boilerplate contributes to page density but is never extracted."""

    def __init__(self, elements: list[Element], texts: list[tuple[int, str | None]]):
        self._elements = elements
        direct_chars = [0] * len(elements)
        for index, text in texts:
            direct_chars[index] += len(text.strip()) if text else 0
        page_link_chars = sum(
            size for size, element in zip(direct_chars, elements) if element.in_link
        )
        link_ratio = page_link_chars / max(sum(direct_chars), 1)
        n_links = sum(element.tag == "a" for element in elements)
        self._page_density = composite_density(
            sum(direct_chars), len(elements), page_link_chars, n_links, link_ratio
        )
        self._readable = self._outside_furniture(self._totals(direct_chars))
        direct_chars = [
            size * readable for size, readable in zip(direct_chars, self._readable)
        ]
        direct_link_chars = [
            size * element.in_link for size, element in zip(direct_chars, elements)
        ]
        tags = [
            element.tag if readable else None
            for element, readable in zip(elements, self._readable)
        ]
        self._children = Counter(
            (element.parent, tag) for element, tag in zip(elements, tags)
        )
        self._chars, self._link_chars = self._totals(direct_chars), self._totals(
            direct_link_chars
        )
        self._links = self._totals(tag == "a" for tag in tags)
        # Count only block tags so that emphasis and other inline markup don't reduce text density.
        descendant_blocks = [
            total - (tag in BLOCK_TAGS)
            for total, tag in zip(self._totals(tag in BLOCK_TAGS for tag in tags), tags)
        ]
        self._containers = [
            index
            for index, tag in enumerate(tags)
            if tag not in ARTICLE_PART_TAGS
            and (tag in BLOCK_TAGS or descendant_blocks[index])
        ]
        self.density = [
            composite_density(chars, blocks + links, link_chars, links, link_ratio)
            for chars, blocks, link_chars, links in zip(
                self._chars, descendant_blocks, self._link_chars, self._links
            )
        ]
        # Treat an element's direct text as an additional child.
        self.density_sum = [
            composite_density(size, 1, link_chars, 0, link_ratio)
            for size, link_chars in zip(direct_chars, direct_link_chars)
        ]
        for element, density in zip(elements[1:], self.density[1:]):
            self.density_sum[element.parent] += density

    def content(self) -> list[bool]:
        """Return a mask of the elements whose direct text belongs to the article.

        The subtree with the highest density sum is selected. The minimum density on its path to the body is the
        threshold that any additional section, and all of that section's ancestors, must meet.
        """
        elements = self._elements
        path = [max(self._containers, key=self._weighted_sum)]
        while path[-1]:
            path.append(elements[path[-1]].parent)
        densest_index = next(
            (index for index in path if elements[index].tag == "article"), path[0]
        )
        threshold = min(self._page_density, *(self.density[index] for index in path))

        is_content = [densest_index == 0]
        meets_threshold = [True]
        for index, element in enumerate(elements[1:], 1):
            meets_threshold.append(
                meets_threshold[element.parent] and self.density[index] >= threshold
            )
            is_continuation = meets_threshold[index] and self._continues(
                densest_index, index
            )
            in_article = (
                is_content[element.parent]
                or is_continuation
                or self._accompanies(densest_index, index)
            )
            is_content.append(
                index == densest_index or (in_article and not self._is_link_list(index))
            )
        return [
            selected and readable
            for selected, readable in zip(is_content, self._readable)
        ]

    def _weighted_sum(self, index: int) -> float:
        has_title_and_text = (
            self._children[index, "h1"] and self._children[index, "p"] and index > 0
        )
        is_article = has_title_and_text or self._elements[index].tag == "article"
        return self.density_sum[index] * (ARTICLE_WEIGHT if is_article else 1)

    def _continues(self, densest_index: int, index: int) -> bool:
        """Return whether an element is a continuation section with the same tag and classes as the densest one."""
        densest = self._elements[densest_index]
        element = self._elements[index]
        if (element.tag, element.classes) != (
            densest.tag,
            densest.classes,
        ) or index < densest_index < element.end:
            return False
        is_matching_section = element.tag == "section" or (
            element.classes and element.tag != "article"
        )
        if is_matching_section and element.parent == densest.parent:
            return True
        is_substantial = (
            self.density_sum[index]
            >= CONTINUATION_SHARE * self.density_sum[densest_index]
        )
        return is_substantial and self._children[index, "p"] > 1

    def _accompanies(self, densest_index: int, index: int) -> bool:
        """Return whether an element is a heading or body-text sibling of the densest one, however low its density."""
        densest = self._elements[densest_index]
        element = self._elements[index]
        if element.parent != densest.parent or densest.tag in ("article", "main"):
            return False
        if element.tag in HEADING_TAGS:
            return index < densest_index and (element.tag == "h1" or element.parent > 0)
        return (
            element.parent > 0
            and element.tag in ARTICLE_PART_TAGS
            and not element.classes
        )

    def _is_link_list(self, index: int) -> bool:
        if (
            self._elements[index].tag == "p"
            or self._elements[index].tag not in BLOCK_TAGS
        ):
            return False
        return (
            self._links[index] > 1
            and self._link_chars[index] > LINK_LIST_SHARE * self._chars[index]
        )

    def _totals(self, values: Iterable[int]) -> list[int]:
        """Sum per-element values over each subtree."""
        totals = list(values)
        for index in range(len(totals) - 1, 0, -1):
            totals[self._elements[index].parent] += totals[index]
        return totals

    def _outside_furniture(self, subtree_chars: list[int]) -> list[bool]:
        """Return a mask of non-boilerplate elements, ignoring markup hints on page wrappers and article titles."""
        elements = self._elements
        main_counts, title_counts, article_counts, paragraph_counts = (
            self._totals(element.tag == tag for element in elements)
            for tag in ("main", "h1", "article", "p")
        )

        def is_page_wrapper(index: int, element: Element) -> bool:
            if (
                element.tag in ("aside", "footer", "header", "nav")
                or 2 * subtree_chars[index] <= subtree_chars[0]
            ):
                return main_counts[index] > 0
            has_all_articles = (
                0 < article_counts[0] == article_counts[index]
                and not element.furniture & COMMENT_WORDS
            )
            is_page_form = (
                element.tag == "form"
                and element.parent == 0
                and paragraph_counts[index] == paragraph_counts[0] > 1
            )
            return bool(
                main_counts[index]
                or title_counts[index]
                or has_all_articles
                or is_page_form
            )

        boilerplate_hints = [frozenset()]
        in_article = [False]
        in_heading = [False]
        for index, element in enumerate(elements[1:], 1):
            direct_hints = (
                frozenset()
                if element.furniture and is_page_wrapper(index, element)
                else element.furniture
            )
            boilerplate_hints.append(boilerplate_hints[element.parent] | direct_hints)
            in_article.append(
                in_article[element.parent] or element.tag in ("article", "main")
            )
            in_heading.append(in_heading[element.parent] or element.tag in HEADING_TAGS)
        return [
            not element.unread
            and not (hints - {"header"} if article and heading else hints)
            for element, hints, article, heading in zip(
                elements, boilerplate_hints, in_article, in_heading
            )
        ]
