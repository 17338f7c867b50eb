"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density", 2011. Articles have many
characters per tag and few of them in links; boilerplate has the opposite. Text that the markup
identifies as boilerplate (see `landfall.llm.dom`) is counted as link text, so a long comment
thread cannot outscore a short article.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.dom import BLOCK_TAGS, HEADING_TAGS, Element, parse
from landfall.runtime import register_pickle_by_value

_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
# Elements that can contain a whole article. A list or a quotation is only ever part of one.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
# Elements that can contain a whole list of links.
_LAYOUT_TAGS = frozenset("body center div dl ol section table ul".split())
# A sibling with the same tag and classes continues the article if it reaches this fraction of the best density sum.
_CONTINUATION_SHARE = 0.1
# Multiplier for the density sum of the element that contains the headline.
_HEADLINE_BONUS = 2
# Minimum article length, chosen to exceed a headline with its summary and byline.
_SHORT_ARTICLE_CHARS = 500


def main_text(html: Column) -> Column:
    """Extract each page's article, one line per block, with HTML entities decoded and whitespace collapsed.

    The text is empty if the page is null, empty or all boilerplate. Long, deeply nested and malformed
    pages are parsed in full. Ties between subtrees go to the first in document order.
    """
    register_pickle_by_value()
    return F.arrow_udf(_extract_batch, "string")(html)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with its `main_text` as ``text`` and that text's length as ``n_chars``.

    No shuffle is needed. Null ids and duplicate rows pass through, as do other columns unless they have
    one of those two names. Empty input produces empty output.
    """
    extracted = pages.withColumn("text", main_text(F.col("html"))).drop("html")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract(html: str) -> str:
    """Extract the main text of one page."""
    page = _Page(parse(html))
    fragments = (fragment for root in page.article() for fragment in page.pieces(root))
    blocks = (
        "".join(group).split()
        for is_break, group in groupby(fragments, _is_break)
        if not is_break
    )
    return "\n".join(" ".join(words) for words in blocks if words)


@dataclass
class ElementStats:
    """Character and tag counts below an element, in total and within links."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0

    @property
    def plain_chars(self) -> int:
        return self.chars - self.link_chars

    def density(self, body: ElementStats) -> float:
        """Return characters per tag, scaled by a log factor that grows as link density falls relative to ``body``."""
        if not self.plain_chars:
            return 0.0
        tags = max(self.tags, 1)
        expected_link_chars = max(body.link_chars, 1) / body.chars * self.chars
        base = math.log(
            self.chars / self.plain_chars * self.link_chars
            + expected_link_chars
            + math.e
        )
        inverse_link_density = (
            self.chars / max(self.link_chars, 1) * tags / max(self.link_tags, 1)
        )
        return self.chars / tags * math.log(inverse_link_density, base)


class _Page:
    """A parsed page that selects its main content from the text density of each element."""

    def __init__(self, elements: Sequence[Element]):
        _unmark_page_wrappers(elements)
        self._tally = _tally(elements)
        self._whole = self._tally[elements[0]]
        self._density = {
            element: stats.density(self._whole)
            for element, stats in self._tally.items()
        }
        self._best = self._densest(elements)
        self._threshold = min(
            self._density[node] for node in _iter_self_and_ancestors(self._best)
        )

    def article(self) -> list[Element]:
        """Return the best subtree with its continuation siblings and headline, or its enclosing ``article``."""
        if articles := [
            node
            for node in _iter_self_and_ancestors(self._best)
            if node.tag == "article"
        ]:
            return articles[:1]
        path = list(
            takewhile(
                lambda node: node.tag not in ("main", "body"),
                _iter_self_and_ancestors(self._best),
            )
        )
        roots = {self._best, *self._sequels(self._best.parent.children if path else [])}
        if not any(
            self._is_headline(root) or self._holds_headline(root) for root in roots
        ):
            preceding = (
                sibling for node in path for sibling in _iter_previous_siblings(node)
            )
            roots.update(islice(filter(self._is_headline, preceding), 1))
        return [element for element in self._tally if element in roots]

    def pieces(self, root: Element) -> Iterator[str | None]:
        """Yield the non-boilerplate text under ``root`` in document order, with None at block boundaries."""
        stack: list[Element | str | None] = [None, root]
        while stack:
            item = stack.pop()
            if not isinstance(item, Element):
                yield item
                continue
            boundary = [None] if item.tag in BLOCK_TAGS or item.tag == "br" else []
            stack += (
                boundary
                if self._is_clutter(item)
                else [*boundary, *reversed(item.content), *boundary]
            )

    def _densest(self, elements: Sequence[Element]) -> Element:
        """Return the container with the largest density sum, within a content landmark if there is one.

        A landmark is a ``main``, or a headline's container that is an ``article`` or of article length.
        """
        containers = [element for element in elements if element.tag in _CONTAINER_TAGS]
        with_headline = set(filter(self._holds_headline, containers))
        landmark_depth: dict[Element | None, int] = {None: 0}
        for element in elements:
            plain_chars = self._tally[element].plain_chars
            is_main = element.tag == "main" and plain_chars > 0
            is_article = element in with_headline and (
                element.tag == "article" or plain_chars >= _SHORT_ARTICLE_CHARS
            )
            landmark_depth[element] = landmark_depth[element.parent] + (
                is_main or is_article
            )

        def score(element: Element) -> tuple[int, float]:
            bonus = _HEADLINE_BONUS if element in with_headline else 1
            return landmark_depth[element], bonus * self._density_sum(element)

        return max(containers, key=score)

    def _density_sum(self, element: Element) -> float:
        """Sum the densities of the children, treating the element's direct text as one more child."""
        stats = self._tally[element]
        children = element.children
        if not stats.plain_chars:
            return 0.0
        direct_text_stats = ElementStats(
            stats.chars - sum(self._tally[child].chars for child in children)
        )
        return sum(
            self._density[child] for child in children
        ) + direct_text_stats.density(self._whole)

    def _sequels(self, siblings: Sequence[Element]) -> Iterator[Element]:
        """Yield sufficiently dense siblings that are prose or match the best subtree's tag and classes."""
        best = self._best
        min_density_sum = _CONTINUATION_SHARE * self._density_sum(self._best)
        is_matchable = best.classes or best.tag == "section"
        for sibling in siblings:
            matches_best = is_matchable and (sibling.tag, sibling.classes) == (
                best.tag,
                best.classes,
            )
            qualifies = (matches_best or sibling.tag in _PROSE_TAGS) and self._density[
                sibling
            ] >= self._threshold
            if (
                qualifies
                or matches_best
                and self._density_sum(sibling) >= min_density_sum
            ):
                yield sibling

    def _is_headline(self, element: Element) -> bool:
        """Return whether the element is an ``h1``, or a wrapper whose text is mostly ``h1`` text."""
        h1_stats = [
            self._tally[node]
            for node in (element, *element.children)
            if node.tag == "h1"
        ]
        return (
            2 * sum(stats.plain_chars for stats in h1_stats)
            > self._tally[element].chars
        )

    def _holds_headline(self, element: Element) -> bool:
        return any(map(self._is_headline, element.children))

    def _is_clutter(self, element: Element) -> bool:
        """Return whether the element is flagged as boilerplate or is a low-density, link-heavy layout block."""
        if element.is_furniture:
            return True
        stats = self._tally[element]
        is_sparse = self._density[element] < self._threshold or not stats.plain_chars
        return (
            element.tag in _LAYOUT_TAGS
            and 2 * stats.link_chars > stats.chars
            and is_sparse
        )


def _unmark_page_wrappers(elements: Sequence[Element]) -> None:
    """Clear the boilerplate flag on containers that wrap a ``main``, or a headline and most of the page's text."""
    last_by_tag = {
        element.tag: element for element in elements if element.tag in ("main", "h1")
    }
    candidates = [
        (wrapper, landmark.tag)
        for landmark in last_by_tag.values()
        for wrapper in _iter_self_and_ancestors(landmark)
        if wrapper.is_furniture and wrapper.tag in _CONTAINER_TAGS
    ]
    stats_by_element = _tally(elements) if candidates else {}
    for wrapper, landmark in candidates:
        if (
            landmark == "main"
            or 2 * stats_by_element[wrapper].chars > stats_by_element[elements[0]].chars
        ):
            wrapper.is_furniture = False


def _tally(elements: Sequence[Element]) -> dict[Element, ElementStats]:
    counted_as_link: set[Element] = set()
    for element in elements:
        if element.is_link or element.is_furniture or element.parent in counted_as_link:
            counted_as_link.add(element)
    stats_by_element = {element: ElementStats() for element in elements}
    for element in reversed(elements):
        stats = stats_by_element[element]
        stats.chars += sum(
            len(item.strip()) for item in element.content if isinstance(item, str)
        )
        if element in counted_as_link:
            stats.link_chars = stats.chars
        if parent_stats := stats_by_element.get(element.parent):
            parent_stats.chars += stats.chars
            parent_stats.link_chars += stats.link_chars
            parent_stats.tags += stats.tags + 1
            parent_stats.link_tags += stats.link_tags + (element in counted_as_link)
    return stats_by_element


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _iter_previous_siblings(element: Element) -> Iterator[Element]:
    siblings = element.parent.children
    return reversed(siblings[: siblings.index(element)])


def _is_break(piece: str | None) -> bool:
    return piece is None


def _extract_batch(pages: pa.Array) -> pa.Array:
    return pa.array([extract(page.as_py() or "") for page in pages], pa.string())
