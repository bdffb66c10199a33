"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Article content has a high text-to-tag ratio and few links. Each element gets a density score that measures this,
and a density sum over its children. The element with the highest sum is the core of the article. The minimum
density on the path from that element to the body is the threshold for including other elements.

Density cannot distinguish an article from a long comment or advert, so elements whose markup identifies them as
boilerplate are never selected. Extraction runs within each partition and requires no shuffle.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from snapdiff.llm.dom import BLOCK_TAGS, Element, parse_visible_elements

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies share sidebar signup social sponsor sponsored subscribe widget".split()
)
# Headers are boilerplate except inside an article, where they contain its title.
_HEADER_KEYWORDS = frozenset(("header", "masthead"))
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+(?![a-z]*\d+[a-z])|[A-Z]+(?![a-z])")


@dataclass(slots=True)
class Counts:
    """Character and tag counts, in total and for links only."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0

    def add(self, other: "Counts") -> None:
        self.chars += other.chars
        self.tags += other.tags
        self.link_chars += other.link_chars
        self.link_tags += other.link_tags

    @property
    def plain_chars(self) -> int:
        return self.chars - self.link_chars

    def density(self, body_counts: "Counts") -> float:
        """Return characters per tag, scaled by a log factor that penalizes the local and page-wide link ratios."""
        if not self.chars:
            return 0.0
        tags = self.tags or 1
        local_link_term = self.chars / (self.plain_chars or 1) * self.link_chars
        page_link_term = (body_counts.link_chars or 1) / body_counts.chars * self.chars
        inverse_link_ratio = (
            self.chars / (self.link_chars or 1) * tags / (self.link_tags or 1)
        )
        return (
            self.chars
            / tags
            * math.log(
                inverse_link_ratio, math.log(local_link_term + page_link_term + math.e)
            )
        )


def _has_boilerplate_markup(element: Element, in_article: bool) -> bool:
    if element.tag in _BOILERPLATE_TAGS or element.tag == "header" and not in_article:
        return True
    if not element.attributes or element.parent.tag in ("pre", "code"):
        return False
    class_and_id = (
        f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}"
    )
    words = {word.lower() for word in _NAME_PART_RE.findall(class_and_id)}
    is_header = not in_article and bool(words & _HEADER_KEYWORDS)
    return (
        is_header
        or bool(words & _BOILERPLATE_KEYWORDS)
        or element.attributes.get("role") in _BOILERPLATE_ROLES
    )


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


class Page:
    """A parsed page with per-element `counts`, `density` and `density_sum`. `frame` holds its boilerplate elements."""

    def __init__(self, html: str):
        self.elements = parse_visible_elements(html)
        self.body = self.elements[0]
        self.counts = {element: Counts() for element in self.elements}
        # Counts for each element's content outside its child blocks. This inline text is scored as one extra child.
        inline_counts = {element: Counts() for element in self.elements}
        self._titled: set[Element] = set()
        self._blocks = {
            element for element in self.elements if element.tag in BLOCK_TAGS
        }
        for element in reversed(self.elements):
            self._count(element, inline_counts)
        body_counts = self.counts[self.body]
        self.density = {
            element: counts.density(body_counts)
            for element, counts in self.counts.items()
        }
        self.frame = self._find_frame()
        self.density_sum = {
            element: inline_counts[element].density(body_counts)
            for element in self.elements
        }
        for element in self.elements[1:]:
            if element in self._blocks and element not in self.frame:
                self.density_sum[element.parent] += self.density[element]

    def _count(self, element: Element, inline_counts: dict[Element, Counts]) -> None:
        chars = sum(
            len(node.strip()) for node in element.content if isinstance(node, str)
        )
        inline_counts[element].add(Counts(chars, 0, chars * element.in_link, 0))
        self.counts[element].add(inline_counts[element])
        if element.tag == "h1" or _is_main(element):
            self._titled.add(element)
        if parent := element.parent:
            parent_counts = (
                self.counts[parent]
                if element in self._blocks
                else inline_counts[parent]
            )
            parent_counts.add(self.counts[element])
            parent_counts.add(Counts(0, 1, 0, element.tag == "a"))
            for element_set in (self._blocks, self._titled):
                if element in element_set:
                    element_set.add(parent)

    def _find_frame(self) -> set[Element]:
        boilerplate, in_article = set(), set()
        for element in self.elements[1:]:
            if (
                element.parent in in_article
                or element.tag == "article"
                or _is_main(element)
            ):
                in_article.add(element)
            if (
                element.parent in boilerplate
                or _has_boilerplate_markup(element, element in in_article)
                and not self._wraps(element)
            ):
                boilerplate.add(element)
        return boilerplate

    def _wraps(self, element: Element) -> bool:
        """Return whether apparent boilerplate wraps the article, e.g. a `has-sidebar` layout or a page-wide form."""
        text_ratio = self.counts[element].plain_chars / (
            self.counts[self.body].plain_chars or 1
        )
        if element.tag not in ("div", "form", "section", "article", "main"):
            return False
        return (
            text_ratio > 0.5
            if element in self._titled
            else text_ratio > 0.95 and self.body not in self._titled
        )

    def _is_link_list(self, element: Element, threshold: float) -> bool:
        counts = self.counts[element]
        mostly_links = (
            counts.link_tags > 1 and counts.link_chars > 2 * counts.plain_chars
        )
        return (
            element.tag in BLOCK_TAGS
            and element.tag != "p"
            and mostly_links
            and self.density[element] < threshold
        )

    def _declared_main(self, candidates: list[Element]) -> list[Element]:
        """Return the search roots for the core element: titled articles, else main elements, else the body."""
        with_text = [
            element for element in candidates if self.counts[element].plain_chars
        ]
        articles = [
            element
            for element in with_text
            if element.tag == "article" and element in self._titled
        ]
        return articles or list(filter(_is_main, with_text)) or [self.body]

    def article(self) -> set[Element]:
        """Return the elements whose direct text nodes belong to the main text.

        Outside the core element, an element qualifies if it and its ancestors meet the density threshold, and then
        contributes its subtree with the highest density sum. The search is limited to the core's nearest container
        that holds the page title. An `article` element enclosing the core is selected as a whole.
        """
        candidates = [element for element in self.elements if element not in self.frame]
        best_subtree = {element: element for element in candidates}
        for element in reversed(candidates[1:]):
            child_best = best_subtree[element]
            parent_best = best_subtree[element.parent]
            if (
                element in self._blocks
                and self.density_sum[child_best] > self.density_sum[parent_best]
            ):
                best_subtree[element.parent] = child_best
        path = [
            max(
                (best_subtree[root] for root in self._declared_main(candidates)),
                key=self.density_sum.get,
            )
        ]
        while path[-1].parent:
            path.append(path[-1].parent)
        threshold = min(self.density[element] for element in path)
        articles = [element for element in path if element.tag == "article"]
        scope = next(
            iter(articles or [element for element in path if element in self._titled]),
            self.body,
        )
        selected = {scope if articles else path[0]}
        dense = {scope}
        for element in candidates[1:]:
            if element.parent in selected:
                if not self._is_link_list(element, threshold):
                    selected.add(element)
            elif element.parent in dense and element in self._blocks:
                is_dense = self.density[element] >= threshold
                is_title_sibling = (
                    scope is not self.body
                    and element.parent is scope
                    and element.tag != "div"
                )
                if (
                    element.tag == "h1"
                    or is_title_sibling
                    and not self._is_link_list(element, threshold)
                ):
                    selected.add(element)
                elif is_dense or element in self._titled:
                    dense.add(element)
                    selected.update([best_subtree[element]] * is_dense)
        return selected

    def text_blocks(self) -> Iterator[str]:
        """Yield the article's text blocks in document order, without normalizing whitespace."""
        article = self.article()
        stack = [self.body]
        fragments = []
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                fragments.append(node)
                continue
            if node is None or node.tag in BLOCK_TAGS:
                yield "".join(fragments)
                fragments = []
            if node is not None:
                stack += [None] * (node.tag in BLOCK_TAGS)
                stack += reversed(node.content if node in article else node.children())


def extract_main_text(html: str | None) -> str:
    """Return the article's text blocks, with whitespace collapsed and trimmed, joined by two newlines."""
    blocks = (" ".join(block.split()) for block in Page(html or "").text_blocks())
    return "\n\n".join(filter(None, blocks))


def main_text_column(html: Column | str) -> Column:
    """Extract each page's main text, excluding menus, headers, footers, sidebars, notices, adverts, forms and comments.

    Character references are decoded, and malformed markup is parsed roughly as a browser would parse it. A null page,
    or one with no article, produces an empty string. Density sum ties go to the outer subtree, then to the later one.
    """

    @arrow_udf("string")
    def main_texts(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page.as_py()) for page in pages),
            pa.string(),
            size=len(pages),
        )

    return main_texts(html)
