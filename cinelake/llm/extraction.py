"""Extract the main text of web pages by scoring the element tree.

Boilerplate is removed based on tag, role, class or id. Each remaining paragraph is scored by length
and comma count, and the score is propagated to its ancestors with decreasing weight. Container
scores are then penalised by link density. The top-scoring container is selected, along with any
siblings that have a comparable score or are plain prose.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.page_tree import HEADINGS, Element, PageTree
from cinelake.llm.tables import read_table
from cinelake.llm.tasks import map_texts

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb "
    "breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer "
    "discussion disqus foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply respond "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Class/id keywords that indicate main content, and those that indicate a layout modifier.
_CONTENT_WORDS = frozenset("article body content entry main post story".split())
_LAYOUT_WORDS = frozenset("category has no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Prose elements contribute to their ancestors' scores but are never candidate containers.
_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_CONTENT_BONUS = 25
_SIBLING_SHARE, _MIN_SIBLING_SCORE = 0.2, 10
_MAX_PROSE_LINKS, _MAX_INNER_LINKS = 0.25, 0.5


def extract_main_text(html: str | Column = "html") -> Column:
    """Extract the article text from each full page, one block per line in document order.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null,
    empty and boilerplate-only pages return an empty string. Malformed HTML is repaired and never
    raises. If containers tie, the first is selected. Rows are processed independently.
    """

    def extract_batch(pages: pa.Array) -> Iterator[pa.Array]:
        yield pa.array((extract_article(page.as_py()) for page in pages), pa.string())

    return map_texts(extract_batch, html, "string")


def extract_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``text`` and ``n_chars``, overwriting those columns if they exist."""
    extracted = pages.withColumn("text", extract_main_text()).drop("html")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_article(html: str) -> str:
    """Extract the article text from a single page. See ``extract_main_text``."""
    page = _ScoredPage(PageTree(html))
    in_article = page.article_elements()
    return "\n".join(block.text for block in page.blocks if in_article[block.element])


@dataclass(slots=True)
class _Block:
    element: int
    text: str
    link_chars: int

    @property
    def points(self) -> float:
        base_score = 1 + self.text.count(",") + min(len(self.text) // 100, 3)
        return base_score * min(len(self.text) / _FULL_PARAGRAPH_CHARS, 1)


class _ScoredPage:
    def __init__(self, tree: PageTree):
        self.elements = tree.elements
        self.blocks = list(_content_blocks(tree, _find_boilerplate(tree)))
        self.chars, self.link_chars = [0] * len(self.elements), [0] * len(self.elements)
        self.points = [0.0] * len(self.elements)
        self.own_points = [0.0] * len(self.elements)
        self.containers = self._find_containers()
        for block in self.blocks:
            self.chars[block.element] += len(block.text)
            self.link_chars[block.element] += block.link_chars
            self.own_points[self.containers[block.element]] += block.points
            for weight, container in zip(
                _ANCESTOR_WEIGHTS, self._containers_above(block.element)
            ):
                self.points[container] += weight * block.points
        for totals in (self.chars, self.link_chars):
            _add_to_ancestors(self.elements, totals)

    def article_elements(self) -> list[bool]:
        """Return a boolean mask of the elements that belong to the article."""
        candidates = [idx for idx, score in enumerate(self.points) if score]
        best_idx = self._widen(max(candidates, key=self._standing, default=0))
        in_article = [best_idx == 0]
        for idx, element in enumerate(self.elements[1:], 1):
            if in_article[element.parent]:
                in_article.append(not self._is_link_list(idx))
            else:
                is_sibling = element.parent == self.elements[best_idx].parent
                in_article.append(
                    idx == best_idx or (is_sibling and self._continues(best_idx, idx))
                )
        return in_article

    def _find_containers(self) -> list[int]:
        """Map each element to its nearest candidate container, either itself or an ancestor.

        A plain ``div`` whose only block is its own text is treated as a paragraph.
        """
        n_blocks = [0] * len(self.elements)
        for block in self.blocks:
            n_blocks[block.element] += 1
        has_own_block = list(map(bool, n_blocks))
        _add_to_ancestors(self.elements, n_blocks)
        containers = [0]
        for idx, element in enumerate(self.elements[1:], 1):
            is_candidate = element.block == idx and element.tag not in _PROSE_TAGS
            if element.tag == "div" and has_own_block[idx] and n_blocks[idx] == 1:
                is_candidate = _is_named_content(element)
            containers.append(idx if is_candidate else containers[element.parent])
        return containers

    def _containers_above(self, idx: int) -> Iterator[int]:
        while idx := self.containers[idx]:
            yield idx
            idx = self.elements[idx].parent
        yield 0

    def _link_density(self, idx: int) -> float:
        return self.link_chars[idx] / max(self.chars[idx], 1)

    def _standing(self, idx: int) -> float:
        bonus = _CONTENT_BONUS * _is_named_content(self.elements[idx])
        return (self.points[idx] + bonus) * (1 - self._link_density(idx))

    def _widen(self, best_idx: int) -> int:
        """Return the enclosing ``article``, or else the outermost container with no extra text."""
        ancestors = list(self._containers_above(best_idx))
        for idx in ancestors:
            if self.elements[idx].tag == "article":
                return idx
        return [idx for idx in ancestors if self.chars[idx] == self.chars[best_idx]][-1]

    def _continues(self, best_idx: int, sibling_idx: int) -> bool:
        """Return whether a sibling continues the article. Only its own paragraphs are scored,
        because many small nested containers, such as user comments, also sum to a high score.
        """
        if self._link_density(sibling_idx) >= _MAX_PROSE_LINKS:
            return False
        best = self.elements[best_idx]
        sibling = self.elements[sibling_idx]
        score = self.own_points[sibling_idx] * (1 - self._link_density(sibling_idx))
        meets_threshold = score >= max(
            _SIBLING_SHARE * self._standing(best_idx), _MIN_SIBLING_SCORE
        )
        if best.tag == "article":
            return sibling.tag == "h1" or (sibling.tag == "article" and meets_threshold)
        same_markup = best.tag == sibling.tag and _get_class_attribute(
            best
        ) == _get_class_attribute(sibling)
        is_continuation = same_markup and (
            best.tag == "section" or _get_class_attribute(best) != ""
        )
        return meets_threshold or is_continuation or sibling.tag in _PROSE_TAGS

    def _is_link_list(self, idx: int) -> bool:
        """Return whether an element within the article is a link-heavy container to exclude."""
        is_container = self.elements[idx].tag in ("div", "ol", "section", "table", "ul")
        return is_container and self._link_density(idx) > _MAX_INNER_LINKS


def _get_class_attribute(element: Element) -> str:
    return element.attributes.get("class") or ""


def _class_and_id_words(element: Element) -> set[str]:
    """Tokenise an element's classes and id, skipping layout modifiers such as ``has-sidebar``."""
    words = set()
    for (
        name
    ) in (
        f"{_get_class_attribute(element)} {element.attributes.get('id') or ''}".split()
    ):
        parts = {word.lower() for word in _NAME_WORD.findall(name)}
        if parts.isdisjoint(_LAYOUT_WORDS):
            words |= parts
    return words


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _is_named_content(element: Element) -> bool:
    has_content_word = not _CONTENT_WORDS.isdisjoint(_class_and_id_words(element))
    return has_content_word or element.tag == "article" or _is_main(element)


def _looks_like_boilerplate(element: Element) -> bool:
    if element.tag in _BOILERPLATE_TAGS:
        return True
    if not element.attributes or element.tag in ("html", "body", "h1"):
        return False
    has_boilerplate_role = element.attributes.get("role") in _BOILERPLATE_ROLES
    return has_boilerplate_role or not _BOILERPLATE_WORDS.isdisjoint(
        _class_and_id_words(element)
    )


def _find_boilerplate(tree: PageTree) -> list[bool]:
    """Return a boolean mask of boilerplate elements and their descendants.

    Regardless of its name, an element is treated as an article wrapper if it contains the page's
    main region, or a title and most of the text. The same applies to a form that contains nearly
    all the text. Headings in an article's own header are preserved.
    """
    elements = tree.elements
    n_mains = list(map(_is_main, elements))
    n_chars = [0] * len(elements)
    for run in (run for block in tree.blocks for run in block):
        n_chars[run.element] += len(run.text.strip())
    n_titles = [element.tag == "h1" for element in elements]
    for totals in (n_mains, n_titles, n_chars):
        _add_to_ancestors(elements, totals)

    is_boilerplate = [False]
    in_article_header = [False]
    for idx, element in enumerate(elements[1:], 1):
        parent = element.parent
        is_header = element.tag == "header" or "header" in _get_class_attribute(element)
        is_article_header = is_header and _is_named_content(elements[parent])
        in_article_header.append(
            in_article_header[parent]
            or (is_article_header and not is_boilerplate[parent])
        )
        is_headline = element.tag in HEADINGS and in_article_header[idx]
        text_ratio = n_chars[idx] / max(n_chars[0], 1)
        is_titled_content = (
            n_titles[idx]
            and element.tag in ("article", "div", "form")
            and text_ratio > 0.5
        )
        is_wrapper = (
            n_mains[idx]
            or is_titled_content
            or (element.tag == "form" and text_ratio > 0.9)
        )
        is_flagged = is_boilerplate[parent] or (
            not is_wrapper and _looks_like_boilerplate(element)
        )
        is_boilerplate.append(is_flagged and not is_headline)
    return is_boilerplate


def _content_blocks(tree: PageTree, is_boilerplate: list[bool]) -> Iterator[_Block]:
    for block in tree.blocks:
        runs = [run for run in block if not is_boilerplate[run.element]]
        if text := " ".join("".join(run.text for run in runs).split()):
            link_text = " ".join(
                run.text for run in runs if tree.elements[run.element].is_link
            )
            link_chars = min(len(" ".join(link_text.split())), len(text))
            yield _Block(tree.elements[runs[0].element].block, text, link_chars)


def _add_to_ancestors(elements: list[Element], totals: list[int]) -> None:
    for idx in range(len(elements) - 1, 0, -1):
        totals[elements[idx].parent] += totals[idx]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page in the ``pages`` table."""
    return extract_pages(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
