"""Parse an HTML page into a flattened element tree and its text blocks.

Elements are indexed in document order, so a parent always precedes its children and traversal needs
no recursion. Missing and unmatched end tags are repaired much as they would be in a browser.
"""

from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements start a new line; void elements have no end tag.
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as body text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
# Start tag -> (tags it implicitly closes, scope boundaries that keep outer elements open).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str | None]
    parent: int
    block: int
    is_link: bool = False
    is_hidden: bool = False


@dataclass(slots=True)
class TextRun:
    """Text between two tags, with the index of its enclosing element."""

    element: int
    text: str


class PageTree(HTMLParser):
    """HTML parser that builds ``elements`` (root at 0) and ``blocks`` of visible text runs."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("", {}, parent=0, block=0)]
        self.blocks: list[list[TextRun]] = [[]]
        self._open = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._after_break = False
        self.feed(html)
        # Flush trailing text, but not a truncated tag or comment, which must not appear as text.
        if not self.rawdata.startswith("<"):
            self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag in BLOCK_TAGS and not self.elements[self._open[-1]].is_hidden:
            self.handle_endtag("p")
        if tag == "br":
            self._line_break()
        if tag not in _VOID_TAGS:
            self._open_element(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if depth := (
            max(map(self._depth, HEADINGS)) if tag in HEADINGS else self._depth(tag)
        ):
            self._close_from(depth)
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self.elements[self._open[-1]].is_hidden:
            self.blocks[-1].append(TextRun(self._open[-1], data))
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do. The standard parser raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open ``tag``, or 0 if none is open."""
        depths = self._depths[tag]
        return depths[-1] if depths else 0

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        index = len(self.elements)
        parent = self.elements[self._open[-1]]
        element = Element(
            tag,
            attributes,
            parent=self._open[-1],
            block=index if tag in BLOCK_TAGS else parent.block,
            is_link=parent.is_link or (tag == "a" and "href" in attributes),
            is_hidden=parent.is_hidden
            or tag in _NON_TEXT_TAGS
            or _is_hidden(attributes),
        )
        self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(index)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self.elements[self._open.pop()]
            self._depths[element.tag].pop()
            if element.tag in BLOCK_TAGS and not element.is_hidden:
                self._end_block()

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace, and end the block on two consecutive ones."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    if not attributes:
        return False
    style = (attributes.get("style") or "").replace(" ", "").lower()
    is_invisible = "display:none" in style or "visibility:hidden" in style
    return (
        is_invisible
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
