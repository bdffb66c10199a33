"""Lenient DOM tree of a web page's visible elements, built on the standard library's HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which delimit blocks of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
# Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as text.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
# Start tag -> (open tags it implicitly closes, ancestor tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element whose `content` holds its text nodes and child elements in document order."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    in_link: bool = False
    content: list = field(default_factory=list)

    def children(self) -> list["Element"]:
        return [node for node in self.content if not isinstance(node, str)]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", {}, None)]
        self._current = self.elements[0]
        self._open = Counter()
        self._unseen: Element | None = None

    def _end(self, tags, boundary_tags=()) -> None:
        """Close the nearest open element in `tags` and its descendants, unless one of `boundary_tags` is nearer."""
        if not any(self._open[tag] for tag in tags):
            return
        to_close = [self._current]
        while to_close[-1].tag not in tags:
            if to_close[-1].tag in boundary_tags:
                return
            to_close.append(to_close[-1].parent)
        for element in to_close:
            self._open[element.tag] -= 1
            if element is self._unseen:
                self._unseen = None
        self._current = to_close[-1].parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end(("p",), _INVISIBLE_TAGS)
        if tag == "p" or tag in HEADING_TAGS:
            self._end(HEADING_TAGS, BLOCK_TAGS)
        elif tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        elif tag == "br":
            self.handle_data(" ")
        attributes, parent = dict(attrs), self._current
        element = Element(
            tag,
            attributes,
            parent,
            parent.in_link or tag == "a" and "href" in attributes,
        )
        hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_RE.search(attributes.get("style") or "")
        )
        if not (hidden or self._unseen):
            parent.content.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1
            if hidden and not self._unseen:
                self._unseen = element

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_data(" ")
        closes_blocks = tag in BLOCK_TAGS or tag in _INVISIBLE_TAGS or tag == "a"
        self._end(
            HEADING_TAGS if tag in HEADING_TAGS else (tag,),
            () if closes_blocks else BLOCK_TAGS,
        )

    def handle_data(self, data):
        if not self._unseen:
            self._current.content.append(data)

    def parse_marked_section(self, i, report=1):
        """Parse `<![...>` as a comment, as browsers do. The standard library would raise on an unknown keyword."""
        return self.parse_bogus_comment(i, report)


def parse_visible_elements(html: str) -> list[Element]:
    """Return the body and its visible descendants in pre-order, tolerating missing and unmatched end tags."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.elements
