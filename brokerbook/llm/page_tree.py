"""Fault-tolerant HTML parser that extracts elements and text blocks in linear time, without recursion."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which delimit text blocks.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor extracted as text.
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "script",
    "style",
    "textarea",
    "title",
)
# Start tag -> (tags it implicitly closes, scope boundary tags). An element stays open if a boundary is open inside it.
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Used to truncate numeric character references: int() rejects thousands of digits, and eight significant digits
# already exceed the maximum code point.
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


@dataclass(eq=False)
class Element:
    """An HTML element with text statistics for its subtree."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0

    @property
    def link_density(self) -> float:
        """The fraction of the element's text that is inside links."""
        return self.link_chars / max(self.chars, 1)


class TextRun(NamedTuple):
    """Text between two tags, with character references decoded."""

    text: str
    element: Element
    in_link: bool


class PageTree:
    """A parsed page: ``elements`` in pre-order, and ``blocks`` as (element, text runs) tuples in document order."""

    def __init__(self, html: str):
        self.elements = [Element("page", {}, None)]
        self.blocks: list[tuple[Element, list[TextRun]]] = []
        self._open, self._open_blocks = self.elements[:], self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_ended = True
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["closing"]:
                self._close_from(self._depth(tag))
            elif tag in _RAW_TEXT_END_PATTERNS:
                if not markup["attributes"].endswith("/"):
                    position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag:
                self._start(tag, markup["attributes"])
            self._block_ended |= tag in BLOCK_TAGS or tag == "br"
        self._add_text(html[position:])

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close_from(self._depth("p"))
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags), default=0) for tags in IMPLIED_END_TAGS[tag]
            )
            self._close_from(close_depth if close_depth > scope_depth else 0)
        if tag in VOID_TAGS or (raw_attributes.endswith("/") and tag != "a"):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        element = Element(tag, attributes, self._open[-1])
        self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element is self._open_blocks[-1]:
                self._open_blocks.pop()
                self._block_ended = True

    def _add_text(self, text: str) -> None:
        if not text or (self._block_ended and text.isspace()):
            return
        if self._block_ended:
            self.blocks.append((self._open_blocks[-1], []))
            self._block_ended = False
        if "&" in text:
            text = unescape(_LONG_CHAR_REF.sub(r"&#\1", text))
        in_link = "href" in self._open[self._depth("a")].attributes
        self.blocks[-1][1].append(TextRun(text, self._open[-1], in_link))
