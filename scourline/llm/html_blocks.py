"""Split HTML, including malformed HTML, into text blocks annotated with markup metadata."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from typing import NamedTuple


class Zone(Enum):
    """Page region of a text, inferred from its enclosing elements. ``FURNITURE`` is boilerplate."""

    PLAIN = auto()
    MAIN = auto()
    ARTICLE = auto()
    ARTICLE_HEADER = auto()
    FORM = auto()
    FURNITURE = auto()


# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Keywords in class, id or role attributes that indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split()
)
_MAIN_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())

# Every alternative can also terminate at the end of input, so unclosed markup is scanned only once.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<unread>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=unread)\s*>|\Z)
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
           | [!?][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{8})\d*|&#0+(?=\d)")


@dataclass(frozen=True, slots=True)
class Block:
    """The text between two block-level tags. Blocks with the same ``container`` are siblings; 0 is the body."""

    text: str
    link_characters: int
    zone: Zone
    heading: str | None
    container: int


class _Element(NamedTuple):
    tag: str
    zone: Zone
    in_link: bool
    heading: str | None
    start: int
    container: int


def split_blocks(page: str, read_names: bool = True) -> list[Block]:
    """Split a page into ordered blocks in linear time, decoding character references and collapsing whitespace.

    If ``read_names`` is false, zones are inferred from tags only, ignoring attributes such as class, id and role.
    """
    parser, position = _BlockParser(read_names), 0
    for match in _MARKUP.finditer(page):
        parser.read_text(page[position : match.start()])
        position = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"], position)
    parser.read_text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self, read_names: bool) -> None:
        self._read_names = read_names
        self.blocks: list[Block] = []
        self._open = [_Element("", Zone.PLAIN, False, None, 0, 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []

    def read_text(self, text: str) -> None:
        if text:
            decoded = (
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append((decoded, self._open[-1]))

    def open(self, tag: str, attributes: str, start: int) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag == "a" or tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.close(tag)
        if tag == "br":
            self.read_text(" ")
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            parent = self._open[-1]
            is_container = tag in _BLOCK_TAGS and tag not in ("html", "body")
            offsets = (
                (start, parent.start)
                if is_container
                else (parent.start, parent.container)
            )
            heading = tag if tag in _HEADING_TAGS else parent.heading
            zone = _classify_zone(
                tag, attributes if self._read_names else "", parent.zone
            )
            self._open.append(
                _Element(tag, zone, parent.in_link or tag == "a", heading, *offsets)
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def end_block(self) -> None:
        """Flush the buffered text into a block, dropping boilerplate (e.g. a button) that is inline with other text."""
        fragments, self._pieces = self._pieces, []
        text_elements = [element for text, element in fragments if text.strip()]
        if text_elements:
            primary = next(
                (
                    element
                    for element in text_elements
                    if element.zone is not Zone.FURNITURE
                ),
                text_elements[0],
            )
            if primary.zone is not Zone.FURNITURE:
                fragments = [
                    (text, element)
                    for text, element in fragments
                    if element.zone is not Zone.FURNITURE
                ]
            block_text = " ".join("".join(text for text, _ in fragments).split())
            link_chars = sum(
                len(" ".join(text.split()))
                for text, element in fragments
                if element.in_link
            )
            self.blocks.append(
                Block(
                    block_text,
                    link_chars,
                    primary.zone,
                    primary.heading,
                    primary.container,
                )
            )


def _classify_zone(tag: str, attributes: str, parent_zone: Zone) -> Zone:
    keywords = (
        _extract_attribute_keywords(attributes)
        if attributes and tag not in ("html", "body", "main")
        else frozenset()
    )
    if tag == "main":
        return Zone.ARTICLE if parent_zone is Zone.ARTICLE else Zone.MAIN
    if (
        parent_zone is Zone.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or "hidden" in keywords
        or keywords & _BOILERPLATE_KEYWORDS
    ):
        return Zone.FURNITURE
    if tag == "header" or "header" in keywords:
        return (
            Zone.ARTICLE_HEADER
            if parent_zone in (Zone.ARTICLE, Zone.ARTICLE_HEADER, Zone.MAIN)
            else Zone.FURNITURE
        )
    if tag == "article":
        return Zone.ARTICLE
    if tag == "form":
        return Zone.FORM
    return (
        Zone.MAIN
        if parent_zone is Zone.PLAIN and keywords & _MAIN_CONTENT_KEYWORDS
        else parent_zone
    )


def _extract_attribute_keywords(attributes: str) -> set[str]:
    """Return the lowercase words in an element's class, id, role and itemprop, plus ``hidden`` if it is invisible."""
    keywords = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        if (name := name.lower()) in ("class", "id", "role", "itemprop"):
            keywords.update(
                word.lower()
                for word in _NAME_WORD.findall(_LAYOUT_CLASS.sub("", value))
            )
        elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
            keywords.add("hidden")
    return keywords
