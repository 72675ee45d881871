"""Parse possibly malformed HTML into a sequence of text blocks, each tied to its position in the element tree."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
RAW_TEXT_TAGS = {*"script style title textarea iframe noembed noframes".split()}
SKIPPED_TAGS = RAW_TEXT_TAGS | {
    *"noscript template svg canvas object audio video select button".split()
}
HEADING_TAGS = {*"h1 h2 h3 h4 h5 h6".split()}
BLOCK_TAGS = HEADING_TAGS | {
    *"address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption".split(),
    *"figure footer form header hgroup hr html legend li main menu nav ol p pre section summary".split(),
    *"table tbody td tfoot th thead tr ul".split(),
}
# Each start tag closes the nearest open element in the first set, unless one in the second set was opened after it.
IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_MARKUP_START = re.compile("<[a-zA-Z/!?]")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python refuses to parse integers with thousands of digits. Eight significant digits already exceed every code point.
_OVERLONG_CHAR_REF = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A node in the element tree.

    ``number`` is its index in document order, so a parent's is always lower. ``names`` holds its classes, id, role and
    itemprop.
    """

    number: int
    tag: str
    names: str
    parent: Element | None
    depth: int = 0
    is_unread: bool = False
    is_link: bool = False
    has_ended: bool = False


@dataclass(slots=True)
class Block:
    """A block of visible text. ``distance`` counts the block elements exited and entered on the path from the previous one."""

    text: str
    link_share: float
    element: Element
    distance: int


def parse_page(
    html: str, starts_block=lambda element: False
) -> tuple[list[Element], list[Block]]:
    """Return all elements and visible text blocks. ``starts_block`` selects additional elements to treat as blocks."""
    if truncated_tag := _MARKUP_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    parser = _BlockParser(starts_block)
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = tuple(RAW_TEXT_TAGS)

    def __init__(self, starts_block):
        super().__init__(convert_charrefs=True)
        self.elements = [Element(0, "", "", None)]
        self.blocks: list[Block] = []
        self._starts_block = starts_block
        self._open, self._open_blocks = self.elements[:], self.elements[:]
        self._depths_by_tag: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = self._last_level = self._lowest_level = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._close_implied({"p"}, SKIPPED_TAGS)
            if not self._open[-1].is_unread:
                self.end_block()
        if tag in IMPLIED_END_TAGS:
            self._close_implied(*IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].is_unread:
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if depths := self._depths_by_tag.get(tag):
            if (
                self._open[-1].tag == tag
                or tag in BLOCK_TAGS
                or tag in SKIPPED_TAGS
                or self._innermost(BLOCK_TAGS) < depths[-1]
            ):
                self._close_from(depths[-1])
            else:
                # As in a browser, closing an inline element early leaves the blocks inside it open.
                self._open[depths.pop()].has_ended = True

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(data)
            if (anchor_depths := self._depths_by_tag["a"]) and self._open[
                anchor_depths[-1]
            ].is_link:
                self._linked += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as HTML does. The base class would reject unknown marked sections."""
        return self.parse_bogus_comment(start, report)

    def parse_comment(self, start: int, report: bool = True) -> int:
        """Let an unterminated comment consume the remaining input, since the whole page is fed at once."""
        end = super().parse_comment(start, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_starttag(self, start: int) -> int:
        """Treat a tag with an unterminated quote as markup up to the next ``>``."""
        end = super().parse_starttag(start)
        return (
            end if end >= 0 else self.rawdata.find(">", start) + 1 or len(self.rawdata)
        )

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            level = len(self._open_blocks)
            distance = self._last_level + level - 2 * self._lowest_level
            self.blocks.append(
                Block(
                    text,
                    min(self._linked / len(text), 1),
                    self._open_blocks[-1],
                    distance,
                )
            )
            self._last_level = self._lowest_level = level
        self._pieces.clear()
        self._linked = 0

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        element = Element(
            len(self.elements),
            tag,
            "",
            parent,
            len(self._open),
            parent.is_unread or tag in SKIPPED_TAGS,
        )
        if attributes:
            # A heading's id just repeats its text, and classes inside code blocks are only for syntax highlighting.
            if tag not in HEADING_TAGS and not self._innermost({"pre", "code"}):
                element.names = " ".join(
                    filter(
                        None, map(attributes.get, ("class", "id", "role", "itemprop"))
                    )
                )
            element.is_unread |= "hidden" in attributes or bool(
                _HIDING_STYLE.search(attributes.get("style") or "")
            )
            element.is_link = tag == "a" and "href" in attributes
        if not element.is_unread and (tag in BLOCK_TAGS or self._starts_block(element)):
            self.end_block()
            self._open_blocks.append(element)
        self.elements.append(element)
        self._open.append(element)
        self._depths_by_tag[tag].append(element.depth)

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths_by_tag.get(tag))),
            default=0,
        )

    def _close_implied(self, tags_to_close: set[str], boundary_tags: set[str]) -> None:
        if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
            boundary_tags
        ):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1].has_ended:
            element = self._open.pop()
            if not element.has_ended:
                self._depths_by_tag[element.tag].pop()
            if element is self._open_blocks[-1]:
                self.end_block()
                self._open_blocks.pop()
                self._lowest_level = min(self._lowest_level, len(self._open_blocks))
