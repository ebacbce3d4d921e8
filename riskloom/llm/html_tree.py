"""Lenient HTML parser that produces text runs and a tree of hashed elements."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import xxhash

# Sentinels for block boundaries and <br>. These control characters are stripped from the input.
BLOCK_BREAK, LINE_BREAK = "\x00", "\x01"

# Standard HTML tags, grouped by parsing behaviour. All other elements are treated as inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form head header hgroup html legend li main menu nav ol option p pre "
    "search section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_ANY_BLOCK = HEADING_TAGS | {"p", "head"}
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
        | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)


class Element:
    """An HTML element whose text spans ``page.runs[start:end]``.

    ``digest`` hashes the tags and words of its whole subtree. Attributes and whitespace are ignored
    because they can vary between pages for the same template, such as a menu.
    """

    def __init__(self, tag: str, attributes: str, parent: Element | None, start: int):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.block: Element = parent.block if parent and tag not in BLOCK_TAGS else self
        self.start = self.end = start
        self.chars = self.link_chars = self.own_chars = self.digest = 0
        self.content = [tag]


class Page(NamedTuple):
    """A parsed page: its text runs and break markers, and its elements in document order."""

    runs: list[str]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML, closing unclosed elements as a browser would."""
    builder = _TreeBuilder()
    leading_text, *parts = _MARKUP.split(
        html.replace(BLOCK_BREAK, "").replace(LINE_BREAK, "")
    )
    builder.add_text(leading_text.removeprefix("\ufeff"))
    for slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self.current = Element("", "", None, 0)
        self.page = Page([], [self.current])
        self.open_tags: Counter[str] = Counter()

    def add_text(self, raw_text: str) -> None:
        text = unescape(raw_text)
        self.page.runs.append(text)
        if normalised := " ".join(text.split()):
            self.current.content.append(normalised)
            self.current.chars += len(normalised)
            if not self.open_tags["a"]:
                self.current.block.own_chars += len(normalised)

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            self.page.runs.append({"br": LINE_BREAK, "hr": BLOCK_BREAK}.get(tag, ""))
            return
        if tag in BLOCK_TAGS:
            while _is_implicitly_closed(self.current.block.tag, tag):
                self._close_through(self.current.block)
            self.page.runs.append(BLOCK_BREAK)
        self.current = Element(tag, attributes, self.current, len(self.page.runs))
        self.page.elements.append(self.current)
        self.open_tags[tag] += 1
        if self.open_tags["svg"] and attributes.endswith("/"):
            self._close()

    def end_tag(self, tag: str) -> None:
        if self.open_tags[tag]:
            element = self.current
            while element.tag != tag:
                if tag not in BLOCK_TAGS and element.block is element:
                    return
                element = element.parent
            self._close_through(element)

    def finish(self) -> Page:
        while self.current.parent:
            self._close()
        self.current.end = len(self.page.runs)
        return self.page

    def _close_through(self, element: Element) -> None:
        while self.current is not element.parent:
            self._close()

    def _close(self) -> None:
        element = self.current
        parent = self.current.parent
        element.end = len(self.page.runs)
        if element.block is element:
            self.page.runs.append(BLOCK_BREAK)
        if element.chars:
            element.digest = (
                xxhash.xxh3_64_intdigest("\n".join(element.content).encode()) >> 1
            )
            parent.content.append(str(element.digest))
            parent.chars += element.chars
            parent.link_chars += (
                element.chars if element.tag == "a" else element.link_chars
            )
        self.open_tags[element.tag] -= 1
        self.current = parent


def _is_implicitly_closed(open_tag: str, new_block_tag: str) -> bool:
    return open_tag in _CLOSED_BY_ANY_BLOCK or new_block_tag in _CLOSED_BY_SIBLING.get(
        open_tag, ()
    )
