"""Parse a web page into leaf text blocks in a single pass, tolerating malformed HTML."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# Inline elements, void elements (no end tag), and elements whose content is never rendered as text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q"
    " rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base col embed hr input link meta param track".split())
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
# Each start tag implicitly closes the listed elements if they are the innermost open ones.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_NAMING_ATTRIBUTES = ("class", "id", "itemprop", "role")


@dataclass(slots=True, eq=False)
class Element:
    """``names`` holds class, id, itemprop and role tokens; ``prose`` counts non-link characters."""

    tag: str
    names: tuple[str, ...]
    parent: Element | None
    depth: int
    hidden: bool
    prose: int = 0


class Block(NamedTuple):
    """Text between block-level tags, with counts of elements closed and opened since the last block."""

    text: str
    element: Element
    linked_share: float
    left: int
    entered: int


def parse_leaf_blocks(page: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
        elif tag:
            parser.start(tag, attributes)
    parser.add_text(page[position:])
    return parser.finish()


class _BlockParser:
    """Tracks open block-level elements and buffers the text since the last block-level tag."""

    def __init__(self):
        self._blocks: list[Block] = []
        self._current = Element("", (), None, 0, False)
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._linked = self._last_depth = self._least_depth = 0

    def add_text(self, text: str) -> None:
        if not self._current.hidden:
            if "&" in text:
                text = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
            self._pieces.append(text)
            self._linked += len(text.strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
        elif tag not in _DOCUMENT_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            if tag not in _VOID_TAGS and not attributes.endswith("/"):
                names, hidden = (
                    _parse_attributes(attributes) if attributes else ((), False)
                )
                hidden = hidden or self._current.hidden or tag in _NON_TEXT_TAGS
                self._current = Element(
                    tag, names, self._current, self._current.depth + 1, hidden
                )
                self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag not in _INLINE_TAGS:
            self._end_block()
            if self._open_tags[tag]:
                while self._leave() != tag:
                    pass

    def finish(self) -> list[Block]:
        self._end_block()
        while self._current.parent:
            self._leave()
        return self._blocks

    def _leave(self) -> str:
        closed_element, self._current = self._current, self._current.parent
        self._current.prose += closed_element.prose
        self._open_tags[closed_element.tag] -= 1
        self._least_depth = min(self._least_depth, self._current.depth)
        return closed_element.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._current
            link_chars = min(self._linked, len(text))
            depth_changes = (
                self._last_depth - self._least_depth,
                element.depth - self._least_depth,
            )
            self._blocks.append(
                Block(text, element, link_chars / len(text), *depth_changes)
            )
            element.prose += len(text) - link_chars
            self._last_depth = self._least_depth = element.depth
        self._pieces, self._linked = [], 0


@lru_cache(maxsize=1024)
def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's name tokens and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    name_text = " ".join(values.get(name, "") for name in _NAMING_ATTRIBUTES)
    names = dict.fromkeys(token.lower() for token in _NAME_PART.findall(name_text))
    hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
    return tuple(names), hidden
