"""Split a web page into lines of text using the standard library's event-based HTML parser."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text block and list elements, followed by layout containers.
TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    "p pre blockquote address ul ol li dl dt dd caption figure figcaption summary".split()
)
_CONTAINER_TAGS = frozenset(
    "body main article section div center table tr td th details hgroup fieldset".split()
)
# Boilerplate elements, followed by elements whose content isn't rendered as prose.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_SKIPPED_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas button select textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = TEXT_BLOCK_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | {"hr"}
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in role, class and id attributes that commonly indicate content or boilerplate.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply search share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Classes such as has-sidebar describe the surrounding layout, not the element itself.
_LAYOUT_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numeric references this long aren't valid code points, and Python rejects integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,}")
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_CHUNK_CHARACTERS = 1 << 20


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the lines from ``start`` (inclusive) to ``stop`` (exclusive).

    ``holder`` is the tag of the nearest block element, which may be this one. ``parent`` is the enclosing container.
    """

    tag: str
    classes: str
    holder: str
    parent: Element | None
    start: int
    stop: int = 0
    is_content: bool = False
    is_furniture: bool = False
    is_silent: bool = False
    in_link: bool = False

    @property
    def container(self) -> Element:
        return self if self.tag in _CONTAINER_TAGS else self.parent


@dataclass(slots=True)
class Line:
    """A line of text with its block tag, container, link character count and tag count since the previous line."""

    text: str
    holder: str
    container: Element
    link_characters: int
    tags: int


def parse_page(html: str) -> tuple[list[Line], list[Element]]:
    """Return the page's visible lines in order and its non-empty block elements, innermost first."""
    parser, html = _LineParser(), _OVERLONG_REFERENCE.sub("&#xFFFD", html)
    for start in range(0, len(html), _CHUNK_CHARACTERS):
        parser.feed(html[start : start + _CHUNK_CHARACTERS])
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    """Lenient parser that ignores unmatched end tags and closes any open descendants when an element ends."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks: list[Element] = []
        self._open = [Element("body", "", "body", None, 0)]
        self._open_by_tag = defaultdict(int)
        self._pieces: list[str] = []
        self._link_characters = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._end_implied(tag)
        elif tag == "br":
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        block_tag = tag if tag in _BLOCK_TAGS else parent.holder
        element = Element(
            tag,
            attributes.get("class", ""),
            block_tag,
            parent.container,
            len(self.lines),
        )
        # Inside code blocks, classes such as "comment" are only used for syntax highlighting.
        tokens = (
            _tokenize_attributes(attributes)
            if attributes and block_tag != "pre"
            else set()
        )
        element.is_content = bool(tokens & _CONTENT_WORDS)
        element.is_furniture = tag in _BOILERPLATE_TAGS or bool(
            tokens & _BOILERPLATE_WORDS
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        is_inline_boilerplate = element.is_furniture and tag not in _BLOCK_TAGS
        element.is_silent = (
            parent.is_silent
            or tag in _SKIPPED_TAGS
            or is_inline_boilerplate
            or _is_hidden(attributes)
        )
        self._open.append(element)
        self._open_by_tag[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_by_tag[tag]:
            self._end_through(tag)
        self._tags += 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_silent:
            self._pieces.append(data)
            if self._open[-1].in_link:
                self._link_characters += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. Some versions of the base class raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated trailing comment or tag so it isn't emitted as text."""
        if self.rawdata.startswith("<!--"):
            self.rawdata = ""
        elif truncated_tag := _TAG_START.search(
            self.rawdata, self.rawdata.rfind(">") + 1
        ):
            self.rawdata = self.rawdata[: truncated_tag.start()]
        super().close()
        self._end_through("body")

    def _end_implied(self, tag: str) -> None:
        while self._open[-1].holder == "p" or self._open[
            -1
        ].holder in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_through(self._open[-1].holder)

    def _end_through(self, tag: str) -> None:
        while True:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS:
                self._end_line()
                element.stop = len(self.lines)
                if element.stop > element.start:
                    self.blocks.append(element)
            self._open_by_tag[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            link_chars = min(self._link_characters, len(text))
            self.lines.append(
                Line(text, element.holder, element.container, link_chars, self._tags)
            )
            self._tags = 0
        self._pieces, self._link_characters = [], 0


def _tokenize_attributes(attributes: dict[str, str]) -> set[str]:
    names = " ".join(
        attributes.get(name, "") for name in ("role", "class", "id")
    ).split()
    return {
        word.lower()
        for name in names
        if not _LAYOUT_CLASS.search(name)
        for word in _NAME_WORD.findall(name)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
