"""Parse HTML, including malformed markup, into a well-nested tree of block-level elements and text blocks."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_LAYOUT_TAGS = frozenset(
    "div section article main center hgroup address details summary fieldset table caption tr td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
_BREAK_TAGS = frozenset("br hr html head body thead tbody tfoot".split())
_CONTROL_TAGS = frozenset("button select label svg video audio object canvas".split())
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript noframes template iframe".split()
)
_CODE_TAGS = frozenset("code samp kbd".split())
_VOID_TAGS = frozenset(
    "img input meta link base area col embed source track param wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_ENDS["tr"] = {"tr", "td", "th"}

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar search
    header masthead footer contentinfo copyright sidebar aside complementary widget related recommended tags
    cookie cookies consent gdpr notice alert disclaimer popup modal dialog newsletter subscribe signup login
    share sharing social comment comments reply replies discussion""".split()
)
_CONTENT_NAME = re.compile(
    r"(?:(?:article|content|entry|main|post|story|body|text)[-_]?)+", re.IGNORECASE
)
_HEADER_WORDS = frozenset({"header", "masthead", "banner"})

# Limit nesting depth, as browsers do. Deeper elements become siblings, so their text is preserved.
_MAX_DEPTH = 48

_TOKEN = re.compile(
    r"""<(?: !(?=--).*?(?:--!?>|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_END_TAG = {
    name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE | re.ASCII)
    for name in _RAW_TEXT_TAGS
}
_START_OR_END_TAG = {
    name: re.compile(rf"<(/?){name}(?=[\s/>])", re.IGNORECASE | re.ASCII)
    for name in _RAW_TEXT_TAGS | _CONTROL_TAGS
}
# int() rejects strings with thousands of digits. Eight significant digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MARKER_ATTRIBUTE = re.compile("class|hidden|style", re.IGNORECASE)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Letters with embedded digits indicate an auto-generated name, which is matched as a single word.
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+(?:[0-9]+[a-z]+)*|[A-Z]+")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Tag(NamedTuple):
    """Start tag features that are stable across a site's pages: name, first class or id, and boilerplate flags."""

    name: str
    style: str = ""
    is_furniture: bool = False
    is_header: bool = False


class Block(NamedTuple):
    """Text between block-level tags, with its index in the page and its number of characters inside links."""

    number: int
    text: str
    link_chars: int


@dataclass
class Element:
    tag: Tag
    children: list[Element | Block] = field(default_factory=list)


@lru_cache(maxsize=4096)
def _parse_tag(name: str, attribute_text: str) -> Tag:
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE.findall(attribute_text)
    }
    # Ignore heading ids, which are link anchors derived from the heading text.
    name_attributes = ("class", "role") if name in HEADINGS else ("class", "id", "role")
    names = [
        word for key in name_attributes for word in attributes.get(key, "").split()
    ]
    # Ignore content modifiers such as "has-sidebar" and "tag-social", or "ads-enabled" after "post-body".
    is_content = bool(names and _CONTENT_NAME.fullmatch(names[0]))
    modifier_pattern = r"\w+[-_]" if is_content else "(has|with|no|tag|category)[-_]"
    base_names = " ".join(
        word for word in names if not re.match(modifier_pattern, word)
    )
    words = {word.lower() for word in _NAME_WORD.findall(base_names)}
    markers = (words & _BOILERPLATE_WORDS) | ({name} & _BOILERPLATE_TAGS)
    if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
        markers.add("hidden")
    style = re.sub(r"[-_]\d+|\d{3,}", "", names[0]) if names else ""
    return Tag(
        name,
        style,
        is_furniture=bool(markers),
        is_header=bool(markers) and markers <= _HEADER_WORDS,
    )


def _skip_content(markup: str, position: int, name: str, is_self_closed: bool) -> int:
    """Return the offset at which to resume parsing after a raw text or control start tag: its end tag, if any."""
    if name in _RAW_TEXT_TAGS and not is_self_closed:
        end_tag = _END_TAG[name].search(markup, position)
        return end_tag.start() if end_tag else len(markup)
    next_tag = _START_OR_END_TAG[name].search(markup, position)
    return next_tag.start() if next_tag and next_tag[1] else position


class Page:
    """A parsed page: its ``root`` element and text ``blocks``, with entities decoded and whitespace collapsed."""

    def __init__(self, markup: str):
        self.root = Element(Tag("html"))
        self.blocks: list[Block] = []
        self._open = [self.root]
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._in_code = False
        self._muted_by: list[str] = []

        position = 0
        while token := _TOKEN.search(markup, position):
            if token.start() > position:
                self._text(markup[position : token.start()])
            position = token.end()
            is_end, name, attributes = token.groups()
            if name:
                name = name.lower()
                self._tag(name, attributes, bool(is_end))
                if not is_end and name in _START_OR_END_TAG:
                    position = _skip_content(
                        markup, position, name, attributes.endswith("/")
                    )
        self._text(markup[position:])
        self._end_block()

    def _text(self, raw: str) -> None:
        if not self._muted_by:
            self._pieces.append(
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._link_chars += len(raw.strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(len(self.blocks), text, min(self._link_chars, len(text)))
            )
            self._open[-1].children.append(self.blocks[-1])
        self._pieces, self._link_chars, self._muted_by, self._in_code = [], 0, [], False

    def _tag(self, name: str, attributes: str, is_end: bool) -> None:
        # Custom elements are treated as inline within prose and as block-level elsewhere.
        if name in _BLOCK_TAGS or (
            "-" in name and not self._is_in_sentence(name, is_end)
        ):
            self._end_block()
            if is_end:
                self._close(name)
            else:
                self._start(_parse_tag(name, attributes))
        elif name in _BREAK_TAGS:
            self._end_block()
        elif name not in _VOID_TAGS:
            self._inline(name, attributes, is_end)

    def _is_in_sentence(self, name: str, is_end: bool) -> bool:
        ends_block = is_end and any(element.tag.name == name for element in self._open)
        return self._open[-1].tag.name in PROSE_TAGS and not ends_block

    def _inline(self, name: str, attributes: str, is_end: bool) -> None:
        """Track links, and skip the text of controls and inline boilerplate without splitting the enclosing block."""
        if name == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        elif name in _CODE_TAGS:
            self._in_code = not is_end
        if self._muted_by:
            if name == self._muted_by[-1]:
                self._muted_by[-1:] = [] if is_end else [name, name]
        elif is_end or attributes.endswith("/"):
            return
        elif name in _CONTROL_TAGS:
            self._muted_by = [name]
        elif (
            _MARKER_ATTRIBUTE.search(attributes)
            and not self._in_code
            and self._open[-1].tag.name != "pre"
        ):
            self._muted_by = [name] if _parse_tag(name, attributes).is_furniture else []

    def _start(self, tag: Tag) -> None:
        implied_ends = _IMPLIED_ENDS.get(tag.name, ())
        while (
            (top := self._open[-1].tag.name) == "p"
            or top in implied_ends
            or len(self._open) > _MAX_DEPTH
        ):
            self._open.pop()
        element = Element(tag)
        self._open[-1].children.append(element)
        self._open.append(element)

    def _close(self, name: str) -> None:
        self._in_link = False
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag.name == name:
                del self._open[depth:]
                return
