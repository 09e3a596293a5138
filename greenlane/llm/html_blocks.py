"""HTML parsing that splits a page into text blocks, each linked to its node in the element tree."""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Container, Iterable
from dataclasses import dataclass
from enum import Enum, auto
from html.parser import HTMLParser


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = HEADING_TAGS | _names("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul
""")
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_INVISIBLE_TAGS = _names("""
    audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video
""")
# Open elements that each start tag implicitly closes, unless another block lies in between.
_IMPLIED_END_TAGS = {
    "li": _names("p li"),
    "dd": _names("p dd dt"),
    "dt": _names("p dd dt"),
    "td": _names("p td th"),
    "th": _names("p td th"),
    "tr": _names("p td th tr"),
}

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
_BOILERPLATE_TAGS = _names("aside dialog footer form menu nav")
_BOILERPLATE_ROLES = _names("""
    alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
""")
_BOILERPLATE_WORDS = _names("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    consent cookie cookies copyright foot footer ftr gdpr login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget
""")
_COMMENT_WORDS = _names(
    "comment commentlist comments discussion disqus replies reply respond"
)
_HEADER_WORDS = _names("hdr head header")
_CONTENT_WORDS = _names("article content entry main post story")

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names that describe an element's topic or layout rather than its role in the page.
_INCIDENTAL_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")


class MarkupHint(Enum):
    """An element's role in the page, as inferred from its markup."""

    NONE = auto()
    ARTICLE = auto()
    MAIN = auto()
    CONTENT = auto()
    HEADER = auto()
    FURNITURE = auto()
    COMMENTS = auto()


@dataclass(slots=True, eq=False)
class Element:
    """An element tree node. ``box`` is its nearest block-level ancestor, or itself if block-level."""

    tag: str
    parent: Element | None = None
    box: Element | None = None
    depth: int = 0
    cue: MarkupHint = MarkupHint.NONE
    in_link: bool = False
    is_unseen: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, with character counts per source element."""

    text: str
    box: Element
    parts: list[tuple[Element, int]]

    def prose(self, excluded: Container[Element] = ()) -> int:
        """Count the characters outside links and the ``excluded`` elements."""
        return sum(
            n
            for element, n in self.parts
            if not (element.in_link or element in excluded)
        )


@dataclass(frozen=True)
class Page:
    """A parsed page: its title, visible blocks and all elements in document order, root first."""

    blocks: list[Block]
    elements: list[Element]
    title: str

    def with_cue(self, *hints: MarkupHint) -> list[Element]:
        """Return the elements that have any of the given markup hints."""
        return [element for element in self.elements if element.cue in hints]

    def around(self, elements: Iterable[Element]) -> set[Element]:
        """Return the given elements and their ancestors."""
        ancestors = set()
        for element in elements:
            while element and element not in ancestors:
                ancestors.add(element)
                element = element.parent
        return ancestors

    def within(self, roots: Iterable[Element]) -> set[Element]:
        """Return the given elements and their descendants."""
        descendants = set(roots)
        for element in self.elements if descendants else ():
            if element.parent in descendants:
                descendants.add(element)
        return descendants


def parse_page(html: str) -> Page:
    """Parse any string into a ``Page``, tolerating malformed HTML."""
    parser = _BlockParser()
    # Unlike browsers, HTMLParser rejects overlong character references and unknown marked sections.
    html = _LONG_CHAR_REFERENCE.sub(r"&#\1", html).replace("<![", "<!_[")
    parser.feed(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    parser.close()
    parser.end_block()
    return Page(parser.blocks, parser.elements, " ".join(parser.title.split()))


@functools.lru_cache(maxsize=4096)
def _classify_markup(tag: str, role: str, names: str) -> MarkupHint:
    if tag in ("html", "body"):
        return MarkupHint.NONE
    words = {
        word.lower() for word in _NAME_WORD.findall(_INCIDENTAL_CLASS.sub("", names))
    }
    if tag == "main" or role == "main":
        return MarkupHint.MAIN
    if words & _COMMENT_WORDS and tag in _BLOCK_TAGS:
        return MarkupHint.COMMENTS
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    ):
        return MarkupHint.FURNITURE
    if tag == "header" or words & _HEADER_WORDS:
        return MarkupHint.HEADER
    if tag == "article" or role == "article":
        return MarkupHint.ARTICLE
    return MarkupHint.CONTENT if words & _CONTENT_WORDS else MarkupHint.NONE


class _BlockParser(HTMLParser):
    """Builds the element tree, handling commonly omitted end tags as a browser would."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._current = Element("")
        self._current.box = self._current
        self.elements = [self._current]
        self.blocks: list[Block] = []
        self.title = ""
        self._after_break = False
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[Element, str]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while self._current.box.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self.handle_endtag(self._current.box.tag)
            self.end_block()
        if tag == "br":
            self._break_line()
        elif tag == "a":
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._current.tag
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
            self._open_tags[closed_tag] -= 1
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._pieces.append((self._current, data))
            self._after_break &= data.isspace()
        elif self._current.tag == "title":
            self.title = self.title or data

    def end_block(self) -> None:
        """Flush the buffered text into a new block, discarding it if it is only whitespace."""
        if not self._pieces:
            return
        pieces, self._pieces = self._pieces, []
        if text := " ".join("".join(data for _, data in pieces).split()):
            parts = [(element, len(data.strip())) for element, data in pieces]
            self.blocks.append(Block(text, pieces[0][0].box, parts))

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace, and end the block on a second consecutive one."""
        if self._after_break:
            self.end_block()
        self.handle_data(" ")
        self._after_break = True

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._current
        # Ignore heading ids: they repeat the heading text and do not indicate the element's role.
        element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
        names = f"{attributes.get('class', '')} {element_id}"
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        element = Element(
            tag=tag,
            parent=parent,
            depth=parent.depth + 1,
            cue=_classify_markup(tag, attributes.get("role", ""), names),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            is_unseen=parent.is_unseen or tag in _INVISIBLE_TAGS or bool(hidden),
        )
        element.box = element if tag in _BLOCK_TAGS else parent.box
        self.elements.append(element)
        self._open_tags[tag] += 1
        self._current = element
