"""Parse the visible text of a web page into blocks, each with its containing element."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

from indexloom.llm.html_tags import tokenize_html

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, void elements (no end tag), and elements whose content is never rendered as text.
_BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)

# Maps each element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | set(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie
    cookiebar cookies copyright footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Classes such as "has-sidebar" or "tag-cookies" describe an element's surroundings or topic, not its role.
_INCIDENTAL_CLASS = re.compile(
    r"(?:\b(?:has|no|with|without)|(?<!\S)(?:category|tag))[-_]\S+"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the state inherited from its ancestors.

    ``furniture`` (the boilerplate container), ``article`` and ``main`` refer to this element or an ancestor.
    The element contains the blocks numbered from ``start`` (inclusive) to ``stop`` (exclusive).
    """

    tag: str
    parent: Element | None = None
    block: Element | None = None
    furniture: Element | None = None
    article: Element | None = None
    main: Element | None = None
    unseen: bool = False
    linked: bool = False
    in_code: bool = False
    in_article_header: bool = False
    classes: str = ""
    start: int = 0
    stop: float = math.inf


@dataclass(frozen=True, slots=True)
class Block:
    number: int
    text: str
    link_density: float
    element: Element


def _name_words(attributes: dict[str, str]) -> set[str]:
    names = _INCIDENTAL_CLASS.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return {word.lower() for word in _NAME_WORD.findall(names)}


def _boilerplate_markers(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return an element's boilerplate markers. Page and article classes tend to describe layout, so most are ignored."""
    if tag in ("html", "body", "main"):
        return set()
    if tag in HEADINGS:
        # Ignore a heading's id, which repeats its text, and a "header" class, which only marks it as a heading.
        return _name_words(
            {"class": attributes.get("class", "")}
        ) & _BOILERPLATE_WORDS - {"header"}
    markers = _name_words(attributes) & (
        _COMMENT_WORDS if tag == "article" else _BOILERPLATE_WORDS
    )
    return (
        markers
        | {tag} & _BOILERPLATE_TAGS
        | {attributes.get("role")} & _BOILERPLATE_ROLES
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = _HIDING_STYLE.search(attributes.get("style", ""))
    return (
        bool(hidden_by_style)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _is_outgoing_link(href: str | None, block: Element) -> bool:
    """Return whether ``href`` counts as a link. In-page anchors in headings (permalinks) do not."""
    return href is not None and not (
        block.tag in HEADINGS and href.startswith("#") and href != "#"
    )


def _child(parent: Element, tag: str, attributes: dict[str, str]) -> Element:
    element = Element(
        tag, parent, parent.block, parent.furniture, parent.article, parent.main
    )
    element.unseen = parent.unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
    element.linked = (
        parent.linked
        or tag == "a"
        and _is_outgoing_link(attributes.get("href"), parent.block)
    )
    element.in_code = parent.in_code or tag in ("code", "pre")
    element.in_article_header = parent.in_article_header
    element.classes = attributes.get("class", "")
    markers = set() if parent.in_code else _boilerplate_markers(tag, attributes)
    if tag in _BLOCK_TAGS:
        element.block = element
    if markers == {"header"} and (
        parent.article or parent.main or _name_words(attributes) & _ARTICLE_WORDS
    ):
        element.in_article_header = True
    elif markers and tag in _BLOCK_TAGS:
        element.furniture = element
    elif markers:
        element.unseen = True
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        element.article = parent.article or element
    if tag == "main" or attributes.get("role") == "main":
        element.main = parent.main or element
    return element


class _BlockReader:
    """Builds text blocks from HTML tokens, tolerating missing or unmatched end tags."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._current = Element("")
        self._current.block = self._current
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked_chars = 0
        self._after_break = False

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            link_density = self._linked_chars / sum(map(len, words))
            self.blocks.append(
                Block(
                    len(self.blocks), " ".join(words), link_density, self._current.block
                )
            )
        self._parts, self._linked_chars, self._after_break = [], 0, False

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br" and not self._current.unseen:
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
                self.close(self._current.block.tag)
            self.end_block()
        if tag not in _VOID_TAGS:
            self._current = _child(self._current, tag, attributes)
            self._current.start = len(self.blocks)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            if self._current.tag in _BLOCK_TAGS:
                self.end_block()
            self._current.stop = len(self.blocks)
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent

    def add_text(self, text: str) -> None:
        if not self._current.unseen:
            self._parts.append(text)
            self._after_break &= text.isspace()
            if self._current.linked:
                self._linked_chars += sum(map(len, text.split()))


def read_blocks(html: str) -> list[Block]:
    """Return the text blocks in document order, with entities decoded and whitespace collapsed.

    A single ``<br>`` becomes a space, and two consecutive ones end the block.
    """
    reader = _BlockReader()
    for token in tokenize_html(html):
        if isinstance(token, str):
            reader.add_text(token)
        elif token.attributes is None:
            reader.close(token.name)
        else:
            reader.open(*token)
    reader.end_block()
    return reader.blocks
