"""Tokenize HTML into text and tags in linear time, even when the markup is malformed.

The standard library's parser rescans the rest of the page at every unterminated tag, so a single
malformed page can stall a task for hours. Here, as in browsers, such a tag extends to the end of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Matches a tag, comment or declaration. Closing delimiters are optional, so a match never fails once started.
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]* >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")

# Raw text elements, whose content is neither markup nor part of the page's text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}

# Python's int() rejects strings with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_NUMERIC_REFERENCE = re.compile("&#([0-9]{8,})")


class Tag(NamedTuple):
    """A start or end tag. ``attributes`` is None for end tags. Tag and attribute names are lowercase."""

    name: str
    attributes: dict[str, str] | None = None


def _decode_entities(text: str) -> str:
    return unescape(
        _LONG_NUMERIC_REFERENCE.sub(
            lambda match: "&#" + (match[1].lstrip("0")[:8] or "0"), text
        )
    )


def tokenize_html(html: str) -> Iterator[str | Tag]:
    """Yield tags and text in document order, decoding character references in the text."""
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield _decode_entities(html[position : match.start()])
        position = match.end()
        closing_slash, name, raw_attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if not closing_slash:
            yield Tag(
                name,
                {
                    key.lower(): value.strip("\"'")
                    for key, value in _ATTRIBUTE.findall(raw_attributes)
                },
            )
        if (
            closing_slash
            or raw_attributes.endswith("/")
            and _SELF_CLOSING.search(raw_attributes)
        ):
            yield Tag(name)
        elif name in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[name].search(html, position).start()
    if position < len(html):
        yield _decode_entities(html[position:])
