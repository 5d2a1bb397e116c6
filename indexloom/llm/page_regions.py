"""Locate a page's article region from its markup, before block classification."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from operator import attrgetter

from indexloom.llm.html_blocks import HEADINGS, Block, Element

# An element with a smaller share of the page's prose is treated as a teaser or lead, not the article.
_MIN_ARTICLE_SHARE = 0.25

# Paragraph count at which the minimum share is sufficient. Fewer paragraphs need a proportionally larger share.
_FULL_BODY_PARAGRAPHS = 3

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"""(?:\d+\s|readers?'?\s)? (?:comments|kommentare|commentaires|comentarios) (?:\s?\(\d+\))? :?
      | \d+\s(?:comment|repl(?:y|ies)|responses?) | leave\sa\s(?:comment|reply)""",
    re.IGNORECASE | re.VERBOSE,
)


def _prose_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_density)


def _is_paragraph(block: Block, short_chars: int) -> bool:
    return _prose_chars(block) >= short_chars and block.element.tag != "h1"


def find_headline(blocks: Sequence[Block]) -> Element | None:
    """Return the first ``h1`` element, skipping link-only headings such as the site name."""
    return next(
        (
            block.element
            for block in blocks
            if block.element.tag == "h1" and block.link_density < 1
        ),
        None,
    )


def _drop_comments(blocks: Iterable[Block]) -> Iterator[Block]:
    """Skip blocks from a comments heading to the end of its container or the next heading of equal or higher rank."""
    heading = None
    for block in blocks:
        tag = block.element.tag
        if heading and (
            block.number >= heading.parent.stop
            or tag in HEADINGS
            and tag <= heading.tag
        ):
            heading = None
        if (
            not heading
            and tag in HEADINGS
            and tag != "h1"
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            heading = block.element
        if not heading:
            yield block


def drop_boilerplate(blocks: Sequence[Block], short_chars: int) -> list[Block]:
    """Drop blocks inside boilerplate elements, except for a form or layout div that wraps the whole article."""
    content = [block for block in blocks if not block.element.furniture]
    main_elements = [
        block.element for block in blocks if block.element.article or block.element.main
    ]
    main_elements = main_elements or [
        block.element for block in blocks if block.element.tag == "h1"
    ]
    if (
        main_elements
        and all(element.furniture for element in main_elements)
        and not find_headline(content)
    ):
        wrapper = main_elements[0].furniture
        wrapped = [
            block for block in blocks if block.element.furniture in (None, wrapper)
        ]
        below_min_share = sum(map(_prose_chars, content)) < _MIN_ARTICLE_SHARE * sum(
            map(_prose_chars, wrapped)
        )
        if wrapper.tag in ("form", "div") and below_min_share:
            content = wrapped
    content = [
        block
        for block in content
        if not block.element.in_article_header or block.element.tag in HEADINGS
    ]
    # A comments heading before the body is only a comment count, not the start of the comment section.
    body_start = next(
        (
            index
            for index, block in enumerate(content)
            if _is_paragraph(block, short_chars)
        ),
        0,
    )
    return [*content[:body_start], *_drop_comments(content[body_start:])]


def _find_marked_article_blocks(blocks: Sequence[Block]) -> list[Block]:
    """Return the blocks of the article or main elements that contain the headline or enough of the page's prose."""
    min_chars = _MIN_ARTICLE_SHARE * sum(map(_prose_chars, blocks))
    for get_region in (attrgetter("element.article"), attrgetter("element.main")):
        sizes = Counter()
        for block in filter(get_region, blocks):
            sizes[get_region(block)] += _prose_chars(block)
        h1_regions = {
            get_region(block) for block in blocks if block.element.tag == "h1"
        } & sizes.keys()
        if selected := h1_regions or (
            sizes.keys() if sizes.total() >= min_chars else None
        ):
            return [
                block
                for block in blocks
                if get_region(block) in selected
                or not h1_regions
                and block.element.tag == "h1"
            ]
    return []


def _is_article_continuation(container: Element, block: Block) -> bool:
    """Check whether a later block is in a matching sibling of ``container``, suggesting the article continues."""
    sibling = block.element
    while sibling and sibling.parent is not container.parent:
        sibling = sibling.parent
    return (
        bool(sibling)
        and sibling.tag == container.tag
        and (container.tag == "section" or sibling.classes == container.classes != "")
    )


def _find_headline_container_blocks(
    blocks: Sequence[Block], short_chars: int
) -> list[Block]:
    """Return the blocks of the smallest element containing the headline and body, unless it spans the whole page."""
    block_numbers = [block.number for block in blocks]
    cum_chars = list(accumulate(map(_prose_chars, blocks), initial=0))
    cum_paragraphs = list(
        accumulate((_is_paragraph(block, short_chars) for block in blocks), initial=0)
    )
    container = find_headline(blocks)
    while container and container.tag not in ("", "html", "body"):
        start = bisect_left(block_numbers, container.start)
        stop = bisect_left(block_numbers, container.stop)
        count = cum_paragraphs[stop] - cum_paragraphs[start]
        share = (cum_chars[stop] - cum_chars[start]) / max(cum_chars[-1], 1)
        has_body = share * min(count / _FULL_BODY_PARAGRAPHS, 1) >= _MIN_ARTICLE_SHARE
        if has_body and not (
            stop < len(blocks) and _is_article_continuation(container, blocks[stop])
        ):
            return (
                list(blocks[start:stop])
                if container.start or stop < len(blocks)
                else []
            )
        container = container.parent
    return []


def article_blocks(blocks: Sequence[Block], short_chars: int) -> list[Block]:
    """Return the blocks of the article's container, or an empty list if the markup does not identify one."""
    marked_blocks = _find_marked_article_blocks(blocks)
    if any(block.element.article for block in marked_blocks):
        return marked_blocks
    return (
        _find_headline_container_blocks(marked_blocks or blocks, short_chars)
        or marked_blocks
    )
