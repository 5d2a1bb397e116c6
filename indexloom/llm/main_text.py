"""Main text extraction from web pages using two-pass block classification (after Pomikálek, 2011).

The first pass labels each block by its length, link density and stop-word density. The second pass
resolves ambiguous blocks using the nearest neighbours that have a final label.

Semantic markup is used where available. Marked menus, adverts and comments are excluded. If the article
has its own element, its boundaries count as good neighbours, whereas page boundaries count as bad.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from enum import Enum

import pyarrow as pa
from pyspark.sql import DataFrame

from indexloom.llm.html_blocks import HEADINGS, Block, Element, read_blocks
from indexloom.llm.page_regions import article_blocks, find_headline, drop_boilerplate
from indexloom.llm.rows import sanitize_text, expand_struct_fields
from indexloom.llm.workers import make_arrow_udf

# The most common function words in English, German, French and Spanish, grouped by language.
STOP_WORDS = frozenset("""
    a about after all an and are as at be been but by can for from had has have he her his i if in is it its more
    not of on one or she so than that the their there they this to was we were when which who will with would you
    als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im ist mit nach
    nicht oder sich sie sind um und von war wie wird zu zum
    à au aux avec ce cette dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui sa
    se son sont sur un une vous
    al como con del el esta este las lo los más no o para pero por su sus una y
    """.split())

Label = Enum("Label", "GOOD NEARLY_GOOD SHORT BAD")
_FINAL_LABELS = (Label.GOOD, Label.BAD)


def _find_nearest_labelled(
    labels: Sequence[Label], targets: Collection[Label], order: range
) -> dict[int, int | None]:
    """Map each block index to the nearest preceding index in ``order`` with a label in ``targets``, or None."""
    nearest, last_match = {}, None
    for index in order:
        nearest[index] = last_match
        last_match = index if labels[index] in targets else last_match
    return nearest


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. The densities assume a few dozen stop words per language."""

    stop_words: frozenset[str] = STOP_WORDS
    max_link_density: float = 0.5
    short_chars: int = 70
    long_chars: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18

    def _first_pass(
        self, block: Block, in_article: bool, title: Element | None
    ) -> Label:
        if block.link_density > self.max_link_density and not (
            in_article and block.element.tag == "h1"
        ):
            return Label.BAD
        if not in_article and "©" in block.text and len(block.text) < self.long_chars:
            return Label.BAD
        if len(block.text) < self.short_chars:
            return Label.SHORT
        words = block.text.lower().split()
        stop_density = sum(
            word.strip(string.punctuation) in self.stop_words for word in words
        ) / len(words)
        if stop_density >= self.high_stop_density and (
            in_article or len(block.text) >= self.long_chars
        ):
            return Label.GOOD
        # Tables, code and other languages lack stop words, so accept them inside an article or as its paragraphs.
        is_article_content = (
            in_article
            or title
            and block.element.tag == "p"
            and block.element.parent is title.parent
        )
        return (
            Label.NEARLY_GOOD
            if is_article_content or stop_density >= self.low_stop_density
            else Label.BAD
        )

    def main_text(self, html: str) -> str:
        blocks = drop_boilerplate(read_blocks(html), self.short_chars)
        article = article_blocks(blocks, self.short_chars)
        blocks = article or blocks
        title = find_headline(blocks)
        labels = [self._first_pass(block, bool(article), title) for block in blocks]
        # If no block is GOOD, promote the longest of the NEARLY_GOOD blocks and the headline.
        seeds = [
            i
            for i, block in enumerate(blocks)
            if labels[i] is Label.NEARLY_GOOD or block.element is title
        ]
        if seeds and Label.GOOD not in labels:
            labels[max(seeds, key=lambda index: len(blocks[index].text))] = Label.GOOD
        return "\n".join(
            block.text
            for block, keep in zip(
                blocks, _classify_by_context(blocks, labels, bool(article))
            )
            if keep
        )

    def main_texts(self, pages: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(map(self.main_text, pages.to_pylist()), pa.string())], ["text"]
        )


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[Label], in_article: bool
) -> list[bool]:
    """Return a keep flag for each block, resolving ambiguous labels from neighbouring blocks."""
    indices = range(len(blocks))
    nearest_final = [
        _find_nearest_labelled(labels, _FINAL_LABELS, order)
        for order in (indices, indices[::-1])
    ]
    nearest_non_short = [
        _find_nearest_labelled(labels, (*_FINAL_LABELS, Label.NEARLY_GOOD), order)
        for order in (indices, indices[::-1])
    ]

    def is_good(index: int | None) -> bool:
        return in_article if index is None else labels[index] is not Label.BAD

    def are_siblings(index: int, other_index: int) -> bool:
        first = blocks[index].element
        second = blocks[other_index].element
        return first.parent is second.parent and (
            first.tag == "p" or first.tag == second.tag != "div"
        )

    def should_keep(index: int) -> bool:
        if labels[index] in _FINAL_LABELS:
            return is_good(index)
        before, after = (side[index] for side in nearest_final)
        if is_good(before) == is_good(after):
            return is_good(before)
        if labels[index] is Label.NEARLY_GOOD or all(
            is_good(side[index]) for side in nearest_non_short
        ):
            return True
        # For short blocks between good and bad text, classify headings by what follows and others by their container.
        if blocks[index].element.tag in HEADINGS:
            return is_good(after) or blocks[index].element.tag == "h1"
        return in_article or are_siblings(index, before if is_good(before) else after)

    return [should_keep(index) for index in indices]


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the article blocks from each full ``html`` page, in order and one per line.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Null or
    empty HTML and pages without an article produce an empty string. Malformed markup is parsed on a
    best-effort basis. Rows are processed independently, so duplicate rows and ids do not affect the result.
    """
    extract_udf = make_arrow_udf(pages.sparkSession, rules.main_texts, "text STRING")
    return expand_struct_fields(pages, extract_udf(sanitize_text("html")), ["text"])
