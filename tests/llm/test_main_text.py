"""Test main-text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indexloom.llm.main_text import BlockRules
from indexloom.llm.queries import page_texts, read_table
from tests.support import collect_sorted_rows, sample_dir

main_text = BlockRules().main_text

PROSE = " ".join(
    ["The river rose in the night, and by morning it had covered the road to the mill."]
    * 3
)
MORE_PROSE = PROSE.replace("river", "tide")
OPINION = PROSE.replace("river", "price")
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News of the day</a></ul>"
KEYWORDS = "shoes boots sandals slippers trainers laces insoles polish socks heels clogs loafers"
HTML_FRAGMENTS = f"<p> </p> <article> <h1> <li> <td> <tr> <form> <a href=x> < <! <![ &# x {MENU}".split()

PAGES = {
    "no markup to go by": (
        f"{MENU}<div>Log in</div><h1>Flood</h1><div>{PROSE}</div><div>Short.</div><div>{MORE_PROSE}</div>"
        f"<div>Print</div>{MENU}<div>{KEYWORDS}</div><div>&copy; The owners of the site</div>",
        ["Flood", PROSE, "Short.", MORE_PROSE],
    ),
    "a short last paragraph": (
        f"<div><p>{PROSE}<p>The end.</div><p>Imprint</p>{MENU}",
        [PROSE, "The end."],
    ),
    "paragraphs beside the headline": (
        f"<h1><a href='/'>Site</a></h1>{MENU}<h1>Sale</h1><p>{KEYWORDS}<p>Today.</p>{MENU}<div>{KEYWORDS}</div>",
        ["Sale", KEYWORDS, "Today."],
    ),
    "a few words and long comments": (
        f"<nav>Menu</nav><h1>Closed</h1><p>Back soon.<div class='comments'><article>{OPINION}</article></div>",
        ["Closed", "Back soon."],
    ),
    "doubtful prose between menus": (
        f"<p>{PROSE}{MENU}<p>{MORE_PROSE[:100]}{MENU}",
        [PROSE],
    ),
    "furniture in and around the article": (
        f"<header><h1>Site</h1></header><div id='cookieNotice'>{OPINION}</div><main><article class='tag-ads'>"
        f"<header><h1>Flood</h1><p>By someone</p></header><p>{PROSE}<div class='ad-slot'>{OPINION}</div><p>Yes."
        f"<p>{KEYWORDS}<h2>Read on</h2>{MENU}<section class='comments'><article><p>{OPINION}</article></section>"
        f"</article><div>{OPINION}</div></main><aside>{OPINION}</aside><form>{OPINION}</form><footer>{OPINION}",
        ["Flood", PROSE, "Yes.", KEYWORDS],
    ),
    "nameless boxes": (
        f"<div><p>{OPINION}</div>{MENU}<div class='has-sidebar'><div><div class='post-header'><h1>Flood</h1></div>"
        f"<div><p>{PROSE}<p>{KEYWORDS}<p>{MORE_PROSE}<p>Yes.</div></div><div><h3>Readers say</h3><p>{OPINION}</div></div>",
        ["Flood", PROSE, KEYWORDS, MORE_PROSE, "Yes."],
    ),
    "an article in parts": (
        f"{MENU}<table><tr><td><section><h1>Flood</h1><p>{PROSE}<p>{MORE_PROSE}</section><section><p>{PROSE}</section>"
        f"<td>{OPINION}</table>",
        ["Flood", PROSE, MORE_PROSE, PROSE],
    ),
    "a page inside a form": (
        f"<form>{MENU}<h1>Flood</h1><p>{PROSE}</p></form>",
        ["Flood", PROSE],
    ),
    "a teaser is not the article": (
        f"<p>{PROSE}<p>{MORE_PROSE}{MENU}<article>See also</article>",
        [PROSE, MORE_PROSE],
    ),
    "references, inline tags and breaks": (
        "<article><p> a&amp;b &lt;p&gt;&#233;&#x41;&nbsp;\n c<b>d</b><br>e<br> <br>f <a href=x>g</a> hij</article>",
        ["a&b <p>éA cd e", "f g hij"],
    ),
    "unseen content": (
        "<title>t</title><article><script>'</p>x'</script><style>p{}</style><!-- <p>c --><p hidden>h</p>"
        "<p style='display: none'>s<p>seen<button>b</button><![odd]></div></span></article>",
        ["seen"],
    ),
    "comments that only their heading marks": (
        f"<article><h1>Flood</h1><p>{PROSE}<section><h2>3 Comments</h2><h3>Jo</h3><p>{OPINION}</section><p>{MORE_PROSE}"
        f"<h2>Leave a reply</h2><p>{OPINION}<h2>Comments on the dam</h2><p>{PROSE}</article>",
        ["Flood", PROSE, MORE_PROSE, "Comments on the dam", PROSE],
    ),
    "a count of comments above the text": (
        f"<article><h1>Flood</h1><p>Today<h5>2 comments</h5><p>{PROSE}",
        ["Flood", "Today", "2 comments", PROSE],
    ),
    "names of furniture that are none": (
        f"{MENU}<div class='post category-social tag-cookies'><h1 class='page-header'>Flood</h1><p>{PROSE}"
        f"<h2 id='market-share'><a href='#market-share'>Share</a></h2><pre><i class='comment'># sum</i> x</pre>{MORE_PROSE}"
        f"<ol class='commentlist'><li>{OPINION}</ol></div>",
        ["Flood", PROSE, "Share", "# sum x", MORE_PROSE],
    ),
    "a short paragraph between an article's links": (
        f"<article><p>{PROSE}{MENU}<p>{MORE_PROSE[:79]}{MENU}</article>",
        [PROSE, MORE_PROSE[:79]],
    ),
    "only furniture": (f"{MENU}<div class='comment'>{OPINION}</div>", []),
    "empty": ("", []),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_and_removes_boilerplate(name):
    page, expected_blocks = PAGES[name]
    assert main_text(page) == "\n".join(expected_blocks)


def test_falls_back_to_stop_words_when_markup_is_ambiguous():
    page = f"{MENU}<p>{KEYWORDS}</p>{MENU}"
    assert main_text(page) == ""
    assert (
        BlockRules(stop_words=frozenset({"shoes", "boots"})).main_text(page) == KEYWORDS
    )


def test_parses_long_and_deeply_nested_pages_without_truncation():
    assert main_text("<div><span>" * 20_000 + f"<p>{PROSE}" * 5000) == "\n".join(
        [PROSE] * 5000
    )
    assert main_text(f"<article>&#{'9' * 5000};&#{'0' * 5000}65;") == "\ufffdA"


@pytest.mark.parametrize(
    "scrap", ["<a ", "<!--", "<a b='", "</", "<?", "<![", "<script>", "<a =    "]
)
def test_parses_unterminated_markup_in_linear_time(scrap):
    start_time = time.process_time()
    assert main_text(f"<p>{PROSE}</p>" + scrap * 100_000) == PROSE
    assert time.process_time() - start_time < 5


def test_preserves_text_around_quoted_brackets_raw_text_and_self_closing_tags():
    page = "<ARTICLE><p title='a > b' CLASS=x>1 < 2<svg/> <!-->and<SCRIPT>'<p>'</Script > <a href=/>3</a> <3 too"
    assert main_text(page) == "1 < 2 and 3 <3 too"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text(" ".join(fragments).replace(" x ", PROSE))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = collect_sorted_rows(read_table(spark, sample_dir("sf0.1"), "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(page_texts(spark, sample_dir("sf0.1"))) == expected
