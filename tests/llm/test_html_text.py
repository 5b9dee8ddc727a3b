import html
import math
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import generate_text, stored
from tests.support import get_data_dir, collect_sorted_rows
from wardlens.llm import queries
from wardlens.llm.html_text import composite_density, extract_main_text, main_text
from wardlens.sources.literals import create_literal_df

# The pages below, including their notices and user comments, are synthetic test data.
A, B, C, D = (generate_text(seed, 60) for seed in range(4))
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("home", "news", "sport", "about")
)

PAGES = {
    "no telling markup": (
        f"<div><ul>{LINKS}</ul></div><div>We use cookies.</div><div><h1>Title</h1><p>{A}<p>Short.<p>{B}</div>"
        f"<div><div><a href=/u>ann</a><p>Nice one</div><div><a href=/v>bo</a><p>Agreed</div></div><div>© us</div>",
        ["Title", A, "Short.", B],
    ),
    "comments longer than the article": (
        f"<main><article><p>{A}</p></article><section id='userComments'><article><p>{B}<p>{C}<p>{D}</section></main>",
        [A],
    ),
    "unmarked comments under a short article": (
        f"<div><h1>Title</h1><p>{A}</div><div>"
        + f"<div><a href=/u>ann</a><p>{B[:150]}</div>" * 12,
        ["Title", A],
    ),
    "furniture inside the article": (
        f"<article><header><h1>Title</h1><span>by us</span></header><p>{A}</p>"
        f"<div class='ad-slot'>Buy</div><ul>{LINKS}</ul>"
        f"<aside>More</aside><form><label>Mail</label></form><p hidden>x</p><p style='display: none'>y<p>{B}</article>",
        ["Title", A, B],
    ),
    "an article in two sections": (
        f"<nav>{LINKS}</nav><div><h1>Title</h1><div><p>{A}<p>{B}</div>"
        f"<div><a href=/x>Win</a></div><div><p>{C}<p>{D}</div></div>",
        ["Title", A, B, C, D],
    ),
    "sections of unequal density": (
        f"<nav>{LINKS * 3}</nav><main><section><p>{A}<p>{B}<p>{C}</section><section><h2>End</h2><p>{D}</section>",
        [A, B, C, "End", D],
    ),
    "a layout table within a form": (
        f"<form><table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{A}<br><br>{B}<tr><td>© us</table></form>",
        ["Title", A, B],
    ),
    "lists, quotes and tables": (
        f"<div class='post has-sidebar'><p>{A}<ul><li>one<li>two</ul>"
        "<blockquote>so</blockquote><table><tr><td>1<td>2</table>"
        f"<h2 id='comments-on-it'>Part</h2><pre>a\n  b</pre></div><div class='sidebar'><p>{B}<p>{C}</div>",
        [A, "one", "two", "so", "1", "2", "Part", "a b"],
    ),
    "references, inline markup and scripts": (
        "<title>No</title><p> a&amp;b &lt;i&gt;\n caf&eacute;&#33;&nbsp;un<b>bro<!-- <p> -->ken</b> <a href=x>link</a>"
        "<script>w('</p>')</script> 1 < 2<style>p{}</style>",
        ["a&b <i> café! unbroken link 1 < 2"],
    ),
    "a wrapper named after its layout": (
        f"<div class='sidebar-left'><article><p>{A}<p>{B}</article><div class='sidebar'>{C}</div></div>",
        [A, B],
    ),
    "comments marked only as inner articles": (
        f"<article><h1>Title</h1><p>{A}</p><section><article><p>{B}<p>{C}</article><article><p>{D}</section></article>",
        ["Title", A],
    ),
    "an article that only wraps another": (
        f"<article><article><p>{A}<p>{B}</article></article>",
        [A, B],
    ),
    "names written as one word": (
        f"<article class='commentary'><p>{A}<ol class='commentlist'><li>{B}</ol><div id='cookiebar'>Accept</div>"
        f"<div role='alert'>Offline</div><div class='leftsidebar'>More</div><div class='textbox'>{C}</div></article>",
        [A, C],
    ),
    "search and fallbacks": (
        f"<main><search>Find</search><p>{A}</p><noframes>Old</noframes><datalist>x</main>",
        [A],
    ),
    "broken off in a tag": (f"<article><p>{A} <a hre", [A]),
    "broken off in a comment": (f"<article><p>{A}<!-- <p>draft", [A]),
    "broken off in the text": (f"<article><p>{A} R&D", [f"{A} R&D"]),
    "an endless number": (f"<p>&#{'9' * 5000};", ["\ufffd"]),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{A}</footer>", []),
    "no markup": ("just  words", ["just words"]),
    "very deep nesting": ("<div><span>" * 20_000 + A, [A]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_page_layouts(name):
    page, expected_blocks = PAGES[name]
    assert main_text(page) == "\n".join(expected_blocks)


def test_deeply_nested_unmatched_end_tags_parse_in_linear_time():
    start_time = time.process_time()
    assert main_text("<i><div>" + "<b>" * 30_000 + "</i>" * 30_000 + A) == A
    assert time.process_time() - start_time < 15


def test_composite_density_matches_manual_calculation():
    base = math.log(200 / 150 * 50 + 0.25 * 200 + math.e)
    assert composite_density(200, 8, 50, 2, 0.25) == pytest.approx(
        25 * math.log(16) / math.log(base)
    )
    assert (
        composite_density(200, 8, 200, 8, 0.25) == composite_density(0, 0, 0, 0, 0) == 0
    )


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <!-- & &# ; = ' a p div li td script svg article x".split()
        )
    )
)
def test_handles_malformed_html(parts):
    assert "\n\n" not in main_text("".join(parts))


def test_query_extracts_article_text_from_each_page(spark):
    expected = []
    for row in stored("pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted_rows(
        queries.html_main_text(spark, get_data_dir("sf0.01"))
    ) == sorted(expected)


def test_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>twice"),
        (2, "<p>twice"),
        (3, f"<p>{A}" * 5000),
    ]
    pages = create_literal_df(
        spark,
        [(*row, "extra") for row in rows],
        "page_id long, html string, text string",
    )
    expected = [
        (None, ""),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, "\n".join([A] * 5000)),
    ]
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "text") == expected
    assert extract_main_text(pages.limit(0)).collect() == []
