"""Test main text extraction on synthetic pages with a variety of HTML layouts."""

import html
import re

import pytest

from cellfolio.llm.main_text import extract_main_text, extract_article_text
from cellfolio.llm.queries import page_texts
from cellfolio.llm.recipe import read_table
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import get_data_dir, create_df, collect_sorted_rows

BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 40),
]
PARTS = {
    "title": f"<h1>{BLOCKS[0]}</h1>",
    "start": f"<p>{BLOCKS[1]}</p><p>{BLOCKS[2]}</p>",
    "end": f"<p>{BLOCKS[3]}</p><p>{BLOCKS[4]}</p>",
    "divs": "".join(f"<div>{block}</div>" for block in BLOCKS[1:]),
    "breaks": "<br><br>".join(BLOCKS[1:]),
    "links": "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9))
    + "</ul>",
    "chatter": "".join(
        f"<div><b>reader</b><p>{generate_text(n, 150)}</p></div>" for n in range(10, 16)
    ),
    "replies": "".join(
        f'<div><a href="/u">reader</a> <i>today</i><p>{generate_text(n, 40)}</p><a href="#">Reply</a></div>'
        for n in range(20, 32)
    ),
    "small": generate_text(4, 12),
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{links}</header><main><article><header>{title}</header>"
    "{start}<aside>{small}</aside>{end}<footer>{small}</footer></article><section id=comments>"
    "{chatter}</section></main><footer>{small}</footer>",
    "named": "<div class=cookie-bar><p>{small}</div><div class='page has-sidebar'><div id=story>"
    "{title}{start}<div class=adSlot>{small}</div>{end}<form><p>{small}</form></div>"
    "<div class=sidebar>{chatter}</div></div>",
    "unnamed": "<div class=a>{links}</div><div class=b><div class=c>{title}<div class=d>{start}"
    "<div class=e>{links}</div>{end}</div></div><div class=f>{links}<p>{small}</div></div>"
    "<div class=g>{small} <a href=/>Imprint</a></div>",
    "replies": "<div>{links}</div><div><div>{title}{start}{end}</div><div>{replies}</div></div>",
    "long replies": "<div>{links}</div><div>{title}{start}{end}</div><div>{chatter}</div>",
    "bare": "<div>{links}</div><div>{small}</div><div>{title}{start}{end}</div><div>{small}</div>",
    "split": "<nav>{links}</nav><div>{title}<div class=part>{start}</div><div class=x>{links}</div>"
    "<div class=part>{end}</div></div>",
    "divs": "<div>{links}</div><div>{title}{divs}</div>",
    "table": "<table><tr><td>{links}<td>{title}{breaks}<td>{links}<tr><td>{small}</table>",
    "wrapped in a form": "<form><div>{links}</div><div>{title}{start}{end}</div></form>",
    "flat": "<title>Site</title><nav>{links}</nav>{title}{start}{end}<footer>{small}",
    "teasers": "<main><article>{title}{start}{end}</article><article><p>{small}</article></main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_article_text(LAYOUTS[layout].format(**PARTS)).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; b&nbsp;&#233;&#x4E2D; &lt;p&gt;", "a &amp; b é中 <p>"),
        (
            "<p> un<b>bro</b>ken\n\t line<br>goes <a href=x>on</a> </p>",
            "unbroken line goes on",
        ),
        ('<p title="a > b">x<script>s="</p><p>no"</script><!-- <p>no -->y', "xy"),
        ("<p><b>open<br><p>next</i></div><p hidden>no<p>last", "open\n\nnext\n\nlast"),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        ("1 < 2 <![bogus[ x ]]>ok", "1 < 2 ok"),
        ("<nav>only a menu</nav><footer>and a footer</footer>", ""),
        pytest.param("<p>&#" + "1" * 5_000 + ";", "\ufffd", id="endless reference"),
        pytest.param("<p>cut" + "<a <!--" * 50_000, "cut", id="never closed"),
        pytest.param("<div>" * 30_000 + "deep", "deep", id="deep"),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_article_text(page) == text


def test_handles_edge_case_inputs(spark):
    rows = [(None, None), (1, ""), *[(2, "<p>🙂 x")] * 2, (3, "<p>word" * 50_000)]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, html string", rows), "text", "n_chars"
    )
    expected = [(None, 0), (1, 0), (2, 3), (2, 3), (3, 6 * 50_000 - 2)]
    assert (
        collect_sorted_rows(extract_main_text(pages_df), "page_id", "n_chars")
        == expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracted_text_matches_article_element_on_supplied_pages(spark):
    def extract_expected_text(page):
        blocks = re.split(
            r"<p>|</h1>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, block_texts))

    data_dir = get_data_dir("sf0.01")
    pages = collect_sorted_rows(read_table(spark, data_dir, "pages"), "page_id", "html")
    expected = [(page_id, extract_expected_text(page)) for page_id, page in pages]
    assert (
        collect_sorted_rows(page_texts(spark, data_dir), "page_id", "text") == expected
    )
