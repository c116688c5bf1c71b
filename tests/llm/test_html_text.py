"""Tests for main text extraction on the sample pages and on layouts not seen in training."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import jobs
from skyledger.llm.decision_tree import Split, fit_tree
from skyledger.llm.html_blocks import page_blocks
from skyledger.llm.html_text import extract_main_text, fit_block_classifier
from skyledger.llm.page_examples import generate_example_pages
from tests.support import collect_rows

# All pages defined here are synthetic.
LONG_PARAGRAPH = " ".join(
    ["The river rose overnight and the town woke to water in its streets."] * 3
)
COMMENT_TEXT = " ".join(
    ["I have lived here for years and never saw anything like it, honestly."] * 3
)
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Sport")
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{LONG_PARAGRAPH}</p><p>Yes.</p><p>See <a href=/m>the map</a> now. {LONG_PARAGRAPH}</p>"
EXPECTED_TEXT = f"Flood {LONG_PARAGRAPH} Yes. See the map now. {LONG_PARAGRAPH}"
LAYOUTS = {
    "tags": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}
        <aside>{COMMENT_TEXT}</aside><footer>Filed under weather</footer></article>
        <section id=comments><article><p>{COMMENT_TEXT * 5}</p></article></section></main>
        <footer><p>{COMMENT_TEXT}</p></footer>""",
    "headline in a header": f"""<article><header class="entry-header"><h1>Flood</h1></header>
        <div class="entry-content">{ARTICLE_HTML.removeprefix("<h1>Flood</h1>")}</div></article>""",
    "names": f"""<body class="has-sidebar"><div class="page with-comments">
        <div id="cookieNotice">{COMMENT_TEXT}</div><div class="post-body">{ARTICLE_HTML}
        <div class="ad-slot">{COMMENT_TEXT}</div></div><div class="sidebar"><p>{COMMENT_TEXT}</p></div>
        <div class="comment"><div class="content">{COMMENT_TEXT}</div></div></div>""",
    "no marks": f"""<div class=x1><ul>{MENU_HTML}</ul></div><div class=x2>{COMMENT_TEXT}</div>
        <div class=x3>{ARTICLE_HTML}</div><div><div><p><a href=/u>Kim</a> wrote</p><p>{COMMENT_TEXT}</p></div>
        </div><div>Imprint 2024</div>""",
    "unmarked comments in the main part": f"""<main><div>{ARTICLE_HTML}</div><div><h3>Your say</h3>
        <div><p><a href=/u>Kim</a></p><p>{COMMENT_TEXT}</p></div></div></main>""",
    "unmarked advert and comments beside the text": f"""<div><h1>Flood</h1>
        <div>{ARTICLE_HTML.removeprefix("<h1>Flood</h1>")}<div class=x7>Pumps at half price</div></div>
        <div><div><b>Kim, on Monday</b><p>{COMMENT_TEXT}</p></div></div></div><div>Imprint</div>""",
    "the site's name as top heading": f"""<div>We use cookies.</div><div><div><h1>Site</h1></div>
        <ul>{MENU_HTML}</ul><div>{ARTICLE_HTML.replace("h1", "h2")}</div><div><p>{COMMENT_TEXT}</p></div></div>""",
    "sections": f"""<ul>{MENU_HTML}</ul><div><h1>Flood</h1><div><p>{LONG_PARAGRAPH}</p></div>
        <div><h2>Yes.</h2><p>See the map now.</p><p>{LONG_PARAGRAPH}</p></div></div><div>Imprint</div>""",
    "line breaks": f"""<ul>{MENU_HTML}</ul><div><h1>Flood</h1>{LONG_PARAGRAPH}<br><br>Yes.<br>
        See the map now. {LONG_PARAGRAPH}</div><div>Imprint 2024</div>""",
    "table": f"""<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Imprint 2024</table>""",
    "form around all": f"""<form><ul class=menu>{MENU_HTML}</ul><div id=content>{ARTICLE_HTML}</div>
        <form><label>Your mail address</label><button>Send</button></form></form>""",
    "flat": f"<ul>{MENU_HTML}</ul>{ARTICLE_HTML}<p><a href=/i>Imprint</a> | <a href=/p>Privacy</a></p>",
    "only the article": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def extract(spark):
    tree = fit_block_classifier(generate_example_pages(spark))

    def extract_texts(*pages: str | None) -> list[str]:
        pages_df = spark.createDataFrame(list(enumerate(pages)), "no int, html string")
        extracted = extract_main_text(
            pages_df.selectExpr("*", "1 AS main_text", "2 AS blocks"), tree
        )
        return [row.main_text for row in extracted.orderBy("no").collect()]

    return extract_texts


def test_extracts_exact_article_text_from_sample_pages(spark, corpus_dir):
    def build_expected_row(page: dict) -> tuple:
        markup = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        return page["page_id"], page["url"], text, len(text)

    expected = map(
        build_expected_row, pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    )
    assert sorted(collect_rows(jobs.page_texts(spark, corpus_dir))) == sorted(expected)


def test_generalizes_to_unseen_layouts(extract):
    assert dict(zip(LAYOUTS, extract(*LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, EXPECTED_TEXT
    )


def test_held_out_example_pages(spark, extract):
    pages = generate_example_pages(spark, 200, seed=1).collect()
    words = " ".join(extract(*(page.html for page in pages))).split()
    expected_word_count = sum(len(page.main_text.split()) for page in pages)
    assert words.count("article") >= 0.98 * max(expected_word_count, len(words))


def test_edge_case_pages(extract):
    long_page = (
        f"<article>{f'<p>{LONG_PARAGRAPH}' * 5000}<div>" + "<div>" * 20_000 + "end"
    )
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        ("<p>Short.</p>", "Short."),
        ("<p>Short.</p>", "Short."),
        (LONG_PARAGRAPH, LONG_PARAGRAPH),
        (long_page, " ".join([LONG_PARAGRAPH] * 5000 + ["end"])),
    ]
    assert extract(*(page for page, _ in cases)) == [text for _, text in cases]
    assert extract() == []


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>un<B>bro</b>ken<br>line<p>next", ["unbroken line", "next"]),
        (
            "a &amp;lt; &#x41;&#66;&eacute;&nbsp;\n b &bogus; 1 < 2",
            ["a &lt; ABé b &bogus; 1 < 2"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><title>t</title>yes',
            ["yes"],
        ),
        (
            '<p title="a > b">text<span hidden>no</span><svg><text>no</text></svg>!',
            ["text!"],
        ),
        ("<![if x]><?php ?></div>cut <a href='", ["cut"]),
        ("<head><script src=x /><body>kept<script>never ends", ["kept"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(7),
)
def test_parses_markup_into_text_blocks(page, blocks):
    assert [block[0] for block in page_blocks(page)] == blocks


@given(
    st.lists(
        st.sampled_from("< </ > p li td h1 a main svg nav ! -- = ' x &".split() + [" "])
    )
)
def test_blocks_are_non_empty_and_whitespace_normalized(tokens):
    assert all(
        text == " ".join(text.split()) != ""
        for text, *_ in page_blocks("".join(tokens))
    )


def test_decision_tree_learns_rule_despite_one_mislabelled_row():
    features = np.array([[x, y] for x in range(10) for y in range(10)], float)
    labels = (features[:, 0] > 6) & (features[:, 1] > 2)
    labels[0] = True
    expected_tree = Split("x", 6.5, False, Split("y", 2.5, False, True))
    assert fit_tree(features, labels, "xy", 5, 2) == expected_tree
    assert fit_tree(features[:0], labels[:0], "xy", 5, 2) is True
