"""Test article extraction across several HTML layouts. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aislecast.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
)
from aislecast.llm.html_tokens import tokenize
from aislecast.llm.queries import read_corpus_table, page_articles
from tests.building import make_df
from tests.llm.corpus import random_text

BLOCKS = [
    "A title of some six words",
    random_text(1, 60),
    random_text(2, 45),
    "Short end.",
]
HEADING = f"<h1>{BLOCKS[0]}</h1>"
ADVERT = (
    f'<div class="ad-slot"><div><a href="/buy">{random_text(3, 12)}</a></div></div>'
)
BODY = f"<p>{BLOCKS[1]}</p>{ADVERT}<p>{BLOCKS[2]}<p>{BLOCKS[3]}</p>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
COMMENT = f"<p>{random_text(4, 300)}</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>{HEADING}"
    f"</header>{BODY}<footer>Filed under x</footer></article><section id=comments><article>"
    f"{COMMENT}</article></section></main><aside>{COMMENT}</aside>",
    "named boxes": f'<div class="page has-sidebar"><div id="topMenu">{LINKS}</div><div class=post>'
    f'{HEADING}{BODY}</div><div class="comment-list">{COMMENT}</div></div>'
    f'<div class="cookie-notice">{random_text(5, 40)}</div>',
    "nameless boxes": f"<div>{LINKS}</div><div><div>{HEADING}<div>{BODY}</div></div></div>"
    f"<div>{LINKS}<div>{random_text(6, 15)}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{HEADING}{BODY}<tr><td>{random_text(7, 8)}</table>",
    "inside a form": f"<form>{LINKS}<div>{HEADING}{BODY}</div><form>Name <input></form></form>",
    "no main heading": f'<div class="with-sidebar"><main><article><h2>{BLOCKS[0]}</h2>{BODY}'
    f"</article><div><p>{random_text(8, 40)}</div></main></div>",
    "with teasers": f"<article><p>{random_text(8, 25)}</article><article>{HEADING}{BODY}<article>"
    f"{COMMENT}</article></article><article><p>{random_text(9, 25)}</article>",
}


@pytest.fixture(scope="module")
def learned(spark, sample_dir):
    return fit_token_weights(read_corpus_table(spark, sample_dir, "pages"))


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(scores)
    sums = [
        sum(scores[a:b]) for a in range(len(scores) + 1) for b in range(len(scores) + 1)
    ]
    assert sum(scores[start:end]) == max(sums)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(learned, layout):
    for weights in (learned, TokenWeights()):
        assert weights.main_text(LAYOUTS[layout]) == "\n\n".join(BLOCKS)
        for token in tokenize(LAYOUTS[layout]):
            assert (
                weights.score(token) < 0
                if token.text is None
                else weights.score(token) >= 0
            )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;&#32;b&nbsp;\n c<b>d</b> &lt;p&gt;<br>e<br><br>f",
            "a & b cd <p> e\n\nf",
        ),
        (
            '<script>var t="</p>";</script><!-- <p>no --><p title="a>b">yes<style>p{}',
            "yes",
        ),
        ("<title>no</title><p hidden>no</p>1 < 2 <![odd", "1 < 2"),
        (f"&#{'9' * 5000};", "�"),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 20_000 + "deep" + "</span><a " * 20_000, "deep"),
    ],
    ids=range(6),
)
def test_handles_malformed_and_unusual_markup(learned, page, text):
    assert learned.main_text(page) == text


@pytest.mark.parametrize("box", ["div", "article"])
@pytest.mark.parametrize("lead_words", [1, 20, 150])
def test_keeps_body_in_sibling_of_main_element(spark, learned, box, lead_words):
    lead = random_text(10, lead_words)
    page = (
        f"<div>{LINKS}</div><article>{HEADING}<p>{lead}</p></article>"
        f"<{box}>{BODY}</{box}><div>{LINKS}</div>"
    )
    page_weights = fit_token_weights(make_df(spark, [(page,)], "html string"))
    for weights in (TokenWeights(), learned, page_weights):
        assert weights.main_text(page) == "\n\n".join([BLOCKS[0], lead, *BLOCKS[1:]])


def test_main_role_does_not_affect_token_scores(learned):
    without_role = f"<div>{HEADING}{BODY}</div><div>{LINKS}</div>"
    with_role = without_role.replace("<div>", "<div role=main>", 1)
    assert [*map(learned.score, tokenize(with_role))] == [
        *map(learned.score, tokenize(without_role))
    ]


def test_extracts_all_sections_and_trailing_table(learned):
    page = (
        f"<article><header>{HEADING}</header><section>{BODY}</section>"
        "<section><h2>Sizes</h2><table><tr><td>S<td>M</table></section></article>"
    )
    for weights in (TokenWeights(), learned):
        assert weights.main_text(page) == "\n\n".join([*BLOCKS, "Sizes", "S", "M"])


def test_learns_weights_from_labels(spark):
    def make_page(n: int) -> tuple[str, str]:
        return (
            f"<div><p>{random_text(n, 50)}</p><h6>{random_text(-n, 4)}</h6></div>",
            random_text(n, 50),
        )

    train_df = make_df(
        spark, [make_page(n) for n in range(1, 60)], "html string, article string"
    )
    unseen_page, article = make_page(99)
    assert TokenWeights().main_text(unseen_page) != article
    assert fit_token_weights(train_df, "article").main_text(unseen_page) == article


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = random_text(1, 100_000)
    rows = [
        (None, "x"),
        ("", None),
        ("<p>a", "x"),
        ("<p>a", "x"),
        (f"<p>{long_text}", "x"),
    ]
    pages = make_df(spark, rows, "html string, text string")
    result = extract_main_text(pages, fit_token_weights(pages))
    assert [row.text for row in result.collect()] == ["", "", "a", "a", long_text]
    assert extract_main_text(
        pages.limit(0), fit_token_weights(pages.limit(0))
    ).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    articles_by_page_id = {
        row.page_id: row for row in page_articles(spark, sample_dir).collect()
    }
    for page in read_corpus_table(spark, sample_dir, "pages").collect():
        inner_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]+>", inner_html)
        )
        text = "\n\n".join(filter(None, blocks))
        assert articles_by_page_id[page.page_id] == (
            page.page_id,
            page.url,
            text,
            len(text),
        )
