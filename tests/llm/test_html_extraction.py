"""Tests for HTML parsing, main-text extraction on unseen layouts and exact inference. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm import html_model, queries
from hirelake.llm.html_extraction import (
    bootstrap_page_model,
    extract_main_text,
    fit_page_model,
)
from hirelake.llm.html_labels import generate_synthetic_pages
from hirelake.llm.html_tree import parse_page
from hirelake.sources.scratch import ScratchFolder
from tests.llm.samples import with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

FIRST_PARAGRAPH = (
    "The river rose overnight, and by morning the lower meadow lay under a foot of slow brown water. "
    * 2
)
FIRST_PARAGRAPH += "None fled."
SECOND_PARAGRAPH = "Farmers moved their herds to the ridge, as their grandparents had done, and waited for the weather to turn."
MENU_HTML = (
    '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
)
COMMENT_TEXT = (
    "I remember the flood of my childhood very well, and it was much worse than this one, whatever they say. "
    * 3
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENT_THREAD_HTML = "".join(
    f"<div><div>A reader, today</div><p>{COMMENT_TEXT[:size]}</p><a>Reply</a></div>"
    for size in (90, 170, 210)
)
MARKUP_FRAGMENTS = '<p> </p> <li> <tr> <td> <a> </a> <div </div> > < <![ <!-- &# <svg/> </br> " <button> </button> </li>'.split()
LAYOUTS = {
    "semantic": f"""<header><h1>Valley Post</h1><nav>{MENU_HTML}</nav></header><main><article><header><h1>Flood</h1></header>
        <p>{FIRST_PARAGRAPH}<aside>Read also: our guide to boots.</aside><p>{SECOND_PARAGRAPH}</p><form><label>Your mail</label></form>
        <section id=comments>{f"<article><p>{COMMENT_TEXT}</p></article>" * 300}</section></article></main>
        <footer>All rights reserved.</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id=cookieBanner>We use cookies to improve your visit.</div>
        <div class=top-menu>{MENU_HTML}</div><div class=post-body><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div>
        <div class="ad-slot">Buy the best boots in the valley today, at half of the usual price.</div>
        <div>{SECOND_PARAGRAPH}</div></div>
        <div class=sidebar><p>{COMMENT_TEXT}</p></div><div class=comment-list><p>{COMMENT_TEXT}</p></div></div>""",
    "bare": f"""<div>{MENU_HTML}</div><div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>
        <div><ul><li><a>Older floods</a><li><a>Other weather</a></ul></div><div>Copyright the Valley Post</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<tr><td>Copyright the Valley Post</table>",
    "article alone": ARTICLE_HTML,
    "topics as classes": f"""<header><p><a>Valley</a></p><nav>{MENU_HTML}</nav></header>
        <main><article class="post tag-social category-ads">{ARTICLE_HTML}</article><div id=comments>{COMMENT_THREAD_HTML}</div></main>""",
    "outweighed by comments": f"""<nav>{MENU_HTML}</nav><article class="post has-comments">{ARTICLE_HTML}</article>
        <section class=comments>{COMMENT_THREAD_HTML * 5}</section>""",
    "second-level title": f"""<div class=header><h1>Valley Post</h1></div><div class="wrap with-sidebar">
        <div class=post>{ARTICLE_HTML.replace("h1", "h2")}</div><div class=sidebar>About us and more.</div></div>""",
    "unmarked comments": f"<main><article>{ARTICLE_HTML}</article><section><h3>3 thoughts</h3>{COMMENT_THREAD_HTML}</section></main>",
    "teasers": f"""<nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <div>{f"<article><h3><a>Other story</a></h3><p>{COMMENT_TEXT[:80]}</p></article>" * 3}</div></main>""",
    "scattered": f"""<nav>{MENU_HTML}</nav><div><h1>Flood</h1></div><div><p>{FIRST_PARAGRAPH}</p></div>
        <div class=ad>Buy boots now.</div><div><p>{SECOND_PARAGRAPH}</p></div><footer>All rights reserved.</footer>""",
    "all in one form": f"""<form><div class=menu>{MENU_HTML}</div><div class=post>{ARTICLE_HTML.replace("h1", "h2")}</div>
        <div class=footer>All rights reserved.</div></form>""",
    "misleading names": f"""<article><h1 id=search-and-rescue>Flood</h1><p>{FIRST_PARAGRAPH}</p>
        <div aria-label=Advertisement>Buy boots now.</div><pre><span class=comment>{SECOND_PARAGRAPH}</span></pre></article>""",
    "left open": f"<a name=top><noscript><p>Turn on scripts.</noscript><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article>",
}


@pytest.fixture(scope="module")
def weights(spark):
    with ScratchFolder(spark) as scratch:
        return bootstrap_page_model(make_df(spark, "html string", [(None,)]), scratch)


def test_extracts_article_text_from_corpus(spark, corpus, corpus_dir):
    rows_by_page_id = {
        row.page_id: row for row in queries.page_texts(spark, corpus_dir).collect()
    }
    assert len(rows_by_page_id) == len(corpus["pages"])
    for page in corpus["pages"]:
        row = rows_by_page_id[page["page_id"]]
        assert (row.url, row.n_chars) == (page["url"], len(row.text))
        if article := re.search(
            "<article>(.*)</article>", page["html"] or "", re.DOTALL
        ):
            blocks = (
                " ".join(html.unescape(block).split())
                for block in re.split("<[^>]*>", article[1])
            )
            assert row.text == "\n".join(filter(None, blocks))


def test_generalizes_to_unseen_layouts(spark, weights):
    pages = with_conflicting_columns(
        make_df(spark, "name string, html string", list(LAYOUTS.items()))
    )
    actual = dict(
        collect_sorted_tuples(extract_main_text(pages, weights).select("name", "text"))
    )
    assert actual == dict.fromkeys(
        LAYOUTS, f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_held_out_accuracy_on_synthetic_pages(spark, weights):
    rows = collect_sorted_tuples(
        extract_main_text(generate_synthetic_pages(spark, 200, seed=7), weights).select(
            "text", "main_text"
        )
    )
    actual, expected = (
        {word for text in column for word in text.split()} for column in zip(*rows)
    )
    assert len(actual & expected) > 0.93 * max(len(actual), len(expected))


def test_handles_empty_long_and_deeply_nested_pages(spark, weights):
    pages = [
        None,
        "",
        "<p> </p>",
        "<article>" + "<p>Yes." * 5000,
        "<article>" + "<div>" * 3000 + FIRST_PARAGRAPH,
    ]
    pages[-1] += "<p></p>" * 3000
    result_df = extract_main_text(
        make_df(spark, "place int, html string", list(enumerate(pages))), weights
    )
    assert collect_sorted_tuples(result_df.select("place", "text")) == list(
        enumerate(["", "", "", "\n".join(["Yes."] * 5000), FIRST_PARAGRAPH])
    )


def test_parser_decodes_entities_and_skips_hidden_text():
    page = """<title>no</title><script>a="</p>"</script><p>A&amp;B &#233;<b>t\n é<br>x<p hidden>no</p>y</i>z</p>
        <button>no<div>no</div></button><!-- no --><![if x]><ul><li>one<li>two</ul>
        <div style="display: none"><p>no</div>"""
    assert [node.text for node in parse_page(page) if node.text] == [
        "A&B ét é x",
        "yz",
        "one",
        "two",
    ]
    assert parse_page(f"a&#{'9' * 5000};b")[-1].text == "a\ufffdb"


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<video><p>Not supported.</video><p>one", [("one", 0)]),
        ("<p>one <button><div>Share</div></button> two</p>", [("one two", 0)]),
        (
            "<ul><li>one <template><li>row</li></template> two<li>three</ul>",
            [("one two", 0), ("three", 0)],
        ),
        ("<section>one<button><p>Share</section>two", [("one", 0), ("two", 0)]),
        ("<a href=/><p>Home</a></p><p>one", [("Home", 1), ("one", 0)]),
        (
            "<a href=/>Home<p><a href=/>ab</a>cd<p>one",
            [("Home", 1), ("abcd", 0.5), ("one", 0)],
        ),
        (
            "<h1><a id=top>Title</a></h1><a id=next href=/>Next</a>",
            [("Title", 0), ("Next", 1)],
        ),
    ],
)
def test_parser_preserves_text_blocks_around_controls_and_links(page, blocks):
    assert [
        (node.text, node.link_share) for node in parse_page(page) if node.text
    ] == blocks


@pytest.mark.parametrize("opening", ["<a ", "<!--", "</", "<script>"])
def test_parser_drops_unterminated_markup(opening):
    assert [
        node.text for node in parse_page("1 < 2 &amp" + opening * 100_000) if node.text
    ] == ["1 < 2 &"]


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_parser_builds_valid_tree_from_arbitrary_markup(parts):
    nodes = parse_page("".join(parts))
    for index, node in enumerate(nodes[1:], 1):
        assert node.parent < index and node.depth == nodes[node.parent].depth + 1


def test_sum_product_matches_brute_force_marginals():
    forest = html_model.build_forest(
        [parse_page("<div><p>a<p>b</div>c"), parse_page("d")]
    )
    num_nodes = len(forest.parents)
    potentials = np.random.default_rng(0).normal(size=(num_nodes, 2, 2))
    expected = np.zeros((num_nodes, 2, 2))
    for states in map(np.array, product((0, 1), repeat=num_nodes)):
        indices = (
            np.arange(num_nodes),
            np.where(forest.parents == np.arange(num_nodes), 1, states[forest.parents]),
            states,
        )
        expected[indices] += np.exp(potentials[indices].sum())
    marginals, log_partition = html_model.sum_product(potentials, forest)
    assert np.allclose(marginals, expected / expected[0].sum()) and np.isclose(
        log_partition, np.log(expected[0].sum())
    )


def test_model_learns_main_content_from_labels(spark):
    rows = [
        (f"<nav>kept {i}</nav><article>dropped {i}</article>", f"kept {i}")
        for i in range(40)
    ]
    labelled_df = make_df(
        spark, "html string, main_text string", [*rows, (None, "x"), ("x", None)]
    )
    assert (
        extract_main_text(labelled_df, fit_page_model(labelled_df))
        .filter("text = main_text")
        .count()
        == 40
    )
    with pytest.raises(ValueError, match="no labelled page"):
        fit_page_model(labelled_df.filter("html IS NULL"))
