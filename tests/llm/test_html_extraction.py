"""Test leaf block parsing, the linear-chain CRF and extraction on held-out pages. All pages are synthetic."""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm.chain_crf import ChainCRF, fit_chain_crf
from tallyward.llm.html_blocks import extract_block_features, extract_leaf_blocks
from tallyward.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from tallyward.llm.page_templates import generate_template_pages
from tallyward.llm.queries import read_table
from tests.llm.support import prose, table

SCHEMA = "page_id long, url string, html string"
PARAGRAPHS = [prose(1, 60), "Short.", prose(2, 45), prose(3, 30)]
ARTICLE = "\n".join(["The title", *PARAGRAPHS])

TITLE = "<h1>The title</h1>"
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul>'
OPENING, ENDING = (
    "".join(f"<p>{text}</p>" for text in half)
    for half in (PARAGRAPHS[:2], PARAGRAPHS[2:])
)
STORY = TITLE + OPENING + ENDING
OTHER = f"<p>{prose(4, 35)}</p>"
LINE = prose(5, 8)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{STORY}</article>
        <section id="comments"><h2>Comments</h2>{f"<article>{OTHER}</article>" * 30}</section></main>
        <aside>{OTHER}</aside><footer>{LINE}</footer>""",
    "insets": f"""<article><header>{TITLE}<p class="byline">By Ann</p></header>{OPENING}
        <div class="ad-slot">{OTHER}</div><aside>{OTHER}</aside><form><p>{LINE}</p><input></form>{ENDING}
        <div class="shareBar">{MENU}</div><div class="comment">{OTHER}</div><footer>{LINE}</footer>""",
    "classes": f"""<div class="cookie-banner">{OTHER}</div><div id="menu">{MENU}</div>
        <div class="page has-sidebar"><div class="post-body">{STORY}</div><div class="sidebar">{OTHER}</div>
        <div id="comments"><div class="content">{OTHER * 9}</div></div></div><div id="footer">{LINE}</div>""",
    "roles": f"""<div role="navigation">{MENU}</div><div role="main">{STORY}</div>
        <div role="complementary">{OTHER}</div><div role="contentinfo">{LINE}</div>""",
    "unnamed": f"""<div class="x1">{MENU}</div><div class="x2">{LINE}</div><div class="x3">{STORY}</div>
        <div class="x4"><h3>More</h3>{MENU}</div><div class="x5">&copy; {LINE}</div>""",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<td>{MENU}<tr><td colspan=3>&copy; {LINE}</table>",
    "unnamed beside an article": f"<div>{OTHER}</div><article>{STORY}</article><div>{OTHER}{OTHER}</div>",
    "teasers": f"<main>{STORY}</main><aside><article>{OTHER}</article><article>{OTHER}</article></aside>",
    "all in a form": f'<form><div class="nav">{MENU}</div><div id="content">{STORY}</div></form>',
    "misleading wrapper": f'<div id="right-sidebar"><article>{STORY}</article><aside>{OTHER}</aside></div>',
    "unnamed with teasers": f"<div>{STORY}</div><aside><article>{OTHER}</article></aside>",
    "bare": STORY,
}


@pytest.fixture(scope="module")
def model(spark, samples):
    crawl_df = read_table(spark, str(samples / "sf0.01"), "pages")
    return train_extractor(
        generate_template_pages(spark).union(label_by_markup(crawl_df))
    )


def texts(html):
    return [block.text for block in extract_leaf_blocks(html)]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- c --><p> a\n <b>b</b>c ",
            ["a bc"],
        ),
        (
            "<P>&lt;b&gt; &amp;amp; &#233;&#xE9; &copy</P><p>a < b",
            ["<b> &amp; éé ©", "a < b"],
        ),
        ("<div>a<p><b>b<br><p>c</b>d</p>e</div>", ["a", "b", "cd", "e"]),
        ("<p>a<br>b<br/> <br>c<hr>d", ["a b", "c", "d"]),
        (
            "<p>a<span hidden>b</span><i style='display: none'>c</i><button>d</button>e</span></li>f",
            ["aef"],
        ),
        ("<![if x]><![what[ ]]><p>a</p><p class='cut", ["a"]),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"]),
        ("<p>a<noscript><div>b</div></noscript> <span class='ad'>c</span>d", ["a d"]),
        (f"a&#{'9' * 5000};", ["a\ufffd"]),
    ],
    ids=range(9),
)
def test_blocks_contain_visible_text(html, expected):
    assert texts(html) == expected


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/![]-?=&#;'\" x9", *"<p <li <td <a <br </p </a <svg class".split()]
        )
    )
)
def test_parses_malformed_html(fragments):
    blocks = extract_leaf_blocks("".join(fragments))
    assert len(extract_block_features(blocks)) == len(blocks) and all(
        block.text for block in blocks
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    blocks = extract_leaf_blocks(f"<html><body>{LAYOUTS[layout]}</body></html>")
    content_blocks = itertools.compress(
        blocks, model.decode(extract_block_features(blocks))
    )
    assert "\n".join(block.text for block in content_blocks) == ARTICLE


def test_label_accuracy_on_held_out_pages(spark, samples, model):
    crawl_df = label_by_markup(read_table(spark, str(samples / "sf0.1"), "pages"), 2500)
    for labelled_df, min_accuracy in [
        (generate_template_pages(spark, seed=7), 0.98),
        (crawl_df, 1.0),
    ]:
        pages = [
            (model.decode(extract_block_features(extract_leaf_blocks(row[0]))), row[1])
            for row in labelled_df.collect()
        ]
        correct = [
            predicted == expected
            for page in pages
            for predicted, expected in zip(*page, strict=True)
        ]
        assert sum(correct) / len(correct) >= min_accuracy


def test_extracts_full_text_for_every_row(spark, model):
    long_article = [prose(seed, 20) for seed in range(5000)]
    long_page = f"<nav>{MENU}</nav><article><p>{'<p>'.join(long_article)}"
    rows = [
        (1, "u", STORY),
        (1, "u", STORY),
        (None, None, None),
        (2, "u", ""),
        (3, "u", long_page),
    ]
    rows.append((4, "u", f"<nav>{MENU}</nav>"))
    actual = extract_main_text(table(spark, rows, SCHEMA), model).collect()
    expected = [ARTICLE, ARTICLE, "", "", "\n".join(long_article), ""]
    assert sorted(actual, key=str) == sorted(
        ((*row[:2], text) for row, text in zip(rows, expected)), key=str
    )


def test_viterbi_matches_exhaustive_search():
    rng = random.Random(5)
    for length in range(9):
        transitions = [[rng.gauss(0, 1), rng.gauss(0, 1)] for _ in range(2)]
        model = ChainCRF({str(i): rng.gauss(0, 1) for i in range(length)}, transitions)
        scores = {
            labels: sum(itertools.compress(model.weights.values(), labels))
            + sum(transitions[a][b] for a, b in itertools.pairwise(labels))
            for labels in itertools.product([False, True], repeat=length)
        }
        assert tuple(model.decode([[name] for name in model.weights])) == max(
            scores, key=scores.get
        )


def test_ambiguous_block_takes_label_of_neighbours():
    content, boilerplate = ([[name], ["unsure"], [name]] for name in ("prose", "link"))
    model = fit_chain_crf([(content, [True] * 3), (boilerplate, [False] * 3)] * 20)
    assert (model.decode(content), model.decode(boilerplate)) == (
        [True] * 3,
        [False] * 3,
    )


def test_training_rejects_label_count_mismatch(spark):
    with pytest.raises(ValueError, match="one label for each"):
        train_extractor(
            spark.createDataFrame(
                [("<p>a<p>b", [True])], "html string, labels array<boolean>"
            )
        )
