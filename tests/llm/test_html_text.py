"""Tests for main-text extraction from HTML. The pages and their notices are synthetic."""

from html import escape
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    create_partitioned_df,
    random_text,
    with_conflicting_columns,
    words,
)
from trendmill.llm import queries
from trendmill.llm.html_blocks import featurize_blocks, landmark_labels, leaf_blocks
from trendmill.llm.html_layouts import SyntheticPage
from trendmill.llm.html_text import (
    extract_main_text,
    predict_main_texts,
    train_labeller,
)
from trendmill.llm.lstm import BiLstm
from trendmill.llm.words import RaggedArray

SCHEMA = "page_id long, html string"
NEWS_PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head>
<body class="has-sidebar"><div id="cookieNotice"><p>We use cookies to improve your visit.</div>
<header><h1><a href="/">The Site</a></h1></header>
<div class="main-menu"><a href="/a">Home</a> <a href="/b">World</a></div>
<main><article><header><h1 class="entry-title">Fish &amp; chips</h1></header>
<p>The first   paragraph tells<br>how it <a href="/x">all</a> began.
<div class="ad-slot">Buy two and get one more for free.</div><h2>Later</h2>
<ul><li>One point<li>Another point</ul><blockquote><p>So they said.</p></blockquote>
<table><tr><td>Cod<td>12</table><p>Yes.</p>
<section id="comments"><article><p>I have eaten there for years, and loved it.</article></section>
</article><aside><p>Read more about the harbour and its many fine old boats.</p></aside>
<form><label>Your address</label><button>Send</button></form></main>
<footer>&copy; The Site</footer><script>document.write("<p>late</p>")</script>"""
NEWS_TEXT = """Fish & chips
The first paragraph tells how it all began.
Later
One point
Another point
So they said.
Cod
12
Yes."""


@pytest.fixture(scope="module")
def labeller(spark, sample_tables):
    return train_labeller(queries.read(spark, sample_tables, "pages"), max_fit_pages=50)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b> c<p>d</p>e", ["ab c", "d", "e"]),
        ("<B><P>a</B>b</P>", ["ab"]),
        ('<p title="1 > 0">a &lt;b&gt; &#x41;&amp;amp; 1 < 2', ["a <b> A&amp; 1 < 2"]),
        (
            '<script>"</p>"</script >a<!-- <p>b --><![if c]>d<svg><text>e</text></svg>',
            ["ad"],
        ),
        ("a<span hidden>b</span><i style='display: none'>c</i><svg/>d", ["ad"]),
        ("</div></p>a<hr>b<a href='cut", ["a", "b"]),
        ("a<b>&#1;</b>b<!-- cut", ["ab"]),
        ("&#" + "9" * 5000 + ";&#0000000065;", ["�A"]),
    ],
    ids=range(8),
)
def test_leaf_blocks_contain_only_visible_text(page, blocks):
    assert [block.text for block in leaf_blocks(page)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(8)
    model = BiLstm(
        *(rng.normal(size=array.shape) / 2 for array in BiLstm.untrained(4, 3, rng))
    )
    sequences = RaggedArray(rng.normal(size=(9, 4)), np.array([0, 3, 3, 8, 9]))
    labels = rng.random(9) < 0.5

    def compute_loss():
        logits = model.logits(
            RaggedArray(model.embed(sequences.values), sequences.bounds)
        )
        return np.mean(np.logaddexp(0, np.where(labels, -1, 1) * logits))

    for weights, gradient in zip(
        model, model.gradients(sequences, labels), strict=True
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_extracts_articles_from_pages_outside_training_sample(
    spark, sample_tables, labeller
):
    for row in extract_main_text(
        queries.read(spark, sample_tables, "pages"), labeller
    ).collect():
        article = row.html[row.html.index("<article>") : row.html.index("</article>")]
        assert row.text == "\n".join(block.text for block in leaf_blocks(article))


@pytest.mark.parametrize(("unnamed", "accuracy"), [(0, 0.998), (0.5, 0.95), (1, 0.9)])
def test_labels_unseen_layouts_with_or_without_landmarks(labeller, unnamed, accuracy):
    rng, is_correct = Random(9), []
    for _ in range(150):
        page = SyntheticPage(rng, words(rng, 300, "de"), unnamed)
        blocks = leaf_blocks(page.html)
        vectors = labeller.embed(featurize_blocks(blocks))
        labels = [escape(block.text) in page.main_blocks for block in blocks]
        is_correct.extend(
            (labeller.logits(RaggedArray(vectors, np.array([0, len(blocks)]))) > 0)
            == labels
        )
    assert np.mean(is_correct) >= accuracy


def test_labels_page_without_landmarks_from_context(labeller):
    rng = Random(10)
    article = [random_text(rng, 6), *(random_text(rng, 70) for _ in range(4))]
    links = "".join(f"<li><a href='/'>{word}</a>" for word in words(rng, 6))
    body = f"<h1>{article[0]}</h1>" + "".join(f"<p>{text}</p>" for text in article[1:])
    page = f"<div><ul>{links}</ul></div><div>{body}</div><div><a href='/'>About us</a></div>"
    assert landmark_labels(leaf_blocks(page)) is None
    assert predict_main_texts([page], labeller) == ["\n".join(article)]


def test_edge_case_pages_return_expected_text(spark, labeller):
    paragraphs = [random_text(Random(seed), 20) for seed in range(5000)]
    long_page = (
        "<nav>menu</nav><article><p>" + "<p>".join(paragraphs) + "</article><footer>end"
    )
    nested_page = (
        "<div>" * 20_000 + "<article><h1>Deep 😀</h1><p>down here</p></article>"
    )
    expected = {None: "", "": "", "<nav><a href=/>Home": "", NEWS_PAGE: NEWS_TEXT}
    expected |= {long_page: "\n".join(paragraphs), nested_page: "Deep 😀\ndown here"}
    pages = [*enumerate(expected), (3, NEWS_PAGE), (None, NEWS_PAGE)]
    pages_df = with_conflicting_columns(
        create_partitioned_df(spark, pages, SCHEMA)
    ).selectExpr("*", "7 AS text")
    results = extract_main_text(pages_df, labeller).collect()
    assert len(results) == len(pages)
    assert_columns_preserved(results)
    for row in results:
        assert (row.text, row.n_chars) == (expected[row.html], len(expected[row.html]))


def test_training_on_empty_input_returns_usable_labeller(spark):
    empty_df = create_partitioned_df(spark, [], SCHEMA)
    labeller = train_labeller(empty_df)
    assert extract_main_text(empty_df, labeller).collect() == []
    assert predict_main_texts([NEWS_PAGE, ""], labeller) == [NEWS_TEXT, ""]
