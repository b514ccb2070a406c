from random import Random

import numpy as np
import pyarrow as pa
import pytest

from seamwise.llm.html_blocks import FEATURE_BITS, split_blocks
from seamwise.llm.lstm import BidirectionalLstm
from seamwise.llm.main_text import extract_main_text, train_block_labeller
from seamwise.llm.networks import log_loss
from tests.comparing import rows
from tests.llm.corpus import random_prose, table

NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/a'>About us</a></ul>"
# Layouts not seen during training. {0} to {2} hold the article text; the named fields hold boilerplate.
PAGE_TEMPLATES = [
    "<nav>{links}</nav><div class='ad'>{short}</div><article><h1>{0}</h1><p><b>{1}<br><p>{2}</article><footer>{short}",
    """<body class="has-sidebar"><div id="cookieBanner"><p>{long}</p><button>OK</button></div><header><h1>Site</h1>
    {links}</header><main><article><h1>{0}</h1><p>{1}</p><aside class="promo"><p>{long}</p></aside><p>{2}</p></article>
    <section id="comments"><h2>Comments</h2><article><p>{long}</p></article><form><label>Name</label></form></section>
    </main><aside>{links}</aside><footer><p>{short}</p></footer>""",
    """<form><div class="top-menu">{links}</div><div class="wrap"><main><div class="post-body"><h2>{0}</h2>
    <div>{1}</div><div>{2}</div></div></main>
    <div class="comment-list"><div class="comment-content">{long}</div></div></div></form>""",
    """<div class="x1">{links}</div><div class="x2"><div class="x3"><h1>{0}</h1><p>{1}</p><p>{2}</p></div>
    <div class="x4"><h3>More</h3>{links}</div></div><div class="x5">{short} <a href="/">Imprint</a></div>""",
]


@pytest.fixture(scope="module")
def labeller(spark):
    return train_block_labeller(
        table(spark, [(None,), ("",), (random_prose(Random(15), 2000),)], "html STRING")
    )


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a<b>b</b>c<br>d\n\t e<p>f</p>g", ["abc d e", "f", "g"]),
        (
            "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>c</p> -->a",
            ["a"],
        ),
        (
            "<p title='a>b'>&lt;i&gt; &amp;amp; &#233;&#x41; 1 < 2",
            ["<i> &amp; éA 1 < 2"],
        ),
        ("a<script>never closed", ["a"]),
        ("a<div class='cut", ["a"]),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["�A"]),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_splits_html_into_text_blocks(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_tag_path_features_are_scoped_to_their_element():
    blocks = split_blocks("<p>a <span class='sponsored'>b <span>c</span> d</span> e")
    advert_flags = [
        (block.text, bool(block.element.path & FEATURE_BITS["advert"]))
        for block in blocks
    ]
    assert advert_flags == [("a", False), ("b c d", True), ("e", False)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(16)
    weights = {
        name: values.astype(float)
        for name, values in BidirectionalLstm.untrained(3, 2, rng).weights.items()
    }
    model = BidirectionalLstm(weights)
    offsets = np.array([0, 2, 7, 8, 11])
    features = rng.normal(size=(11, 3))
    targets = rng.integers(2, size=11)
    for name, gradient in model.gradients(features, offsets, targets).items():
        for index in np.ndindex(gradient.shape):
            base_loss = log_loss(model.logits(features, offsets), targets)
            weights[name][index] += 1e-7
            numerical_gradient = (
                log_loss(model.logits(features, offsets), targets) - base_loss
            ) / 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-6)


def test_lstm_learns_long_range_dependencies_in_both_directions():
    rng = np.random.default_rng(17)
    starts = rng.integers(0, 8, (400, 1))
    ends = rng.integers(8, 16, (400, 1))
    positions = np.arange(16)
    has_marker = rng.random((2, 400, 1)) < 0.7
    features = (
        (np.stack([positions == starts, positions == ends]) * has_marker)
        .reshape(2, -1)
        .T.astype(np.float32)
    )
    targets = (
        (starts <= positions) & (positions <= ends) & has_marker.all(axis=0)
    ).ravel()
    model = BidirectionalLstm.fit(
        features[:4800], np.arange(0, 4801, 16), targets[:4800], n_steps=200
    )
    assert (
        np.mean(
            (model.logits(features[4800:], np.arange(0, 1601, 16)) > 0)
            == targets[4800:]
        )
        > 0.99
    )


@pytest.mark.parametrize(
    "layout", PAGE_TEMPLATES, ids=["plain", "semantic", "classes", "unmarked"]
)
def test_articles_are_extracted_from_unseen_layouts(labeller, layout):
    rng = Random(18)
    articles = [
        [random_prose(rng, n) for n in (6, rng.randint(30, 120), rng.randint(5, 80))]
        for _ in range(40)
    ]
    pages = [
        layout.format(
            *parts,
            links=NAV_LINKS_HTML,
            short=random_prose(rng, 8),
            long=random_prose(rng, 60),
        )
        for parts in articles
    ]
    assert (
        np.mean(
            [
                text == " ".join(parts)
                for text, parts in zip(labeller(pa.array(pages)), articles)
            ]
        )
        >= 0.95
    )


def test_handles_edge_case_pages_and_column_name_collision(spark, labeller):
    paragraphs = [random_prose(Random(seed), 20) for seed in range(3000)]
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>The end</footer>"
    records = [
        (1, None, 0),
        (2, "", 0),
        (3, "<script>x</script>", 0),
        (4, long_page, 0),
        (4, long_page, 0),
    ]
    pages_df = table(spark, records, "page_id BIGINT, html STRING, text INT")
    expected = [(1, ""), (2, ""), (3, ""), *[(4, " ".join(paragraphs))] * 2]
    assert rows(extract_main_text(pages_df, labeller), "page_id", "text") == expected
    assert labeller(pa.array(["", "<p>"])) == ["", ""]
    assert extract_main_text(pages_df.limit(0), labeller).collect() == []
