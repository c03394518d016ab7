"""Test HTML block parsing, LSTM gradients and text extraction on held-out synthetic pages."""

import numpy as np
import pyarrow as pa
import pytest

from gaugeworks.llm import bilstm
from gaugeworks.llm.html_blocks import parse_leaf_blocks
from gaugeworks.llm.html_examples import LayoutGenerator
from gaugeworks.llm.html_extraction import TrainingConfig, extract_main_text, train
from tests.llm.support import generate_text, table, with_conflicting_columns

TITLE = "A quiet harbour"
FIRST, SECOND, OTHER = (generate_text(seed, 35) + "." for seed in range(3))
MAIN_TEXT = f"{TITLE} {FIRST} {SECOND}"
MENU = '<ul><li><a href="/">Start</a><li><a href="/b">Boats</a><li><a href="/t">Tides</a></ul>'

PAGES = {
    "semantic": f"""<header><h1>The Coast</h1><nav>{MENU}</nav></header><main><article>
        <h1>{TITLE}</h1><p>{FIRST}</p><aside><p>{OTHER}</p></aside><p>{SECOND}</p></article>
        <section id="comments"><article><p>{OTHER}</p></article></section></main>
        <footer><p>{OTHER}</p></footer>""",
    "classes": f"""<div id="cookieBar">{OTHER}</div><div class="topbar">{MENU}</div>
        <div class="row"><div class="post"><h2>{TITLE}</h2><p>{FIRST}
        <div class="ad-slot">{OTHER}</div><p>{SECOND}</div>
        <div class="sidebar"><h3>Also</h3><p>{OTHER}</p></div></div>
        <div class="comment"><b>Kim</b><p>{OTHER}</p></div><div id="foot">© The Coast</div>""",
    "bare": f"""<div>{MENU}</div><div><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p></div>
        <form><label>Find</label><input><button>Go</button></form><div>© The Coast</div>""",
    "table": f"""<table><tr><td>{MENU}</td>
        <td><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p></td></tr>
        <tr><td><a href="/legal">Legal</a> | <a href="/jobs">Jobs</a></td></tr></table>""",
    "comments within": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p><p>{SECOND}</p>
        <footer>Filed under boats</footer><div class="comments"><p>{OTHER}</p></div></article>""",
    "line breaks": f"""<div class="nav">{MENU}</div><div id="content"><h1>{TITLE}</h1>
        {FIRST}<br><br>{SECOND}</div><div class="footer">{OTHER}</div>""",
    "wrapped": f"""<form><div class="has-sidebar"><nav>{MENU}</nav><main><h1>{TITLE}</h1>
        <section><p>{FIRST}</section><section><p>{SECOND}</section></main><aside>{OTHER}</aside>""",
    "nothing else": f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>",
}


@pytest.fixture(scope="module")
def labeller(spark, sample):
    return train(spark.read.parquet(str(sample / "pages.parquet")))


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<P>a<B>b</B> \n c<br>d<p>&lt;e&gt;&amp;amp;&#x1F600;",
            ["ab c d", "<e>&amp;😀"],
        ),
        (
            "<title>t</title><script>if (a<b) '</p>'</script><style>p{}</style>x<!-- <p>y -->",
            ["x"],
        ),
        ("<div title='a>b'>1 < 2</div></span></div>z<div", ["1 < 2", "z"]),
        (
            "<p hidden>a</p><div style='display: none'><p>b</div><svg><text>c</text></svg>d",
            ["d"],
        ),
        ("a<script>never closed <p>b", ["a"]),
        ("&#" + 5_000 * "9" + ";", ["\ufffd"]),
        pytest.param(50_000 * "<div>" + "deep", ["deep"], id="deep"),
    ],
)
def test_parses_blocks_from_malformed_html(page, expected):
    assert [block.text for block in parse_leaf_blocks(page)] == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = bilstm.init_weights(3, 2, rng)
    offsets = np.array([0, 2, 2, 6, 7])
    inputs = rng.normal(size=(7, 3))
    grad_logits = rng.normal(size=7)
    forward_pass = bilstm.Reading(weights, inputs, offsets)
    grad_weights, grad_inputs = forward_pass.gradients(grad_logits)
    for array, gradient in [
        (inputs, grad_inputs),
        *((weights[n], grad_weights[n]) for n in weights),
    ]:
        for index in np.ndindex(array.shape):
            array[index] += 1e-7
            delta = (
                bilstm.Reading(weights, inputs, offsets).logits - forward_pass.logits
            ) @ grad_logits
            array[index] -= 1e-7
            assert delta / 1e-7 == pytest.approx(gradient[index], abs=1e-5)


def test_block_affects_all_logits_of_its_own_page_only():
    rng = np.random.default_rng(1)
    weights = bilstm.init_weights(3, 4, rng)
    offsets = np.array([0, 5, 8])
    inputs = rng.normal(size=(8, 3))
    baseline_logits = bilstm.Reading(weights, inputs, offsets).logits
    inputs[2] += 1
    changed_mask = bilstm.Reading(weights, inputs, offsets).logits != baseline_logits
    assert changed_mask.tolist() == 5 * [True] + 3 * [False]


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text_from_handwritten_layouts(labeller, layout):
    assert labeller.main_texts(pa.array([PAGES[layout]])) == [MAIN_TEXT]


def test_accuracy_on_generated_pages_with_unseen_text(labeller):
    generator = LayoutGenerator(
        [generate_text(seed, 3 + seed % 60) + "." for seed in range(500)], seed=99
    )
    pages, labels = zip(*(generator.example() for _ in range(300)))
    assert (
        np.mean(np.concatenate(labeller.label(pages)) == np.concatenate(labels)) > 0.98
    )


def test_handles_edge_case_pages(spark, labeller):
    long_page = f"<nav>{MENU}</nav><article>{3_000 * f'<p>{FIRST}</p>'}</article><footer>{OTHER}"
    pages = [
        None,
        "",
        "<html>",
        f"<nav>{MENU}</nav>",
        PAGES["bare"],
        PAGES["bare"],
        long_page,
    ]
    pages_df = table(spark, [(None, page) for page in pages], "url string, html string")
    pages_df = with_conflicting_columns(pages_df, "text")
    actual = [row.text for row in extract_main_text(pages_df, labeller).collect()]
    assert actual == ["", "", "", "", MAIN_TEXT, MAIN_TEXT, " ".join(3_000 * [FIRST])]
    assert [
        row.text for row in extract_main_text(pages_df.limit(1), labeller).collect()
    ] == [""]

    untrained_model = train(pages_df.limit(0), TrainingConfig(layouts=20, epochs=1))
    assert extract_main_text(pages_df.limit(0), untrained_model).isEmpty()
