"""Tests for HTML main text extraction. All pages are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tillstar.llm.bilstm import BiLSTM
from tillstar.llm.html_blocks import parse_page
from tillstar.llm.html_examples import BOILERPLATE
from tillstar.llm.html_extraction import fit_labeller, train

PAGES_SCHEMA = "page_id long, html string"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/news">All news</a></li><li><a href="/us">About us</a></ul>'
TRAINING_LAYOUT = "<html><body><nav>{links}</nav><article><h1>{title}</h1>{body}</article><footer>{short}</footer>"
UNSEEN_LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{short}</title><script>a="<p>{short}</p>"</script></head><body>
        <header><h1>{short}</h1>{links}</header><div role="alert">{long}</div>
        <main><article><h1>{title}</h1><div class="adSlot ad-top">{short}</div>{body}
        <section id="comments"><h3>{short}</h3><article><p>{long}</p></article></section></article>
        <aside><p>{long}</p></aside></main><form><label>{short}</label><button>Go</button></form></body></html>""",
    "named": """<body class="has-sidebar"><div id="wrap"><div class="topMenu">{links}</div>
        <div class="cookie-bar"><p>{long}</p></div>
        <div id="content"><div class="post hentry"><h1>{title}</h1>{body}</div>
        <div class="comment-list"><div class="comment"><p>{long}</p><p>{long}</p></div></div></div>
        <div class="sidebar"><h2>{short}</h2><p>{long}</p></div><div id="footer">{short}</div></div>""",
    "nameless": """<body><div class="x1">{links}</div><div class="x2"><h1>{title}</h1>{body}</div>
        <div class="x3">{links}</div><div class="x4">{short}</div></body>""",
    "nameless with comments": """<body><div><p>{long}</p></div>{links}<div><div><h1>{title}</h1>{body}</div>
        <div><h3>{short}</h3><div><b>Eve</b><p>{long}</p></div><div><b>Max</b><p>{long}</p></div></div></div>""",
    "misleading wrappers": """<form><div class="content-sidebar-wrap"><nav>{links}</nav>
        <article class="comments-open"><h1>{title}</h1>{body}</article><div class="sidebar">{long}</div></div>""",
    "table": "<table><tr><td>{links}<td><h1>{title}</h1>{body}<tr><td>{links}</table><center>{short}</center>",
}


def render_page(
    layout: str, rng: random.Random, paragraphs: int = 0
) -> tuple[str, str]:
    title = generate_text(rng, 6)
    body = [
        generate_text(rng, rng.randint(15, 90))
        for _ in range(paragraphs or rng.randint(2, 9))
    ]
    fields = {
        "links": NAV_LINKS_HTML,
        "title": title,
        "short": generate_text(rng, 6),
        "long": generate_text(rng, 50),
    }
    return layout.format(
        body="".join(f"<p>{text}</p>" for text in body), **fields
    ), "\n".join([title, *body])


@pytest.fixture(scope="module")
def labeller(spark):
    rng = random.Random(1)
    return fit_labeller(
        spark.createDataFrame(
            [(n, render_page(TRAINING_LAYOUT, rng)[0]) for n in range(40)], PAGES_SCHEMA
        )
    )


@pytest.mark.parametrize("layout", UNSEEN_LAYOUTS)
def test_generalizes_to_unseen_layouts(labeller, layout):
    rng = random.Random(2)
    pages, expected = zip(
        *(render_page(UNSEEN_LAYOUTS[layout], rng) for _ in range(60))
    )
    assert (
        np.mean(np.array(labeller.extract(pa.array(pages)).to_pylist()) == expected)
        >= 0.95
    )


def test_removes_boilerplate_inside_article_by_class_name(labeller):
    rng = random.Random(7)
    class_names = " ".join(names for _, names in BOILERPLATE.values()).split()
    layouts = (
        TRAINING_LAYOUT.replace(
            "{body}", f'<div class="{name}">{{short}}</div>{{body}}'
        )
        for name in class_names
    )
    pages, expected = zip(*(render_page(layout, rng) for layout in layouts))
    assert labeller.extract(pa.array(pages)).to_pylist() == list(expected)


def test_handles_edge_case_pages_on_spark(spark, labeller):
    long_page, long_text = render_page(
        TRAINING_LAYOUT, random.Random(3), paragraphs=3000
    )
    cases = [
        *[
            (None, ""),
            ("", ""),
            (" \n", ""),
            (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
            ("<script>never closed <p>", ""),
        ],
        *[("<article><p>Twice the same.</p></article>", "Twice the same.")] * 2,
        (
            "<article>" + "<div>" * 5000 + "<p>Deep inside.</p>" + "</i>" * 5000,
            "Deep inside.",
        ),
        (long_page, long_text),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(None, html) for html, _ in cases], PAGES_SCHEMA), "text"
    )
    assert [
        text for (text,) in pages_df.select(labeller.main_text("html")).collect()
    ] == [text for _, text in cases]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("Only text, without any tag", "Only text, without any tag"),
        ("<html><body><p>Hello &amp; goodbye</p></body></html>", "Hello & goodbye"),
        (
            "<article><h1>News</h1><p><a href=x>All of this is a link.</a></p></article>",
            "News\nAll of this is a link.",
        ),
        pytest.param(
            "<article><h1>Old</h1>" + "<font>A line of text<hr>" * 8000,
            "Old" + "\nA line of text" * 8000,
            id="thousands of unclosed inline tags",
        ),
    ],
)
def test_text_outside_ordinary_paragraphs_is_kept(labeller, html, text):
    assert labeller.extract(pa.array([html])).to_pylist() == [text]


def test_fit_on_empty_input_returns_usable_labeller(spark):
    page, text = render_page(TRAINING_LAYOUT, random.Random(4))
    assert fit_labeller(spark.createDataFrame([], PAGES_SCHEMA)).extract(
        pa.array([page])
    ).to_pylist() == [text]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a &amp;\n b&#233;&nbsp;<b>c</b>d<br>e<p>&lt;f&gt; &am",
            ["a & bé cd e", "<f> &am"],
        ),
        (
            "a<!-- <p>b --><style>p{}</style>c<div hidden><p>d</p></div><p style='display: none'>e<p>f",
            ["ac", "f"],
        ),
        (
            "<div>a<ul><li>b<li>c<ul><li>d</ul></ul>e</div></span>f<hr>g<a href='cut",
            list("abcdefg"),
        ),
        (
            "<x-a>a</x-a><x-b>b</x-b><p>c<x-c>d</x-c>e <math><mi>f</mi></math> g",
            ["a", "b", "cde f g"],
        ),
        ("<![if IE]>a<![endif]><![nonsense[ b ]]><p>c", ["a", "c"]),
        pytest.param(
            f"\ufeff&#{'9' * 5000};&#xD800;",
            ["\ufffd\ufffd"],
            id="impossible characters",
        ),
    ],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_block_labels_use_long_range_bidirectional_context():
    rng = random.Random(5)

    def make_example() -> tuple[str, list[bool]]:
        n_before, n_between, n_after = (rng.randint(1, 8) for _ in range(3))
        html = (
            "<p>x" * n_before
            + "<h2>y</h2>"
            + "<p>x" * n_between
            + "<h3>y</h3>"
            + "<p>x" * n_after
        )
        return html, [False] * (n_before + 1) + [True] * n_between + [False] * (
            n_after + 1
        )

    labeller = train(
        [
            (parse_page(html), labels)
            for html, labels in (make_example() for _ in range(200))
        ],
        steps=150,
    )
    for html, labels in (make_example() for _ in range(30)):
        assert labeller.extract(pa.array([html])).to_pylist() == [
            "\n".join("x" * sum(labels))
        ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(6)
    network = BiLSTM(5, 3, rng, np.float64)
    lengths = np.array([2, 0, 6, 1])
    features = 20 * rng.standard_normal((9, 5))
    labels = rng.integers(2, size=9)

    def compute_loss() -> float:
        logits = network.logits(network.embed(features), lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for parameter, gradient in zip(
        network.parameters, network.gradients(features, lengths, labels)
    ):
        perturbation = 1e-7 * rng.standard_normal(parameter.shape)
        base_loss = compute_loss()
        parameter += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )
        parameter -= perturbation
