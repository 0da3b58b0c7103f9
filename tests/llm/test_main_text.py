"""Tests for HTML block parsing, the BiLSTM, and main text extraction from unseen layouts."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cellgauge.llm import lstm
from cellgauge.llm.html_blocks import parse_page
from cellgauge.llm.main_text import (
    SAMPLE_TAGS,
    extract_main_text,
    fit_block_labeller,
    collect_page_sample,
)
from tests.llm.support import prose, table

LINKS = "".join(f'<li><a href="/{n}">{prose(n, 2)}</a></li>' for n in range(5))
LAYOUTS = [
    "<header><h1><a href=/>Site</a></h1><nav><ul>{links}</ul></nav></header><main><article>"
    "<h1>{title}</h1>{body}</article><section id=comments><h2>Replies</h2><article><b>Ann</b>"
    "<p>{other}</p></article></section></main><aside><p>{other}</p></aside>"
    "<footer>{short}</footer>",
    '<div class="cookieBanner"><p>{other}</p><button>OK</button></div><div id="topNav"><ul>{links}'
    '</ul></div><div class="wrap"><div class="post-body"><h1>{title}</h1>{body}'
    '<div class="ad-slot">'
    '{short}</div></div><div class="sidebar"><p>{other}</p></div><div class="comment"><div '
    'class="content"><p>{other}</p></div></div></div><form><p>{short}</p><input></form>',
    '<div class="x1"><ul>{links}</ul></div><div class="x2"><div class="x3"><h1>{title}</h1>{body}'
    '</div><div class="x4"><h3>More</h3><ul>{links}</ul></div><div class="x5"><div><b>Ann</b><p>'
    '{other}</p></div><div><b>Bo</b><p>{other}</p></div></div></div><div class="x6">{short}</div>',
    "<table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{body}<tr><td>&copy; {short}</table>",
]


def make_page(layout, seed, num_paragraphs):
    lines = [
        prose(seed, 6),
        *[prose(f"{seed}.{n}", 20 + 37 * n % 70) for n in range(num_paragraphs)],
    ]
    body = "".join(f"<p>{line}</p>" for line in lines[1:])
    long_boilerplate = prose(f"other{seed}", 45)
    short_boilerplate = prose(f"short{seed}", 9)
    html = layout.format(
        links=LINKS,
        title=lines[0],
        body=body,
        other=long_boilerplate,
        short=short_boilerplate,
    )
    return html, "\n".join(lines)


@pytest.fixture(scope="module")
def labeller(spark):
    training_layout = "<nav>{links}</nav><article><h1>{title}</h1>{body}</article><footer>{short}</footer>"
    pages = [make_page(training_layout, n, 1 + n % 9)[:1] for n in range(30)] + [
        (None,),
        ("",),
    ]
    return fit_block_labeller(table(spark, pages, "html string"))


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a <b>b</b>c\n d<p>e<br>f</P>g", ["a bc d", "e", "f", "g"]),
        ('<script>x="</p>"</script><style>p{}</style><!-- <p>no -->a<svg/>b', ["ab"]),
        (
            '<title>t</title><a id="x>y">1 < 2 &amp;lt; &#233;&nbsp;&#x41;</a>',
            ["1 < 2 &lt; é A"],
        ),
        ("</div></b>a<div", ["a"]),
        ("a<!-- never closed <p>b", ["a"]),
        pytest.param("<div>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"], id="deep"),
        pytest.param(f"&#{'9' * 5000};&#{'0' * 20}65;", ["�A"], id="long numbers"),
    ],
)
def test_parses_blocks_from_malformed_html(html, texts):
    assert [block.text for block in parse_page(html).blocks] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1])
    network = lstm.BiLstm(
        *(param.astype(float) for param in lstm.init_network(4, 3, rng))
    )
    inputs = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)

    def compute_loss(name, delta):
        perturbed_network = network._replace(**{name: getattr(network, name) + delta})
        probabilities = lstm.predict(perturbed_network, inputs, lengths)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in (
        lstm.compute_gradients(network, inputs, lengths, labels)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(central_difference, 1e-4)
    unbatched_predictions = lstm.predict(network, inputs[3:8], np.array([5]))
    assert unbatched_predictions == pytest.approx(
        lstm.predict(network, inputs, lengths)[3:8]
    )


def test_sample_excludes_duplicate_and_oversized_pages(spark):
    small_pages = [f"<p>{n}" for n in range(8)]
    pages_df = table(
        spark, zip([*small_pages * 50, "<p>" * (SAMPLE_TAGS + 1)]), "draw string"
    )
    full_sample = collect_page_sample(pages_df, "draw", 20, seed=0)
    assert sorted(full_sample) == small_pages
    assert (
        collect_page_sample(pages_df.repartition(5), "draw", 3, seed=0)
        == full_sample[:3]
    )


def test_large_pages_are_sampled_without_truncation(spark):
    pages = ["<p>small", "<p>many" * 5000, "<p>" + "long " * 100_000]
    pages_df = table(spark, zip(pages), "html string")
    assert sorted(collect_page_sample(pages_df, "html", 20, seed=0)) == sorted(pages)


def test_sample_respects_tag_and_byte_limits_but_keeps_at_least_one_page(spark):
    pages_df = table(
        spark, zip([None, *[f"<p>{n}" * 2000 for n in range(10)]]), "html string"
    )
    full_sample = collect_page_sample(pages_df, "html", 20, seed=0)
    assert len(full_sample) == 10
    assert (
        collect_page_sample(pages_df, "html", 20, seed=0, total_tags=6000)
        == full_sample[:3]
    )
    assert (
        collect_page_sample(pages_df, "html", 20, seed=0, total_bytes=39_999)
        == full_sample[:4]
    )
    assert (
        collect_page_sample(pages_df, "html", 20, seed=0, total_bytes=10)
        == full_sample[:1]
    )


def test_extracts_articles_from_unseen_layouts(spark, labeller):
    pages = [
        make_page(layout, 100 + n, 2 + 3 * n) for layout in LAYOUTS for n in range(6)
    ]
    actual = extract_main_text(
        table(spark, pages, "html string, wanted string"), labeller
    ).collect()
    assert [n for n, row in enumerate(actual) if row.text != row.wanted] == []


def test_handles_empty_long_and_duplicate_pages(spark, labeller):
    pages = [
        (None, ""),
        ("", ""),
        ("<script>a</script>", ""),
        *[make_page(LAYOUTS[0], 1, 4000)] * 2,
    ]
    pages_df = table(spark, pages, "html string, wanted string").withColumn(
        "text", lit(0)
    )
    actual = extract_main_text(pages_df, labeller).collect()
    assert [row.text == row.wanted for row in actual] == [True] * 5
