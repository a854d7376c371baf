"""Tests for main text extraction, using synthetic HTML pages."""

import html
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import main_text, queries
from marketlens.llm.boosting import fit_trees
from marketlens.llm.dom import DomForest
from marketlens.llm.layouts import annotated_page
from tests.llm.support import (
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

ONE, TWO, OTHER = (generate_text(seed, 45) + "." for seed in range(3))
MENU = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{MENU}</ul></nav></header><div class="cookie-banner">{OTHER}</div>
        <main><article><h1>Title</h1><p>{ONE}<div class="ad-slot">Buy it now, cheaply.</div><p>{TWO}</article>
        <section id="comments"><h2>Comments</h2><article><p>{OTHER} {OTHER}</p></article></section></main>
        <aside><h3>Popular</h3><p>{OTHER}</p></aside><form><p>Sign up today.</p></form><footer>{OTHER}</footer>""",
    "named": f"""<div id="topNav"><ul>{MENU}</ul></div><div class="wrap has-sidebar"><div class="post-body">
        <h1>Title</h1><p>{ONE}</p><p>{TWO}</p></div><div class="sidebar"><p>{OTHER}</p></div></div>
        <div class="commentList"><div><b>Sam</b><p>{OTHER}</p></div></div><div id="foot">All ours, 2031.</div>""",
    "tables": f"""<table><tr><td><ul>{MENU}</ul><td><div><h1>Title</h1>{ONE}<br><br>{TWO}</div></table>
        <div>Example Ltd. <a href="/imprint">Imprint</a></div>""",
    "one form": f"""<form><div class="nav"><ul>{MENU}</ul></div><div class="post"><h1>Title</h1><p>{ONE}<p>{TWO}</div>
        <div class="footer">All ours, 2031.</div></form>""",
    "bare": f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>",
}

THREE = generate_text(3, 45) + "."
NAV = f"<nav><ul>{MENU}</ul></nav>"
END = "<footer>All ours, 2031.</footer>"
TITLE = "<h1>Title</h1>"
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"


def page(content=TITLE + BODY, opening="<article>", before=NAV, after=END):
    return f"<html><body>{before}{opening}{content}</article>{after}</body></html>"


# Markup variants that should all yield the title and the three paragraphs.
VARIANTS = {
    "has comments": page(opening='<article class="story has-comments">'),
    "categories": page(
        opening='<article class="post type-post category-legal tag-social">'
    ),
    "comments open": page(opening='<article class="comments-open">'),
    "sponsored post": page(opening='<article class="post sponsored">'),
    "newsletter issue": page(opening='<article id="newsletter">'),
    "open button": page(before=f"<nav><button>Menu<ul>{MENU}</ul></nav>"),
    "open select": page(before=f"{NAV}<select><option>English"),
    "open drawing": page(before=f"<div><svg><text>Logo</text></div>{NAV}"),
    "read more": page(
        f'{TITLE}<p>{ONE}</p><div class="read-more"><p>{TWO}</p><p>{THREE}</p></div>'
    ),
    "entry header": page(
        f'<header class="entry-header">{TITLE}</header><div class="entry-content">{BODY}</div>'
    ),
    "advert between": page(
        f'{TITLE}<p>{ONE}</p><ins class="adsbygoogle">Buy it now.</ins><p>{TWO}</p><p>{THREE}</p>'
    ),
    "advert within": page(
        TITLE
        + BODY.replace(" ", ' <span class="advert"><span>Buy</span> it now.</span> ', 1)
    ),
    "rare inline tags": page(
        TITLE
        + BODY.replace(" ", " <acronym>", 1).replace(".", "</acronym><x-y>.</x-y>", 1)
    ),
    "hidden words": page(
        TITLE
        + BODY.replace(
            " ", ' <span style="display: none">no</span><button>Copy</button>', 1
        )
    ),
    "custom elements": page(
        before=f"<site-menu>{MENU}</site-menu>",
        after=f"<cookie-notice>{OTHER}</cookie-notice>",
    ),
    "misnamed wrapper": page(
        before=f'{NAV}<div class="sidebar-right">',
        after=f"<aside>{OTHER}</aside></div>",
    ),
    "sections": page(
        f"{TITLE}<section><p>{ONE}</p></section><section><p>{TWO}</p><p>{THREE}</p></section>"
    ),
    "sharing and tags": page(
        f'{TITLE}<div class="share">Share this</div>{BODY}<ul class="tags">{MENU}</ul>'
    ),
    "related inside": page(
        f'{TITLE}{BODY}<div class="related-posts"><h3>More</h3><ul>{MENU}</ul></div>'
    ),
    "long thread": page(
        after=f'<div id="comments">{f"<div><b>Sam</b><p>{OTHER}</p></div>" * 12}</div>{END}'
    ),
    "dialog": page(before=f"<dialog open><p>{OTHER}</p></dialog>{NAV}"),
    "roles": f'<div role="navigation">{MENU}</div><div role="main">{TITLE}{BODY}</div><p role="contentinfo">Ours</p>',
    "capitals": page()
    .replace("<p>", "<P ALIGN=left>")
    .replace("</p>", "")
    .replace("article>", "ARTICLE>"),
    "deep boxes": page(
        f"<div><div><div>{TITLE}</div></div><div><div>{BODY}</div></div></div>"
    ),
    "teasers after": page(
        after=f'<aside><article><h2><a href="/">Next</a></h2><p>{OTHER}</p></article></aside>'
    ),
}
# HTML fragments appended after the three paragraphs, mapped to their expected output lines.
ADDITIONS = {
    '<p><a href="/report">Read the whole report</a></p>': ["Read the whole report"],
    "<h2>Steps</h2><ol><li>Stir well.</li><li>Let it rest.</li></ol>": [
        "Steps",
        "Stir well.",
        "Let it rest.",
    ],
    '<pre><code>x = 1 <span class="comment"># one</span></code></pre>': ["x = 1 # one"],
    '<figure><img src="a.png"><figcaption>The old harbour.</figcaption></figure>': [
        "The old harbour."
    ],
    "<table><tr><th>Year<th>Count<tr><td>2031<td>7</table>": [
        "Year",
        "Count",
        "2031",
        "7",
    ],
}


@pytest.fixture(scope="module")
def model(spark):
    return main_text.fit_extractor(main_text.generate_synthetic_pages(spark))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert main_text.extract_main_text_batch(
        pa.array([LAYOUTS[layout]]), model
    ).to_pylist() == [f"Title\n{ONE}\n{TWO}"]


@pytest.mark.parametrize("variant", VARIANTS)
def test_extracts_same_text_from_markup_variants(model, variant):
    assert main_text.extract_main_text_batch(
        pa.array([VARIANTS[variant]]), model
    ).to_pylist() == [f"Title\n{ONE}\n{TWO}\n{THREE}"]


@pytest.mark.parametrize("addition", ADDITIONS)
def test_preserves_non_paragraph_article_content(model, addition):
    (text,) = main_text.extract_main_text_batch(
        pa.array([page(TITLE + BODY + addition)]), model
    ).to_pylist()

    assert text.split("\n") == ["Title", ONE, TWO, THREE, *ADDITIONS[addition]]


def test_fit_extractor_requires_annotated_text(spark):
    with pytest.raises(ValueError, match="annotated main text"):
        main_text.fit_extractor(main_text.generate_synthetic_pages(spark, 0))


def test_f1_exceeds_threshold_on_held_out_synthetic_pages(model):
    forest = DomForest(annotated_page(seed) for seed in range(10_000, 10_300))
    predictions = np.array(
        main_text.decode_tree(
            forest.parents, model.log_odds(forest.features()).tolist()
        )
    )
    lengths = np.array([len(text) for text in forest.texts])
    labels = forest.annotations()

    assert 2 * lengths[predictions & labels].sum() > 0.95 * (
        lengths[predictions].sum() + lengths[labels].sum()
    )


def test_extracts_articles_from_sample_pages(spark, sample_capture, model):
    pages_df = queries.read(spark, sample_capture, "pages")

    def extract_article(markup):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (n, url, extract_article(markup), len(extract_article(markup)))
        for n, url, markup in collect_sorted_tuples(pages_df)
    ]
    assert (
        collect_sorted_tuples(main_text.extract_main_text(pages_df, model)) == expected
    )


def test_parser_repairs_malformed_html_and_decodes_entities():
    markup = """<title>t</title><script>a="</p><p>"</script><!-- <p>no --><P title='a>b'>1 &lt; 2 &amp;amp; <b>bo</b>ld
        \t&#x1F600;<p>a < b</span></div><div hidden>no</div><ul><li>x<li>y</ul><svg/>end<style>p{}"""

    assert [text for text in DomForest([markup]).texts if text] == [
        "1 < 2 &amp; bold 😀",
        "a < b",
        "x",
        "y",
        "end",
    ]


@pytest.mark.parametrize("seed", range(10))
def test_decode_tree_returns_highest_scoring_valid_labeling(seed):
    rng = random.Random(seed)
    parents = [rng.randrange(-1, node) for node in range(9)]
    log_odds = [rng.gauss(0, 1) for _ in range(9)]
    candidates = [
        c
        for c in product((False, True), repeat=9)
        if all(p < 0 or c[p] for p, selected in zip(parents, c) if selected)
    ]

    assert tuple(main_text.decode_tree(parents, log_odds)) == max(
        candidates, key=lambda labels: np.dot(labels, log_odds)
    )


def test_boosted_trees_learn_xor_interaction():
    features = np.random.default_rng(0).random((4, 4_000), np.float32)
    labels = (features[0] > 0.5) ^ (features[1] > 0.3)

    trees = fit_trees(features[:, :3_000], labels[:3_000])

    assert ((trees.log_odds(features[:, 3_000:]) > 0) == labels[3_000:]).mean() > 0.95


def test_extraction_handles_edge_case_pages(spark, model):
    long_page = f"<article><h1>Title</h1>{f'<p>{ONE}</p>' * 20_000}</article>"
    pages = [
        None,
        "",
        "<" * 100_000,
        "<a " * 100_000,
        "<div>" * 50_000,
        long_page,
        f"<nav><ul>{MENU}</ul></nav>",
    ]
    rows = [(n, None, markup) for n, markup in enumerate(pages)] + [
        (None, "u", ONE)
    ] * 2
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )

    actual = [
        row[1]
        for row in collect_sorted_tuples(
            main_text.extract_main_text(pages_df, model), "page_id", "text"
        )
    ]

    assert actual[:4] == [ONE, ONE, "", ""] and actual[5:] == [
        "",
        "",
        "\n".join(["Title", *[ONE] * 20_000]),
        "",
    ]
    assert main_text.extract_main_text(pages_df.limit(0), model).collect() == []
