"""Tests for main text extraction from web pages. The inline HTML pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from billmill.llm.boosting import BoostedTrees
from billmill.llm.dom import DomForest
from billmill.llm.extraction import (
    decode_tree,
    extract_main_text,
    fit_extractor,
    generate_layout_examples,
)
from billmill.llm.page_layouts import GeneratedPage
from billmill.llm.queries import page_texts
from tests.llm.support import (
    assert_columns_preserved,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support import read_rows, values

ARTICLE_TEXTS = [
    "The bridge reopens",
    "After two years of repairs, the old bridge over the river carried its first tram again on Monday morning.",
    "It works.",
    "Engineers replaced every cable and most of the deck, and the city expects it to last another eighty years.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>".format(*ARTICLE_TEXTS)
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/sport">Sport</a></li></ul>'
COMMENT_HTML = "<p>I crossed it yesterday and must say that I have never seen a finer bridge in all my long life.</p>"
COMMENT_SECTION_HTML = f"<div class=comment-content>{COMMENT_HTML}</div>" * 9
LAYOUTS = {
    "tags": f"<header><h1>The Courier</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments>{COMMENT_HTML * 9}</section></main><aside>{COMMENT_HTML}</aside><footer>All ours.</footer>",
    "classes": f"<div class=cookie-bar>We use cookies to count you.</div><div id=topMenu>{NAV_LINKS_HTML}</div>"
    f"<div class='page has-sidebar'><div class=post-body>{ARTICLE_HTML}</div></div><div class=site-footer>All ours.</div>",
    "comments": f"<div id=content>{ARTICLE_HTML}</div><div class=comments>{COMMENT_SECTION_HTML}</div>",
    "no names": f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div></div><div>All ours.</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>All ours.</table>",
    "misleading": f"<form>{NAV_LINKS_HTML}<article class='post tag-social has-comments'>{ARTICLE_HTML}</article></form>",
    "custom elements": f"<app-root><cookie-notice>{COMMENT_HTML}</cookie-notice><blog-post>{ARTICLE_HTML}<amp-ad>{COMMENT_HTML}</amp-ad>"
    f"</blog-post><comment-list>{COMMENT_HTML * 9}</comment-list><site-footer>All ours.</site-footer></app-root>",
    "bare": ARTICLE_HTML,
    "interrupted": "<article><header><h1>{}</h1></header><p>{}<div class=ad>Buy more bridges today.</div><p>{}"
    "<form><p>Join our list.</p><input></form><p>{}<footer>Filed under news</footer></article>".format(
        *ARTICLE_TEXTS
    ),
}


def create_pages_df(spark, html_pages):
    rows = [(page_id, None, page) for page_id, page in enumerate(html_pages)]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def extract_texts(spark, model, html_pages):
    return [
        text
        for _, text in values(
            extract_main_text(create_pages_df(spark, html_pages), model),
            "page_id",
            "text",
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_layout_examples(spark))


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;&amp;&#233;&lt;p&gt;", ["a bc d &é<p>"]),
        ("<P><b>one<br>two<p>three</div></p>", ["one", "two", "three"]),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>d", ["a", "b", "c", "d"]),
        ("<p>a<span hidden>b<span>c</span>d</span>e<button>f</button>", ["ae"]),
        ("<div style='display: none'><p>g</div>h", ["h"]),
        ("<p>cut <a href='", ["cut"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="endless references"
        ),
    ],
)
def test_parses_html_into_visible_text_blocks(page, blocks):
    assert [text for text in DomForest([page]).texts if text] == blocks


@pytest.mark.parametrize("seed", range(30))
def test_decode_tree_finds_optimal_consistent_selection(seed):
    rng = np.random.default_rng(seed)
    parents = np.array([rng.integers(max(node, 1)) for node in range(9)])
    children = [
        [child for child in range(1, 9) if parents[child] == node] for node in range(9)
    ]
    is_text = np.array([not child_ids and rng.random() < 0.9 for child_ids in children])
    log_odds = rng.normal(0.3, 2, 9)

    def is_consistent(mask):
        return all(
            mask[parents[n]] and (is_text[n] or any(mask[c] for c in children[n]))
            for n in range(9)
            if mask[n]
        )

    best_mask = max(
        filter(is_consistent, product([False, True], repeat=9)),
        key=lambda mask: log_odds @ mask,
    )
    assert decode_tree(parents, is_text, log_odds) == list(best_mask)


def test_boosted_trees_generalise_xor_to_held_out_rows():
    features = np.random.default_rng(0).random((4000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.4) ^ (features[:, 1] > 0.7)
    trees = BoostedTrees.fit(
        features[:3000], labels[:3000], trees=60, depth=3, rate=0.3, seed=0
    )
    assert np.mean((trees.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.95


def test_extracts_same_article_from_all_handwritten_layouts(spark, model):
    assert dict(
        zip(LAYOUTS, extract_texts(spark, model, LAYOUTS.values()))
    ) == dict.fromkeys(LAYOUTS, "\n".join(ARTICLE_TEXTS))


def test_exact_match_rate_on_held_out_generated_pages(spark, model):
    pages = [GeneratedPage(seed) for seed in range(10**6, 10**6 + 400)]
    texts = extract_texts(spark, model, [page.html for page in pages])
    assert np.mean([text == page.main_text for text, page in zip(texts, pages)]) > 0.9


def test_handles_empty_deeply_nested_and_long_pages(spark, model):
    long_text = "\n".join(
        f"Paragraph number {n} of a very long article." for n in range(20_000)
    )
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article><p>" + long_text.replace(
        "\n", "<p>"
    )
    html_pages = [
        None,
        "",
        "<<<>&<!--",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        long_page,
        "<div>" * 5000 + f"<article>{ARTICLE_HTML}",
    ]
    texts = extract_texts(spark, model, html_pages)
    assert texts[:2] + texts[3:] == ["", "", "", long_text, "\n".join(ARTICLE_TEXTS)]


def test_preserves_duplicate_rows_and_columns_and_handles_empty_input(spark, model):
    pages = with_clashing_columns(create_pages_df(spark, [LAYOUTS["tags"]])).selectExpr(
        "*", "1 AS text"
    )
    result = extract_main_text(pages.union(pages), model)
    assert_columns_preserved(result, pages)
    assert values(result, "text") == ["\n".join(ARTICLE_TEXTS)] * 2
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


def test_extracts_sample_articles_without_shuffle(spark, large_dir):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    result = page_texts(spark, large_dir)
    pages = read_rows(large_dir, "pages")
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert "Exchange" not in get_physical_plan(result) and values(result) == sorted(
        expected
    )
