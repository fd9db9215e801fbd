"""Tests for HTML main text extraction, using synthetic pages."""

import math
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableferry.llm.html_text import extract_article, main_text
from tests.support import to_multiset, create_df, plan

LONG_PARAGRAPH = (
    "The ferry left at dawn, as it always did, and nobody on the quay looked up. " * 3
    + "Then it rained."
)
LINKS = "".join(f'<div><a href="/{n}">Section {n}</a></div>' for n in range(12))
HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<a href>",
    "<li>",
    "<svg>",
    "</svg>",
    "<!",
    "<![",
    "&#",
    "x. ",
    "<",
    "\n",
]
HTML_FRAGMENTS += ["<nav>", "<article>", "<h1>", "<form>", "<div hidden>"]
COMMENTS = f'<div class="comment-content"><p>{LONG_PARAGRAPH} I agree.</div>' * 40


def reference_scores(blocks):
    """Score each DOM path (a tuple of class names) by brute force, for a page without links or semantic hints."""
    paths = {path[:depth] for path, _ in blocks for depth in range(len(path) + 1)}

    def ratios(path):
        texts = [text for block_path, text in blocks if block_path == path]
        totals = len("".join(texts)), len(re.findall("[.,]", "".join(texts))) + 1
        return [total / math.sqrt(len(texts)) if texts else 0 for total in totals]

    def normalized_ratio(path, feature):
        return min(ratios(path)[feature] / ratios(anchor)[feature], 1)

    def context_score(path, feature):
        neighbors = [
            other
            for other in paths
            if other == path[:-1] or other and other[:-1] == path[:-1]
        ]
        return (
            max(
                0.9 * context_score(path[:-1], feature),
                *(normalized_ratio(other, feature) for other in neighbors),
            )
            if path
            else 0
        )

    anchor = max((path for path, _ in blocks), key=lambda path: math.prod(ratios(path)))
    return {
        path: math.sqrt(
            math.prod(
                (normalized_ratio(path, n) + context_score(path, n)) / 2 for n in (0, 1)
            )
        )
        for path in paths
    }


@pytest.mark.parametrize("seed", range(30))
def test_selection_matches_brute_force_scorer(seed):
    rng = random.Random(seed)
    paths = [tuple(rng.choices("xyz", k=rng.randint(1, 5))) for _ in range(12)]
    blocks = [
        (rng.choice(paths), LONG_PARAGRAPH[: rng.choice([5, 20, 60, 240])] + "x" * i)
        for i in range(25)
    ]
    open_tag = '<div class="{}">'.format
    page = "".join(
        "".join(map(open_tag, path)) + text + "</div>" * len(path)
        for path, text in blocks
    )
    scores = reference_scores([(path, text.strip()) for path, text in blocks])
    assert extract_article(page).split("\n") == [
        text.strip() for path, text in blocks if scores[path] > 0.35
    ]


@pytest.mark.parametrize(
    "wrapper",
    [
        'div class="content-sidebar-wrap"',
        'div class="widget Blog"',
        'article class="post comments-open"',
        "form",
    ],
)
def test_keeps_article_inside_wrapper_with_boilerplate_name(wrapper):
    inner_html = f'<div><p>{LONG_PARAGRAPH}<p>Short.</div><div class="sidebar"><p>{LONG_PARAGRAPH} More.</div>'
    inner_html += f'<div id="comments">{COMMENTS}</div>'
    page = f"<body><nav>{LINKS}</nav><{wrapper}>{inner_html}</{wrapper.split()[0]}><div>All rights reserved.</div>"
    assert extract_article(page) == f"{LONG_PARAGRAPH}\nShort."


def test_element_ids_do_not_split_paths_or_exclude_sections():
    page = f"""<article><h1>Ferries</h1><div class="body"><section id="start"><p>{LONG_PARAGRAPH}</section>
        <h2 id="market-share">Market share</h2><section id="social-history"><p>{LONG_PARAGRAPH}</section>
        <section id="end"><p>The end.</section></div><div id="disqus_thread"><p>{LONG_PARAGRAPH} I agree.</div></article>"""
    assert extract_article(page).split("\n") == [
        "Ferries",
        LONG_PARAGRAPH,
        "Market share",
        LONG_PARAGRAPH,
        "The end.",
    ]


def test_heading_is_kept_or_dropped_with_following_block():
    page = f'<div><h1>Ferries</h1><div class="share">Share</div><div class="x"><p>{LONG_PARAGRAPH}</div>'
    page += f"<h2>More</h2>{LINKS}</div>"
    assert extract_article(page) == f"Ferries\n{LONG_PARAGRAPH}"


def test_ratios_identify_article_without_semantic_hints():
    page = f"""<body><div class="a">{LINKS}</div><div class="b">Buy now, pay later.</div>
        <div class="c"><h2>At dawn</h2><p>{LONG_PARAGRAPH}<p>Short.<ul><li>One<li>Two</ul><p>{LONG_PARAGRAPH}</p>
        <div><a href="/next">Read the next story, which is longer</a></div></div>
        <div class="d">All rights reserved.</div>"""
    assert extract_article(page).split("\n") == [
        "At dawn",
        LONG_PARAGRAPH,
        "Short.",
        "One",
        "Two",
        LONG_PARAGRAPH,
    ]


def test_removes_explicit_boilerplate_even_if_longer_than_article():
    page = f"""<head><title>{LONG_PARAGRAPH}</title><style>p{{}}</style><script>var t="</p>{LONG_PARAGRAPH}";</script></head>
        <body class="nav-open"><header><p>{LONG_PARAGRAPH}</header><nav>{LONG_PARAGRAPH}</nav>
        <div id="cookieNotice">{LONG_PARAGRAPH}</div><!-- {LONG_PARAGRAPH} -->
        <form><div class="has-sidebar"><article><header><h1>Hi</h1></header><p>Yes.</p><div class="ad">{LONG_PARAGRAPH}</div>
        <form><p>{LONG_PARAGRAPH}</form><p hidden>{LONG_PARAGRAPH}</article></div></form><aside>{LONG_PARAGRAPH}</aside>
        <section class="comments"><article><p>{LONG_PARAGRAPH}</article></section><footer>{LONG_PARAGRAPH}"""
    assert extract_article(page) == "Hi\nYes."


def test_handles_entities_whitespace_and_unclosed_tags():
    page = "<article><p><b>A &amp; B\n\t &lt;c&gt;&#x1F600;<br>"
    page += '<p>fer<i>ry</i> <a href="/">link</a> and &copy; more</article>'
    assert extract_article(page) == "A & B <c>😀\nferry link and © more"


@pytest.mark.parametrize(
    "unclosed",
    ["<button>Menu", "<svg><text>Logo", "<select><option>A", "<video><div>Old</div>"],
)
def test_unclosed_skipped_element_ends_with_enclosing_block(unclosed):
    assert (
        extract_article(f"<div>{unclosed}</div><article><p>{LONG_PARAGRAPH}</article>")
        == LONG_PARAGRAPH
    )


def test_nested_blocks_do_not_close_skipped_element():
    page = f"<div><p>{LONG_PARAGRAPH}</p><button><div>Share</div>this, now.</button><p>{LONG_PARAGRAPH}</p></div>"
    assert extract_article(page) == f"{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}"


def test_removes_hidden_inline_elements_without_splitting_sentence():
    page = (
        "<p>The ferry <span hidden>buy <span>it</span> now </span>left<img hidden> at"
    )
    page += '<i style="display: none">x</i> dawn.'
    assert extract_article(page) == "The ferry left at dawn."
    assert (
        extract_article(f"<html hidden><body hidden>{page}")
        == "The ferry left at dawn."
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("plain text", "plain text"),
        ("<nav>Menu</nav>", ""),
        ("<![odd]>x", "x"),
    ],
)
def test_empty_and_minimal_pages(page, text):
    assert extract_article(page) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_main_text_handles_nulls_duplicates_and_large_pages_without_shuffle(spark):
    nested_page = "<div>" * 30_000 + "Deep."
    long_page = f"<p>{LONG_PARAGRAPH}" * 10_000
    pages_df = create_df(
        spark,
        "html STRING, text INT",
        [(None, 1), (nested_page, 2), (nested_page, 2), (long_page, None)],
    )
    result_df = pages_df.select(main_text(), "text")
    assert to_multiset(result_df) == to_multiset(
        [
            ("", 1),
            ("Deep.", 2),
            ("Deep.", 2),
            ("\n".join([LONG_PARAGRAPH] * 10_000), None),
        ]
    )
    assert "Exchange" not in plan(result_df)
    assert pages_df.limit(0).select(main_text()).count() == 0
