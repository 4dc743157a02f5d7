"""Blocks of small pages, made up for the tests."""

import random

import pytest

from contrail.llm.dom import features, parse
from contrail.llm.extraction import KEPT, decode, fit_extractor, make_layout
from tests.llm.rows import prose


def blocks(html):
    return [text for _, text in parse(html).blocks]


@pytest.mark.parametrize(
    "html",
    [
        "<html><head><title>Name</title><meta charset=utf-8><body><p>One.</p><p>Two.</p>",
        "<head><title>Name</title><style>p {}</style><p>One.</p><p>Two.</p>",
        "<head><title>Name</head><body><p>One.<p>Two.",
        "<head><title>Name</title></head><body><header><p>One.</p></header><p>Two.</p></body>",
        "<p>One.</p><svg class=icon /><p>Two.</p><svg><text>drawn</text></svg>",
        "<p>One.</p><svg><path d='M0'><p>Two.</p><svg><text>drawn</text></svg>",
        "<p>One.</p><svg><svg><text>a</text></svg><foreignObject><p>b</p></foreignObject><style/><text>c</text></svg><p>Two.</p>",
        "<p>One.</p><svg-icon name=x></svg-icon><p>Two.</p>",
        "<p>One.</p><select><option>a<option>b</select><p>Two.</p>",
        "<p>One.</p><select><option>a<option>b<p>Two.</p>",
        "<p>One.</p><p>Two.</p><script>let a = '<p>Three.</p>'",
    ],
)
def test_elements_without_text_end_where_the_page_goes_on(html):
    assert blocks(html) == ["One.", "Two."]


def test_inline_elements_with_attributes_stay_in_their_sentence():
    html = '<p><span class="cap">T</span>he <b class=x>word</b>, <a href="#">next</a> <em id=e>one</em>.</p><p>Two.</p>'
    page = parse(html)
    assert [text for _, text in page.blocks] == ["The word, next one.", "Two."]
    assert page.tags == ["html", "p", "p"]


def test_text_is_found_without_pages_that_mark_their_article():
    trees, rng, right = fit_extractor([]), random.Random(1), 0
    for i in range(100):
        article = [prose(rng.randint(15, 80), 100 * i + k).replace(" ba", ". Ba") + "." for k in range(rng.randint(2, 9))]
        page = parse(make_layout(article, ["Start", "Next page", "All rights reserved.", prose(12, i)], rng).replace(f" class={KEPT}", ""))
        kept = decode(page, trees.margin(features(page)))
        right += [text for holder, text in page.blocks if kept[holder]] == article
    assert right >= 95
