"""Pages with broken markup, missing tags or misleading names. All pages are made up for the tests."""

from __future__ import annotations

import time

import numpy as np
import pytest

from lakeshift.llm.html_extraction import decode, describe, parse, text_of, train

FIRST = "The river rose in the night, and by morning the lower fields were under water."
SECOND = "Farmers moved their cattle to the hill, where the old barn still stood, and waited for the rain to end."
ARTICLE = f"<h1>High water</h1><p>{FIRST}</p><p>{SECOND}</p>"
NAV = "<nav><ul><li><a href=/>Home</a></li><li><a href=/a>News</a></li><li><a href=/b>Sport</a></li></ul></nav>"
FOOTER = "<footer>&copy; The Paper</footer>"
TEXT = f"High water\n\n{FIRST}\n\n{SECOND}"


@pytest.fixture(scope="module")
def trees():
    return train()


def main_text(trees, html: str) -> str:
    page = parse(html)
    return text_of(page, decode(page, trees.margin(describe(page))))


@pytest.mark.parametrize("html", [
    f"<body class='page has-sidebar header-fixed'>{NAV}<article>{ARTICLE}</article>{FOOTER}</body>",
    f"<body>{NAV}<div class='has-sidebar'><div class='content'>{ARTICLE}</div></div>{FOOTER}</body>",
    f"<body><form id=main-form>{NAV}<article>{ARTICLE}</article>{FOOTER}</form></body>",
    f"<body>{NAV}<article>{ARTICLE.replace('The river', '<svg/>The <svg><path/></svg>river')}</article>{FOOTER}</body>",
    f"<body>{NAV}<![foo[x]]><article>{ARTICLE}</article>{FOOTER}</body>",
    f"<body>{NAV}<article>{ARTICLE.replace('and by', '<span class=advert>Buy boots now</span> and by')}</article>{FOOTER}</body>",
    f"<body>{NAV}<article>{ARTICLE}</article><!-- never closed <p>Hidden</p>{FOOTER}</body>",
    f"<body>{NAV}<article>{ARTICLE}</article><div class='cut",
    f"<body>{NAV}<article><header><h1>High water</h1></header>{ARTICLE[19:]}</article>{FOOTER}</body>",
])
def test_ordinary_pages_keep_their_article(trees, html):
    assert main_text(trees, html) == TEXT


def test_time_grows_with_the_page_only():
    start = time.perf_counter()
    page = parse("<p><button>" + "<div>" * 40_000 + "x")
    assert len(page.tag) > 40_000 and time.perf_counter() - start < 5


@pytest.mark.parametrize("html", [
    "<html><head><title>T</title><meta charset=utf-8><body><p>One.<p>Two.",
    "<head><title>T</title><script>x</script><p>One.</p><p>Two.</p>",
    "<head><title>T</title>One.<p>Two.",
    "<head><noscript><img src=x></noscript><template><p>No</p></template><title>T</title></head><body>One.<p>Two.</body>",
])
def test_a_head_ends_where_the_body_begins(html):
    page = parse(html)
    assert text_of(page, np.ones(len(page.tag), bool)) == "One.\n\nTwo."
