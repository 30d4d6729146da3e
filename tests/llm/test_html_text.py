"""Test main-text extraction on synthetic HTML pages with different layouts."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from fadeaway.llm import html_text
from fadeaway.llm.html_text import extract_page, smooth, two_means_threshold
from tests.llm.corpora import generate_text

BLOCKS = [
    generate_text(5, 1),
    generate_text(70, 2),
    "Yes.",
    generate_text(45, 3),
    generate_text(90, 4),
    "The end.",
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"\n  <p>{block}</p>" for block in BLOCKS[1:]
)
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>' for word in generate_text(8, 5).split()
    )
    + "</ul>"
)
ASIDE = generate_text(14, 6)
LONG_ASIDE = generate_text(300, 7)
TAG_CLOUD = (
    "<p>" + "".join(f"<span><i>{word}</i></span> " for word in ASIDE.split()) + "</p>"
)
LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>{ASIDE}</title><style>p {{}}</style><script>x = "</p>"</script>
        </head><body><header>{ASIDE}<nav>{MENU}</nav></header><main><article>{ARTICLE}<footer>{ASIDE}</footer>
        </article><aside><article>{LONG_ASIDE}</article></aside></main><form><label>{ASIDE}</label></form>""",
    "named": f"""<div id="cookieNotice">{ASIDE}</div><div class="wrap has-sidebar"><div class="post">{ARTICLE}
        <div class="ad-slot">{ASIDE}</div><span class="share">{ASIDE}</span></div><div class="sidebar">{ASIDE}</div>
        </div><div id="comments"><p>{generate_text(120, 8)}</p></div>""",
    "unnamed": f"<div>{MENU}</div><div><b>{ASIDE}</b></div><div>{ARTICLE}</div><div>{MENU}</div><div>{ASIDE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{MENU}{ASIDE}</table>",
    "bare": f"{MENU}<!-- {ASIDE} -->{ARTICLE}<p hidden>{LONG_ASIDE}</p>{MENU}",
    "one form": f'<body><form id="page">{MENU}<div>{ARTICLE}</div></form>',
    "unclosed": f"<nav>{MENU}</nav></div></span><article>{ARTICLE.replace('</p>', '').replace('<p>', '<p><b>')}",
    "sections": "<article><header>{}</header><section>{}<div>{}</div></section>{}<br>{}<blockquote>{}".format(
        *BLOCKS
    ),
    "paragraphs in divs": f"""<div>{MENU}</div><div>{ARTICLE.replace("p>", "div>")}<div>{MENU}</div><div>{ASIDE}</div>
        </div><div>{ASIDE}</div>""",
    "headline above the body": f"""<div><h1>{ASIDE}</h1></div>{MENU}<div class="post">
        {ARTICLE.replace("</h1>", "</h1><div class='share'>Share</div><div class='body'>")}</div></div><p>{ASIDE}""",
    "descriptive classes": f"""<div class="page no-ads"><article class="tag-social has-comments">{ARTICLE}</article>
        </div><div class="comments no-avatars"><p>{LONG_ASIDE}</p></div>""",
    "sections named like furniture": """<article><h1>{}</h1><p>{}</p><section id="side-effects"><h2>{}</h2><p>{}</p>
        </section><div class="binary-search"><p>{}</p><p>{}</p></div></article>""".format(
        *BLOCKS
    ),
    "long thread": f'<div>{ARTICLE}</div><div class="comment-list"><p>{LONG_ASIDE}</p><p>{LONG_ASIDE}</p></div>',
    "menu inside the article": f"<article>{ARTICLE.replace('<p>Yes', f'{MENU}<p>Yes')}</article>",
    "more text in tags than in the article": f"<div>{ARTICLE.replace('h1', 'p')}</div>{MENU}<div>{TAG_CLOUD * 30}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page(LAYOUTS[layout]) == "\n".join(BLOCKS)


@pytest.mark.parametrize(
    "layout",
    ["bare", "menu inside the article", "more text in tags than in the article"],
)
def test_extraction_depends_on_text_to_tag_ratios(layout, monkeypatch):
    monkeypatch.setattr(
        html_text, "text_to_tag_ratios", lambda chars, tags: np.ones(len(chars))
    )
    assert extract_page(LAYOUTS[layout]) != "\n".join(BLOCKS)


@pytest.mark.parametrize(
    "wrapper",
    ['article class="post comments-open"', 'div class="content-sidebar-wrap"', "form"],
)
def test_extracts_article_without_headline_regardless_of_wrapper(wrapper):
    body = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
    page = f"{MENU}<{wrapper}><div>{body}</div></{wrapper.split()[0]}>{MENU}<div>{ASIDE}</div>"
    assert extract_page(page) == "\n".join(BLOCKS[1:])


def test_keeps_standalone_link_between_paragraphs():
    page = f'{MENU}<div><p>{BLOCKS[1]}</p><p><a href="x">Source</a></p><p>{BLOCKS[4]}</p></div>{MENU}'
    assert extract_page(page) == f"{BLOCKS[1]}\nSource\n{BLOCKS[4]}"


@pytest.mark.parametrize(
    "top",
    [
        "<div><h1>Site</h1></div>",
        f"<h1>Site</h1>{MENU}",
        "<header><h1>Site</h1></header>",
    ],
)
def test_site_name_is_not_used_as_fallback_headline(top):
    body = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
    assert extract_page(f"{top}<div>{body}</div>") == "\n".join(BLOCKS[1:])


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> Fish &amp;\n\t<i>ch</i>ips&#33; <a href='x'>&lt;here&gt;</a><script>no</script> &eacute; </p>"
    assert extract_page(page) == "Fish & chips! <here> é"


@pytest.mark.parametrize(
    "page",
    ["", " ", "<html></html>", f"<nav>{ASIDE}</nav>", "<![odd[ x ]]>", "<script>open"],
)
def test_page_without_content_returns_empty_string(page):
    assert extract_page(page) == ""


def test_long_deeply_nested_page_is_not_truncated():
    blocks = [f"{generate_text(20, seed)} &" for seed in range(3000)]
    assert extract_page(
        "<article>" + "".join(f"<div><b>{html.escape(block)}" for block in blocks)
    ) == "\n".join(blocks)


def test_smoothing_and_clustering():
    np.testing.assert_allclose(smooth(np.full(4, 3.0), 1.0), 3)
    assert smooth(np.array([0, 0, 9.0, 0, 0]), 1.0).argsort()[-1] == 2
    assert two_means_threshold(np.array([9, 1, 2, 8, 1.5, 12])) == 8


def test_extracts_article_element_from_stored_pages(data_root):
    for page in pq.read_table(data_root / "sf0.01" / "pages.parquet")[
        "html"
    ].to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        assert extract_page(page) == "\n".join(
            " ".join(html.unescape(x).split()) for x in blocks if x.strip()
        )
