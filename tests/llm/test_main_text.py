"""Test main text extraction on hand-written pages, and minimum cuts against exhaustive search."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import pytest

from tests.llm.corpus import (
    row_multiset,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)
from wattloom.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
)
from wattloom.llm.min_cut import min_cut_source_side
from wattloom.sources.staging import create_df_from_rows

FIRST, SECOND, ASIDE = (random_text(n, 40) + "." for n in range(3))
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
PAGES = {
    f"""<!DOCTYPE html><html><head><title>Tab</title><style>p{{}}</style><script>var t="</p>";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav>{MENU}</nav><div id="cookie-notice"><p>{ASIDE}</div>
    <article><header><h1>Fish &amp; chips</h1></header><p>{FIRST}<div class="ad slot">{ASIDE}</div><p>Yes.</p>
    <!-- <p>hidden</p> --><p>A<b>n</b> <a href=x title="a>b">inline   link</a>,\n1 &lt; 2 < 3&#x21;</p>
    <ul><li>salt<li>vinegar</ul><p hidden>{ASIDE}</p><form><p>{ASIDE}</p><button>Send</button></form><p>{SECOND}</p>
    {MENU}<section class="comments"><article><p>{ASIDE}</p></article></section></article>
    <aside><p>{ASIDE}</p></aside><p>{ASIDE}</p><footer>&copy; {ASIDE}</footer>""": (
        f"Fish & chips\n{FIRST}\nYes.\nAn inline link, 1 < 2 < 3!\nsalt\nvinegar\n{SECOND}"
    ),
    f"""<div>{MENU}</div><div><h2>No markup helps here</h2><p>{FIRST}</p><div>ok</div><p>{SECOND}</p></div>
    <div><div><a href=a>Imprint</a> | <a href=b>Contact</a></div><div>Made in 2020</div></div>""": (
        f"No markup helps here\n{FIRST}\nok\n{SECOND}"
    ),
    f"<FORM><DIV class='with-sidebar'><H1>Wrapped</H1><P><B>{FIRST}<BR><P>{SECOND}": f"Wrapped\n{FIRST}\n{SECOND}",
    f"<article><p>x</article></div></p><script>never closed <p>{ASIDE}": "x",
    f"<main><p>{FIRST}</p><a href='never closed": FIRST,
    "<article>" + f"<div><p>{FIRST}</p>" * 5000: "\n".join([FIRST] * 5000),
    f"""<main><header><h1>Title</h1></header><p>{FIRST} <span class="inlineAd">Buy <span>it</span> now</span></p>
    <share-buttons>{ASIDE}</share-buttons><pre>x = 1 <span class="comment"># one</span></pre>
    <div id="CommentList"><p>{ASIDE}</p></div><div class="sideBar"><p>{ASIDE}</p></div></main>""": (
        f"Title\n{FIRST}\nx = 1 # one"
    ),
    "<article><p>a<span hidden>b<span>c</span>d</span> e<p><label>open<p>f<i hidden>open<p>g": "a e\nf\ng",
    f"<app-header-layout><h1>Wrapped</h1><p>{FIRST}</p></app-header-layout>": f"Wrapped\n{FIRST}",
    '<article><h2><span id="Ad_hoc">a</span></h2><p class="css-1ad2x"><b class="f3ad">b</b></p>': "a\nb",
    "<article><p>a <button><div>Send</div></button></p><p>b</p>": "a\nb",
    f"<article>&#{'0' * 5000}65; &#{'9' * 5000}; &#{'0' * 5000};": "A \ufffd \ufffd",
    f"<nav>{MENU}</nav>": "",
    FIRST: FIRST,
    "": "",
    None: "",
}

TITLE = "<h2>A title</h2>"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
TEXT = f"A title\n{FIRST}\n{SECOND}"
# Synthetic reader comments that are longer than the article.
COMMENTS_HTML = "".join(
    f"<div><div>Reader {n}</div><p>{random_text(10 + n, 90)}.</p></div>"
    for n in range(4)
)
COPYRIGHT_HTML = "<p>© 2020 Example Press. All rights reserved.</p>"
# Pages with misleading or uninformative tag names, classes and IDs.
MISLEADING_PAGES = {
    f'<div class="layout has-sidebar"><article>{TITLE}{BODY}</article><aside><p>{ASIDE}</p></aside></div>': TEXT,
    f'<article class="post category-cookies">{TITLE}{BODY}</article><div id="comments">{COMMENTS_HTML}</div>': TEXT,
    f'<main><h1>A title</h1><article class="post tag-social-media">{BODY}</article></main>': TEXT,
    f'<article>{TITLE}{BODY}<section id="related-work"><h2>Related work</h2><p>{ASIDE}</p></section></article>': (
        f"{TEXT}\nRelated work\n{ASIDE}"
    ),
    f'<main><article>{TITLE}{BODY}</article><div class="discussion"><p>{ASIDE}</p></div></main>': TEXT,
    f'<div id="content">{TITLE}{BODY}<div>{COMMENTS_HTML}</div>{COPYRIGHT_HTML}</div>': TEXT,
    f'<div id="content"><div>{TITLE}{BODY}</div><div><p>{ASIDE}</p></div><div>Copyright Example</div></div>': TEXT,
    f'<div id="content">{TITLE}{BODY}<div><h3>4 comments</h3>{COMMENTS_HTML}</div></div>': TEXT,
    f'<div class="site menu-closed"><nav>{MENU}</nav><div class="no-ads">{TITLE}{BODY}</div>{COMMENTS_HTML}</div>': TEXT,
    f"""<header><div>Example Press</div>{MENU}</header><div class="row"><div class="col"><h1>A title</h1>
    <div class="entry-content">{BODY}</div></div><div class="sidebar"><h3>About</h3><p>{ASIDE}</p>{MENU}</div></div>
    <footer>{COPYRIGHT_HTML}</footer>""": TEXT,
    f'<table><tr><td class="menu">{MENU}<td class="main">{TITLE}{BODY}<tr><td class="footer">{COPYRIGHT_HTML}</table>': TEXT,
    f'<nav>{MENU}</nav><main>{TITLE}<div class="p"><p>{FIRST}</div><div class="p"><p>{SECOND}</div></main>': TEXT,
    f"""<div class="cookie-banner"><p>{ASIDE}</p></div><article>{TITLE}<p>{FIRST}</p><p><a href=x>Its source</a></p>
    <p>{SECOND}</p></article>{COPYRIGHT_HTML}""": f"A title\n{FIRST}\nIts source\n{SECOND}",
    f'<div class="post"><div class="post-header">{TITLE}</div><div class="post-body">{BODY}</div></div>': TEXT,
    f'<div id="content">{TITLE}{BODY}<div><p>{ASIDE}</p></div><div>Great post, thanks!</div>{COPYRIGHT_HTML}</div>': TEXT,
    f"<main>{MENU}<div>{TITLE}<p>{FIRST}</div><div><p>{SECOND}<p>{FIRST}</div>{MENU}</main>": (
        f"{TEXT}\n{FIRST}"
    ),
    f'<div class="widget">{MENU}</div><div class="widget blog">{TITLE}{BODY}</div>{COPYRIGHT_HTML}': TEXT,
    f"<article><article>{TITLE}{BODY}</article></article>": TEXT,
    f"<article>{TITLE}{BODY}<h3>Comments (4)</h3>{COMMENTS_HTML}</article>": TEXT,
    f'<main>{TITLE}{BODY}<div class="highlight"><pre>x = 1</pre></div></main>': f"{TEXT}\nx = 1",
    f"<main>{TITLE}{BODY}<div>{BODY * 2}</div></main>": TEXT
    + f"\n{FIRST}\n{SECOND}" * 2,
    f"<div>{MENU}</div><div><b>A title</b><br>{FIRST}<br><br>{SECOND}</div>{COPYRIGHT_HTML}": TEXT,
}


def strip_semantic_markup(html: str) -> str:
    return re.sub(
        r"(?<=[</])(article|aside|footer|header|main|nav)>",
        "div>",
        re.sub(' (class|id)="[^"]*"', "", html),
    )


def make_pages_df(spark, pages):
    return create_df_from_rows(
        spark, [(None, html) for html in pages], "page_id long, html string"
    )


def test_extracts_main_text_without_shuffle(spark):
    extracted_df = extract_main_text(
        with_clashing_columns(make_pages_df(spark, [*PAGES, FIRST]))
    )
    assert row_multiset(extracted_df, "text", "blocks") == Counter(
        (text, "mine") for text in [*PAGES.values(), FIRST]
    )
    assert "Exchange" not in get_executed_plan(extracted_df)


@pytest.mark.parametrize("is_fitted", [False, True], ids=["prior", "fitted"])
def test_extracts_main_text_with_misleading_or_missing_markup(
    spark, data_root, is_fitted
):
    train_df = spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet"))
    weights = fit_block_classifier(train_df) if is_fitted else PRIOR_WEIGHTS
    expected = (
        PAGES
        | MISLEADING_PAGES
        | {strip_semantic_markup(html): text for html, text in MISLEADING_PAGES.items()}
    )
    assert (
        dict(
            extract_main_text(make_pages_df(spark, expected), weights)
            .select("html", "text")
            .collect()
        )
        == expected
    )


def test_zero_classifier_weights_extract_no_text(spark):
    assert row_multiset(
        extract_main_text(
            make_pages_df(spark, MISLEADING_PAGES), [0] * len(PRIOR_WEIGHTS)
        ),
        "text",
    ).keys() == {("",)}


def test_classifier_generalizes_to_pages_without_semantic_markup(spark):
    train_pages = [
        f"<nav>{MENU}</nav><main>{f'<div>verse {n}</div>' * 8}</main>"
        for n in range(100)
    ]
    poem_df = make_pages_df(spark, [f"{MENU}<div>short verse</div>"])
    weights = fit_block_classifier(make_pages_df(spark, [*train_pages, None]))
    assert [
        extract_main_text(poem_df, w).first().text for w in (PRIOR_WEIGHTS, weights)
    ] == ["", "short verse"]


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    assert fit_block_classifier(make_pages_df(spark, [])) == pytest.approx(
        PRIOR_WEIGHTS
    )
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_min_cut_minimizes_cost_then_source_side_size():
    rng = random.Random(0)
    for _ in range(300):
        gains = [rng.randint(-6, 6) for _ in range(rng.randint(2, 7))]
        edges = [
            (*rng.sample(range(len(gains)), 2), rng.randint(0, 5))
            for _ in range(rng.randint(0, 12))
        ]

        def cost(labels) -> tuple[int, int]:
            cut_capacity = sum(
                capacity
                for left, right, capacity in edges
                if labels[left] != labels[right]
            )
            return cut_capacity - sum(
                gain for gain, label in zip(gains, labels) if label
            ), sum(labels)

        assert tuple(min_cut_source_side(gains, edges)) == min(
            product((False, True), repeat=len(gains)), key=cost
        )
