"""Tests for main text extraction on synthetic HTML pages with various layouts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tests.support.frames import make_df, values
from transitlake.llm.main_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    gaussian_smooth,
)

FIRST_PARAGRAPH = (
    "The ferry will run every ten minutes from May, the harbour said on Monday. " * 3
    + "So."
)
SECOND_PARAGRAPH = (
    "Tickets stay at their price, and bicycles still travel free of charge. " * 2
    + "Yes."
)
BODY = f"<h1>More ferries</h1><p>{FIRST_PARAGRAPH}</p><p>Really.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
EXPECTED = f"More ferries\n\n{FIRST_PARAGRAPH}\n\nReally.\n\n{SECOND_PARAGRAPH}\n\nEnd."
MENU = "<ul>" + "<li><a href='/x'>Section</a></li>" * 6 + "</ul>"
BOILERPLATE = (
    "This is a long stretch of words that does not belong to the article at all. " * 4
)

LAYOUTS = {
    "semantic": f"""<head><title>T</title><style>p {{}}</style><script>s = "</p>"</script></head>
        <header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article></main>
        <aside><p>{BOILERPLATE}</p></aside><form><label>{BOILERPLATE}</label></form><footer>{BOILERPLATE}</footer>""",
    "named": f"""<div class="cookie-notice">{BOILERPLATE}</div><div id="content">{BODY}
        <div class="ad">{BOILERPLATE}</div></div><div id="comments">{f"<p>{BOILERPLATE}</p>" * 9}</div>""",
    "unnamed": f"""<div>{MENU}</div><div><b>Sale</b> <i>now on</i></div><div>{BODY}</div>
        <div>{MENU}</div><div>Printed <a href="/">here</a> in 2020</div>""",
    "meaningless names": f"""<div class="k1"><p>{BOILERPLATE}</p><a href="/">OK</a></div>{MENU}
        <div class="k2">{BODY}<div><a href="/buy">Buy now</a></div></div>
        <div class="k3"><h3>Replies</h3>{f"<p><b>reader</b> {BOILERPLATE}</p>" * 3}</div>""",
    "headline apart": f"""<div>{MENU}<h1>More ferries</h1><div class="t"><p>{FIRST_PARAGRAPH}<p>Really.</div>
        <div class="u"><p>{BOILERPLATE[:90]}<p>Go</div><div class="t"><p>{SECOND_PARAGRAPH}<p>End.</div></div>""",
    "content within article": f"""<main><article><h1>More ferries</h1><div class="entry-content">
        {BODY.partition("</h1>")[2]}</div></article>{f"<p>{BOILERPLATE}</p>" * 5}</main>""",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td><small>Imprint</small></table>",
    "wrapped in a form": f"<form><div class='menu'>{MENU}</div><div>{BODY}</div></form>",
    "misleading wrapper": f"<body class='sidebar'><div class='nav-open'>{BODY}</div></body>",
    "furniture inside": f"""<article>{BODY}{MENU}<p hidden>{BOILERPLATE}</p><aside>{BOILERPLATE}</aside>
        <section class="comments"><article><p>{BOILERPLATE}</p></article></section></article>""",
    "own header": "<article><header><p>By someone</p>"
    + BODY.replace("</h1>", "</h1></header>"),
    "blocks as divisions": f"{MENU}<div>{BODY.replace('p>', 'div>')}</div>{MENU}",
    "nothing closed": f"<nav>{MENU}</nav><article>{BODY.replace('</p>', '<b><br>')}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED


def test_decodes_html_entities_and_strips_inline_markup():
    html = """<p> Fish &amp;\n\t chips<br>cost <b>5</b>&nbsp;&#8364; <a href=x>he</a>re &lt;3
        <!-- c --><span class="ad">Buy</span></p><p><a href="/more">One source</a></p><p> </p>"""
    assert main_text(html) == "Fish & chips cost 5 € here <3\n\nOne source"


def test_density_threshold_keeps_short_interior_lines_and_uniform_pages():
    density = gaussian_smooth(np.array([0, 0, 0, 0, 5, 5, 1, 5, 5, 0, 0, 0, 0], float))
    assert np.flatnonzero(density >= cluster_threshold(density)).tolist() == list(
        range(3, 10)
    )
    assert cluster_threshold(np.array([4.0, 5.0, 6.0])) < 4


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            """<p> </p> <div> </div> <article> </article> <a\thref> </a> <b> </b> <li> <td> <form>
            <h1> <nav> </nav> <span\tclass=ad> </span> <script> <![ <!-- --> <? < > & &#
            word""".split(
                " "
            )
            + ["9" * 5000]
        ),
        max_size=25,
    )
)
def test_handles_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_handles_null_empty_deeply_nested_long_and_duplicate_pages(spark):
    long_page = "<div>" * 20_000 + f"<p>{FIRST_PARAGRAPH}" * 5000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", MENU),
        (None, "u", "😀"),
        (4, "u", long_page),
    ]
    pages = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows * 2)
    )
    texts = extract_main_text(pages)
    assert texts.columns == ["page_id", "url", "text", "n_chars"]
    expected = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 5000 * (len(FIRST_PARAGRAPH) + 2) - 2),
        (None, 1),
    ]
    assert values(texts, "page_id", "n_chars") == sorted(expected * 2, key=repr)
    assert extract_main_text(pages.limit(0)).isEmpty()
