"""All pages are made up for the tests."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from snapdiff.llm.html_text import Counts, extract_main_text, main_text_column
from tests.llm.corpus import frame, random_text

FIRST, SECOND, THIRD, CHATTER = (random_text(seed, 20) for seed in range(4))
PARAGRAPHS = f"<p>{FIRST}</p><p>{SECOND}<p>{THIRD}</p>"
BODY_TEXT = f"{FIRST}\n\n{SECOND}\n\n{THIRD}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)

LAYOUTS = {
    "landmarks": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header>{PARAGRAPHS}"
        f"<footer>Filed under things</footer></article><aside>{CHATTER}</aside></main><footer>{CHATTER}</footer>"
    ),
    "unnamed divs": f"<div>{LINKS}</div><div>Buy now</div><div><h1>Title</h1>{PARAGRAPHS}</div><div>{LINKS}</div>",
    "title beside the text": f"<div>{LINKS}</div><div><div><h1>Title</h1></div><div>{PARAGRAPHS}</div>{LINKS}</div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{PARAGRAPHS}<tr><td><a href='/'>Imprint</a></table>",
    "long comments": (
        f"<div class='post'><h1>Title</h1>{PARAGRAPHS}</div><section id='comments'>{f'<p>{CHATTER}</p>' * 90}</section>"
    ),
    "unnamed comments": f"<article><h1>Title</h1>{PARAGRAPHS}</article><div>{f'<p>{CHATTER}</p>' * 9}</div>",
    "clutter inside": (
        f"<article><h1>Title</h1><div class='cookieNotice'>{CHATTER}</div><p>{FIRST}</p><div class='ad-slot'>Ad</div>"
        f"<section><p>{SECOND}</p><p hidden>no</p><p>{THIRD}</p></section>{LINKS}<form><label>Mail</label></form>"
    ),
    "wrappers with misleading names": (
        f"<form><div class='has-sidebar'><div>{LINKS}</div><div><h1>Title</h1>{PARAGRAPHS}</div></div></form>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Tab</title><style>p {}</style><script>let end = '</p>';</script></head>"
    assert (
        extract_main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}")
        == f"Title\n\n{BODY_TEXT}"
    )


def test_text_density_finds_noncontiguous_article_sections():
    page = f"<div>{LINKS}</div><div>{PARAGRAPHS}</div><div>{LINKS}</div><div><p>{CHATTER}</p></div><div>Top</div>"
    assert extract_main_text(page) == f"{BODY_TEXT}\n\n{CHATTER}"


def test_composite_density_matches_formula():
    log_base = math.log(100 / 80 * 20 + 300 / 1000 * 100 + math.e)
    expected = 100 / 5 * math.log(100 / 20 * 5 / 2, log_base)
    assert Counts(100, 5, 20, 2).density(Counts(1000, 60, 300, 25)) == pytest.approx(
        expected
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b &lt;i&gt;\n\t&#233;<b>x</b><!-- no -->y<br>z <p><b>open<br><p> </p>tail</article>"
    assert extract_main_text(page) == "a&b <i> éxy z\n\nopen\n\ntail"


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_main_text("<div>" * 20_000 + "deep") == "deep"
    assert extract_main_text("<article>" + "<p>line</p>" * 30_000) == "\n\n".join(
        ["line"] * 30_000
    )


FRAGMENTS = "<p> </p> </a> <div> </div> <li> <td> <h1> </h2> <svg> <br/> <nav> <![x <!-- < & &#x; text".split()


@given(
    st.lists(st.sampled_from([*FRAGMENTS, " ", "<a href=x>", "<b class>"]), max_size=30)
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(parts):
    text = extract_main_text("".join(parts))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_main_text_column_handles_null_empty_and_duplicate_pages(spark):
    pages_df = frame(
        spark,
        [(None,), ("",), (f"<nav>{LINKS}</nav>",), (PARAGRAPHS,), (PARAGRAPHS,)],
        "html string",
    )
    assert [row[0] for row in pages_df.select(main_text_column("html")).collect()] == [
        "",
        "",
        "",
        BODY_TEXT,
        BODY_TEXT,
    ]
    assert pages_df.limit(0).select(main_text_column("html")).collect() == []
