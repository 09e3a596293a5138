"""Test the min-cut solver and main text extraction on synthetic HTML pages."""

import html
import itertools
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from greenlane.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    main_text_column,
    train_block_classifier,
)
from greenlane.llm.min_cut import solve_min_cut
from greenlane.llm.queries import page_texts
from tests.llm.samples import prose, read_table_rows, with_extra_columns
from tests.support import to_multiset, make_dataframe

PAGES_DDL = "page_id long, url string, html string"
ONE, TWO, OTHER = (prose(seed, 60) + "." for seed in range(3))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
BODY = f"<h1>Title</h1><p>{ONE}<p>Yes.<h2>More</h2><ul><li>first<li>second</ul><p>{TWO}</p>"
ARTICLE = f"Title\n{ONE}\nYes.\nMore\nfirst\nsecond\n{TWO}"
MARKUP_FRAGMENTS = (
    '< > </ <! <![ <? <p> </p> <a <li> <td> <div/> & &# ; = " x -- ]]> \0'.split()
)

LAYOUTS = {
    "landmarks": f"""
        <header><h1>Site</h1><p>{OTHER}</header><nav><ul>{LINKS}</ul></nav>
        <main><article>{BODY}<footer>Filed under news.</footer></article>
        <section id="comments"><article><p>{OTHER * 9}</article></section></main>
        <aside><article><p>{OTHER}</article></aside><footer>{OTHER}</footer>""",
    "class names": f"""
        <div class="cookieNotice"><p>{OTHER}</div><div id="header"><h1>Site</h1></div>
        <div class="content-sidebar-wrap"><div class="post tag-social">{BODY}</div>
        <div class="sidebar"><p>{OTHER}</div></div>
        <div class="comment"><div class="content">{OTHER}</div></div>""",
    "no hints": f"""
        <div><ul>{LINKS}</ul></div><div>We use cookies to improve this site.</div>
        <div><div>{BODY}</div><div><b>Popular</b><ul>{LINKS}</ul></div></div>
        <div>&copy; 2020 Example. All rights reserved.</div>""",
    "comments by their shape": f"""
        <div>{BODY}</div><div>{f"<div><div>reader7</div><p>{OTHER * 3}</div>" * 4}</div>""",
    "comments by their heading": f"""
        <article>{BODY}<div><h3>2 comments</h3><p>{OTHER * 3}<p>{OTHER}</div></article>""",
    "comments as articles": f"<article>{BODY}<div><article><p>{OTHER}</article></div></article>",
    "teasers": f"<div>{BODY}</div><div><article><h3><a href=/a>A</a></h3><p>{OTHER * 2}</article>",
    "title above the body": f"<div>{BODY[:14]}<div class=post>{BODY[14:]}</div></div>",
    "flat": f"<ul>{LINKS}</ul>{BODY}<hr><div>{prose(3, 9)}</div><ul>{LINKS}</ul>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>&copy; Example</table>",
    "in a form": f"<form><div class=menu>Home</div><div>{BODY}</div><button>Go</button></form>",
    "insets": f"""
        <article><header>{BODY[:14]}</header><div class="ad-slot"><p>{OTHER}</div>{BODY[14:]}
        <script>let a = "<p>no</p>"</script><p hidden>no</p><form><label>Mail</label></form>
        <ul>{LINKS}</ul></article><div><p>{OTHER}</div>""",
}


@pytest.fixture(scope="module")
def trained(spark, sample_tables):
    return train_block_classifier(spark.read.parquet(f"{sample_tables}/pages.parquet"))


@pytest.mark.parametrize("seed", range(5))
def test_min_cut_finds_lowest_cost_labelling(seed):
    rng = random.Random(seed)
    for _ in range(60):
        node_scores = [rng.randint(-9, 9) for _ in range(8)]
        pairs = [rng.sample(range(8), 2) for _ in range(rng.randint(0, 14))]
        edges = [(*pair, rng.randint(0, 7)) for pair in pairs]
        costs = {}
        for labels in itertools.product([False, True], repeat=8):
            cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
            costs[labels] = cut_weight - sum(
                itertools.compress(node_scores, labels)
            ), sum(labels)
        assert tuple(solve_min_cut(node_scores, edges)) == min(costs, key=costs.get)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(trained, layout):
    page = (
        f"<html><head><title>Site</title><style>p {{}}</style><body>{LAYOUTS[layout]}"
    )
    assert trained != PRIOR_WEIGHTS
    assert extract_main_text(page) == ARTICLE
    assert extract_main_text(page, trained) == ARTICLE


def test_keeps_link_only_between_content_paragraphs():
    link = '<p><a href="/x">The report</a></p>'
    assert (
        extract_main_text(f"<article><p>{ONE}{link}<p>{TWO}")
        == f"{ONE}\nThe report\n{TWO}"
    )
    assert extract_main_text(f"<article><p>{ONE}<div>{link * 3}</div>") == ONE


def test_title_tag_distinguishes_headline_from_site_name():
    cells = f"<td><h1>Site</h1><ul>{LINKS}</ul><td><h2>The news</h2>{ONE}<br> <br>{TWO}"
    page = f"<title>The news | Site</title><table><tr>{cells}</table>"
    assert extract_main_text(page) == f"The news\n{ONE}\n{TWO}"


def test_decodes_html_entities_and_normalizes_whitespace():
    page = "<article><p> a&amp;b &lt;i&gt;\n\t<b>bo</b>ld&nbsp;&#233;<br>&#x1F642; <!-- c --><p> "
    assert extract_main_text(page) == "a&b <i> bold é 🙂"


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_returns_string_for_arbitrary_markup(fragments):
    assert isinstance(extract_main_text("".join(fragments)), str)


def test_handles_edge_case_pages(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<nav>Home</nav>"),
        (3, "u", "Bare text."),
        (3, "u", "Bare text."),
        (4, "u", "<div>" * 20_000 + ONE),
        (5, "u", "<article>" + "<p>Line." * 30_000),
        (6, "u", f"<article><p>&#{'9' * 5_000};"),
    ]
    pages = with_extra_columns(make_dataframe(spark, rows, PAGES_DDL), "text", "count")
    extracted_df = pages.select(
        "page_id", main_text_column("html", train_block_classifier(pages))
    )
    assert to_multiset(extracted_df) == {
        (1, ""): 1,
        (2, ""): 1,
        (None, ""): 1,
        (3, "Bare text."): 2,
        (4, ONE): 1,
        (5, "\n".join(["Line."] * 30_000)): 1,
        (6, "\N{REPLACEMENT CHARACTER}"): 1,
    }


def test_empty_training_data_yields_prior_weights(spark):
    assert train_block_classifier(make_dataframe(spark, [], PAGES_DDL)) == PRIOR_WEIGHTS
    assert (
        make_dataframe(spark, [], PAGES_DDL).select(main_text_column("html")).collect()
        == []
    )


def test_page_texts_query_returns_article_element_text(spark, sample_tables):
    expected = {}
    for row in read_table_rows(sample_tables, "pages"):
        article = re.search("(?s)<article>(.*)</article>", row["html"])[1]
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected[row["page_id"], row["url"], text, len(text)] = 1
    assert to_multiset(page_texts(spark, sample_tables)) == expected
