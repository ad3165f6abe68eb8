"""Tests for main-text extraction. All pages defined here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import generate_text, read_table_rows, with_conflicting_columns
from tests.support import create_df, collect_rows
from tillflow.llm import dom, extraction, queries
from tillflow.llm.page_features import CONTENT, Pages
from tillflow.llm.page_layouts import generate_seed_pages
from tillflow.llm.tree_model import Forest, TreeModel

TITLE, FIRST, SHORT, LAST = BLOCKS = [
    generate_text("title", 6),
    generate_text("first", 70),
    "Yes.",
    generate_text("last", 40),
]
PARAGRAPHS = f"<p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
STORY = f"<h1>{TITLE}</h1>{PARAGRAPHS}"
LINKS = "".join(
    f'<li><a href="/{number}">{generate_text(number, 2)}</a></li>'
    for number in range(5)
)
REMARK = generate_text("remark", 14)
RANT = generate_text("rant", 200)
COMMENT = f'<div><a href="/u">kim</a><p>{REMARK}</p></div>'

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{STORY}</article>"
    f"<section id=comments><article><p>{RANT}</p></article></section></main><aside>{REMARK}</aside><footer>{REMARK}",
    "main only": f"<header>{REMARK}</header><main>{STORY}</main><div>{REMARK}</div>",
    "named": f'<div id="cookieBar">{REMARK}</div><div class="wrap has-sidebar"><div class="entry">{STORY}</div>'
    f'<div class="comment-list"><p>{RANT}</p><p>{RANT}</p></div></div><div class="site_footer">{REMARK}</div>',
    "opaque": f'<div class="a1"><ul>{LINKS}</ul></div><div class="b2">{REMARK}</div><div class="c3">{STORY}</div>'
    f'<div class="d4">{COMMENT}{COMMENT}</div>',
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<td>{REMARK}<tr><td>{REMARK}</table>",
    "insets": f'<article><header><h1>{TITLE}</h1></header><p>{FIRST}<div class="advert">{REMARK}</div><p>{SHORT}'
    f"<aside><p>{REMARK}</aside><p hidden>{REMARK}<p>{LAST}<form><label>{REMARK}</label></form></article>",
    "line breaks": f"<ul>{LINKS}</ul><div><h2>{TITLE}</h2>{FIRST}<br><br>{SHORT}<br>{LAST}</div><div>{REMARK}</div>",
    "one form": f"<form><div class=menu>{LINKS}</div><div id=content>{STORY}</div><p class=footer>{REMARK}</form>",
    "misleading name": f'<div>{REMARK}</div><div class="sidebar-right"><div>{STORY}</div><aside>{RANT}</aside></div>',
    "one cell": f"<table><tr><td><ul>{LINKS}</ul><td><b>{TITLE}</b><br>{FIRST}<br>{SHORT}<br>{LAST}</table>",
    "bare": f"<nav>{LINKS}</nav>{STORY}<footer>{REMARK}</footer>",
    "list": f"<article><h1>{TITLE}</h1><blockquote>{FIRST}</blockquote><ol><li>{SHORT}<li>{LAST}</ol></article>",
}


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return extraction.train(queries.read_table(spark, corpus_dir, "pages"))


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    forest = Forest(parents, depths, rng.normal(size=(7, 4)))
    model = TreeModel(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    marginals = np.zeros((7, 3))
    edge_counts = np.zeros((3, 3))
    nodes = np.arange(7)
    for states in map(np.array, product(range(3), repeat=7)):
        pairs = states[parents[depths > 0]], states[depths > 0]
        weight = np.exp(
            (forest.features @ model.weights)[nodes, states].sum()
            + model.potentials[pairs].sum()
        )
        marginals[nodes, states] += weight
        np.add.at(edge_counts, pairs, weight)
    total = marginals[0].sum()
    for actual, expected in zip(
        model.infer(forest), (marginals / total, edge_counts / total, np.log(total))
    ):
        assert actual == pytest.approx(expected)


def test_parse_decodes_entities_and_strips_markup():
    markup = """<title>t</title><script>"</p>"</script><style>p{}</style><p> a&amp;b&#233;\n <b>bo</b>ld<br>line
        <p>open<!-- note --><![if x]><button>no</button><ul><li>one<li><i>two</ul>tail</i> 1 < 2"""
    blocks = [node.text for node in dom.parse(markup) if node.text]
    assert blocks == ["a&bé bold line", "open", "one", "two", "tail 1 < 2"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    assert extraction.extract_main_texts([f"<html><body>{LAYOUTS[layout]}"], model) == [
        " ".join(BLOCKS)
    ]


def test_returns_empty_text_for_pages_without_article(model):
    boilerplate_pages = [
        f"<footer>{REMARK}",
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><footer>{REMARK}",
    ]
    boilerplate_pages.append(
        f"<nav>{LINKS}</nav><div class=ad>{REMARK}</div><article><h1></h1></article><footer>{REMARK}"
    )
    assert extraction.extract_main_texts(boilerplate_pages, model) == [""] * 3


def test_held_out_layouts_are_labelled_accurately(model):
    held_out = Pages([dom.parse(page) for page in generate_seed_pages(200, seed=1)])
    is_correct = (model.infer(held_out.forest())[0][:, CONTENT] >= 0.5) == (
        held_out.states() == CONTENT
    )
    assert (
        np.average(is_correct, weights=[len(node.text) for node in held_out.nodes])
        >= 0.98
    )


def test_training_labels_determine_extracted_content(spark):
    template = (
        '<article><p>{}</p></article><aside data-label="content"><p>{}</p></aside>'
    )
    labelled_df = pages(
        spark,
        [
            (n, None, template.format(generate_text(n, 30), generate_text(-n, 30)))
            for n in range(20)
        ],
    )
    model = extraction.train(labelled_df, starters=0)
    assert extraction.extract_main_texts(
        [f"<article><p>{FIRST}</p></article><aside><p>{LAST}</p></aside>"], model
    ) == [LAST]


@pytest.mark.parametrize(
    "rare, common",
    [
        (
            '<article><p>{}</p></article><aside data-label="content"><p>{}</p></aside>',
            "<article><p>{}</article>",
        ),
        (
            "<aside><p>{}</p></aside><article><p>{}</p></article>",
            "<article>{}</article><article>teaser</article>",
        ),
    ],
)
def test_training_sample_includes_rare_labelled_pages(spark, rare, common):
    rows = [
        (n, None, rare.format(generate_text(n, 30), generate_text(-n, 30)))
        for n in range(1, 4)
    ]
    rows += [(n, None, common.format(n)) for n in range(4, 3000)]
    model = extraction.train(pages(spark, rows), max_pages=3, starters=0)
    assert extraction.extract_main_texts(
        [rare.format(FIRST, LAST).replace(' data-label="content"', "")], model
    ) == [LAST]


def test_edge_case_rows(spark, model):
    long_article = f"<article>{PARAGRAPHS * 3000}</article>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{LINKS}</nav>"),
        (4, "u", long_article),
        (5, "u", FIRST),
    ]
    rows += [
        (6, "u", "<div>" * 3000 + f"<article>{STORY}"),
        *[(None, "u", LAYOUTS["semantic"])] * 2,
    ]
    expected_texts = [
        "",
        "",
        "",
        " ".join(BLOCKS[1:] * 3000),
        FIRST,
        *[" ".join(BLOCKS)] * 3,
    ]
    extracted_df = extraction.extract(pages(spark, rows), model)
    assert collect_rows(extracted_df) == [
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    ]


def test_empty_table(spark):
    assert (
        collect_rows(
            extraction.extract(
                pages(spark, []), extraction.train(pages(spark, []), starters=5)
            )
        )
        == []
    )


def test_query_returns_article_text_for_each_page(spark, corpus_dir):
    expected = []
    for page_id, url, markup in read_table_rows(
        corpus_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("(?s)<article>(.*)</article>", markup)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_rows(queries.page_main_text(spark, corpus_dir)) == sorted(expected)
