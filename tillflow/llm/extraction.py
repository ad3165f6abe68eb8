"""Extract the main text of web pages using the content marginals of a graphical model over each DOM tree.

Learned pairwise potentials link parent and child nodes, so context affects the result: a short line
among the article's paragraphs is kept, while a long one in the comments section is dropped.
"""

from bisect import insort
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.hashing import hash_to_unit_interval
from tillflow.llm import dom, tree_model
from tillflow.llm.page_features import CONTENT, STATES, Pages
from tillflow.llm.page_layouts import generate_seed_pages
from tillflow.llm.tasks import Batches, map_batches, decode_texts, make_text_udf
from tillflow.operators.skew import ensure_parallelism


def train(
    pages: DataFrame,
    max_pages: int = 100,
    max_page_chars: int = 200_000,
    starters: int = 500,
) -> tree_model.TreeModel:
    """Fit the model on a deterministic sample of labelled (html) rows plus `starters` synthetic seed pages.

    A page is labelled if it has `data-label="content"` elements, with any boilerplate inside them marked
    "boilerplate", or if it has exactly one `article` or `main`. The sample has at most `max_pages` pages of
    at most `max_page_chars` characters, prioritising pages with `data-label`. Each is included twice,
    once with its semantic tags and names masked, so that the model generalises to pages without them.
    """
    is_candidate = F.col("html").rlike(f"(?i)<article|<main|{dom.LABEL_ATTRIBUTE}") & (
        F.length("html") <= max_page_chars
    )
    candidates = (
        pages.select("html")
        .filter(is_candidate)
        .withColumn("draw", hash_to_unit_interval("html"))
    )
    labelled = map_batches(
        candidates,
        partial(_sample_labelled_pages, max_pages),
        "unmarked boolean, draw double, html string",
    )
    sampled_trees = [
        dom.parse(page.html)
        for page in labelled.orderBy("unmarked", "draw").take(max_pages)
    ]
    trees = [
        *sampled_trees,
        *sampled_trees,
        *map(dom.parse, generate_seed_pages(starters)),
    ]
    if not trees:
        raise ValueError("There is no labelled page to learn from.")
    training_pages = Pages(trees, blind=np.arange(len(trees)) < len(sampled_trees))
    return tree_model.fit(training_pages.forest(), Pages(trees).states(), len(STATES))


def extract(
    pages: DataFrame, model: tree_model.TreeModel, min_probability: float = 0.5
) -> DataFrame:
    """Extract the main text of each (page_id, url, html) row as (page_id, url, text) without a shuffle.

    Blocks with a content probability of at least `min_probability` are joined with spaces in document
    order, with character references decoded and whitespace collapsed. The text is empty if no block
    qualifies or the HTML is null. Duplicate rows and null ids are preserved; other columns are
    ignored.
    """
    extract_udf = make_text_udf(
        pages.sparkSession,
        lambda html_docs: extract_main_texts(html_docs, model, min_probability),
        "string",
    )
    return ensure_parallelism(pages.select("page_id", "url", "html")).select(
        "page_id", "url", extract_udf("html").alias("text")
    )


def extract_main_texts(
    html_docs: list[str], model: tree_model.TreeModel, min_probability: float = 0.5
) -> list[str]:
    """Return the main text of each HTML document, as described in `extract`."""
    pages = Pages([dom.parse(html) for html in html_docs])
    marginals, _, _ = model.infer(pages.forest())
    blocks_by_page: list[list[str]] = [[] for _ in html_docs]
    for node_index in np.flatnonzero(marginals[:, CONTENT] >= min_probability).tolist():
        if text := pages.nodes[node_index].text:
            blocks_by_page[pages.owners[node_index]].append(text)
    return [" ".join(blocks) for blocks in blocks_by_page]


def _sample_labelled_pages(count: int, batches: Batches) -> Iterator[tuple]:
    """Yield a partition's first `count` labelled pages by (unmarked, draw), parsing only pages that could qualify."""
    sample: list[tuple[bool, float, str]] = []
    for batch in batches:
        html_docs = decode_texts(batch["html"])
        lacks_label_attribute = (
            dom.LABEL_ATTRIBUTE not in html.lower() for html in html_docs
        )
        for unmarked, sample_key, html in sorted(
            zip(lacks_label_attribute, batch["draw"].to_pylist(), html_docs)
        ):
            if (
                sample
                and len(sample) == count
                and (unmarked, sample_key, html) >= sample[-1]
            ):
                break
            tree = dom.parse(html)
            if Pages([tree]).labelled():
                insort(
                    sample,
                    (all(node.label != dom.CONTENT for node in tree), sample_key, html),
                )
                del sample[count:]
    if sample:
        yield tuple(zip(*sample))
