import math
from collections import Counter

import numpy as np
import pytest
import regex

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import create_df, collect_rows
from tillflow.llm import queries
from tillflow.llm.search import RankingConfig, build_index, search
from tillflow.llm.wand import Postings


def count_terms(text):
    return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def brute_force_search(doc_rows, query_rows, k=10):
    doc_terms = [
        (doc_id, count_terms(text)) for doc_id, text in doc_rows if doc_id is not None
    ]
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    idf = {
        term: math.log(1 + (len(doc_terms) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    avg_doc_length = sum(tf.total() for _, tf in doc_terms) / len(doc_terms)

    def compute_bm25(terms, tf):
        saturation = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        return math.fsum(
            idf[term] * tf[term] * 2.2 / (tf[term] + saturation)
            for term in terms & tf.keys()
        )

    for query_id, terms in sorted(
        (query_id, set(count_terms(text))) for query_id, text in query_rows
    ):
        hits = sorted(
            (-compute_bm25(terms, tf), doc_id)
            for doc_id, tf in doc_terms
            if terms & tf.keys()
        )
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(hits[:k], start=1)
        )


def assert_same_hits(actual, expected):
    actual, expected = collect_rows(actual), list(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-6
    )


def create_queries_df(spark, rows):
    return create_df(spark, rows, "query_id long, text string")


@pytest.mark.parametrize("terms_per_query", [1, 3, 60])
def test_pruning_skips_most_documents_and_returns_exact_top_k(terms_per_query):
    rng, num_docs = np.random.default_rng(0), 5000
    term_probs = 0.9 / np.arange(1, 201) ** 0.8
    impacts = (
        (rng.random((200, num_docs)) < term_probs[:, None])
        * rng.random((200, num_docs))
    ).astype(np.float32)
    impacts *= -np.log(term_probs, dtype=np.float32)[:, None]
    postings = Postings(
        num_docs, (impacts > 0).sum(axis=1), impacts.nonzero()[1], impacts[impacts > 0]
    )
    for _ in range(50):
        terms = rng.choice(
            200, terms_per_query, replace=False, p=term_probs / term_probs.sum()
        )
        scores = impacts[terms].sum(axis=0, dtype=float)
        top_docs, top_scores = postings.top(terms, 10)
        assert sorted(top_docs) == sorted(np.argsort(scores)[-10:])
        assert top_scores == pytest.approx(scores[top_docs])
    assert postings.probed < 0.05 * 50 * num_docs


def test_batch_search_applies_per_query_thresholds_and_keeps_ties():
    rng, num_docs = np.random.default_rng(1), 3000
    term_probs = 0.9 / np.arange(1, 201) ** 0.8
    impacts = (
        (rng.random((200, num_docs)) < term_probs[:, None])
        * rng.integers(1, 9, (200, num_docs))
    ).astype(np.float32)
    impacts[:, 640:1280] /= 64
    postings = Postings(
        num_docs, (impacts > 0).sum(axis=1), impacts.nonzero()[1], impacts[impacts > 0]
    )
    query_lengths = np.array([0, 1, 3, 60, 60, 60, 150])
    thresholds = np.array([0, 0, 9, 0, 35, 1000, 0.0])
    query_terms = [rng.choice(200, length, replace=False) for length in query_lengths]
    expected = []
    for query_id, (terms, threshold) in enumerate(zip(query_terms, thresholds)):
        scores = impacts[terms].sum(axis=0, dtype=float)
        is_hit = (scores >= max(threshold, np.sort(scores)[-10])) & (scores > 0)
        expected += [
            (query_id, doc_id, scores[doc_id]) for doc_id in np.flatnonzero(is_hit)
        ]
    assert (
        sorted(
            zip(
                *postings.top_of_each(
                    np.concatenate(query_terms), query_lengths, 10, thresholds
                )
            )
        )
        == expected
    )
    assert postings.probed < 0.05 * len(query_lengths) * num_docs


def test_edge_case_rows_and_ties_match_brute_force_across_shards_and_blocks(
    spark, many_tasks
):
    doc_rows = [
        (doc_id, generate_text(doc_id % 150, 5 + doc_id % 150)) for doc_id in range(900)
    ] + make_edge_case_rows()
    query_rows = [
        (1, "ba"),
        (2, generate_text(7, 12)),
        (3, generate_text("long", 3000)),
        (4, "東京 CÖDÉ"),
        (5, None),
        (6, "absent"),
    ]
    query_rows += [(7, generate_text("repeated", 30))]
    index = build_index(documents(spark, doc_rows).repartition(11), shard_postings=1)
    hits_df = search(
        index,
        create_queries_df(spark, [*query_rows, query_rows[1], (None, "ba")]),
        RankingConfig(k=4),
        block_terms=1000,
    )
    assert index.n_shards > 11
    assert_same_hits(hits_df, brute_force_search(doc_rows, query_rows, k=4))


def test_empty_tables(spark):
    assert (
        collect_rows(
            search(
                build_index(documents(spark, [])),
                create_queries_df(spark, [(1, "word")]),
            )
        )
        == []
    )
    assert (
        collect_rows(
            search(
                build_index(documents(spark, [(1, "word"), (2, None)])),
                create_queries_df(spark, []),
            )
        )
        == []
    )


def test_query_matches_brute_force(spark, corpus_dir):
    doc_rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    expected = brute_force_search(
        doc_rows, [row for row in doc_rows if row[0] % 50 == 0]
    )
    assert_same_hits(queries.similar_documents(spark, corpus_dir), expected)
