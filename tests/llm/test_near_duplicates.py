from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
import regex

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import get_executed_plan, collect_rows
from tillflow.llm import darts, near_duplicates, queries, rows
from tillflow.llm.arrays import mix64
from tillflow.llm.near_duplicates import drop_near_duplicates, cluster_duplicates


def brute_force_clusters(corpus):
    """Return (doc_id, lowest ID in its cluster) rows by comparing all document pairs that share a shingle."""
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for doc_id, text in corpus:
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        shingle_counts[doc_id] = Counter(
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
        )
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in shingle_counts}
    for left_id, right_id in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        overlap = (shingle_counts[left_id] & shingle_counts[right_id]).total()
        if 5 * overlap >= 4 * (
            shingle_counts[left_id].total() + shingle_counts[right_id].total() - overlap
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted((doc_id, min(cluster)) for doc_id, cluster in clusters.items())


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def compute_signature(weights, length=2000):
    elements = mix64(np.arange(1, len(weights) + 1, dtype=np.uint64))
    return darts.compute_signatures(
        np.zeros(len(weights), np.int64), elements, np.array(weights), 1, length
    )[0]


@pytest.mark.parametrize("repeats", [1, 40, 30_000])
@pytest.mark.parametrize(
    "one, other",
    [([3, 1], [1, 1, 2]), ([1, 1], [5, 5]), ([4, 4, 1], [4, 4]), ([1], [0, 1])],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other, repeats):
    one, other = (
        np.tile(np.pad(weights, (0, 3 - len(weights))), repeats)
        for weights in (one, other)
    )
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (compute_signature(one) != darts.NO_DART).all()
    assert (compute_signature(one) == compute_signature(other)).mean() == pytest.approx(
        similarity, abs=0.04
    )


def test_similarity_uses_exact_threshold_and_counts_repeated_shingles(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [
        words,
        words[:84],
        words[21:],
        "a b c d e".split() * 4,
        "a b c d e".split() * 40,
    ]
    clusters_df = cluster_duplicates(
        documents(
            spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
        )
    )
    assert collect_rows(clusters_df) == [
        (0, 0, 2, True),
        (1, 0, 2, False),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]


def test_dense_clusters_chains_and_boilerplate_match_brute_force(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_TILE_BYTES", 40_000)
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", 0)
    chain_words = generate_text("chain", 400).split()
    texts = [
        apply_random_edits(generate_text("cloud", 120), i, 2 + i % 3)
        for i in range(250)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{generate_text('licence', 60)} {generate_text(i, i % 40)}" for i in range(120)
    ]
    corpus = list(enumerate(texts))
    assert collect_rows(
        cluster_duplicates(documents(spark, corpus)), "doc_id", "cluster_id"
    ) == brute_force_clusters(corpus)


def test_avoids_pairwise_comparison_for_large_clusters_and_boilerplate(
    spark, monkeypatch
):
    tiled_row_counts = []
    original_compare = near_duplicates._links_across_camps

    def count_and_compare(members_df, *args):
        tiled_row_counts.append(
            members_df.filter("tiles > 1 AND tile < open_tiles").count()
        )
        return original_compare(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_TILE_BYTES", 200_000)
    monkeypatch.setattr(near_duplicates, "_links_across_camps", count_and_compare)
    texts = [
        apply_random_edits(generate_text("template", 300), seed, 1)
        for seed in range(1500)
    ]
    texts += [
        f"{generate_text('licence', 60)} {generate_text(seed, 30)}"
        for seed in range(1500)
    ]
    clusters_df = cluster_duplicates(documents(spark, list(enumerate(texts))))
    assert collect_rows(clusters_df.filter("keep").groupBy("cluster_size").count()) == [
        (1, 1500),
        (1500, 1),
    ]
    assert sum(tiled_row_counts) <= 25


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (9010, generate_text("long", 150_000).upper()),
            (9011, generate_text("no id", 31)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for doc_id, in collect_rows(deduplicated_df, "doc_id")] == [
        9001,
        *range(9003, 9010),
        9009,
        9011,
    ]


def test_duplicate_row_does_not_trigger_shuffle_of_other_documents(spark):
    corpus = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(20)]
    deduplicated_df = drop_near_duplicates(documents(spark, [*corpus, corpus[0]]))
    unshuffled_plan, _, shuffled_plan = get_executed_plan(deduplicated_df).partition(
        "Exchange hashpartitioning"
    )
    assert (
        "LeftAnti" in unshuffled_plan
        and "LeftAnti" not in shuffled_plan
        and "LeftSemi" in shuffled_plan
    )
    assert collect_rows(deduplicated_df, "doc_id", "text") == corpus


def test_empty_table(spark):
    assert collect_rows(cluster_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force_clusters(
        read_table_rows(corpus_dir, "documents", "doc_id", "text")
    )
    assert (
        collect_rows(
            queries.near_duplicate_groups(spark, corpus_dir), "doc_id", "cluster_id"
        )
        == expected
    )
