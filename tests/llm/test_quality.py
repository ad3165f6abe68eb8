import math
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows
from tillflow.llm import kneser_ney, quality
from tillflow.llm.queries import perplexity_quality, read_table

TRUSTED_ROWS = [
    (doc_id, generate_text(doc_id % 50, 60, "ba ke li mo nu".split()))
    for doc_id in range(58)
]


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        word_counts = Counter(word for text in texts for word in text.split())
        self.vocabulary = {word for word, count in word_counts.items() if count > 1}
        self.unknown_words = max(len(word_counts) - len(self.vocabulary), 1)
        ngram_counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for context_size in (2, 1, 0):
            n = Counter(ngram_counts.values())
            self.discounts[context_size] = [0]
            for k in (1, 2, 3):
                estimate = (
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    if n[k] and n[1]
                    else 0
                )
                self.discounts[context_size].append(
                    estimate if 0 < estimate < k else k / 2
                )
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def trigrams(self, text):
        tokens = [
            "<s>",
            "<s>",
            *(word if word in self.vocabulary else "<unk>" for word in text.split()),
            "</s>",
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, context, word):
        backoff_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.vocabulary) + 2)
        )
        counts = self.followers[context]
        discounts = self.discounts[len(context)]
        if not counts:
            return backoff_prob
        discounted_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            counts[word]
            - discounts[min(counts[word], 3)]
            + discounted_mass * backoff_prob
        ) / counts.total()

    def perplexity(self, text):
        ngrams = self.trigrams(text)
        probs = (
            self.probability(ngram[:2], ngram[2])
            / self.unknown_words ** (ngram[2] == "<unk>")
            for ngram in ngrams
        )
        return math.exp(-sum(map(math.log, probs)) / len(ngrams))


@pytest.fixture(scope="module")
def model(spark):
    return kneser_ney.train(
        documents(spark, [*TRUSTED_ROWS, (98, "rare words seen once"), (99, None)])
    )


@pytest.fixture(scope="module")
def textbook():
    return ReferenceKneserNeyModel(
        [*(text for _, text in TRUSTED_ROWS), "rare words seen once"]
    )


def generate_zipf_texts(num_texts, words_per_text):
    """Generate synthetic texts with Zipf-distributed word frequencies."""
    return [
        " ".join(map(str, words))
        for words in np.random.default_rng(0).zipf(1.15, (num_texts, words_per_text))
        % 20_000
    ]


def create_documents_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, lang string")
    )


@pytest.mark.parametrize("context", [("<s>", "<s>"), ("ba", "ke"), ("<unk>", "ba")])
def test_reference_model_probabilities_sum_to_one(textbook, context):
    words = [*textbook.vocabulary, "<unk>", "</s>"]
    assert sum(textbook.probability(context, word) for word in words) == pytest.approx(
        1
    )


def test_perplexities_match_reference_regardless_of_join_partitioning(
    spark, monkeypatch, model, textbook
):
    rows = [
        *TRUSTED_ROWS[:5],
        (100, "ba"),
        (101, "Never seen, NEVER!"),
        *((200 + i, generate_text(-i, 40)) for i in range(20)),
    ]
    rows += [(300 + i, "ba ke " * 100) for i in range(20)]
    corpus_df = documents(spark, rows)
    actual = collect_rows(kneser_ney.perplexities(corpus_df, model, passes=1))
    assert [row[:2] for row in actual] == [
        (doc_id, len(text.split())) for doc_id, text in rows
    ]
    assert [row[2] for row in actual] == pytest.approx(
        [textbook.perplexity(text) for _, text in rows], rel=1e-6
    )

    monkeypatch.setattr(kneser_ney, "_LOAD_SAMPLE", 1.0)
    assert kneser_ney._splits(corpus_df, model).max() > 1
    assert collect_rows(kneser_ney.perplexities(corpus_df, model, passes=3)) == actual


def test_large_vocabulary_includes_every_repeated_word(spark):
    texts = [
        " ".join(f"w{doc_id}x{position}" for position in range(1000))
        for doc_id in range(511)
    ]
    model = kneser_ney.train(documents(spark, list(enumerate(texts[1:] * 2))))
    unseen_score, *trusted_scores = (
        row[2]
        for row in collect_rows(
            kneser_ney.perplexities(documents(spark, [*enumerate(texts)]), model)
        )
    )
    assert unseen_score > 1000 * max(trusted_scores) and min(
        trusted_scores
    ) == pytest.approx(max(trusted_scores))
    assert model.vocabulary.select("number").distinct().count() == 510_000


def test_perplexities_match_reference_when_vocabulary_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "MAX_BROADCAST_ROWS", 100)
    texts = generate_zipf_texts(40, 200)
    model = kneser_ney.train(documents(spark, [*enumerate(texts[:30])]))
    reference_model = ReferenceKneserNeyModel(texts[:30])
    assert 0 < len(model.frequent_words.value) < 100 < len(reference_model.vocabulary)
    actual = collect_rows(
        kneser_ney.perplexities(documents(spark, [*enumerate(texts)]), model, passes=1)
    )
    assert [row[2] for row in actual] == pytest.approx(
        [*map(reference_model.perplexity, texts)], rel=1e-6
    )


def test_stored_model_uses_less_than_five_bytes_per_trigram(spark):
    texts = generate_zipf_texts(300, 1000)
    reference_model = ReferenceKneserNeyModel(texts)
    trigrams = {trigram for text in texts for trigram in reference_model.trigrams(text)}
    model = kneser_ney.train(documents(spark, [*enumerate(texts)]))
    assert model.weights.selectExpr("sum(length(columns))").first()[0] < 5 * len(
        trigrams
    )


def test_scoring_keeps_only_half_of_encoded_documents_on_disk(
    spark, monkeypatch, model
):
    original_encode = kneser_ney._numbered
    file_sizes = {}
    disk_usage = []

    def encode_spy(*args):
        encoded_df = original_encode(*args)
        files = (Path(urlparse(uri).path) for uri in encoded_df.inputFiles())
        file_sizes.update({file: file.stat().st_size for file in files})
        disk_usage.append(
            sum(size for file, size in file_sizes.items() if file.exists())
        )
        return encoded_df

    monkeypatch.setattr(kneser_ney, "_numbered", encode_spy)
    corpus_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 500, "ba ke li mo nu".split()))
            for doc_id in range(400)
        ],
    )
    assert kneser_ney.perplexities(corpus_df, model, passes=2).count() == 400
    assert max(disk_usage) < 0.6 * sum(file_sizes.values())


def test_training_shuffles_only_half_of_trigram_counts_at_a_time(spark, monkeypatch):
    original_map_batches = kneser_ney.map_batches
    shuffle_bytes = []

    def map_batches_spy(df, compute, schema):
        if compute is kneser_ney._assemble_shard:
            shuffle_bytes.append(df.selectExpr("sum(length(columns))").first()[0])
        return original_map_batches(df, compute, schema)

    monkeypatch.setattr(kneser_ney, "map_batches", map_batches_spy)
    kneser_ney.train(documents(spark, [*enumerate(generate_zipf_texts(40, 1000))]))
    assert max(shuffle_bytes) < 0.6 * sum(shuffle_bytes)


def test_argsort_columns_handles_word_ids_that_overflow_a_single_sort_key():
    columns = np.random.default_rng(0).choice([0, 1, 2**21, 2**33, 2**33 + 1], (3, 500))
    assert columns[:, kneser_ney._argsort_columns(columns)].T.tolist() == sorted(
        columns.T.tolist()
    )


def test_per_language_thresholds_are_exact_with_edge_case_rows(spark, model):
    rows = [
        (doc_id, generate_text(-doc_id, 50, "ba ke li mo nu".split()), "near")
        for doc_id in range(100, 121)
    ]
    rows += [(doc_id, "the same text", "tied") for doc_id in range(200, 205)]
    rows += [(*row, None) for row in make_edge_case_rows()]
    actual = quality.classify(
        create_documents_df(spark, rows), model, keep_share=0.75
    ).collect()
    assert len(actual) == len(rows)
    for lang in ("near", "tied", None):
        scored = [
            row for row in actual if row.lang == lang and row.perplexity is not None
        ]
        threshold = np.quantile([row.perplexity for row in scored], 0.75)
        assert all(row.threshold == pytest.approx(threshold) for row in scored)
    assert [
        sum(row.keep for row in actual if row.lang == lang) for lang in ("near", "tied")
    ] == [16, 5]
    unscored = {
        (row.doc_id, row.n_words, row.keep) for row in actual if row.perplexity is None
    }
    assert unscored == {(doc_id, 0, False) for doc_id in (9001, 9002, 9003, None)}


def test_rows_with_duplicate_or_null_ids_are_scored_independently(
    spark, model, textbook
):
    rows = [
        (1, generate_text(1, 20)),
        (2, generate_text(2, 30)),
        (2, generate_text(3, 40)),
        *[(3, generate_text(4, 50))] * 2,
        (None, generate_text(5, 60)),
    ]
    corpus_df = create_documents_df(spark, [(*row, "a") for row in rows])
    actual = collect_rows(
        quality.classify(corpus_df, model), "n_words", "doc_id", "perplexity"
    )
    assert [row[:2] for row in actual] == [
        (len(text.split()), doc_id) for doc_id, text in rows
    ]
    assert [row[2] for row in actual] == pytest.approx(
        [textbook.perplexity(text) for _, text in rows], rel=1e-6
    )


def test_classify_handles_empty_tables_and_language_without_words(spark):
    empty_model = kneser_ney.train(documents(spark, []))
    assert (
        collect_rows(quality.classify(create_documents_df(spark, []), empty_model))
        == []
    )
    classified_df = quality.classify(
        create_documents_df(
            spark, [(1, "some words", "a"), (2, "more", "a"), (3, "", "b")]
        ),
        empty_model,
    )
    assert collect_rows(classified_df, "doc_id", "round(perplexity, 5)", "keep") == [
        (1, 2, True),
        (2, 2, True),
        (3, None, False),
    ]


def test_classify_separates_held_out_documents_by_quality(spark, corpus_dir):
    corpus_df, labels_df = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = kneser_ney.train(
        quality.filter_trusted_documents(corpus_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = quality.classify(corpus_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.selectExpr("quality", "int(keep) AS keep")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rates[1] >= 0.95 and keep_rates[0] <= 0.5


def test_query_keeps_90_percent_of_documents(spark, corpus_dir):
    actual = collect_rows(perplexity_quality(spark, corpus_dir), "doc_id", "keep")
    assert [row[:1] for row in actual] == sorted(
        read_table_rows(corpus_dir, "documents", "doc_id")
    )
    assert sum(keep for _, keep in actual) == pytest.approx(0.9 * len(actual), rel=0.02)
