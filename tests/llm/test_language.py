import math
import zlib

import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import create_df, collect_rows
from tillflow.llm import language, queries

CONSONANT_HEAVY_SYLLABLES = "zrk grz tsch üx wy".split()


def labelled(spark, rows):
    return create_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def training_rows():
    soft_rows = [(generate_text(seed, 100), "soft") for seed in range(30)]
    return [
        *soft_rows,
        *(
            (generate_text(seed, 100, CONSONANT_HEAVY_SYLLABLES), "harsh")
            for seed in range(20)
        ),
        (None, "none"),
        ("text", None),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return language.train(labelled(spark, training_rows))


def test_scores_known_words_by_per_language_frequency(spark):
    model = language.train(
        labelled(spark, [("ab ab ab cd", "one"), ("ab cd cd cd", "two")])
    )
    (first_lang, first_score), (second_lang, second_score), tie = model.predict(
        ["AB!", "cd cd cd ab", "ab cd"]
    )
    assert (first_lang, second_lang, tie) == ("one", "two", ("one", 0.5))
    assert (first_score, second_score) == pytest.approx(
        (0.75, 1 / (1 + math.sqrt(1 / 3))), rel=1e-5
    )


def test_known_words_take_precedence_over_character_ngrams(spark, training_rows):
    model = language.train(labelled(spark, [*training_rows, ("balakomina", "harsh")]))
    assert [
        lang_pred for lang_pred, _ in model.predict(["balakomina", "balakomino"])
    ] == ["harsh", "soft"]


def test_unseen_words_back_off_to_character_unigrams(model):
    assert [
        lang_pred
        for lang_pred, _ in model.predict(["kilomanabe", "grzwyzrküx", "qqüqq"])
    ] == ["soft", "harsh", "harsh"]
    assert model.predict(["東京"]) == [("soft", 0.0)]


def test_model_respects_size_limits(spark, training_rows):
    small_model = language.train(
        labelled(spark, training_rows), texts_per_language=10, max_entries=300
    )
    assert 0 < len(small_model.entry_gains) <= 300
    assert [
        lang_pred
        for lang_pred, _ in small_model.predict(
            [
                generate_text("new", 20),
                generate_text("new", 20, CONSONANT_HEAVY_SYLLABLES),
            ]
        )
    ] == ["soft", "harsh"]


def test_edge_case_rows(spark, model):
    docs = documents(spark, make_edge_case_rows())
    predictions = collect_rows(language.identify(docs, model))
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert [doc_id for doc_id, lang_pred, _ in predictions if lang_pred == "und"] == [
        9001,
        9002,
        9003,
        9004,
        None,
    ]
    identified_df = language.filter_identified(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (9005, 9007)"), model
    )
    assert identified_df.columns == docs.columns
    assert [doc_id for doc_id, in collect_rows(identified_df, "doc_id")] == [
        9006,
        9008,
        9008,
        9009,
        9009,
        None,
    ]


def test_empty_tables(spark, model):
    assert collect_rows(language.identify(documents(spark, []), model)) == []
    assert language.train(labelled(spark, [])).predict(["text"]) == [("und", 0.0)]


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    labels = dict(read_table_rows(corpus_dir, "documents", "doc_id", "lang"))
    predictions = collect_rows(queries.language_predictions(spark, corpus_dir))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in sorted(labels)
    ]
    is_correct = [
        lang_pred == labels[doc_id]
        for doc_id, held_out, lang_pred, _ in predictions
        if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
