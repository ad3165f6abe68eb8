"""Word-based language identification with backoff to progressively shorter character n-grams.

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary word
is scored by the mean over its longest n-grams seen in any language. A text's score is the mean over
its words (Jauhiainen, Lindén and Jauhiainen, VarDial 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.hashing import hash_to_unit_interval
from tillflow.llm.arrays import (
    find_equal_runs,
    find_in_sorted,
    sizes_to_group_ids,
    concat_ranges,
)
from tillflow.llm.rows import count_cutoff
from tillflow.llm.tasks import map_texts, make_text_udf
from tillflow.llm.words import Alphabet, Words
from tillflow.operators.skew import ensure_parallelism
from tillflow.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTERS = Alphabet(r"[\p{L}\p{M}]")
_LETTER = regex.compile(r"\p{L}")
# Backoff sequence. Order 0 means whole words and order n means character n-grams.
_NGRAM_ORDERS = (0, 5, 4, 3, 2, 1)
# The log10 frequency assumed for a feature that was never seen in a language.
_UNSEEN_LOG_FREQUENCY = -8.0


@dataclass(frozen=True)
class LanguageModel:
    """A sparse feature-by-language table: `features[i]` has `sizes[i]` entries starting at offset `starts[i]`.

    Each entry holds a language index and the gain in log frequency over a language that lacks the feature.
    """

    languages: list[str]
    features: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        words = Words(texts, _LETTERS)
        _, unique_indices, inverse = np.unique(
            words.hashes, return_index=True, return_inverse=True
        )
        gains, is_scored = self._word_gains(words, unique_indices)

        def average_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                words.owners, word_values[inverse], len(texts)
            ) / np.maximum(words.counts, 1)

        means = np.array(
            [average_per_text(language_gains) for language_gains in gains.T]
        )
        scores = average_per_text(is_scored) / (10 ** (means - means.max(axis=0))).sum(
            axis=0
        )
        return [
            (
                (self.languages[best_index], score)
                if _LETTER.search(text)
                else (UNDETERMINED, 0.0)
            )
            for text, best_index, score in zip(
                texts, means.argmax(axis=0), scores.tolist()
            )
        ]

    def _word_gains(
        self, words: Words, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each selected word's gain per language, and a mask of the words matched at any n-gram order."""
        n_languages = len(self.languages)
        gains = np.zeros((len(word_indices), n_languages))
        is_scored = np.zeros(len(word_indices), bool)
        for order in _NGRAM_ORDERS:
            pending = np.flatnonzero(~is_scored)
            word_positions, features = _extract_features(
                words, word_indices[pending], order
            )
            rows = find_in_sorted(self.features, features)
            word_positions = word_positions[rows >= 0]
            rows = rows[rows >= 0]
            entries = concat_ranges(self.starts[rows], self.sizes[rows])
            flat_indices = (
                np.repeat(word_positions, self.sizes[rows]) * n_languages
                + self.entry_languages[entries]
            )
            sums = np.bincount(
                flat_indices, self.entry_gains[entries], len(pending) * n_languages
            ).reshape(-1, n_languages)
            match_counts = np.bincount(word_positions, minlength=len(pending))
            gains[pending], is_scored[pending] = (
                sums / np.maximum(match_counts, 1)[:, None],
                match_counts > 0,
            )
        return gains, is_scored


def train(
    labelled: DataFrame, texts_per_language: int = 10_000, max_entries: int = 2_000_000
) -> LanguageModel:
    """Train a model on (text, lang) rows, ignoring rows where either is null.

    Languages with more than `texts_per_language` rows are deterministically downsampled to about
    that many. The model keeps at most the `max_entries` most frequent (language, feature) pairs,
    which bounds the broadcast size at 28 bytes per entry. Rarer words back off to n-grams.
    """
    labelled = labelled.select("text", "lang").dropna()
    row_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} different values.")
    language_index = (
        F.array_position(
            F.lit(list(row_counts)).cast("array<string>"), F.col("lang")
        ).cast("int")
        - 1
    )
    sample_rate = F.get(
        F.lit([texts_per_language / count for count in row_counts.values()]).cast(
            "array<double>"
        ),
        language_index,
    )
    sample = labelled.filter(hash_to_unit_interval("text") < sample_rate).select(
        "text", language_index.alias("language")
    )

    counts = materialize(
        map_texts(
            ensure_parallelism(sample),
            _count_features,
            "language int, order int, feature long, n long",
        )
        .groupBy("language", "order", "feature")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("language", "order").agg(F.sum("n").alias("total"))
    gain = F.greatest(
        F.log10(F.col("n") / F.col("total")) - _UNSEEN_LOG_FREQUENCY, F.lit(0.0)
    ).cast("float")
    frequent = counts.filter(F.col("n") > count_cutoff(counts, max_entries))
    with_totals = frequent.join(F.broadcast(totals), ["language", "order"])
    entries = (
        with_totals.select("feature", "language", gain.alias("gain"))
        .toArrow()
        .sort_by("feature")
    )
    features, languages, gains = (column.to_numpy() for column in entries.columns)
    starts, lengths = find_equal_runs(features)
    return LanguageModel(
        list(row_counts),
        features[starts],
        starts,
        lengths.astype(np.int32),
        languages,
        gains,
    )


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score) for each (doc_id, text) row, using only the text and without a shuffle.

    The score, from 0 to 1, is the predicted language's probability for an average word times the fraction
    of words that could be scored, so mixed-language texts and unknown scripts score low. Ties go to the
    language with more training rows. Null texts and texts without letters get `und` with score 0, as does
    every text if the model is empty. Duplicate rows and null IDs are preserved; other columns are ignored.
    """
    return documents.select(
        "doc_id", _predict_language(documents, model).alias("guess")
    ).select("doc_id", "guess.*")


def filter_identified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows for which `identify` predicts a language with a score of at least `min_score`, with all columns."""
    prediction = _predict_language(documents, model)
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    predict = make_text_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return predict(documents["text"])


def _extract_features(
    words: Words, word_indices: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extract the features of one order as (positions of their source words in `word_indices`, feature hashes)."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    if order == 0:
        return np.arange(len(word_indices)), words.hashes[word_indices].view(np.int64)
    # N-grams include the space on either side of the word, except unigrams, since a lone space is uninformative.
    padding = int(order > 1)
    sizes = np.maximum(ends - starts + 2 * padding - order + 1, 0)
    positions = concat_ranges(starts - padding, sizes)
    return sizes_to_group_ids(sizes), (
        words.hash_between(positions, positions + order) + np.uint64(order)
    ).view(np.int64)


def _count_features(chunk: pa.RecordBatch, texts: list[str]) -> Iterator[tuple]:
    labels = chunk["language"].to_pylist()
    for language in pc.unique(chunk["language"]).to_pylist():
        words = Words(
            [text for text, label in zip(texts, labels) if label == language], _LETTERS
        )
        _, unique_indices, word_counts = np.unique(
            words.hashes, return_index=True, return_counts=True
        )
        for order in _NGRAM_ORDERS:
            word_positions, features = _extract_features(words, unique_indices, order)
            features, counts = np.unique(
                np.repeat(features, word_counts[word_positions]), return_counts=True
            )
            yield np.full(len(features), language), np.full(
                len(features), order
            ), features, counts
