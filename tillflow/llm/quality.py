"""Classify document quality by perplexity under a model of trusted text, with a threshold per language."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm import kneser_ney
from tillflow.llm.rows import broadcast_if_small
from tillflow.operators.cumulative import ranked_percentile, value_ranks
from tillflow.operators.skew import lookup_join, null_safe_join, split_large_groups
from tillflow.scratch import materialize


def filter_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that have quality 1 in `labels`, a table of (doc_id, quality)."""
    return documents.join(
        broadcast_if_small(labels.filter("quality = 1").select("doc_id")),
        "doc_id",
        "semi",
    )


def classify(
    documents: DataFrame, model: kneser_ney.Model, keep_share: float = 0.9
) -> DataFrame:
    """Return (doc_id, lang, n_words, perplexity, threshold, keep) for every (doc_id, text, lang) row.

    Perplexities differ between languages, so the threshold is the exact `keep_share` quantile over
    all documents with the same `lang`; null forms its own group. Documents at the threshold are
    kept, so ties are never split. A row without words has null perplexity and is not kept. Every row
    is scored on its own text, even if its id is duplicated or null. Other columns are ignored. Documents
    in the model's training set have far lower perplexity than the rest, so they are almost always kept.
    """
    scored = materialize(
        _score_documents(documents.select("doc_id", "lang", "text"), model)
    )
    distributions = value_ranks(
        scored.filter("perplexity IS NOT NULL"), ["lang"], "perplexity"
    )
    thresholds = distributions.groupBy("lang").agg(
        ranked_percentile("perplexity", str(keep_share)).alias("threshold")
    )
    return null_safe_join(scored, materialize(thresholds), ["lang"], "left").select(
        "doc_id",
        "lang",
        F.zeroifnull("n_words").alias("n_words"),
        "perplexity",
        "threshold",
        F.expr("coalesce(perplexity <= threshold, false) AS keep"),
    )


def _score_documents(documents: DataFrame, model: kneser_ney.Model) -> DataFrame:
    """Score each row. The join key is doc_id, which compresses best, or a text hash if the id is null or duplicated."""
    unique_id_docs, duplicate_id_docs = split_large_groups(
        documents.filter("doc_id IS NOT NULL"), "doc_id", max_rows=1
    )
    unique_id_docs = unique_id_docs.withColumn("key", F.col("doc_id"))
    null_id_docs = documents.filter("doc_id IS NULL")
    hash_keyed_docs = (
        null_id_docs
        if duplicate_id_docs is None
        else null_id_docs.union(duplicate_id_docs)
    ).withColumn("key", F.xxhash64("text"))
    texts = unique_id_docs.union(
        materialize(hash_keyed_docs.dropDuplicates(["key"]))
    ).selectExpr("key AS doc_id", "text")
    scores = kneser_ney.perplexities(texts, model).withColumnRenamed("doc_id", "key")
    return lookup_join(
        unique_id_docs.union(hash_keyed_docs).drop("text"), scores, "key"
    ).drop("key")
