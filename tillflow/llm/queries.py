"""Queries that apply each corpus operator, with default parameters, to a full table in a data directory.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `benchmark`
(item_id, text), `labels` (doc_id, quality) and `pages` (page_id, url, html). Large outputs are
summarised as counts and SHA-256 digests so that runs can be compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import (
    byte_bpe,
    decontamination,
    extraction,
    kneser_ney,
    language,
    near_duplicates,
    personal_data,
    quality,
    search,
    warc,
)
from tillflow.llm.rows import eager_shuffle_cleanup
from tillflow.llm.vocabulary import read_ranks
from tillflow.scratch import materialize, new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items, since training on them would inflate benchmark scores."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personally identifiable information (PII) detected in each document."""
    findings = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _build_span_report(
        findings,
        F.filter("spans", lambda span: span["by_rule"]),
        personal_data.PII_KINDS,
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document to count tokens and show that tokenization is lossless."""
    return byte_bpe.encode(
        read_table(spark, data_dir, "documents"), read_ranks(), and_decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of each document whose id is a multiple of 50."""
    documents = read_table(spark, data_dir, "documents")
    queries = documents.filter("doc_id % 50 = 0").selectExpr(
        "doc_id AS query_id", "text"
    )
    return search.search(search.build_index(documents), queries)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training to measure accuracy.

    Rows with a null id are in neither split: they get a prediction but are not trained on, and `held_out` is null.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train(documents.filter(~held_out))
    return language.identify(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on all documents labelled good, and flag low-perplexity ones to keep."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.classify(
        documents, kneser_ney.train(quality.filter_trusted_documents(documents, labels))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, since models memorise repeated text."""
    return near_duplicates.cluster_duplicates(read_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read them back and report on each page."""
    archive_dir = new_scratch_path(spark)
    with eager_shuffle_cleanup(spark):
        warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
        # The report only needs each page's size and digest, so drop the page content before the joins.
        records = warc.read_records(spark, archive_dir).drop(
            "file", "record_no", "date", "http_head"
        )
        record_type_by_column = {
            "payload": "metadata",
            "payload_digest": "response",
            "target_uri": "request",
        }
        masked = {
            name: F.when(F.col("record_type") == kind, F.col(name))
            for name, kind in record_type_by_column.items()
        }
        captures = warc.resolve_revisits(
            materialize(
                warc.assemble_captures(materialize(records.withColumns(masked)))
            )
        )
    return captures.select(
        warc.extract_page_id("metadata").alias("page_id"),
        "original.response.payload_bytes",
        "original.response.payload_digest",
        "response.record_type",
        F.when(
            F.col("response.record_type") == "revisit",
            warc.extract_page_id("original.metadata"),
        ).alias("refers_to"),
        F.get("requests", 0)["target_uri"].alias("requested_uri"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, data_dir, "pages")
    return extraction.extract(pages, extraction.train(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _build_span_report(
    findings: DataFrame, rule_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of the rule-based spans, plus all spans formatted as a string."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id", *map(count_spans, kinds), digest, format_spans("spans").alias("spans")
    )
