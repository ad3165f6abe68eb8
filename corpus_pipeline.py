"""Convert raw documents into token IDs for language model training.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents` and
`benchmark` tables, and processes the full output of the previous stage. Every stage except the last
preserves its input columns, including any extra ones. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import build_session
from tillflow.llm import (
    byte_bpe,
    decontamination,
    language,
    near_duplicates,
    secret_scan,
)
from tillflow.llm.queries import read_table
from tillflow.llm.vocabulary import read_ranks
from tillflow.scratch import materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents it cannot identify.

    Rows are dropped if the text is null, contains no letters or has no confident prediction. A null or
    incorrect `lang` alone does not drop a row, but if no document is labelled, none can be identified.
    """
    return language.filter_identified(docs, language.train(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact and near duplicates, including identical rows."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update `n_chars`. No rows are dropped, and rows without secrets are unchanged."""
    return secret_scan.mask_secrets(docs, secret_scan.Scanner(read_ranks()))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, n_tokens, token_ids, decoded_sha256) for each row. The digest is of the decoded tokens."""
    encoded_df = byte_bpe.encode(docs, read_ranks(), and_decode=True)
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
