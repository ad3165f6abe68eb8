"""Helpers for building small test corpora. All text, addresses and credentials in these tests are synthetic."""

import hashlib
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df, sort_rows

SYLLABLES = "ba be bi bo ka ke ki ko la le li lo ma me mi mo na ne ni no".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row_key node component bucket score guess lang_pred n_words n_hit spans keep token start end count
    cluster_id language digest payload original perplexity threshold terms token_ids match number""".split()


def generate_text(seed, num_words, syllables=SYLLABLES):
    """Generate random words of one to three syllables, so that some are frequent and most are rare."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return (doc_id, text) rows with nulls, blanks, non-ASCII and very long text, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t"),
        (9004, "?! ... 12"),
        (9005, "Ünï cödé 東京 😀 İß\x00 end"),
        (9006, generate_text("long", 150_000)),
        (9007, "x" * 20_000),
        (9008, generate_text("repeated", 30)),
        (9008, generate_text("repeated", 30)),
        (9009, generate_text("one text", 30)),
        (9009, generate_text("another text", 30)),
        (None, generate_text("no id", 30)),
        (None, None),
    ]


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def fetch_sql_rows(data_dir, query):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return sort_rows(connection.sql(query).fetchall())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
