"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes its own partition, so neither text nor postings are shuffled. Every shard is
scored with corpus-wide statistics, so scores are comparable across shards and the merged
result matches that of a single index.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    find_equal_runs,
    batch_by_size,
    to_list_array,
    find_in_sorted,
    sizes_to_offsets,
    pack,
    concat_ranges,
    unpack,
)
from tillflow.llm.tasks import Batches, map_batches, map_texts, iter_text_chunks
from tillflow.llm.wand import Postings
from tillflow.llm.words import Words
from tillflow.operators.cumulative import running_totals
from tillflow.operators.skew import ensure_parallelism
from tillflow.scratch import materialize, new_scratch_path

_SHARD_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<long>, frequencies array<long>, "
    "postings binary, counts binary"
)
# `cost` is the negated score, so a single ascending sort ranks hits and breaks ties by id during the merge.
_HITS_SCHEMA = "query_id long, hits array<struct<cost: double, doc_id: long>>"
# Impacts are quantized to multiples of this value, so sums are exact in any order and identical texts tie exactly.
_SCORE_RESOLUTION = 2.0**-30


@dataclass(frozen=True)
class Index:
    """Materialized index shards, per-term document frequencies and corpus totals."""

    shards: DataFrame
    frequencies: DataFrame
    n_shards: int
    n_documents: int
    n_words: int


@dataclass(frozen=True)
class RankingConfig:
    """Hits per query (`k`), BM25 term frequency saturation (`k1`) and length normalisation (`b`)."""

    k: int = 10
    k1: float = 1.2
    b: float = 0.75


def build_index(documents: DataFrame, shard_postings: int = 2_500_000) -> Index:
    """Index the lower-cased words of (doc_id, text) in shards of about `shard_postings` postings.

    Rows are not deduplicated. Rows with a null id are dropped because they could not be identified
    in the results. Null text is treated as empty. Other columns are ignored.
    """

    def build_shards(batches: Batches) -> Iterator[list]:
        inverted = (
            (chunk["doc_id"].to_numpy().copy(), *_build_postings(texts))
            for chunk, texts in iter_text_chunks(batches)
        )
        return map(
            _build_shard_row,
            batch_by_size(
                inverted, lambda part: len(part[0]) + len(part[-1]), shard_postings
            ),
        )

    texts = ensure_parallelism(
        documents.select("doc_id", "text").filter("doc_id IS NOT NULL")
    )
    shards = materialize(map_batches(texts, build_shards, _SHARD_SCHEMA))
    shard_frequencies = shards.selectExpr(
        "inline(arrays_zip(terms, frequencies)) AS (term, frequency)"
    )
    frequencies = materialize(
        shard_frequencies.groupBy("term").agg(F.sum("frequency").alias("frequency"))
    )
    totals = shards.selectExpr(
        "count(*)",
        "sum(size(doc_ids))",
        "sum(aggregate(lengths, 0L, (sum, n) -> sum + n))",
    )
    return Index(shards, frequencies, *(total or 0 for total in totals.first()))


def search(
    index: Index,
    queries: DataFrame,
    ranking: RankingConfig = RankingConfig(),
    block_terms: int = 2_000_000,
) -> DataFrame:
    """Return the top-k documents for each (query_id, text) query as (query_id, rank, doc_id, score).

    Each query is a set of distinct terms, and rows with the same id are merged into one query. Ties are
    broken by ascending `doc_id`. A hit must contain at least one query term, so empty queries return no
    hits. Queries with a null id are dropped. Queries are broadcast in blocks of `block_terms` terms plus
    at most one query, and each block requires one scan of the index.
    """
    spark = queries.sparkSession

    def extract_terms(chunk: pa.RecordBatch, texts: list[str]) -> Iterator[tuple]:
        _, terms, row_indices, _ = _build_postings(texts)
        yield chunk["query_id"].take(row_indices), terms

    valid_queries = queries.select("query_id", "text").filter("query_id IS NOT NULL")
    terms = (
        map_texts(valid_queries, extract_terms, "query_id long, term long")
        .groupBy("query_id")
        .agg(F.collect_set("term"))
    )
    with_offsets = running_totals(
        terms.toDF("query_id", "terms"), ["query_id"], n=F.size("terms")
    )
    blocks = materialize(
        with_offsets.selectExpr(
            "query_id", "terms", f"n_before DIV {block_terms} AS block"
        )
    )

    hits_dir = new_scratch_path(spark)
    for block_id in [
        row.block for row in blocks.select("block").distinct().collect()
    ] or [0]:
        block = spark.sparkContext.broadcast(
            _QueryBlock.of(blocks.filter(F.col("block") == block_id), index, ranking)
        )
        shard_hits = map_batches(
            index.shards, partial(_search_shards, block), _HITS_SCHEMA
        )
        _merge_shard_results(shard_hits, index, ranking).write.parquet(
            hits_dir, mode="append"
        )
        block.destroy()
    ranked = (
        spark.read.schema(_HITS_SCHEMA)
        .parquet(hits_dir)
        .selectExpr("query_id", "posexplode(hits) AS (place, hit)")
    )
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "hit.doc_id", "-hit.cost AS score"
    )


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries to broadcast. Query `i` has the terms `vocabulary[terms[offsets[i] : offsets[i + 1]]]`."""

    ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    vocabulary: np.ndarray
    idf: np.ndarray
    mean_length: float
    ranking: RankingConfig

    @classmethod
    def of(
        cls, queries: DataFrame, index: Index, ranking: RankingConfig
    ) -> "_QueryBlock":
        query_terms = queries.select(F.explode("terms").alias("term")).distinct()
        indexed_terms = (
            index.frequencies.join(query_terms, "term", "semi")
            .toArrow()
            .sort_by("term")
        )
        vocabulary = indexed_terms["term"].to_numpy()
        frequencies = indexed_terms["frequency"].to_numpy()
        idf = np.log1p((index.n_documents - frequencies + 0.5) / (frequencies + 0.5))
        # Adjacent queries are batched together, and similar-sized queries tend to skip the same blocks and lists.
        sorted_queries = (
            queries.select("query_id", "terms", F.size("terms").alias("size"))
            .toArrow()
            .sort_by("size")
        )
        ids, term_lists = (
            sorted_queries[name].combine_chunks() for name in ("query_id", "terms")
        )
        terms = find_in_sorted(vocabulary, term_lists.flatten().to_numpy())
        offsets = sizes_to_offsets(terms >= 0)[
            sizes_to_offsets(term_lists.value_lengths().to_numpy())
        ]
        mean_length = index.n_words / index.n_documents if index.n_words else 1.0
        return cls(
            ids.to_numpy(),
            offsets,
            terms[terms >= 0].astype(np.int32),
            vocabulary,
            idf,
            mean_length,
            ranking,
        )

    def postings_in(self, shard: pa.StructScalar) -> Postings:
        """Return the shard's posting lists for this block's terms, with their BM25 impacts."""
        k1, b = self.ranking.k1, self.ranking.b
        lengths, terms, frequencies = (
            shard[name].values.to_numpy()
            for name in ("lengths", "terms", "frequencies")
        )
        term_indices = find_in_sorted(terms, self.vocabulary)
        sizes = np.append(frequencies, 0)[term_indices]
        posting_indices = concat_ranges(
            sizes_to_offsets(frequencies)[term_indices], sizes
        )
        documents, counts = (
            unpack(shard[name].as_py(), np.int32)[posting_indices]
            for name in ("postings", "counts")
        )
        saturation = k1 * (1 - b + b * lengths / self.mean_length)
        impacts = (
            np.repeat(self.idf * (k1 + 1), sizes)
            * counts
            / (counts + saturation[documents])
        )
        return Postings(
            len(lengths),
            sizes,
            documents,
            (np.ceil(impacts / _SCORE_RESOLUTION) * _SCORE_RESOLUTION).astype(
                np.float32
            ),
        )


def _build_postings(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Return each text's word count, and each posting's term hash, text index and term frequency."""
    words = Words(texts)
    terms, term_indices = np.unique(words.hashes.view(np.int64), return_inverse=True)
    postings, counts = np.unique(term_indices << 32 | words.owners, return_counts=True)
    return (
        words.counts,
        terms[postings >> 32],
        postings.astype(np.int32),
        counts.astype(np.int32),
    )


def _build_shard_row(parts: list[tuple]) -> list:
    """Merge per-chunk postings into one shard row. Documents are sorted by length to tighten block-max bounds."""
    doc_ids, lengths, terms, doc_indices, counts = map(np.concatenate, zip(*parts))
    doc_indices += np.repeat(
        sizes_to_offsets([len(part[0]) for part in parts])[:-1],
        [len(part[-1]) for part in parts],
    )
    length_order = np.argsort(lengths)
    term_order = np.argsort(terms, kind="stable")
    terms = terms[term_order]
    starts, frequencies = find_equal_runs(terms)
    postings = np.argsort(length_order).astype(np.int32)[doc_indices[term_order]]
    columns = (doc_ids[length_order], lengths[length_order], terms[starts], frequencies)
    return [
        *(to_list_array(values, [len(values)]) for values in columns),
        [pack(postings)],
        [pack(counts[term_order])],
    ]


def _search_shards(shared: Broadcast, batches: Batches) -> Iterator[tuple]:
    """Yield each query's top-k hits across a task's shards, carrying the score threshold from shard to shard."""
    block: _QueryBlock = shared.value
    k = block.ranking.k
    # A score of zero marks an empty top-k slot.
    top_scores = np.zeros((len(block.ids), k))
    top_ids = np.zeros((len(block.ids), k), np.int64)
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        postings = block.postings_in(shard)
        doc_ids = shard["doc_ids"].values.to_numpy()
        for start in range(0, len(block.ids), postings.batch_size):
            end = start + postings.batch_size
            offsets = block.offsets[start : end + 1]
            scores = top_scores[start:end]
            ids = top_ids[start:end]
            terms = block.terms[offsets[0] : offsets[-1]]
            queries, documents, new_scores = postings.top_of_each(
                terms, np.diff(offsets), k, scores[:, -1]
            )
            scores[:], ids[:] = _merge_top_hits(
                scores, ids, queries, new_scores, doc_ids[documents]
            )
    has_hit = top_scores > 0
    hits = pa.StructArray.from_arrays(
        [-top_scores[has_hit], top_ids[has_hit]], ["cost", "doc_id"]
    )
    yield block.ids[has_hit[:, 0]], to_list_array(
        hits, has_hit.sum(axis=1)[has_hit[:, 0]]
    )


def _merge_top_hits(
    scores: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the new hits for `queries` into the current top k. Return ranked scores and ids, one row per query."""
    n_queries, k = scores.shape
    queries = np.append(np.repeat(np.arange(n_queries), k), queries)
    scores = np.append(scores, new_scores)
    ids = np.append(ids, new_ids)
    top_indices = np.lexsort((ids, -scores, queries))[
        sizes_to_offsets(np.bincount(queries))[:-1, None] + np.arange(k)
    ]
    return scores[top_indices], ids[top_indices]


def _merge_shard_results(
    shard_hits: DataFrame, index: Index, ranking: RankingConfig
) -> DataFrame:
    """Merge hits with a two-stage aggregation, so each stage collects at most about sqrt(n_shards) lists per group."""
    top_hits = F.slice(
        F.sort_array(F.flatten(F.collect_list("hits"))), 1, ranking.k
    ).alias("hits")
    salt = F.spark_partition_id() % (math.isqrt(index.n_shards) + 1)
    return (
        shard_hits.withColumn("group", salt)
        .groupBy("query_id", "group")
        .agg(top_hits)
        .groupBy("query_id")
        .agg(top_hits)
    )
