"""Cluster exact and near duplicates using LSH on DartMinHash signatures of weighted word shingles.

Texts that share a band land in the same bucket. The clusters match those from verifying every pair
in every bucket, but are computed without enumerating those pairs:

1. Identical texts are deduplicated into one node, and each node is verified against one pivot per
   bucket. This assigns most duplicates to preclusters (the `camp` column) and resolves their buckets.
2. A bucket that still spans several preclusters is sent to a single task, which computes all exact
   overlaps with a matrix product and returns just enough edges to connect the similar texts.
3. A bucket too large for one task is first pruned of nodes that overlap too little with other
   preclusters to form an edge, such as those that only share boilerplate. The remainder is
   partitioned into tiles, and tiles of the largest precluster are not compared with each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm import darts
from tillflow.llm.arrays import GOLDEN_GAMMA, to_list_array, find_in_sorted
from tillflow.llm.rows import (
    broadcast_if_small,
    digest,
    include_rows,
    row_key,
    exclude_rows,
)
from tillflow.llm.tasks import Batches, map_batches, map_texts, iter_text_chunks
from tillflow.llm.words import Words
from tillflow.operators.graph import connected_components
from tillflow.operators.skew import lookup_join, ensure_parallelism
from tillflow.scratch import materialize

# Approximate limits per tile: total text size and number of texts.
_TILE_BYTES, _TILE_MEMBERS = 4_000_000, 1000
_MATRIX_CELLS = 1 << 22
# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if their shingles' weighted Jaccard similarity is at least `threshold`.

    A shingle is `shingle` lowercased words, or all words of a shorter text, weighted by its frequency.
    A pair with similarity s shares no bucket with probability (1 - s^rows)^bands. With the defaults,
    this false negative rate is 1 in 20,000 at 0.8 and 1 in five billion at 0.9.
    """

    shingle: int = 5
    threshold: float = 0.8
    bands: int = 25
    rows: int = 5


def cluster_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, cluster_id, cluster_size, keep) for every (doc_id, text) row.

    A cluster is a connected component of similar or identical texts. Its id is its minimum doc_id, and
    `keep` flags that row, including any exact duplicates of the row. Null ids sort last. Null text is treated
    as empty, and texts without words are clustered only if identical. Other columns are ignored.
    """
    return _assign_clusters(documents, similarity).drop("row_key")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row, with all its columns, for each cluster found by `cluster_duplicates`."""
    duplicates = _assign_clusters(documents, similarity).filter("cluster_size > 1")
    key_counts = materialize(duplicates.groupBy("row_key", "keep").count())
    deduped = exclude_rows(documents, key_counts.filter("NOT keep OR count > 1"))
    # Exact duplicate rows share a row key, so only these rows are shuffled to deduplicate them.
    repeated = key_counts.filter("keep AND count > 1")
    return (
        deduped
        if repeated.isEmpty()
        else deduped.union(
            include_rows(documents, repeated).dropDuplicates(["doc_id", "text"])
        )
    )


def _assign_clusters(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = documents.select(
        row_key(documents).alias("row_key"),
        "doc_id",
        digest("text").alias("node"),
        "text",
    )
    schema = "row_key binary, doc_id long, node binary, bulk long, buckets array<long>"
    sketches = materialize(
        map_texts(
            ensure_parallelism(texts), partial(_compute_lsh_buckets, similarity), schema
        )
    )

    rows = lookup_join(
        sketches, connected_components(_links(sketches, texts, similarity)), "node"
    )
    rows = rows.select(
        "row_key", "doc_id", F.coalesce("component", "node").alias("component")
    )
    clusters = rows.groupBy("component").agg(
        F.min("doc_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.expr("min(struct(doc_id IS NULL, doc_id, row_key)).row_key AS keeper"),
    )
    return lookup_join(rows, clusters, "component").selectExpr(
        "row_key", "doc_id", "cluster_id", "cluster_size", "row_key = keeper AS keep"
    )


def _links(
    sketches: DataFrame, all_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that produce the same connected components as the full set of matching pairs."""
    entries = sketches.dropDuplicates(["node"]).select(
        "node", "bulk", F.explode("buckets").alias("bucket")
    )
    members = materialize(
        lookup_join(
            entries,
            entries.groupBy("bucket").count().filter("count > 1"),
            "bucket",
            "semi",
        )
    )
    candidates = broadcast_if_small(members.select("node").distinct())
    texts = materialize(
        all_texts.select("node", "text")
        .join(candidates, "node", "semi")
        .dropDuplicates(["node"])
    )

    pivots = members.groupBy("bucket").agg(F.min("node").alias("other"))
    pivot_edges = materialize(
        _verify_pairs(lookup_join(members, pivots, "bucket"), texts, similarity)
    )
    preclustered = lookup_join(
        members, _build_preclusters(pivot_edges), "node"
    ).withColumn("camp", F.coalesce("camp", "node"))

    unresolved = materialize(_filter_mixed_buckets(preclustered))
    oversized = unresolved.filter("tiles > 1").select(*preclustered.columns)
    if not oversized.isEmpty():
        eligible_nodes = _filter_candidate_nodes(
            oversized.select("node", "camp").distinct().join(texts, "node"), similarity
        )
        pruned = materialize(oversized.join(eligible_nodes, "node", "semi"))
        unresolved = unresolved.filter("tiles = 1").unionByName(
            _filter_mixed_buckets(pruned)
        )
    return pivot_edges.union(_links_across_camps(unresolved, texts, similarity))


def _build_preclusters(pivot_edges: DataFrame) -> DataFrame:
    """Return (node, camp), grouping nodes known to be connected: they share a pivot, or their pivots share a node."""
    first_pivots = pivot_edges.groupBy("node").agg(F.min("other").alias("first"))
    pivot_preclusters = (
        pivot_edges.join(first_pivots, "node")
        .groupBy("other")
        .agg(F.min("first"))
        .toDF("first", "camp")
    )
    return lookup_join(first_pivots, pivot_preclusters, "first").drop("first")


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple preclusters, each assigned to one of its bucket's `tiles`.

    The first `open_tiles` tiles hold the members outside the largest precluster. Buckets with identical
    members are deduplicated on their membership hash (`roster`).
    """
    buckets = (
        members.groupBy("bucket", "camp")
        .agg(F.sum("bulk").alias("bulk"), F.bit_xor(F.xxhash64("node")).alias("roster"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("camps"),
            F.bit_xor("roster").alias("roster"),
            F.expr("max(struct(bulk, camp)).camp AS largest"),
            F.expr(f"ceil((sum(bulk) - max(bulk)) / {_TILE_BYTES}) AS open_tiles"),
            F.expr(
                f"if(sum(bulk) > {_TILE_BYTES}, ceil(max(bulk) / {_TILE_BYTES}), 0) AS closed_tiles"
            ),
        )
        .filter("camps > 1")
        .dropDuplicates(["roster"])
    )
    tile_expr = """if(camp = largest AND closed_tiles > 0,
                 open_tiles + pmod(xxhash64(node), closed_tiles), pmod(xxhash64(node), open_tiles))"""
    return lookup_join(members, buckets, "bucket", "inner").selectExpr(
        *members.columns,
        f"{tile_expr} AS tile",
        "open_tiles",
        "open_tiles + closed_tiles AS tiles",
    )


def _filter_candidate_nodes(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share enough shingle weight with other preclusters to possibly reach the threshold."""

    def explode_shingles(
        chunk: pa.RecordBatch, chunk_texts: list[str]
    ) -> Iterator[tuple]:
        text_ids, hashes, weights = _weighted_shingles(chunk_texts, similarity.shingle)
        total_weights = np.bincount(text_ids, weights).astype(np.int64)[text_ids]
        yield chunk["node"].take(text_ids), chunk["camp"].take(
            text_ids
        ), total_weights, hashes.view(np.int64), weights

    shingles = map_texts(
        texts,
        explode_shingles,
        "node binary, camp binary, mass long, shingle long, weight long",
    )
    shared = (
        shingles.select("shingle", "camp")
        .distinct()
        .groupBy("shingle")
        .count()
        .filter("count > 1")
    )
    overlaps = (
        lookup_join(shingles, shared, "shingle", "semi")
        .groupBy("node", "mass")
        .agg(F.sum("weight").alias("shared"))
    )
    return overlaps.filter(
        F.col("shared") / F.col("mass") >= similarity.threshold - _ROUNDING_TOLERANCE
    )


def _links_across_camps(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each bucket's first `open_tiles` tiles with all its tiles and return the edges between preclusters."""

    def find_edges(batches: Batches) -> Iterator[Iterator]:
        rows = (
            row
            for chunk, chunk_texts in iter_text_chunks(batches)
            for row in zip(
                chunk["meeting"].to_pylist(), chunk["camp"].to_pylist(), chunk_texts
            )
        )
        for _, group_rows in groupby(rows, lambda row: row[0]):
            _, preclusters, group_texts = zip(*group_rows)
            roots = _roots(
                _all_similarities(list(group_texts), similarity.shingle)
                >= similarity.threshold - _ROUNDING_TOLERANCE
            )
            if edges := {
                (src, preclusters[root])
                for src, root in zip(preclusters, roots)
                if src != preclusters[root]
            }:
                yield zip(*edges)

    replicated = members.selectExpr(
        "*",
        "explode(sequence(0, if(tile < open_tiles, tiles, open_tiles) - 1)) AS host",
    )
    tile_pairs = replicated.selectExpr(
        "xxhash64(bucket, least(tile, host), greatest(tile, host)) AS meeting",
        "node",
        "camp",
    )
    partitioned = (
        lookup_join(tile_pairs, texts, "node")
        .drop("node")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
    )
    return map_batches(partitioned, find_edges, "node binary, other binary")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (node, other) pairs whose exact similarity meets the threshold."""

    def verify(batches: Batches) -> Iterator[list[pa.Array]]:
        for chunk, left_texts, right_texts in iter_text_chunks(
            batches, ["text", "other_text"]
        ):
            is_similar = (
                _similarities(left_texts, right_texts, similarity.shingle)
                >= similarity.threshold - _ROUNDING_TOLERANCE
            )
            yield chunk.select(["node", "other"]).filter(is_similar).columns

    distinct_pairs = pairs.select("node", "other").filter("node <> other").distinct()
    text_pairs = lookup_join(
        lookup_join(distinct_pairs, texts, "node"),
        texts.toDF("other", "other_text"),
        "other",
    )
    return map_batches(text_pairs, verify, "node binary, other binary")


def _compute_lsh_buckets(
    similarity: SimilarityConfig, chunk: pa.RecordBatch, texts: list[str]
) -> Iterator[tuple]:
    signature_length = similarity.bands * similarity.rows
    signatures = darts.compute_signatures(
        *_weighted_shingles(texts, similarity.shingle), len(texts), signature_length
    )
    has_words = signatures[:, 0] != darts.NO_DART
    buckets = darts.compute_band_keys(signatures, similarity.bands)[has_words]
    padded_sizes = [max(len(text), _TILE_BYTES // _TILE_MEMBERS) for text in texts]
    yield *chunk.drop_columns("text").columns, padded_sizes, to_list_array(
        buckets.ravel(), has_words * similarity.bands
    )


def _weighted_shingles(
    texts: list[str], size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each text's distinct shingles, sorted by `_per_text_keys`."""
    words = Words(texts)
    starts, hashes = words.shingles(size)
    short_ids = np.flatnonzero((words.counts > 0) & (words.counts < size))
    text_ids = np.concatenate([words.owners[starts], short_ids])
    hashes = np.concatenate(
        [hashes, words.hash_of_runs(words.offsets[short_ids], words.counts[short_ids])]
    )
    _, unique_indices, counts = np.unique(
        _per_text_keys(text_ids, hashes), return_index=True, return_counts=True
    )
    return text_ids[unique_indices], hashes[unique_indices], counts


def _similarities(
    left_texts: list[str], right_texts: list[str], size: int
) -> np.ndarray:
    """Return the element-wise weighted Jaccard similarity of two lists of texts."""
    left_ids, left_hashes, left_weights = _weighted_shingles(left_texts, size)
    right_ids, right_hashes, right_weights = _weighted_shingles(right_texts, size)
    matches = find_in_sorted(
        _per_text_keys(right_ids, right_hashes), _per_text_keys(left_ids, left_hashes)
    )
    in_both = matches >= 0
    overlaps = np.bincount(
        left_ids[in_both],
        np.minimum(left_weights[in_both], right_weights[matches[in_both]]),
        len(left_texts),
    )
    total_weights = np.bincount(left_ids, left_weights, len(left_texts)) + np.bincount(
        right_ids, right_weights, len(left_texts)
    )
    return overlaps / np.maximum(total_weights - overlaps, 1)


def _all_similarities(texts: list[str], size: int) -> np.ndarray:
    """Return the pairwise weighted Jaccard similarity matrix. Only shared shingles enter the matrix product."""
    text_ids, hashes, weights = _weighted_shingles(texts, size)
    text_ids = np.repeat(text_ids, weights)
    unit_hashes = darts.hash_weight_units(hashes, weights)
    total_weights = np.bincount(text_ids, minlength=len(texts))
    _, unit_ids, doc_freqs = np.unique(
        unit_hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[unit_ids] > 1
    text_ids = text_ids[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[unit_ids[is_shared]]

    overlaps = np.zeros((len(texts), len(texts)))
    num_columns = columns.max(initial=0) + 1
    block_width = min(_MATRIX_CELLS // len(texts), num_columns)
    for start in range(0, num_columns, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        incidence = np.zeros((len(texts), block_width), np.float32)
        incidence[text_ids[in_block], columns[in_block] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps / (total_weights[:, None] + total_weights - overlaps)


def _roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given an adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _per_text_keys(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return hashes + text_ids.view(np.uint64) * GOLDEN_GAMMA
