"""Detect benchmark contamination in a corpus using a set-similarity join with prefix filtering.

Each window of a benchmark item is a set of shingles with their offsets. A document span containing
`needed` of a window's `m` shingles must contain at least one of any `m - needed + 1` of them, so only
that many are joined, choosing the rarest in the corpus (Chaudhuri, Ganti and Kaushik, ICDE 2006).
Length and position filters then prune the candidates, and the rest are verified word by word.

Neither table is broadcast and no full text is shuffled. A bounded-size bitmap filters out nearly all
corpus shingles before the join; a larger benchmark only makes the filter less selective.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.arrays import to_list_array, sizes_to_group_ids, concat_ranges
from tillflow.llm.rows import row_key, exclude_rows
from tillflow.llm.tasks import map_texts
from tillflow.llm.words import Alphabet, Words
from tillflow.operators.skew import lookup_join, null_safe_join
from tillflow.scratch import materialize

# Words are runs of ASCII letters, digits and any non-ASCII characters. Only A-Z are lowercased.
_ALPHABET = Alphabet(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", lowered="[A-Z]")

_BITS_PER_TOKEN = 2048
_MAX_BITS = 1 << 28


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching benchmark text in a document.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. It matches a
    document span of equal length with at least a `containment` fraction of its shingles at the same offsets.
    """

    window: int = 10
    shingle: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if not (1 <= self.shingle <= self.window and 0 < self.containment <= 1):
            raise ValueError(
                "Expected 1 <= shingle <= window and 0 < containment <= 1."
            )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, passages, item_ids) for each (doc_id, text) row, matched against (item_id, text).

    `passages` holds the matched word index ranges (end exclusive), and `n_hit` is their total word
    count. `item_ids` lists the matched items as sorted strings; an item with a null id produces hits
    but is not listed. Null and empty texts have no words and match nothing. Each row is evaluated on
    its own text, even if ids are duplicated or null. Other columns are ignored.
    """
    word_counts, occurrences, windows = _find_occurrences(
        documents, benchmark, matching
    )
    matched_items = (
        null_safe_join(
            occurrences.select("row_key", "phrase").distinct(), windows, ["phrase"]
        )
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return lookup_join(
        word_counts,
        _merge_occurrences(occurrences).join(matched_items, "row_key"),
        "row_key",
    ).select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("passages", "item_ids")),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which `find_overlaps` finds a match, preserving all columns."""
    _, occurrences, _ = _find_occurrences(documents, benchmark, matching)
    return exclude_rows(documents, occurrences.select("row_key").distinct())


@dataclass(frozen=True)
class _TokenFilter:
    """Single-hash Bloom filter over shingles (no false negatives). `widths` lists the shingle sizes in the set."""

    widths: list[int]
    bitmap: np.ndarray

    @classmethod
    def broadcast(cls, tokens: DataFrame) -> Broadcast:
        n_tokens, widths = tokens.agg(F.count("*"), F.collect_set("width")).first()
        n_bits = min(1 << (max(n_tokens, 1) * _BITS_PER_TOKEN).bit_length(), _MAX_BITS)
        cells = tokens.groupBy(
            F.expr(f"shiftright(token & {n_bits - 1}, 6) AS cell")
        ).agg(F.expr("bit_or(shiftleft(1L, int(token & 63))) AS bits"))
        bitmap = np.zeros(n_bits // 64, "<i8")
        nonzero_cells = cells.toArrow()
        bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return tokens.sparkSession.sparkContext.broadcast(
            cls(widths, bitmap.view(np.uint8))
        )

    def passing(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each width with the start word indices and tokens of the shingles that pass the filter."""
        for width in self.widths:
            starts, hashes = words.shingles(width)
            tokens = hashes.view(np.int64)
            bit_indices = tokens & (8 * len(self.bitmap) - 1)
            passed = np.flatnonzero(
                self.bitmap[bit_indices >> 3] >> (bit_indices & 7) & 1
            )
            yield width, starts[passed], tokens[passed]


def _find_occurrences(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, ...]:
    """Return the per-row word counts, the verified occurrences and the window-to-item mapping."""
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    schema = "item_id string, phrase string, size int, width int, tokens array<long>"
    windows = materialize(map_texts(items, partial(_extract_windows, matching), schema))
    prefixes = materialize(_select_prefix_shingles(windows, documents, matching))

    candidate_tokens = materialize(
        map_texts(
            documents.select(row_key(documents).alias("row_key"), "doc_id", "text"),
            partial(_find_candidate_tokens, _TokenFilter.broadcast(prefixes), matching),
            "row_key binary, doc_id long, n_words long, token long, position long, lead int, context string",
        )
    )
    candidates = (
        candidate_tokens.join(prefixes, "token")
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter("size <= n_words AND start BETWEEN 0 AND n_words - size")
    )
    span_words = "slice(split(context, ' '), greatest(lead - offset, 0) + 1, size)"
    match_flags = f"zip_with({span_words}, split(phrase, ' '), (found, wanted) -> if(found = wanted, 'x', ' '))"
    match_runs = f"split(array_join({match_flags}, ''), ' ')"
    # A run of r matching words contains r - width + 1 shingles.
    n_shared_shingles = f"aggregate({match_runs}, 0, (total, run) -> total + greatest(length(run) - width + 1, 0))"
    verified = candidates.filter(f"{n_shared_shingles} >= needed")
    occurrences = verified.selectExpr(
        "row_key", "phrase", "start", "start + size AS end"
    )
    word_counts = candidate_tokens.filter("token IS NULL").select(
        "row_key", "doc_id", "n_words"
    )
    return (
        word_counts,
        materialize(occurrences),
        windows.select("phrase", "item_id").distinct(),
    )


def _select_prefix_shingles(
    windows: DataFrame, documents: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Select each distinct window's prefix shingles (a match must contain one), omitting any not in the corpus."""
    window_shingles = windows.dropDuplicates(["phrase"]).selectExpr(
        "phrase",
        "size",
        "width",
        "size(tokens) AS shingles",
        f"int(ceil({matching.containment}BD * size(tokens))) AS needed",
        "posexplode(tokens) AS (offset, token)",
    )
    token_filter = _TokenFilter.broadcast(
        windows.select("width", F.explode("tokens").alias("token"))
    )

    def count_tokens(_: pa.RecordBatch, texts: list[str]) -> Iterator[tuple]:
        for *_, tokens in token_filter.value.passing(Words(texts, _ALPHABET)):
            yield np.unique(tokens, return_counts=True)

    counts = map_texts(documents.select("text"), count_tokens, "token long, n long")
    frequencies = counts.groupBy("token").agg(F.sum("n").alias("frequency"))
    rarest_first = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("frequency"), "token", "offset"
    )
    return (
        lookup_join(window_shingles, frequencies, "token")
        .withColumn("place", F.row_number().over(rarest_first))
        .filter("place <= shingles - needed + 1 AND frequency IS NOT NULL")
        .select("token", "offset", "phrase", "size", "width", "needed")
    )


def _extract_windows(
    matching: MatchConfig, chunk: pa.RecordBatch, texts: list[str]
) -> Iterator[tuple]:
    words = Words(texts, _ALPHABET)
    windows_per_item = np.where(
        words.counts > 0, np.maximum(words.counts - matching.window + 1, 1), 0
    )
    item_indices = sizes_to_group_ids(windows_per_item)
    starts = concat_ranges(words.offsets[:-1], windows_per_item)
    sizes = np.minimum(words.counts[item_indices], matching.window)
    widths = np.minimum(sizes, matching.shingle)
    n_shingles = sizes - widths + 1
    tokens = words.hash_of_runs(
        concat_ranges(starts, n_shingles), np.repeat(widths, n_shingles)
    ).view(np.int64)
    yield chunk["item_id"].take(item_indices), words.spelled(
        starts, sizes
    ), sizes, widths, to_list_array(tokens, n_shingles)


def _find_candidate_tokens(
    wanted: Broadcast, matching: MatchConfig, chunk: pa.RecordBatch, texts: list[str]
) -> Iterator[tuple]:
    """Yield one null-token row per text, plus one row with context words per shingle passing the `wanted` filter."""
    words = Words(texts, _ALPHABET)
    rows = pa.record_batch(
        [chunk["row_key"], chunk["doc_id"], words.counts],
        ["row_key", "doc_id", "n_words"],
    )
    yield *rows.columns, *[pa.nulls(len(texts))] * 4
    for width, starts, tokens in wanted.value.passing(words):
        # A shingle shorter than the configured size covers a whole item, so verification needs no context.
        context_radius = matching.window - width if width == matching.shingle else 0
        row_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        positions = starts - words.offsets[row_indices]
        n_preceding = np.minimum(positions, context_radius)
        sizes = n_preceding + np.minimum(
            words.counts[row_indices] - positions, width + context_radius
        )
        yield *rows.take(
            row_indices
        ).columns, tokens, positions, n_preceding, words.spelled(
            starts - n_preceding, sizes
        )


def _merge_occurrences(occurrences: DataFrame) -> DataFrame:
    """Merge each row's occurrences into disjoint ranges."""
    by_position = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.select("row_key", "start", "end")
        .distinct()
        .withColumn("opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1))
        .withColumn("passage", F.sum("opens").over(by_position))
        .groupBy("row_key", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row_key")
        .agg(
            F.expr("sum(end - start) AS n_hit"),
            F.expr("sort_array(collect_list(struct(start, end))) AS passages"),
        )
    )
