"""An interpolated modified Kneser-Ney trigram model with fully sharded tables (Chen and Goodman, 1998).

Texts are batched into blocks and their words are encoded as integer IDs: the most frequent via a size-bounded
broadcast, the rest via a join. Frequent words get small IDs, so trigrams compress well in per-shard arrays.

The log probability of a text is a sum of weights, one per unigram, bigram and trigram. A unigram's weight is its
log probability. A bigram's or trigram's weight is its gain over the next lower order, or zero if it is unseen.
Unigram and bigram weights also include their backoff as the context of the next word. After the vocabulary lookup,
a single join, sharded on the last two words, therefore yields a document's full log probability.
Nearly all weights are distinct, so each shard stores the few values they derive from and the join computes them.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.hashing import hash_to_unit_interval
from tillflow.llm.arrays import (
    GOLDEN_GAMMA,
    find_equal_runs,
    batch_by_size,
    sizes_to_offsets,
    sizes_to_group_ids,
    pack_runs,
    concat_ranges,
    mix64,
    unpack_run,
)
from tillflow.llm.rows import MAX_BROADCAST_ROWS, eager_shuffle_cleanup
from tillflow.llm.tasks import Batches, map_batches, iter_text_chunks
from tillflow.llm.words import Alphabet, Words
from tillflow.operators.skew import ensure_parallelism
from tillflow.scratch import (
    Materializer,
    materialize,
    new_scratch_path,
    temporary_tables,
)
from tillflow.session import shuffle_tasks

# Tokenise on whitespace. Case and punctuation are preserved because they help identify low-quality text.
_ALPHABET = Alphabet(r"\S", lowered=None)
_START, _END, _UNKNOWN, _FIRST_WORD = range(4)

_WORDS_PER_SHARD = 1_000_000
_WORDS_PER_BATCH = 700_000
_LOAD_SAMPLE = 0.02
# Log probabilities are quantised to integer multiples of this step so that sums are order-independent.
_QUANTISATION_STEP = 2.0**-24

# A packet holds integer columns for one task. Kinds are ordered so that model data sorts before occurrences.
_PACKET_SCHEMA = "task int, kind int, columns binary"
_TRIGRAMS, _PAIRS, _LOGS, _WORDS, _OCCURRENCES, _SCORES = range(6)
_BLOCK_SCHEMA = (
    "doc_id array<long>, n_words array<long>, places binary, words array<long>"
)
_ENCODED_SCHEMA = (
    "doc_id array<long>, n_words array<long>, log array<long>, numbers binary"
)
_SCORE_SCHEMA = "doc_id long, log long"
_SUCCESSOR_COUNT_COLUMNS = ("once", "twice", "thrice", "four_times", "more_often")
_WORD_STATISTICS = (*_SUCCESSOR_COUNT_COLUMNS, "total", "preceders")
_LOWER_ORDERS = ("unigram", "total", "backoff")


@dataclass(frozen=True)
class Model:
    """A trained model: the materialized (word, number, log) vocabulary and the `weights` packets of each shard."""

    vocabulary: DataFrame
    weights: DataFrame
    shards: int
    # Log weights of the start, end and unknown-word markers.
    marker_logs: tuple[int, ...]
    pair_discounts: np.ndarray
    # Vocabulary entries and lower-order statistics for word IDs below `MAX_BROADCAST_ROWS`.
    frequent_words: Broadcast
    frequent_orders: Broadcast


def train(corpus: DataFrame) -> Model:
    """Train a model on every trigram in the `text` column, without sampling or pruning.

    The vocabulary contains every word that occurs more than once, with no size limit. Singletons are used
    to model out-of-vocabulary words: they map to one unknown token and share its probability equally.
    Null and empty texts are ignored. An empty corpus gives a uniform distribution.
    """
    spark = corpus.sparkSession
    texts = ensure_parallelism(corpus.select("text")).withColumn(
        "doc_id", F.lit(0).cast("long")
    )

    def count_words(batches: Batches) -> Iterator[tuple]:
        hashes = (
            Words(chunk_texts, _ALPHABET).hashes.view(np.int64)
            for _, chunk_texts in iter_text_chunks(batches)
        )
        return (
            np.unique(group, return_counts=True) for group in _concat_in_batches(hashes)
        )

    with eager_shuffle_cleanup(spark), temporary_tables(spark) as store:
        words = store(
            map_batches(texts, count_words, "word long, n long")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        n_known, n_unknown, n_tokens = words.selectExpr(
            "count_if(n > 1)", "count_if(n = 1)", "zeroifnull(sum(n))"
        ).first()
        shards = max(shuffle_tasks(spark), math.ceil(n_tokens / _WORDS_PER_SHARD))
        word_ids = store(
            words.where("n > 1").select("word", _assign_word_id(shards).alias("number"))
        )

        count_shards = _build_count_shards(texts, word_ids, shards)
        statistics = store(_compute_word_statistics(count_shards, shards))
        lower_orders, discounts = _compute_lower_orders(statistics, n_known, n_unknown)
        weights = count_shards.union(
            materialize(_shard_rare_lower_orders(count_shards, lower_orders))
        )
        frequent_orders = _encode_lower_orders(
            lower_orders.where(_is_frequent("word")).toArrow()
        )

        logs = lower_orders.selectExpr("word AS number", "log")
        marker_logs = tuple(
            log
            for _, log in sorted(logs.where(F.col("number") < _FIRST_WORD).collect())
        )
        vocabulary = materialize(word_ids.join(logs.hint("merge"), "number"))
    broadcasts = _broadcast_frequent_words(vocabulary), spark.sparkContext.broadcast(
        frequent_orders
    )
    return Model(vocabulary, weights, shards, marker_logs, discounts, *broadcasts)


def perplexities(documents: DataFrame, model: Model, passes: int = 4) -> DataFrame:
    """Return (doc_id, n_words, perplexity) for each ID whose text has words. Rows sharing an ID are scored together.

    The end marker is predicted like a word. Documents are encoded, and shards are joined, in `passes` sequential
    groups so that only one group's shuffle files are on disk at a time. Encoded documents can be larger than
    the model, so half of the groups are scored and deleted before the rest are encoded.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text").where(
        "doc_id IS NOT NULL"
    )
    scratch_path = new_scratch_path(spark)
    encoding_args = model.vocabulary, model.frequent_words, model.marker_logs
    with eager_shuffle_cleanup(spark):
        splits = _splits(texts, model)
        for group_ids in _split_range(passes, 2):
            with temporary_tables(spark) as store:
                groups = (
                    ensure_parallelism(
                        texts.where(F.pmod(F.xxhash64("doc_id"), passes) == group_id)
                    )
                    for group_id in group_ids
                )
                encoded = reduce(
                    DataFrame.union,
                    [_numbered(group, *encoding_args, store) for group in groups],
                )
                encoded.select(
                    F.inline(F.arrays_zip("doc_id", "n_words", "log"))
                ).write.parquet(scratch_path, mode="append")
                for shard_range in _split_range(model.shards, passes):
                    _join_log_weights(
                        encoded, model, splits, shard_range
                    ).write.parquet(scratch_path, mode="append")
    partial_scores = spark.read.schema(f"{_SCORE_SCHEMA}, n_words long").parquet(
        scratch_path
    )
    perplexity = F.exp(
        -F.sum("log") / F.sum(F.col("n_words") + 1) * _QUANTISATION_STEP
    ).alias("perplexity")
    return partial_scores.groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), perplexity
    )


class _TaskAssignment:
    """Shard-to-task mapping for a salted join. Shard `s` gets `splits[s]` tasks and is skipped if that is zero."""

    def __init__(self, splits: np.ndarray):
        self._splits = splits
        self._firsts = sizes_to_offsets(splits)
        self.count = int(splits.sum())

    def copies_of(self, packets: DataFrame) -> DataFrame:
        """Replicate each stored packet to every task assigned to its shard."""
        tasks = pa.table(
            {
                "shard": sizes_to_group_ids(self._splits),
                "task": np.arange(self.count, dtype=np.int32),
            }
        )
        shard_tasks = F.broadcast(packets.sparkSession.createDataFrame(tasks))
        return (
            packets.withColumnRenamed("task", "shard")
            .join(shard_tasks, "shard")
            .select(*packets.columns)
        )

    def one_of(
        self, bigram_keys: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys whose shard has tasks, and the task that each key's salt selects."""
        shards = _hash_to_shard(bigram_keys, len(self._splits))
        indices = np.flatnonzero((self._splits > 0)[shards])
        return indices, self._firsts[shards[indices]] + _hash_to_shard(
            salts[indices], self._splits[shards[indices]]
        )


class _LookupTable:
    """Maps the word IDs in the leading columns to the value in the last column. Missing keys return zero."""

    def __init__(self, columns: np.ndarray):
        self._index = pd.Index(_keys(columns[:-1]))
        self._values = np.append(columns[-1], 0)

    def __getitem__(self, word_ids: np.ndarray) -> np.ndarray:
        return self._values[self._index.get_indexer(_keys(word_ids))]


def _split_range(count: int, n_parts: int) -> list[range]:
    """Split `range(count)` into at most `n_parts` non-empty ranges."""
    bounds = (count * part // n_parts for part in range(n_parts + 1))
    return [range(start, stop) for start, stop in pairwise(bounds) if start < stop]


def _assign_word_id(shards: int) -> Column:
    """Assign unique IDs in roughly descending frequency order by ranking within hash buckets and interleaving them."""
    n_buckets = 16 * shards
    bucket = F.pmod("word", F.lit(n_buckets))
    rank = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(F.desc("n"), "word"))
        .cast("long")
    )
    return _FIRST_WORD + (rank - 1) * n_buckets + bucket


def _is_frequent(id_column: str) -> Column:
    return F.col(id_column) < MAX_BROADCAST_ROWS


def _broadcast_frequent_words(vocabulary: DataFrame) -> Broadcast:
    """Broadcast the frequent words. Nearly every block contains them, so a join would shuffle each once per block."""
    frequent = vocabulary.where(_is_frequent("number")).toArrow().sort_by("number")
    return vocabulary.sparkSession.sparkContext.broadcast(
        frequent.to_pandas().set_index("word")
    )


def _numbered(
    texts: DataFrame,
    vocabulary: DataFrame,
    frequent: Broadcast,
    marker_logs: tuple[int, ...],
    store: Materializer,
) -> DataFrame:
    """Encode texts as blocks of word IDs (`numbers`), with the sum of the unigram weights of each text."""

    def tokenise(batches: Batches) -> Iterator[tuple]:
        for chunk, chunk_texts in iter_text_chunks(batches):
            words = Words(chunk_texts, _ALPHABET)
            has_words = words.counts > 0
            if has_words.any():
                yield chunk["doc_id"].to_numpy()[has_words], words.counts[
                    has_words
                ], words.hashes.view(np.int64)

    def build_blocks(batches: Batches) -> Iterator[tuple]:
        for parts in batch_by_size(
            tokenise(batches), lambda part: len(part[2]), _WORDS_PER_BATCH
        ):
            doc_ids, sizes, hashes = map(np.concatenate, zip(*parts))
            indices = frequent.value.index.get_indexer(hashes)
            rare_positions = np.flatnonzero(indices < 0)
            rare_codes, rare_words = pd.factorize(hashes[rare_positions])
            indices[rare_positions] = len(frequent.value) + rare_codes
            yield [doc_ids], [sizes], pack_runs(indices[None]), [rare_words]

    def encode_blocks(batches: Batches) -> Iterator[tuple]:
        for block in _iter_rows(batches):
            (indices,), sizes = (
                unpack_run(block["places"].as_py()),
                block["n_words"].values.to_numpy(),
            )
            logs = np.append(
                frequent.value["log"],
                _get_lookup_column(block, "log", marker_logs[_UNKNOWN]),
            )[indices]
            word_ids = np.append(
                frequent.value["number"], _get_lookup_column(block, "number", _UNKNOWN)
            )[indices]
            text_logs = (
                np.add.reduceat(logs, sizes_to_offsets(sizes)[:-1])
                + marker_logs[_START]
                + marker_logs[_END]
            )
            yield [block["doc_id"].values.to_numpy()], [sizes], [text_logs], pack_runs(
                word_ids[None]
            )

    with temporary_tables(texts.sparkSession) as store_blocks:
        blocks = store_blocks(
            map_batches(texts, build_blocks, _BLOCK_SCHEMA).withColumn(
                "block", F.monotonically_increasing_id()
            )
        )
        joined = _lookup_block_words(blocks, vocabulary.where(~_is_frequent("number")))
        return store(map_batches(joined, encode_blocks, _ENCODED_SCHEMA))


def _lookup_block_words(blocks: DataFrame, table: DataFrame) -> DataFrame:
    """Replace each materialized block's distinct `words` with their count, and add their matches in `table` as `found`.

    Spark assumes arrays are short, so without the merge hints it could broadcast an arbitrarily large join side.
    """
    block_words = blocks.select("block", F.posexplode("words").alias("place", "word"))
    entries = F.collect_list(F.struct("place", *table.drop("word").columns)).alias(
        "found"
    )
    matches = (
        block_words.join(table.hint("merge"), "word").groupBy("block").agg(entries)
    )
    return blocks.withColumn("words", F.size("words")).join(
        matches.hint("merge"), "block", "left"
    )


def _get_lookup_column(block: pa.StructScalar, name: str, default: float) -> np.ndarray:
    """Return one lookup column in the order of the block's words, using `default` for unmatched words."""
    values = np.full(block["words"].as_py(), default)
    if block["found"].is_valid:
        entries = block["found"].values
        values[entries.field("place").to_numpy()] = entries.field(name).to_numpy()
    return values


def _extract_trigrams(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's trigrams as their document IDs and three columns of word IDs.

    Each text is padded with two start markers and an end marker, and one trigram ends at every position.
    Trigrams ending in a start marker overlap the previous text. They are never counted, so they contribute
    only the backoff weight of the two start markers.
    """
    sizes = block["n_words"].values.to_numpy()
    bounds = 2 + sizes_to_offsets(sizes + 3)
    padded = np.full(bounds[-1], _START)
    padded[concat_ranges(bounds[:-1] + 2, sizes)] = unpack_run(
        block["numbers"].as_py()
    )[0]
    padded[bounds - 1] = _END
    return (
        np.repeat(block["doc_id"].values.to_numpy(), sizes + 3),
        sliding_window_view(padded, 3).T,
    )


def _estimate_discounts(counts_of_counts: Iterable[int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+, falling back to half the count if undefined or out of range."""
    n = np.array([0, *counts_of_counts], float)
    counts = np.arange(4)
    with np.errstate(divide="ignore", invalid="ignore"):
        estimates = counts - (counts + 1) * n[1] / (n[1] + 2 * n[2]) * n[1:] / n[:-1]
    return np.where((estimates > 0) & (estimates < counts), estimates, counts / 2)


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5]


def _build_count_shards(
    texts: DataFrame, word_ids: DataFrame, shards: int
) -> DataFrame:
    """Count trigrams sharded by their first two words, then store them resharded by their last two.

    The shuffle between the two layouts uses as much disk as both combined, so half the shards are built at a time.
    """

    def emit_partial_counts(batches: Batches) -> Iterator[tuple]:
        for _, trigrams in map(_extract_trigrams, _iter_rows(batches)):
            counts = _count_by_key(trigrams.compress(trigrams[2] != _START, axis=1))
            yield _encode_packets(
                _TRIGRAMS, _hash_to_shard(_keys(counts[:2]), shards), counts
            )

    def merge_counts(batches: Batches) -> Iterator[tuple]:
        for counts in _add_up(batches):
            yield *_encode_packet(_TRIGRAMS, 0, counts), *_counts_of_counts(counts[3])[
                :, None
            ]

    spark = texts.sparkSession
    vocabulary = word_ids.withColumn("log", F.lit(0))
    with temporary_tables(spark) as store_counts:
        with temporary_tables(spark) as store_encoded:
            encoded = _numbered(
                texts,
                vocabulary,
                _broadcast_frequent_words(vocabulary),
                (0, 0, 0),
                store_encoded,
            )
            partial_counts = map_batches(
                encoded, emit_partial_counts, _PACKET_SCHEMA
            ).repartitionById(shards, "task")
            counts = store_counts(
                map_batches(
                    partial_counts,
                    merge_counts,
                    f"{_PACKET_SCHEMA}, n1 long, n2 long, n3 long, n4 long",
                )
            )
        discounts = _estimate_discounts(
            counts.groupBy().sum("n1", "n2", "n3", "n4").fillna(0).first()
        )
        scratch_path = new_scratch_path(spark)
        for shard_range in _split_range(shards, 2):
            boosts = map_batches(
                counts,
                partial(_emit_boost_packets, discounts, shards, shard_range),
                _PACKET_SCHEMA,
            )
            assembled = map_batches(
                boosts.repartitionById(len(shard_range), "task"),
                _assemble_shard,
                _PACKET_SCHEMA,
            )
            assembled.write.parquet(scratch_path, mode="append")
    return spark.read.schema(_PACKET_SCHEMA).parquet(scratch_path)


def _emit_boost_packets(
    discounts: np.ndarray, shards: int, wanted: range, batches: Batches
) -> Iterator[tuple]:
    """Convert counts to log boosts and backoffs, where P(w | u v) = backoff(u v) * (boost(u v w) + P(w | v))."""
    for trigrams in map(_decode_packet, _iter_rows(batches)):
        counts = trigrams[3]
        starts = _find_run_starts(trigrams[:2])
        applied_discounts = discounts[np.minimum(counts, 3)]
        discount_mass = np.add.reduceat(applied_discounts, starts)
        backoffs = np.vstack(
            [
                trigrams[:2].take(starts, axis=1),
                _quantise_log(discount_mass / np.add.reduceat(counts, starts)),
            ]
        )
        trigrams[3] = _quantise_log(
            (counts - applied_discounts)
            / np.repeat(discount_mass, np.diff(starts, append=len(counts)))
        )
        for kind, columns in ((_TRIGRAMS, trigrams), (_PAIRS, backoffs)):
            shard_ids = _hash_to_shard(_keys(columns[-3:-1]), shards)
            in_range = (shard_ids >= wanted.start) & (shard_ids < wanted.stop)
            yield _encode_packets(
                kind, shard_ids[in_range], columns.compress(in_range, axis=1)
            )


def _assemble_shard(batches: Batches) -> Iterator[tuple]:
    """Build each shard's bigram table (v, w, count, backoff) and trigram table (index of bigram v w, u, boost).

    Backoffs and boosts are dictionary-encoded as indices into the shard's distinct log values, most common first.
    """
    for shard, packets in groupby(
        _iter_rows(batches), lambda parcel: parcel["task"].as_py()
    ):
        by_kind = _decode_packets_by_kind(packets, {_TRIGRAMS: 4, _PAIRS: 3})
        boosts = by_kind.pop(_TRIGRAMS)
        backoffs = by_kind.pop(_PAIRS)
        # Continuation counts: a bigram is counted once per distinct preceding word.
        counts = np.insert(_count_by_key(boosts[1:3]), 3, 0, axis=0)
        bigrams = _sum_by_key(
            np.hstack([counts, np.insert(backoffs, 2, 0, axis=0)]), amounts=2
        )
        order = _argsort_columns(boosts[[1, 2, 0]])
        trigrams = np.array(
            [
                np.repeat(np.arange(bigrams.shape[1]), bigrams[2]),
                boosts[0][order],
                boosts[3][order],
            ]
        )
        logs = pd.Series(np.append(bigrams[3], trigrams[2])).value_counts().index
        bigrams[3], trigrams[2] = logs.get_indexer(bigrams[3]), logs.get_indexer(
            trigrams[2]
        )
        for kind, columns in (
            (_TRIGRAMS, trigrams),
            (_PAIRS, bigrams),
            (_LOGS, logs.to_numpy()[None]),
        ):
            yield _encode_packet(kind, shard, columns)


def _compute_word_statistics(count_shards: DataFrame, shards: int) -> DataFrame:
    """Aggregate bigram statistics per word, including markers.

    Each word gets the counts of counts and total count of the bigrams it starts, and the number of bigrams it ends.
    """

    def emit_partial_stats(batches: Batches) -> Iterator[tuple]:
        for bigrams in map(_decode_packet, _iter_rows(batches)):
            bigrams = bigrams.compress(bigrams[2] > 0, axis=1)
            codes, words = pd.factorize(bigrams[:2].ravel(), sort=True)
            (first_codes, second_codes), counts = np.split(codes, 2), bigrams[2]
            successors = np.bincount(
                (np.minimum(counts, 5) - 1) * len(words) + first_codes,
                minlength=5 * len(words),
            )
            totals = np.bincount(first_codes, counts, len(words)).astype(np.int64)
            columns = np.array(
                [
                    words,
                    *np.split(successors, 5),
                    totals,
                    np.bincount(second_codes, minlength=len(words)),
                ]
            )
            yield _encode_packets(_WORDS, _hash_to_shard(words, shards), columns)

    partial_stats = map_batches(
        count_shards.where(F.col("kind") == _PAIRS), emit_partial_stats, _PACKET_SCHEMA
    ).repartitionById(shards, "task")
    schema = ", ".join(f"{name} long" for name in ("word", *_WORD_STATISTICS))
    word_stats = map_batches(
        partial_stats, partial(_add_up, amounts=len(_WORD_STATISTICS)), schema
    )
    markers = count_shards.sparkSession.range(_FIRST_WORD, numPartitions=1).toDF("word")
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in _WORD_STATISTICS)
    return (
        word_stats.unionByName(markers, allowMissingColumns=True)
        .groupBy("word")
        .agg(*sums)
    )


def _compute_lower_orders(
    statistics: DataFrame, n_known: int, n_unknown: int
) -> tuple[DataFrame, np.ndarray]:
    """Return (word, unigram, total, backoff, log) rows and the bigram discounts.

    `total` and `backoff` refer to the bigrams that start with the word.
    """
    word = F.col("word")
    total = F.col("total")
    predecessors = F.col("preceders")
    counts_of_counts = [
        F.count_if(F.least(predecessors, F.lit(5)) == count) for count in range(1, 6)
    ]
    totals = [
        F.zeroifnull(F.sum(name)) for name in ("preceders", *_SUCCESSOR_COUNT_COLUMNS)
    ]
    n_bigrams, *sums = statistics.agg(*totals, *counts_of_counts).first()
    discounts = _estimate_discounts(sums[:4])
    word_discounts = _estimate_discounts(sums[5:9])
    classes = [1, 2, 3, 3, 3]

    uniform_term = (
        float(word_discounts[classes] @ sums[5:]) / n_bigrams if n_bigrams else 1.0
    ) / (n_known + 2)
    discounted_count = predecessors - F.get(
        F.lit(word_discounts.tolist()), F.least(predecessors, F.lit(3)).cast("int")
    )
    unigram = discounted_count / max(n_bigrams, 1) + uniform_term
    discount_mass = sum(
        F.col(name) * discount
        for name, discount in zip(_SUCCESSOR_COUNT_COLUMNS, discounts[classes].tolist())
    )
    backoff = F.when(total > 0, discount_mass / total).otherwise(1.0)
    word_prob = (
        F.when(word == _START, 1.0)
        .when(word == _UNKNOWN, unigram / max(n_unknown, 1))
        .otherwise(unigram)
    )
    log = F.rint(F.log(word_prob * backoff) / _QUANTISATION_STEP).cast("long")
    columns = {"unigram": unigram, "total": total, "backoff": backoff, "log": log}
    return statistics.withColumns(columns).select("word", *columns), discounts


def _shard_rare_lower_orders(
    count_shards: DataFrame, lower_orders: DataFrame
) -> DataFrame:
    """Build packets of lower-order statistics for each shard's non-broadcast words."""
    first_rare_id = MAX_BROADCAST_ROWS

    def emit_rare_words(batches: Batches) -> Iterator[tuple]:
        for packet in _iter_rows(batches):
            word_ids = _decode_packet(packet)[:2].ravel()
            rare_ids = pd.unique(word_ids[word_ids >= first_rare_id])
            yield np.full(len(rare_ids), packet["task"].as_py()), rare_ids

    def emit_word_packets(batches: Batches) -> Iterator[tuple]:
        parts = (
            np.vstack([batch["task"].to_numpy(), _encode_lower_orders(batch)])
            for batch in batches
        )
        return (
            _encode_packets(_WORDS, columns[0], columns[1:])
            for columns in _concat_in_batches(parts)
        )

    rare_words = map_batches(
        count_shards.where(F.col("kind") == _PAIRS),
        emit_rare_words,
        "task int, word long",
    )
    joined = rare_words.join(
        lower_orders.where(~_is_frequent("word")).drop("log").hint("merge"), "word"
    )
    return map_batches(
        joined.repartition("task").sortWithinPartitions("task", "word"),
        emit_word_packets,
        _PACKET_SCHEMA,
    )


def _encode_lower_orders(lower_orders: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack word IDs with their lower-order statistics, reinterpreting the float bits as int64."""
    values = np.array([lower_orders[name].to_numpy() for name in _LOWER_ORDERS], float)
    return np.vstack([lower_orders["word"].to_numpy(), values.view(np.int64)])


def _compute_shard_weights(
    discounts: np.ndarray, frequent: Broadcast, shard: Mapping[int, np.ndarray]
) -> tuple[_LookupTable, _LookupTable]:
    """Return lookup tables of a shard's trigram and bigram weights."""
    (bigram_indices, predecessors, boosts), bigrams, (logs,) = (
        shard[_TRIGRAMS],
        shard[_PAIRS],
        shard[_LOGS],
    )
    lower_orders = np.hstack([frequent.value, shard[_WORDS]])
    unigram, total, backoff = lower_orders[1:].view(float)
    first_indices, second_indices = map(
        pd.Index(lower_orders[0]).get_indexer, bigrams[:2]
    )
    backoff_probs = backoff[first_indices] * unigram[second_indices]
    bigram_probs = (
        backoff_probs
        + (bigrams[2] - discounts[np.minimum(bigrams[2], 3)]) / total[first_indices]
    )
    gains = _quantise_log(
        1 + np.exp(logs * _QUANTISATION_STEP)[boosts] / bigram_probs[bigram_indices]
    )
    trigram_weights = _LookupTable(
        np.vstack([predecessors, bigrams[:2].take(bigram_indices, axis=1), gains])
    )
    return trigram_weights, _LookupTable(
        np.vstack(
            [
                bigrams[:2],
                _quantise_log(bigram_probs / backoff_probs) + logs[bigrams[3]],
            ]
        )
    )


def _splits(texts: DataFrame, model: Model) -> np.ndarray:
    """Choose the number of tasks per shard from its sampled load. This mitigates skew and never affects results."""
    shards = model.shards

    def count_load(batches: Batches) -> Iterator[tuple]:
        bigram_keys = (
            _keys(trigrams[1:])
            for _, trigrams in map(_extract_trigrams, _iter_rows(batches))
        )
        return (
            np.unique(_hash_to_shard(block_keys, shards), return_counts=True)
            for block_keys in bigram_keys
        )

    with temporary_tables(texts.sparkSession) as store:
        sample = texts.where(hash_to_unit_interval("doc_id") < _LOAD_SAMPLE)
        encoded = _numbered(
            sample, model.vocabulary, model.frequent_words, model.marker_logs, store
        )
        counts = (
            map_batches(encoded, count_load, "shard long, n long")
            .groupBy("shard")
            .sum("n")
            .toArrow()
        )
    loads = np.bincount(counts[0].to_numpy(), counts[1].to_numpy(), shards) + 1
    return np.maximum(np.rint(loads / loads.mean()), 1).astype(np.int64)


def _join_log_weights(
    encoded: DataFrame, model: Model, splits: np.ndarray, shards: range
) -> DataFrame:
    """Return (doc_id, log), summing the weights of each document's bigrams and trigrams that belong to `shards`."""
    tasks = _TaskAssignment(
        np.where(np.isin(np.arange(model.shards), shards), splits, 0)
    )
    weights = tasks.copies_of(
        model.weights.where(F.col("task").between(shards[0], shards[-1]))
    )
    occurrences = map_batches(
        encoded, partial(_emit_occurrence_packets, tasks), _PACKET_SCHEMA
    )
    joined = (
        weights.union(occurrences)
        .repartitionById(tasks.count, "task")
        .sortWithinPartitions("kind")
    )
    compute_weights = partial(
        _compute_shard_weights, model.pair_discounts, model.frequent_orders
    )
    partial_scores = map_batches(
        joined,
        partial(_emit_score_packets, compute_weights, tasks.count),
        _PACKET_SCHEMA,
    )
    return map_batches(
        partial_scores.repartitionById(tasks.count, "task"), _add_up, _SCORE_SCHEMA
    )


def _emit_occurrence_packets(
    tasks: _TaskAssignment, batches: Batches
) -> Iterator[tuple]:
    """Yield packets of trigram occurrences with their document IDs."""
    for doc_ids, trigrams in map(_extract_trigrams, _iter_rows(batches)):
        indices, task_ids = tasks.one_of(_keys(trigrams[1:]), doc_ids)
        yield _encode_packets(
            _OCCURRENCES,
            task_ids,
            np.array([column[indices] for column in (doc_ids, *trigrams)]),
        )


def _emit_score_packets(
    weigh: Callable, tasks: int, batches: Batches
) -> Iterator[tuple]:
    """Emit partial scores as packets rather than rows, because a document has one in nearly every shard."""
    return (
        _encode_packets(_SCORES, _hash_to_shard(scores[0], tasks), scores)
        for scores in _concat_in_batches(_score_shard(weigh, batches))
    )


def _score_shard(weigh: Callable, batches: Batches) -> Iterator[np.ndarray]:
    """Compute one shard's weights, then stream its occurrences, yielding document IDs and partial log scores."""
    trigram_weights = bigram_weights = _LookupTable(np.zeros((2, 0), np.int64))
    for is_model, packets in groupby(
        _iter_rows(batches), lambda parcel: parcel["kind"].as_py() != _OCCURRENCES
    ):
        if is_model:
            trigram_weights, bigram_weights = weigh(
                _decode_packets_by_kind(
                    packets, {_TRIGRAMS: 3, _PAIRS: 4, _LOGS: 1, _WORDS: 4}
                )
            )
            continue
        for occurrences in _concat_in_batches(map(_decode_packet, packets), 100_000):
            logs = trigram_weights[occurrences[1:]] + bigram_weights[occurrences[2:]]
            starts, _ = find_equal_runs(occurrences[0])
            yield np.array([occurrences[0, starts], np.add.reduceat(logs, starts)])


def _add_up(batches: Batches, amounts: int = 1) -> Iterator[np.ndarray]:
    """Aggregate all of a task's packets with `_sum_by_key`. Yield nothing if there are none."""
    sums = []
    for columns in _concat_in_batches(map(_decode_packet, _iter_rows(batches))):
        sums = [_sum_by_key(np.hstack([*sums, columns]), amounts)]
    yield from sums


def _sum_by_key(columns: np.ndarray, amounts: int = 1) -> np.ndarray:
    """Sum the last `amounts` columns, grouped and sorted by the remaining columns."""
    columns = columns.take(_argsort_columns(columns[:-amounts]), axis=1)
    starts = _find_run_starts(columns[:-amounts])
    sums = columns.take(starts, axis=1)
    sums[-amounts:] = np.add.reduceat(columns[-amounts:], starts, axis=1)
    return sums


def _argsort_columns(columns: np.ndarray) -> np.ndarray:
    """Return sort indices for one column or several word ID columns. A composite key sorts several times faster."""
    keys = columns[0]
    for column in columns[1:]:
        bits = int(column.max(initial=0)).bit_length()
        if int(keys.max(initial=0)).bit_length() + bits > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys << bits | column
    return np.argsort(keys)


def _count_by_key(word_ids: np.ndarray) -> np.ndarray:
    return _sum_by_key(np.vstack([word_ids, np.ones_like(word_ids[0])]))


def _find_run_starts(columns: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(columns.shape[1], bool)
    is_run_start[1:] = (columns[:, 1:] != columns[:, :-1]).any(axis=0)
    return np.flatnonzero(is_run_start)


def _quantise_log(values: np.ndarray) -> np.ndarray:
    return np.rint(np.log(values) / _QUANTISATION_STEP).astype(np.int64)


def _encode_packets(kind: int, tasks: np.ndarray, columns: np.ndarray) -> tuple:
    """Encode one packet per task. The first column is mostly increasing, so it is delta-encoded."""
    order = np.argsort(
        tasks.astype(np.min_scalar_type(tasks.max(initial=0))), kind="stable"
    )
    starts, _ = find_equal_runs(tasks[order])
    columns = columns.take(order, axis=1)
    base_values = columns[0, starts]
    columns[0, 1:] = np.diff(columns[0])
    columns[0, starts] = base_values
    return tasks[order[starts]], [kind] * len(starts), pack_runs(columns, starts)


def _encode_packet(kind: int, task: int, columns: np.ndarray) -> tuple:
    return _encode_packets(kind, np.full(columns.shape[1], task), columns)


def _decode_packet(parcel: pa.StructScalar) -> np.ndarray:
    columns = unpack_run(parcel["columns"].as_py())
    np.cumsum(columns[0], out=columns[0])
    return columns


def _decode_packets_by_kind(
    packets: Iterable[pa.StructScalar], widths: Mapping[int, int]
) -> dict[int, np.ndarray]:
    """Decode and concatenate packets by kind. `widths` maps each kind to its number of columns."""
    parts = {kind: [np.zeros((width, 0), np.int64)] for kind, width in widths.items()}
    for packet in packets:
        parts[packet["kind"].as_py()].append(_decode_packet(packet))
    return {kind: np.hstack(parts.pop(kind)) for kind in widths}


def _iter_rows(batches: Batches) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _concat_in_batches(
    arrays: Iterable[np.ndarray], batch_size: int = _WORDS_PER_BATCH
) -> Iterator[np.ndarray]:
    return map(
        np.hstack, batch_by_size(arrays, lambda array: array.shape[-1], batch_size)
    )


def _keys(word_ids: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash key for each bigram or trigram of word IDs."""
    return reduce(
        lambda keys, column: mix64(keys + GOLDEN_GAMMA) + column,
        word_ids.view(np.uint64),
    ).view(np.int64)


def _hash_to_shard(keys: np.ndarray, shards: np.ndarray | int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) >> 33).view(np.int64) * shards >> 31
