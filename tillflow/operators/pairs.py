"""Exact co-occurrence counts without quadratic cost on the largest baskets.

Pairs in small baskets are enumerated directly, at a bounded cost per row. Large baskets are prefix-filtered
(Chaudhuri, Ganti and Kaushik, ICDE 2006): if a pair must occur in `n` baskets, each item can be excluded
from its `n - 1` largest and the pair is still generated from the smallest basket containing both items.
The excluded baskets are then only probed for candidate pairs found elsewhere. A basket containing the
whole catalog is the largest basket of every item, so it generates no candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.skew import lookup_join, split_large_groups
from tillflow.scratch import materialize
from tillflow.session import shuffle_tasks

PAIR_COLUMNS = ["item_a", "item_b"]
MAX_SMALL_BASKET_SIZE = 512
TILE_ITEMS = 256


def frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    max_small_size: int = MAX_SMALL_BASKET_SIZE,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return pairs `item_a` < `item_b` that occur in at least `min_support` baskets, with the count in `baskets`.

    `basket_items` holds non-null (basket, item) rows and is read twice. Duplicate rows are ignored.
    `max_small_size` and `tile_items` only affect the execution strategy, never the result.
    """
    small, large = split_large_groups(
        _drop_infrequent_items(basket_items, min_support), "basket", max_small_size
    )
    small_pairs = _pairs_of_small_baskets(small)
    if large is None:
        return _add_up(small_pairs).filter(F.col("baskets") >= min_support)

    large = materialize(
        _mark_largest_baskets(materialize(large.distinct()), min_support - 1)
    )
    candidates = materialize(
        _add_up(
            small_pairs.unionByName(
                _pairs_by_tile(large.filter("NOT sits_out"), tile_items)
            )
        )
    )
    all_occurrences = candidates.unionByName(_missed_occurrences(candidates, large))
    return _add_up(all_occurrences).filter(F.col("baskets") >= min_support)


def _drop_infrequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Drop items with fewer than `min_support` rows, since they cannot be part of a frequent pair."""
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_support)
    )
    return materialize(
        lookup_join(
            basket_items.select("basket", "item"), frequent_items, "item", "semi"
        )
    )


def _add_up(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(*PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))


def _pairs_of_small_baskets(basket_items: DataFrame) -> DataFrame:
    return (
        basket_items.groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .selectExpr("items", "posexplode(items) AS (position, item_a)")
        .selectExpr(
            "item_a",
            "explode(slice(items, position + 2, size(items))) AS item_b",
            "1L AS baskets",
        )
    )


def _with_basket_size(basket_items: DataFrame) -> DataFrame:
    return lookup_join(
        basket_items,
        basket_items.groupBy("basket").agg(F.count("*").alias("size")),
        "basket",
    )


def _mark_largest_baskets(basket_items: DataFrame, baskets_per_item: int) -> DataFrame:
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    largest_baskets = (
        _with_basket_size(basket_items)
        .select("basket", "item", F.row_number().over(largest_first).alias("place"))
        .filter(F.col("place") <= baskets_per_item)
    )
    return basket_items.join(largest_baskets, ["basket", "item"], "left").selectExpr(
        "basket", "item", "place IS NOT NULL AS sits_out"
    )


def _pairs_by_tile(basket_items: DataFrame, tile_items: int) -> DataFrame:
    """Generate item pairs by splitting baskets into tiles and distributing the tile pairs across tasks."""
    tiles = (
        _with_basket_size(basket_items)
        .withColumn("tiles", F.ceil(F.col("size") / tile_items))
        .groupBy("basket", "tiles", F.pmod(F.xxhash64("item"), "tiles").alias("tile"))
        .agg(F.collect_list("item").alias("items"))
    )
    lower_tiles = tiles.selectExpr(
        "basket", "tile AS low", "explode(sequence(tile, tiles - 1)) AS high", "items"
    )
    upper_tiles = tiles.selectExpr(
        "basket",
        "explode(sequence(0L, tile)) AS low",
        "tile AS high",
        "items AS others",
    )
    # The tiles are small but explode into many rows, so their partitions must not be coalesced.
    num_partitions = shuffle_tasks(basket_items.sparkSession)
    return (
        lower_tiles.join(upper_tiles, ["basket", "low", "high"])
        .repartition(num_partitions, "basket", "low", "high")
        .selectExpr("low < high AS apart", "explode(items) AS item", "others")
        .selectExpr("apart", "item", "explode(others) AS other")
        .filter("apart OR item < other")
        .selectExpr(
            "least(item, other) AS item_a",
            "greatest(item, other) AS item_b",
            "1L AS baskets",
        )
    )


def _missed_occurrences(pairs: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Return one row per pair and basket containing both items, where prefix filtering excluded at least one."""
    excluded_baskets = (
        large_baskets.filter("sits_out")
        .groupBy("item")
        .agg(F.collect_list("basket").alias("sat_out"))
    )
    for item_col in PAIR_COLUMNS:
        pairs = lookup_join(
            pairs,
            excluded_baskets.toDF(item_col, f"{item_col}_sat_out"),
            item_col,
            "inner",
        )
    probes = pairs.select(
        *PAIR_COLUMNS,
        F.explode(F.array_union("item_a_sat_out", "item_b_sat_out")).alias("basket"),
    )
    for item_col in PAIR_COLUMNS:
        probes = probes.join(
            large_baskets.select("basket", F.col("item").alias(item_col)),
            ["basket", item_col],
            "semi",
        )
    return probes.selectExpr(*PAIR_COLUMNS, "1L AS baskets")
