"""Market basket analysis. A basket is the set of distinct products in one order, with no size limit."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.graph import pagerank
from tillflow.operators.pairs import PAIR_COLUMNS, frequent_pairs
from tillflow.operators.skew import lookup_join
from tillflow.scratch import materialize
from tillflow.session import shuffle_tasks


def get_basket_items(items: DataFrame) -> DataFrame:
    """Return (basket, item) rows with non-null order and product IDs. A product may repeat within a basket."""
    return items.select("order_id", "product_id").toDF("basket", "item").dropna()


def bought_together(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets, with lift and confidence in both directions."""
    basket_items = get_basket_items(items)
    item_support = basket_items.groupBy("item").agg(F.count_distinct("basket"))
    total_baskets = basket_items.select(F.count_distinct("basket")).scalar()
    pairs = frequent_pairs(basket_items, min_baskets)
    for item_col in PAIR_COLUMNS:
        pairs = lookup_join(
            pairs, item_support.toDF(item_col, f"{item_col}_baskets"), item_col
        )
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("baskets").alias("pair_baskets"),
        F.expr("baskets / item_a_baskets AS confidence_a_to_b"),
        F.expr("baskets / item_b_baskets AS confidence_b_to_a"),
        (
            F.expr("double(baskets)")
            * total_baskets
            / F.expr("double(item_a_baskets) * item_b_baskets")
        ).alias("lift"),
    )


def product_centrality(
    items: DataFrame, min_baskets: int = 2, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the product co-purchase graph, with edges weighted by shared basket count."""
    edges = frequent_pairs(get_basket_items(items), min_baskets)
    return pagerank(edges, iterations, damping).withColumnRenamed("node", "product_id")


def bundle_candidates(
    items: DataFrame, min_support: Fraction = Fraction(1, 1000), min_baskets: int = 5
) -> DataFrame:
    """Return all frequent itemsets that meet both the `min_support` fraction and the `min_baskets` count.

    Products with too few order lines are filtered out before baskets are aggregated. The number remaining is at most
    the mean lines per basket divided by `min_support`, which bounds even a basket containing the whole catalog.
    """
    basket_items = get_basket_items(items)
    total_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        lookup_join(basket_items, frequent_items, "item", "semi")
        .groupBy("basket")
        .agg(F.collect_set("item").alias("items"))
    )
    # FP-growth uses ceil(support * basket count); subtract 0.5 so floating-point error cannot raise the threshold.
    adjusted_support = (min_count - 0.5) / max(baskets.count(), min_count)
    model = FPGrowth(
        minSupport=adjusted_support, numPartitions=shuffle_tasks(items.sparkSession)
    ).fit(baskets)
    return model.freqItemsets.select(
        F.array_join(F.sort_array("items"), ",").alias("itemset"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("basket_count"),
        F.try_divide("freq", F.lit(total_baskets)).alias("support"),
    )
