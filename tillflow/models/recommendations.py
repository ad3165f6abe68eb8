"""Recommendations for products that a customer has not yet purchased."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.analytics.baskets import get_basket_items
from tillflow.operators.cumulative import running_totals
from tillflow.operators.pairs import frequent_pairs
from tillflow.operators.skew import lookup_join, salted_lookup, ensure_parallelism
from tillflow.operators.unions import union_all
from tillflow.scratch import materialize
from tillflow.session import shuffle_tasks, shuffle_tasks_for_rows

_RANKS_PER_ROW = 1024
# Customers with more distinct purchased products than this have too many candidates for a single task.
_LARGE_CUSTOMER = 50_000
_SALTED_KEY = ["customer_id", "piece"]
# Confidences are stored as fixed-point integers with this scale, so their sums are order-independent.
_CONFIDENCE_SCALE = 2**24
_MAX_FALLBACK_RULES = 3


def recommend(
    items: DataFrame,
    orders: DataFrame,
    cut: date,
    list_length: int = 10,
    min_baskets: int = 2,
    min_confidence: float = 0.02,
) -> DataFrame:
    """Return the top unpurchased products, as of `cut`, for each customer with an earlier purchase.

    A product's score is its purchase share among the products the customer has not bought, plus its mean
    association rule confidence over the products they have bought. A rule A -> B requires the pair to occur
    in at least `min_baskets` baskets and account for at least `min_confidence` of A's co-occurrences.
    Products with no rules get weaker fallback rules pointing to the best sellers their buyers purchased.
    Rankings are exact for this score, but cost scales with purchases rather than customers times products.
    """
    past_orders = orders.filter(F.col("order_date") < cut).select(
        "order_id", "customer_id"
    )
    valid_lines = items.select("order_id", "product_id").dropna()
    lines = materialize(salted_lookup(valid_lines, past_orders, "order_id", "inner"))
    purchases = materialize(lines.select("customer_id", "product_id").distinct())
    popularity = _compute_popularity(purchases)
    customer_stats = materialize(
        salted_lookup(purchases, popularity, "product_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("owned"),
            F.expr("1 - sum(buyers) / first(purchases) AS lacking"),
            F.min("rank").alias("rank"),
        )
    )

    association_rules = materialize(
        _mine_association_rules(lines, min_baskets, min_confidence)
    )
    fallback_rules = _mine_fallback_rules(
        purchases, customer_stats, popularity, association_rules, min_confidence
    )
    rules = materialize(
        lookup_join(
            association_rules.unionByName(fallback_rules),
            popularity.select("product_id", "share"),
            "product_id",
        )
    )
    rule_candidates = salted_lookup(
        purchases.withColumnRenamed("product_id", "led_from"),
        rules,
        "led_from",
        "inner",
    )
    # A row with a null share marks a product as already purchased.
    candidate_dfs = [
        rule_candidates.select("customer_id", "product_id", "share", "confidence"),
        _get_popular_candidates(customer_stats, popularity, list_length).withColumn(
            "confidence", F.lit(0)
        ),
        purchases.withColumns({"share": F.lit(None), "confidence": F.lit(0)}),
    ]
    row_estimates = [
        rules.select(F.col("led_from").alias("product_id"))
        .join(popularity, "product_id")
        .selectExpr("buyers AS n"),
        customer_stats.selectExpr(f"2 * owned + {list_length} AS n"),
    ]
    num_partitions = shuffle_tasks_for_rows(
        items.sparkSession,
        union_all(row_estimates).selectExpr("zeroifnull(sum(n))").first()[0],
    )
    return _rank_candidates(
        union_all(candidate_dfs), customer_stats, list_length, num_partitions
    )


def _rank_candidates(
    candidates: DataFrame,
    customer_stats: DataFrame,
    list_length: int,
    num_partitions: int,
) -> DataFrame:
    """Aggregate, score and rank each customer's candidates, shuffling them once as they far outnumber purchases.

    The largest customers are salted by product to avoid skew, and the top results of each salt bucket are re-ranked.
    """
    large_customers = (
        customer_stats.filter(F.col("owned") > _LARGE_CUSTOMER)
        .orderBy(F.desc("owned"))
        .take(num_partitions)
    )
    is_large = F.col("customer_id").isin([row.customer_id for row in large_customers])
    num_salts = F.when(is_large, num_partitions).otherwise(1)
    scored_candidates = (
        candidates.withColumn("piece", F.pmod(F.hash("product_id"), num_salts))
        .repartition(num_partitions, *_SALTED_KEY)
        .groupBy(*_SALTED_KEY, "product_id")
        .agg(
            F.max("share").alias("share"),
            F.sum("confidence").alias("confidence"),
            F.every(F.isnotnull("share")).alias("is_new"),
        )
        .filter("is_new")
        .join(
            customer_stats.withColumn(
                "piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
            ).hint("shuffle_hash"),
            _SALTED_KEY,
        )
        .withColumn(
            "score",
            F.expr(f"share / lacking + confidence / {_CONFIDENCE_SCALE} / owned"),
        )
    )

    def select_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        # Lead with a hash: IDs share a common prefix, which defeats Spark's fast sort-prefix comparison.
        window = Window.partitionBy(F.xxhash64("customer_id"), *partition_cols).orderBy(
            F.desc("score"), "product_id"
        )
        position = F.row_number().over(window).alias("list_position")
        return df.select("customer_id", position, "product_id", "score").filter(
            f"list_position <= {list_length}"
        )

    top_candidates = select_top_n(scored_candidates, *_SALTED_KEY)
    return (
        select_top_n(top_candidates, "customer_id")
        if large_customers
        else top_candidates
    )


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Compute each product's `share` of all purchases and its zero-based `rank` by that share."""
    buyer_counts = purchases.groupBy("product_id").count()
    ranked = running_totals(
        buyer_counts,
        [F.desc("count"), "product_id"],
        products=F.lit(1),
        buyers=F.col("count"),
    )
    metric_exprs = [
        "count AS buyers",
        "buyers_total AS purchases",
        "count / buyers_total AS share",
    ]
    return materialize(
        ranked.selectExpr("product_id", "products_before AS rank", *metric_exprs)
    )


def _mine_association_rules(
    lines: DataFrame, min_baskets: int, min_confidence: float
) -> DataFrame:
    """Mine pairwise rules. A product's confidences sum to under 1, so it has fewer than 1 / `min_confidence` rules."""
    pairs = materialize(
        frequent_pairs(get_basket_items(lines), min_baskets)
    ).selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (led_from, product_id)", "baskets"
    )
    totals = pairs.groupBy("led_from").agg(F.sum("baskets").alias("all_links"))
    # Smooth with a pseudocount of 10 to avoid overconfident rules for rarely purchased products.
    confidence = F.expr("baskets / (all_links + 10)")
    return (
        lookup_join(pairs, totals, "led_from")
        .filter(confidence >= min_confidence)
        .select(
            "led_from",
            "product_id",
            F.floor(confidence * _CONFIDENCE_SCALE).alias("confidence"),
        )
    )


def _mine_fallback_rules(
    purchases: DataFrame,
    customer_stats: DataFrame,
    popularity: DataFrame,
    association_rules: DataFrame,
    max_confidence: float,
) -> DataFrame:
    """Mine rules for products that have none: count each buyer's most popular purchase and keep the top few."""
    unmatched_purchases = lookup_join(
        purchases.toDF("customer_id", "led_from"),
        association_rules.select("led_from"),
        "led_from",
        "anti",
    )
    votes = (
        salted_lookup(unmatched_purchases, customer_stats, "customer_id")
        .groupBy("led_from", "rank")
        .count()
    )
    confidence = f"{max_confidence * _CONFIDENCE_SCALE}D * count / (count + 10)"
    window = Window.partitionBy("led_from").orderBy(F.desc("count"), "rank")
    return (
        lookup_join(votes, popularity, "rank")
        .filter("led_from <> product_id")
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= _MAX_FALLBACK_RULES)
        .selectExpr("led_from", "product_id", f"floor({confidence}) AS confidence")
    )


def _get_popular_candidates(
    customer_stats: DataFrame, popularity: DataFrame, list_length: int
) -> DataFrame:
    """Return enough best sellers per customer to fill a list after excluding products they already purchased.

    Top-ranked products apply to nearly every customer and are broadcast. The remaining ranks are split
    into chunks, so a customer who has purchased most of the catalog is spread across many tasks.
    """

    def explode_ranks(chunks: DataFrame) -> DataFrame:
        rank_expr = f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, last))) AS rank"
        return chunks.selectExpr("customer_id", rank_expr)

    rank_ranges = customer_stats.selectExpr(
        "customer_id", "0L AS first", f"owned + {list_length - 1} AS last"
    )
    tail_chunks = (
        rank_ranges.filter(F.col("last") >= _RANKS_PER_ROW)
        .withColumn(
            "first",
            F.explode(F.expr(f"sequence({_RANKS_PER_ROW}L, last, {_RANKS_PER_ROW})")),
        )
        .repartition(shuffle_tasks(customer_stats.sparkSession), "customer_id", "first")
    )
    head_candidates = explode_ranks(ensure_parallelism(rank_ranges)).join(
        F.broadcast(popularity.filter(F.col("rank") < _RANKS_PER_ROW)), "rank"
    )
    tail_candidates = lookup_join(
        explode_ranks(tail_chunks), popularity, "rank", "inner"
    )
    return head_candidates.unionByName(tail_candidates).select(
        "customer_id", "product_id", "share"
    )
