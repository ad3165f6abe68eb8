"""Order data quality checks: referential integrity, total reconciliation, outliers, late arrivals and duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import sum_or_zero
from tillflow.functions.text import normalise_code
from tillflow.functions.times import MICROS_PER_HOUR, epoch_micros
from tillflow.layers.gold import count_lines
from tillflow.layers.silver import is_complete, normalise_orders
from tillflow.operators.cumulative import ranked_percentile, value_ranks
from tillflow.operators.latest import latest_with_summary
from tillflow.operators.periods import build_state_periods
from tillflow.operators.skew import (
    ROWS_PER_TASK,
    hot_keys,
    lookup_join,
    salted_lookup,
    split_large_groups,
)
from tillflow.operators.unions import labelled_union
from tillflow.rules import Rules
from tillflow.schemas import ORDERS, VERSION_COLUMNS
from tillflow.scratch import materialize
from tillflow.session import shuffle_tasks_for_rows

# For amounts with two decimal places, the median and median absolute deviation need a scale of up to four.
_MEDIAN_TYPE = "decimal(22,4)"


def find_orphan_keys(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the unmatched join keys for each relationship, with the number of affected lines or orders."""

    def count_unmatched(
        fact_df: DataFrame, dim_df: DataFrame, join_key: str
    ) -> DataFrame:
        return (
            fact_df.groupBy(join_key)
            .count()
            .join(dim_df, join_key, "anti")
            .toDF("unmatched_id", "row_count")
        )

    # A single full outer join finds both lines without an order and orders without lines.
    unmatched_order_ids = (
        count_lines(items)
        .join(orders.select("order_id", F.lit(True).alias("known")), "order_id", "full")
        .filter("known IS NULL OR line_count IS NULL")
        .selectExpr(
            "if(known, 'order_line', 'line_order') AS relation",
            "order_id AS unmatched_id",
            "coalesce(line_count, 1) AS row_count",
        )
    )
    unmatched_dim_keys = {
        "line_product": count_unmatched(items, products, "product_id"),
        "order_customer": count_unmatched(orders, customers, "customer_id"),
    }
    return unmatched_order_ids.unionByName(
        labelled_union("relation", unmatched_dim_keys)
    )


def reconcile_totals(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare each order's total with the sum of its lines at current list prices.

    `lines_value` is null if any line is missing a quantity or a price.
    """
    lines = salted_lookup(
        items.filter("order_id IS NOT NULL"),
        products.select("product_id", "price"),
        "product_id",
    )
    num_partitions = shuffle_tasks_for_rows(items.sparkSession, items.count())
    # The join spreads an order's lines across partitions, so map-side aggregation wastes memory except for hot keys.
    if hot_order_ids := [
        order_id for order_id in hot_keys(items, "order_id") if order_id is not None
    ]:
        is_hot = F.col("order_id").isin(hot_order_ids)
        unskewed = lines.filter(~is_hot).repartition(num_partitions, "order_id")
        totals = (
            _line_values(unskewed)
            .union(_line_values(lines.filter(is_hot)))
            .repartition(num_partitions, "order_id")
        )
    else:
        totals = _line_values(lines.repartition(num_partitions, "order_id"))
    difference = F.col("total_amount") - F.col("lines_value")
    match_status = (
        F.when(F.col("line_count").isNull(), "no_lines")
        .when(difference.isNull(), "unknown")
        .when(difference == 0, "match")
        .when(difference > 0, "over")
        .otherwise("under")
    )
    return orders.join(totals, "order_id", "left").select(
        "order_id",
        "total_amount",
        F.zeroifnull("line_count").alias("line_count"),
        "lines_value",
        difference.alias("difference"),
        match_status.alias("verdict"),
    )


def _line_values(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(
        F.expr("count(*) AS line_count"),
        F.expr(
            "if(count(quantity, price) = count(*), sum(quantity * price), NULL) AS lines_value"
        ),
    )


def late_arrivals(order_records: DataFrame, rules: Rules) -> DataFrame:
    """Summarise first-arrival lag per order month, along with the orders and revenue that landed after month end."""
    required_cols = [
        "order_id",
        "order_date",
        "total_amount",
        "status",
        *VERSION_COLUMNS,
    ]
    complete = order_records.filter(is_complete(ORDERS)).select(*required_cols)
    latest = latest_with_summary(
        complete,
        ["order_id"],
        VERSION_COLUMNS,
        arrival=F.min("_landed_at").cast("date"),
    )
    lag_days = F.datediff("arrival", "order_date")
    is_late = F.col("arrival") > F.last_day("order_date")
    return (
        normalise_orders(latest, rules)
        .filter("order_date IS NOT NULL")
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            F.avg(lag_days).alias("avg_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
            F.count_if(is_late).alias("late_orders"),
            sum_or_zero(F.when(is_late, F.col("total_amount"))).alias("late_revenue"),
        )
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return orders with the same customer, date, amount, product and quantity as an order with a lower ID."""
    # Wrapping product and quantity in a struct makes their comparison null-safe.
    candidates = orders.dropna(subset=["order_date", "total_amount"]).selectExpr(
        "order_id",
        "customer_id",
        "order_date",
        "total_amount",
        "struct(product_id, quantity) AS first_line",
    )
    match_cols = ["order_date", "total_amount", "first_line"]
    hot_customer_ids = hot_keys(orders, "customer_id", unique="order_id")
    duplicate_groups = (
        candidates.groupBy("customer_id", *match_cols)
        .agg(
            F.min("order_id").alias("original_order_id"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return (
        salted_lookup(
            candidates,
            duplicate_groups,
            "customer_id",
            "inner",
            hot_customer_ids,
            also_on=match_cols,
        )
        .filter("order_id <> original_order_id")
        .select(
            "order_id",
            "original_order_id",
            "customer_id",
            "order_date",
            "total_amount",
            "group_size",
        )
    )


def find_amount_outliers(
    orders: DataFrame,
    min_orders: int = 5,
    deviations: int = 10,
    max_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return orders more than `deviations` median absolute deviations (MAD) from their customer's median amount.

    Customers with fewer than `min_orders` orders or a MAD of zero have no usable baseline and are skipped.
    Medians are exact; for customers with more than `max_rows` orders, the computation is distributed across tasks.
    """
    amounts = materialize(
        orders.filter("total_amount IS NOT NULL").select(
            "order_id", "customer_id", "total_amount"
        )
    )
    unskewed, skewed = split_large_groups(amounts, "customer_id", max_rows)
    abs_deviation = F.abs(F.col("total_amount") - F.col("median_amount"))

    with_counts = unskewed.withColumn(
        "orders", F.count("*").over(Window.partitionBy("customer_id"))
    )
    scored = _with_local_median(
        with_counts.filter(F.col("orders") >= min_orders),
        "total_amount",
        "median_amount",
    )
    scored = _with_local_median(
        scored.withColumn("distance", abs_deviation), "distance", "median_deviation"
    )
    if skewed is not None:
        skewed = _with_distributed_median(
            skewed, "total_amount", "median_amount"
        ).withColumn("distance", abs_deviation)
        skewed = _with_distributed_median(
            materialize(skewed.drop("orders")), "distance", "median_deviation"
        )
        scored = scored.unionByName(skewed.filter(F.col("orders") >= min_orders))
    return scored.filter(
        f"median_deviation > 0 AND distance > {deviations} * median_deviation"
    ).select(
        "order_id", "customer_id", "total_amount", "median_amount", "median_deviation"
    )


def _with_local_median(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Add each customer's median using window functions. Unlike Spark's `median`, the result stays decimal."""
    customer_window = Window.partitionBy("customer_id")
    middle_value = F.expr(f"if(2 * place - orders BETWEEN 0 AND 2, {value_col}, NULL)")
    return (
        df.withColumn("place", F.row_number().over(customer_window.orderBy(value_col)))
        .withColumn(
            out_col, F.avg(middle_value).over(customer_window).cast(_MEDIAN_TYPE)
        )
        .drop("place")
    )


def _with_distributed_median(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    medians = (
        value_ranks(df, ["customer_id"], value_col)
        .groupBy("customer_id")
        .agg(
            ranked_percentile(value_col, "0.5").cast(_MEDIAN_TYPE).alias(out_col),
            F.max("rows_total").alias("orders"),
        )
    )
    # Materialize the small medians table so Spark knows its size and broadcasts it.
    return lookup_join(df, materialize(medians), "customer_id")


def status_transitions(order_records: DataFrame) -> DataFrame:
    """Count order status transitions and compute the mean hours spent in the previous status."""
    complete = order_records.filter(is_complete(ORDERS))
    statuses = complete.withColumn("status", normalise_code("status")).filter(
        "status <> ''"
    )
    transitions = build_state_periods(
        statuses, "order_id", VERSION_COLUMNS, ["status"]
    ).filter("next IS NOT NULL")
    duration_micros = (
        epoch_micros("next._landed_at") - epoch_micros("_landed_at")
    ).cast("decimal(20,0)")
    # Aggregating per order first reuses the order_id partitioning and avoids an extra shuffle for the distinct count.
    per_order = transitions.groupBy(
        "order_id",
        F.col("status").alias("from_status"),
        F.col("next.status").alias("to_status"),
    ).agg(F.count("*").alias("moves"), F.sum(duration_micros).alias("micros"))
    return per_order.groupBy("from_status", "to_status").agg(
        F.sum("moves").alias("transition_count"),
        F.count("*").alias("order_count"),
        (F.sum("micros").cast("double") / F.sum("moves") / MICROS_PER_HOUR).alias(
            "avg_hours"
        ),
    )
