"""Customer lifetime value, retention and activity reports.

Orders are aggregated per customer and day, month or year before window functions are applied. This
limits skew: even a hot key, such as a shared guest login, has at most one row per period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.analytics.sales import (
    filter_dated_orders,
    filter_priced_orders,
    compute_rfm_metrics,
)
from tillflow.functions.classes import clv_segment
from tillflow.functions.money import MONEY_TOTAL, rounded_mean, sum_or_zero
from tillflow.operators.cumulative import value_ranks
from tillflow.operators.timeline import fill_missing_days
from tillflow.rules import Rules
from tillflow.scratch import materialize


def lifetime_values(orders: DataFrame, customers: DataFrame, rules: Rules) -> DataFrame:
    """Compute lifetime value and CLV segment for every buyer and account, counting each order once."""
    totals = orders.groupBy("customer_id").agg(
        F.sum("total_amount").alias("lifetime_value"),
        F.count("*").alias("total_orders"),
        rounded_mean("total_amount").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return (
        customers.select("customer_id", "country_code")
        .join(totals, "customer_id", "full")
        .fillna({"total_orders": 0})
        .withColumn("clv_segment", clv_segment(F.col("lifetime_value"), rules))
    )


def segment_moves(orders: DataFrame, rules: Rules) -> DataFrame:
    """Count CLV segment transitions per calendar year, including customers whose segment is unchanged.

    Customers transition from 'NEW' in the year of their first order and are tracked through the latest
    order year in the data. Years without orders are forward-filled only after customers are aggregated.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("year")
    segment_intervals = (
        filter_dated_orders(filter_priced_orders(orders))
        .groupBy("customer_id", F.year("order_date").alias("year"))
        .agg(F.sum("total_amount").alias("spend"))
        .withColumn(
            "to_segment", clv_segment(F.sum("spend").over(customer_window), rules)
        )
        .withColumns(
            {
                "entered_from": F.lag("to_segment", 1, "NEW").over(customer_window),
                "until": F.lead("year").over(customer_window),
            }
        )
        .groupBy("year", "until", "entered_from", "to_segment")
        .count()
    )
    return (
        segment_intervals.withColumn(
            "last_year",
            F.coalesce(F.col("until") - 1, F.max("year").over(Window.partitionBy())),
        )
        .withColumn("calendar_year", F.explode(F.sequence("year", "last_year")))
        .withColumn(
            "from_segment", F.expr("if(calendar_year = year, entered_from, to_segment)")
        )
        .groupBy("calendar_year", "from_segment", "to_segment")
        .agg(F.sum("count").alias("customer_count"))
    )


def retention_by_cohort(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    activity = (
        filter_dated_orders(orders)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            sum_or_zero("spend").alias("revenue"),
        )
    )
    # Every customer is active in their first purchase month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def revenue_by_buyer_type(orders: DataFrame, lapse_months: int = 6) -> DataFrame:
    """Aggregate buyers, orders and revenue by month and buyer type.

    A buyer is 'new' in their first month, 'reactivated' if their previous order was more than
    `lapse_months` calendar months earlier, and otherwise 'returning'.
    """
    previous_month = F.lag("month_start").over(
        Window.partitionBy("customer_id").orderBy("month_start")
    )
    gap_months = F.months_between("month_start", previous_month)
    buyer_type = (
        F.when(previous_month.isNull(), "new")
        .when(gap_months > lapse_months, "reactivated")
        .otherwise("returning")
    )
    return (
        filter_dated_orders(orders)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month_start"))
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("spend"))
        .withColumn("buyer_type", buyer_type)
        .groupBy("month_start", "buyer_type")
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("orders").alias("order_count"),
            sum_or_zero("spend").alias("revenue"),
        )
    )


def rfm_scores(orders: DataFrame, rules: Rules, grades: int = 5) -> DataFrame:
    """Assign RFM scores from 1 to `grades`, based on the fraction of buyers who rank strictly lower.

    Score thresholds are derived from the exact distributions and applied as literals. This avoids both
    a single-partition sort and a skewed join on a value that most customers share.
    """
    rfm_metrics = materialize(compute_rfm_metrics(orders, rules.as_of))
    metric_exprs = {
        "r_score": "-recency_days",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    metric_values = rfm_metrics.selectExpr(
        *(
            f"cast({expr} AS {MONEY_TOTAL}) AS {name}"
            for name, expr in metric_exprs.items()
        )
    )
    thresholds = (
        value_ranks(
            metric_values.unpivot([], list(metric_exprs), "measure", "value"),
            ["measure"],
            "value",
        )
        .groupBy(
            "measure", F.expr(f"1 + {grades:d} * rows_before div rows_total AS score")
        )
        .agg(F.min("value").alias("begins_at"))
        .collect()
    )
    score_columns = dict.fromkeys(metric_exprs, F.lit(1))
    for metric, score, lower_bound in sorted(thresholds):
        score_columns[metric] = F.when(
            F.expr(metric_exprs[metric]) >= lower_bound, score
        ).otherwise(score_columns[metric])
    return rfm_metrics.withColumns(score_columns)


def purchase_gaps(orders: DataFrame) -> DataFrame:
    """Compute the first, median and maximum gap in days between purchase dates for each repeat buyer."""
    previous_order_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return (
        _get_purchase_days(orders)
        .withColumn("gap", F.datediff("order_date", previous_order_date))
        .filter("gap IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            (F.count("*") + 1).alias("purchase_days"),
            F.min_by("gap", "order_date").alias("first_gap_days"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
    )


def active_customers(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute exact daily counts of distinct buyers, first-time buyers and buyers in the trailing window.

    Each purchase day opens an interval that ends after `window_days` or at the buyer's next purchase,
    whichever is first. A running sum of interval starts (+1) and ends (-1) avoids a distinct count per window.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    events = (
        _get_purchase_days(orders)
        .select(
            "order_date",
            F.lag("order_date")
            .over(customer_window)
            .isNull()
            .cast("int")
            .alias("is_first"),
            F.least(
                F.date_add("order_date", window_days),
                F.lead("order_date").over(customer_window),
            ).alias("lapses"),
        )
        .selectExpr(
            "stack(2, order_date, 1, is_first, 1, lapses, 0, 0, -1) AS (calendar_date, buys, new, change)"
        )
    )
    daily = events.groupBy("calendar_date").agg(
        F.sum("buys").alias("active_1d"),
        F.sum("new").alias("new_customers"),
        F.sum("change").alias("change"),
    )
    return (
        fill_missing_days(daily, "calendar_date")
        .withColumn(
            f"active_{window_days}d",
            F.sum("change").over(Window.orderBy("calendar_date")),
        )
        .withColumn(
            "last_sale", F.expr("max(if(active_1d > 0, calendar_date, NULL)) OVER ()")
        )
        .filter("calendar_date <= last_sale")
        .drop("change", "last_sale")
    )


def _get_purchase_days(orders: DataFrame) -> DataFrame:
    return filter_dated_orders(orders).select("customer_id", "order_date").distinct()
