"""Cancellation risk prediction for new orders."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.analytics.sales import filter_dated_orders, filter_priced_orders
from tillflow.functions.classes import is_cancelled
from tillflow.layers.gold import with_customer
from tillflow.models.regression import fit_probability, safe_log1p
from tillflow.operators.skew import hot_keys, salted_lookup
from tillflow.scratch import materialize
from tillflow.session import run_concurrently

# Target-encoded keys and their smoothing weights, expressed as a number of orders at the base cancellation rate.
_SMOOTHING_BY_KEY = {"customer_id": 10, "product_id": 30, "country_code": 100}


def cancellation_risk(orders: DataFrame, customers: DataFrame, cut: date) -> DataFrame:
    """Return the cancellation probability and actual outcome for each order on or after `cut`.

    Features are order size and the historical cancellation rates by customer, product and country.
    Training orders use leave-one-out rates to prevent target leakage.
    """
    examples = materialize(
        with_customer(
            filter_dated_orders(filter_priced_orders(orders)), customers, "country_code"
        ).select(
            "order_id",
            *(F.coalesce(key, F.lit("")).alias(key) for key in _SMOOTHING_BY_KEY),
            "total_amount",
            "quantity",
            is_cancelled(F.col("status")).alias("cancelled"),
            (F.col("order_date") < cut).alias("is_past"),
        )
    )
    train_df = examples.filter("is_past")
    base_rate = train_df.selectExpr(
        "(count_if(cancelled) + 1) / (count(*) + 2)"
    ).first()[0]

    def compute_key_stats(key: str) -> tuple[DataFrame, list[object]]:
        count_exprs = [
            F.expr(f"count(*) AS {key}_seen"),
            F.expr(f"count_if(cancelled) AS {key}_lost"),
        ]
        return materialize(train_df.groupBy(key).agg(*count_exprs)), hot_keys(
            examples, key
        )

    stats_by_key = run_concurrently(
        orders.sparkSession,
        {key: partial(compute_key_stats, key) for key in _SMOOTHING_BY_KEY},
    )
    features = [
        safe_log1p("total_amount"),
        F.expr("int(total_amount <= 0)"),
        safe_log1p("quantity"),
    ]
    enriched_df = examples
    for key, prior_weight in _SMOOTHING_BY_KEY.items():
        key_counts, skewed_keys = stats_by_key[key]
        enriched_df = salted_lookup(enriched_df, key_counts, key, hot=skewed_keys)
        order_count = F.expr(f"coalesce({key}_seen, 0) - int(is_past)")
        cancelled_count = F.expr(
            f"coalesce({key}_lost, 0) - int(is_past AND cancelled)"
        )
        features.append(
            F.log(
                (cancelled_count + prior_weight * base_rate)
                / (order_count + prior_weight)
            )
        )

    probability = fit_probability(
        enriched_df.filter("is_past"), features, F.col("cancelled")
    )
    return enriched_df.filter("NOT is_past").select(
        "order_id", "cancelled", probability.alias("cancel_probability")
    )
