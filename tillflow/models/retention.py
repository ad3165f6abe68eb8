"""Customer churn and spend prediction.

Both models are trained on a customer snapshot taken one horizon before the cutoff, labelled with
activity up to the cutoff, and then score the snapshot at the cutoff. If there is too little history,
training uses a shorter horizon and predictions are extrapolated at a constant rate.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.analytics.sales import filter_dated_orders, filter_priced_orders
from tillflow.models.regression import fit_count, fit_probability, safe_log1p
from tillflow.scratch import materialize

HORIZON_DAYS = 180

# Prior weight, in orders, for smoothing a customer's mean order value towards the global mean.
_PRIOR_ORDERS = 3


def churn_scores(
    orders: DataFrame, cut: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return predicted and actual churn (no orders in the horizon) for each customer who ordered before `cut`."""
    train_df, scoring_df, horizon_ratio = _build_snapshots(orders, cut, horizon_days)
    churned = F.col("next_orders") == 0
    probability = (
        fit_probability(
            train_df, _build_features(), churned, prior=0.5 ** (1 / horizon_ratio)
        )
        ** horizon_ratio
    )
    return scoring_df.select(
        "customer_id",
        "past_orders",
        churned.alias("churned"),
        probability.alias("churn_probability"),
    )


def spend_forecast(
    orders: DataFrame, cut: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return predicted and actual spend over the horizon for each customer who ordered before `cut`.

    Predicted spend is expected order count times expected order value. Counts are far less noisy than
    amounts, where a single data entry error could dominate the fit.
    """
    train_df, scoring_df, horizon_ratio = _build_snapshots(orders, cut, horizon_days)
    expected_orders = fit_count(
        train_df, _build_features(), F.col("next_orders") * horizon_ratio
    )
    global_mean = scoring_df.selectExpr(
        "double(sum(past_value)) / sum(past_orders)"
    ).scalar()
    order_value = (F.col("past_value") + _PRIOR_ORDERS * global_mean) / (
        F.col("past_orders") + _PRIOR_ORDERS
    )
    return scoring_df.select(
        "customer_id",
        "past_value",
        F.col("next_value").alias("actual_value"),
        (expected_orders * F.greatest(order_value, F.lit(0.0))).alias(
            "predicted_value"
        ),
    )


def _build_snapshots(
    orders: DataFrame, cut: date, horizon_days: int
) -> tuple[DataFrame, DataFrame, float]:
    """Return the training and scoring customer snapshots and the ratio of scoring horizon to training horizon.

    The training snapshot is one horizon before `cut`, but always after half of the orders and half of the
    history. History length is the 99th percentile of order age, so outlier dates do not inflate it.
    """
    valid_orders = materialize(
        filter_dated_orders(filter_priced_orders(orders)).select(
            "customer_id", "order_date", "total_amount"
        )
    )
    order_ages = valid_orders.select(
        F.datediff(F.lit(cut), "order_date").alias("age")
    ).filter("age > 0")
    median_age, history_days = order_ages.select(
        F.percentile("age", [0.5, 0.99])
    ).first()[0] or (0, 0)
    training_days = max(int(min(horizon_days, median_age - 1, history_days / 2)), 1)
    snapshot_dates = [cut - timedelta(days=training_days), cut]
    in_horizon = f"age BETWEEN 1 - if(viewpoint = DATE '{cut}', {horizon_days:d}, {training_days}) AND 0"
    snapshots = materialize(
        valid_orders.withColumn("viewpoint", F.explode(F.lit(snapshot_dates)))
        .withColumn("age", F.datediff("viewpoint", "order_date"))
        .groupBy("customer_id", "viewpoint")
        .agg(
            F.expr("count_if(age > 0) AS past_orders"),
            F.expr(f"count_if(age BETWEEN 1 AND {training_days}) AS recent_orders"),
            F.expr("sum(total_amount) FILTER (WHERE age > 0) AS past_value"),
            F.expr("min(age) FILTER (WHERE age > 0) AS recency_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr(f"count_if({in_horizon}) AS next_orders"),
            F.expr(f"sum(if({in_horizon}, total_amount, 0)) AS next_value"),
        )
        .filter("past_orders > 0")
        .withColumn(
            "order_rate",
            F.expr(
                f"past_orders * {training_days} / greatest(tenure_days, {training_days})"
            ),
        )
    )
    train_df, scoring_df = (
        snapshots.filter(F.col("viewpoint") == snapshot_date)
        for snapshot_date in snapshot_dates
    )
    return train_df, scoring_df, horizon_days / training_days


def _build_features() -> list[Column]:
    """Build features from rates, since a regular customer's cumulative totals would exceed the training range."""
    inactivity_ratio = F.expr("recency_days / tenure_days")
    return [
        F.log("order_rate"),
        safe_log1p("recent_orders"),
        safe_log1p("recency_days"),
        inactivity_ratio,
    ]
