"""Daily demand forecasting by category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.analytics.sales import units_by_period
from tillflow.scratch import materialize

# All lookback windows are whole weeks, so weekdays are weighted equally.
_RECENT_DAYS = 21
_GROWTH_DAYS = 91
_MIX_DAYS = 182
_YEAR_DAYS = 364


def category_forecast(
    items: DataFrame, orders: DataFrame, products: DataFrame, cut: date, days: int = 28
) -> DataFrame:
    """Return predicted and actual units per category for `days` days from `cut`, fitted on earlier sales.

    The forecast is top-down: the overall weekly total is predicted first and then allocated by category
    and weekday, because level and seasonality estimates for small categories would be mostly noise.
    """
    daily_sales = materialize(
        units_by_period(items, orders, "order_date")
        .join(products.filter("category <> ''"), "product_id")
        .groupBy("category", F.col("order_date").alias("forecast_date"))
        .agg(F.sum("units_sold").alias("actual_units"))
    )
    history = daily_sales.withColumns(
        {
            "age": F.datediff(F.lit(cut), "forecast_date"),
            "weekday": F.dayofweek("forecast_date"),
        }
    ).filter("age > 0")

    weekly_total = history.select(_forecast_weekly_total(days)).scalar()
    forecast_dates = F.sequence(F.lit(cut), F.lit(cut + timedelta(days=days - 1)))
    return (
        _compute_sales_shares(history, "category", _MIX_DAYS)
        .withColumn("forecast_date", F.explode(forecast_dates))
        .withColumn("weekday", F.dayofweek("forecast_date"))
        .join(_compute_sales_shares(history, "weekday", _YEAR_DAYS), "weekday", "left")
        .join(daily_sales, ["category", "forecast_date"], "left")
        .select(
            "category",
            "forecast_date",
            F.zeroifnull("actual_units").alias("actual_units"),
            F.zeroifnull(weekly_total * F.expr("category_share * weekday_share")).alias(
                "predicted_units"
            ),
        )
    )


def _units_per_week(days: int, skip: int = 0) -> Column:
    """Build an aggregate for mean weekly units over `days` days ending `skip` days before the cutoff, floored at 0."""
    in_window = F.col("age").between(skip + 1, skip + days)
    return (
        F.greatest(F.sum(F.when(in_window, F.col("actual_units"))), F.lit(0)) * 7 / days
    )


def _forecast_weekly_total(days: int) -> Column:
    """Build an aggregate averaging two forecasts: the recent sales level and last year's level scaled by growth.

    Last year's level captures holiday seasonality. It is ignored if sales have more than doubled or
    fallen by more than half year over year, which also covers shops that had only just opened.
    """
    recent = _units_per_week(_RECENT_DAYS)
    growth = F.try_divide(
        _units_per_week(_GROWTH_DAYS), _units_per_week(_GROWTH_DAYS, skip=_YEAR_DAYS)
    )
    seasonal = growth * _units_per_week(days, skip=_YEAR_DAYS - days)
    return F.when(growth.between(0.5, 2), (recent + seasonal) / 2).otherwise(recent)


def _compute_sales_shares(history: DataFrame, group_col: str, days: int) -> DataFrame:
    share = F.try_divide("units", F.sum("units").over(Window.partitionBy()))
    units = F.expr(f"greatest(sum(if(age <= {days}, actual_units, 0)), 0) AS units")
    return (
        history.groupBy(group_col)
        .agg(units)
        .select(group_col, share.alias(f"{group_col}_share"))
    )
