"""Business-rule classification of orders, products and customers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.rules import Rules


def is_high_value(amount: Column, rules: Rules) -> Column:
    """Return whether the amount exceeds the high-value threshold. A null amount returns false."""
    return F.coalesce(amount > rules.high_value_limit, F.lit(False))


def is_cancelled(status: Column) -> Column:
    """Return whether the normalised status is CANCELLED. A null status returns false."""
    return status.eqNullSafe("CANCELLED")


def price_tier(price: Column, rules: Rules) -> Column:
    """Classify a price as BUDGET, MID or PREMIUM. A null price falls through to PREMIUM."""
    return (
        F.when(price < rules.mid_price, "BUDGET")
        .when(price < rules.premium_price, "MID")
        .otherwise("PREMIUM")
    )


def clv_segment(value: Column, rules: Rules) -> Column:
    """Classify customer lifetime value as PLATINUM, GOLD, SILVER or BRONZE. Null falls through to BRONZE."""
    return (
        F.when(value >= rules.platinum_value, "PLATINUM")
        .when(value >= rules.gold_value, "GOLD")
        .when(value >= rules.silver_value, "SILVER")
        .otherwise("BRONZE")
    )
