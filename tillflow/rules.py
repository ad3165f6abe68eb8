"""Configurable business rules."""

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Rules:
    """Thresholds and defaults shared by all jobs. Amounts are in the shop's currency.

    Attributes:
        as_of: Reference date for age calculations. Pin it to make a run reproducible.
        high_value_limit: An order is high-value when its amount is strictly above this threshold.
        default_country: Fallback for customer records with no country.
        mid_price, premium_price: Minimum prices for the MID and PREMIUM tiers.
        silver_value, gold_value, platinum_value: Minimum lifetime values for the corresponding segments.
        excluded_statuses: Normalised order statuses whose order lines are excluded from the gold tables.
    """

    as_of: date = field(default_factory=date.today)
    high_value_limit: int = 1000
    default_country: str = "IN"
    mid_price: int = 500
    premium_price: int = 2000
    silver_value: int = 1000
    gold_value: int = 5000
    platinum_value: int = 10000
    excluded_statuses: tuple[str, ...] = ()
