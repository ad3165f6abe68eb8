"""Tests that compare reports on five synthetic orders with manually calculated values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.exports import write_export
from tests.support import create_df, collect_rows, collect_dashboard_rows
from tillflow.quality.orders import find_amount_outliers
from tillflow.queries.catalog import all_queries

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
NEXT_JANUARY = date(2025, 1, 1)
OPENING = datetime(2024, 1, 1)
PRICE_RISE = datetime(2024, 1, 5)

LINES = [
    ("o1", "kite", 1),
    ("o2", "oats", 4),
    ("o3", "kite", 2),
    ("o4", "kite", 1),
    ("o4", None, 1),
    ("o5", "oats", 5),
]
TABLES = {
    "raw_orders": [
        (
            "o1",
            "ann",
            "kite",
            "2024-01-10",
            "600",
            "pending",
            1,
            datetime(2024, 1, 10),
            "f1",
            1,
        ),
        (
            "o1",
            "ann",
            "kite",
            "2024-01-10",
            "600",
            "completed",
            1,
            datetime(2024, 1, 12),
            "f2",
            1,
        ),
        (
            "o2",
            "bob",
            "oats",
            "2024-01-20",
            "40",
            "completed",
            4,
            datetime(2024, 2, 3),
            "f3",
            1,
        ),
        (
            "o3",
            "ann",
            "kite",
            "2024-02-09",
            "600",
            "cancelled",
            1,
            datetime(2024, 2, 9),
            "f4",
            1,
        ),
        *[
            (
                "o4",
                "ann",
                "kite",
                "2024-02-09",
                "600",
                "returned",
                1,
                datetime(2024, 2, 9),
                "f4",
                2,
            )
        ]
        * 2,
        (
            "o5",
            "bob",
            "oats",
            "2025-01-20",
            "4000",
            "completed",
            5,
            datetime(2025, 1, 21),
            "f5",
            3,
        ),
        (
            "o6",
            None,
            "oats",
            "20/01/2025",
            "7",
            "completed",
            1,
            datetime(2025, 1, 21),
            "f6",
            1,
        ),
    ],
    "order_items": [(*line, OPENING) for line in LINES],
    "raw_customers": [
        ("ann", "ann@shop.test", "Ann", "555 0100", "de", OPENING, "c", 1),
        ("bob", "bob@shop.test", "Bob", "5550100", None, OPENING, "c", 2),
    ],
    "raw_products": [
        ("kite", "Kite", "toys", "450", OPENING, "p1", 1),
        ("oats", "Oats", "food", "10", OPENING, "p1", 2),
        ("kite", "Kite", "toys", "600", PRICE_RISE, "p2", 1),
        ("kite", "Red kite", "toys", "600.00", datetime(2024, 1, 7), "p3", 1),
    ],
    "landing_files": [
        ("c", "customers", OPENING, "email,customer_id,full_name,phone,newsletter\n")
    ],
}


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("by_hand"), **TABLES)


def test_cube_subtotals(spark, export):
    by_country = all_queries()["revenue_cube"](spark, export).filter(
        "rollup_level IN (5, 7)"
    )
    totals = collect_rows(
        by_country, "country_code", "order_count", "unique_customers", "revenue"
    )
    assert totals == [("DE", 3, 1, 1800), ("IN", 2, 1, 4040), (None, 5, 2, 5840)]


def test_customer_stays_active_for_thirty_days(spark, export):
    active_by_date = dict(
        collect_rows(
            all_queries()["rolling_active_customers"](spark, export),
            "calendar_date",
            "active_30d",
        )
    )
    days = [(1, 10), (1, 20), (2, 18), (2, 19), (3, 9), (3, 10)]
    assert [active_by_date[date(2024, *day)] for day in days] == [1, 2, 2, 1, 1, 0]


@pytest.mark.parametrize("max_rows", [100, 5, 1])
def test_amount_outliers_are_independent_of_median_strategy(spark, max_rows):
    amounts_by_customer = {
        "ann": [10, 11, 12, 13, 14, 500],
        "bob": [1, 20, 21, 22, 23],
        "cy": [5, 5, 5, 5, 900],
        "dee": [1, 2, 900],
    }
    rows = [
        (f"{customer}{n}", customer, Decimal(amount))
        for customer in amounts_by_customer
        for n, amount in enumerate(amounts_by_customer[customer])
    ]
    orders = create_df(
        spark, rows, "order_id string, customer_id string, total_amount decimal(18,2)"
    )
    outliers = collect_dashboard_rows(find_amount_outliers(orders, max_rows=max_rows))
    assert outliers == [("ann5", "ann", 500, 12.5, 1.5), ("bob0", "bob", 1, 21, 1)]
