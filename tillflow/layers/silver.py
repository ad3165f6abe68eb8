"""Silver layer: one clean, typed row per order, customer and product.

Cleaning always runs in the same order. Incomplete records are dropped first, so a newer incomplete
record never replaces an older complete one. Records are then deduplicated to the latest version per id
and parsed. Invalid values become null without dropping the row. Ids are never altered, and
lineage and extra columns pass through.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions.classes import is_high_value, price_tier
from tillflow.functions.parsing import parse_date, parse_money
from tillflow.functions.text import normalise_code, normalise_email, normalise_phone
from tillflow.operators.latest import keep_latest, latest_with_summary
from tillflow.operators.periods import build_state_periods
from tillflow.rules import Rules
from tillflow.schemas import (
    CUSTOMERS,
    NUMBERED_ORDER_ITEMS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    VERSION_COLUMNS,
    Source,
)

# Parsers for the string columns that are converted to typed values, keyed by source.
PARSERS: Mapping[str, Mapping[str, Callable[[Column], Column]]] = {
    ORDERS.name: {"order_date": parse_date, "total_amount": parse_money},
    CUSTOMERS.name: {},
    PRODUCTS.name: {"price": parse_money},
}

CONTACT_COLUMNS = ("email", "full_name", "phone", "country_code")
PRICING_COLUMNS = ("price", "price_tier")


class SilverTables(Protocol):
    """The four cleaned tables, whether they are stored or computed on demand."""

    @property
    def orders(self) -> DataFrame: ...

    @property
    def customers(self) -> DataFrame: ...

    @property
    def products(self) -> DataFrame: ...

    @property
    def items(self) -> DataFrame: ...


class Sales(NamedTuple):
    """A subset of cleaned orders and all order lines that reference them."""

    orders: DataFrame
    items: DataFrame


class CleaningStep(NamedTuple):
    """A source, its cleaning function and its target table spec."""

    source: Source
    clean: Callable[[DataFrame, Rules], DataFrame]
    spec: schemas.TableSpec


def is_complete(source: Source) -> Column:
    """Return whether all required fields are non-null. Blank strings count as present."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in source.critical))


def get_latest_complete_records(records: DataFrame, source: Source) -> DataFrame:
    """Return the latest complete record for each id, without parsing it."""
    return keep_latest(
        records.filter(is_complete(source)), [source.key], VERSION_COLUMNS
    )


def clean_orders(records: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate and normalise bronze records to one row per order."""
    return normalise_orders(get_latest_complete_records(records, ORDERS), rules)


def clean_customers(records: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate and normalise bronze records to one row per customer account."""
    return normalise_customers(get_latest_complete_records(records, CUSTOMERS), rules)


def clean_products(records: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate and normalise bronze records to one row per product."""
    return normalise_products(get_latest_complete_records(records, PRODUCTS), rules)


CLEANING_STEPS = (
    CleaningStep(ORDERS, clean_orders, schemas.SILVER_ORDERS),
    CleaningStep(CUSTOMERS, clean_customers, schemas.SILVER_CUSTOMERS),
    CleaningStep(PRODUCTS, clean_products, schemas.SILVER_PRODUCTS),
)


def normalise_orders(records: DataFrame, rules: Rules) -> DataFrame:
    """Parse order records row by row and derive their calendar fields and high-value flag."""
    return _parse_columns(records, ORDERS).withColumns(
        {
            "status": normalise_code("status"),
            "order_year": F.expr("lpad(year(order_date), 4, '0')"),
            "order_month": F.expr("lpad(month(order_date), 2, '0')"),
            "days_since_order": F.expr(days_since_order(rules)),
            "is_high_value": is_high_value(F.col("total_amount"), rules),
        }
    )


def days_since_order(rules: Rules) -> str:
    """Return SQL for the number of days from the order date to `rules.as_of`."""
    return f"datediff(DATE '{rules.as_of}', order_date)"


def normalise_customers(records: DataFrame, rules: Rules) -> DataFrame:
    """Normalise contact details row by row. The default country fills nulls only, not blank strings."""
    return (
        _parse_columns(records, CUSTOMERS)
        .fillna({"country_code": rules.default_country})
        .withColumns(
            {
                "email": normalise_email("email"),
                "full_name": F.trim("full_name"),
                "phone": normalise_phone("phone"),
                "country_code": normalise_code("country_code"),
            }
        )
    )


def normalise_products(records: DataFrame, rules: Rules) -> DataFrame:
    """Normalise product records row by row and assign their price tier."""
    return _parse_columns(records, PRODUCTS).withColumns(
        {
            "product_name": F.trim("product_name"),
            "category": normalise_code("category"),
            "price_tier": price_tier(F.col("price"), rules),
        }
    )


def _parse_columns(records: DataFrame, source: Source) -> DataFrame:
    parsed_columns = {
        name: parse(F.col(name)) for name, parse in PARSERS[source.name].items()
    }
    return records.drop("_corrupt_record").withColumns(
        {**parsed_columns, "_silver_timestamp": F.current_timestamp()}
    )


def lines_from_orders(orders: DataFrame) -> DataFrame:
    """Derive one line per cleaned order from its header's product and quantity, even if they are null."""
    return orders.select(*ORDER_ITEMS.columns, F.lit("order").alias("origin"))


def build_order_product_bridge(
    items: DataFrame, orders: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the order-product bridge from complete source lines, falling back to headers for orders with none.

    Lines have no id, so duplicates are kept. `origin` is 'items' or 'order'.
    """
    has_required_fields = is_complete(ORDER_ITEMS)
    source_lines = items.filter(has_required_fields).select(
        *ORDER_ITEMS.columns, F.lit("items").alias("origin"), *passthrough_columns
    )
    orders_without_lines = orders.join(
        source_lines.select("order_id").distinct(), "order_id", "anti"
    )
    return source_lines.unionByName(
        lines_from_orders(orders_without_lines).filter(has_required_fields),
        allowMissingColumns=True,
    )


def order_lines(
    records: DataFrame | None,
    orders: DataFrame,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Build silver order lines from bronze `records`, or from order headers if there is no line-item source."""
    if records is None:
        return lines_from_orders(orders)
    # Identical lines are separate sales, so deduplicate only repeated loads of the same line of the same file.
    return build_order_product_bridge(
        records.dropDuplicates(list(VERSION_COLUMNS)), orders, passthrough_columns
    )


def clean_numbered_lines(records: DataFrame) -> DataFrame:
    """Return the latest complete record per line id, with its amount at the price paid.

    `deliveries` counts the complete records per id. Identical purchases with different ids remain
    separate rows, while resent or corrected lines are deduplicated.
    """
    line_id = F.when(
        F.col("line_id").rlike(r"\A[0-9]{1,18}\z"), F.col("line_id").try_cast("bigint")
    )
    complete_lines = (
        records.withColumn("line_id", line_id)
        .filter(is_complete(NUMBERED_ORDER_ITEMS))
        .drop("_corrupt_record")
    )
    return (
        latest_with_summary(
            complete_lines, ["line_id"], VERSION_COLUMNS, deliveries=F.count("*")
        )
        .withColumn("unit_price", parse_money(F.col("unit_price")))
        .withColumns(
            {
                "line_amount": F.expr("quantity * unit_price"),
                "_silver_timestamp": F.current_timestamp(),
            }
        )
    )


def customer_versions(records: DataFrame, rules: Rules) -> DataFrame:
    """Build an SCD Type 2 customer dimension that tracks changes to contact details."""
    return _versions(
        normalise_customers(_deduplicate_by_arrival(records, CUSTOMERS), rules),
        CUSTOMERS.key,
        CONTACT_COLUMNS,
    )


def price_versions(records: DataFrame, rules: Rules) -> DataFrame:
    """Build an SCD Type 2 price history for each product."""
    return _versions(
        normalise_products(_deduplicate_by_arrival(records, PRODUCTS), rules),
        PRODUCTS.key,
        PRICING_COLUMNS,
    )


def _deduplicate_by_arrival(records: DataFrame, source: Source) -> DataFrame:
    """Keep the latest complete record per id and arrival time, to avoid zero-length validity periods."""
    return keep_latest(
        records.filter(is_complete(source)), [source.key, "_landed_at"], VERSION_COLUMNS
    )


def _versions(
    records: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build a Type 2 slowly changing dimension. Each version is valid from its arrival until the next change."""
    return build_state_periods(
        records, key, ["_landed_at"], tracked_columns
    ).selectExpr(
        key,
        "cast(period_number AS int) AS version_number",
        *tracked_columns,
        "_landed_at AS valid_from",
        "next._landed_at AS valid_to",
        "next IS NULL AS is_current",
    )
