"""Full refresh jobs for silver and gold, and the end-to-end pipeline from raw files to dashboards."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillflow import schemas
from tillflow.layers import gold as gold_rows
from tillflow.layers import silver as silver_rows
from tillflow.plans.ingest import ingest
from tillflow.plans.serve import create_views
from tillflow.rules import Rules
from tillflow.schemas import SOURCES, Source
from tillflow.scratch import materialize
from tillflow.session import once, run_concurrently
from tillflow.sources.added_fields import promote_added_fields
from tillflow.sources.layer import Layer, TableReader
from tillflow.sources.table import Table


@dataclass(frozen=True)
class Rebuild:
    """A target table and the function that recomputes it in full from stored upstream tables."""

    table: Table
    rows: Callable[[], DataFrame]

    @property
    def name(self) -> str:
        return self.table.spec.name

    def run(self) -> int:
        return self.table.overwrite(self.rows())


@dataclass(frozen=True)
class StoredSilver:
    """Lazy accessors for the cleaned tables in a silver layer."""

    layer: Layer

    @property
    def orders(self) -> DataFrame:
        return self.layer.read(schemas.SILVER_ORDERS)

    @property
    def customers(self) -> DataFrame:
        return self.layer.read(schemas.SILVER_CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.layer.read(schemas.SILVER_PRODUCTS)

    @property
    def items(self) -> DataFrame:
        return self.layer.read(schemas.SILVER_ORDER_ITEMS)


def silver_rebuilds(
    bronze: TableReader,
    silver: Layer,
    rules: Rules,
    sources: Sequence[Source] = SOURCES,
) -> list[Rebuild]:
    """Return rebuilds for silver orders, customers and products, promoting new source fields to columns."""

    def clean_source(step: silver_rows.CleaningStep) -> DataFrame:
        return step.clean(
            promote_added_fields(bronze.read(step.source.bronze), step.spec), rules
        )

    selected_steps = (
        step for step in silver_rows.CLEANING_STEPS if step.source in sources
    )
    return [
        Rebuild(silver.table(step.spec), partial(clean_source, step))
        for step in selected_steps
    ]


def order_lines_rebuild(bronze: Layer, silver: Layer) -> Rebuild:
    """Return the rebuild for silver order lines, falling back to order headers if no lines were ever ingested."""

    def build_order_lines() -> DataFrame:
        bronze_items = bronze.table(schemas.ORDER_ITEMS.bronze)
        records = bronze_items.read() if bronze_items.exists() else None
        return silver_rows.order_lines(records, silver.read(schemas.SILVER_ORDERS))

    return Rebuild(silver.table(schemas.SILVER_ORDER_ITEMS), build_order_lines)


def gold_rebuilds(
    silver: silver_rows.SilverTables, gold: Layer, rules: Rules
) -> list[Rebuild]:
    """Return rebuilds for monthly revenue, top products and lifetime values from the four silver tables.

    Lines and orders, the two largest tables, are joined once for both gold tables that need them.
    """

    @once
    def get_sold_orders() -> DataFrame:
        return materialize(
            gold_rows.build_sold_orders(silver.items, silver.orders, rules)
        )

    def build_monthly_revenue() -> DataFrame:
        return gold_rows.monthly_revenue(get_sold_orders())

    def build_top_products() -> DataFrame:
        return gold_rows.top_products(
            gold_rows.get_eligible_lines(silver, rules), silver.products
        )

    def build_customer_clv() -> DataFrame:
        return gold_rows.customer_clv(get_sold_orders(), silver.customers, rules)

    return [
        Rebuild(gold.table(schemas.GOLD_MONTHLY_REVENUE), build_monthly_revenue),
        Rebuild(gold.table(schemas.GOLD_TOP_PRODUCTS), build_top_products),
        Rebuild(gold.table(schemas.GOLD_CUSTOMER_CLV), build_customer_clv),
    ]


def run_rebuilds(rebuilds: Sequence[Rebuild]) -> dict[str, int]:
    """Overwrite independent tables concurrently and return row counts by table name."""
    spark = rebuilds[0].table.spark
    return run_concurrently(spark, {rebuild.name: rebuild.run for rebuild in rebuilds})


def refresh_silver(
    bronze: TableReader,
    silver: Layer,
    rules: Rules,
    sources: Sequence[Source] = SOURCES,
) -> dict[str, int]:
    """Overwrite the cleaned silver tables. Idempotent except for processing timestamps."""
    return run_rebuilds(silver_rebuilds(bronze, silver, rules, sources))


def refresh_order_lines(bronze: Layer, silver: Layer) -> dict[str, int]:
    """Overwrite the silver order lines. Silver orders must already be up to date."""
    return run_rebuilds([order_lines_rebuild(bronze, silver)])


def refresh_numbered_lines(
    raw_location: str, bronze: Layer, silver: Layer
) -> dict[str, int]:
    """Ingest order line files that include line numbers and overwrite their silver table."""
    ingest(raw_location, bronze, [schemas.NUMBERED_ORDER_ITEMS])
    lines = silver_rows.clean_numbered_lines(
        bronze.read(schemas.NUMBERED_ORDER_ITEMS.bronze)
    )
    return run_rebuilds(
        [Rebuild(silver.table(schemas.SILVER_ORDER_LINES), lambda: lines)]
    )


def refresh_gold(silver: Layer, gold: Layer, rules: Rules) -> dict[str, int]:
    """Overwrite the three KPI tables, partitioned and clustered according to their specs."""
    return run_rebuilds(gold_rebuilds(StoredSilver(silver), gold, rules))


def run_all(
    raw_location: str, bronze: Layer, silver: Layer, gold: Layer, rules: Rules
) -> dict[str, dict[str, int]]:
    """Ingest, clean, aggregate and create the dashboard views. Returns row counts by layer and table."""
    row_counts = {"bronze": ingest(raw_location, bronze)}
    row_counts["silver"] = refresh_silver(bronze, silver, rules) | refresh_order_lines(
        bronze, silver
    )
    row_counts["gold"] = refresh_gold(silver, gold, rules)
    create_views(gold)
    return row_counts
