"""Queries that clean the exported records and write them to silver tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.layers.silver import (
    CLEANING_STEPS,
    build_order_product_bridge,
    customer_versions,
    price_versions,
)
from tillflow.operators.unions import labelled_union, union_all
from tillflow.plans.ingest import ingest
from tillflow.plans.refresh import refresh_numbered_lines, refresh_silver
from tillflow.plans.update import update_bronze, update_silver
from tillflow.quality.records import (
    QUARANTINE,
    reconcile_row_counts,
    find_invalid_records,
)
from tillflow.queries.shop import (
    RULES,
    START_OF_2025,
    Shop,
    create_scratch_layer,
    query,
    write_and_read_back,
    drop_audit_columns,
)
from tillflow.schemas import CUSTOMERS, ORDERS, SOURCES
from tillflow.scratch import new_scratch_path
from tillflow.sources.added_fields import flatten_added_fields
from tillflow.sources.landing import write_raw_files


@query
def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete record per order, parsed, with calendar fields and a high-value flag.

    The source resends an order on every change, so orders must be deduplicated.
    """
    return drop_audit_columns(
        write_and_read_back(Shop(spark, data_dir).orders, schemas.SILVER_ORDERS)
    )


@query
def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's latest complete record, with normalised email, name, phone and country.

    Contact details can only be compared and used in one spelling.
    """
    return drop_audit_columns(
        write_and_read_back(Shop(spark, data_dir).customers, schemas.SILVER_CUSTOMERS)
    )


@query
def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete record per product, with a parsed price and price tier.

    Product revenue is calculated from this current price.
    """
    return drop_audit_columns(
        write_and_read_back(Shop(spark, data_dir).products, schemas.SILVER_PRODUCTS)
    )


@query
def silver_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver refresh twice on the same tables and reconcile input and output row counts.

    Shows that the refresh is idempotent and that every dropped record is accounted for.
    """
    shop = Shop(spark, data_dir)
    silver = create_scratch_layer(spark)
    refresh_silver(shop, silver, RULES)
    counts = refresh_silver(shop, silver, RULES)
    reconciliations = {
        source.name: reconcile_row_counts(
            shop.records(source), source, counts[source.name]
        )
        for source in SOURCES
    }
    return labelled_union("table_name", reconciliations)


@query
def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that cleaning drops or cannot parse, and return one row per validation error.

    Tells the source system exactly what to correct.
    """
    shop = Shop(spark, data_dir)
    quarantine_df = write_and_read_back(
        union_all(
            find_invalid_records(shop.records(source), source) for source in SOURCES
        ),
        QUARANTINE,
    )
    return quarantine_df.select("*", F.inline("faults")).select(
        "source_name",
        "source_file",
        F.col("line_no").cast("int"),
        "column_name",
        "reason",
        "record_id",
        "raw_value",
    )


@query
def order_items_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order-to-product bridge from order lines, falling back to the header for orders with none.

    Without a line, an order would be missing from every gold table.
    """
    shop = Shop(spark, data_dir)
    return write_and_read_back(
        build_order_product_bridge(shop.items, shop.orders), schemas.SILVER_ORDER_ITEMS
    )


@query
def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order files in two batches and propagate the coupon code added in later files to silver.

    A new upstream field should reach analysts without a code change.
    """
    bronze = create_scratch_layer(spark)
    silver = create_scratch_layer(spark)
    for batch in Shop(spark, data_dir).split_at(START_OF_2025):
        ingest(batch.unpack_files(ORDERS.name), bronze, [ORDERS])
        refresh_silver(bronze, silver, RULES, [ORDERS])
    orders_df = silver.read(schemas.SILVER_ORDERS.with_columns(coupon_code="string"))
    return orders_df.select(
        "order_id",
        "customer_id",
        "order_date",
        "total_amount",
        "quantity",
        "coupon_code",
    )


@query
def silver_added_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history, load the rest incrementally, and return every undeclared field value in silver.

    New upstream fields must be preserved so that they are available when consumers need them.
    """
    bronze, silver = (
        replace(create_scratch_layer(spark), versioned=True)
        for _ in ("bronze", "silver")
    )
    history, recent = Shop(spark, data_dir).split_at(START_OF_2025)
    ingest(history.unpack_files(), bronze)
    update_silver(bronze, silver, RULES)
    update_bronze(recent.unpack_files(), bronze)
    update_silver(bronze, silver, RULES)
    records_by_source = {
        source.name: silver.read(spec).select(
            F.col(source.key).alias("record_id"), schemas.ADDED_FIELDS
        )
        for source, _, spec in CLEANING_STEPS
    }
    return flatten_added_fields(
        labelled_union("source_name", records_by_source), "source_name", "record_id"
    )


@query
def silver_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the numbered order line files and keep each line's latest record, valued at the price paid.

    Deduplicating by line ID counts a resent line once but keeps two identical purchases separate.
    """
    raw_location = new_scratch_path(spark)
    silver = create_scratch_layer(spark)
    write_raw_files(
        Shop(spark, data_dir).table("landing_line_files"),
        raw_location,
        [schemas.NUMBERED_ORDER_ITEMS],
    )
    refresh_numbered_lines(raw_location, create_scratch_layer(spark), silver)
    return drop_audit_columns(silver.read(schemas.SILVER_ORDER_LINES))


@query
def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of customer contact details, with validity intervals.

    Supports point-in-time customer lookups.
    """
    history_df = customer_versions(Shop(spark, data_dir).records(CUSTOMERS), RULES)
    return write_and_read_back(history_df, schemas.SILVER_CUSTOMER_HISTORY)


@query
def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of product prices, with price tiers and validity intervals.

    Supports point-in-time price lookups.
    """
    history_df = price_versions(Shop(spark, data_dir).records(schemas.PRODUCTS), RULES)
    return write_and_read_back(history_df, schemas.SILVER_PRICE_HISTORY)
