"""Incremental table updates, driven by replaying the export in batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.operators.changes import diff_snapshots
from tillflow.operators.skew import null_safe_join
from tillflow.operators.unions import labelled_union
from tillflow.plans.incremental import apply_delivery
from tillflow.plans.merge import upsert_latest
from tillflow.queries.shop import (
    START_OF_Q4_2025,
    RULES,
    START_OF_2024,
    START_OF_2025,
    START_OF_Q3_2025,
    Shop,
    create_scratch_layer,
    query,
    write_and_read_back,
    drop_audit_columns,
)
from tillflow.schemas import MONTH_COLUMNS, TRACKED_ORDER_COLUMNS
from tillflow.sources.versioned import VersionedTable


@query
def silver_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders up to mid-2025, then upsert the Q4 and Q3 batches out of order, applying Q3 twice.

    Batches can arrive late or more than once, and a full rebuild for each would be too slow.
    """
    table = create_scratch_layer(spark).versioned_table(
        schemas.SILVER_ORDERS_BY_MONTH.for_merges()
    )
    initial_load, q3_batch, q4_batch = Shop(spark, data_dir).split_at(
        START_OF_Q3_2025, START_OF_Q4_2025
    )
    for batch in (initial_load, q4_batch, q3_batch, q3_batch):
        upsert_latest(table, batch.orders)

    landed_date = F.col("_landed_at").cast("date")
    batch_number = (
        F.when(landed_date < START_OF_Q3_2025, 0)
        .when(landed_date < START_OF_Q4_2025, 1)
        .otherwise(2)
    )
    return table.read().select(
        "order_id",
        *TRACKED_ORDER_COLUMNS,
        F.col("_landed_at").alias("landed_at"),
        batch_number.alias("batch_number")
    )


@query
def silver_orders_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of the orders at each year end, then aggregate every table version by status.

    Time travel keeps past reports reproducible after their orders are corrected.
    """
    shop = Shop(spark, data_dir)
    table = create_scratch_layer(spark).versioned_table(schemas.SILVER_ORDERS)
    for snapshot in (shop.before(START_OF_2024), shop.before(START_OF_2025), shop):
        table.overwrite(snapshot.orders)
    versions = {
        version: table.read(version=version)
        for version in range(1, table.latest_version() + 1)
    }
    return (
        labelled_union("table_version", versions)
        .groupBy("table_version", "status")
        .agg(F.count("*").alias("order_count"), F.sum("total_amount").alias("revenue"))
    )


@query
def silver_orders_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of orders inserted or updated since mid-2025, with their old and new values.

    Downstream systems can apply the changes instead of reloading all orders.
    """
    # A complete record that landed after the cutoff supersedes earlier versions, so each record is cleaned only once.
    baseline, updates = (
        batch.orders for batch in Shop(spark, data_dir).split_at(START_OF_Q3_2025)
    )
    changes = diff_snapshots(
        baseline, updates, "order_id", TRACKED_ORDER_COLUMNS, absent_is_deleted=False
    )
    return write_and_read_back(changes, schemas.SILVER_ORDER_CHANGES)


@query
def gold_monthly_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the months affected by the last quarter's batch, and flag those that changed.

    Shows which reported months were restated by late-arriving records.
    """
    monthly_table = _build_with_last_quarter(
        Shop(spark, data_dir), schemas.GOLD_MONTHLY_REVENUE
    )
    previous = drop_audit_columns(monthly_table.read(version=1))
    current = drop_audit_columns(monthly_table.read())
    row_struct = F.struct(*previous.columns)
    return (
        null_safe_join(
            current,
            previous.select(*MONTH_COLUMNS, row_struct.alias("was")),
            MONTH_COLUMNS,
            "left",
        )
        .withColumn("changed", ~row_struct.eqNullSafe(F.col("was")))
        .drop("was")
    )


@query
def gold_clv_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last quarter's batch into the lifetime value table and return it with each customer's previous segment.

    Most customers are unaffected by a batch and do not need to be recomputed.
    """
    clv_table = _build_with_last_quarter(
        Shop(spark, data_dir), schemas.GOLD_CUSTOMER_CLV
    )
    previous = clv_table.read(version=1).select(
        "customer_id", F.col("clv_segment").alias("previous_segment")
    )
    current = clv_table.read().select(
        "customer_id",
        "email",
        "lifetime_value",
        "total_orders",
        "last_order_date",
        "clv_segment",
    )
    return null_safe_join(current, previous, ["customer_id"], "left")


def _build_with_last_quarter(shop: Shop, spec: schemas.TableSpec) -> VersionedTable:
    """Build a gold table where version 1 is the initial load and version 2 applies the Q4 2025 batch."""
    gold_layer = create_scratch_layer(shop.spark)
    for batch_id, batch in enumerate(shop.split_at(START_OF_Q4_2025)):
        apply_delivery(gold_layer, batch, batch_id, RULES, [spec])
    return gold_layer.versioned_table(spec)
