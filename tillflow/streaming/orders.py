"""Streaming jobs that maintain live tables from the latest version of each order.

A correction can arrive months late, so no watermark could safely evict an order from a state store.
Each job therefore persists its per-order state in its own table, sorted by id so that a batch reads
only the files that may contain its orders. All jobs take a stream of order records with bronze
lineage columns.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import MONEY_TOTAL
from tillflow.layers.silver import clean_orders, is_complete, normalise_orders
from tillflow.operators.latest import latest_with_summary
from tillflow.operators.unions import union_all
from tillflow.plans.merge import (
    build_change_log_spec,
    get_latest_logged,
    log_changes,
    merge_into,
)
from tillflow.rules import Rules
from tillflow.schemas import (
    MONTH_COLUMNS,
    ORDERS,
    SILVER_ORDERS,
    VERSION_COLUMNS,
    TableSpec,
)
from tillflow.scratch import Materializer
from tillflow.sources.layer import Layer
from tillflow.streaming.runner import StreamJob

OPEN_STATUSES = ("PENDING", "SHIPPED")

LIVE_ORDERS = TableSpec(
    "live_orders",
    {**SILVER_ORDERS.columns, "first_landed_at": "timestamp_ntz"},
    key=("order_id",),
    partition_by=MONTH_COLUMNS,
).for_merges()
LIVE_MONTHLY_REVENUE = TableSpec(
    "live_monthly_revenue",
    {
        "order_year": "string",
        "order_month": "string",
        "total_orders": "bigint",
        "high_value_orders": "bigint",
        "priced_orders": "bigint",
        "total_revenue": MONEY_TOTAL,
    },
    key=MONTH_COLUMNS,
)
STALLED_ORDERS = TableSpec(
    "stalled_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "status": "string",
        "overdue_at": "timestamp_ntz",
    },
    key=("order_id",),
).for_merges()
_REVENUE_CHANGE_LOG = build_change_log_spec(
    SILVER_ORDERS,
    "live_monthly_revenue/state",
    *MONTH_COLUMNS,
    "total_amount",
    "is_high_value",
)
# Parquet data skipping works on date columns, but not on timestamp_ntz.
_STATUS_CHANGE_LOG = build_change_log_spec(
    SILVER_ORDERS.with_columns(landed_on="date"),
    "stalled_orders/state",
    "customer_id",
    "status",
    "landed_on",
)
_WATERMARK = TableSpec("stalled_orders/clock", {"_landed_at": "timestamp_ntz"})


def live_orders(records: DataFrame, layer: Layer, rules: Rules) -> StreamJob:
    """Upsert orders into a live silver table, with the arrival time of each order's first complete record.

    A batch rewrites only the files that contain one of its orders.
    """
    orders_table = layer.versioned_table(LIVE_ORDERS)

    def deduplicate_orders(versions: DataFrame) -> DataFrame:
        return latest_with_summary(
            versions,
            ["order_id"],
            VERSION_COLUMNS,
            first_landed_at=F.min("first_landed_at"),
        )

    def upsert_orders(
        batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        updates = normalise_orders(deduplicate_orders(batch_df), rules).select(
            *LIVE_ORDERS.columns
        )
        merge_into(
            orders_table,
            updates,
            batch_id,
            combine=deduplicate_orders,
            keep=materialize,
        )

    complete_records = records.filter(is_complete(ORDERS)).withColumn(
        "first_landed_at", F.col("_landed_at")
    )
    return StreamJob(complete_records, upsert_orders, orders_table)


def live_monthly_revenue(records: DataFrame, layer: Layer, rules: Rules) -> StreamJob:
    """Incrementally maintain monthly order counts and revenue, counting only each order's latest version.

    A new version is added to its month's totals, and the version it replaces is retracted from its own month.
    """
    revenue_table = layer.versioned_table(LIVE_MONTHLY_REVENUE)
    change_log = layer.versioned_table(_REVENUE_CHANGE_LOG)
    measures = [
        name for name in LIVE_MONTHLY_REVENUE.columns if name not in MONTH_COLUMNS
    ]

    def compute_deltas(versions: DataFrame, sign: int) -> DataFrame:
        return versions.selectExpr(
            *MONTH_COLUMNS,
            f"{sign} AS total_orders",
            f"if(is_high_value, {sign}, 0) AS high_value_orders",
            f"nvl2(total_amount, {sign}, 0) AS priced_orders",
            f"{sign} * total_amount AS total_revenue",
        )

    def update_totals(
        batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        changes = log_changes(
            change_log, clean_orders(batch_df, rules), batch_id, materialize
        )
        retractions = changes.filter("_replaced IS NOT NULL").select("_replaced.*")
        totals = (
            union_all(
                [
                    revenue_table.read(),
                    compute_deltas(changes, 1),
                    compute_deltas(retractions, -1),
                ]
            )
            .groupBy(*MONTH_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in measures))
            .filter("total_orders > 0")
            .withColumn(
                "total_revenue", F.expr("if(priced_orders > 0, total_revenue, NULL)")
            )
        )
        revenue_table.overwrite(totals, batch_id)

    return StreamJob(records, update_totals, revenue_table, appended=[change_log])


def stalled_orders(
    records: DataFrame, layer: Layer, rules: Rules, timeout_days: int = 14
) -> StreamJob:
    """Maintain a table of pending and shipped orders with no update for more than `timeout_days`.

    Age is measured against a watermark, the latest arrival time of any complete order record, rather
    than the wall clock, so a replay or an upstream outage does not mark every order as stalled. A batch
    evaluates only its own orders and those that timed out as it advanced the watermark.
    """
    stalled_table, change_log, watermark_table = map(
        layer.versioned_table, (STALLED_ORDERS, _STATUS_CHANGE_LOG, _WATERMARK)
    )
    timeout = timedelta(days=timeout_days)

    def update_stalled_orders(
        batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        cleaned = clean_orders(batch_df, rules).withColumn(
            "landed_on", F.col("_landed_at").cast("date")
        )
        states = log_changes(change_log, cleaned, batch_id, materialize)
        previous_df = watermark_table.read(
            version=watermark_table.version_before(batch_id)
        )
        watermark_table.overwrite(
            previous_df.union(states.select("_landed_at")).selectExpr(
                "max(_landed_at) AS _landed_at"
            ),
            batch_id,
        )
        if previous_watermark := previous_df.dropna().first():
            date_bounds = (
                (watermark[0] - timeout).date()
                for watermark in (previous_watermark, watermark_table.read().first())
            )
            timeout_candidates = change_log.read().filter(
                F.col("landed_on").between(*date_bounds)
                & F.col("status").isin(*OPEN_STATUSES)
            )
            states = get_latest_logged(
                change_log.read(),
                materialize(
                    states.union(timeout_candidates).select("order_id").distinct()
                ),
            )
        overdue_at = F.col("_landed_at") + timeout
        is_stalled = F.col("status").isin(*OPEN_STATUSES) & (
            overdue_at < watermark_table.read().scalar()
        )
        updates = states.withColumns(
            {"overdue_at": overdue_at, "is_stalled": is_stalled}
        )
        merge_into(
            stalled_table,
            updates,
            batch_id,
            delete_where="is_stalled IS NOT TRUE",
            keep=materialize,
        )

    return StreamJob(
        records, update_stalled_orders, stalled_table, appended=[change_log]
    )
