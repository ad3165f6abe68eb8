"""Queries that replay the export through the streaming jobs to simulate a rollout.

Each job backfills the history up to mid-2025 and then processes the two remaining quarters, stopping
and restarting from its checkpoint between batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow.queries.shop import (
    START_OF_Q4_2025,
    RULES,
    START_OF_Q3_2025,
    Shop,
    create_scratch_layer,
    query,
)
from tillflow.schemas import ORDERS, TRACKED_ORDER_COLUMNS
from tillflow.scratch import materialize
from tillflow.session import run_concurrently
from tillflow.streaming import lines, monitoring, orders
from tillflow.streaming.inbox import ReplaySource, replay, assign_replay_batch

_WAVE_CUTOFFS = (START_OF_Q3_2025, START_OF_Q4_2025)
_NUM_WAVES = len(_WAVE_CUTOFFS) + 1


@query
def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep silver orders up to date from the stream of raw order records.

    Support staff need an order's state before the next batch run.
    """
    source = _create_inbox(Shop(spark, data_dir), "raw_orders")
    job = orders.live_orders(source.stream, create_scratch_layer(spark), RULES)
    return replay(job, [source], _NUM_WAVES).selectExpr(
        "order_id",
        *TRACKED_ORDER_COLUMNS,
        "is_high_value",
        "first_landed_at",
        "_landed_at AS last_landed_at"
    )


@query
def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live monthly revenue, retracting an order's previous contribution when it is updated.

    Summing raw records would count every status change as a sale.
    """
    source = _create_inbox(Shop(spark, data_dir), "raw_orders")
    job = orders.live_monthly_revenue(source.stream, create_scratch_layer(spark), RULES)
    return replay(job, [source], _NUM_WAVES).drop("priced_orders")


@query
def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pending or shipped orders with no updates for two weeks.

    Lets staff follow up before the customer complains.
    """
    source = _create_inbox(Shop(spark, data_dir), "raw_orders")
    job = orders.stalled_orders(source.stream, create_scratch_layer(spark), RULES)
    return replay(job, [source], _NUM_WAVES)


@query
def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the volume and completeness of incoming order records in 24-hour sliding windows.

    A drop in volume or a rise in incomplete records indicates a broken feed.
    """
    source = _create_inbox(
        Shop(spark, data_dir), "raw_orders", *ORDERS.critical, "status"
    )
    job = monitoring.arrival_windows(source.stream, create_scratch_layer(spark))
    return replay(job, [source], _NUM_WAVES)


@query
def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per high-value order amount, enriched with the customer's contact details.

    Large orders should be reviewed before they ship.
    """
    shop = Shop(spark, data_dir)
    source = _create_inbox(shop, "raw_orders", *ORDERS.critical)
    customers_df = materialize(
        shop.customers.select("customer_id", "email", "country_code")
    )
    job = monitoring.high_value_alerts(
        source.stream, customers_df, create_scratch_layer(spark), RULES
    )
    return replay(job, [source], _NUM_WAVES)


@query
def stream_order_item_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order records to the order lines that landed up to 24 hours before or after them.

    Fulfilment needs both, and they arrive in separate feeds.
    """
    shop = Shop(spark, data_dir)
    staging_jobs = {
        "records": partial(
            _create_inbox, shop, "raw_orders", "order_id", "customer_id"
        ),
        "items": partial(_create_inbox, shop, "order_items"),
    }
    orders_source, items_source = run_concurrently(spark, staging_jobs).values()
    job = lines.order_line_matches(
        orders_source.stream, items_source.stream, create_scratch_layer(spark)
    )
    return replay(job, [orders_source, items_source], _NUM_WAVES)


@query
def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live monthly product leaderboard from the stream of order lines.

    Shows trending products before the month ends.
    """
    shop = Shop(spark, data_dir)
    source = _create_inbox(shop, "order_items", "product_id", "quantity")
    prices_df = materialize(shop.products.select("product_id", "price"))
    job = lines.product_leaderboard(
        source.stream, prices_df, create_scratch_layer(spark)
    )
    return replay(job, [source], _NUM_WAVES)


def _create_inbox(shop: Shop, table_name: str, *needed: str) -> ReplaySource:
    return ReplaySource(
        shop,
        table_name,
        assign_replay_batch(_WAVE_CUTOFFS),
        [*needed, "landed_at"] if needed else ["*"],
    )
