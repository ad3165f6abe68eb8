"""Streaming tables built from the order line stream, which must have the bronze column `_landed_at`."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import MONEY_TOTAL
from tillflow.functions.times import MICROS_PER_HOUR, epoch_micros
from tillflow.operators.ranking import top_n_per_group
from tillflow.operators.skew import salted_lookup
from tillflow.plans.merge import merge_into
from tillflow.schemas import ORDER_ITEMS, TableSpec
from tillflow.scratch import Materializer
from tillflow.sources.layer import Layer
from tillflow.streaming.runner import StreamJob

MONTHLY_UNITS = TableSpec(
    "product_leaderboard/state",
    {"month_start": "date", "product_id": "string", "units_sold": "bigint"},
    key=("month_start", "product_id"),
    partition_by=("month_start",),
)
PRODUCT_LEADERBOARD = TableSpec(
    "product_leaderboard",
    {**MONTHLY_UNITS.columns, "product_revenue": MONEY_TOTAL, "revenue_rank": "int"},
    key=MONTHLY_UNITS.key,
    partition_by=("month_start",),
    is_summary=True,
)
ARRIVALS = TableSpec(
    "order_line_matches/state",
    {
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "quantity": "int",
        "landed_at": "timestamp_ntz",
        "is_line": "boolean",
        "landing_month": "date",
    },
    partition_by=("landing_month",),
    arrives_in_order=True,
)
ORDER_LINE_MATCHES = TableSpec(
    "order_line_matches",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_landed_at": "timestamp_ntz",
        "product_id": "string",
        "quantity": "int",
        "item_landed_at": "timestamp_ntz",
    },
)

_ORDER_RECORD_COLUMNS = ["order_id", "customer_id", "landed_at"]
# Bucket width as a multiple of the join tolerance. At 8, only a quarter of the order records need a second bucket.
_BUCKET_WIDTH_FACTOR = 8


def product_leaderboard(
    items_df: DataFrame, products_df: DataFrame, layer: Layer, top_n: int = 10
) -> StreamJob:
    """Build a job that maintains the top products by revenue per arrival month, using silver product prices.

    Returns can push a product out of the top N, so the state table tracks units sold for all products,
    and the months affected by each batch are re-ranked.
    """
    units_table = layer.versioned_table(MONTHLY_UNITS)
    leaderboard_table = layer.versioned_table(PRODUCT_LEADERBOARD)
    prices_df = products_df.filter("price IS NOT NULL").select("product_id", "price")

    def aggregate_units(df: DataFrame) -> DataFrame:
        return df.groupBy(*MONTHLY_UNITS.key).agg(
            F.sum("units_sold").alias("units_sold")
        )

    def process_batch(
        batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        merge_result = merge_into(
            units_table,
            aggregate_units(batch_df),
            batch_id,
            combine=aggregate_units,
            keep=materialize,
        )
        revenue_df = (
            units_table.read(partitions=merge_result.partitions)
            .join(prices_df, "product_id")
            .selectExpr(*MONTHLY_UNITS.columns, "units_sold * price AS product_revenue")
        )
        ranked_df = top_n_per_group(
            revenue_df,
            ["month_start"],
            "product_revenue",
            top_n,
            "revenue_rank",
            materialize,
        )
        leaderboard_table.replace_partitions(
            ranked_df, merge_result.partitions, batch_id
        )

    sales_df = items_df.dropna(subset=["product_id", "quantity"]).selectExpr(
        "trunc(_landed_at, 'month') AS month_start",
        "product_id",
        "quantity AS units_sold",
    )
    return StreamJob(sales_df, process_batch, leaderboard_table)


def order_line_matches(
    orders_df: DataFrame, items_df: DataFrame, layer: Layer, within_hours: int = 24
) -> StreamJob:
    """Build a job that joins order records to their lines and appends pairs that landed at most `within_hours` apart.

    Either side may arrive first and be read arbitrarily late. Spark's built-in stream-stream join would
    have to drop late rows or keep all history in its state store. Instead, history is stored in a table
    partitioned by month, and each batch reads only the partitions that overlap its join window. Order
    records are deduplicated, whereas duplicate lines each produce a match.
    """
    arrivals_table = layer.versioned_table(ARRIVALS)
    matches_table = layer.versioned_table(ORDER_LINE_MATCHES)
    tolerance = timedelta(hours=within_hours)

    def process_batch(
        batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        previous_version = arrivals_table.version_before(batch_id)
        arrivals_table.append(batch_df, batch_id)
        incoming_df = arrivals_table.written_since(previous_version).withColumn(
            "is_new", F.lit(True)
        )
        history_df = _filter_to_join_window(
            arrivals_table.read(version=previous_version), incoming_df, tolerance
        )
        candidates_df = incoming_df.unionByName(
            history_df.withColumn("is_new", F.lit(False))
        )
        distinct_orders_df = (
            candidates_df.filter("NOT is_line")
            .groupBy(*_ORDER_RECORD_COLUMNS)
            .agg(F.every("is_new").alias("is_new"))
        )
        matches_table.append(
            _find_new_matches(
                distinct_orders_df, candidates_df.filter("is_line"), within_hours
            ),
            batch_id,
        )

    combined_df = (
        orders_df.selectExpr(
            "order_id", "customer_id", "_landed_at", "false AS is_line"
        )
        .filter("customer_id IS NOT NULL")
        .unionByName(
            items_df.withColumn("is_line", F.lit(True)), allowMissingColumns=True
        )
        .filter("order_id IS NOT NULL")
        .withColumns(
            {
                "landed_at": F.col("_landed_at"),
                "landing_month": F.trunc("_landed_at", "month"),
            }
        )
    )
    return StreamJob(
        combined_df.select(*ARRIVALS.columns),
        process_batch,
        matches_table,
        appended=[arrivals_table, matches_table],
    )


def _filter_to_join_window(
    history_df: DataFrame, incoming_df: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Filter history to the batch's time range plus or minus `tolerance`, pruning month partitions outside it."""
    window_start, window_end = incoming_df.select(
        F.min("landed_at") - tolerance, F.max("landed_at") + tolerance
    ).first()
    if window_start is None:
        return history_df.filter("false")
    return history_df.filter(
        F.col("landing_month").between(
            window_start.date().replace(day=1), window_end.date()
        )
    ).filter(
        f"landed_at BETWEEN TIMESTAMP_NTZ '{window_start}' AND TIMESTAMP_NTZ '{window_end}'"
    )


def _find_new_matches(
    orders_df: DataFrame, items_df: DataFrame, within_hours: int
) -> DataFrame:
    """Return the matches where at least one side has `is_new` set.

    The join key includes a time bucket, so rows of a high-volume order are only compared with those close in time.
    """
    tolerance_micros = within_hours * MICROS_PER_HOUR

    def get_time_bucket(offset_micros: int = 0) -> Column:
        return F.floor(
            (epoch_micros("landed_at") + offset_micros)
            / (_BUCKET_WIDTH_FACTOR * tolerance_micros)
        )

    orders_df = orders_df.select(
        "order_id",
        "customer_id",
        F.col("landed_at").alias("order_landed_at"),
        F.col("is_new").alias("is_new_record"),
        F.explode(
            F.sequence(
                get_time_bucket(-tolerance_micros), get_time_bucket(tolerance_micros)
            )
        ).alias("bucket"),
    )
    items_df = items_df.select(
        *ORDER_ITEMS.columns,
        F.col("landed_at").alias("item_landed_at"),
        "is_new",
        get_time_bucket().alias("bucket"),
    )
    return (
        salted_lookup(
            items_df, orders_df.hint("merge"), "order_id", "inner", also_on=["bucket"]
        )
        .filter("is_new OR is_new_record")
        .filter(
            f"abs(item_landed_at - order_landed_at) <= INTERVAL {within_hours:d} HOURS"
        )
        .select(*ORDER_LINE_MATCHES.columns)
    )
