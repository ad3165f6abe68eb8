"""Streaming jobs that monitor order records: ingestion volumes and high-value alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.classes import is_cancelled, is_high_value
from tillflow.functions.money import MONEY
from tillflow.functions.parsing import parse_money
from tillflow.functions.text import normalise_code
from tillflow.layers.silver import is_complete
from tillflow.operators.pruning import KeySet
from tillflow.operators.skew import hot_keys, salted_lookup
from tillflow.rules import Rules
from tillflow.schemas import ORDERS, TableSpec
from tillflow.scratch import Materializer
from tillflow.sources.layer import Layer
from tillflow.streaming.runner import StreamJob

ARRIVAL_WINDOWS = TableSpec(
    "arrival_windows",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "record_count": "bigint",
        "incomplete_count": "bigint",
        "cancelled_count": "bigint",
    },
)
HIGH_VALUE_ALERTS = TableSpec(
    "high_value_alerts",
    {
        "order_id": "string",
        "customer_id": "string",
        "total_amount": MONEY,
        "email": "string",
        "country_code": "string",
    },
    cluster_by=("order_id",),
)


def arrival_windows(
    records: DataFrame,
    layer: Layer,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> StreamJob:
    """Count total, incomplete and cancelled order records in sliding windows of arrival time.

    There is no watermark, so late records are still counted. The state holds three counts per window,
    so it grows with the number of windows rather than the number of records.
    """
    windows_table = layer.versioned_table(ARRIVAL_WINDOWS)
    counts = (
        records.groupBy(F.window("_landed_at", window_duration, slide_duration))
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(~is_complete(ORDERS)).alias("incomplete_count"),
            F.count_if(is_cancelled(normalise_code("status"))).alias("cancelled_count"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )

    def write_counts(
        batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        if not windows_table.overwrite(batch_df, batch_id):
            # The write skips a replayed batch. Force evaluation, since Spark only commits state for a computed batch.
            batch_df.count()

    return StreamJob(
        counts, write_counts, windows_table, output_mode="complete", state_partitions=4
    )


def high_value_alerts(
    records: DataFrame, customers: DataFrame, layer: Layer, rules: Rules
) -> StreamJob:
    """Append alerts for high-value orders, enriched with contact details from silver `customers`.

    Alerts are deduplicated by order, customer and amount. A status change never raises a new alert,
    however late it arrives, but a corrected amount or customer does. The alerts table is append-only,
    so it is the only state the job needs, and each batch prunes its read of the table by order id.
    """
    alerts_table = layer.versioned_table(HIGH_VALUE_ALERTS)
    high_value_orders = (
        records.filter(is_complete(ORDERS))
        .select(
            "order_id",
            "customer_id",
            parse_money(F.col("total_amount")).alias("total_amount"),
        )
        .filter(is_high_value(F.col("total_amount"), rules))
    )
    contacts = customers.select("customer_id", "email", "country_code")

    def append_alerts(
        batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        candidates = materialize(batch_df.distinct())
        new_alerts = candidates.join(
            KeySet(candidates).rows_in(alerts_table.read()), candidates.columns, "anti"
        )
        alerts_table.append(
            salted_lookup(
                new_alerts,
                contacts,
                "customer_id",
                hot=hot_keys(candidates, "customer_id"),
            ),
            batch_id,
        )

    return StreamJob(
        high_value_orders, append_alerts, alerts_table, appended=[alerts_table]
    )
