"""Registry of streaming jobs, keyed by name."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillflow.layers.silver import SilverTables
from tillflow.rules import Rules
from tillflow.sources.layer import Layer
from tillflow.streaming import lines, monitoring, orders
from tillflow.streaming.runner import StreamJob


@dataclass(frozen=True)
class Feeds:
    """Inputs to the streaming jobs. Streams are opened lazily, only when a job needs them.

    Attributes:
        records, items: Factories for the streams of bronze order records and order lines.
        silver: The customer and product lookup tables used to enrich the streams.
    """

    records: Callable[[], DataFrame]
    items: Callable[[], DataFrame]
    silver: SilverTables
    rules: Rules


LIVE_JOBS: Mapping[str, Callable[[Feeds, Layer], StreamJob]] = {
    "stream_silver_orders": lambda feeds, layer: orders.live_orders(
        feeds.records(), layer, feeds.rules
    ),
    "stream_monthly_revenue": lambda feeds, layer: orders.live_monthly_revenue(
        feeds.records(), layer, feeds.rules
    ),
    "stream_stalled_orders": lambda feeds, layer: orders.stalled_orders(
        feeds.records(), layer, feeds.rules
    ),
    "stream_arrival_windows": lambda feeds, layer: monitoring.arrival_windows(
        feeds.records(), layer
    ),
    "stream_high_value_alerts": lambda feeds, layer: monitoring.high_value_alerts(
        feeds.records(), feeds.silver.customers, layer, feeds.rules
    ),
    "stream_order_item_match": lambda feeds, layer: lines.order_line_matches(
        feeds.records(), feeds.items(), layer
    ),
    "stream_top_products": lambda feeds, layer: lines.product_leaderboard(
        feeds.items(), feeds.silver.products, layer
    ),
}
