"""The I/O cost of merging a fixed batch must stay roughly constant as history grows 10x. Orders are synthetic."""

import json
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import pytest

from tests.support import RULES, create_df, collect_rows
from tillflow.layers.silver import CONTACT_COLUMNS, clean_customers, clean_orders
from tillflow.operators.pruning import KeySet
from tillflow.plans.incremental import apply_delivery
from tillflow.plans.merge import upsert_latest
from tillflow.plans.update import merged_orders_spec
from tillflow.scratch import materialize
from tillflow.sources.deliveries import as_bronze
from tillflow.sources.table import MERGE_ROWS_PER_FILE_KEY
from tillflow.streaming.jobs import LIVE_JOBS, Feeds

LAST = 100_000


@contextmanager
def track_row_io(spark, folder):
    """Count the rows that Spark tasks read and write within the block, using a dedicated event log."""
    folder.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    io_metrics = SimpleNamespace()
    try:
        yield io_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    task_metrics = [
        json.loads(line)["Task Metrics"]
        for line in (folder / "log").open()
        if '"Task Metrics"' in line
    ]
    io_metrics.read = sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics
    )
    io_metrics.written = sum(
        task["Output Metrics"]["Records Written"] for task in task_metrics
    )


def make_batch(ids_df, landed_at):
    """Build a batch with 100 orders per day, one line item per order and five orders per customer."""
    date_expr = "date_add(DATE '2023-01-01', int(id / 100))"
    metadata_exprs = [
        f"cast({landed_at or date_expr} AS timestamp_ntz) AS landed_at",
        "'file' AS source_file",
        "id AS line_no",
    ]
    id_exprs = [
        "format_string('o%07d', id) AS order_id",
        "format_string('c%07d', id DIV 5) AS customer_id",
    ]
    field_exprs = [
        "'p' AS product_id",
        f"string({date_expr}) AS order_date",
        "'pending' AS status",
        "1 AS quantity",
    ]
    amount_expr = f"'{3000 if landed_at else 2000}' AS total_amount"
    records = as_bronze(
        ids_df.selectExpr(*id_exprs, *field_exprs, amount_expr, *metadata_exprs),
        "orders",
    )
    customers = as_bronze(
        ids_df.selectExpr(
            id_exprs[1],
            *(f"'x' AS {name}" for name in CONTACT_COLUMNS),
            *metadata_exprs,
        ),
        "customers",
    )
    return SimpleNamespace(
        records=records,
        items=records,
        orders=clean_orders(records, RULES),
        customers=clean_customers(customers, RULES),
    )


def live(job_name):
    def apply_batch(layer, delivery, batch):
        job = LIVE_JOBS[job_name](
            Feeds(lambda: delivery.records, None, delivery, RULES), layer
        )
        job.handle(job.stream, batch, materialize)

    return apply_batch


def upsert(layer, delivery, batch):
    upsert_latest(
        layer.versioned_table(merged_orders_spec(RULES)), delivery.orders, batch
    )


STREAMS = [
    "stream_silver_orders",
    "stream_monthly_revenue",
    "stream_stalled_orders",
    "stream_high_value_alerts",
]
JOBS = {
    "upsert": upsert,
    "gold": partial(apply_delivery, rules=RULES),
    **{name: live(name) for name in STREAMS},
}


@pytest.mark.parametrize("name", JOBS)
def test_row_io_does_not_scale_with_history_size(
    spark, settings, layer, tmp_path, name
):
    settings({MERGE_ROWS_PER_FILE_KEY: 1000, "parquet.page.row.count.limit": 1000})
    recent_and_late_ids = spark.range(LAST - 50, LAST + 50).union(
        spark.range(LAST - 4000, LAST - 3999)
    )
    costs = []
    for history_size in (5000, 50_000):
        isolated_layer = replace(layer, location=f"{layer.location}/{history_size}")
        JOBS[name](
            isolated_layer, make_batch(spark.range(LAST - history_size, LAST), None), 0
        )
        with track_row_io(spark, tmp_path / f"events{history_size}") as io_metrics:
            JOBS[name](
                isolated_layer, make_batch(recent_and_late_ids, "'2025-09-27'"), 1
            )
        costs.append(io_metrics)
    baseline, scaled = costs
    assert (
        0 < scaled.read <= 1.5 * baseline.read
        and 0 < scaled.written <= 1.5 * baseline.written
    )


def test_pruned_lookups_find_every_key(spark):
    stored_keys = [
        (key,)
        for key in [
            None,
            "",
            " ",
            "é",
            "\U0001f600",
            *(f"{n * 7919 % 1000:x}" for n in range(1000)),
        ]
    ]
    table = materialize(create_df(spark, stored_keys, "key string"))
    for lookup_keys in ([], stored_keys[:5], stored_keys[::3], [("absent",)]):
        assert set(
            collect_rows(
                KeySet(create_df(spark, lookup_keys, "key string")).rows_in(table)
            )
        ) == set(lookup_keys) & set(stored_keys)
