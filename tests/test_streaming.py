"""Streaming results must not depend on row order, batch boundaries or failures."""

import threading
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import RULES, assert_same_rows, connect_duckdb, collect_rows
from tillflow.functions.money import cast_decimals_to_double
from tillflow.queries.crosscheck import duckdb_sql
from tillflow.queries.shop import Shop
from tillflow.schemas import ORDERS
from tillflow.sources.added_fields import flatten_added_fields
from tillflow.sources.versioned import VersionedTable
from tillflow.streaming.inbox import ReplaySource
from tillflow.streaming.ingest import ingest_new_files
from tillflow.streaming.jobs import LIVE_JOBS, Feeds


def crash_mid_batch(job, monkeypatch):
    """Run the job's next micro-batch and inject a failure right after its first table commit."""
    original_publish = VersionedTable.publish
    first_publish_lock = threading.Lock()

    def publish_once_and_fail(*args, **kwargs):
        if first_publish_lock.acquire(blocking=False):
            original_publish(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(VersionedTable, "publish", publish_once_and_fail)
        job.drain()


def setup_out_of_order_job(shop, layer, name):
    """Return a streaming job and a function that delivers one of three batches, split regardless of arrival order."""
    orders_source, items_source = (
        ReplaySource(shop, table, F.expr("_metadata.row_index % 3"))
        for table in ("raw_orders", "order_items")
    )

    def deliver_batch(batch_id):
        orders_source.deliver(batch_id)
        items_source.deliver(batch_id)

    return (
        LIVE_JOBS[name](
            Feeds(
                lambda: orders_source.stream, lambda: items_source.stream, shop, RULES
            ),
            layer,
        ),
        deliver_batch,
    )


def assert_matches_batch_result(job, export, name):
    expected = connect_duckdb(export).sql(duckdb_sql(name))
    result = job.output.read().withColumnRenamed("_landed_at", "last_landed_at")
    assert_same_rows(
        collect_rows(cast_decimals_to_double(result), *expected.columns),
        expected.fetchall(),
    )


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_stream_matches_batch_result_despite_out_of_order_data_and_crash(
    spark, hostile_export, layer, monkeypatch, name
):
    job, deliver_batch = setup_out_of_order_job(
        Shop(spark, hostile_export), layer, name
    )
    for batch_id in range(3):
        deliver_batch(batch_id)
        if batch_id == 1:
            crash_mid_batch(job, monkeypatch)
        job.drain()
    version_before_rerun = job.output.latest_version()
    job.drain()
    assert job.output.latest_version() == version_before_rerun == 3
    assert_matches_batch_result(job, hostile_export, name)


@pytest.mark.parametrize("name", ["stream_monthly_revenue", "stream_order_item_match"])
def test_compaction_between_batches_preserves_results(
    spark, hostile_export, layer, name
):
    job, deliver_batch = setup_out_of_order_job(
        Shop(spark, hostile_export), layer, name
    )
    for batch_id in range(3):
        deliver_batch(batch_id)
        replace(job, compact_every=2).drain()
    assert all(
        table.version(3).same_rows and table.latest_version() == 4
        for table in job.appended
    )
    assert_matches_batch_result(job, hostile_export, name)


def test_files_are_ingested_exactly_once_despite_crash(tmp_path, layer, monkeypatch):
    folder = tmp_path / "raw" / "orders"
    folder.mkdir(parents=True)
    for index in range(3):
        (folder / f"file{index}").write_text(
            f"coupon_code,order_id\nc{index},o{index}\n"
        )
    job = ingest_new_files(str(folder.parent), layer, ORDERS, max_files_per_batch=2)

    crash_mid_batch(job, monkeypatch)
    job.drain()
    ingested_rows = collect_rows(flatten_added_fields(job.output.read(), "order_id"))
    assert ingested_rows == [
        (f"o{index}", "coupon_code", f"c{index}") for index in range(3)
    ]
