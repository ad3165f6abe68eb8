"""Tests for the I/O cost of ingesting new files. All input data is synthetic."""

import gzip
import json

import pytest
from tests.test_merge_costs import track_row_io
from tillflow.schemas import ORDERS, PRODUCTS
from tillflow.streaming import ingest


def make_file_content(source, num_records):
    if source == PRODUCTS:
        return json.dumps(
            [{"product_id": f"p{i}", "price": 1.5} for i in range(num_records)]
        ).encode()
    return "".join(
        ["order_id,quantity\n", *(f"o{i},1\n" for i in range(num_records))]
    ).encode()


def write_raw_files(raw_dir, source, files):
    (raw_dir / source.name).mkdir(parents=True)
    for name, content in files.items():
        (raw_dir / source.name / name).write_bytes(content)
    return str(raw_dir)


def test_small_file_rows_are_written_only_to_bronze(spark, layer, tmp_path):
    raw_dir = write_raw_files(
        tmp_path / "raw",
        ORDERS,
        {f"{i}.csv": make_file_content(ORDERS, 100) for i in range(5)},
    )
    with track_row_io(spark, tmp_path / "events") as io_metrics:
        ingest.ingest_new_files(raw_dir, layer, ORDERS).drain()
    assert io_metrics.written == layer.read(ORDERS.bronze).count() == 500
