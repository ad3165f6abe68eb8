"""Tests for reading landing files. All file contents, including malformed ones, are synthetic."""

import gzip
import json
import os
from pathlib import Path

import pytest

from tests.sample_shop import deliver
from tests.support import collect_rows
from tillflow.queries.shop import Shop
from tillflow.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SILVER_ORDERS
from tillflow.sources.landing import write_raw_files
from tillflow.streaming.ingest import ingest_new_files


def test_unpack_files_preserves_content_and_is_idempotent(
    spark, hostile_export, tmp_path
):
    shop = Shop(spark, hostile_export)
    raw_dir = tmp_path / "raw zone"
    for _ in range(2):
        shop.unpack_files(raw_location=str(raw_dir))
    written_files = sorted(
        (file.parent.name, file.read_bytes().decode())
        for file in tmp_path.rglob("*")
        if file.is_file()
    )
    assert written_files == collect_rows(
        shop.files.filter("source_name <> 'returns'"), "source_name", "content"
    )


def test_write_raw_files_rejects_paths_inaccessible_to_python_workers(
    spark, hostile_export
):
    with pytest.raises(ValueError, match="not at abfss://"):
        write_raw_files(
            Shop(spark, hostile_export).files, "abfss://raw@account.invalid/zone"
        )
