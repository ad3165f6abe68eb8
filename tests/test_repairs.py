"""Tests for delivery rollback and customer erasure in the sample shop. The additional files are synthetic."""

import os
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest

from tests.sample_shop import deliver, populate_raw_zone
from tests.support import RULES, collect_rows, collect_dashboard_rows
from tillflow import Layer, schemas
from tillflow.plans.erasure import ERASURE_LOG
from tillflow.plans.recall import RECALLED_ORDERS, recall_orders

LAYERS = "bronze silver gold"


def set_arrival_time(folder, date_parts, pattern="first"):
    for file in folder.rglob(pattern):
        os.utime(file, (0, datetime(*date_parts, tzinfo=timezone.utc).timestamp()))


@pytest.fixture
def layers(spark, tmp_path):
    populate_raw_zone(tmp_path / "raw")
    set_arrival_time(tmp_path / "raw", (2025, 7, 1))
    return [Layer(spark, str(tmp_path / name)) for name in LAYERS.split()]


@pytest.mark.parametrize("job", ["run", "update"])
def test_recall_rolls_back_bad_delivery(command, lake, layers, tmp_path, job):
    header = "order_id,customer_id,product_id,quantity,order_date,total_amount"
    deliver(
        tmp_path / "raw" / "orders", bad=f"{header}\nA8,sven,map,6,2025-07-02,4800\n"
    )
    set_arrival_time(tmp_path / "raw", (2025, 7, 8), "bad")
    command(job, f"raw {LAYERS}", f"--as-of={RULES.as_of}")

    date_range = date(2025, 7, 8), date(2025, 7, 9)
    assert collect_dashboard_rows(recall_orders(*layers, *date_range, RULES)) == [
        ("gold_customer_clv", "ines", "update", 1935.25, 1983.25),
        ("gold_customer_clv", "sven", "delete", 4800.0, None),
        ("gold_monthly_revenue", "2025-06", "insert", None, 48.0),
        ("gold_monthly_revenue", "2025-07", "delete", 4800.0, None),
        ("silver_orders", "A8", "update", 4800.0, 48.0),
    ]
    assert collect_dashboard_rows(recall_orders(*layers, *date_range, RULES)) == []
    if job == "update":
        command(job, f"raw {LAYERS}", f"--as-of={RULES.as_of}")

    bronze, silver, gold = layers
    assert (
        bronze.read(schemas.ORDERS.bronze).count(),
        bronze.read(RECALLED_ORDERS).count(),
    ) == (9, 1)
    assert collect_dashboard_rows(
        silver.read(schemas.SILVER_ORDERS)
    ) == collect_dashboard_rows(lake["silver"].read(schemas.SILVER_ORDERS))
    assert all(
        collect_dashboard_rows(gold.read(spec))
        == collect_dashboard_rows(lake["gold"].read(spec))
        for spec in schemas.GOLD_TABLES
    )


def test_erasure_removes_pii_from_all_files_and_preserves_metrics(
    command, layers, tmp_path
):
    deliver(
        tmp_path / "raw" / "customers",
        old="customer_id,email,nickname\nravi,ravi@old.test,ravioli,surplus\n",
    )
    set_arrival_time(tmp_path / "raw", (2025, 7, 2), "old")
    deliver(tmp_path / "raw" / "orders", incomplete="customer_id\nines\nomar\npia\n")
    set_arrival_time(tmp_path / "raw", (2025, 8, 1), "incomplete")
    command("run", f"raw {LAYERS}")

    def list_parquet_files():
        return {
            file
            for name in LAYERS.split()
            for file in (tmp_path / name).rglob("*.parquet")
        }

    assert command("erase", LAYERS, "--retention-date=2025-08-01") == {
        "paths_to_expire": []
    }
    files = list_parquet_files()
    contents = str([pq.ParquetFile(file).read().to_pylist() for file in files]).lower()
    assert "ines@" in contents and not any(
        pii in contents for pii in ("ravi@", "ravioli", "sven@")
    )

    bronze, _, gold = layers
    assert collect_rows(bronze.read(ERASURE_LOG), "customer_id") == [
        ("ravi",),
        ("sven",),
    ]
    assert collect_dashboard_rows(gold.read(schemas.GOLD_CUSTOMER_CLV))[-1][:5] == (
        "ravi",
        None,
        "",
        "IN",
        61.10,
    )
    command("erase", LAYERS, "--retention-date=2025-08-01")
    assert list_parquet_files() == files
