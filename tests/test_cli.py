"""CLI tests using the sample shop and additional synthetic input files."""

import pytest
from pyspark.sql import functions as F

from tests.sample_shop import deliver, populate_raw_zone
from tests.support import collect_rows, collect_dashboard_rows
from tillflow import Layer
from tillflow.streaming.lines import PRODUCT_LEADERBOARD

LINES_CSV = "order_id,product_id,quantity\nA1,tent,1\nA1,tent,1\nA2,,1\n"
MOVED_OUT_OF_JUNE = (
    "order_id,customer_id,order_date,total_amount\nA8,ines,2025-04-29,48\n"
)


def test_rerun_appends_to_bronze_only(spark, command, tmp_path):
    populate_raw_zone(tmp_path / "raw")
    deliver(tmp_path / "raw" / "order_items", first=LINES_CSV)
    options = ["--as-of=2025-06-18", "--gold-value=2500", "--database=run_twice"]
    reports = [command("run", "raw bronze silver gold", *options) for _ in range(2)]

    assert reports[0] == reports[1]
    assert reports[1]["silver"]["order_items"] == 8
    assert spark.read.parquet(str(tmp_path / "bronze" / "orders")).count() == 18
    assert (
        spark.read.parquet(str(tmp_path / "silver" / "orders"))
        .agg(F.min("days_since_order"))
        .first()[0]
        == 1
    )
    assert collect_dashboard_rows(spark.newSession().table("run_twice.vw_kpi_summary"))[
        0
    ][:2] == (10644.35, 8)
    assert [
        row[:2] for row in collect_dashboard_rows(spark.table("vw_clv_summary"))
    ] == [("BRONZE", 2), ("GOLD", 2)]

    assert command("compact", "bronze") == {
        "orders": 18,
        "customers": 10,
        "products": 14,
        "order_items": 6,
    }
    obsolete_folders = command(
        "versions", "", f"--table={tmp_path}/bronze/orders", "--keep=1"
    )["obsolete_folders"]
    assert obsolete_folders == [f"{tmp_path}/bronze/orders/part-*"]
    assert command("run", "raw bronze silver gold", *options) == reports[0]


def test_commands_run_each_layer_separately(command, tmp_path):
    populate_raw_zone(tmp_path / "raw")
    assert command("ingest-new", "raw bronze") == {
        "orders": 9,
        "customers": 5,
        "products": 7,
    }
    deliver(
        tmp_path / "raw" / "products",
        second='{"product_id": "oar", "product_name": "Oar", "price": 1}',
    )
    assert command("ingest-new", "raw bronze") == {
        "orders": 0,
        "customers": 0,
        "products": 1,
    }
    assert command("compact", "bronze") == {"orders": 0, "customers": 0, "products": 8}
    assert command("silver", "bronze silver", "--versioned")["products"] == 8
    assert (
        command("gold", "silver gold", "--exclude-status=shipped")["customer_clv"] == 3
    )
    assert len(command("resume", "bronze silver gold journal")) == 7
    assert command("resume", "bronze silver gold journal") == {}


def test_published_table_can_be_rolled_back(command, lake, tmp_path):
    silver_option = f"--silver={lake['silver'].location}"
    table_option = f"--table={tmp_path}/gold/customer_clv"
    assert command("publish", "gold", silver_option)["customer_clv"] == 4
    assert (
        command("publish", "gold", silver_option, "--exclude-status=completed")[
            "customer_clv"
        ]
        == 3
    )
    first_version_folders = command("versions", "", table_option, "--keep=1")[
        "obsolete_folders"
    ]

    assert command("restore", "", table_option, "--version=1") == {"latest_version": 3}
    obsolete_folders = command("versions", "", table_option, "--keep=1")[
        "obsolete_folders"
    ]
    assert (len(first_version_folders), len(obsolete_folders)) == (3, 1)
    assert set(obsolete_folders).isdisjoint(first_version_folders)


@pytest.mark.parametrize("ingest", ["ingest", "ingest-new"])
def test_live_tables_update_without_double_counting_in_both_ingest_modes(
    spark, command, tmp_path, ingest
):
    populate_raw_zone(tmp_path / "raw")
    deliver(tmp_path / "raw" / "order_items", first=LINES_CSV)
    command(ingest, "raw bronze")
    command("silver", "bronze silver")
    for expected_months in (3, 2):
        command(ingest, "raw bronze")
        assert command("live", "bronze silver live", "stream_monthly_revenue") == {
            "live_monthly_revenue": expected_months
        }
        assert command("live", "bronze silver live", "stream_order_item_match") == {
            "order_line_matches": 3
        }
        command("live", "bronze silver live", "stream_top_products")
        assert collect_rows(
            Layer(spark, f"{tmp_path}/live").read(PRODUCT_LEADERBOARD), "units_sold"
        ) == [(2,)]
        deliver(tmp_path / "raw" / "orders", second=MOVED_OUT_OF_JUNE)
        command("compact", "bronze")
