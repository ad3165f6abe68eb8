"""Tests for incremental updates and audited releases. Later deliveries to the sample shop are synthetic."""

from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest

from tests.sample_shop import deliver, populate_raw_zone
from tests.support import RULES, collect_rows, collect_dashboard_rows
from tillflow import Layer, schemas
from tillflow.layers import gold as gold_rows
from tillflow.plans import incremental
from tillflow.plans.compaction import compact
from tillflow.plans.publish import AuditFailed, publish_gold
from tillflow.plans.refresh import StoredSilver, refresh_silver, run_all
from tillflow.plans.serve import register_in_catalog
from tillflow.plans.update import update_all, update_bronze, update_silver
from tillflow.quality.audit import audit_gold
from tillflow.queries.runs import gold_release_audit

HEADER = "order_id,customer_id,order_date,total_amount"


def create_layers(spark, folder):
    return [Layer(spark, str(folder / name)) for name in ("bronze", "silver", "gold")]


def list_files_recursively(folder):
    return {file for file in folder.rglob("*") if file.is_file()}


def assert_matches_full_run(spark, raw, folder, silver, gold, rules):
    _, full_silver, full_gold = rebuilt_layers = create_layers(spark, folder)
    run_all(raw, *rebuilt_layers, rules)
    for spec in (schemas.SILVER_ORDERS, schemas.SILVER_PRODUCTS):
        assert collect_dashboard_rows(
            silver.read(spec, added_columns=True)
        ) == collect_dashboard_rows(full_silver.read(spec, added_columns=True))
    assert collect_dashboard_rows(
        silver.read(schemas.SILVER_ORDER_ITEMS)
    ) == collect_dashboard_rows(full_silver.read(schemas.SILVER_ORDER_ITEMS))
    for spec in schemas.GOLD_TABLES:
        assert collect_dashboard_rows(gold.read(spec)) == collect_dashboard_rows(
            full_gold.read(spec)
        )


def test_incremental_updates_match_full_refresh(spark, tmp_path):
    raw = populate_raw_zone(tmp_path / "raw")
    bronze, silver, gold = create_layers(spark, tmp_path / "updated")
    update_all(raw, bronze, silver, gold, replace(RULES, as_of=date(2025, 7, 1)))
    register_in_catalog(gold, "updated")
    april_files = [
        file
        for file in silver.read(schemas.SILVER_ORDERS).inputFiles()
        if "order_month=04" in file
    ]

    # This run stops after bronze, which is then compacted before the next run.
    deliver(
        tmp_path / "raw" / "orders",
        second=f"{HEADER},coupon_code\nA8,omar,2025-03-31,5,SAVE\n",
    )
    update_bronze(raw, bronze)
    assert compact(bronze.versioned_table(schemas.ORDERS.bronze)) == 10
    deliver(tmp_path / "raw" / "orders", third=f"{HEADER}\nA9,tove,2025-08-01,7\n")
    repriced_product = (
        '{"product_id": "lamp", "product_name": "L", "price": 4e3, "unitWeight": 1.50}'
    )
    deliver(tmp_path / "raw" / "products", second=repriced_product)
    counts = update_all(raw, bronze, silver, gold, RULES)

    assert counts["bronze"] == {"orders": 1, "customers": 0, "products": 1}
    assert [counts["silver"][name] for name in ("orders", "customers", "products")] == [
        2,
        0,
        1,
    ]
    assert counts["gold"]["monthly_revenue"] == 2
    assert april_files and set(april_files) < set(
        silver.read(schemas.SILVER_ORDERS).inputFiles()
    )
    assert ("A8", "SAVE") in collect_rows(
        silver.read(schemas.SILVER_ORDERS, added_columns=True),
        "order_id",
        "coupon_code",
    )
    assert ("1.50",) in collect_rows(
        silver.read(schemas.SILVER_PRODUCTS, added_columns=True), "unitWeight"
    )
    assert_matches_full_run(spark, raw, tmp_path / "rebuilt", silver, gold, RULES)
    for view in ("vw_monthly_revenue", "vw_top_products", "vw_clv_summary"):
        assert (
            spark.newSession().table(f"updated.{view}").collect()
            == spark.table(view).collect()
        )

    files = list_files_recursively(tmp_path / "updated")
    assert not any(
        count
        for layer_counts in update_all(raw, bronze, silver, gold, RULES).values()
        for count in layer_counts.values()
    )
    assert list_files_recursively(tmp_path / "updated") == files


def test_failed_audit_blocks_release_and_next_update_recovers(
    spark, tmp_path, monkeypatch
):
    raw = populate_raw_zone(tmp_path / "raw")
    rules = replace(RULES, excluded_statuses=("CANCELLED",))
    items_header = "order_id,product_id,quantity\n"
    deliver(
        tmp_path / "raw" / "order_items",
        first=f"{items_header}A1,tent,1\nA1,tent,1\nA9,rope,2\n",
    )
    bronze, silver, gold = create_layers(spark, tmp_path / "updated")
    update_all(raw, bronze, silver, gold, rules)

    deliver(
        tmp_path / "raw" / "order_items",
        second=f"{items_header}A1,tent,1\nA4,mat,1\nunknown,lamp,1\n",
    )
    with monkeypatch.context() as patched, pytest.raises(
        AuditFailed, match="monthly_revenue"
    ):
        patched.setattr(incremental, "_update_monthly_revenue", lambda *args: None)
        update_all(raw, bronze, silver, gold, rules)
    assert [
        gold.versioned_table(spec).latest_version() for spec in schemas.GOLD_TABLES
    ] == [1, 1, 1]

    late_and_cancelled_csv = (
        f"{HEADER},status\nA9,pia,2025-08-01,24,\nA1,ines,2025-03-03,1800,cancelled\n"
    )
    deliver(tmp_path / "raw" / "orders", second=late_and_cancelled_csv)
    deliver(
        tmp_path / "raw" / "customers",
        second="customer_id,email\nravi,moved@shop.test\n",
    )
    update_all(raw, bronze, silver, gold, rules)
    assert_matches_full_run(spark, raw, tmp_path / "rebuilt", silver, gold, rules)


def test_incremental_updates_resume_after_full_refresh(spark, tmp_path):
    raw = populate_raw_zone(tmp_path / "raw")
    bronze, silver, _ = create_layers(spark, tmp_path)
    update_bronze(raw, bronze)
    update_silver(bronze, silver, RULES)
    refresh_silver(bronze, silver, RULES)

    for count in (8, 9):
        deliver(
            tmp_path / "raw" / "orders",
            **{f"file{count}": f"{HEADER}\nB{count},ines,2025-01-01,1\n"},
        )
        update_bronze(raw, bronze)
        update_silver(bronze, silver, RULES)
        assert silver.read(schemas.SILVER_ORDERS).count() == count


def test_gold_is_not_published_when_duplicate_order_causes_join_fan_out(lake, layer):
    silver = StoredSilver(lake["silver"])
    publish_gold(silver, layer, RULES)
    orders_with_duplicate = silver.orders.union(silver.orders.filter("order_id = 'A1'"))
    invalid_silver = SimpleNamespace(
        orders=orders_with_duplicate,
        items=silver.items,
        customers=silver.customers,
        products=silver.products,
    )

    with pytest.raises(
        AuditFailed, match="monthly_revenue lines: expected 7.00, found 8.00"
    ):
        publish_gold(invalid_silver, layer, RULES)
    assert all(
        collect_dashboard_rows(layer.read(spec))
        == collect_dashboard_rows(lake["gold"].read(spec))
        for spec in schemas.GOLD_TABLES
    )


def test_audit_detects_missing_duplicate_and_stale_rows(lake):
    silver = StoredSilver(lake["silver"])
    gold = {spec.name: lake["gold"].read(spec) for spec in schemas.GOLD_TABLES}

    def get_failed_checks(rules=RULES, **overrides):
        return collect_rows(
            audit_gold(gold | overrides, silver, rules).filter("NOT passed"),
            "table_name",
            "figure",
        )

    assert get_failed_checks(
        monthly_revenue=gold["monthly_revenue"].filter("order_month <> '03'")
    ) == [
        ("monthly_revenue", "lines"),
        ("monthly_revenue", "revenue"),
    ]
    assert ("top_products", "keys") in get_failed_checks(
        top_products=gold["top_products"].union(gold["top_products"])
    )
    assert len(get_failed_checks(replace(RULES, excluded_statuses=("CANCELLED",)))) == 7

    ranking = gold["top_products"]
    for incomplete_df in (ranking.limit(0), ranking.filter("category <> 'BOATS'")):
        assert [
            metric for _, metric in get_failed_checks(top_products=incomplete_df)
        ] == ["revenue", "rows", "units", "winners"]
    assert get_failed_checks(
        top_products=ranking.replace("canoe", "rope", "product_id")
    ) == [("top_products", "winners")]


def test_release_audit_reports_not_released_on_failure(
    spark, hostile_export, monkeypatch
):
    original_top_products = gold_rows.top_products
    monkeypatch.setattr(
        gold_rows,
        "top_products",
        lambda *tables: original_top_products(*tables).limit(0),
    )
    audit = gold_release_audit(spark, hostile_export)
    assert set(collect_rows(audit, "passed", "released")) == {
        (True, False),
        (False, False),
    }
