"""End-to-end tests of the batch jobs on the sample shop, with hand-calculated expected results."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import RULES, collect_rows, collect_dashboard_rows
from tillflow import Layer, schemas
from tillflow.analytics.revenue import headline_kpis
from tillflow.functions.money import cast_decimals_to_double
from tillflow.plans.refresh import refresh_gold, refresh_order_lines, refresh_silver
from tillflow.plans.resume import RunJournal, attempt_run, build_refresh_stages
from tillflow.plans.serve import create_views, register_in_catalog
from tillflow.queries.runs import InterruptedRebuild, SimulatedFailure


def test_row_counts_are_reported_per_layer(lake):
    assert lake["counts"] == {
        "bronze": {"orders": 9, "customers": 5, "products": 7},
        "silver": {"orders": 7, "customers": 5, "products": 7, "order_items": 7},
        "gold": {"monthly_revenue": 3, "top_products": 6, "customer_clv": 4},
    }


def test_dashboard_views(spark, lake):
    create_views(lake["gold"])
    assert cast_decimals_to_double(spark.table("vw_monthly_revenue")).collect() == [
        ("2025", "03", 2155.25, 3, 2, 718.42, 1800.00, None),
        ("2025", "04", 6641.10, 3, 3, 2213.70, 6400.00, 208.14),
        ("2025", "06", 48.00, 1, 1, 48.00, 48.00, -99.28),
    ]
    assert cast_decimals_to_double(spark.table("vw_clv_summary")).collect() == [
        ("GOLD", 1, 6400.00, 6400.00, 1.0),
        ("SILVER", 1, 1983.25, 1983.25, 3.0),
        ("BRONZE", 2, 461.10, 230.55, 1.5),
    ]
    assert collect_dashboard_rows(spark.table("vw_kpi_summary")) == [
        (8844.35, 7, 6, 993.37, 6400.00)
    ]
    ranking = spark.sql(
        "SELECT product_id, revenue_rank FROM vw_top_products"
    ).collect()
    assert ranking == [
        ("canoe", 1),
        ("tent", 2),
        ("mat", 3),
        ("stove", 3),
        ("lamp", 5),
        ("map", 6),
    ]


def test_exact_kpis_count_each_customer_once(lake):
    assert collect_dashboard_rows(
        headline_kpis(lake["silver"].read(schemas.SILVER_ORDERS))
    ) == [(8844.35, 7, 4, 1263.48, 6400.00)]


def test_silver_and_gold_tables_contain_expected_rows(lake):
    orders_df = lake["silver"].read(schemas.SILVER_ORDERS)
    assert collect_rows(orders_df.filter("is_high_value"), "order_id", "_line_no") == [
        ("A1", 1),
        ("A4", 5),
    ]
    assert orders_df.drop(schemas.ADDED_FIELDS).dropna().count() == 7

    clv_df = lake["gold"].read(schemas.GOLD_CUSTOMER_CLV)
    first_order_date = date(2025, 3, 3)
    last_order_date = date(2025, 6, 17)
    assert collect_dashboard_rows(clv_df)[0] == (
        "ines",
        None,
        "ines@shop.test",
        "IN",
        1983.25,
        3,
        661.08,
        first_order_date,
        last_order_date,
        "SILVER",
    )
    assert clv_df.filter("_gold_timestamp IS NULL").isEmpty()


def test_cancelled_orders_can_be_excluded_from_gold(lake, layer):
    refresh_gold(
        lake["silver"], layer, replace(RULES, excluded_statuses=("CANCELLED",))
    )
    assert collect_dashboard_rows(layer.read(schemas.GOLD_MONTHLY_REVENUE))[0][:4] == (
        "2025",
        "03",
        2020.00,
        2,
    )
    assert collect_rows(
        layer.read(schemas.GOLD_TOP_PRODUCTS).filter("product_id = 'mat'"), "units_sold"
    ) == [(4,)]


@pytest.mark.parametrize("versioned", [False, True])
def test_catalog_views_reflect_refreshes_without_reregistration(
    spark, lake, layer, versioned
):
    layer, database, reader_session = (
        replace(layer, versioned=versioned),
        f"dashboards_{versioned}",
        spark.newSession(),
    )
    refresh_gold(lake["silver"], layer, RULES)
    views = register_in_catalog(layer, database)
    for excluded_statuses, expected_months in (
        ((), ["03", "04", "06"]),
        (("COMPLETED",), ["03", "04"]),
    ):
        refresh_gold(
            lake["silver"], layer, replace(RULES, excluded_statuses=excluded_statuses)
        )
        create_views(layer)
        reader_session = reader_session if versioned else spark.newSession()
        assert [
            row.order_month
            for row in reader_session.table(f"{database}.vw_monthly_revenue").collect()
        ] == expected_months
        for view in views:
            assert collect_rows(reader_session.table(view)) == collect_rows(
                spark.table(view.removeprefix(f"{database}."))
            )


def test_resumed_run_skips_completed_tables_and_rebuilds_incomplete_ones(
    spark, lake, tmp_path
):
    silver = Layer(spark, str(tmp_path / "silver"))
    gold = Layer(spark, str(tmp_path / "gold"))
    journal = RunJournal(spark, str(tmp_path / "journal"))
    refresh_silver(lake["bronze"], silver, RULES)
    refresh_order_lines(lake["bronze"], silver)
    silver_stage, gold_stage = build_refresh_stages(lake["bronze"], silver, gold, RULES)
    revenue_step = gold_stage["gold_monthly_revenue"]

    with pytest.raises(SimulatedFailure):
        attempt_run(
            [
                silver_stage,
                {
                    "gold_monthly_revenue": InterruptedRebuild(
                        revenue_step.table, revenue_step.rows
                    )
                },
            ],
            journal,
        )
    assert (
        revenue_step.table.exists()
        and not (tmp_path / "gold" / "monthly_revenue" / "_SUCCESS").exists()
    )
    silver_files = silver.read(schemas.SILVER_ORDERS).inputFiles()

    assert list(attempt_run([silver_stage, gold_stage], journal)) == list(gold_stage)
    assert silver.read(schemas.SILVER_ORDERS).inputFiles() == silver_files
    assert all(
        collect_dashboard_rows(gold.read(spec))
        == collect_dashboard_rows(lake["gold"].read(spec))
        for spec in schemas.GOLD_TABLES
    )
    assert attempt_run([silver_stage, gold_stage], journal) == {}
