"""Incremental gold updates must match a full rebuild and rewrite only the affected partitions."""

from dataclasses import replace
from types import SimpleNamespace

import pytest

from tests.support import (
    RULES,
    create_bronze_records,
    create_df,
    simulate_interruption,
    collect_rows,
)
from tillflow import schemas
from tillflow.layers import gold, silver
from tillflow.plans import incremental
from tillflow.plans.incremental import apply_delivery
from tillflow.queries.shop import drop_audit_columns

ORDERS = [
    [
        ("moved", "ann", None, "2024-01-10", "100", "completed", None),
        ("reassigned", "bob", None, "2024-02-10", "2000", "completed", None),
        ("untouched", "cy", None, "2024-05-10", "20000", None, None),
        ("called_off", "ann", None, "2024-02-11", "5", "pending", None),
    ],
    [
        ("moved", "ann", None, "2024-03-10", "100", "completed", None),
        ("reassigned", "ann", None, "2024-02-10", "2000", "completed", None),
        ("late", "dee", None, "2024-04-10", "7", "completed", None),
        ("called_off", "ann", None, "2024-02-11", "5", "cancelled", None),
    ],
]
LINES = [["moved", "reassigned", "untouched", "called_off", "late"], ["moved", "late"]]


@pytest.mark.parametrize("excluded_statuses", [(), ("CANCELLED",)])
def test_retry_after_partial_failure_matches_full_rebuild(
    spark, layer, monkeypatch, excluded_statuses
):
    rules = replace(RULES, excluded_statuses=excluded_statuses)
    records = create_bronze_records(spark, schemas.ORDERS, ORDERS[0] + ORDERS[1])
    orders = [
        silver.clean_orders(records.filter(predicate), rules)
        for predicate in ("_line_no <= 4", "_line_no > 4")
    ]
    items = [
        create_df(spark, [(order_id,) for order_id in order_ids], "order_id string")
        for order_ids in LINES
    ]
    customers = silver.clean_customers(
        create_bronze_records(spark, schemas.CUSTOMERS, []), rules
    )
    revenue_table, clv_table = map(
        layer.versioned_table, (schemas.GOLD_MONTHLY_REVENUE, schemas.GOLD_CUSTOMER_CLV)
    )

    def apply_batch(batch_id):
        delivery = SimpleNamespace(
            orders=orders[batch_id], items=items[batch_id], customers=customers
        )
        apply_delivery(layer, delivery, batch_id, rules)

    def list_unaffected_files():
        return (
            revenue_table.read(partitions={("2024", "05")}).inputFiles(),
            clv_table.read(partitions={("PLATINUM",)}).inputFiles(),
        )

    apply_batch(0)
    assert collect_rows(revenue_table.read(), "order_month") == [
        ("01",),
        ("02",),
        ("05",),
        (None,),
    ]
    files_before = list_unaffected_files()
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(incremental, "_lifetime_values", simulate_interruption)
        apply_batch(1)
    apply_batch(1)
    apply_batch(1)

    assert collect_rows(revenue_table.read(), "order_month") == [
        ("02",),
        ("03",),
        ("04",),
        ("05",),
    ]
    segments = dict(collect_rows(clv_table.read(), "customer_id", "clv_segment"))
    assert (
        segments == {"ann": "SILVER", "cy": "PLATINUM", "dee": "BRONZE"}
        and clv_table.read().count() == 3
    )
    assert list_unaffected_files() == files_before

    full_dataset = SimpleNamespace(
        orders=silver.clean_orders(records, rules), items=items[0].union(items[1])
    )
    sold_orders = gold.build_sold_orders(
        gold.get_eligible_lines(full_dataset, rules), full_dataset.orders, RULES
    )
    assert collect_rows(drop_audit_columns(revenue_table.read())) == collect_rows(
        drop_audit_columns(gold.monthly_revenue(sold_orders))
    )
    assert collect_rows(drop_audit_columns(clv_table.read())) == collect_rows(
        drop_audit_columns(gold.customer_clv(sold_orders, customers, rules))
    )
