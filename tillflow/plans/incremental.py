"""Incremental updates of the gold layer, without rereading earlier deliveries.

Three ledger tables store intermediate state alongside the gold tables. The order ledger has one row per
order_id with the order's latest version and line count, regardless of which arrived first. Changes to it
determine which months to recompute and are applied as deltas to the customer ledger's daily totals.
The product ledger likewise accumulates the deltas of each product's order lines.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import MONEY_TOTAL, rounded_ratio
from tillflow.layers import gold as gold_rows
from tillflow.layers.silver import Sales, SilverTables
from tillflow.operators.latest import latest_with_summary
from tillflow.operators.pruning import KeySet
from tillflow.operators.skew import null_safe_join
from tillflow.operators.unions import signed_union, union_all
from tillflow.plans.merge import MergeResult, merge_into, upsert_latest
from tillflow.rules import Rules
from tillflow.schemas import (
    GOLD_CUSTOMER_CLV,
    GOLD_MONTHLY_REVENUE,
    GOLD_TOP_PRODUCTS,
    MONTH_COLUMNS,
    SILVER_CUSTOMERS,
    SILVER_ORDERS,
    VERSION_COLUMNS,
    TableSpec,
    to_ddl,
)
from tillflow.scratch import materialize
from tillflow.session import run_concurrently
from tillflow.sources.layer import Layer
from tillflow.sources.versioned import VersionedTable

TableOpener = Callable[[TableSpec], VersionedTable]

_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "total_amount",
    "status",
    *MONTH_COLUMNS,
    *VERSION_COLUMNS,
)
_DAY_TOTALS = {
    "revenue": MONEY_TOTAL,
    "priced_lines": "bigint",
    "identified_lines": "bigint",
    "lines": "bigint",
}
_PRODUCT_TOTALS = dict.fromkeys(
    ("units_sold", "quantified_lines", "order_count", "lines"), "bigint"
)

ORDER_LEDGER = TableSpec(
    "order_ledger",
    {
        **{name: SILVER_ORDERS.columns[name] for name in _ORDER_COLUMNS},
        "line_count": "bigint",
    },
    key=("order_id",),
    partition_by=MONTH_COLUMNS,
).for_merges()
# Daily totals bound the array size even for hot customers, and retracting a first or last order needs no rescan.
CUSTOMER_LEDGER = TableSpec(
    "customer_ledger",
    {
        "customer_id": "string",
        "days": f"array<struct<order_date date, {to_ddl(_DAY_TOTALS)}>>",
    },
    key=("customer_id",),
).for_merges()
PRODUCT_LEDGER = TableSpec(
    "product_ledger", {"product_id": "string", **_PRODUCT_TOTALS}, ("product_id",)
).for_merges()

_CUSTOMER_CLV = GOLD_CUSTOMER_CLV.for_merges()
_LEDGERS = (ORDER_LEDGER, CUSTOMER_LEDGER, PRODUCT_LEDGER)
MAINTAINED_TABLES = (*_LEDGERS, GOLD_MONTHLY_REVENUE, GOLD_TOP_PRODUCTS, _CUSTOMER_CLV)


@dataclass(frozen=True)
class SilverChanges:
    """The affected orders and all their lines `before` and `after` a change, plus current customers and products."""

    before: Sales
    after: Sales
    changed_customers: DataFrame
    customers: DataFrame
    products: DataFrame


def apply_delivery(
    gold: Layer,
    delivery: SilverTables,
    batch: int,
    rules: Rules,
    tables: Collection[TableSpec] = (GOLD_MONTHLY_REVENUE, GOLD_CUSTOMER_CLV),
) -> None:
    """Update `tables` with a cleaned delivery. The first delivery creates the tables and their ledgers.

    Line counts are additive, so each delivery needs a unique, increasing `batch` number. This makes retrying
    the last delivery after a failure idempotent. A table must be in `tables` for every delivery or for none.
    """

    def combine_entries(entries: DataFrame) -> DataFrame:
        return latest_with_summary(
            entries, ["order_id"], VERSION_COLUMNS, line_count=F.sum("line_count")
        )

    table_of = gold.versioned_table
    contacts = gold.versioned_table(SILVER_CUSTOMERS.for_merges())
    merges = {
        "orders": lambda: merge_into(
            table_of(ORDER_LEDGER),
            _build_ledger_entries(delivery),
            batch,
            combine=combine_entries,
        )
    }
    if GOLD_CUSTOMER_CLV in tables:
        merges["customers"] = lambda: upsert_latest(contacts, delivery.customers, batch)
    results = run_concurrently(gold.spark, merges)

    if GOLD_MONTHLY_REVENUE in tables:
        _update_monthly_revenue(table_of, results["orders"], rules, batch)
    if GOLD_CUSTOMER_CLV in tables:
        _update_customer_clv(
            table_of,
            results["orders"],
            results["customers"].after,
            contacts.read(),
            rules,
            batch,
        )


def apply_changes(table_of: TableOpener, changes: SilverChanges, rules: Rules) -> None:
    """Apply `changes` to all `MAINTAINED_TABLES`, which must reflect the state just before those changes."""
    upserts = _build_ledger_entries(changes.after)
    deletes = null_safe_join(
        changes.before.orders.select("order_id"), upserts, ["order_id"], "anti"
    )
    entries = upserts.unionByName(deletes, allowMissingColumns=True)
    spark = entries.sparkSession

    def apply_order_changes() -> None:
        orders = merge_into(
            table_of(ORDER_LEDGER), entries, delete_where="line_count IS NULL"
        )
        updates = {
            "months": partial(_update_monthly_revenue, table_of, orders, rules),
            "customers": partial(
                _update_customer_clv,
                table_of,
                orders,
                changes.changed_customers,
                changes.customers,
                rules,
            ),
        }
        run_concurrently(spark, updates)

    run_concurrently(
        spark,
        {
            "orders": apply_order_changes,
            "products": partial(_update_top_products, table_of, changes, rules),
        },
    )


def _build_ledger_entries(sales: Sales | SilverTables) -> DataFrame:
    entries = sales.orders.select(*_ORDER_COLUMNS).join(
        gold_rows.count_lines(sales.items), "order_id", "full"
    )
    return entries.fillna({"line_count": 0})


def _entries_to_sales(entries: DataFrame, rules: Rules) -> DataFrame:
    return gold_rows.select_sold_order_columns(entries.filter("line_count > 0"), rules)


def _update_monthly_revenue(
    table_of: TableOpener, orders: MergeResult, rules: Rules, batch: int | None = None
) -> None:
    """Recompute the month partitions with inserted, updated or deleted orders, dropping any that become empty."""
    sold_orders = _entries_to_sales(
        table_of(ORDER_LEDGER).read(partitions=orders.partitions), rules
    )
    table_of(GOLD_MONTHLY_REVENUE).replace_partitions(
        gold_rows.monthly_revenue(sold_orders), orders.partitions, batch
    )


def _update_customer_clv(
    table_of: TableOpener,
    orders: MergeResult,
    changed: DataFrame,
    contacts: DataFrame,
    rules: Rules,
    batch: int | None = None,
) -> None:
    """Recompute CLV for customers whose sales or customer record changed. Delete those with no order lines left."""
    ledger = table_of(CUSTOMER_LEDGER)
    clv = table_of(_CUSTOMER_CLV)
    deltas = signed_union(
        _entries_to_sales(orders.before, rules), _entries_to_sales(orders.after, rules)
    ).selectExpr(
        "customer_id",
        "order_date",
        "sign * line_count * zeroifnull(total_amount) AS revenue",
        "sign * nvl2(total_amount, line_count, 0) AS priced_lines",
        "sign * if(has_id, line_count, 0) AS identified_lines",
        "sign * line_count AS lines",
    )
    merge_result = merge_into(
        ledger,
        _to_customer_ledger(deltas),
        batch,
        combine=lambda rows: _to_customer_ledger(_explode_ledger_days(rows)),
    )
    if not clv.exists():
        clv.overwrite(_lifetime_values(ledger.read(), contacts, rules), batch)
        return

    customer_ids = union_all(
        df.select("customer_id")
        for df in (merge_result.before, merge_result.after, changed)
    )
    affected_ids = materialize(customer_ids.distinct())
    recomputed_clv = _lifetime_values(
        *map(KeySet(affected_ids).rows_in, (ledger.read(), contacts)), rules
    )
    updates = null_safe_join(affected_ids, recomputed_clv, ["customer_id"], "left")
    merge_into(clv, updates, batch, delete_where="clv_segment IS NULL")


def _to_customer_ledger(amounts: DataFrame) -> DataFrame:
    """Aggregate amounts into customer ledger rows, dropping days that net to zero, such as after a status change."""
    daily_totals = _sum_nonzero_deltas(
        amounts, ["customer_id", "order_date"], _DAY_TOTALS
    )
    days_array = F.collect_list(F.struct("order_date", *_DAY_TOTALS)).cast(
        CUSTOMER_LEDGER.columns["days"]
    )
    return daily_totals.groupBy("customer_id").agg(days_array.alias("days"))


def _explode_ledger_days(ledger: DataFrame) -> DataFrame:
    return ledger.select("customer_id", F.inline("days"))


def _lifetime_values(ledger: DataFrame, contacts: DataFrame, rules: Rules) -> DataFrame:
    totals = (
        _explode_ledger_days(ledger)
        .groupBy("customer_id")
        .agg(
            F.expr("if(sum(priced_lines) > 0, sum(revenue), NULL) AS lifetime_value"),
            F.sum("identified_lines").alias("total_orders"),
            rounded_ratio("sum(revenue)", "sum(priced_lines)").alias("avg_order_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return gold_rows.with_contact_and_segment(totals, contacts, rules)


def _update_top_products(
    table_of: TableOpener, changes: SilverChanges, rules: Rules
) -> None:
    """Update the product ledger and re-rank products without rereading historical order lines.

    The ranking reads the full catalog, because a price change can raise any product's rank.
    """

    def aggregate_by_product(sales: Sales) -> DataFrame:
        by_product = gold_rows.get_eligible_lines(sales, rules).groupBy("product_id")
        amounts = (
            F.zeroifnull(F.sum("quantity")),
            F.count("quantity"),
            F.count_distinct("order_id"),
            F.count("*"),
        )
        return by_product.agg(*amounts).toDF(*PRODUCT_LEDGER.columns)

    ledger = table_of(PRODUCT_LEDGER)
    sum_deltas = partial(
        _sum_nonzero_deltas, keys=["product_id"], amounts=_PRODUCT_TOTALS
    )
    signed_totals = signed_union(
        aggregate_by_product(changes.before), aggregate_by_product(changes.after)
    )
    deltas = signed_totals.withColumns(
        {name: F.expr(f"sign * {name}") for name in _PRODUCT_TOTALS}
    )
    merge_into(ledger, sum_deltas(deltas), combine=sum_deltas)
    product_sales = ledger.read().withColumn(
        "units_sold", F.expr("if(quantified_lines > 0, units_sold, NULL)")
    )
    ranked = gold_rows.rank_top_products(
        product_sales.drop("quantified_lines", "lines"), changes.products
    )
    table_of(GOLD_TOP_PRODUCTS).overwrite(ranked)


def _sum_nonzero_deltas(
    rows: DataFrame, keys: list[str], amounts: Collection[str]
) -> DataFrame:
    sums = rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in amounts))
    return sums.filter(" OR ".join(f"{name} <> 0" for name in amounts))
