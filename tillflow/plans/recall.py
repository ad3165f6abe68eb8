"""Roll back bad order loads for a date range and repair silver and gold from the retained history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.layers import gold as gold_rows
from tillflow.layers.silver import clean_orders
from tillflow.operators.changes import diff_snapshots
from tillflow.operators.skew import null_safe_join
from tillflow.operators.unions import labelled_union
from tillflow.plans.merge import delete_rows, merge_into
from tillflow.plans.refresh import StoredSilver
from tillflow.plans.update import merged_orders_spec
from tillflow.rules import Rules
from tillflow.schemas import (
    GOLD_CUSTOMER_CLV,
    GOLD_MONTHLY_REVENUE,
    MONTH_COLUMNS,
    ORDERS,
    SILVER_ORDERS,
    TableSpec,
)
from tillflow.scratch import materialize
from tillflow.session import run_concurrently
from tillflow.sources.added_fields import promote_added_fields
from tillflow.sources.layer import Layer
from tillflow.sources.table import Table
from tillflow.sources.versioned import VersionedTable, parse_partition_values

RECALLED_ORDERS = TableSpec("recalled_orders", ORDERS.bronze.columns)


def recall_orders(
    bronze: Layer, silver: Layer, gold: Layer, since: date, until: date, rules: Rules
) -> DataFrame:
    """Quarantine the order records that landed in [`since`, `until`) and revert their downstream effects.

    Each affected order reverts to its latest remaining record or is deleted; its lines are retained.
    Returns one row per change to silver orders, monthly revenue and lifetime values. Silver is repaired
    last, so an interrupted recall can be retried, and rerunning a completed one is a no-op.
    """
    in_period = F.expr(
        f"_landed_at >= TIMESTAMP_NTZ '{since}' AND _landed_at < TIMESTAMP_NTZ '{until}'"
    )
    bronze_orders = bronze.adopt(ORDERS.bronze)
    quarantine = bronze.versioned_table(RECALLED_ORDERS)
    to_quarantine = materialize(
        bronze_orders.read()
        .filter(in_period)
        .exceptAll(quarantine.read().filter(in_period))
    )
    if not to_quarantine.isEmpty():
        quarantine.append(to_quarantine)
    delete_rows(bronze_orders, in_period)

    silver_tables = StoredSilver(silver)
    silver_orders = _open_silver_orders(silver, rules)
    recalled = materialize(silver_orders.read(added_columns=True).filter(in_period))
    added_columns = [
        name for name in recalled.columns if name not in silver_orders.spec.columns
    ]
    history = promote_added_fields(
        bronze_orders.read().join(recalled, "order_id", "semi"),
        silver_orders.spec,
        added_columns,
    )
    restored = materialize(clean_orders(history, rules).select(*recalled.columns))

    repaired = silver_tables.orders.filter(~in_period).unionByName(
        restored.select(*SILVER_ORDERS.columns)
    )
    sold_orders = materialize(
        gold_rows.build_sold_orders(silver_tables.items, repaired, rules)
    )

    def get_affected_keys(*key_columns: str) -> DataFrame:
        # Include the null key, because the lines of a deleted order are aggregated under it.
        null_keys = recalled.select(*(F.lit(None).alias(name) for name in key_columns))
        return materialize(
            recalled.select(*key_columns)
            .union(restored.select(*key_columns))
            .union(null_keys)
            .distinct()
        )

    def repair_monthly_revenue() -> DataFrame:
        months = get_affected_keys(*MONTH_COLUMNS)
        revenue = gold_rows.monthly_revenue(
            null_safe_join(sold_orders, months, MONTH_COLUMNS, "semi")
        )
        return _replace_rows(
            gold.table(GOLD_MONTHLY_REVENUE),
            months,
            materialize(revenue),
            "total_revenue",
        )

    def repair_customer_clv() -> DataFrame:
        customer_ids = get_affected_keys("customer_id")
        clv = gold_rows.customer_clv(
            null_safe_join(sold_orders, customer_ids, customer_ids.columns, "semi"),
            silver_tables.customers,
            rules,
        )
        return _replace_rows(
            gold.table(GOLD_CUSTOMER_CLV),
            customer_ids,
            materialize(clv),
            "lifetime_value",
        )

    changes = run_concurrently(
        gold.spark,
        {
            "gold_monthly_revenue": repair_monthly_revenue,
            "gold_customer_clv": repair_customer_clv,
        },
    )
    changes["silver_orders"] = _replace_rows(
        silver_orders, recalled.select("order_id"), restored, "total_amount"
    )
    return labelled_union("table_name", changes)


def _open_silver_orders(silver: Layer, rules: Rules) -> Table:
    """Open silver orders with the layout of the last write, either an incremental update or a full refresh."""
    table = silver.table(SILVER_ORDERS)
    is_partitioned = isinstance(table, VersionedTable) and any(
        map(parse_partition_values, table.version().folders)
    )
    return silver.table(merged_orders_spec(rules)) if is_partitioned else table


def _replace_rows(
    table: Table, keys: DataFrame, new_rows: DataFrame, amount_column: str
) -> DataFrame:
    """Replace the existing rows for `keys` with `new_rows` and return a change report."""
    key_columns = keys.columns
    compare_columns = [name for name in table.spec.columns if not name.startswith("_")]
    typed_rows = new_rows.select(
        *(F.col(name).cast(table.spec.columns[name]) for name in compare_columns)
    )
    snapshots = (null_safe_join(table.read(), keys, key_columns, "semi"), typed_rows)
    changes = diff_snapshots(
        *(snapshot.withColumn("key", F.array(*key_columns)) for snapshot in snapshots),
        "key",
        compare_columns,
    )
    report = materialize(
        changes.selectExpr(
            "nvl2(key[0], array_join(key, '-'), NULL) AS row_key",
            "change_type",
            f"old_{amount_column} AS old_amount",
            f"new_{amount_column} AS new_amount",
        )
    )
    if keys.isEmpty():
        return report
    if isinstance(table, VersionedTable):
        updates = null_safe_join(
            keys, new_rows.withColumn("_stays", F.lit(True)), key_columns, "left"
        )
        merge_into(table, updates, delete_where="_stays IS NULL")
    else:
        unchanged = null_safe_join(
            table.read(added_columns=True), keys, key_columns, "anti"
        )
        table.rewrite(unchanged.unionByName(new_rows, allowMissingColumns=True))
    return report
