"""Control totals that reconcile gold tables with silver before publishing.

Expected totals come from silver alone and are summed at the order line grain, independently of the
gold logic. Lines are counted before any join. The audit therefore detects missing partitions, stale
tables, incorrect rankings and join fan-out caused by duplicate silver keys.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import MONEY_TOTAL
from tillflow.layers.gold import TOP_PRODUCT_MAX_RANK, get_eligible_lines
from tillflow.layers.silver import Sales, SilverTables
from tillflow.operators.ranking import top_n_per_group
from tillflow.operators.skew import null_safe_join, salted_lookup
from tillflow.operators.unions import union_all
from tillflow.rules import Rules
from tillflow.schemas import (
    GOLD_CUSTOMER_CLV,
    GOLD_MONTHLY_REVENUE,
    GOLD_TABLES,
    GOLD_TOP_PRODUCTS,
    TableSpec,
)
from tillflow.scratch import materialize

# For each gold table, maps the audited metrics to the columns that are summed to compute them.
CONTROL_TOTALS = {
    GOLD_MONTHLY_REVENUE.name: {"revenue": "total_revenue", "lines": "total_orders"},
    GOLD_TOP_PRODUCTS.name: {"revenue": "product_revenue", "units": "units_sold"},
    GOLD_CUSTOMER_CLV.name: {"revenue": "lifetime_value", "lines": "total_orders"},
}
_ORDER_BASED_TABLES = (GOLD_MONTHLY_REVENUE, GOLD_CUSTOMER_CLV)


def audit_gold(
    gold: Mapping[str, DataFrame], silver: SilverTables, rules: Rules
) -> DataFrame:
    """Return one row per gold table and metric (`figure`), with `expected`, `found` and `passed` columns.

    The `keys` metric checks key uniqueness in every table. For top products, `rows` checks the row count
    against a ranking computed from silver, and `winners` checks that each product has its expected rank.
    """
    items = get_eligible_lines(silver, rules)
    actual_ranking = gold[GOLD_TOP_PRODUCTS.name]
    product_sales = (
        salted_lookup(
            items, silver.products.select("product_id", "price"), "product_id"
        )
        .groupBy("product_id")
        .agg(
            F.expr("sum(quantity * price) AS revenue"), F.expr("sum(quantity) AS units")
        )
    )
    expected_ranking = materialize(
        top_n_per_group(
            product_sales, [], "revenue", TOP_PRODUCT_MAX_RANK, "revenue_rank"
        )
    )
    matched_ranks = null_safe_join(
        expected_ranking, actual_ranking, ["product_id", "revenue_rank"], "semi"
    )
    ranking_aggregates = {
        "revenue": "sum(revenue)",
        "units": "sum(units)",
        "rows": "count(*)",
        "winners": "count(*)",
    }
    metrics = [
        _expected_by_order(items, silver.orders),
        _compute_metrics(
            expected_ranking, [GOLD_TOP_PRODUCTS], expected=ranking_aggregates
        ),
        _compute_metrics(
            matched_ranks, [GOLD_TOP_PRODUCTS], found={"winners": "count(*)"}
        ),
        _compute_metrics(
            actual_ranking, [GOLD_TOP_PRODUCTS], found={"rows": "count(*)"}
        ),
        *(
            _compute_actual_metrics(gold[spec.name], spec, CONTROL_TOTALS[spec.name])
            for spec in GOLD_TABLES
        ),
    ]
    return _compare_metrics(union_all(metrics))


def audit_changes(
    rewritten: Mapping[str, tuple[DataFrame, DataFrame]],
    units_spec: TableSpec,
    before: Sales,
    after: Sales,
    rules: Rules,
) -> DataFrame:
    """Audit an update like `audit_gold`, checking that each total's delta matches that of the affected orders.

    `rewritten` holds the (old, new) rows of each table, including the per-product units table `units_spec`.
    """

    def compute_snapshot_metrics(snapshot_index: int, sales: Sales) -> DataFrame:
        items = get_eligible_lines(sales, rules)
        return union_all(
            [
                _expected_by_order(items, sales.orders),
                _compute_metrics(
                    items, [units_spec], expected={"units": "sum(quantity)"}
                ),
                _compute_actual_metrics(
                    rewritten[units_spec.name][snapshot_index],
                    units_spec,
                    {"units": "units_sold"},
                ),
                *(
                    _compute_actual_metrics(
                        rewritten[spec.name][snapshot_index],
                        spec,
                        CONTROL_TOTALS[spec.name],
                    )
                    for spec in _ORDER_BASED_TABLES
                ),
            ]
        )

    return _compare_metrics(
        compute_snapshot_metrics(0, before)
        .withColumn("value", -F.col("value"))
        .union(compute_snapshot_metrics(1, after))
    )


def _expected_by_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    amounts = salted_lookup(
        items, orders.select("order_id", "total_amount"), "order_id"
    )
    line_counts = _compute_metrics(
        items, _ORDER_BASED_TABLES, expected={"lines": "count(order_id)"}
    )
    return line_counts.union(
        _compute_metrics(
            amounts, _ORDER_BASED_TABLES, expected={"revenue": "sum(total_amount)"}
        )
    )


def _compute_actual_metrics(
    df: DataFrame, spec: TableSpec, metric_columns: Mapping[str, str]
) -> DataFrame:
    aggregates = {metric: f"sum({column})" for metric, column in metric_columns.items()}
    aggregates["keys"] = f"count(DISTINCT struct({', '.join(spec.key)}))"
    return _compute_metrics(df, [spec], expected={"keys": "count(*)"}, found=aggregates)


def _compare_metrics(metrics: DataFrame) -> DataFrame:
    pivoted = (
        metrics.groupBy("table_name", "figure")
        .pivot("side", ["expected", "found"])
        .agg(F.sum("value"))
    )
    return pivoted.withColumn("passed", F.expr("expected <=> found"))


def _compute_metrics(
    df: DataFrame, specs: Iterable[TableSpec], **aggregates_by_side: Mapping[str, str]
) -> DataFrame:
    """Evaluate SQL aggregates in one pass and return (table_name, side, figure, value) rows for each of `specs`."""
    metric_structs = ", ".join(
        f"struct('{side}' AS side, '{metric}' AS figure, cast(coalesce({aggregate}, 0) AS {MONEY_TOTAL}) AS value)"
        for side, aggregates in aggregates_by_side.items()
        for metric, aggregate in aggregates.items()
    )
    table_names = F.explode(F.lit([spec.name for spec in specs])).alias("table_name")
    return (
        df.selectExpr(f"array({metric_structs}) AS entries")
        .select(F.inline("entries"))
        .select(table_names, "*")
    )
