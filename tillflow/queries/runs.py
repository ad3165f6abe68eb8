"""End-to-end pipeline runs, including failure injection and concurrent reader scenarios."""

from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.operators.skew import lookup_join
from tillflow.operators.unions import labelled_union
from tillflow.plans.erasure import ERASURE_LOG, erase_inactive_customers
from tillflow.plans.publish import (
    AuditFailed,
    publish_gold,
    release,
    versioned_gold_rebuilds,
)
from tillflow.plans.recall import recall_orders
from tillflow.plans.refresh import (
    Rebuild,
    StoredSilver,
    gold_rebuilds,
    refresh_gold,
    run_all,
    run_rebuilds,
    silver_rebuilds,
)
from tillflow.plans.resume import RunJournal, attempt_run, build_refresh_stages
from tillflow.plans.serve import register_in_catalog
from tillflow.plans.update import update_all
from tillflow.quality.audit import CONTROL_TOTALS
from tillflow.queries.shop import (
    START_OF_Q4_2025,
    RULES,
    START_OF_2024,
    Shop,
    create_scratch_layer,
    query,
)
from tillflow.schemas import CUSTOMERS, GOLD_TABLES, ORDERS, TableSpec
from tillflow.scratch import new_scratch_path
from tillflow.sources.layer import Layer

_RECALL_WINDOW = (date(2025, 10, 20), date(2025, 10, 27))

# SQL expressions for the row key, revenue and volume of each dashboard view.
_VIEW_METRICS = {
    "vw_monthly_revenue": (
        "order_year || '-' || order_month",
        "total_revenue",
        "total_orders",
    ),
    "vw_top_products": ("product_id", "product_revenue", "units_sold"),
    "vw_clv_summary": ("clv_segment", "segment_total_revenue", "customer_count"),
    "vw_kpi_summary": (
        "string(NULL)",
        "total_revenue_all_time",
        "total_orders_all_time",
    ),
}


class SimulatedFailure(Exception):
    """Raised to simulate a job failure in the restart scenario."""


@dataclass(frozen=True)
class InterruptedRebuild(Rebuild):
    """A rebuild of an unversioned monthly table where the task writing non-January data fails on its last row."""

    def run(self) -> int:
        df = self.rows()
        sentinel_df = self.table.spark.sql(
            "SELECT 'stop' AS order_year, 'stop' AS order_month"
        )
        failing_df = (
            df.unionByName(sentinel_df, allowMissingColumns=True)
            .repartitionById(2, F.expr("int(order_month <> '01')"))
            .sortWithinPartitions(*schemas.MONTH_COLUMNS)
            .withColumn(
                "total_orders",
                F.expr("if(order_month = 'stop', raise_error('Drill'), total_orders)"),
            )
        )
        # With the v2 committer, files from tasks that commit before the failure remain in the table.
        writer = failing_df.write.option(
            "mapreduce.fileoutputcommitter.algorithm.version", 2
        )
        try:
            writer.save(
                self.table.path,
                self.table.file_format,
                "overwrite",
                list(schemas.MONTH_COLUMNS),
            )
        except (Py4JJavaError, PySparkException) as exc:
            raise SimulatedFailure(self.table.path) from exc
        raise AssertionError("The write was meant to fail.")


@query
def files_to_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw files to the four dashboard views and return the monthly revenue view.

    Performs an initial load or a full rebuild in a single call.
    """
    run_all(
        Shop(spark, data_dir).unpack_files(),
        create_scratch_layer(spark),
        create_scratch_layer(spark),
        create_scratch_layer(spark),
        RULES,
    )
    return spark.table("vw_monthly_revenue")


@query
def incremental_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the history, then the last quarter's files, and return the monthly revenue view.

    An incremental run should match a full rebuild without rereading processed files.
    """
    raw_location = new_scratch_path(spark)
    layers = [create_scratch_layer(spark) for _ in ("bronze", "silver", "gold")]
    for batch in Shop(spark, data_dir).split_at(START_OF_Q4_2025):
        update_all(batch.unpack_files(raw_location=raw_location), *layers, RULES)
    return spark.table("vw_monthly_revenue")


@query
def gold_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three gold tables from persisted silver and report row count and revenue per partition.

    Shows what dashboards will read from each partition after a refresh.
    """
    shop = Shop(spark, data_dir)
    silver = create_scratch_layer(spark)
    gold = create_scratch_layer(spark)
    run_rebuilds(
        [*silver_rebuilds(shop, silver, RULES), _delivered_lines_rebuild(shop, silver)]
    )
    refresh_gold(silver, gold, RULES)
    partition_stats = {
        spec.name: gold.read(spec)
        .groupBy(
            F.nullif(F.concat_ws("-", *spec.partition_by), F.lit("")).alias(
                "partition_value"
            )
        )
        .agg(*_row_count_and_revenue(spec))
        for spec in GOLD_TABLES
    }
    return labelled_union("table_name", partition_stats)


@query
def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a refresh during its first gold write, resume it, and report which attempt completed each table.

    A late failure should not force hours of recomputation for tables that already completed.
    """
    shop = Shop(spark, data_dir)
    silver = create_scratch_layer(spark)
    gold = create_scratch_layer(spark)
    journal_location = new_scratch_path(spark)
    _delivered_lines_rebuild(shop, silver).run()

    silver_stage, gold_stage = build_refresh_stages(shop, silver, gold, RULES)
    name, gold_rebuild = next(iter(gold_stage.items()))
    with suppress(SimulatedFailure):
        failing_stage = {
            name: InterruptedRebuild(gold_rebuild.table, gold_rebuild.rows)
        }
        attempt_run([silver_stage, failing_stage], RunJournal(spark, journal_location))

    stages = build_refresh_stages(shop, silver, gold, RULES)
    journal = RunJournal(spark, journal_location)
    attempt_run(stages, journal)
    row_counts = {
        name: rebuild.table.read().select(F.count("*").alias("row_count"))
        for stage in stages
        for name, rebuild in stage.items()
    }
    return (
        journal.finished_tables()
        .drop("rows_written")
        .join(labelled_union("table_name", row_counts), "table_name")
    )


@query
def gold_atomic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh published gold tables with the last quarter's data and report what concurrent readers see.

    A dashboard must never show a mix of old and new data.

    Readers that open a table before the refresh, or while new files are staged but unpublished, get a
    consistent snapshot of the old version, even if they finish afterwards. Later readers see the new version.
    """
    shop = Shop(spark, data_dir)
    gold = create_scratch_layer(spark)

    def read_snapshot_metrics() -> DataFrame:
        metrics = {
            table.spec.name: table.read().select(
                F.lit(table.latest_version()).alias("table_version"),
                *_row_count_and_revenue(table.spec),
            )
            for table in map(gold.versioned_table, GOLD_TABLES)
        }
        return labelled_union("table_name", metrics)

    run_rebuilds(versioned_gold_rebuilds(shop.before(START_OF_Q4_2025), gold, RULES))
    snapshots = {"before": read_snapshot_metrics()}
    with release(versioned_gold_rebuilds(shop, gold, RULES)):
        snapshots["during"] = read_snapshot_metrics()
    snapshots["after"] = read_snapshot_metrics()
    return labelled_union("reader_opened", snapshots)


@query
def gold_release_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage gold, publish it only if its control totals reconcile with silver, and return those totals.

    Uses write-audit-publish because incorrect data is cheaper to block than to retract.
    """
    gold = create_scratch_layer(spark)
    try:
        audit_df = publish_gold(Shop(spark, data_dir), gold, RULES).audit
    except AuditFailed as exc:
        audit_df = exc.audit
    return audit_df.withColumn(
        "released",
        F.lit(any(gold.versioned_table(spec).exists() for spec in GOLD_TABLES)),
    )


@query
def permanent_dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the dashboard views once, publish gold twice, and report what a new session reads each time.

    Views should pick up every release without being registered again.
    """
    shop = Shop(spark, data_dir)
    gold = create_scratch_layer(spark)
    database = f"dashboards_{uuid4().hex}"

    def snapshot_views() -> DataFrame:
        reader_session = spark.newSession()
        snapshot_path = new_scratch_path(spark)
        views = {
            name: reader_session.table(f"{database}.{name}")
            .withColumn("as_presented", F.monotonically_increasing_id())
            .selectExpr("row_number() OVER (ORDER BY as_presented)", *metric_exprs)
            .toDF("row_position", "row_key", "revenue", "volume")
            for name, metric_exprs in _VIEW_METRICS.items()
        }
        snapshot_df = labelled_union("view_name", views)
        snapshot_df.write.parquet(snapshot_path)
        return spark.read.schema(snapshot_df.schema).parquet(snapshot_path)

    run_rebuilds(versioned_gold_rebuilds(shop.before(START_OF_Q4_2025), gold, RULES))
    register_in_catalog(replace(gold, spark=spark.newSession()), database)
    first_release_df = snapshot_views()
    run_rebuilds(versioned_gold_rebuilds(shop, gold, RULES))
    return labelled_union("release_number", {1: first_release_df, 2: snapshot_views()})


@query
def delivery_recall_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back one week of order deliveries from the persisted layers and report every restated row.

    Consumers of the incorrect data need to know exactly which values changed.
    """
    return recall_orders(
        *_build_sales_layers(Shop(spark, data_dir), versioned=True),
        *_RECALL_WINDOW,
        RULES,
    )


@query
def customer_erasure_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts inactive since before 2024 and return the customer rows of all three layers.

    Personal data may be retained only as long as it is needed, but revenue metrics must be preserved.
    """
    bronze, silver, gold = _build_sales_layers(Shop(spark, data_dir), versioned=False)
    erase_inactive_customers(bronze, silver, gold, START_OF_2024)
    tables = {
        "bronze": bronze.read(CUSTOMERS.bronze.with_columns(lifetime_value="double")),
        "silver": silver.read(
            schemas.SILVER_CUSTOMERS.with_columns(lifetime_value="double")
        ),
        "gold": gold.read(schemas.GOLD_CUSTOMER_CLV.with_columns(phone="string")),
    }
    output_columns = [*CUSTOMERS.columns, "lifetime_value"]
    customers_df = labelled_union(
        "layer", {name: table.select(*output_columns) for name, table in tables.items()}
    )
    erased_df = bronze.read(ERASURE_LOG).select(
        "customer_id", F.lit(True).alias("erased")
    )
    return lookup_join(customers_df, erased_df, "customer_id").fillna({"erased": False})


def _build_sales_layers(shop: Shop, versioned: bool) -> list[Layer]:
    """Build bronze, silver and gold layers from all orders, order lines and customers in an export."""
    bronze, silver, gold = layers = [
        replace(create_scratch_layer(shop.spark), versioned=versioned) for _ in range(3)
    ]
    sources = (ORDERS, CUSTOMERS)
    run_rebuilds(
        [
            Rebuild(bronze.table(source.bronze), partial(shop.records, source))
            for source in sources
        ]
    )
    run_rebuilds(
        [
            *silver_rebuilds(bronze, silver, RULES, sources),
            _delivered_lines_rebuild(shop, silver),
        ]
    )
    monthly_revenue, _, customer_clv = gold_rebuilds(StoredSilver(silver), gold, RULES)
    run_rebuilds([monthly_revenue, customer_clv])
    return layers


def _row_count_and_revenue(spec: TableSpec) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.sum(CONTROL_TOTALS[spec.name]["revenue"]).alias("revenue"),
    ]


def _delivered_lines_rebuild(shop: Shop, silver: Layer) -> Rebuild:
    """Return a rebuild that writes the exported order lines to silver as is, including invalid ones."""
    return Rebuild(
        silver.table(schemas.SILVER_ORDER_ITEMS),
        lambda: shop.items.select(
            *schemas.ORDER_ITEMS.columns, F.lit("items").alias("origin")
        ),
    )
