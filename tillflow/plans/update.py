"""Incremental pipeline that processes only new files, new records and changed orders."""

import json
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tillflow import filesystem, schemas
from tillflow.layers import silver as silver_rows
from tillflow.layers.silver import CLEANING_STEPS, CONTACT_COLUMNS, CleaningStep, Sales
from tillflow.operators.changes import diff_snapshots
from tillflow.operators.pruning import KeySet
from tillflow.plans.incremental import (
    MAINTAINED_TABLES,
    PRODUCT_LEDGER,
    SilverChanges,
    apply_changes,
)
from tillflow.plans.ingest import delivered_sources
from tillflow.plans.merge import merge_into, upsert_latest
from tillflow.plans.publish import enforce_audit
from tillflow.plans.serve import create_views
from tillflow.quality.audit import audit_changes
from tillflow.rules import Rules
from tillflow.schemas import (
    GOLD_TABLES,
    ORDER_ITEMS,
    ORDERS,
    VERSION_COLUMNS,
    Source,
    TableSpec,
)
from tillflow.scratch import materialize
from tillflow.session import session_defaults, run_concurrently
from tillflow.sources.added_fields import promote_added_fields
from tillflow.sources.layer import Layer
from tillflow.sources.versioned import NO_BATCH, StagedTable, VersionedTable
from tillflow.streaming.ingest import ingest_new_files
from tillflow.streaming.runner import stream_settings

# An order's lines are replaced together. Lineage columns distinguish a reloaded line from a repeat purchase.
_ORDER_LINES = replace(
    schemas.SILVER_ORDER_ITEMS.with_columns(
        **{name: schemas.LINEAGE_COLUMNS[name] for name in VERSION_COLUMNS}
    ),
    key=("order_id",),
).for_merges()
_DELIVERED_LINES = "delivered_lines"


def update_all(
    raw_location: str, bronze: Layer, silver: Layer, gold: Layer, rules: Rules
) -> dict[str, dict[str, int]]:
    """Ingest and clean new data, then publish audited gold tables. Returns rows written by layer and table.

    A run without new files writes nothing. An interrupted run is completed by the next one, and
    dashboards can read throughout.
    """
    row_counts = {
        "bronze": update_bronze(raw_location, bronze),
        "silver": update_silver(bronze, silver, rules),
    }
    rows_written = update_gold(bronze, silver, gold, rules)
    row_counts["silver"][_ORDER_LINES.name] = rows_written.pop(_ORDER_LINES.name)
    create_views(gold)
    return row_counts | {"gold": rows_written}


def update_bronze(raw_location: str, bronze: Layer) -> dict[str, int]:
    """Ingest unprocessed files and return the number of rows appended per source."""
    spark = bronze.spark

    def ingest_source(source: Source) -> int:
        job = ingest_new_files(raw_location, bronze, source)
        base_version = job.output.latest_version()
        job.drain()
        return job.output.written_since(base_version).count()

    sources = delivered_sources(spark, raw_location)
    with session_defaults(spark, stream_settings(spark)):
        return run_concurrently(
            spark, {source.name: partial(ingest_source, source) for source in sources}
        )


def update_silver(bronze: Layer, silver: Layer, rules: Rules) -> dict[str, int]:
    """Upsert new records from versioned bronze into silver and return the upserted row counts.

    A silver table's batch number is the last bronze version it processed, so data and progress are
    committed atomically. Rows that are not updated keep the flags from the run that cleaned them;
    run a full silver refresh after changing thresholds.
    """

    def update_table(step: CleaningStep) -> int:
        source_table = bronze.versioned_table(step.source.bronze)
        spec = (
            merged_orders_spec(rules)
            if step.source == ORDERS
            else step.spec.for_merges()
        )
        target_table = silver.versioned_table(spec)
        target_snapshot = target_table.version()
        source_version = source_table.latest_version()
        if target_snapshot.batch == source_version:
            return 0
        if target_snapshot.batch == NO_BATCH:
            records = promote_added_fields(
                source_table.read(version=source_version), spec
            )
            return target_table.overwrite(step.clean(records, rules), source_version)
        records = promote_added_fields(
            source_table.written_since(target_snapshot.batch, until=source_version),
            spec,
            target_snapshot.added_columns,
        )
        return upsert_latest(
            target_table, step.clean(records, rules), source_version
        ).after.count()

    return run_concurrently(
        bronze.spark,
        {step.spec.name: partial(update_table, step) for step in CLEANING_STEPS},
    )


def merged_orders_spec(rules: Rules) -> TableSpec:
    """Return the silver orders spec for merges. Order age is computed on read so all rows share one as-of date."""
    computed_columns = {"days_since_order": silver_rows.days_since_order(rules)}
    return replace(
        schemas.SILVER_ORDERS_BY_MONTH, computed=computed_columns
    ).for_merges()


def update_gold(
    bronze: Layer, silver: Layer, gold: Layer, rules: Rules
) -> dict[str, int]:
    """Apply changes since the last checkpoint to order lines and gold, and return rows written per table.

    Writes are staged on top of the checkpointed versions and published only if they pass the audit.
    Falls back to a full rebuild if those versions have expired or the rules have changed.
    """
    inputs = {
        step.spec.name: silver.versioned_table(step.spec) for step in CLEANING_STEPS
    }
    inputs[_DELIVERED_LINES] = bronze.versioned_table(ORDER_ITEMS.bronze)
    outputs = {_ORDER_LINES.name: silver.versioned_table(_ORDER_LINES)}
    outputs |= {spec.name: gold.versioned_table(spec) for spec in MAINTAINED_TABLES}
    reported_tables = [_ORDER_LINES.name, *(spec.name for spec in GOLD_TABLES)]

    current_versions = {name: table.latest_version() for name, table in inputs.items()}
    checkpoint = _UpdateCheckpoint(
        gold,
        f"{replace(rules, as_of=None)}, lines delivered: {current_versions[_DELIVERED_LINES] > 0}",
    )
    last_versions = checkpoint.last_versions(inputs | outputs)
    if current_versions.items() <= last_versions.items():
        return dict.fromkeys(reported_tables, 0)

    staged = {
        name: StagedTable(table, last_versions[name]) for name, table in outputs.items()
    }
    changes = _merge_order_lines(staged[_ORDER_LINES.name], inputs, last_versions)
    apply_changes(lambda spec: staged[spec.name], changes, rules)
    rewritten = {
        name: table.rewritten_since(table.start) for name, table in staged.items()
    }
    enforce_audit(
        audit_changes(rewritten, PRODUCT_LEDGER, changes.before, changes.after, rules)
    )
    checkpoint.record(
        current_versions | {name: table.release() for name, table in staged.items()}
    )
    return run_concurrently(
        gold.spark, {name: rewritten[name][1].count for name in reported_tables}
    )


class _UpdateCheckpoint:
    """Stores the table versions after each update, with a fingerprint of the configuration they are valid for."""

    def __init__(self, gold: Layer, config_fingerprint: str):
        self._spark = gold.spark
        self._folder = f"{gold.location}/_updates"
        self._terms = config_fingerprint
        self._number = max(
            filesystem.list_file_numbers(self._spark, self._folder), default=0
        )

    def last_versions(self, tables: Mapping[str, VersionedTable]) -> dict[str, int]:
        """Return the versions to resume from, or all zeros if there is no valid checkpoint."""
        if self._number:
            config_fingerprint, versions = json.loads(
                filesystem.read_text(self._spark, f"{self._folder}/{self._number}.json")
            )
            if config_fingerprint == self._terms and all(
                versions[name] in (0, *tables[name].version_numbers())
                for name in tables
            ):
                return versions
        return dict.fromkeys(tables, 0)

    def record(self, versions: Mapping[str, int]) -> None:
        entry = json.dumps([self._terms, versions])
        filesystem.write_text_atomically(
            self._spark, f"{self._folder}/{self._number + 1}.json", entry
        )


def _merge_order_lines(
    lines: StagedTable,
    inputs: Mapping[str, VersionedTable],
    last_versions: Mapping[str, int],
) -> SilverChanges:
    """Replace the lines of orders that changed or received new lines, and return all silver changes."""
    orders = inputs["orders"]
    customers = inputs["customers"]
    bronze_items = inputs[_DELIVERED_LINES]
    dimensions = customers.read(), inputs["products"].read()

    def build_order_lines(items: DataFrame, headers: DataFrame) -> DataFrame:
        order_lines = silver_rows.order_lines(
            items if bronze_items.exists() else None, headers, VERSION_COLUMNS
        )
        return lines.read(version=0).unionByName(order_lines, allowMissingColumns=True)

    if not lines.exists():
        lines.overwrite(build_order_lines(bronze_items.read(), orders.read()))
        before = Sales(orders.read(version=0), lines.read(version=0))
        after = Sales(orders.read(), lines.read())
        return SilverChanges(before, after, customers.read(), *dimensions)

    order_changes = diff_snapshots(
        *orders.rewritten_since(last_versions["orders"]),
        "order_id",
        list(ORDERS.columns)[1:],
    )
    new_items = bronze_items.written_since(last_versions[_DELIVERED_LINES]).filter(
        silver_rows.is_complete(ORDER_ITEMS)
    )
    affected_ids = materialize(
        order_changes.select("order_id").union(new_items.select("order_id")).distinct()
    )
    orders_before, orders_after = map(
        materialize,
        map(
            KeySet(affected_ids).rows_in,
            (orders.read(version=last_versions["orders"]), orders.read()),
        ),
    )

    def combine_lines(existing: DataFrame) -> DataFrame:
        return build_order_lines(
            existing.filter("origin = 'items'").unionByName(
                new_items, allowMissingColumns=True
            ),
            orders_after,
        )

    merged = merge_into(
        lines,
        lines.read(version=0).unionByName(affected_ids, allowMissingColumns=True),
        combine=combine_lines,
    )
    contact_changes = diff_snapshots(
        *customers.rewritten_since(last_versions["customers"]),
        "customer_id",
        CONTACT_COLUMNS,
    )
    return SilverChanges(
        Sales(orders_before, merged.before),
        Sales(orders_after, merged.after),
        contact_changes,
        *dimensions,
    )
