"""Key-based inserts, updates and deletes on stored tables.

With a `for_merges` layout, merge cost scales with batch size: only files whose key ranges overlap
the batch are read, and only files that contain a changed row are rewritten.

Merges with a `batch` number are idempotent. A replay writes nothing but returns the same result, so
a job that failed after its merge can still complete its remaining steps.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.latest import keep_latest
from tillflow.operators.pruning import KeySet
from tillflow.operators.skew import null_safe_join
from tillflow.schemas import VERSION_COLUMNS, TableSpec, to_ddl
from tillflow.scratch import Materializer, materialize
from tillflow.sources.table import with_data_file
from tillflow.sources.versioned import Partition, VersionedTable

# Reduces the union of existing rows and updates to one row per key.
Combiner = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MergeResult:
    """The rows for the updated keys before and after a merge."""

    table: VersionedTable
    before: DataFrame
    after: DataFrame

    @cached_property
    def partitions(self) -> set[Partition]:
        """The partitions in which rows were inserted, updated or deleted."""
        return self.table.partitions_in(
            self.before.unionByName(self.after, allowMissingColumns=True)
        )


def merge_into(
    table: VersionedTable,
    updates: DataFrame,
    batch: int | None = None,
    *,
    combine: Combiner | None = None,
    delete_where: str = "false",
    keep: Materializer = materialize,
) -> MergeResult:
    """Upsert `updates` into the table by key. Rows may move between partitions.

    Updates replace the existing rows unless `combine` supplies custom merge logic. Resulting rows that
    match `delete_where` are dropped, which deletes their keys.
    """
    spec = table.spec
    retain_condition = f"({delete_where}) IS NOT TRUE"
    base_version = table.version_before(batch)
    if base_version == 0:
        return _initial_load(
            table, updates.filter(retain_condition).select(*spec.columns), batch
        )

    updates = keep(updates)
    keys = updates.select(*spec.key)
    matched = keep(KeySet(keys).rows_in(_read_with_data_file(table, base_version)))
    before = matched.drop("data_file")
    after = (keep(combine(before.unionByName(updates))) if combine else updates).filter(
        retain_condition
    )
    after = after.select(
        *spec.columns,
        *(
            name
            for name in table.version(base_version).added_columns
            if name in after.columns
        ),
    )
    _rewrite_files(table, base_version, matched, keys, after, batch)
    return MergeResult(table, before, after)


def upsert_latest(
    table: VersionedTable, cleaned: DataFrame, batch: int | None = None
) -> MergeResult:
    """Upsert a cleaned batch into a silver table, replacing existing rows only with newer versions.

    The upsert is therefore idempotent and order-independent. Stale and duplicate rows are dropped
    before any file is rewritten, so a redelivered batch costs only a key lookup.
    """
    base_version = table.version_before(batch)
    if base_version == 0:
        return _initial_load(table, cleaned, batch)

    key_columns = list(table.spec.key)
    incoming = materialize(cleaned)
    existing = KeySet(incoming.select(*key_columns)).rows_in(
        _read_with_data_file(table, base_version)
    )
    upserts = materialize(_filter_newer_versions(existing, incoming, key_columns))
    superseded = upserts.filter("_replaced IS NOT NULL").select(
        *key_columns, "_replaced.*"
    )
    after = upserts.drop("_replaced")
    _rewrite_files(
        table, base_version, superseded, superseded.select(*key_columns), after, batch
    )
    return MergeResult(table, superseded.drop("data_file"), after)


def delete_rows(table: VersionedTable, condition: Column) -> None:
    """Delete the rows that match `condition`, rewriting only the files or folders that contain them."""
    base_version = table.latest_version()
    if folders := table.folders_holding(
        _read_with_data_file(table, base_version).filter(condition), base_version
    ):
        existing = table.read_contents(
            replace(table.version(base_version), folders=folders), added_columns=True
        )
        table.replace_folders(existing.filter(~condition.eqNullSafe(True)), folders)


def build_change_log_spec(
    spec: TableSpec, name: str, *tracked_columns: str
) -> TableSpec:
    """Build the spec of the table where `log_changes` records `tracked_columns` of the silver table `spec`."""
    state_columns = {
        column: spec.columns[column] for column in (*VERSION_COLUMNS, *tracked_columns)
    }
    key_columns = {column: spec.columns[column] for column in spec.key}
    columns = {
        **key_columns,
        **state_columns,
        "_replaced": f"struct<{to_ddl(state_columns)}>",
    }
    return TableSpec(
        name, columns, key=(*key_columns, *VERSION_COLUMNS), cluster_by=spec.key[:1]
    )


def log_changes(
    change_log: VersionedTable,
    cleaned: DataFrame,
    batch: int,
    keep: Materializer = materialize,
) -> DataFrame:
    """Append and return the cleaned rows that are newer than every logged version of their key.

    `_replaced` holds the superseded version, or null for a new key. The log is append-only, so this is
    cheaper than an upsert for jobs that need the changes but not the current table state.
    """
    key_columns = [
        column for column in change_log.spec.key if column not in VERSION_COLUMNS
    ]
    incoming = cleaned.select(
        *(column for column in change_log.spec.columns if column != "_replaced")
    )
    base_version = change_log.version_before(batch)
    existing = change_log.read(version=base_version).drop("_replaced")
    if base_version > 0:
        incoming = keep(incoming)
        existing = keep(get_latest_logged(existing, incoming.select(*key_columns)))
    change_log.append(_filter_newer_versions(existing, incoming, key_columns), batch)
    return change_log.written_since(base_version, until=base_version + 1)


def get_latest_logged(change_log: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the latest version in `change_log` for each of `keys`."""
    return keep_latest(KeySet(keys).rows_in(change_log), keys.columns, VERSION_COLUMNS)


def _read_with_data_file(table: VersionedTable, version: int) -> DataFrame:
    df = table.read(version=version)
    return (
        with_data_file(df)
        if table.version(version).folders
        else df.withColumn("data_file", F.lit(""))
    )


def _rewrite_files(
    table: VersionedTable,
    base_version: int,
    matched: DataFrame,
    keys: DataFrame,
    new_rows: DataFrame,
    batch: int | None,
) -> None:
    """Rewrite the files that contain the `matched` rows, replacing the rows for `keys` with `new_rows`."""
    folders = table.folders_holding(matched, base_version)
    existing = table.read_contents(
        replace(table.version(base_version), folders=folders), added_columns=True
    )
    unchanged = null_safe_join(existing, keys, keys.columns, "anti")
    table.replace_folders(
        unchanged.unionByName(new_rows, allowMissingColumns=True), folders, batch
    )


def _filter_newer_versions(
    existing: DataFrame, incoming: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return incoming rows with a new key or a newer version, with any superseded row in `_replaced`."""

    def version_struct(prefix: str = "") -> Column:
        return F.struct(*(f"{prefix}{column}" for column in VERSION_COLUMNS))

    existing_state = F.struct(
        *(column for column in existing.columns if column not in key_columns)
    )
    joined = incoming.join(
        existing.select(*key_columns, existing_state.alias("_replaced")),
        key_columns,
        "left",
    )
    return joined.filter(
        F.col("_replaced").isNull() | (version_struct() > version_struct("_replaced."))
    )


def _initial_load(
    table: VersionedTable, df: DataFrame, batch: int | None
) -> MergeResult:
    """Write the first batch directly: it is often a large backfill, and there are no rows to compare it with."""
    table.overwrite(df, batch)
    return MergeResult(table, table.read(version=0), table.read(version=1))
