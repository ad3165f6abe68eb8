"""Versioned tables with atomic commits and time travel.

Spark cannot overwrite a directory that it is reading, and concurrent readers can see a partial
overwrite. Each write therefore goes to a new directory, and a numbered manifest lists the directories
that make up that version of the table:

    orders/data/_write=3f2a/order_year=2025/order_month=07/part-0.parquet
    orders/_versions/1.json

Incomplete writes are never committed, and nothing is deleted. A table supports one writer at a time.
The manifests of merge targets list individual files instead of directories.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import pairwise
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.schemas import to_ddl, quote_identifier
from tillflow.sources.table import Table

# The values of a table's partition columns, as strings.
Partition = tuple[str | None, ...]

NO_BATCH = -1

# Matches the files written before a table was versioned, which remain in the table root next to `data`.
ADOPTED_FILES_GLOB = "part-*"

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Manifest:
    """A list of `folders` under a table's `data`, with undeclared column types and computed column expressions."""

    folders: Sequence[str] = ()
    added_columns: Mapping[str, str] = field(default_factory=dict)
    computed: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class UncommittedWrite(Manifest):
    """Data that has been written but is not yet visible to readers."""

    row_count: int = 0


@dataclass(frozen=True)
class Version(Manifest):
    """A committed snapshot of a table.

    Attributes:
        batch: The ID of the last batch included in this version.
        same_rows: Whether this version only rewrites the previous version's rows into new files, as in compaction.
    """

    batch: int = NO_BATCH
    same_rows: bool = False


class VersionedTable(Table):
    """A table whose versions are numbered from 1.

    Writes take an optional, increasing `batch` ID. Batches that are already committed are skipped,
    which makes retrying a failed job or micro-batch idempotent. An overwrite without a batch ID
    resets the batch sequence.
    """

    def exists(self) -> bool:
        return self.latest_version() > 0

    def is_begun(self) -> bool:
        """Return whether the table has any writes, committed or not."""
        return filesystem.exists(self.spark, f"{self.path}/data") or self.exists()

    def latest_version(self) -> int:
        return max(self.version_numbers(), default=0)

    def version_numbers(self) -> list[int]:
        """Return the unexpired version numbers in ascending order."""
        return filesystem.list_file_numbers(self.spark, f"{self.path}/_versions")

    def version(self, version_number: int | None = None) -> Version:
        """Load the given version, or the latest by default. Version 0 is the empty table."""
        version_number = (
            self.latest_version() if version_number is None else version_number
        )
        if version_number == 0:
            return Version()
        return Version(
            **json.loads(
                filesystem.read_text(self.spark, self._version_file(version_number))
            )
        )

    def version_before(self, batch: int | None) -> int:
        """Return the number of the latest version that does not include `batch`."""
        version_number = self.latest_version()
        while batch is not None and self.version(version_number).batch >= batch:
            version_number -= 1
        return version_number

    def read(
        self,
        *,
        added_columns: bool = False,
        version: int | None = None,
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Read a snapshot, optionally pruned to `partitions`. The result is not affected by later writes."""
        manifest = self.version(version)
        if partitions is not None:
            manifest = replace(manifest, folders=self._folders_of(partitions, manifest))
        return self.read_contents(manifest, added_columns=added_columns)

    def read_stream(self) -> DataFrame:
        """Stream every data file as it is written. Retried batches and compactions produce duplicate rows."""
        reader = self.spark.readStream.option("recursiveFileLookup", True).option(
            "pathGlobFilter", "part-*"
        )
        return reader.load(self.path, self.file_format, to_ddl(self.spec.columns))

    def rewritten_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the directories removed since `version`, and the rows of those added since."""
        old, new = self.version(version), self.version()
        return tuple(
            self.read_contents(
                replace(left, folders=sorted({*left.folders} - {*right.folders}))
            )
            for left, right in ((old, new), (new, old))
        )

    def written_since(
        self, version: int, *, until: int | None = None, added_columns: bool = False
    ) -> DataFrame:
        """Read the rows written after `version`, excluding compactions: the new rows of an append-only table."""
        until = self.latest_version() if until is None else until
        versions = [
            self.version(version_number) for version_number in range(version, until + 1)
        ]
        added_folders: list[str] = []
        for previous, current in pairwise(versions):
            if not current.same_rows:
                added_folders += sorted({*current.folders} - {*previous.folders})
        return self.read_contents(
            replace(versions[-1], folders=added_folders), added_columns=added_columns
        )

    def read_contents(
        self, manifest: Manifest, *, added_columns: bool = False
    ) -> DataFrame:
        """Read the data listed in a manifest: a version, an uncommitted write, or a subset of either."""
        extra_columns = manifest.added_columns if added_columns else {}
        if not manifest.folders:
            null_exprs = (
                f"cast(NULL AS {data_type}) AS {quote_identifier(name)}"
                for name, data_type in {**self.spec.columns, **extra_columns}.items()
            )
            return self.spark.range(0).filter("false").selectExpr(*null_exprs)
        is_partitioned = any(map(parse_partition_values, manifest.folders))
        options = (
            {"basePath": f"{self.path}/data"}
            if is_partitioned
            else {"recursiveFileLookup": "true"}
        )
        df = self._scan(self.folder_paths(manifest.folders), extra_columns, **options)
        computed_columns = {
            name: F.expr(expression) for name, expression in manifest.computed.items()
        }
        return df.withColumns(computed_columns) if computed_columns else df

    def folder_paths(self, folders: Sequence[str]) -> list[str]:
        """Return full paths, escaped so that Spark does not treat braces in partition values as a glob."""
        return [
            self._path_of(
                folder
                if folder == ADOPTED_FILES_GLOB
                else filesystem.escape_glob_path(folder)
            )
            for folder in folders
        ]

    def folders_holding(self, rows: DataFrame, version: int) -> list[str]:
        """Return the manifest entries of `version` that cover the `data_file` paths in `rows`."""
        candidates = set()
        for (uri,) in rows.select("data_file").dropna().distinct().collect():
            _, in_data_dir, path_suffix = unquote(uri).rpartition("/data/_write=")
            candidates |= (
                {f"_write={path_suffix}", f"_write={path_suffix.rpartition('/')[0]}"}
                if in_data_dir
                else {ADOPTED_FILES_GLOB}
            )
        return [
            folder
            for folder in self._checked(self.version(version)).folders
            if folder in candidates
        ]

    def append(self, rows: DataFrame, batch: int | None = None) -> int:
        return self.replace_partitions(rows, (), batch)

    def overwrite(self, rows: DataFrame, batch: int | None = None) -> int:
        return self.replace_folders(rows, None, batch)

    def rewrite(self, rows: DataFrame) -> int:
        """Overwrite the table, preserving its last batch ID."""
        base_version = self.latest_version()
        pending_write = self.draft(rows)
        self.publish(
            [pending_write],
            based_on=base_version,
            batch=self.version(base_version).batch,
        )
        return pending_write.row_count

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[Partition],
        batch: int | None = None,
    ) -> int:
        """Replace `partitions` with `rows`. Any of them with no replacement rows are dropped."""
        return self.replace_folders(
            rows, self._folders_of(partitions, self.version()), batch
        )

    def replace_folders(
        self, rows: DataFrame, folders: Collection[str] | None, batch: int | None = None
    ) -> int:
        """Replace the given manifest entries with `rows`, or the whole table if `folders` is None."""
        base_version = self.latest_version()
        if batch is not None and batch <= self.version(base_version).batch:
            return 0
        pending_write = self.draft(rows)
        self.publish(
            [pending_write], based_on=base_version, replacing=folders, batch=batch
        )
        return pending_write.row_count

    def draft(self, rows: DataFrame, *, as_arranged: bool = False) -> UncommittedWrite:
        """Write rows to new directories without committing. With `as_arranged`, keep the caller's partitioning."""
        path = f"{self.path}/data/_write=w{uuid4().hex}"
        rows = self._conform(rows)
        row_count = self._save(
            rows if as_arranged else self._arrange(rows), path, "errorifexists"
        )
        glob_parts = ["*=*"] * len(self.spec.partition_by) + [
            "part-*"
        ] * self.spec.is_merged_into
        written_paths = (
            filesystem.find(self.spark, "/".join([path, *glob_parts]))
            if row_count
            else []
        )
        folders = [
            "/".join(folder.split("/")[-len(glob_parts) - 1 :])
            for folder in written_paths
        ]
        return UncommittedWrite(
            folders, self._undeclared(dict(rows.dtypes)), self.spec.computed, row_count
        )

    def publish(
        self,
        manifests: Sequence[Manifest],
        *,
        based_on: int,
        replacing: Collection[str] | None = None,
        batch: int | None = None,
        same_rows: bool = False,
    ) -> None:
        """Commit a version in which `manifests` replace the entries in `replacing`, or the whole table if None.

        Fails if another version has been committed since `based_on`.
        """
        base = Version() if replacing is None else self.version(based_on)
        folders = sorted({*base.folders} - {*(replacing or ())})
        added_columns = dict(base.added_columns)
        computed_columns = dict(base.computed)
        for manifest in manifests:
            folders += manifest.folders
            added_columns |= manifest.added_columns
            computed_columns |= manifest.computed
        batch = base.batch if batch is None else batch
        self._record(
            based_on + 1,
            Version(folders, added_columns, computed_columns, batch, same_rows),
        )

    def restore(self, version: int) -> None:
        """Roll back by committing an earlier version as the latest. No data is copied."""
        if version not in self.version_numbers():
            raise ValueError(f"{self.path} has no version {version}")
        self.publish([self.version(version)], based_on=self.latest_version())

    def partitions_in(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partitions in `rows`. Only one row per partition is collected to the driver."""
        if not self.spec.partition_by:
            return set() if rows.isEmpty() else {()}
        partitions_df = rows.selectExpr(
            *(f"nullif(cast({name} AS string), '')" for name in self.spec.partition_by)
        )
        return {tuple(row) for row in partitions_df.distinct().collect()}

    def obsolete_folders(self, keep_versions: int) -> list[str]:
        """Return the paths referenced only by versions older than the last `keep_versions`.

        They can be deleted once no reader or downstream job depends on those versions.
        """
        version_numbers = self.version_numbers()
        num_retained = max(keep_versions, 1)
        obsolete = {
            folder
            for version_number in version_numbers[:-num_retained]
            for folder in self.version(version_number).folders
        }
        for version_number in version_numbers[-num_retained:]:
            obsolete.difference_update(self.version(version_number).folders)
        return [self._path_of(folder) for folder in sorted(obsolete)]

    def _folders_of(
        self, partitions: Collection[Partition], manifest: Manifest
    ) -> list[str]:
        return [
            folder
            for folder in self._checked(manifest).folders
            if parse_partition_values(folder) in partitions
        ]

    def _checked(self, manifest: Manifest) -> Manifest:
        if any(
            len(parse_partition_values(folder)) != len(self.spec.partition_by)
            for folder in manifest.folders
        ):
            raise ValueError(
                f"{self.path} is not partitioned by {self.spec.partition_by}; overwrite it first."
            )
        return manifest

    def _path_of(self, folder: str) -> str:
        return (
            f"{self.path}/{folder}"
            if folder == ADOPTED_FILES_GLOB
            else f"{self.path}/data/{folder}"
        )

    def _record(self, version_number: int, version: Version) -> None:
        filesystem.write_text_atomically(
            self.spark, self._version_file(version_number), json.dumps(asdict(version))
        )

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number}.json"


class StagedTable(VersionedTable):
    """Changes staged on top of a table version, invisible to other readers until `release` commits them atomically.

    `start` is the number of the base version in the staged history.
    """

    def __init__(self, table: VersionedTable, version: int):
        super().__init__(table.spark, table.path, table.spec, table.file_format)
        self._table = table
        self._follows = table.latest_version()
        self._versions = [Version(), table.version(version)] if version else [Version()]
        self.start = self.latest_version()

    def version_numbers(self) -> list[int]:
        return list(range(1, len(self._versions)))

    def version(self, version_number: int | None = None) -> Version:
        return self._versions[-1 if version_number is None else version_number]

    def release(self) -> int:
        """Commit the staged state, unless it matches the committed state, and return its version number."""
        if self._follows and {*self.version().folders} == {
            *self._table.version(self._follows).folders
        }:
            return self._follows
        self._table.publish([self.version()], based_on=self._follows)
        return self._follows + 1

    def _record(self, version_number: int, version: Version) -> None:
        self._versions.append(version)


def parse_partition_values(folder: str) -> Partition:
    """Parse the partition values from a path such as `_write=3f2a/category=TOYS%2FGAMES`."""
    values = (part.partition("=")[2] for part in folder.split("/")[1:] if "=" in part)
    return tuple(
        None if value == _NULL_PARTITION_VALUE else unquote(value) for value in values
    )
