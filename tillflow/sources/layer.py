"""Access to the tables of one medallion layer."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillflow import filesystem
from tillflow.schemas import TableSpec
from tillflow.sources.table import Table
from tillflow.sources.versioned import ADOPTED_FILES_GLOB, Manifest, VersionedTable


class TableReader(Protocol):
    """Interface for reading a job's input tables."""

    def read(self, spec: TableSpec, *, added_columns: bool = False) -> DataFrame: ...


@dataclass(frozen=True)
class Layer:
    """A directory with one subdirectory per table.

    Attributes:
        versioned: Whether new tables are versioned. Existing tables are unaffected.
        file_format: A self-describing file format, such as parquet or orc.
    """

    spark: SparkSession
    location: str
    versioned: bool = False
    file_format: str = "parquet"

    def table(self, spec: TableSpec) -> Table:
        plain_table = Table(self.spark, self._path(spec), spec, self.file_format)
        versioned_table = VersionedTable(
            self.spark, plain_table.path, spec, self.file_format
        )
        if versioned_table.is_begun() or (
            self.versioned and not self._holds_plain_table(spec)
        ):
            return versioned_table
        return plain_table

    def versioned_table(self, spec: TableSpec) -> VersionedTable:
        """Return a versioned table, as required for in-place updates. Raise if a plain table is at its path."""
        if self._holds_plain_table(spec):
            raise ValueError(
                f"{self._path(spec)} is a plain table, whose rows versions would hide."
            )
        return VersionedTable(self.spark, self._path(spec), spec, self.file_format)

    def adopt(self, spec: TableSpec) -> VersionedTable:
        """Like `versioned_table`, but first convert an unpartitioned plain table in place to version 1."""
        if self._holds_plain_table(spec) and not spec.partition_by:
            VersionedTable(self.spark, self._path(spec), spec).publish(
                [Manifest([ADOPTED_FILES_GLOB])], based_on=0
            )
        return self.versioned_table(spec)

    def read(self, spec: TableSpec, *, added_columns: bool = False) -> DataFrame:
        """Read an input table. Raise if it is missing, so a mistyped location cannot empty downstream tables."""
        table = self.table(spec)
        if not table.exists():
            raise FileNotFoundError(f"There is no table at {table.path}")
        return table.read(added_columns=added_columns)

    def _path(self, spec: TableSpec) -> str:
        return f"{self.location.rstrip('/')}/{spec.name}"

    def _holds_plain_table(self, spec: TableSpec) -> bool:
        path = self._path(spec)
        return (
            filesystem.exists(self.spark, f"{path}/_SUCCESS")
            and not VersionedTable(self.spark, path, spec).exists()
        )
