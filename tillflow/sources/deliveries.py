"""An export of a shop's ingested data, stored as Parquet tables in one directory.

`raw_orders`, `raw_customers` and `raw_products` contain the unparsed records with `landed_at`,
`source_file` and `line_no`; `order_items` contains the order lines with `landed_at`; `landing_files` and
`landing_line_files` are archives of whole files. An export can be used in place of a bronze layer.
"""

from dataclasses import dataclass, replace
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import epoch_micros
from tillflow.schemas import (
    ADDED_FIELDS,
    ORDER_ITEMS,
    SOURCES,
    Source,
    TableSpec,
    to_ddl,
)

_ARRIVAL_COLUMNS = {"landed_at": "timestamp_ntz"}
_LINEAGE_COLUMNS = {**_ARRIVAL_COLUMNS, "source_file": "string", "line_no": "int"}
_ARCHIVE_SCHEMA = (
    "file_path string, source_name string, landed_at timestamp_ntz, content string"
)

TABLE_SCHEMAS = {
    **{
        f"raw_{source.name}": to_ddl({**source.columns, **_LINEAGE_COLUMNS})
        for source in SOURCES
    },
    "order_items": to_ddl({**ORDER_ITEMS.columns, **_ARRIVAL_COLUMNS}),
    "landing_files": _ARCHIVE_SCHEMA,
    "landing_line_files": _ARCHIVE_SCHEMA,
}


@dataclass(frozen=True)
class Deliveries:
    """Reader for the exported tables in `folder`, optionally filtered to `since <= landed_at < until`."""

    spark: SparkSession
    folder: str
    since: date | None = None
    until: date | None = None

    def split_at(self, *split_dates: date) -> list["Deliveries"]:
        """Split the export into consecutive date ranges covering every row, starting a new one at each date."""
        bounds = pairwise([self.since, *split_dates, self.until])
        return [replace(self, since=since, until=until) for since, until in bounds]

    def before(self, cutoff_date: date) -> "Deliveries":
        return replace(self, until=cutoff_date)

    def table(self, name: str) -> DataFrame:
        """Read a table with its export schema, filtered to the date range."""
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
        if self.since:
            df = df.filter(f"landed_at >= TIMESTAMP_NTZ '{self.since}'")
        if self.until:
            df = df.filter(f"landed_at < TIMESTAMP_NTZ '{self.until}'")
        return df

    def records(self, source: Source) -> DataFrame:
        """Return the orders, customers or products with bronze lineage columns."""
        return self.read(source.bronze)

    def read(self, spec: TableSpec, *, added_columns: bool = False) -> DataFrame:
        """Read a bronze table, like `Layer.read`. `added_columns` is ignored because exports have none."""
        return as_bronze(self.table(f"raw_{spec.name}"), spec.name)

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def files(self) -> DataFrame:
        return self.table("landing_files")


def as_bronze(export_df: DataFrame, source_name: str) -> DataFrame:
    """Add bronze lineage columns to a batch or streaming DataFrame of exported records."""
    return export_df.withColumnsRenamed(
        {name: f"_{name}" for name in _LINEAGE_COLUMNS}
    ).withColumns(
        {
            **dict.fromkeys(
                ("_corrupt_record", ADDED_FIELDS), F.lit(None).cast("string")
            ),
            "_source_name": F.lit(source_name),
            "_ingestion_timestamp": F.timestamp_micros(epoch_micros("_landed_at")),
        }
    )
