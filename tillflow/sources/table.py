"""A file-based table: a directory of data files with a declared schema and layout."""

import logging
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.operators.layout import CLUSTER_KEY, cluster
from tillflow.schemas import TableSpec, to_ddl, quote_identifier
from tillflow.session import get_parallelism

log = logging.getLogger(__name__)

# Config key that caps the rows per file in merge targets, which limits write amplification.
MERGE_ROWS_PER_FILE_KEY = "spark.tillflow.merge.rowsPerFile"


class Table:
    """An unversioned table in a standard Spark data source directory, readable by other tools."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.file_format = file_format

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.path)

    def read(self, *, added_columns: bool = False) -> DataFrame:
        """Read the declared columns. With `added_columns`, include undeclared columns found in any file."""
        return self._scan([self.path], self._added_in_files() if added_columns else {})

    def read_stream(self) -> DataFrame:
        """Stream the declared columns from new files of an append-only table."""
        return self.spark.readStream.load(
            self.path, self.file_format, to_ddl(self.spec.columns)
        )

    def append(self, rows: DataFrame) -> int:
        """Append rows to the table and return the number written."""
        return self._save(self._arrange(self._conform(rows)), self.path, "append")

    def overwrite(self, rows: DataFrame) -> int:
        """Replace all rows, partitions and added columns of the table and return the new row count."""
        return self._save(self._arrange(self._conform(rows)), self.path, "overwrite")

    def rewrite(self, rows: DataFrame) -> int:
        """Overwrite the table with rows that are read from the table itself.

        The rows are first staged in a sibling directory, which is retained if the overwrite fails.
        """
        staging_path = f"{self.path}.rewrite-{uuid4().hex}"
        rows.write.parquet(staging_path)
        row_count = self.overwrite(
            self.spark.read.schema(rows.schema).parquet(staging_path)
        )
        hadoop_fs, hadoop_path = filesystem.resolve_hadoop_path(
            self.spark, staging_path
        )
        hadoop_fs.delete(hadoop_path, True)
        return row_count

    def _scan(
        self, paths: Sequence[str], added_columns: Mapping[str, str], **options: str
    ) -> DataFrame:
        columns = {**self.spec.columns, **self._undeclared(added_columns)}
        df = self.spark.read.load(
            list(paths), self.file_format, to_ddl(columns), **options
        )
        return df.selectExpr(*map(quote_identifier, columns))

    def _undeclared(self, columns: Mapping[str, str]) -> dict[str, str]:
        return {
            name: data_type
            for name, data_type in columns.items()
            if name not in self.spec.columns
        }

    def _added_in_files(self) -> dict[str, str]:
        try:
            return self._undeclared(
                dict(
                    self.spark.read.load(
                        self.path, self.file_format, mergeSchema=True
                    ).dtypes
                )
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return {}
            raise

    def _conform(self, df: DataFrame) -> DataFrame:
        """Cast the declared columns to their declared types and place any other columns after them."""
        return df.selectExpr(
            *(
                f"cast({quote_identifier(name)} AS {data_type}) AS {quote_identifier(name)}"
                for name, data_type in self.spec.columns.items()
            ),
            *(
                quote_identifier(name)
                for name in df.columns
                if name not in self.spec.columns
            ),
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Repartition the rows to produce the file layout declared in the table spec."""
        spec = self.spec
        if spec.is_summary:
            # Size-based coalescing would leave a single task writing every file sequentially. Hashing
            # stops Spark from reusing the coalesced partitions of an aggregation on the same columns.
            return df.repartition(
                get_parallelism(self.spark), F.xxhash64(*spec.partition_by)
            )
        if spec.cluster_by:
            return cluster(df, spec.partition_by, spec.cluster_by, spec.min_files)
        if spec.partition_by and not spec.arrives_in_order:
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            return df.hint("rebalance", *spec.partition_by)
        return df

    def _save(self, df: DataFrame, path: str, mode: str) -> int:
        """Write already partitioned rows and return their count, observed during the write to avoid a rescan."""
        partition_by = self.spec.partition_by
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("rows"))
        if self.spec.cluster_by:
            sort_columns = (
                [CLUSTER_KEY] if CLUSTER_KEY in df.columns else self.spec.cluster_by
            )
            df = df.sortWithinPartitions(*partition_by, *sort_columns).drop(CLUSTER_KEY)
        writer = df.write
        if self.spec.is_merged_into:
            writer = writer.option(
                "maxRecordsPerFile",
                self.spark.conf.get(MERGE_ROWS_PER_FILE_KEY, "100000"),
            )
        writer.save(
            path,
            self.file_format,
            mode,
            list(partition_by) or None,
            partitionOverwriteMode="static",
        )
        row_count = observation.get["rows"]
        log.info("Wrote %d rows to %s", row_count, self.path)
        return row_count


def with_data_file(df: DataFrame) -> DataFrame:
    """Add a `data_file` column with each row's file path. Apply it directly after reading the table."""
    return df.withColumn("data_file", F.col("_metadata.file_path"))
