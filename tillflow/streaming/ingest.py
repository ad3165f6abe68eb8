"""Incremental ingestion: each landed file is loaded into bronze exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillflow.filesystem import escape_glob_path
from tillflow.layers.bronze import with_audit
from tillflow.schemas import Source
from tillflow.scratch import Materializer
from tillflow.sources.csv_files import (
    WHOLE_FILE_BYTES,
    is_read_whole,
    parse_files,
    parse_lines,
    scan_lines,
)
from tillflow.sources.json_files import parse_documents, scan_documents
from tillflow.sources.landing import file_metadata_columns, uri_to_path
from tillflow.sources.layer import Layer
from tillflow.streaming.runner import StreamJob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def ingest_new_files(
    raw_location: str, bronze: Layer, source: Source, max_files_per_batch: int = 100_000
) -> StreamJob:
    """Build a job that appends new source files to the bronze table, producing the same rows as a batch load."""
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = bronze.spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    )
    table = bronze.versioned_table(source.bronze)

    def process_batch(
        files_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        table.append(
            with_audit(_parse_records(files_df, source, materialize), source), batch_id
        )

    return StreamJob(
        _scan_files(reader, f"{raw_location}/{source.name}"),
        process_batch,
        table,
        appended=[table],
    )


def _scan_files(reader: DataStreamReader, input_dir: str) -> DataFrame:
    """Return one row per file. Large or compressed files are not opened, and their `content` is null.

    Setting up Spark's text reader costs more than reading a typical input file, so files are read as binary.
    """
    binary_df = reader.load(
        input_dir, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    is_whole = is_read_whole(WHOLE_FILE_BYTES).alias("is_whole")
    files_df = binary_df.select(
        F.col("content").cast("string"), is_whole, *file_metadata_columns()
    )
    deferred_df = files_df.filter("NOT is_whole").drop("content")
    return (
        files_df.filter("is_whole")
        .unionByName(deferred_df, allowMissingColumns=True)
        .drop("is_whole")
    )


def _parse_records(
    files_df: DataFrame, source: Source, materialize: Materializer
) -> DataFrame:
    """Parse a batch's loaded files in the tasks that read them, and scan files with null `content` as text."""
    loaded_df = files_df.filter("content IS NOT NULL")
    reader = files_df.sparkSession.read
    deferred_paths = [
        escape_glob_path(path)
        for (path,) in files_df.filter("content IS NULL")
        .select(uri_to_path("_uri"))
        .collect()
    ]
    if source.file_format != "csv":
        documents_df = loaded_df.withColumnRenamed("content", "value")
        return parse_documents(
            (
                documents_df.unionByName(scan_documents(reader, deferred_paths))
                if deferred_paths
                else documents_df
            ),
            source,
        )
    records_df = parse_files(loaded_df, source)
    return (
        records_df.unionByName(
            parse_lines(scan_lines(reader, deferred_paths), source, materialize)
        )
        if deferred_paths
        else records_df
    )
