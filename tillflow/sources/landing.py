"""The raw zone: one directory of landed files per source.

A file's arrival time is its modification time. Copying does not preserve it, so a file restored
from an archive encodes its original arrival time and path in its name instead:

    orders/20250701T061500000000Z--orders%2Foutlet17%2Ecsv
"""

from collections.abc import Sequence
from urllib.parse import unquote, urlparse

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.functions.times import to_utc_ntz
from tillflow.operators.skew import ensure_parallelism
from tillflow.schemas import SOURCES, Source

_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"
_TIMESTAMPED_NAME_PATTERN = r"/([0-9]{8}T[0-9]{12})Z--(.*)\z"
# File systems limit file name length, so longer names are split across nested directories.
_MAX_NAME_LENGTH = 200

# Maps Hadoop S3A settings to the equivalent PyArrow options.
_S3_SETTINGS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


def write_raw_files(
    files_df: DataFrame, raw_location: str, sources: Sequence[Source] = SOURCES
) -> None:
    """Write archived files (file_path, source_name, landed_at, content) unchanged into the raw zone.

    Executors write in parallel. Each file is written to a temporary path and renamed once complete, so
    failed tasks can be retried safely while a stream is reading the directory.
    """
    targets = {
        source.name: _prepare_output_dir(
            files_df.sparkSession, f"{raw_location}/{source.name}"
        )
        for source in sources
    }

    def write_partition(rows):
        from urllib.parse import quote
        from uuid import uuid4

        for source_name, timestamp, file_path, content in rows:
            arrow_fs, output_dir = targets[source_name]
            temp_path = f"{output_dir}/.{uuid4().hex}"
            with arrow_fs.open_output_stream(temp_path) as stream:
                stream.write(content)
            # Escape dots and underscores: Spark skips names that start with either, and decompresses .gz files.
            name = f"{timestamp}Z--" + quote(file_path, safe="").replace(
                ".", "%2E"
            ).replace("_", "%5F")
            *subdirs, basename = (
                name[i : i + _MAX_NAME_LENGTH]
                for i in range(0, len(name), _MAX_NAME_LENGTH)
            )
            if subdirs:
                arrow_fs.create_dir("/".join([output_dir, *subdirs]))
            arrow_fs.move(temp_path, "/".join([output_dir, *subdirs, basename]))

    # Unlike `date_format`, `to_csv` does not convert a TIMESTAMP_NTZ through the session time zone.
    timestamp_col = F.to_csv(
        F.struct("landed_at"), {"timestampNTZFormat": _TIMESTAMP_FORMAT}
    )
    selected_df = ensure_parallelism(
        files_df.filter(F.col("source_name").isin(*targets))
    )
    selected_df.select(
        "source_name", timestamp_col, "file_path", F.col("content").cast("binary")
    ).foreachPartition(write_partition)


def _prepare_output_dir(
    spark: SparkSession, output_dir: str
) -> tuple[fs.FileSystem, str]:
    """Create a directory and return a PyArrow file system and path for Python tasks, using Spark's settings."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    scheme = (
        urlparse(output_dir).scheme or urlparse(hadoop_conf.get("fs.defaultFS")).scheme
    )
    if scheme not in ("file", "hdfs", "s3", "s3a"):
        raise ValueError(
            f"Files can be placed on a shared disk, HDFS or S3, but not at {output_dir}"
        )
    uri = filesystem.make_folder(spark, output_dir)
    if scheme in ("file", "hdfs"):
        return fs.FileSystem.from_uri(uri)
    bucket = urlparse(uri).netloc
    path = unquote(urlparse(uri).path)
    options = {
        option: hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}")
        or hadoop_conf.get(f"fs.s3a.{name}")
        or None
        for name, option in _S3_SETTINGS.items()
    }
    return fs.S3FileSystem(**options), bucket + path


def file_metadata_columns() -> list[Column]:
    """Return the metadata columns that a file scan must select for `with_lineage_columns`."""
    return [
        F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_modification_time").alias("_modified"),
    ]


def uri_to_path(uri_column: str) -> Column:
    """Decode a column of percent-encoded file URIs into paths."""
    return F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))


def with_lineage_columns(df: DataFrame) -> DataFrame:
    """Derive `_source_file` and `_landed_at` from the `file_metadata_columns`."""
    timestamp = F.regexp_extract("_path", _TIMESTAMPED_NAME_PATTERN, 1)
    original_path = F.try_url_decode(
        F.translate(F.regexp_extract("_path", _TIMESTAMPED_NAME_PATTERN, 2), "/", "")
    )
    is_timestamped = (timestamp != "") & original_path.isNotNull()
    lineage_columns = {
        "_source_file": F.when(is_timestamped, original_path).otherwise(F.col("_path")),
        "_landed_at": F.when(
            is_timestamped, F.to_timestamp_ntz(timestamp, F.lit(_TIMESTAMP_FORMAT))
        ).otherwise(to_utc_ntz("_modified")),
    }
    return (
        df.withColumn("_path", uri_to_path("_uri"))
        .withColumns(lineage_columns)
        .drop("_path", "_modified")
    )
