"""Materialize intermediate results on shared storage so that they survive executor loss.

All data is written under `spark.checkpoint.dir`, in a per-process subdirectory
that is deleted when the application exits.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillflow.filesystem import resolve_hadoop_path

Materializer = Callable[[DataFrame], DataFrame]

_scratch_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_get_app_scratch_dir(spark)}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` and read them back to truncate lineage and give Spark accurate size statistics."""
    return _write_and_read(rows.sparkSession, rows, new_scratch_path(rows.sparkSession))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose tables are deleted on exit, for jobs that run indefinitely."""
    temp_dir = new_scratch_path(spark)
    try:
        yield lambda rows: _write_and_read(spark, rows, f"{temp_dir}/{uuid4().hex}")
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def rolling_table(spark: SparkSession) -> Materializer:
    """Return a materializer for iterative jobs that deletes the previous table after each write."""
    paths: list[str] = []

    def materialize_next(rows: DataFrame) -> DataFrame:
        paths.append(new_scratch_path(spark))
        materialized_df = _write_and_read(spark, rows, paths[-1])
        if len(paths) > 1:
            fs, hadoop_path = resolve_hadoop_path(spark, paths.pop(0))
            fs.delete(hadoop_path, True)
        return materialized_df

    return materialize_next


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_app_scratch_dir(spark: SparkSession) -> str:
    with _lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        key = (spark.sparkContext.applicationId, checkpoint_dir)
        if key not in _scratch_folders:
            _scratch_folders[key] = _create_run_dir(spark, checkpoint_dir)
        return _scratch_folders[key]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(_create_run_dir(spark, f"file://{tempfile.gettempdir()}"))
    return sc.getCheckpointDir()


def _create_run_dir(spark: SparkSession, parent_dir: str) -> str:
    run_dir = f"{parent_dir.rstrip('/')}/tillflow-{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, run_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return run_dir
