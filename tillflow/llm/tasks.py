"""Helpers for running vectorized code in Spark tasks, chunking text to keep worker memory bounded."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillflow.filesystem import resolve_hadoop_path
from tillflow.llm.arrays import slice_by_size
from tillflow.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]

# Target chunk size. Texts are never split, so a larger text gets its own chunk.
CHUNK_BYTES = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_apps: set[str] = set()
_lock = threading.Lock()


def map_batches(
    rows: DataFrame, compute: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `compute` to each partition's batches. Each item it yields holds list or array columns in schema order."""
    _configure_session(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def map_texts(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch, list[str]], Iterable],
    schema: str,
) -> DataFrame:
    """Like `map_batches`, but call `compute` with one chunk of rows at a time and its decoded `text` values."""

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for chunk, texts in iter_text_chunks(batches):
            yield from compute(chunk, texts)

    return map_batches(rows, process_partition, schema)


def make_text_udf(
    spark: SparkSession, compute: Callable[[list[str]], Sequence], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from `compute`, which must return one value of `return_type` per text."""
    _configure_session(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(compute(decode_texts(texts[chunk])), arrow_type)
            for chunk in _chunk_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(run, spark_type)


def iter_text_chunks(
    batches: Batches, columns: Sequence[str] = ("text",)
) -> Iterator[tuple]:
    """Yield `(chunk, *texts)`: rows with about `CHUNK_BYTES` of text, and a list of decoded strings per column."""
    for batch in batches:
        text_arrays = [batch[column] for column in columns]
        for chunk in _chunk_slices(*text_arrays):
            yield batch[chunk], *(
                decode_texts(text_array[chunk]) for text_array in text_arrays
            )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode an Arrow array to strings, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return [
        raw.decode(errors="replace") if raw else ""
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def _chunk_slices(*columns: pa.Array) -> Iterator[slice]:
    # Add a fixed per-row overhead, because the results for many tiny texts also take memory.
    return slice_by_size(
        256 + sum(pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns),
        CHUNK_BYTES,
    )


def _configure_session(spark: SparkSession) -> None:
    """Lower the Arrow batch size from Spark's 64 MB default to 4 MB unless already set, and ship the package."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8 * CHUNK_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to executors, which may not have it installed. Not needed when running from an archive."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_apps or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        fs, zip_path = resolve_hadoop_path(spark, f"{new_scratch_path(spark)}.zip")
        stream = fs.create(zip_path)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(zip_path.toString())
        _shipped_apps.add(sc.applicationId)
