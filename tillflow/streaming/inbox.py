"""Replay exported tables as streams, for backfills and checkpoint recovery tests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.operators.skew import ensure_parallelism
from tillflow.scratch import new_scratch_path
from tillflow.sources.deliveries import Deliveries, as_bronze
from tillflow.streaming.runner import StreamJob


class ReplaySource:
    """A file source that replays an exported table in batches, exposed as a `stream` of bronze rows.

    `batch_id_expr` assigns each row to a replay batch. All batches are staged in a single pass over the
    table, so delivering one only requires moving a directory. The stream has the table's declared schema,
    or only the selected `columns`, which must include `landed_at`.
    """

    def __init__(
        self,
        export: Deliveries,
        table_name: str,
        batch_id_expr: Column,
        columns: Sequence[str] = ("*",),
    ):
        self._spark = export.spark
        self._waiting, self._delivered = new_scratch_path(
            self._spark
        ), new_scratch_path(self._spark)
        batched_df = export.table(table_name).select(
            *columns, batch_id_expr.alias("wave")
        )
        ensure_parallelism(batched_df, F.trunc("landed_at", "month")).write.parquet(
            self._waiting, partitionBy="wave"
        )
        filesystem.make_folder(self._spark, self._delivered)
        reader = self._spark.readStream.schema(batched_df.drop("wave").schema)
        stream_df = reader.parquet(self._delivered, recursiveFileLookup=True)
        self.stream = as_bronze(stream_df, table_name.removeprefix("raw_"))

    def deliver(self, batch_id: int) -> None:
        """Move a replay batch into the stream's input directory. Do nothing if the batch is empty."""
        batch_dir = f"{self._waiting}/wave={batch_id}"
        if filesystem.exists(self._spark, batch_dir):
            filesystem.move(self._spark, batch_dir, f"{self._delivered}/{batch_id}")


def assign_replay_batch(split_dates: Sequence[date]) -> Column:
    """Return each row's replay batch ID: the number of `split_dates` on or before its arrival date."""
    return sum(
        (
            (F.col("landed_at").cast("date") >= split_date).cast("int")
            for split_date in split_dates
        ),
        F.lit(0),
    )


def replay(
    job: StreamJob, sources: Sequence[ReplaySource], num_batches: int
) -> DataFrame:
    """Replay the batches in order, restarting `job` from its checkpoint for each, and return its output."""
    for batch_id in range(num_batches):
        for source in sources:
            source.deliver(batch_id)
        job.drain()
    return job.output.read()
