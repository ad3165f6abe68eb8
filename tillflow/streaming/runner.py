"""Starting, draining and restarting streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.plans.compaction import compact
from tillflow.scratch import Materializer, temporary_tables
from tillflow.session import (
    SMALL_FILE_SETTINGS,
    get_parallelism,
    session_defaults,
    session_settings,
)
from tillflow.sources.table import Table
from tillflow.sources.versioned import VersionedTable

# Called with a micro-batch, its batch id and a `materialize` function whose temporary tables are scoped to the batch.
BatchHandler = Callable[[DataFrame, int, Materializer], None]


def stream_settings(spark: SparkSession) -> dict[str, str | int]:
    """Return the default Spark settings for streams, capping file listing parallelism to avoid one task per file."""
    return {
        **SMALL_FILE_SETTINGS,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_parallelism(
            spark
        ),
    }


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and output table.

    After a failure, Spark replays the last batch with the same batch id. Handlers pass that id to their
    table writes, which skip batches that are already committed, giving exactly-once semantics. The
    checkpoint and any `state` table are stored under the output table's path, as they are only valid together.

    Attributes:
        appended: The tables that every batch appends files to. They are compacted every
            `compact_every` batches so that file listing stays fast in a long-running job.
        state_partitions: The number of state store partitions, for streams with little state.
            Defaults to the number of shuffle partitions.
    """

    stream: DataFrame
    handle: BatchHandler
    output: Table
    appended: Sequence[VersionedTable] = ()
    compact_every: int = 50
    output_mode: str = "append"
    state_partitions: int | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, for example with `processingTime="5 minutes"`."""
        writer = self.stream.writeStream.foreachBatch(self._run_batch).outputMode(
            self.output_mode
        )
        writer = writer.option("checkpointLocation", f"{self.output.path}/_checkpoint")
        spark = self.output.spark
        state_settings = (
            {"spark.sql.shuffle.partitions": self.state_partitions}
            if self.state_partitions
            else {}
        )
        with session_defaults(spark, stream_settings(spark)), session_settings(
            spark, state_settings
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def run(self, **trigger: str | bool) -> None:
        """Start or resume the job and block until it terminates."""
        with session_defaults(self.output.spark, stream_settings(self.output.spark)):
            self.start(**trigger).awaitTermination()

    def drain(self) -> None:
        """Start or resume the job, process all available data, and stop."""
        self.run(availableNow=True)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.output.spark) as materialize:
            self.handle(batch_df, batch_id, materialize)
        if (batch_id + 1) % self.compact_every == 0:
            for table in self.appended:
                compact(table)
