"""Stream a bronze table, deduplicated so that each line of each source file appears once.

Streaming bronze directly yields duplicates: a full ingest reloads every file, and compaction rewrites
old rows. A feed job therefore appends only new records to a plain table, which streaming jobs read.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.schemas import VERSION_COLUMNS, Source
from tillflow.scratch import Materializer
from tillflow.sources.layer import Layer
from tillflow.streaming.runner import StreamJob


def build_deduplicated_feed_job(
    bronze: Layer, source: Source, feed_layer: Layer
) -> StreamJob:
    """Build the job that populates a source's feed. Each batch is deduplicated only within its arrival date range."""
    bronze_table = bronze.table(source.bronze)
    if not bronze_table.exists():
        raise FileNotFoundError(f"There is no table at {bronze_table.path}")
    feed_table = replace(feed_layer, versioned=False).table(
        source.bronze.with_columns(_landed_on="date")
    )
    filesystem.make_folder(feed_table.spark, feed_table.path)

    def process_batch(
        batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        incoming_df = materialize(
            batch_df.dropDuplicates(list(VERSION_COLUMNS)).withColumn(
                "_landed_on", F.col("_landed_at").cast("date")
            )
        )
        min_date, max_date = incoming_df.select(
            F.min("_landed_on"), F.max("_landed_on")
        ).first()
        existing_df = feed_table.read().filter(
            F.col("_landed_on").between(F.lit(min_date), F.lit(max_date))
        )
        feed_table.append(incoming_df.join(existing_df, list(VERSION_COLUMNS), "anti"))

    return StreamJob(bronze_table.read_stream(), process_batch, feed_table)
