"""Resumable full refresh of silver and gold."""

import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow import filesystem
from tillflow.plans.refresh import Rebuild, StoredSilver, gold_rebuilds, silver_rebuilds
from tillflow.rules import Rules
from tillflow.session import run_concurrently
from tillflow.sources.layer import Layer, TableReader

# Independent table rebuilds, keyed by their names in the journal.
Stage = Mapping[str, Rebuild]


class RunJournal:
    """Persists the progress of one run as a small file per attempt and per completed table."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def begin_attempt(self) -> int:
        attempt = (
            max(
                filesystem.list_file_numbers(self.spark, f"{self.location}/attempts"),
                default=0,
            )
            + 1
        )
        entry = {
            "attempt": attempt,
            "application": self.spark.sparkContext.applicationId,
        }
        filesystem.write_text_atomically(
            self.spark, f"{self.location}/attempts/{attempt}.json", json.dumps(entry)
        )
        return attempt

    def is_finished(self, table_name: str) -> bool:
        return filesystem.exists(self.spark, self._entry(table_name))

    def mark_finished(self, table_name: str, attempt: int, rows_written: int) -> None:
        entry = {
            "table_name": table_name,
            "finished_in_attempt": attempt,
            "rows_written": rows_written,
        }
        filesystem.write_text_atomically(
            self.spark, self._entry(table_name), json.dumps(entry)
        )

    def finished_tables(self) -> DataFrame:
        schema = "table_name string, finished_in_attempt int, rows_written bigint"
        return self.spark.read.json(
            f"{self.location}/finished", schema, pathGlobFilter="*.json"
        )

    def _entry(self, table_name: str) -> str:
        return f"{self.location}/finished/{table_name}.json"


def build_refresh_stages(
    bronze: TableReader, silver: Layer, gold: Layer, rules: Rules
) -> list[Stage]:
    """Return the stages in dependency order: three silver tables, then three gold tables."""
    return [
        {f"{layer}_{rebuild.name}": rebuild for rebuild in rebuilds}
        for layer, rebuilds in (
            ("silver", silver_rebuilds(bronze, silver, rules)),
            ("gold", gold_rebuilds(StoredSilver(silver), gold, rules)),
        )
    ]


def attempt_run(stages: Sequence[Stage], journal: RunJournal) -> dict[str, int]:
    """Rebuild the tables not marked finished in the journal, stage by stage, and return their row counts.

    A table is marked finished only after its write succeeds. Partial output from an earlier attempt
    is overwritten without being inspected. Use a new journal location for each new run.
    """
    attempt = journal.begin_attempt()

    def rebuild_and_record(name: str, rebuild: Rebuild) -> int:
        rows_written = rebuild.run()
        journal.mark_finished(name, attempt, rows_written)
        return rows_written

    row_counts = {}
    for stage in stages:
        pending = [name for name in stage if not journal.is_finished(name)]
        row_counts |= run_concurrently(
            journal.spark,
            {name: partial(rebuild_and_record, name, stage[name]) for name in pending},
        )
    return row_counts
