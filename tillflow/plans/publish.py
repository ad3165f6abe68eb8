"""Write-audit-publish (WAP) workflow for refreshing tables while dashboards read them."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from tillflow.layers.silver import SilverTables
from tillflow.plans.refresh import Rebuild, gold_rebuilds
from tillflow.quality.audit import audit_gold
from tillflow.rules import Rules
from tillflow.scratch import materialize
from tillflow.session import run_concurrently
from tillflow.sources.layer import Layer
from tillflow.sources.versioned import UncommittedWrite


class AuditFailed(Exception):
    """Raised when new gold tables do not reconcile with silver. The previous versions remain published."""

    def __init__(self, message: str, audit: DataFrame):
        super().__init__(message)
        self.audit = audit


@dataclass(frozen=True)
class Pending:
    """Staged data that is not yet visible to readers, keyed by table name."""

    rows: dict[str, DataFrame]
    row_counts: dict[str, int]


@dataclass(frozen=True)
class PublishResult:
    """Row counts by table name and audit results for a completed release."""

    row_counts: dict[str, int]
    audit: DataFrame


@contextmanager
def release(rebuilds: Sequence[Rebuild]) -> Iterator[Pending]:
    """Stage rebuilds of versioned tables, yield them for validation, then publish them.

    Readers see the previous versions until the block exits. If any write fails or the block raises, no
    table changes. Each table is published in its own atomic commit, and queries already in progress
    finish on the old files.
    """

    def stage_rebuild(rebuild: Rebuild) -> UncommittedWrite:
        return rebuild.table.draft(rebuild.rows())

    tables = {rebuild.name: rebuild.table for rebuild in rebuilds}
    base_versions = {name: table.latest_version() for name, table in tables.items()}
    spark = rebuilds[0].table.spark
    staged_writes = run_concurrently(
        spark, {rebuild.name: partial(stage_rebuild, rebuild) for rebuild in rebuilds}
    )
    yield Pending(
        {
            name: tables[name].read_contents(write)
            for name, write in staged_writes.items()
        },
        {name: write.row_count for name, write in staged_writes.items()},
    )
    for name, table in tables.items():
        table.publish([staged_writes[name]], based_on=base_versions[name])


def versioned_gold_rebuilds(
    silver: SilverTables, gold: Layer, rules: Rules
) -> list[Rebuild]:
    """Return the three gold rebuilds for a `release`. Existing unversioned tables are rejected."""
    return [
        replace(rebuild, table=gold.versioned_table(rebuild.table.spec))
        for rebuild in gold_rebuilds(silver, gold, rules)
    ]


def publish_gold(silver: SilverTables, gold: Layer, rules: Rules) -> PublishResult:
    """Rebuild the gold tables and publish them if they pass the audit against silver."""
    with release(versioned_gold_rebuilds(silver, gold, rules)) as pending:
        audit = enforce_audit(audit_gold(pending.rows, silver, rules))
    return PublishResult(pending.row_counts, audit)


def enforce_audit(audit: DataFrame) -> DataFrame:
    """Materialize and return a pre-release audit, raising `AuditFailed` if any check fails."""
    audit = materialize(audit)
    if failures := audit.filter("NOT passed").collect():
        message = "{table_name} {figure}: expected {expected}, found {found}"
        raise AuditFailed(
            "; ".join(message.format(**failure.asDict()) for failure in failures), audit
        )
    return audit
