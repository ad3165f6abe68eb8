"""Command-line interface with one subcommand per job. Jobs print their row counts as JSON."""

import argparse
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import refresh, update
from tillflow.plans.compaction import compact
from tillflow.plans.erasure import erase_inactive_customers
from tillflow.plans.ingest import ingest
from tillflow.plans.publish import publish_gold
from tillflow.plans.recall import recall_orders
from tillflow.plans.reports import REPORTS, run_report
from tillflow.plans.resume import RunJournal, attempt_run, build_refresh_stages
from tillflow.plans.serve import register_in_catalog
from tillflow.queries.catalog import all_queries
from tillflow.rules import Rules
from tillflow.schemas import (
    NUMBERED_ORDER_ITEMS,
    ORDER_ITEMS,
    ORDERS,
    SOURCES,
    Source,
    TableSpec,
    quote_identifier,
)
from tillflow.session import build_session
from tillflow.sources.layer import Layer
from tillflow.sources.versioned import VersionedTable
from tillflow.streaming.feeds import build_deduplicated_feed_job
from tillflow.streaming.jobs import LIVE_JOBS, Feeds
from tillflow.streaming.runner import StreamJob

Arguments = argparse.Namespace

# Defaults of the int and str rules. Each is exposed as a CLI option of the same name.
_SCALAR_RULE_DEFAULTS = {
    rule.name: rule.default
    for rule in fields(Rules)
    if isinstance(rule.default, int | str)
}


def run_command(spark: SparkSession, args: Arguments) -> object:
    """Ingest the whole raw zone, then rebuild silver and gold."""
    layers = _build_layers(spark, args, "bronze", "silver", "gold")
    return _register_and_return(
        refresh.run_all(args.raw, *layers, _build_rules(args)), layers[-1], args
    )


def update_command(spark: SparkSession, args: Arguments) -> object:
    """Incrementally ingest and clean new files, then publish audited gold tables."""
    layers = _build_layers(spark, args, "bronze", "silver", "gold")
    return _register_and_return(
        update.update_all(args.raw, *layers, _build_rules(args)), layers[-1], args
    )


def ingest_command(spark: SparkSession, args: Arguments) -> object:
    """Append every file in the raw zone to bronze."""
    return ingest(args.raw, *_build_layers(spark, args, "bronze"))


def ingest_new_command(spark: SparkSession, args: Arguments) -> object:
    """Append the files that no earlier run of this command or of `update` has loaded."""
    return update.update_bronze(args.raw, *_build_layers(spark, args, "bronze"))


def silver_command(spark: SparkSession, args: Arguments) -> object:
    """Rebuild the silver tables from bronze."""
    bronze, silver = _build_layers(spark, args, "bronze", "silver")
    return refresh.refresh_silver(
        bronze, silver, _build_rules(args)
    ) | refresh.refresh_order_lines(bronze, silver)


def gold_command(spark: SparkSession, args: Arguments) -> object:
    """Rebuild the gold tables from silver."""
    return refresh.refresh_gold(
        *_build_layers(spark, args, "silver", "gold"), _build_rules(args)
    )


def publish_command(spark: SparkSession, args: Arguments) -> object:
    """Rebuild the gold tables in staging and publish them if they pass the audit."""
    silver, gold = _build_layers(spark, args, "silver", "gold")
    return publish_gold(
        refresh.StoredSilver(silver), gold, _build_rules(args)
    ).row_counts


def resume_command(spark: SparkSession, args: Arguments) -> object:
    """Rebuild silver and gold, skipping the tables that the journal lists as finished."""
    bronze, silver, gold = _build_layers(spark, args, "bronze", "silver", "gold")
    silver_stage, gold_stage = build_refresh_stages(
        bronze, silver, gold, _build_rules(args)
    )
    bridge_stage = {"silver_order_items": refresh.order_lines_rebuild(bronze, silver)}
    return attempt_run(
        [silver_stage, bridge_stage, gold_stage], RunJournal(spark, args.journal)
    )


def recall_command(spark: SparkSession, args: Arguments) -> None:
    """Roll back the order batches in a date range, repair silver and gold, and list the restated rows."""
    layers = _build_layers(spark, args, "bronze", "silver", "gold")
    _write_or_show(
        recall_orders(*layers, args.since, args.until, _build_rules(args)), args
    )


def erase_command(spark: SparkSession, args: Arguments) -> object:
    """Erase the personal data of accounts that have been inactive since before the retention date."""
    layers = _build_layers(spark, args, "bronze", "silver", "gold")
    return {"paths_to_expire": erase_inactive_customers(*layers, args.retention_date)}


def live_command(spark: SparkSession, args: Arguments) -> object:
    """Update a streaming table from bronze, once or on a trigger interval."""
    bronze, silver, live = _build_layers(spark, args, "bronze", "silver", "live")
    jobs: list[StreamJob] = []

    def register_feed(source: Source) -> DataFrame:
        jobs.append(
            build_deduplicated_feed_job(
                bronze,
                source,
                replace(live, location=f"{live.location}/feeds/{args.name}"),
            )
        )
        return jobs[-1].output.read_stream()

    feeds = Feeds(
        partial(register_feed, ORDERS),
        partial(register_feed, ORDER_ITEMS),
        refresh.StoredSilver(silver),
        _build_rules(args),
    )
    jobs.append(LIVE_JOBS[args.name](feeds, live))
    if args.every:
        for job in jobs:
            job.start(processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        for job in jobs:
            job.drain()
    return {jobs[-1].output.spec.name: jobs[-1].output.read().count()}


def compact_command(spark: SparkSession, args: Arguments) -> object:
    """Compact small files in the bronze tables. Unversioned tables are converted to versioned tables."""
    (bronze,) = _build_layers(spark, args, "bronze")
    tables = [
        bronze.adopt(source.bronze) for source in (*SOURCES, NUMBERED_ORDER_ITEMS)
    ]
    return {
        table.spec.name: compact(table, args.target_mb * 2**20)
        for table in tables
        if table.exists()
    }


def versions_command(spark: SparkSession, args: Arguments) -> object:
    """Show a table's latest version and the folders that its recent versions no longer reference."""
    table = _open_versioned_table(spark, args.table)
    return {
        "latest_version": table.latest_version(),
        "obsolete_folders": table.obsolete_folders(args.keep),
    }


def restore_command(spark: SparkSession, args: Arguments) -> object:
    """Restore a table by republishing an earlier version."""
    table = _open_versioned_table(spark, args.table)
    table.restore(args.version)
    return {"latest_version": table.latest_version()}


def register_command(spark: SparkSession, args: Arguments) -> object:
    """Register the gold tables and dashboard views in the catalog. Registration persists across refreshes."""
    return register_in_catalog(*_build_layers(spark, args, "gold"), args.database)


def report_command(spark: SparkSession, args: Arguments) -> None:
    """Run a report, quality check or model on the stored layers."""
    _write_or_show(
        run_report(
            args.name,
            *_build_layers(spark, args, "bronze", "silver"),
            _build_rules(args),
        ),
        args,
    )


def query_command(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on an exported dataset."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillflow", description="Sales analytics for an online shop."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_options: str, choices: Iterable[str] = ()
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler, versioned=False)
        if choices:
            command.add_argument(
                "name",
                choices=sorted(choices),
                metavar="NAME",
                help="one of: %(choices)s",
            )
        for path_option in path_options:
            command.add_argument(f"--{path_option}", required=True, metavar="PATH")
        command.add_argument(
            "--format", default="parquet", help="table format (default: parquet)"
        )
        return command

    run = add_command("run", run_command, "raw", "bronze", "silver", "gold")
    update_all = add_command(
        "update", update_command, "raw", "bronze", "silver", "gold"
    )
    ingest_all = add_command("ingest", ingest_command, "raw", "bronze")
    add_command("ingest-new", ingest_new_command, "raw", "bronze")
    silver = add_command("silver", silver_command, "bronze", "silver")
    gold = add_command("gold", gold_command, "silver", "gold")
    publish = add_command("publish", publish_command, "silver", "gold")
    resume = add_command(
        "resume", resume_command, "bronze", "silver", "gold", "journal"
    )
    recall = add_command("recall", recall_command, "bronze", "silver", "gold")
    erase = add_command("erase", erase_command, "bronze", "silver", "gold")
    for command, option in (
        (recall, "--since"),
        (recall, "--until"),
        (erase, "--retention-date"),
    ):
        command.add_argument(
            option, type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
        )
    live = add_command(
        "live", live_command, "bronze", "silver", "live", choices=LIVE_JOBS
    )
    live.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every "5 minutes" or the like',
    )
    add_command("compact", compact_command, "bronze").add_argument(
        "--target-mb", type=int, default=128
    )
    add_command("versions", versions_command, "table").add_argument(
        "--keep", type=int, default=10, metavar="VERSIONS"
    )
    add_command("restore", restore_command, "table").add_argument(
        "--version", type=int, required=True
    )
    add_command("register", register_command, "gold").add_argument(
        "--database", default="gold"
    )
    report = add_command("report", report_command, "bronze", "silver", choices=REPORTS)
    query = add_command("query", query_command, "data", choices=all_queries())

    for command in (report, query, recall):
        command.add_argument(
            "--output",
            metavar="PATH",
            help="a new folder for the whole result; else show its start",
        )
    for command in (run, update_all):
        command.add_argument(
            "--database",
            help="also define permanent dashboard views there, as `register` does",
        )
    for command in (run, ingest_all, silver, gold, resume):
        command.add_argument(
            "--versioned",
            action="store_true",
            help="create tables that keep their versions",
        )
    for command in (
        run,
        update_all,
        silver,
        gold,
        publish,
        resume,
        recall,
        live,
        report,
    ):
        command.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            metavar="YYYY-MM-DD",
        )
        command.add_argument(
            "--exclude-status",
            action="append",
            default=[],
            type=str.upper,
            metavar="STATUS",
        )
        for name, default in _SCALAR_RULE_DEFAULTS.items():
            option = "--" + name.replace("_", "-")
            command.add_argument(
                option, type=type(default), default=default, help="default: %(default)s"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    report = args.handler(build_session(), args)
    if report is not None:
        print(json.dumps(report))


def _build_layers(spark: SparkSession, args: Arguments, *names: str) -> list[Layer]:
    return [
        Layer(spark, getattr(args, name), args.versioned, args.format) for name in names
    ]


def _build_rules(args: Arguments) -> Rules:
    scalar_rules = {name: getattr(args, name) for name in _SCALAR_RULE_DEFAULTS}
    return Rules(
        args.as_of, excluded_statuses=tuple(args.exclude_status), **scalar_rules
    )


def _register_and_return(report: object, gold: Layer, args: Arguments) -> object:
    if args.database and not gold.spark.catalog.tableExists(
        f"{quote_identifier(args.database)}.vw_clv_summary"
    ):
        register_in_catalog(gold, args.database)
    return report


def _open_versioned_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a table without a schema, for commands that only need its version metadata."""
    return VersionedTable(spark, path.rstrip("/"), TableSpec(path, {}))


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.save(args.output, args.format)
    else:
        df.show(truncate=40)
