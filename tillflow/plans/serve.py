"""Expose the stored gold tables and their views to Spark SQL."""

from tillflow.layers.views import VIEWS, create_session_views
from tillflow.schemas import GOLD_TABLES, to_ddl, quote_identifier
from tillflow.sources.layer import Layer
from tillflow.sources.table import Table
from tillflow.sources.versioned import VersionedTable


def create_views(gold: Layer) -> list[str]:
    """Create or replace the four dashboard views for this session and return their names."""
    return [
        name
        for spec in GOLD_TABLES
        for name in create_session_views(spec, gold.read(spec))
    ]


def register_in_catalog(gold: Layer, database: str) -> list[str]:
    """Register the gold tables and their views in `database` for all sessions that share the catalog.

    Registration is needed only once, not after each refresh. Queries on a versioned table resolve the
    latest version automatically and see a consistent snapshot. A session that has already read an
    unversioned table must run `REFRESH TABLE` after it is overwritten.
    """
    spark = gold.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    for spec in GOLD_TABLES:
        name = f"{quote_identifier(database)}.{spec.name}"
        table = gold.table(spec)
        (
            _define_latest_release_view
            if isinstance(table, VersionedTable)
            else _define_external_table
        )(name, table)
        for view, query in VIEWS[spec.name].items():
            spark.sql(
                f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{view} AS {query.format(table=name)}"
            )
    return [f"{database}.{view}" for spec in GOLD_TABLES for view in VIEWS[spec.name]]


def _define_external_table(name: str, table: Table) -> None:
    """Create an external table with no declared partitions, so Spark discovers them from storage, not the catalog."""
    columns = table.spec.columns
    partition_by = table.spec.partition_by
    ordered_columns = {
        column: columns[column]
        for column in sorted(columns, key=partition_by.__contains__)
    }
    statement = f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(ordered_columns)}) USING {table.file_format} LOCATION :path"
    table.spark.sql(statement, args={"path": table.path})


def _define_latest_release_view(name: str, table: VersionedTable) -> None:
    """Create a view that reads the latest version manifest and only the data it references.

    Both are read by path, because a session would cache the file listing of a catalog table.
    """
    spec = table.spec
    # Path-based reads infer the schema from a file, so one must exist even when the table is empty.
    placeholder_path = "/".join(
        [
            f"{table.path}/data/_write=columns",
            *(f"{column}=none" for column in spec.partition_by),
        ]
    )
    table.read(version=0).drop(*spec.partition_by).write.save(
        placeholder_path, table.file_format, "ignore"
    )
    # The placeholder also makes Spark infer partition values as strings, which keeps '01' from becoming 1.
    file_expr = "url_decode(replace(substring_index(_metadata.file_path, '/data/_write=', -1), '+', '%2B'))"
    folder_expr = f"substring_index({file_expr}, '/', {len(spec.partition_by) + 1})"
    table.spark.sql(f"""CREATE OR REPLACE VIEW {name} AS
        WITH latest AS (
            SELECT max_by(value, int(substring_index(_metadata.file_name, '.', 1))) AS version
            FROM text.{quote_identifier(f"{table.path}/_versions/*.json")}
        ), listed AS (
            SELECT substr(entry, length('_write=') + 1) AS entry
            FROM (SELECT explode(from_json(version, 'folders array<string>').folders) AS entry FROM latest)
        )
        SELECT {", ".join(map(quote_identifier, spec.columns))}
        FROM {table.file_format}.{quote_identifier(f"{table.path}/data")}
        WHERE array_contains((SELECT collect_set(substring_index(entry, '/', 1)) FROM listed), _write)
          AND ({folder_expr} IN (TABLE listed) OR {file_expr} IN (TABLE listed))""")
