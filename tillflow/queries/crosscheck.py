"""DuckDB reference SQL for the built-in queries, written for simplicity rather than scalability."""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def list_checked_queries() -> list[str]:
    """Return the names of the queries that have DuckDB reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def duckdb_sql(query_name: str) -> str:
    """Build a query's reference SQL over the exported tables, prepending its `sql/shared` dependencies as CTEs."""
    shared_ctes = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _SQL_DIR.glob("shared/*.sql")
    }
    resolved_ctes: dict[str, str] = {}

    def resolve_ctes(sql: str) -> None:
        for name in re.findall(r"\w+", sql):
            if name in shared_ctes:
                cte_sql = shared_ctes.pop(name)
                resolve_ctes(cte_sql)
                resolved_ctes[name] = cte_sql

    query_sql = (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    resolve_ctes(query_sql)
    cte_definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in resolved_ctes.items()
    )
    return (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{query_sql})"
        if resolved_ctes
        else query_sql
    )
