"""PII erasure for long-inactive customers across all layers, leaving metrics unchanged."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.skew import lookup_join
from tillflow.operators.unions import union_all
from tillflow.schemas import (
    ADDED_FIELDS,
    CUSTOMERS,
    GOLD_CUSTOMER_CLV,
    ORDERS,
    SILVER_CUSTOMERS,
    TableSpec,
    quote_identifier,
)
from tillflow.scratch import materialize
from tillflow.session import run_concurrently
from tillflow.sources.layer import Layer
from tillflow.sources.table import Table
from tillflow.sources.versioned import VersionedTable

ERASURE_LOG = TableSpec(
    "erased_customers",
    {"customer_id": "string", "retention_date": "date", "_erased_at": "timestamp"},
    key=("customer_id",),
)

# Corrupt records and undeclared fields can contain anything, so they are also treated as PII.
_PII_COLUMNS = ("email", "full_name", "phone", "_corrupt_record", ADDED_FIELDS)


def erase_inactive_customers(
    bronze: Layer, silver: Layer, gold: Layer, retention_date: date
) -> list[str]:
    """Erase the PII of customers with no customer record or order since `retention_date`, and log their IDs.

    Values become empty strings rather than null, so records stay complete and a rebuild from bronze gives
    the same rows. Unversioned tables are overwritten, which removes their old files. Versioned tables
    never delete files, so this returns the paths that must be expired to complete the erasure.
    """
    bronze_dfs = (bronze.read(source.bronze) for source in (CUSTOMERS, ORDERS))
    activity = union_all(df.select("customer_id", "_landed_at") for df in bronze_dfs)
    last_seen = (
        activity.dropna()
        .groupBy("customer_id")
        .agg(F.max("_landed_at").alias("last_seen"))
    )
    expired = materialize(
        last_seen.filter(f"last_seen < TIMESTAMP_NTZ '{retention_date}'").select(
            "customer_id"
        )
    )

    tables = [
        bronze.table(CUSTOMERS.bronze),
        silver.table(SILVER_CUSTOMERS),
        gold.table(GOLD_CUSTOMER_CLV),
    ]
    run_concurrently(
        bronze.spark,
        {table.path: partial(_erase_pii, table, expired) for table in tables},
    )

    log = bronze.table(ERASURE_LOG)
    unlogged = (
        materialize(expired.join(log.read(), "customer_id", "anti"))
        if log.exists()
        else expired
    )
    if not (log.exists() and unlogged.isEmpty()):
        log.append(
            unlogged.withColumns(
                {
                    "retention_date": F.lit(retention_date),
                    "_erased_at": F.current_timestamp(),
                }
            )
        )
    versioned_tables = (table for table in tables if isinstance(table, VersionedTable))
    return [
        path
        for table in versioned_tables
        for path in table.obsolete_folders(keep_versions=1)
    ]


def _erase_pii(table: Table, expired: DataFrame) -> None:
    df = table.read(added_columns=True)
    pii_cols = [
        name
        for name in df.columns
        if name in _PII_COLUMNS or name not in table.spec.columns
    ]
    flagged = lookup_join(
        df, expired.withColumn("_expired", F.lit(True)), "customer_id"
    )
    if not flagged.filter(
        F.col("_expired") & (F.concat_ws("", *map(quote_identifier, pii_cols)) != "")
    ).isEmpty():
        redacted_cols = {
            name: F.expr(
                f"if(_expired, left({quote_identifier(name)}, 0), {quote_identifier(name)})"
            )
            for name in pii_cols
        }
        table.rewrite(flagged.withColumns(redacted_cols).drop("_expired"))
