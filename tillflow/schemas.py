"""Source definitions, and the schemas and storage layouts of the bronze, silver and gold tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from tillflow.functions.money import MONEY, MONEY_TOTAL


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in columns.items()
    )


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and storage layout of a table.

    Attributes:
        columns: Column names and types. Reads use this schema because schema inference
            would convert the partition value '01' to the integer 1.
        key: Primary key columns; empty if duplicate rows are allowed.
        partition_by: Partition columns.
        cluster_by: Clustering columns. Similar values are colocated in a file to enable data skipping.
        min_files: Target minimum file count for a clustered table, even when it is small.
        is_summary: Whether each partition holds only a few rows.
        arrives_in_order: Whether input rows are already grouped by partition, so writes need no shuffle.
        is_merged_into: Whether a versioned table keeps its files small and tracks them individually, so
            that a merge can rewrite single files instead of whole partitions.
        computed: SQL expressions for columns of a versioned table that are recomputed at read time.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    min_files: int = 1
    is_summary: bool = False
    arrives_in_order: bool = False
    is_merged_into: bool = False
    computed: Mapping[str, str] = field(default_factory=dict)

    def for_merges(self) -> "TableSpec":
        """Return a copy that uses small files clustered by key range. The layout is transparent to readers."""
        return replace(self, cluster_by=self.key[:1], is_merged_into=True)

    def with_columns(self, **columns: str) -> "TableSpec":
        """Return a copy with additional columns, which are read as null from files that lack them."""
        return replace(self, columns={**self.columns, **columns})


# Lineage columns that order the versions of a record. The version that sorts highest is the latest.
VERSION_COLUMNS = ("_landed_at", "_source_file", "_line_no")

# A JSON object holding a record's fields that are not in the declared schema.
ADDED_FIELDS = "_added_fields"

LINEAGE_COLUMNS = {
    ADDED_FIELDS: "string",
    "_landed_at": "timestamp_ntz",
    "_source_file": "string",
    "_line_no": "bigint",
    "_source_name": "string",
    "_ingestion_timestamp": "timestamp",
}

MONTH_COLUMNS = ("order_year", "order_month")


@dataclass(frozen=True)
class Source:
    """The name, file format and schema of a source feed.

    Attributes:
        columns: The declared fields, ID first. Fields parsed during cleaning are read as strings, so
            phone numbers keep leading zeros and malformed amounts remain available for inspection.
        critical: Required fields. A record missing any of them is incomplete.
    """

    name: str
    file_format: str
    columns: Mapping[str, str]
    critical: tuple[str, ...]

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def bronze(self) -> TableSpec:
        return TableSpec(
            self.name, {**self.columns, "_corrupt_record": "string", **LINEAGE_COLUMNS}
        )


ORDERS = Source(
    "orders",
    "csv",
    {
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "order_date": "string",
        "total_amount": "string",
        "status": "string",
        "quantity": "int",
    },
    critical=("order_id", "customer_id", "order_date", "total_amount"),
)
CUSTOMERS = Source(
    "customers",
    "csv",
    dict.fromkeys(
        ("customer_id", "email", "full_name", "phone", "country_code"), "string"
    ),
    critical=("customer_id", "email"),
)
PRODUCTS = Source(
    "products",
    "json",
    dict.fromkeys(("product_id", "product_name", "category", "price"), "string"),
    critical=("product_id", "product_name", "price"),
)
SOURCES = (ORDERS, CUSTOMERS, PRODUCTS)

# Order lines are optional: a shop that sells one product per order does not send them.
ORDER_ITEMS = Source(
    "order_items",
    "csv",
    {"order_id": "string", "product_id": "string", "quantity": "int"},
    critical=("order_id", "product_id", "quantity"),
)

# Alternative schema for the same directory, for shops that provide line IDs and the unit price paid.
NUMBERED_ORDER_ITEMS = Source(
    ORDER_ITEMS.name,
    "csv",
    {"line_id": "string", **ORDER_ITEMS.columns, "unit_price": "string"},
    critical=("line_id", *ORDER_ITEMS.critical),
)

_SILVER_AUDIT_COLUMNS = {**LINEAGE_COLUMNS, "_silver_timestamp": "timestamp"}

SILVER_ORDERS = TableSpec(
    "orders",
    {
        **ORDERS.columns,
        "order_date": "date",
        "total_amount": MONEY,
        "order_year": "string",
        "order_month": "string",
        "days_since_order": "int",
        "is_high_value": "boolean",
        **_SILVER_AUDIT_COLUMNS,
    },
    key=("order_id",),
)
# Partitioned and clustered layouts of the same table. The layout is transparent to readers.
SILVER_ORDERS_BY_MONTH = replace(SILVER_ORDERS, partition_by=MONTH_COLUMNS)
SILVER_ORDERS_CLUSTERED = replace(
    SILVER_ORDERS, cluster_by=("order_date", "total_amount"), min_files=24
)

SILVER_CUSTOMERS = TableSpec(
    "customers", {**CUSTOMERS.columns, **_SILVER_AUDIT_COLUMNS}, key=("customer_id",)
)
SILVER_PRODUCTS = TableSpec(
    "products",
    {
        **PRODUCTS.columns,
        "price": MONEY,
        "price_tier": "string",
        **_SILVER_AUDIT_COLUMNS,
    },
    key=("product_id",),
)
SILVER_ORDER_ITEMS = TableSpec(
    "order_items", {**ORDER_ITEMS.columns, "origin": "string"}
)
SILVER_ORDER_LINES = TableSpec(
    "order_lines",
    {
        **NUMBERED_ORDER_ITEMS.columns,
        "line_id": "bigint",
        "unit_price": MONEY,
        "line_amount": MONEY_TOTAL,
        "deliveries": "bigint",
        **_SILVER_AUDIT_COLUMNS,
    },
    key=("line_id",),
)

_VALIDITY_COLUMNS = {
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}
SILVER_CUSTOMER_HISTORY = TableSpec(
    "customer_history",
    {
        "customer_id": "string",
        "version_number": "int",
        **CUSTOMERS.columns,
        **_VALIDITY_COLUMNS,
    },
    key=("customer_id", "version_number"),
)
SILVER_PRICE_HISTORY = TableSpec(
    "price_history",
    {
        "product_id": "string",
        "version_number": "int",
        "price": MONEY,
        "price_tier": "string",
        **_VALIDITY_COLUMNS,
    },
    key=("product_id", "version_number"),
)

# Order columns tracked in the change feed for downstream consumers.
TRACKED_ORDER_COLUMNS = ("customer_id", "order_date", "total_amount", "status")
SILVER_ORDER_CHANGES = TableSpec(
    "order_changes",
    {
        "order_id": "string",
        "change_type": "string",
        **{
            f"{prefix}_{name}": SILVER_ORDERS.columns[name]
            for name in TRACKED_ORDER_COLUMNS
            for prefix in ("old", "new")
        },
    },
    key=("order_id",),
)

GOLD_MONTHLY_REVENUE = TableSpec(
    "monthly_revenue",
    {
        "order_year": "string",
        "order_month": "string",
        "total_revenue": MONEY_TOTAL,
        "total_orders": "bigint",
        "unique_customers": "bigint",
        "avg_order_value": MONEY,
        "max_order_value": MONEY,
        "_gold_timestamp": "timestamp",
    },
    key=MONTH_COLUMNS,
    partition_by=MONTH_COLUMNS,
    is_summary=True,
)
GOLD_TOP_PRODUCTS = TableSpec(
    "top_products",
    {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "price_tier": "string",
        "units_sold": "bigint",
        "product_revenue": MONEY_TOTAL,
        "order_count": "bigint",
        "revenue_rank": "int",
        "_gold_timestamp": "timestamp",
    },
    key=("product_id",),
    partition_by=("category",),
    cluster_by=("revenue_rank",),
    is_summary=True,
)
GOLD_CUSTOMER_CLV = TableSpec(
    "customer_clv",
    {
        "customer_id": "string",
        "full_name": "string",
        "email": "string",
        "country_code": "string",
        "lifetime_value": MONEY_TOTAL,
        "total_orders": "bigint",
        "avg_order_value": MONEY,
        "first_order_date": "date",
        "last_order_date": "date",
        "clv_segment": "string",
        "_gold_timestamp": "timestamp",
    },
    key=("customer_id",),
    partition_by=("clv_segment",),
    cluster_by=("lifetime_value",),
)
GOLD_TABLES = (GOLD_MONTHLY_REVENUE, GOLD_TOP_PRODUCTS, GOLD_CUSTOMER_CLV)
