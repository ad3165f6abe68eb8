"""Shared helpers for the built-in queries: cleaned tables from the export and scratch output layers."""

from collections.abc import Callable
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.money import cast_decimals_to_double
from tillflow.layers import gold, silver
from tillflow.rules import Rules
from tillflow.schemas import CUSTOMERS, ORDERS, PRODUCTS, TableSpec
from tillflow.scratch import new_scratch_path
from tillflow.sources.deliveries import Deliveries
from tillflow.sources.landing import write_raw_files
from tillflow.sources.layer import Layer

Query = Callable[[SparkSession, str], DataFrame]

# The reporting period ends with 2025, so ages are calculated as of the following day.
RULES = Rules(as_of=date(2026, 1, 1))

# Cutoff dates for splitting the export, to replay it in batches or to backtest a model.
START_OF_2024 = date(2024, 1, 1)
START_OF_2025 = date(2025, 1, 1)
START_OF_Q3_2025 = date(2025, 7, 1)
START_OF_Q4_2025 = date(2025, 10, 1)


class Shop(Deliveries):
    """A shop export and its derived silver and gold DataFrames, computed on demand."""

    @property
    def orders(self) -> DataFrame:
        return silver.clean_orders(self.records(ORDERS), RULES)

    @property
    def customers(self) -> DataFrame:
        return silver.clean_customers(self.records(CUSTOMERS), RULES)

    @property
    def products(self) -> DataFrame:
        return silver.clean_products(self.records(PRODUCTS), RULES)

    @property
    def monthly_revenue(self) -> DataFrame:
        return gold.monthly_revenue(
            gold.build_sold_orders(self.items, self.orders, RULES)
        )

    @property
    def top_products(self) -> DataFrame:
        return gold.top_products(self.items, self.products)

    @property
    def customer_clv(self) -> DataFrame:
        return gold.customer_clv(
            gold.build_sold_orders(self.items, self.orders, RULES),
            self.customers,
            RULES,
        )

    def unpack_files(
        self, source_name: str | None = None, raw_location: str | None = None
    ) -> str:
        """Extract the archived files for one or all sources into a raw zone and return its path."""
        raw_location = raw_location or new_scratch_path(self.spark)
        files = self.files
        write_raw_files(
            files.filter(files.source_name == source_name) if source_name else files,
            raw_location,
        )
        return raw_location


def query(compute: Query) -> Query:
    """Mark a function as a built-in query and cast its decimal output columns to double."""

    @wraps(compute)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        return cast_decimals_to_double(compute(spark, data_dir))

    wrapper.is_query = True
    return wrapper


def create_scratch_layer(spark: SparkSession) -> Layer:
    """Create an empty layer in scratch storage."""
    return Layer(spark, new_scratch_path(spark))


def write_and_read_back(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Write `df` to the table defined by `spec` in a new scratch layer and read it back."""
    table = create_scratch_layer(df.sparkSession).table(spec)
    table.overwrite(df)
    return table.read()


def drop_audit_columns(df: DataFrame) -> DataFrame:
    """Drop the underscore-prefixed lineage and timestamp columns."""
    return df.drop(*(name for name in df.columns if name.startswith("_")))
