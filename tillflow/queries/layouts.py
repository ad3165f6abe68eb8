"""Table layouts for partition pruning and data skipping."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillflow import schemas
from tillflow.analytics.revenue import quarter_by_day
from tillflow.queries.shop import Shop, query, write_and_read_back
from tillflow.sources.table import with_data_file


@query
def orders_partition_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders partitioned by month and report on Q3 2025 by reading only its three partitions.

    Partition pruning avoids a full table scan for a quarterly report.
    """
    orders = write_and_read_back(
        Shop(spark, data_dir).orders, schemas.SILVER_ORDERS_BY_MONTH
    )
    return quarter_by_day(orders, year=2025, quarter=3)


@query
def clv_clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lifetime values clustered into files with disjoint value ranges and return each row's data file.

    A filter on lifetime value can then skip most files.
    """
    clv = write_and_read_back(
        Shop(spark, data_dir).customer_clv,
        replace(schemas.GOLD_CUSTOMER_CLV, min_files=12),
    )
    return with_data_file(clv).select(
        "customer_id", "clv_segment", "lifetime_value", "data_file"
    )


@query
def orders_two_column_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders Z-ordered by date and amount and return each row's data file.

    A filter on either column can then skip most files.
    """
    orders = write_and_read_back(
        Shop(spark, data_dir).orders, schemas.SILVER_ORDERS_CLUSTERED
    )
    return with_data_file(orders).select(
        "order_id", "order_date", "total_amount", "data_file"
    )
