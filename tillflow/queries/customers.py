"""Customer analytics and identity resolution reports."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics import customers, identity
from tillflow.queries.shop import RULES, Shop, query


@query
def customer_clv_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lifetime value and segment of every account at order grain.

    The gold table overweights multi-line orders and omits accounts with no order lines.
    """
    shop = Shop(spark, data_dir)
    return customers.lifetime_values(shop.orders, shop.customers, RULES)


@query
def clv_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer migration between lifetime value segments from one year end to the next.

    Shows whether customers move into higher-value segments.
    """
    return customers.segment_moves(Shop(spark, data_dir).orders, RULES)


@query
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention and spend for each monthly first-purchase cohort.

    Shows whether newer cohorts are retained as long as older ones.
    """
    return customers.retention_by_cohort(Shop(spark, data_dir).orders)


@query
def new_and_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue from new, returning and reactivated buyers.

    Shows whether growth comes from acquisition or retention.
    """
    return customers.revenue_by_buyer_type(Shop(spark, data_dir).orders)


@query
def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    Used for campaign targeting.
    """
    return customers.rfm_scores(Shop(spark, data_dir).orders, RULES)


@query
def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between purchases for each repeat buyer.

    Used to schedule reminders.
    """
    return customers.purchase_gaps(Shop(spark, data_dir).orders)


@query
def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, first-time and trailing 30-day distinct buyers for each day.

    Daily distinct counts are not additive, since a buyer can be active on several days.
    """
    return customers.active_customers(Shop(spark, data_dir).orders)


@query
def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared email or phone number.

    One person with several accounts would otherwise count as several customers.
    """
    return identity.shared_contact_clusters(Shop(spark, data_dir).customers)


@query
def customer_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate accounts by fuzzy matching on name, email and phone number.

    Exact matching misses duplicates that contain typos.
    """
    return identity.similar_accounts(Shop(spark, data_dir).customers)


@query
def person_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime value and segment per person rather than per account.

    Identifies high-value customers whose spend is spread over several accounts.
    """
    shop = Shop(spark, data_dir)
    return identity.value_per_person(shop.orders, shop.customers, RULES)
