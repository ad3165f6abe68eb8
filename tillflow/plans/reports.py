"""Run a report, quality check or model by name against the stored layers."""

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillflow.analytics import (
    baskets,
    customers,
    estimates,
    identity,
    products,
    revenue,
)
from tillflow.models import (
    cancellation,
    categories,
    demand,
    recommendations,
    retention,
    segments,
)
from tillflow.plans.refresh import StoredSilver
from tillflow.quality import orders
from tillflow.rules import Rules
from tillflow.schemas import ORDERS, PRODUCTS
from tillflow.sources.layer import Layer

# Keys match the names of the predefined queries that run the same functions on an export.
REPORTS: Mapping[str, Callable[..., DataFrame]] = {
    "kpi_summary_exact": revenue.headline_kpis,
    "monthly_revenue_order_grain": revenue.monthly_orders,
    "revenue_cube": revenue.cube_by_year_country_status,
    "daily_revenue_trend": revenue.daily_trend,
    "order_value_percentiles": revenue.value_percentiles,
    "kpi_top_category": products.top_category,
    "top_products_per_category": products.category_leaders,
    "category_growth": products.monthly_category_growth,
    "category_return_rates": products.return_rates,
    "product_abc_classes": products.abc_classes,
    "revenue_at_sale_price": products.value_at_sale_price,
    "dormant_products": products.idle_products,
    "basket_pairs": baskets.bought_together,
    "copurchase_pagerank": baskets.product_centrality,
    "frequent_itemsets": baskets.bundle_candidates,
    "customer_clv_order_grain": customers.lifetime_values,
    "clv_segment_migration": customers.segment_moves,
    "cohort_retention": customers.retention_by_cohort,
    "new_and_returning_revenue": customers.revenue_by_buyer_type,
    "customer_rfm_scores": customers.rfm_scores,
    "repeat_purchase_gaps": customers.purchase_gaps,
    "rolling_active_customers": customers.active_customers,
    "customer_identity_clusters": identity.shared_contact_clusters,
    "customer_fuzzy_matching": identity.similar_accounts,
    "person_lifetime_value": identity.value_per_person,
    "approx_clv_quantiles": estimates.lifetime_value_quantiles,
    "approx_frequent_products": estimates.dominant_products,
    "referential_orphans": orders.find_orphan_keys,
    "order_total_reconciliation": orders.reconcile_totals,
    "late_arrival_report": orders.late_arrivals,
    "duplicate_order_suspects": orders.find_duplicate_orders,
    "suspicious_order_amounts": orders.find_amount_outliers,
    "order_status_transitions": orders.status_transitions,
    "customer_behaviour_clusters": segments.behaviour_clusters,
    "product_recommendations": recommendations.recommend,
    "customer_churn_scores": retention.churn_scores,
    "customer_value_forecast": retention.spend_forecast,
    "order_cancellation_risk": cancellation.cancellation_risk,
    "category_demand_forecast": demand.category_forecast,
    "product_category_prediction": categories.predict_categories,
}


@dataclass(frozen=True)
class ReportInputs(StoredSilver):
    """Inputs available to reports. Attribute names match the report functions' parameter names."""

    bronze: Layer
    rules: Rules

    @property
    def order_records(self) -> DataFrame:
        return self.bronze.read(ORDERS.bronze)

    @property
    def product_records(self) -> DataFrame:
        return self.bronze.read(PRODUCTS.bronze)

    @property
    def cut(self) -> date:
        """The training cutoff: models train on data before the as-of date and predict from that date onward."""
        return self.rules.as_of


def run_report(name: str, bronze: Layer, silver: Layer, rules: Rules) -> DataFrame:
    """Run a report from `REPORTS` with defaults for optional parameters, reading only the inputs it requires."""
    report = REPORTS[name]
    inputs = ReportInputs(silver, bronze, rules)
    parameters = inspect.signature(report).parameters.values()
    return report(
        *(
            getattr(inputs, param.name)
            for param in parameters
            if param.default is param.empty
        )
    )
