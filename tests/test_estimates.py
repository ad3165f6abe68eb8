"""Check sketch-based estimates and samples against exact results."""

import math
from collections import defaultdict

import pytest

from tests.support import assert_same_rows, connect_duckdb, collect_rows
from tillflow.analytics.estimates import dominant_products, sample_buyers
from tillflow.queries import estimates
from tillflow.queries.crosscheck import duckdb_sql


@pytest.fixture(params=["shop_export", "hostile_export"])
def export(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(export):
    connection = connect_duckdb(export)
    for name in ("silver_orders", "customer_clv_order_grain"):
        connection.sql(duckdb_sql(name)).create_view(name)
    return lambda query: connection.sql(query).fetchall()


def test_approx_distinct_customer_counts_are_within_tolerance(spark, export, exact):
    exact_rows = exact(
        """SELECT concat_ws('-', coalesce(order_year, 'all'), order_month), count(*), count(DISTINCT customer_id)
           FROM silver_orders WHERE order_date IS NOT NULL GROUP BY ROLLUP (order_year, order_month) ORDER BY 1"""
    )
    actual = collect_rows(estimates.approx_unique_customers(spark, export))
    for (period, level, order_count, estimate), (*expected, customer_count) in zip(
        actual, exact_rows, strict=True
    ):
        assert [period, order_count] == expected
        assert level == {7: "month", 4: "year", 3: "all"}[len(period)]
        assert estimate == pytest.approx(customer_count, rel=0.03, abs=1)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, export, exact):
    clv_by_country = defaultdict(list)
    clv_query = "SELECT country_code, lifetime_value FROM customer_clv_order_grain WHERE lifetime_value IS NOT NULL"
    for country, value in exact(f"{clv_query} ORDER BY 2"):
        clv_by_country[country].append(value)

    actual = collect_rows(estimates.approx_clv_quantiles(spark, export))
    assert len(actual) == 5 * len(clv_by_country)
    for country, percentile, customer_count, estimate in actual:
        assert customer_count == len(clv_by_country[country])
        ranks = [
            rank
            for rank, value in enumerate(clv_by_country[country], start=1)
            if value == estimate
        ]
        assert (
            min(abs(rank - customer_count * percentile / 100) for rank in ranks)
            <= 0.002 * customer_count + 1
        )


@pytest.mark.usefixtures("many_tasks")
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    product_expr = """CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 600 IN (1, 2, 4) THEN 'at the limit'
                      WHEN id % 600 = 5 THEN 'too rare' ELSE string(id) END AS product_id"""
    order_lines_df = (
        spark.range(0, 600_000, numPartitions=5)
        .selectExpr(product_expr)
        .union(spark.sql("SELECT NULL"))
    )
    assert collect_rows(dominant_products(order_lines_df)) == [
        ("at the limit", pytest.approx(3000, abs=300), 600_000),
        ("third", pytest.approx(200_000, abs=300), 600_000),
    ]


def test_approx_frequent_products_are_within_error_bounds(spark, export, exact):
    exact_counts = dict(
        exact(
            "SELECT product_id, count(*) FROM order_items WHERE product_id IS NOT NULL GROUP BY 1"
        )
    )
    total = sum(exact_counts.values())
    actual = collect_rows(estimates.approx_frequent_products(spark, export))
    assert {row[0] for row in actual} >= {
        product for product, count in exact_counts.items() if count >= total / 200
    }
    for product, estimate, total_lines in actual:
        assert exact_counts[product] >= total / 400 and total_lines == total
        assert abs(estimate - exact_counts[product]) <= total / 2000


def test_sample_contains_10_percent_of_customers_with_all_their_orders(
    spark, export, exact
):
    customers = exact(
        """SELECT customer_id, count(*), sum(coalesce(lines, 0)), sum(total_amount::DECIMAL(18, 2))::DOUBLE
           FROM silver_orders LEFT JOIN (SELECT order_id, count(*) AS lines FROM order_items GROUP BY 1)
           USING (order_id) GROUP BY 1"""
    )
    actual = collect_rows(estimates.customer_sample_extract(spark, export))
    sampled_ids = {row[0] for row in actual}
    assert abs(len(sampled_ids) - len(customers) / 10) <= math.sqrt(len(customers))
    assert_same_rows(actual, [row for row in customers if row[0] in sampled_ids])


def test_sample_membership_is_stable_as_data_grows(spark):
    small_sample_df, large_sample_df = (
        sample_buyers(spark.range(size).toDF("customer_id")) for size in (500, 5000)
    )
    assert (
        collect_rows(small_sample_df)
        == collect_rows(large_sample_df.filter("customer_id < 500"))
        != []
    )
