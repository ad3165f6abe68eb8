"""Check market basket queries that have no SQL equivalent against pure Python implementations."""

import math
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tests.support import assert_same_rows, connect_duckdb, collect_rows
from tillflow.queries import products


@pytest.fixture(params=["shop_export", "hostile_export"])
def export(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def baskets(export):
    products_per_order = connect_duckdb(export).sql(
        """SELECT list(DISTINCT product_id) FROM order_items
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id"""
    )
    return [basket for (basket,) in products_per_order.fetchall()]


def test_frequent_itemsets_match_exhaustive_search(spark, export, baskets):
    baskets_by_product = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for product in basket:
            baskets_by_product[product].add(basket_id)
    min_support_count = max(5, math.ceil(len(baskets) / 1000))

    def extend_itemset(itemset, basket_ids, candidates):
        for index, product in enumerate(candidates):
            if (
                len(shared_ids := basket_ids & baskets_by_product[product])
                >= min_support_count
            ):
                yield ",".join([*itemset, product]), len(itemset) + 1, len(
                    shared_ids
                ), len(shared_ids) / len(baskets)
                yield from extend_itemset(
                    [*itemset, product], shared_ids, candidates[index + 1 :]
                )

    expected = list(
        extend_itemset([], set(range(len(baskets))), sorted(baskets_by_product))
    )
    assert max(size for _, size, _, _ in expected) >= 3
    assert_same_rows(collect_rows(products.frequent_itemsets(spark, export)), expected)


def test_pagerank_matches_power_iteration(spark, export, baskets):
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    edges = {pair: weight for pair, weight in pair_counts.items() if weight >= 2}
    out_degrees = Counter(source for source, _ in edges)
    out_weights = Counter()
    for (source, _), weight in edges.items():
        out_weights[source] += weight

    scores = dict.fromkeys(out_degrees, 1 / len(out_degrees))
    for _ in range(20):
        previous_scores, scores = scores, dict.fromkeys(
            out_degrees, 0.15 / len(out_degrees)
        )
        for (source, target), weight in edges.items():
            scores[target] += (
                0.85 * previous_scores[source] * weight / out_weights[source]
            )

    expected = [
        (product, out_degrees[product], score) for product, score in scores.items()
    ]
    assert_same_rows(
        collect_rows(products.copurchase_pagerank(spark, export)), expected
    )
