"""Tests comparing the generic operators to brute-force results, with small-data optimisations disabled."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    sort_rows,
    collect_rows,
)
from tillflow.operators import pairs
from tillflow.operators.changes import diff_snapshots
from tillflow.operators.cumulative import ranked_percentile, running_totals, value_ranks
from tillflow.operators.graph import connected_components, pagerank
from tillflow.operators.latest import keep_latest, latest_with_summary
from tillflow.operators.pairs import frequent_pairs
from tillflow.operators.periods import build_state_periods
from tillflow.operators.ranking import top_n_per_group
from tillflow.operators.skew import hot_keys, lookup_join, salted_lookup
from tillflow.operators.timeline import as_of_join, fill_missing_days

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.mark.parametrize("partitions", [1, 7])
def test_latest_version_does_not_depend_on_partitioning(spark, partitions):
    rows = [(f"k{n % 5}", n // 10, n, None if n % 3 else "x") for n in range(100)] * 2
    versions = create_df(
        spark, rows, "key string, batch int, line int, value string"
    ).repartition(partitions)
    expected = sort_rows(rows[95:100])

    assert collect_rows(keep_latest(versions, ["key"], ["batch", "line"])) == expected
    summarised = latest_with_summary(
        versions, ["key"], ["batch", "line"], versions=F.count("*")
    )
    assert collect_rows(summarised) == [(*row, 40) for row in expected]


def test_lookup_uses_aqe_skew_join_when_dimension_is_deduplicated_on_join_key(
    spark, settings
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "string(if(id % 3 = 0, id, 7)) AS key"
    )
    dimension = keep_latest(
        spark.range(1000).selectExpr("string(id) AS key", "id AS version"),
        ["key"],
        ["version"],
    )
    totals = (
        lookup_join(facts, dimension, "key")
        .groupBy("key")
        .agg(F.sum("id"), F.sum("version"))
    )
    assert "skew=true" in get_executed_plan(totals)


def test_lookup_does_not_match_null_keys(spark):
    facts = create_df(spark, [("a",), (None,), ("",)], "key string")
    dimension = create_df(
        spark, [("a", 1), (None, 2), ("", 3)], "key string, value int"
    )
    assert collect_rows(lookup_join(facts, dimension, "key")) == [
        ("", 3),
        ("a", 1),
        (None, None),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    facts = create_df(
        spark,
        [(1, key) for key in ["a", "a", "b", None, "", "orphan"] * 9],
        "n int, key string",
    )
    dimension = create_df(
        spark,
        [("a", 1), (None, 2), ("", 3), ("b", None), ("idle", 5)],
        "key string, value int",
    )
    expected = collect_rows(lookup_join(facts, dimension, "key", how))
    for skewed_keys in ([], [None], ["a", "orphan", None]):
        assert (
            collect_rows(
                salted_lookup(facts.repartition(5), dimension, "key", how, skewed_keys)
            )
            == expected
        )


@pytest.mark.parametrize("hot", ["'7'", "NULL"])
def test_salting_distributes_identical_rows_across_partitions(spark, monkeypatch, hot):
    monkeypatch.setattr("tillflow.operators.skew.shuffle_tasks", lambda _: 32)
    facts = spark.range(0, 600_000, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {hot}, string(id)) AS key"
    )
    assert len(hot_keys(facts, "key")) == 1

    joined = salted_lookup(
        facts, spark.range(1000).selectExpr("string(id) AS key", "id"), "key"
    )
    partition_sizes = collect_rows(
        joined.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.sum("id")
        ),
        "rows",
    )
    assert (
        sum(count for (count,) in partition_sizes) == 600_000
        and max(partition_sizes)[0] < 120_000
    )


@pytest.mark.parametrize("unique", [None, "id"])
def test_hot_keys_returns_keys_well_above_threshold_by_descending_frequency(
    spark, unique
):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'guest' WHEN id % 10 = 1 THEN NULL ELSE string(id % 1000) END AS key"
    assert hot_keys(
        spark.range(300_000).selectExpr("id", key_expr), "key", unique, max_rows=5000
    ) == ["guest", None]


def test_top_n_keeps_all_ties_and_ranks_nulls_last(spark):
    scores = create_df(
        spark,
        [("a", 9), ("b", 5), ("c", 5), ("d", 1), ("e", None)],
        "name string, score int",
    )
    assert collect_rows(
        top_n_per_group(scores, [], "score", 2, "place"), "name", "place"
    ) == [("a", 1), ("b", 2), ("c", 2)]
    assert collect_rows(
        top_n_per_group(scores, [], "score", 5, "place"), "name", "place"
    )[-2:] == [("d", 4), ("e", 5)]


def test_top_n_matches_window_rank(spark, many_tasks):
    score_expr = "if(id % 4 = 0 AND id > 8, NULL, pmod(hash(id), 40)) AS score"
    scores = spark.range(0, 600, numPartitions=7).selectExpr(
        "id", "nullif(id % 4, 1) AS league", score_expr
    )
    expected = scores.selectExpr(
        "*", "rank() OVER (PARTITION BY league ORDER BY score DESC) AS place"
    )
    assert collect_rows(
        top_n_per_group(scores, ["league"], "score", 9, "place")
    ) == collect_rows(expected.filter("place <= 9"))


def test_top_n_keeps_large_tie_distributed_across_partitions(spark):
    scores = spark.range(0, 800_000, numPartitions=32).selectExpr(
        "id", "if(id < 3, id, NULL) AS score"
    )
    ranked = top_n_per_group(scores, [], "score", 5, "place")
    assert collect_rows(ranked.groupBy("place").count()) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 799_997),
    ]
    partition_sizes = (
        ranked.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in collect_rows(partition_sizes)) < 500_000


def test_running_totals_span_partitions_and_large_ties(spark):
    rng = random.Random(0)
    rows = sorted(
        (rng.choice([5, 5, rng.randrange(99)]), f"n{n:03d}") for n in range(300)
    )
    totals = running_totals(
        create_df(spark, rows, "size int, name string"),
        ["size", "name"],
        sum=F.col("size"),
    )
    prefix_sums = accumulate((size for size, _ in rows), initial=0)
    assert collect_rows(totals) == [
        (*row, prefix_sum, sum(size for size, _ in rows))
        for row, prefix_sum in zip(rows, prefix_sums)
    ]


def test_percentiles_match_numpy(spark):
    rng = random.Random(0)
    groups = {
        "wide": [
            round(rng.lognormvariate(5, 3)) * rng.choice([1, 1, -1]) for _ in range(501)
        ],
        "tied": [0] * 70 + [100] * 30,
        None: [42],
    }
    rows = [
        (group, Decimal(value) / 100)
        for group, values in groups.items()
        for value in values
    ]
    quantiles = ["0", "0.5", "0.7", "0.99", "1"]
    ranks = value_ranks(
        create_df(spark, rows, "name string, amount decimal(18,2)"), ["name"], "amount"
    )
    result = ranks.groupBy("name").agg(
        *(ranked_percentile("amount", quantile) for quantile in quantiles)
    )
    for group, *percentiles in result.collect():
        expected = (
            np.quantile(groups[group], [float(quantile) for quantile in quantiles])
            / 100
        )
        assert [float(value) for value in percentiles] == pytest.approx(expected)


@pytest.mark.parametrize("max_rows", [10_000, 20])
def test_state_periods_do_not_depend_on_history_splitting(spark, max_rows):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 30 + ["a", "b"]), step, rng.choice(["x", "x", "y", None]))
        for step in range(300)
    ]
    rows += [("steady", step, None if step < 190 else "y") for step in range(200)]

    expected = []
    for key, history in groupby(
        sorted(rows, key=lambda row: row[:2]), lambda row: row[0]
    ):
        starts = [
            next(period_rows) for _, period_rows in groupby(history, lambda row: row[2])
        ]
        next_start_steps = [start[1] for start in starts[1:]] + [None]
        expected += [
            (*start, period_number, step)
            for period_number, (start, step) in enumerate(
                zip(starts, next_start_steps), 1
            )
        ]

    history = create_df(spark, rows + rows[::7], "key string, step int, state string")
    periods = build_state_periods(history, "key", ["step"], ["state"], max_rows)
    assert collect_rows(
        periods, "key", "step", "state", "period_number", "next.step"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("min_baskets", "small_basket"), [(1, 3), (2, 0), (3, 3), (3, 100)]
)
def test_frequent_pairs_match_brute_force(spark, min_baskets, small_basket):
    rng = random.Random(min_baskets)
    catalog = [f"p{n:02d}" for n in range(40)]
    baskets = [
        rng.sample(catalog, size)
        for size in [40, 25, 25, 12, 12, 9, 6, 6, 4] + [1, 2, 3] * 30
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )

    rows = [(f"b{i}", item) for i, basket in enumerate(baskets) for item in basket]
    result = frequent_pairs(
        create_df(spark, rows, "basket string, item string"),
        min_baskets,
        small_basket,
        tile_items=4,
    )
    assert collect_rows(result) == sort_rows(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )


def test_infrequent_items_are_pruned_before_pair_generation(spark, monkeypatch):
    candidate_counts = []
    original_add_up = pairs._add_up
    monkeypatch.setattr(
        pairs,
        "_add_up",
        lambda df: candidate_counts.append(df.count()) or original_add_up(df),
    )
    basket_items = spark.range(900).selectExpr(
        "id div 300 AS basket", "if(id % 300 < 2, id % 300, id) AS item"
    )
    assert collect_rows(frequent_pairs(basket_items, 3)) == [(0, 1, 3)]
    assert candidate_counts == [3]


def test_full_catalog_baskets_avoid_quadratic_pair_generation(spark):
    large_baskets = spark.range(400_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    small_baskets = create_df(
        spark, [(2, 10), (2, 20), (3, 10), (3, -1)], "basket bigint, item bigint"
    )
    assert collect_rows(frequent_pairs(large_baskets.union(small_baskets), 3)) == [
        (10, 20, 3)
    ]


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 701),
        (701, 702),
        (702, 700),
    ]
    result = connected_components(
        create_df(spark, [*edges, *edges[:9], (800, 800)], "one int, other int")
    )
    expected = {0: chain, 500: [999, *range(500, 600)], 700: [700, 701, 702]}
    assert collect_rows(result) == sort_rows(
        (node, root) for root, nodes in expected.items() for node in nodes
    )


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(0)
    edges = [
        (a, b, rng.randint(1, 9))
        for a, b in combinations(range(15), 2)
        if a == 0 or rng.random() < 0.2
    ]
    edges.append((20, 21, 4))
    adjacency = defaultdict(dict)
    for a, b, weight in edges:
        adjacency[a][b] = adjacency[b][a] = weight
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(7):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85
            * sum(
                scores[n] * w / sum(adjacency[n].values())
                for n, w in neighbours.items()
            )
            for node, neighbours in adjacency.items()
        }
    result = pagerank(
        create_df(spark, edges, "one int, other int, weight int"),
        iterations=7,
        damping=0.85,
    )
    assert_same_rows(
        collect_rows(result),
        [(node, len(adjacency[node]), score) for node, score in scores.items()],
    )


def test_missing_days_are_filled_with_zeros(spark):
    start = date(2024, 2, 27)
    daily_sales = create_df(
        spark, [(start, 5), (start + timedelta(4), 7)], "day date, sales int"
    )
    expected = [
        (start + timedelta(days), sales) for days, sales in enumerate([5, 0, 0, 0, 7])
    ]
    assert collect_rows(fill_missing_days(daily_sales, "day")) == expected


def test_as_of_join_matches_same_day_and_preserves_null_values(spark):
    days = [date(2024, 1, day) for day in range(1, 6)]
    sales = create_df(
        spark, [("p", day) for day in days] + [("q", days[4])], "key string, day date"
    )
    prices = create_df(
        spark,
        [("p", days[1], 10), ("p", days[3], None)],
        "key string, day date, price int",
    )
    assert [
        row[2] for row in collect_rows(as_of_join(sales, prices, "key", "day"))
    ] == [None, 10, 10, None, None, None]


def test_diff_snapshots_uses_null_safe_comparison(spark):
    old = create_df(
        spark, [("same", None), ("set", None), ("gone", 1)], "key string, value int"
    )
    new = create_df(
        spark, [("same", None), ("set", 2), ("new", None)], "key string, value int"
    )
    assert collect_rows(diff_snapshots(old, new, "key", ["value"])) == [
        ("gone", "delete", 1, None),
        ("new", "insert", None, None),
        ("set", "update", None, 2),
    ]
    assert collect_rows(
        diff_snapshots(old, new, "key", ["value"], absent_is_deleted=False), "key"
    ) == [("new",), ("set",)]
