"""Graph algorithms as joins and aggregations. Adjacency lists are never collected, so high-degree nodes are safe."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.skew import hot_keys, lookup_join, salted_lookup
from tillflow.scratch import materialize, rolling_table

_ITERATIONS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in `edges`, ignoring self-loops.

    `edges` has two columns, the endpoints of an undirected edge. A component's ID is its minimum node.
    Alternating large-star and small-star steps (Kiveris et al., SoCC 2014) shorten paths
    geometrically and are repeated until every component is a star.
    """
    valid_edges = edges.toDF("one", "other").filter("one <> other")
    checkpoint = rolling_table(edges.sparkSession)
    links = checkpoint(
        valid_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        ).distinct()
    )
    while not _is_star_forest(links):
        links = checkpoint(_small_star(_large_star(links)))
    roots = links.selectExpr("parent AS node", "parent").distinct()
    return links.unionByName(roots).withColumnRenamed("parent", "component")


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's minimum parent, if it has one."""
    grandparents = (
        links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return lookup_join(links, grandparents, "parent").selectExpr(
        "node", "coalesce(grandparent, parent) AS parent"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that one."""
    min_parents = links.groupBy("node").agg(F.min("parent").alias("least"))
    return (
        lookup_join(links, min_parents, "node")
        .selectExpr("if(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one link."""
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(has_parent) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return (node, neighbours, score) after a fixed number of synchronous PageRank iterations.

    `edges` lists each undirected edge once, in three columns: its two endpoints and a positive weight.
    """
    directed_edges = materialize(edges.toDF("one", "other", "weight")).selectExpr(
        "stack(2, one, other, other, one) AS (node, neighbour)", "weight"
    )
    degrees = directed_edges.groupBy("node").agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("total_weight")
    )
    # Assign numeric IDs, which are far cheaper to join and aggregate on than node names.
    nodes = materialize(degrees.withColumn("number", F.monotonically_increasing_id()))
    targets = nodes.selectExpr("node AS neighbour", "number AS target")
    transitions = materialize(
        lookup_join(
            lookup_join(directed_edges, nodes, "node"), targets, "neighbour"
        ).selectExpr("number", "target", "weight / total_weight AS share")
    )
    hot_node_ids = hot_keys(transitions, "number")
    uniform_score = 1 / max(nodes.count(), 1)
    score_expr = (1 - damping) * uniform_score + damping * F.expr("sum(score * share)")

    # Every edge exists in both directions, so no node is dropped for lack of incoming edges.
    scores = nodes.select("number", F.lit(uniform_score).alias("score"))
    checkpoint = rolling_table(edges.sparkSession)
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = checkpoint(scores)
        contributions = salted_lookup(
            transitions, scores, "number", "inner", hot_node_ids
        )
        scores = contributions.groupBy(F.col("target").alias("number")).agg(
            score_expr.alias("score")
        )
    return nodes.join(scores, "number").select("node", "neighbours", "score")
