"""Iterative algorithms on the currency graph. Each pass is materialized to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricehouse.operators.joins import lookup_join
from pricehouse.sources.storage import materialize

_HOPS_PER_PASS = 4


def find_shortest_routes(edges: DataFrame, origin: str) -> DataFrame:
    """Find the shortest route and its rate from ``origin`` to every other currency, per date.

    ``edges`` has (price_date, currency, next, rate), with every edge present in both directions.
    The breadth-first search covers all dates at once, takes one shuffle per hop and never
    revisits the origin. Ties are broken by the smallest ``via``. Returns (price_date, currency,
    hops, via, rate), with nulls for unreachable currencies.
    """
    node_keys = ["price_date", "currency"]
    edges = edges.filter(F.col("next") != origin)
    from_origin = F.col("currency") == origin
    first_hop = F.when(from_origin, F.expr("struct(1 AS hops, currency AS via, rate)"))
    direct_routes = edges.select(
        "price_date", F.col("next").alias("currency"), first_hop.alias("route")
    )

    def with_best_route(df: DataFrame) -> DataFrame:
        """Return the edges in ``df``, each with the best known route to its source node."""
        best_route = F.min("route").over(Window.partitionBy(node_keys))
        return df.withColumn("route", best_route).filter("next IS NOT NULL")

    def expand_frontier(routed_edges: DataFrame, hops: int) -> DataFrame:
        """Extend routes of length ``hops`` by one edge, keeping the best route to each node."""
        expansion_sql = f"""inline(slice(array(
            struct(currency, next, rate, route),
            struct(next AS currency, NULL AS next, NULL AS rate,
                   struct({hops + 1} AS hops, currency AS via, route.rate * rate AS rate) AS route)
        ), 1, if(route.hops = {hops}, 2, 1)))"""
        return with_best_route(routed_edges.selectExpr("price_date", expansion_sql))

    routed_edges = with_best_route(
        edges.filter(~from_origin).unionByName(direct_routes, allowMissingColumns=True)
    )
    hops = max_hops = 1
    while max_hops == hops:
        for _ in range(_HOPS_PER_PASS):
            routed_edges, hops = expand_frontier(routed_edges, hops), hops + 1
        routed_edges, metrics = materialize(
            routed_edges, "routes", furthest=F.max("route.hops")
        )
        max_hops = metrics["furthest"]
    routes = direct_routes.union(routed_edges.select(direct_routes.columns))
    return (
        routes.groupBy(node_keys)
        .agg(F.min("route").alias("route"))
        .select(*node_keys, "route.*")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with the smallest node in its ``component``.

    ``edges`` has (node, neighbour) in both directions. Each pass propagates the smallest
    neighbouring label to a node and its parent (the node its label points to), and applies
    pointer jumping. Chains therefore shrink geometrically rather than by one edge per pass.
    """
    initial_label = F.least("node", F.min("neighbour")).alias("component")
    labels = edges.groupBy("node").agg(initial_label)
    while True:
        neighbour_labels = labels.toDF("neighbour", "offer")
        min_labels = (
            edges.join(neighbour_labels, "neighbour")
            .groupBy("node")
            .agg(F.min("offer").alias("offer"))
        )
        parent_labels = labels.toDF("component", "jump")
        candidates = lookup_join(
            labels.join(min_labels, "node"), parent_labels, ["component"]
        )
        node_and_parent_sql = (
            "stack(2, node, component, component, NULL) AS (node, old)"
        )
        updated = (
            candidates.selectExpr(node_and_parent_sql, "least(offer, jump) AS offer")
            .groupBy("node")
            .agg(F.min("offer").alias("component"), F.max("old").alias("old"))
        )
        updated, metrics = materialize(
            updated, "labels", moved=F.expr("count_if(component != old)")
        )
        labels = updated.drop("old")
        if not metrics["moved"]:
            return labels
