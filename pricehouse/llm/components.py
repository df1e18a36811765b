"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricehouse.operators.joins import join_null_safe
from pricehouse.sources.storage import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its root, the smallest node in its connected component.

    Takes (node, parent) edges with parent < node and rewires them until every component is a star.
    The edge count never grows, paths shrink geometrically, and adjacency lists are never collected.
    Each iteration is materialized to truncate the lineage.
    """
    while not _is_star_forest(edges):
        min_parents = _find_min_parents(edges)
        large_star = join_null_safe(
            edges, min_parents.toDF("parent", "least"), ["parent"], "left"
        ).select("node", F.coalesce("least", "parent").alias("parent"))
        new_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
            F.col("parent")
        )
        joined = join_null_safe(large_star, _find_min_parents(large_star), ["node"])
        small_star = joined.select(
            new_node.alias("node"), F.col("least").alias("parent")
        )
        edges, _ = materialize(small_star.distinct(), "stars")
    return edges.distinct()


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents or is both a child and a parent."""
    roots = edges.selectExpr("explode(array(node, parent)) AS node", "parent")
    conflict_flags = roots.groupBy("node").agg(
        (F.min("parent") < F.max("parent")).alias("torn")
    )
    return conflict_flags.filter("torn").count() == 0
