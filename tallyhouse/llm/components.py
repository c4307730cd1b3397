"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from tallyhouse.plans.frames import prepare_skew_join_lookup, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component_id`` of each non-root ``id``, given edges from an ``id`` to a ``smaller`` one.

    In each iteration a node's parent is its smallest neighbour. The edge to the parent is redirected to the
    grandparent, and every other edge to the parents of its endpoints. Paths halve until every component is a star
    rooted at its smallest id. Parents come from an aggregation and skew-tolerant joins, so node degree is unbounded.
    """
    edges = materialize(edges.withColumn("moved", lit(True)))
    while not edges.filter("moved").isEmpty():
        parents = prepare_skew_join_lookup(
            edges.groupBy("id").agg(F.min("smaller").alias("parent"))
        )
        edges_with_parents = edges.join(parents, "id").join(
            parents.toDF("smaller", "beyond"), "smaller", "left"
        )
        is_parent_edge = col("smaller") == col("parent")
        src = when(is_parent_edge, col("id")).otherwise(col("parent"))
        dst = coalesce("beyond", "smaller")
        edges = materialize(
            edges_with_parents.filter(src != dst)
            .groupBy(greatest(src, dst).alias("id"), least(src, dst).alias("smaller"))
            .agg(bool_or(~is_parent_edge | col("beyond").isNotNull()).alias("moved"))
        )
    return edges.select("id", col("smaller").alias("component_id"))
