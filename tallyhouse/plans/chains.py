"""Traversal of single-successor links, such as parent IDs, to any depth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    struct,
    when,
)

from tallyhouse.plans.frames import materialize


def traverse_chains(
    edges: DataFrame, keys: Sequence[str], node_col: str, successor_col: str
) -> DataFrame:
    """Return the ``chain`` of reachable nodes for each key and node, starting with the node itself.

    A path ends when the successor is null, does not exist or was already visited. Each iteration doubles a path's
    length by appending the path of its next node (pointer jumping), so a chain of n nodes takes log2(n) joins.
    """
    has_next = col("_next").isNotNull()
    paths = materialize(
        edges.select(
            *keys,
            node_col,
            array(node_col).alias("chain"),
            col(successor_col).alias("_next"),
        )
    )
    while not paths.filter(has_next).isEmpty():
        successor_paths = paths.select(
            *keys,
            col(node_col).alias("_next"),
            struct("chain", "_next").alias("_ahead"),
        )
        combined_chain = concat("chain", coalesce("_ahead.chain", array()))
        extended_paths = (
            paths.filter(has_next)
            .join(successor_paths, [*keys, "_next"], "left")
            .select(
                *keys,
                node_col,
                array_distinct(combined_chain).alias("chain"),
                when(
                    ~arrays_overlap("chain", "_ahead.chain"), col("_ahead._next")
                ).alias("_next"),
            )
        )
        paths = materialize(
            paths.filter(~has_next).unionByName(extended_paths).hint("rebalance")
        )
    return paths.drop("_next")
