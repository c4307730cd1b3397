"""Ancestor lookups for the category and location hierarchies, which may contain cycles and missing parents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    element_at,
    inline,
    posexplode,
    reverse,
    sort_array,
    struct,
)

from tallyhouse.functions.columns import first_match
from tallyhouse.plans.chains import traverse_chains


def build_closure_table(nodes: DataFrame) -> DataFrame:
    """Return each node-ancestor pair, including self-pairs, with its distance, name path and traversal stop reason."""
    ancestor_details = nodes.select(
        col("node_id").alias("ancestor_id"), "name", "parent_id"
    )
    chains = (
        _ancestors(nodes)
        .join(ancestor_details, "ancestor_id")
        .groupBy("node_id")
        .agg(
            sort_array(
                collect_list(struct("distance", "ancestor_id", "name", "parent_id"))
            ).alias("walk")
        )
    )
    last_parent = element_at("walk", -1)["parent_id"]
    stop_reason = first_match(
        {
            "root": last_parent.isNull(),
            "loop": array_contains("walk.ancestor_id", last_parent),
        },
        "missing_parent",
    )
    exploded = chains.select(
        "node_id",
        col("walk.name").alias("names"),
        stop_reason.alias("ending"),
        inline("walk"),
    )
    path = array_join(reverse(F.slice("names", 1, col("distance") + 1)), "/")
    return exploded.select(
        "node_id", "ancestor_id", "distance", path.alias("path"), "ending"
    )


def category_ancestors(nodes: DataFrame) -> DataFrame:
    """Map each node (``category_id``) to every category at or above it in the hierarchy (``ancestor_id``)."""
    categories = nodes.filter(col("kind") == "category").select(
        col("node_id").alias("ancestor_id")
    )
    ancestors = _ancestors(nodes).join(categories, "ancestor_id")
    return ancestors.select(col("node_id").alias("category_id"), "ancestor_id")


def with_category_name(products: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``category_name``, which is null if the product's category is missing."""
    category_names = nodes.select(
        col("node_id").alias("category_id"), col("name").alias("category_name")
    )
    return products.join(category_names, "category_id", "left")


def _ancestors(nodes: DataFrame) -> DataFrame:
    chains = traverse_chains(nodes, [], "node_id", "parent_id")
    return chains.select(
        "node_id", posexplode("chain").alias("distance", "ancestor_id")
    )
