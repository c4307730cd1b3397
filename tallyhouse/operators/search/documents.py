"""Search document generation and drift detection between the search index and the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    min_by,
    sort_array,
    struct,
)

from tallyhouse.functions.columns import first_match, all_not_null
from tallyhouse.functions.commerce import is_active_product
from tallyhouse.functions.numbers import or_zero
from tallyhouse.operators.catalog.trees import with_category_name
from tallyhouse.operators.common import product_ratings
from tallyhouse.plans.frames import overall
from tallyhouse.plans.ranking import latest_per_key


def build(
    products: DataFrame, offers: DataFrame, nodes: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build one nested document per product that has a warehouse offer, with price, stock and rating."""
    stock = col("stock")
    offer_struct = struct(
        "warehouse_id",
        (stock > 0).alias("in_stock"),
        stock.alias("quantity"),
        "base_price",
        "sale_price",
    )
    offer_summary = offers.groupBy("product_id").agg(
        coalesce(F.max("global_price"), min_by("base_price", "warehouse_id")).alias(
            "price"
        ),
        F.sum("stock").alias("stock"),
        sort_array(collect_list(offer_struct)).alias("warehouse_stock"),
    )
    product_details = with_category_name(products, nodes).select(
        "product_id", "sku", "name", "brand", "category_name"
    )
    documents = product_details.join(offer_summary, "product_id").join(
        product_ratings(reviews), "product_id", "left"
    )
    return documents.withColumn("review_count", or_zero("review_count"))


def compute_sync_counts(products: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row of product counts: ``total``, ``synced`` and ``skipped`` (missing price or stock)."""
    counts = products.agg(count("*").alias("total")).withColumn(
        "synced", overall(documents, count("*"))
    )
    return counts.withColumn("skipped", col("total") - col("synced"))


def drift(index_dump: DataFrame, products: DataFrame) -> DataFrame:
    """Return SKUs that are missing from the search index, orphaned in it, or indexed with a stale price."""
    indexed = index_dump.select(
        "sku", "record_id", col("amount").alias("indexed_price")
    )
    drift_type = first_match(
        {
            "missing": ~all_not_null("indexed_price"),
            "orphan": ~all_not_null("product_id"),
            "stale_price": ~col("list_price").eqNullSafe(col("indexed_price")),
        }
    )
    joined = latest_per_key(indexed, ["sku"], ["record_id"]).join(
        products.filter(is_active_product()), "sku", "full"
    )
    return joined.select(
        "sku", drift_type.alias("finding"), "indexed_price", "list_price"
    ).filter(all_not_null("finding"))
