"""Reconciliation of migrated stock levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.functions.columns import first_match
from tallyhouse.functions.numbers import or_zero
from tallyhouse.plans.merging import compare_tables
from tallyhouse.sources.changes import get_current_rows, image_field

_QUANTITY_TYPE = "decimal(22,4)"


def differences(
    changes: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return SKUs that exist in only one system or whose on-hand quantity differs between the two."""
    legacy_stock = get_current_rows(changes, "stock_item").select(
        image_field("sku").alias("sku"),
        image_field("qty").try_cast(_QUANTITY_TYPE).alias("quantity"),
    )
    on_hand = inventory.groupBy("product_id").agg(
        F.sum("quantity_available").alias("units")
    )
    platform_stock = products.join(on_hand, "product_id", "left").select(
        "sku", or_zero("units").cast(_QUANTITY_TYPE).alias("quantity")
    )
    in_legacy = col("source_rows") > 0
    in_platform = col("target_rows") > 0
    return (
        compare_tables(legacy_stock, platform_stock)
        .groupBy("sku")
        .agg(
            first_match(
                {
                    "legacy_only": ~F.max(in_platform),
                    "platform_only": ~F.max(in_legacy),
                },
                "differs",
            ).alias("finding"),
            F.max(when(in_legacy, col("quantity"))).alias("legacy_quantity"),
            F.max(when(in_platform, col("quantity"))).alias("platform_quantity"),
        )
    )
