"""Catalog views, attribute flattening and product variants."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    size,
    transform,
    upper,
)

from tallyhouse.functions.commerce import is_active_product, not_deleted
from tallyhouse.functions.numbers import mean
from tallyhouse.operators.catalog.trees import with_category_name

GRID_ATTRIBUTES = {
    "color": "text",
    "material": "text",
    "warranty_months": "number",
    "waterproof": "boolean",
}


def product_view(products: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return active products with the columns used in product listings."""
    return with_category_name(products.filter(is_active_product()), nodes).select(
        "product_id",
        "sku",
        "name",
        "description",
        "brand",
        "category_id",
        "category_name",
        "list_price",
    )


def category_statistics(view: DataFrame) -> DataFrame:
    """Compute the product count and price statistics for each category in the product view."""
    return view.groupBy("category_id", "category_name").agg(
        count("*").alias("product_count"),
        mean("list_price").alias("avg_price"),
        F.min("list_price").alias("min_price"),
        F.max("list_price").alias("max_price"),
    )


def attribute_values(code: str, value_type: str) -> Column:
    """Return an array of a product's values for an attribute code; ``value_type`` is text, number or boolean."""
    return F.filter("attributes", lambda attribute: attribute["code"] == code)[
        f"value_{value_type}"
    ]


def flatten_attributes(products: DataFrame, attributes: Mapping[str, str]) -> DataFrame:
    """Pivot the attributes of non-deleted products into columns, taking the maximum value for duplicate codes."""
    columns = (
        array_max(attribute_values(code, value_type)).alias(code)
        for code, value_type in attributes.items()
    )
    return products.filter(not_deleted()).select("product_id", *columns)


def expand_variants(products: DataFrame) -> DataFrame:
    """Explode non-deleted products into one row per option combination, each with a variant SKU."""
    distinct_choices = transform(
        "variant_options",
        lambda option: array_distinct(array_compact(option["choices"])),
    )
    options = coalesce(
        F.filter(distinct_choices, lambda choices: size(choices) > 0), array()
    )
    midpoint = floor(size("options") / 2).cast("int")
    # Explode each half of the options separately to avoid building the full Cartesian product in a single row.
    variants = (
        products.filter(not_deleted())
        .select("product_id", "sku", options.alias("options"))
        .withColumn(
            "front", explode(_option_combinations(F.slice("options", 1, midpoint)))
        )
        .withColumn(
            "back",
            explode(
                _option_combinations(F.slice("options", midpoint + 1, midpoint + 1))
            ),
        )
        .withColumn("choices", concat("front", "back"))
    )
    variant_sku = concat_ws(
        "-", "sku", transform("choices", lambda choice: upper(choice))
    )
    return variants.select("product_id", "choices", variant_sku.alias("variant_sku"))


def _option_combinations(options: Column) -> Column:
    def extend_combinations(acc: Column, choices: Column) -> Column:
        return flatten(
            transform(
                acc,
                lambda prefix: transform(choices, lambda c: array_append(prefix, c)),
            )
        )

    return aggregate(
        options, array(array()).cast("array<array<string>>"), extend_combinations
    )
