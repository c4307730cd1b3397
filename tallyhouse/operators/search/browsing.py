"""Filters, facets and sorted listings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    asc,
    col,
    count,
    desc,
    desc_nulls_last,
    least,
    lit,
)

from tallyhouse.functions.columns import (
    all_of,
    first_match,
    explode_rows,
    or_unknown,
    all_not_null,
)
from tallyhouse.functions.commerce import is_active_product
from tallyhouse.functions.numbers import or_zero
from tallyhouse.operators.catalog.products import attribute_values
from tallyhouse.operators.common import product_ratings
from tallyhouse.plans.frames import materialize, union_all
from tallyhouse.plans.ranking import top_per_key

# Each facet range's label and lower bound, highest first. Price labels are in thousands.
PRICE_RANGES = {
    "2000+": 2_000_000,
    "1000-2000": 1_000_000,
    "500-1000": 500_000,
    "0-500": None,
}
RATING_RANGES = {"4-5": 4, "3-4": 3, "0-3": None}

_ATTRIBUTE_KINDS = {str: "text", bool: "boolean", int: "number", float: "number"}


@dataclass(frozen=True)
class ProductFilter:
    """Filter criteria for a product listing. Unset fields are ignored."""

    brands: Sequence[str] = ()
    categories: Sequence[int] = ()
    min_price: float | None = None
    max_price: float | None = None
    min_rating: float | None = None
    attributes: Mapping[str, str | float | bool] = field(default_factory=dict)
    in_stock: bool = False

    def condition(self) -> Column:
        """Build the predicate for a product joined with its rating and one warehouse offer.

        The same offer must satisfy both the price and stock criteria.
        """
        price = least("base_price", "sale_price")
        optional_filters = [
            (self.brands, col("brand").isin(list(self.brands))),
            (self.categories, col("category_id").isin(list(self.categories))),
            (self.min_price is not None, price >= self.min_price),
            (self.max_price is not None, price <= self.max_price),
            (self.min_rating is not None, col("rating") >= self.min_rating),
            (self.in_stock, col("stock") > 0),
        ]
        attribute_filters = (
            array_contains(attribute_values(code, _ATTRIBUTE_KINDS[type(value)]), value)
            for code, value in self.attributes.items()
        )
        return all_of(
            predicate for is_set, predicate in optional_filters if is_set
        ) & all_of(attribute_filters)


def filter_offers(
    products: DataFrame,
    offers: DataFrame,
    reviews: DataFrame,
    product_filter: ProductFilter,
) -> DataFrame:
    """Return warehouse offers for active products that match the filter, with product columns and rating."""
    rated_products = products.filter(is_active_product()).join(
        product_ratings(reviews), "product_id", "left"
    )
    return rated_products.join(offers, "product_id").filter(product_filter.condition())


def build_sale_listing(offers: DataFrame, page_size: int = 20) -> DataFrame:
    """Return the first page of discounted, in-stock products per warehouse and category in each of five sort orders."""
    sort_orders = {
        "price_asc": asc("sale_price"),
        "price_desc": desc("sale_price"),
        "newest": desc("created_at"),
        "rating": desc_nulls_last("rating"),
        "popularity": or_zero("review_count").desc(),
    }
    group_cols = ["warehouse_id", "category_id"]
    discounted = offers.filter(
        (col("stock") > 0)
        & (col("sale_price") < col("base_price"))
        & all_not_null("category_id")
    )
    discounted = materialize(
        discounted.select(
            *group_cols,
            "product_id",
            "sale_price",
            "created_at",
            "rating",
            "review_count",
        )
    )
    pages = union_all(
        top_per_key(
            discounted, group_cols, [sort_order, "product_id"], page_size
        ).withColumn("sort_by", lit(name))
        for name, sort_order in sort_orders.items()
    )
    return pages.select(*group_cols, "sort_by", "position", "product_id", "sale_price")


def count_facets(hits: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count each phrase's hits by category, brand, price range and rating range."""
    facet_exprs = {
        "category": col("category_id"),
        "brand": col("brand"),
        "price": _range_label("list_price", PRICE_RANGES),
        "rating": _range_label("rating", RATING_RANGES),
    }
    rated_products = products.join(product_ratings(reviews), "product_id", "left")
    exploded_facets = explode_rows(
        *(
            {"facet": name, "facet_value": or_unknown(expr)}
            for name, expr in facet_exprs.items()
        )
    )
    facet_hits = hits.join(rated_products, "product_id").select(
        "phrase", exploded_facets
    )
    return facet_hits.groupBy("phrase", "facet", "facet_value").agg(
        count("*").alias("hits")
    )


def _range_label(col_name: str, ranges: Mapping[str, int | None]) -> Column:
    return first_match(
        {
            label: all_not_null(col_name) if low is None else col(col_name) >= low
            for label, low in ranges.items()
        }
    )
