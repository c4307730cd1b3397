"""Base table filters, joins and aggregations shared across business domains."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.functions.commerce import free_stock, is_cancelled
from tallyhouse.functions.events import has_status
from tallyhouse.functions.numbers import mean
from tallyhouse.functions.times import in_time_range


def placed_orders(
    orders: DataFrame, start: Column | date | None = None, end: date | None = None
) -> DataFrame:
    """Return non-cancelled orders created in ``[start, end)``. Both bounds are optional."""
    return orders.filter(~is_cancelled() & in_time_range("created_at", start, end))


def join_order_lines(
    orders: DataFrame, lines: DataFrame, *order_columns: Column | str
) -> DataFrame:
    """Inner join order lines to the given orders, adding ``order_columns``."""
    return lines.join(orders.select("order_id", *order_columns), "order_id")


def with_product(
    df: DataFrame, products: DataFrame, *product_columns: Column | str
) -> DataFrame:
    """Add ``product_columns`` with a left join; they are null for unknown products."""
    return df.join(
        products.select("product_id", *product_columns), "product_id", "left"
    )


def with_shopper(
    df: DataFrame, shoppers: DataFrame, *shopper_columns: Column | str
) -> DataFrame:
    """Add ``shopper_columns`` with a left join; they are null for guests and unknown customers."""
    return df.join(
        shoppers.select("customer_id", *shopper_columns), "customer_id", "left"
    )


def available_stock_by(inventory: DataFrame, *keys: str) -> DataFrame:
    """Sum the available ``stock`` across inventory batches, grouped by ``keys``."""
    return inventory.groupBy(*keys).agg(F.sum(free_stock()).alias("stock"))


def product_ratings(reviews: DataFrame) -> DataFrame:
    """Compute each product's ``review_count`` and mean ``rating`` from approved reviews."""
    approved = reviews.filter(has_status("approved"))
    return approved.groupBy("product_id").agg(
        count("*").alias("review_count"), mean("rating").alias("rating")
    )
