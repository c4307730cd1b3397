"""Sales comparison across the shop's own channels and external marketplaces."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.functions.columns import or_unknown
from tallyhouse.functions.commerce import is_cancelled
from tallyhouse.functions.numbers import money_total, safe_divide
from tallyhouse.functions.times import truncate_to_month
from tallyhouse.operators.pricing.currency import HOME_CURRENCY, to_home_currency
from tallyhouse.plans.ranking import latest_per_key


def combine_channel_orders(
    orders: DataFrame, reports: DataFrame, rules: DataFrame
) -> DataFrame:
    """Union non-cancelled shop and marketplace orders into one schema, with ``revenue`` in the home currency.

    Marketplace orders are deduplicated by keeping the latest record. Revenue is null if there is no exchange rate.
    """
    feed_records = reports.select(
        "feed", "ref", "record_id", "state", "created", "currency", "amount"
    )
    external_orders = latest_per_key(feed_records, ["feed", "ref"], ["record_id"]).drop(
        "record_id"
    )
    external_orders = external_orders.withColumnsRenamed(
        {"feed": "channel", "state": "status", "created": "created_at"}
    )
    shop_orders = orders.select(
        or_unknown("channel").alias("channel"),
        col("order_number").alias("ref"),
        "status",
        "created_at",
        lit(HOME_CURRENCY).alias("currency"),
        col("total_amount").alias("amount"),
        col("total_amount").alias("revenue"),
    )
    return shop_orders.unionByName(
        to_home_currency(external_orders, rules, "revenue")
    ).filter(~is_cancelled())


def build_channel_report(channel_orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by month and channel, with each channel's share of monthly revenue."""
    monthly = channel_orders.groupBy(
        truncate_to_month("created_at").alias("month"), "channel"
    ).agg(
        count("*").alias("orders"),
        count_if(col("revenue").isNull()).alias("unconverted"),
        money_total("revenue").alias("revenue"),
    )
    return monthly.withColumn(
        "share",
        safe_divide("revenue", F.sum("revenue").over(Window.partitionBy("month"))),
    )
