"""Visitor behaviour jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.times import DAY, SNAPSHOT
from tallyhouse.operators.behaviour import activity, carts, funnels, journeys, rollups
from tallyhouse.plans.frames import materialize
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store


def purchase_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report drop-off across the six steps from landing to purchase. Writes ``purchase_funnel``, partitioned by day."""
    shop = Shop(spark, data_dir)
    report = materialize(
        funnels.ordered_funnel(shop.storefront, shop.shoppers, shop.products)
    )
    Store(spark, output_dir).table("purchase_funnel", partition_by=["day"]).replace(
        report
    )
    return report


def funnel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions that reach each shopping stage, in any order."""
    return funnels.stage_reach(Shop(spark, data_dir).storefront)


def checkout_dropoff_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily abandoned checkouts by error cause."""
    return funnels.dropoff_causes(Shop(spark, data_dir).storefront)


def purchase_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the event sequences that end in a purchase. Writes every customer's ordered ``touchpoints``."""
    touchpoints = journeys.touchpoints(Shop(spark, data_dir).storefront)
    return journeys.paths_to_purchase(
        Store(spark, output_dir).publish("touchpoints", touchpoints)
    )


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to traffic sources using three attribution models."""
    return journeys.attribute_revenue(Shop(spark, data_dir).storefront)


def cart_abandonment(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT
) -> DataFrame:
    """Report the daily count and value of abandoned carts."""
    return carts.summarize_abandonment(Shop(spark, data_dir).storefront, as_of)


def cart_merge_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
    strategy: str = "sum",
) -> DataFrame:
    """Merge the last 30 days' open carts per customer and revalidate each item. Writes ``carts`` at current prices."""
    shop = Shop(spark, data_dir)
    items = carts.merge_open_carts(shop.storefront, as_of - 30 * DAY, strategy)
    revalidated_items = materialize(
        carts.revalidate_cart_items(items, shop.products, shop.inventory)
    )
    active_items = revalidated_items.filter(col("state") != "removed").drop(
        "cart_price"
    )
    Store(spark, output_dir).table("carts").replace(active_items)
    return revalidated_items


def session_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing session IDs for events from known customers, so that funnels can count them."""
    return journeys.impute_session_ids(Shop(spark, data_dir).storefront)


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the "recently viewed", "recent searches" and "recent orders" lists for each customer."""
    shop = Shop(spark, data_dir)
    return activity.get_recent_activity(shop.storefront, shop.orders)


def active_users_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``daily_user_sketches`` and use them to estimate daily, weekly and monthly active users."""
    sketches = activity.daily_user_sketches(Shop(spark, data_dir).storefront)
    return activity.rolling_active_users(
        Store(spark, output_dir).publish("daily_user_sketches", sketches)
    )


def metric_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backfill_before: datetime | None = SNAPSHOT - 7 * DAY,
) -> DataFrame:
    """Refresh and return ``hourly_metrics`` and ``daily_metrics``.

    Events received before ``backfill_before`` are loaded and committed first, followed by the remaining events.
    """
    events = Shop(spark, data_dir).storefront
    store = Store(spark, output_dir)
    if backfill_before:
        rollups.refresh_rollups(events, store, backfill_before)
    rollups.refresh_rollups(events, store)
    return rollups.read_rollup_metrics(store)
