"""Messaging, banner, wishlist and support jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.engagement import banners, messages, support, wishlists
from tallyhouse.plans.frames import materialize
from tallyhouse.sources.shop import Shop


def message_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the eligible channels for each queued message."""
    shop = Shop(spark, data_dir)
    return messages.check_channel_eligibility(shop.service, shop.shoppers)


def notification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message delivery, open, click and conversion rates."""
    shop = Shop(spark, data_dir)
    return messages.build_delivery_report(shop.service, shop.orders)


def banner_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily views, clicks and purchases per banner, using a one-day attribution window."""
    shop = Shop(spark, data_dir)
    return banners.compute_engagement(shop.banners, shop.storefront)


def price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price drop alerts for each customer's wishlisted products."""
    shop = Shop(spark, data_dir)
    return wishlists.build_price_drop_alerts(
        wishlists.get_wishlist_entries(shop.storefront), shop.service
    ).drop("alerted_at")


def back_in_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build back-in-stock alerts for each customer's wishlisted products."""
    shop = Shop(spark, data_dir)
    return wishlists.build_restock_alerts(
        wishlists.get_wishlist_entries(shop.storefront), shop.service, shop.shoppers
    )


def wishlist_alert_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many price drop and back-in-stock alerts convert to a purchase of the product within a week."""
    shop = Shop(spark, data_dir)
    wishlist_entries = materialize(wishlists.get_wishlist_entries(shop.storefront))
    alerts = {
        "price_drop": wishlists.build_price_drop_alerts(wishlist_entries, shop.service),
        "back_in_stock": wishlists.build_restock_alerts(
            wishlist_entries, shop.service, shop.shoppers
        ),
    }
    return wishlists.compute_alert_conversion(alerts, shop.orders, shop.lines)


def support_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report support response times, resolution times and customer satisfaction."""
    return support.compute_support_metrics(Shop(spark, data_dir).service)
