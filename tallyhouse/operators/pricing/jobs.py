"""Pricing and promotion jobs."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.columns import null_as_false
from tallyhouse.functions.times import HOUR, SNAPSHOT
from tallyhouse.operators.common import with_product, with_shopper
from tallyhouse.operators.pricing import checkout, coupons, history, prices, promotions
from tallyhouse.operators.pricing.offers import (
    DEFAULT_OFFERS,
    Offer,
    compute_offer_discounts,
)
from tallyhouse.plans.frames import materialize
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store


def line_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's expected total from the list prices and price rules effective at order time."""
    return _load_priced_lines(Shop(spark, data_dir)).select(
        "line_id", "price_id", "start_total", "final_total"
    )


def checkout_repricing(
    spark: SparkSession,
    data_dir: str,
    point_value: int = checkout.POINT_VALUE,
    redemption_hours: float = checkout.REDEMPTION_MATCH_WINDOW / HOUR,
) -> DataFrame:
    """Recompute each order's total, from list price through currency conversion, and report any overcharge.

    Each point is worth ``point_value`` VND. Redemptions without an order are matched to one within ``redemption_hours``.
    """
    shop = Shop(spark, data_dir)
    return checkout.reprice_orders(
        shop.orders,
        _load_priced_lines(shop),
        shop.shoppers,
        shop.rules,
        shop.service,
        point_value,
        redemption_hours * HOUR,
    )


def dynamic_prices(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT
) -> DataFrame:
    """Propose surge and clearance prices for active products."""
    shop = Shop(spark, data_dir)
    return prices.propose_prices(
        shop.products, shop.inventory, shop.orders, shop.lines, as_of
    )


def promotion_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which coupons apply to each order and compute their total discount."""
    shop = Shop(spark, data_dir)
    orders = with_shopper(shop.orders, shop.shoppers, "customer_group")
    return promotions.compute_discounts(
        orders, with_product(shop.lines, shop.products, "product_type"), shop.rules
    )


def promotion_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coupon uses that checkout should have rejected for exceeding a usage limit."""
    shop = Shop(spark, data_dir)
    return promotions.find_uses_over_limit(shop.orders, shop.rules)


def coupon_redemption(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    included_sellers: Sequence[str] = ("S-1",),
    excluded_skus: Sequence[str] = ("SKU-000001",),
    product_lists: DataFrame | None = None,
) -> DataFrame:
    """Grant or reject each entered coupon based on its conditions, product lists and usage limits.

    All rules include the products of ``included_sellers`` and exclude ``excluded_skus``; ``product_lists`` adds per-rule
    entries (see ``coupons.redeem``). Writes granted uses to ``coupon_usages`` and ``coupon_usage_counts``.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    is_excluded = null_as_false(col("sku").isin(*excluded_skus))
    rule_products = shop.products.filter(
        is_excluded | col("seller_code").isin(*included_sellers)
    ).select(
        lit(None).cast("long").alias("rule_id"),
        "product_id",
        is_excluded.alias("excluded"),
    )
    if product_lists is not None:
        rule_products = rule_products.unionByName(product_lists)
    orders = with_shopper(shop.orders, shop.shoppers, "customer_group")
    lines = with_product(shop.lines, shop.products, "product_type")
    uses = materialize(coupons.redeem(orders, lines, shop.rules, rule_products))
    granted_uses = store.publish(
        "coupon_usages", uses.filter(col("outcome") == coupons.GRANTED).drop("outcome")
    )
    store.table("coupon_usage_counts").replace(
        granted_uses.groupBy("rule_id").agg(count("*").alias("uses"))
    )
    return uses.drop("customer_id", "created_at")


def cart_offer_discounts(
    spark: SparkSession, data_dir: str, offers: Mapping[str, Offer] = DEFAULT_OFFERS
) -> DataFrame:
    """Compute the per-order discount for each of the tiered, highest-priced-item and buy-X-get-Y ``offers``."""
    shop = Shop(spark, data_dir)
    lines = shop.lines.join(shop.orders, "order_id", "left_semi")
    return compute_offer_discounts(
        with_product(lines, shop.products, "product_type"), offers
    )


def price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the effective price intervals, including every price change, and write them to ``price_history``."""
    return Store(spark, output_dir).publish(
        "price_history", history.build_price_intervals(Shop(spark, data_dir).prices)
    )


def campaign_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT
) -> DataFrame:
    """Report the cost and sales of each campaign."""
    shop = Shop(spark, data_dir)
    return promotions.compute_campaign_results(shop.orders, shop.rules, as_of)


def _load_priced_lines(shop: Shop) -> DataFrame:
    lines = prices.enrich_order_lines(
        shop.orders, shop.lines, shop.products, shop.shoppers
    )
    return prices.price_lines(lines, shop.prices, shop.rules)
