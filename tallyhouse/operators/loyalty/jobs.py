"""Loyalty jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.times import SNAPSHOT
from tallyhouse.operators.loyalty import bonuses, earning, expiry
from tallyhouse.plans.frames import materialize
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store


def points_earning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the points earned by each completed order. Appends new awards to ``points_awards``."""
    shop = Shop(spark, data_dir)
    awards = materialize(
        earning.compute_order_points(shop.orders, shop.lines, shop.products)
    )
    Store(spark, output_dir).table("points_awards").append_new(
        earning.build_ledger_entries(awards), ["order_id"]
    )
    return awards.drop("completed_at")


def signup_bonuses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the welcome and referral bonuses earned by members. Appends new awards to ``bonus_awards``."""
    shop = Shop(spark, data_dir)
    awards = materialize(
        bonuses.compute_earned_bonuses(shop.shoppers, shop.referrals, shop.orders)
    )
    Store(spark, output_dir).table("bonus_awards").append_new(
        awards, bonuses.BONUS_KEYS
    )
    return awards


def points_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
) -> DataFrame:
    """Recompute balances from points transactions and upsert them into ``loyalty_accounts``."""
    shop = Shop(spark, data_dir)
    balances = materialize(earning.compute_balances(shop.service, shop.shoppers, as_of))
    Store(spark, output_dir).keyed_table("loyalty_accounts", ["customer_id"]).upsert(
        balances
    )
    return balances


def points_expiry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
) -> DataFrame:
    """Expire unspent points. Appends newly expired lots to ``points_expiries`` and writes ``expiry_warnings``."""
    store = Store(spark, output_dir)
    history = materialize(expiry.transactions(Shop(spark, data_dir).service, as_of))
    lots = expiry.with_remaining_points(expiry.settle_lots(history), as_of)
    expired_lots = lots.filter(col("has_expired") & (col("remainder") > 0))
    store.table("points_expiries").append_new(
        expired_lots.select("event_id", "customer_id", "due_at", "remainder"),
        ["event_id"],
    )
    accounts = materialize(expiry.accounts(history, lots))
    warnings = accounts.filter(col("expiring_soon") > 0).select(
        "customer_id", "expiring_soon"
    )
    store.table("expiry_warnings").replace(warnings)
    return accounts


def loyalty_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
) -> DataFrame:
    """Report points earned and redeemed per tier. Writes ``member_tiers``."""
    shop = Shop(spark, data_dir)
    tiers = Store(spark, output_dir).publish(
        "member_tiers", earning.member_tiers(shop.shoppers, shop.orders, as_of)
    )
    return earning.build_tier_report(tiers, shop.service)
