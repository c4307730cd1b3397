"""Loyalty tiers, order points and account balances."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, make_ym_interval, when

from tallyhouse.functions.columns import first_match, lookup, all_not_null
from tallyhouse.functions.commerce import line_revenue, not_deleted
from tallyhouse.functions.events import deduplicate_events, has_status, has_topic
from tallyhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    exact,
    floor_div,
    safe_divide,
    total,
)
from tallyhouse.functions.times import DAY, MICROSECOND, in_time_range, years_before
from tallyhouse.operators.common import with_product
from tallyhouse.plans.frames import overall
from tallyhouse.plans.lookback import sum_covering_intervals

# Loyalty programme rules: annual spend thresholds per tier, points multipliers and the points validity period.
TIER_SPEND_THRESHOLDS = {
    "Platinum": 50_000_000,
    "Gold": 15_000_000,
    "Silver": 5_000_000,
}
BASE_TIER = "Bronze"
TIER_MULTIPLIERS = {"Platinum": "2", "Gold": "1.5", "Silver": "1.2"}
CATEGORY_MULTIPLIERS = {"electronics": "2", "fashion": "1.5", "books": "1.2"}
SPEND_PER_POINT = 1_000
VALID_MONTHS = 24
SOURCES = ("purchase", "campaign", "referral")


def tier(spend_col: str) -> Column:
    """Map annual spend to a loyalty tier."""
    return first_match(
        {
            name: col(spend_col) >= threshold
            for name, threshold in TIER_SPEND_THRESHOLDS.items()
        },
        BASE_TIER,
    )


def compute_order_points(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute points per completed order, weighted by category and by the customer's tier just before completion."""
    completed_orders = orders.filter(all_not_null("customer_id", "completed_at"))
    effective_from = col("completed_at") + MICROSECOND
    spend_intervals = completed_orders.select(
        "customer_id",
        effective_from.alias("starts"),
        (effective_from + 365 * DAY).alias("ends"),
        col("total_amount").alias("prior_spend"),
    )
    awards = completed_orders.select("order_id", "customer_id", "completed_at")
    weighted_revenue = (
        with_product(lines, products, "product_type")
        .groupBy("order_id")
        .agg(
            F.sum(
                line_revenue()
                * _lookup_multiplier("product_type", CATEGORY_MULTIPLIERS)
            ).alias("weighted")
        )
    )
    points = floor_div(
        col("weighted") * _lookup_multiplier("tier", TIER_MULTIPLIERS), SPEND_PER_POINT
    )
    return (
        sum_covering_intervals(
            awards, spend_intervals, ["customer_id"], "completed_at", ["prior_spend"]
        )
        .withColumns(
            {
                "prior_spend": col("prior_spend").cast(MONEY_TOTAL_TYPE),
                "tier": tier("prior_spend"),
            }
        )
        .join(weighted_revenue, "order_id", "left")
        .withColumn("points", greatest(points, lit(0)))
        .drop("weighted")
    )


def expiry_timestamp(earned_at_col: str) -> Column:
    """Return the expiry time ``VALID_MONTHS`` later, keeping the time of day and clamping to the month's last day."""
    return col(earned_at_col) + make_ym_interval(months=lit(VALID_MONTHS))


def build_ledger_entries(awards: DataFrame) -> DataFrame:
    """Build a ledger entry with an expiry timestamp for each award."""
    entries = awards.select(
        "order_id", "customer_id", "points", col("completed_at").alias("earned_at")
    )
    return entries.withColumn("expires_at", expiry_timestamp("earned_at"))


def compute_balances(
    events: DataFrame, shoppers: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each shopper's balance as points earned minus points redeemed, excluding expired transactions."""
    quantity = col("quantity").cast("long")
    due_at = col("due_at")
    change = when(
        due_at.isNull() | (due_at > as_of),
        lookup("status", {"earn": quantity, "redeem": -quantity}),
    )
    return (
        deduplicate_events(
            events.filter(has_topic("points")), "customer_id", change.alias("change")
        )
        .groupBy("customer_id")
        .agg(count("*").alias("transactions"), total("change").alias("balance"))
        .join(shoppers, "customer_id", "left_semi")
    )


def member_tiers(shoppers: DataFrame, orders: DataFrame, as_of: datetime) -> DataFrame:
    """Assign each member a tier based on orders completed in the year before ``as_of``."""
    recent_orders = orders.filter(
        in_time_range("completed_at", years_before(as_of, 1), as_of)
    )
    annual_spend = recent_orders.groupBy("customer_id").agg(
        F.sum("total_amount").alias("spend")
    )
    members = shoppers.filter(not_deleted()).join(annual_spend, "customer_id", "left")
    return members.select("customer_id", tier("spend").alias("tier"))


def build_tier_report(tiers: DataFrame, events: DataFrame) -> DataFrame:
    """Report member counts, points earned by source and points redeemed per tier."""
    conditions = {"earned": has_status("earn"), "redeemed": has_status("redeem")}
    conditions |= {
        f"from_{source}": has_status("earn") & (col("reason") == source)
        for source in SOURCES
    }
    points = (
        deduplicate_events(
            events.filter(has_topic("points")),
            "customer_id",
            "status",
            "reason",
            "quantity",
        )
        .groupBy("customer_id")
        .agg(
            *(
                F.sum(when(condition, col("quantity"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    report = (
        tiers.join(points, "customer_id", "left")
        .groupBy("tier")
        .agg(
            count("*").alias("members"),
            *(total(name).alias(name) for name in conditions),
        )
    )
    return report.select(
        "tier",
        "members",
        safe_divide("members", overall(tiers, count("*"))).alias("share"),
        *conditions,
        safe_divide("redeemed", "earned").alias("redemption_rate"),
    )


def _lookup_multiplier(column: str, multipliers: dict[str, str]) -> Column:
    return lookup(
        column,
        {name: exact(multiplier) for name, multiplier in multipliers.items()},
        exact(1),
    )
