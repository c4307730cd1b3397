"""Welcome and referral bonus points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.columns import null_as_false, lookup
from tallyhouse.functions.commerce import not_deleted
from tallyhouse.operators.loyalty.earning import expiry_timestamp
from tallyhouse.plans.frames import union_all
from tallyhouse.plans.ranking import first_per_key

BONUS_POINTS = {"welcome": 500, "referral": 1_000}
BONUS_KEYS = ["bonus", "new_customer_id"]


def compute_earned_bonuses(
    shoppers: DataFrame, referrals: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per ``bonus`` type and new customer, with the member who receives the points."""
    members = shoppers.filter(not_deleted())
    welcome_bonuses = members.select(
        lit("welcome").alias("bonus"),
        col("customer_id").alias("new_customer_id"),
        "customer_id",
        col("created_at").alias("earned_at"),
    )
    referral_bonuses = _find_successful_referrals(shoppers, referrals, orders).join(
        members, "customer_id", "left_semi"
    )
    return union_all(
        [welcome_bonuses, referral_bonuses.withColumn("bonus", lit("referral"))]
    ).select(
        *BONUS_KEYS,
        "customer_id",
        "referral_id",
        lookup("bonus", BONUS_POINTS).cast("long").alias("points"),
        "earned_at",
        expiry_timestamp("earned_at").alias("due_at"),
    )


def _find_successful_referrals(
    shoppers: DataFrame, referrals: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each referee's earliest referral by another shopper, if it was valid at their first order completion."""
    eligible_referrals = (
        referrals.filter(col("referrer_id") != col("referee_id"))
        .withColumnsRenamed(
            {"referrer_id": "customer_id", "referee_id": "new_customer_id"}
        )
        .join(shoppers, "customer_id", "left_semi")
        .join(
            shoppers.select(col("customer_id").alias("new_customer_id")),
            "new_customer_id",
            "left_semi",
        )
    )
    first_purchases = orders.groupBy(col("customer_id").alias("new_customer_id")).agg(
        F.min("completed_at").alias("earned_at")
    )
    earned_at = col("earned_at")
    return (
        first_per_key(
            eligible_referrals, ["new_customer_id"], ["created_at", "referral_id"]
        )
        .join(first_purchases, "new_customer_id")
        .filter(
            (earned_at >= col("created_at"))
            & ~null_as_false(earned_at >= col("expires_at"))
        )
    )
