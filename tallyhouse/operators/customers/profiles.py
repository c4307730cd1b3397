"""Customer purchase profiles and guest order linking."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    lit,
    lower,
    sort_array,
    struct,
    trim,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.commerce import not_deleted
from tallyhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_total,
    or_zero,
    safe_divide,
)
from tallyhouse.functions.times import DAY
from tallyhouse.operators.common import join_order_lines, placed_orders
from tallyhouse.plans.frames import prepare_skew_join_lookup
from tallyhouse.plans.ranking import top_per_key

FREQUENT_ORDERS = 5
RECENT_DAYS = 30
PREFERRED_CATEGORIES = 3


def compute_order_history(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Compute order counts, spend and recency for each customer with an order before ``as_of``."""
    return (
        placed_orders(orders, end=as_of)
        .filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            money_total("total_amount").alias("total_spent"),
            safe_divide(F.sum("total_amount"), count("*")).alias("avg_order_value"),
            F.max("created_at").alias("last_order_at"),
            datediff(lit(as_of), F.max("created_at")).alias("idle_days"),
            count_if(col("created_at") >= as_of - RECENT_DAYS * DAY).alias(
                "recent_orders"
            ),
        )
    )


def with_order_history(
    shoppers: DataFrame, orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the ``compute_order_history`` columns, with zero counts and spend for shoppers who have no orders."""
    joined = shoppers.join(compute_order_history(orders, as_of), "customer_id", "left")
    return joined.fillna(0, ["orders", "recent_orders"]).withColumn(
        "total_spent", or_zero("total_spent").cast(MONEY_TOTAL_TYPE)
    )


def build_purchase_profiles(
    shoppers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return each non-deleted shopper's order history, frequent-buyer flag and top categories by spend."""
    category_spend = (
        join_order_lines(
            placed_orders(orders, end=as_of).filter(all_not_null("customer_id")),
            lines,
            "customer_id",
        )
        .join(
            products.filter(all_not_null("category_id")).select(
                "product_id", "category_id"
            ),
            "product_id",
        )
        .groupBy("customer_id", "category_id")
        .agg(F.sum("total_price").alias("spend"))
    )
    top_categories = top_per_key(
        category_spend,
        ["customer_id"],
        [desc("spend"), "category_id"],
        PREFERRED_CATEGORIES,
    )
    ranked_ids = sort_array(collect_list(struct("position", "category_id")))[
        "category_id"
    ]
    return (
        with_order_history(
            shoppers.filter(not_deleted()).select("customer_id"), orders, as_of
        )
        .withColumn("frequent", col("recent_orders") >= FREQUENT_ORDERS)
        .join(
            top_categories.groupBy("customer_id").agg(
                ranked_ids.alias("preferred_categories")
            ),
            "customer_id",
            "left",
        )
        .withColumn("preferred_categories", coalesce("preferred_categories", array()))
    )


def link_guest_orders(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Match each guest order to accounts by normalized email, returning the match count and the oldest account's ID."""
    accounts_by_email = (
        shoppers.filter(not_deleted())
        .groupBy(lower(trim("email")).alias("address"))
        .agg(
            count("*").alias("matches"),
            F.min(struct("created_at", "customer_id")).alias("oldest"),
        )
        .filter(col("address") != "")
    )
    guest_orders = orders.filter(col("customer_id").isNull())
    return (
        guest_orders.select("order_id", lower(trim("contact_email")).alias("address"))
        .join(prepare_skew_join_lookup(accounts_by_email), "address", "left")
        .select("order_id", or_zero("matches").alias("matches"), "oldest.customer_id")
    )
