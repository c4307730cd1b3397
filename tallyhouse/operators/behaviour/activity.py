"""Active user metrics and recent customer activity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    sequence,
    to_date,
    trim,
    when,
)

from tallyhouse.functions.events import has_event_type
from tallyhouse.functions.times import in_time_range
from tallyhouse.plans.ranking import top_per_key

ACTIVITY_SPANS = {"dau": 1, "wau": 7, "mau": 30}

# 2^15 registers: at most 32 KiB per day and a standard error of 0.6%.
SKETCH_BITS = 15


def get_recent_activity(
    events: DataFrame, orders: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each customer's most recent distinct viewed products, searches and orders, up to ``limit`` of each."""
    is_view = has_event_type("product_view")
    browsing_activity = events.filter(has_event_type("product_view", "search")).select(
        "customer_id",
        when(is_view, "viewed").otherwise("searched").alias("kind"),
        when(is_view, col("product_id").cast("string"))
        .otherwise(lower(trim("search_text")))
        .alias("entry"),
        col("event_time").alias("time"),
    )
    order_activity = orders.select(
        "customer_id",
        lit("ordered").alias("kind"),
        col("order_number").alias("entry"),
        col("created_at").alias("time"),
    )
    entries = (
        browsing_activity.unionByName(order_activity)
        .filter(col("customer_id").isNotNull() & (col("entry") != ""))
        .groupBy("customer_id", "kind", "entry")
        .agg(F.max("time").alias("last_at"))
    )
    latest = top_per_key(
        entries, ["customer_id", "kind"], [desc("last_at"), "entry"], limit
    )
    return latest.select("customer_id", "kind", "position", "entry", "last_at")


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of active customers per day."""
    customer_events = events.filter(col("customer_id").isNotNull())
    return customer_events.groupBy(to_date("event_time").alias("day")).agg(
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch")
    )


def estimate_distinct_users(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Return one row with the estimated distinct ``users`` from ``start`` (inclusive) to ``end`` (exclusive)."""
    user_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.filter(in_time_range("day", start, end)).agg(
        user_count.alias("users")
    )


def rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users for every day from the first sketch to the last."""
    exploded_sketches = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(ACTIVITY_SPANS.values()) - 1)))
    )
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < window_days, col("sketch")))
        ).alias(name)
        for name, window_days in ACTIVITY_SPANS.items()
    )
    rolling_counts = exploded_sketches.groupBy(date_add("day", "age").alias("day")).agg(
        *estimates
    )
    date_spine = sketches.agg(
        explode(sequence(F.min("day"), F.max("day"))).alias("day")
    )
    return date_spine.join(rolling_counts, "day", "left").fillna(0)
