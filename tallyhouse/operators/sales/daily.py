"""Nightly summary of shop-wide metrics, with one row per day."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    to_date,
    when,
)

from tallyhouse.functions.commerce import is_cancelled
from tallyhouse.functions.events import deduplicate_events, has_event_type, has_topic
from tallyhouse.functions.numbers import money_total, total
from tallyhouse.functions.times import HOUR, elapsed, in_time_range
from tallyhouse.operators.common import join_order_lines
from tallyhouse.plans.frames import union_all


def compute_daily_metrics(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    storefront_events: DataFrame,
    service_events: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute daily order, shipping, sign-up, traffic and return metrics from ``start`` to ``end`` (exclusive).

    Each table is pre-aggregated by day, so the final aggregation only combines a few rows per day.
    """

    def filter_and_add_day(df: DataFrame, time_col: str) -> DataFrame:
        return df.filter(
            col(time_col).isNotNull() & in_time_range(time_col, start, end)
        ).withColumn("day", to_date(time_col))

    created_orders = filter_and_add_day(orders, "created_at")
    traffic_events = filter_and_add_day(storefront_events, "event_time")
    searches = deduplicate_events(
        traffic_events.filter(has_event_type("search")), "day", "result_count"
    )
    after_sales_events = filter_and_add_day(service_events, "event_time").filter(
        has_topic("return", "requested") | has_topic("payment", "refunded")
    )
    daily_aggregates = [
        created_orders.groupBy("day").agg(
            count("*").alias("orders"),
            count_if(is_cancelled()).alias("cancelled_orders"),
            F.sum(when(~is_cancelled(), col("total_amount"))).alias("revenue"),
            count_distinct(when(~is_cancelled(), col("customer_id"))).alias("buyers"),
        ),
        join_order_lines(created_orders.filter(~is_cancelled()), lines, "day")
        .groupBy("day")
        .agg(
            F.sum("quantity").alias("units"),
            count_distinct("product_id").alias("products_sold"),
        ),
        filter_and_add_day(orders, "shipped_at")
        .groupBy("day")
        .agg(
            count("*").alias("shipped_orders"),
            avg(elapsed("created_at", "shipped_at", HOUR)).alias("avg_ship_hours"),
        ),
        filter_and_add_day(customers, "created_at")
        .groupBy("day")
        .agg(count("*").alias("new_customers")),
        traffic_events.groupBy("day")
        .agg(count_distinct("session_id").alias("sessions"))
        .filter(col("sessions") > 0),
        searches.groupBy("day").agg(
            count("*").alias("searches"),
            count_if(col("result_count") == 0).alias("empty_searches"),
        ),
        deduplicate_events(after_sales_events, "day", "topic")
        .groupBy("day")
        .agg(
            count_if(has_topic("return")).alias("return_requests"),
            count_if(has_topic("payment")).alias("refunds"),
        ),
    ]
    unioned = union_all(daily_aggregates)
    agg_exprs = {name: total(name) for name in unioned.columns if name != "day"}
    agg_exprs |= {
        "revenue": money_total("revenue"),
        "avg_ship_hours": F.max("avg_ship_hours"),
    }
    return unioned.groupBy("day").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
