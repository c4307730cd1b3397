"""Shipping SLAs, carrier metrics, rate selection and order status history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    unix_micros,
    when,
)

from tallyhouse.functions.columns import (
    null_as_false,
    lookup,
    explode_rows,
    or_unknown,
    all_not_null,
)
from tallyhouse.functions.events import (
    first_event,
    first_event_time,
    has_status,
    has_topic,
)
from tallyhouse.functions.numbers import share
from tallyhouse.functions.times import HOUR, MICROSECOND, elapsed, truncate_to_month
from tallyhouse.operators.common import join_order_lines, placed_orders, with_product
from tallyhouse.plans.rules import (
    get_active_rules,
    matches_condition,
    in_bounds,
    join_rules,
)

# Maximum hours from order to shipment by shipping type, and the percentage of the SLA that triggers a seller warning.
SLA_HOURS = {"express": 2, "bulk": 48, "international": 72}
DEFAULT_SLA_HOURS = 24
SLA_WARNING_PERCENT = 80

DEFAULT_WEIGHT_GRAMS = 500

# An order can only transition to a higher level; the highest level is terminal.
STATUS_LEVELS = {
    "pending": 1,
    "confirmed": 2,
    "processing": 3,
    "shipped": 4,
    "delivered": 5,
    "completed": 6,
    "cancelled": 6,
    "refunded": 6,
}


def check_shipping_sla(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return each order's hours to shipment (or to ``as_of`` if unshipped) with ``breached`` and ``warned`` flags."""
    end_time = coalesce("shipped_at", lit(as_of))
    elapsed_us = unix_micros(end_time) - unix_micros("created_at")
    sla_us = lookup("shipping_type", SLA_HOURS, DEFAULT_SLA_HOURS) * lit(
        HOUR // MICROSECOND
    )
    return placed_orders(orders).select(
        "order_id",
        "created_at",
        "shipping_type",
        all_not_null("shipped_at").alias("shipped"),
        elapsed("created_at", end_time, HOUR).alias("hours"),
        (elapsed_us > sla_us).alias("breached"),
        (
            ~all_not_null("shipped_at")
            & elapsed_us.between(sla_us * SLA_WARNING_PERCENT / 100, sla_us)
        ).alias("warned"),
    )


def compute_service_levels(sla_results: DataFrame) -> DataFrame:
    """Compute fulfilment rate, average hours to ship and SLA compliance per month and shipping type."""
    is_shipped = col("shipped")
    return sla_results.groupBy(
        truncate_to_month("created_at").alias("month"),
        or_unknown("shipping_type").alias("shipping_type"),
    ).agg(
        count("*").alias("orders"),
        count_if(~is_shipped).alias("pending"),
        share(is_shipped).alias("fulfilment_rate"),
        avg(when(is_shipped, col("hours"))).alias("avg_hours"),
        count_if("breached").alias("breached"),
        count_if("warned").alias("warned"),
        share(~col("breached")).alias("compliance"),
    )


def compute_carrier_metrics(events: DataFrame) -> DataFrame:
    """Compute delivery success rates, on-time rate and average transit time per carrier and pickup month."""
    parcels = (
        events.filter(has_topic("shipment"))
        .groupBy("entity_key")
        .agg(
            first_event("provider", "due_at", where=has_status("picked_up")).alias(
                "pickup"
            ),
            first_event_time(has_status("delivered")).alias("delivered_at"),
            first_event_time(has_status("failed")).alias("failed_at"),
        )
    )
    delivered_at = col("delivered_at")
    due_at = col("pickup.due_at")
    group_keys = or_unknown("pickup.provider").alias("carrier"), truncate_to_month(
        "pickup.event_time"
    ).alias("month")
    return (
        parcels.filter(all_not_null("pickup"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("parcels"),
            share(delivered_at.isNotNull()).alias("success_rate"),
            share(
                delivered_at.isNotNull()
                & ~null_as_false(col("failed_at") < delivered_at)
            ).alias("first_attempt_rate"),
            avg((delivered_at <= due_at).cast("int")).alias("on_time_rate"),
            avg(elapsed("pickup.event_time", delivered_at, HOUR)).alias(
                "avg_transit_hours"
            ),
        )
    )


def select_best_rates(
    orders: DataFrame, lines: DataFrame, products: DataFrame, rules: DataFrame
) -> DataFrame:
    """Select the cheapest and the fastest rate card entries matching each order's destination and weight."""

    def matches_parcel(rule: Column) -> Column:
        in_zone = matches_condition(
            rule, "country", "ship_to.country"
        ) & matches_condition(rule, "province", "ship_to.province")
        return in_zone & in_bounds(rule, "grams")

    def min_rate_by(*sort_fields: str) -> Column:
        return F.min(
            struct(*(f"rule.{name}" for name in (*sort_fields, "rule_id", "code")))
        )

    grams = F.sum(
        col("quantity").cast("long")
        * coalesce("weight_grams", lit(DEFAULT_WEIGHT_GRAMS))
    )
    order_weights = (
        with_product(lines, products, "weight_grams")
        .groupBy("order_id")
        .agg(grams.alias("grams"))
    )
    parcels = join_order_lines(
        placed_orders(orders), order_weights, "created_at", "ship_to"
    )
    rate_cards = get_active_rules(rules, "shipping").filter(
        all_not_null("rule_value", "transit_days")
    )
    fields = [
        "rule_value",
        "transit_days",
        "rule_id",
        "code",
        "country",
        "province",
        "min_value",
        "max_value",
    ]
    best_rates = (
        join_rules(parcels, rate_cards, "created_at", fields, matches_parcel, "left")
        .groupBy("order_id", "grams")
        .agg(
            min_rate_by("rule_value", "transit_days").alias("cheapest"),
            min_rate_by("transit_days", "rule_value").alias("fastest"),
        )
    )
    rate_options = (
        {
            "goal": goal,
            "carrier": rate["code"],
            "fee": rate["rule_value"],
            "transit_days": rate["transit_days"],
        }
        for goal, rate in (("cheapest", col("cheapest")), ("fastest", col("fastest")))
    )
    selected_rates = best_rates.select("order_id", "grams", explode_rows(*rate_options))
    return selected_rates.select(
        "order_id", "goal", "grams", "carrier", "fee", "transit_days"
    )


def build_status_timeline(events: DataFrame) -> DataFrame:
    """Return each order's valid status transitions with the time spent in each status.

    Only the first event of a level can be valid, and only if it precedes all events of higher levels. Events can
    therefore be aggregated to one row per order and level before the window sort.
    """
    status_events = events.filter(
        has_topic("order", *STATUS_LEVELS) & all_not_null("order_id")
    )
    first_events = status_events.groupBy(
        "order_id", lookup("status", STATUS_LEVELS).alias("level")
    ).agg(first_event("status").alias("event"))
    level_window = Window.partitionBy("order_id").orderBy(desc("level"))
    event = col("event")
    next_event = col("successor")
    return (
        first_events.withColumn(
            "successor",
            F.min(event).over(level_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter(next_event.isNull() | (event < next_event))
        .select(
            "order_id",
            "event.status",
            event["event_time"].alias("entered_at"),
            elapsed(event["event_time"], next_event["event_time"]).alias(
                "seconds_in_status"
            ),
            next_event.isNull().alias("is_current"),
        )
    )
