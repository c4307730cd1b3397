"""Detection of orders whose status lags behind their payment, shipment and return events."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from tallyhouse.functions.columns import null_as_false, explode_rows, all_not_null
from tallyhouse.functions.events import first_event_time, has_topic
from tallyhouse.functions.times import DAY, HOUR

COMPLETION_DELAY = 7 * DAY
CARRIER_UPDATE_TIMEOUT = HOUR


def find_due_actions(
    orders: DataFrame,
    events: DataFrame,
    as_of: datetime,
    completion_delay: timedelta = COMPLETION_DELAY,
) -> DataFrame:
    """Return one row per order and due ``action``, with the triggering timestamp in ``since``."""

    def has_order_status(*statuses: str) -> Column:
        return lower("status").isin(*statuses)

    is_completion_due = has_order_status("delivered") & (
        col("delivered_at") <= as_of - completion_delay
    )
    is_stale = ~all_not_null("arrived") & (
        col("updated_at") < as_of - CARRIER_UPDATE_TIMEOUT
    )
    # An action is due if its condition is true and its timestamp is not null.
    actions = {
        "hold": (is_completion_due & null_as_false("open_return"), "delivered_at"),
        "complete": (is_completion_due & ~null_as_false("open_return"), "delivered_at"),
        "mark_delivered": (has_order_status("shipped"), "arrived"),
        "poll_carrier": (has_order_status("shipped") & is_stale, "updated_at"),
        "capture": (
            has_order_status("shipped", "delivered", "completed")
            & ~all_not_null("captured"),
            "authorized",
        ),
        "refund": (
            has_order_status("cancelled") & ~all_not_null("refunded"),
            "captured",
        ),
        "recall": (has_order_status("cancelled"), "handed_over"),
    }
    action_rows = explode_rows(
        *(
            {"action": name, "due": is_due, "since": col(time_col)}
            for name, (is_due, time_col) in actions.items()
        )
    )
    orders_with_milestones = orders.join(
        _get_order_milestones(events.filter(col("event_time") < as_of)),
        "order_id",
        "left",
    )
    return (
        orders_with_milestones.select("order_id", action_rows)
        .filter(col("due") & all_not_null("since"))
        .drop("due")
    )


def _get_order_milestones(events: DataFrame) -> DataFrame:
    """Return each order's earliest timestamp per milestone and an ``open_return`` flag."""
    milestones = {
        "authorized": has_topic("payment", "authorized"),
        "captured": has_topic("payment", "captured"),
        "refunded": has_topic("payment", "refunded"),
        "handed_over": has_topic("shipment"),
        "arrived": has_topic("shipment", "delivered"),
    }
    is_closed = F.max(has_topic("return", "rejected", "completed")).alias("closed")
    has_open_return = F.max(all_not_null("return_key") & ~col("closed")).alias(
        "open_return"
    )
    return (
        events.filter(
            col("topic").isin("payment", "shipment", "return")
            & all_not_null("order_id")
        )
        .groupBy(
            "order_id", when(has_topic("return"), col("entity_key")).alias("return_key")
        )
        .agg(
            is_closed,
            *(
                first_event_time(condition).alias(name)
                for name, condition in milestones.items()
            )
        )
        .groupBy("order_id")
        .agg(has_open_return, *(F.min(name).alias(name) for name in milestones))
    )
