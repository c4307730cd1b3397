"""Match orders with the payments made within their payment window."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.columns import first_match, all_not_null
from tallyhouse.functions.events import first_event, has_topic
from tallyhouse.functions.times import DAY
from tallyhouse.plans.frames import prepare_skew_join_lookup, materialize
from tallyhouse.sources.store import KeyedTable, Store

PAYMENT_WINDOW = DAY


def select_placements_and_captures(events: DataFrame) -> DataFrame:
    """Select the order placement and payment capture events that have an order id."""
    is_relevant = (
        has_topic("order", "pending") | has_topic("payment", "captured")
    ) & all_not_null("order_id")
    return events.filter(is_relevant).select(
        "order_id", "topic", "event_time", "event_id", "method"
    )


def match(
    events: DataFrame, as_of: datetime, window: timedelta = PAYMENT_WINDOW
) -> DataFrame:
    """Return each order's first payment time within ``window`` and its ``outcome``: paid, expired, waiting or on_delivery."""
    placed_at = col("placed_at")
    orders = (
        events.filter(has_topic("order"))
        .groupBy("order_id")
        .agg(first_event("method").alias("first"))
    )
    orders = orders.select(
        "order_id", col("first.event_time").alias("placed_at"), "first.method"
    )
    payments = (
        events.filter(has_topic("payment"))
        .join(prepare_skew_join_lookup(orders), "order_id")
        .filter(col("event_time").between(placed_at, placed_at + window))
        .groupBy("order_id")
        .agg(F.min("event_time").alias("paid_at"))
    )
    outcome = first_match(
        {
            "on_delivery": col("method") == "cod",
            "paid": all_not_null("paid_at"),
            "expired": placed_at + window <= as_of,
        },
        "waiting",
    )
    matched = orders.join(payments, "order_id", "left")
    return matched.select("order_id", "placed_at", "paid_at", outcome.alias("outcome"))


def update(batch: DataFrame, store: Store, token: str, as_of: datetime) -> None:
    """Append a micro-batch to the event log and rematch its orders, so events can arrive out of order or arbitrarily late."""
    event_log = store.table("order_payment_events", lookup_by="order_id")
    event_log.append(batch.distinct(), token)
    order_events = materialize(
        event_log.read_matching(event_log.read_written(token).select("order_id"))
    )
    _table(store).upsert(match(order_events, as_of), token)


def expire_overdue(store: Store, as_of: datetime) -> None:
    """Expire waiting orders whose payment window has elapsed with no further events."""
    table = _table(store)
    if not table.exists():
        return
    is_overdue = (col("outcome") == "waiting") & (
        col("placed_at") <= as_of - PAYMENT_WINDOW
    )
    overdue_orders = materialize(
        table.read_matching(
            table.read_changes().filter(is_overdue).select("order_id")
        ).filter(is_overdue)
    )
    if not overdue_orders.isEmpty():
        table.upsert(overdue_orders.withColumn("outcome", lit("expired")))


def read_outcomes(store: Store) -> DataFrame:
    """Read the payment outcomes, excluding cash-on-delivery orders."""
    return _table(store).read().filter(col("outcome") != "on_delivery")


def _table(store: Store) -> KeyedTable:
    return store.keyed_table("payment_outcomes", ["order_id"], lookup_by="order_id")
