"""Stock levels, reconciliation and valuation derived from the movement ledger."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.events import (
    EVENT_ORDER,
    deduplicate_events,
    first_event_time,
    has_status,
    last_event,
    has_topic,
)
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, divide_half_up, or_zero
from tallyhouse.operators.inventory.reservations import live_reserved
from tallyhouse.plans.frames import materialize
from tallyhouse.plans.ordered import key_total, running_sum, scan


def movements(events: DataFrame) -> DataFrame:
    """Return deduplicated stock receipts and issues with the signed quantity ``change``."""
    units = or_zero("quantity").cast("long")
    movement_events = events.filter(
        has_topic("stock", "in", "out") & all_not_null("inventory_id")
    )
    change = when(has_status("in"), units).otherwise(-units)
    return deduplicate_events(
        movement_events, "inventory_id", "event_time", change.alias("change")
    )


def compute_running_balances(events: DataFrame) -> DataFrame:
    """Return stock movements with a running ``balance`` per batch."""
    return scan(
        movements(events), ["inventory_id"], EVENT_ORDER, balance=running_sum("change")
    )


def rebuild_stock_levels(balances: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute each batch's final and lowest balance, when it first went negative, and the stored level's drift."""
    levels = balances.groupBy("inventory_id").agg(
        count("*").alias("movements"),
        F.sum("change").alias("balance"),
        F.min("balance").alias("lowest_balance"),
        first_event_time(col("balance") < 0).alias("first_negative_at"),
    )
    drift = col("quantity_available") - col("balance")
    return levels.join(inventory, "inventory_id", "left").select(
        *levels.columns, drift.alias("drift")
    )


def reconcile(inventory: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each batch's reserved quantity to active reservations, and its latest physical count to book stock."""
    past_events = events.filter(col("event_time") < as_of)
    latest_counts = (
        past_events.filter(has_topic("stock", "counted"))
        .groupBy("inventory_id")
        .agg(last_event("quantity").alias("count"))
    )
    latest_counts = materialize(latest_counts)
    book_stock = (
        movements(past_events)
        .join(latest_counts, "inventory_id")
        .filter(struct(*EVENT_ORDER) < col("count").dropFields("quantity"))
        .groupBy("inventory_id")
        .agg(F.sum("change").alias("book_stock"))
    )
    counted_units = when(all_not_null("count"), or_zero("count.quantity"))
    return (
        inventory.join(live_reserved(events, as_of), "inventory_id", "left")
        .join(latest_counts, "inventory_id", "left")
        .join(book_stock, "inventory_id", "left")
        .select(
            "inventory_id",
            or_zero("live_reserved").alias("live_reserved"),
            (col("quantity_reserved") - or_zero("live_reserved")).alias(
                "reserved_drift"
            ),
            counted_units.alias("counted"),
            (counted_units - or_zero("book_stock")).alias("count_difference"),
        )
    )


def compute_valuation(inventory: DataFrame, events: DataFrame) -> DataFrame:
    """Value the stock on hand from its receipts using FIFO, LIFO, weighted average cost and latest cost."""
    on_hand = inventory.filter(col("quantity_available") > 0).select(
        "inventory_id", "quantity_available"
    )
    quantity = col("quantity")
    unit_cost = col("amount")
    receipt_events = events.filter(
        has_topic("stock", "in")
        & (quantity > 0)
        & all_not_null("amount", "inventory_id")
    )
    receipts = deduplicate_events(
        receipt_events, "inventory_id", "event_time", "quantity", "amount"
    )
    cost_layers = scan(
        receipts,
        ["inventory_id"],
        EVENT_ORDER,
        through=running_sum(quantity),
        received=key_total(quantity),
    )
    valued_units = col("valued")
    total_received = col("received")
    cumulative_received = col("through")

    def sum_layer_values(preceding_units: Column) -> Column:
        return F.sum(
            least(quantity, greatest(valued_units - preceding_units, lit(0))).cast(
                "int"
            )
            * unit_cost
        )

    methods = {
        "fifo_value": sum_layer_values(total_received - cumulative_received),
        "lifo_value": sum_layer_values(cumulative_received - quantity),
        "average_value": divide_half_up(
            F.sum(quantity * unit_cost).cast("decimal(24,2)") * valued_units,
            total_received,
            2,
        ),
        "latest_value": F.max(when(cumulative_received == total_received, unit_cost))
        * valued_units,
    }
    valuations = (
        cost_layers.join(on_hand, "inventory_id")
        .withColumn("valued", least("quantity_available", total_received).cast("int"))
        .groupBy("inventory_id", "received", "valued")
        .agg(*(expr.alias(name) for name, expr in methods.items()))
    )
    return on_hand.join(valuations, "inventory_id", "left").select(
        "inventory_id",
        or_zero(valued_units).cast("long").alias("valued_units"),
        (col("quantity_available") - or_zero(valued_units))
        .cast("long")
        .alias("unvalued_units"),
        *(or_zero(name).cast(MONEY_TOTAL_TYPE).alias(name) for name in methods),
    )
