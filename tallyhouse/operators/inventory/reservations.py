"""Stock reservations, which expire unless the order is paid in time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, make_dt_interval, to_date, when

from tallyhouse.functions.columns import lookup, or_unknown, all_not_null
from tallyhouse.functions.events import first_event, has_status, has_topic
from tallyhouse.functions.numbers import share, total

# Minutes that stock stays reserved, by payment method.
TTL_MINUTES = {
    "bank_transfer": 30,
    "e_wallet": 30,
    "credit_card": 60,
    "installment": 120,
}
DEFAULT_TTL_MINUTES = 15


def reservations(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return each reservation made before ``as_of`` with its ``deadline`` and ``outcome``."""
    lifecycles = (
        events.filter(has_topic("reservation") & (col("event_time") < as_of))
        .groupBy("entity_key")
        .agg(
            first_event(
                "inventory_id", "quantity", "method", where=has_status("active")
            ).alias("start"),
            first_event("status", where=has_status("fulfilled", "cancelled")).alias(
                "close"
            ),
        )
    )
    ttl_minutes = lookup("start.method", TTL_MINUTES, DEFAULT_TTL_MINUTES)
    deadline = col("start.event_time") + make_dt_interval(mins=ttl_minutes)
    outcome = (
        when(col("close.event_time") < deadline, col("close.status"))
        .when(deadline <= as_of, "expired")
        .otherwise("live")
    )
    return lifecycles.filter(all_not_null("start")).select(
        "entity_key", "start.*", deadline.alias("deadline"), outcome.alias("outcome")
    )


def live_reserved(events: DataFrame, as_of: datetime) -> DataFrame:
    """Sum the units per batch held by reservations that are still active at ``as_of``."""
    active_reservations = reservations(events, as_of).filter(col("outcome") == "live")
    return active_reservations.groupBy("inventory_id").agg(
        total("quantity").alias("live_reserved")
    )


def build_outcome_report(outcomes: DataFrame) -> DataFrame:
    """Count reservations by outcome per day and payment method, with conversion and expiry rates."""
    conditions = {
        outcome: col("outcome") == outcome
        for outcome in ("fulfilled", "cancelled", "expired", "live")
    }
    return outcomes.groupBy(
        to_date("event_time").alias("day"), or_unknown("method").alias("method")
    ).agg(
        count("*").alias("reservations"),
        *(
            count_if(condition).alias(outcome)
            for outcome, condition in conditions.items()
        ),
        total(when(conditions["expired"], col("quantity"))).alias("expired_units"),
        share(conditions["fulfilled"]).alias("conversion_rate"),
        share(conditions["expired"]).alias("expiry_rate"),
    )
