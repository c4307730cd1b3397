"""Customer support SLA and satisfaction metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from tallyhouse.functions.columns import or_unknown, all_not_null
from tallyhouse.functions.events import (
    first_event,
    first_event_time,
    has_status,
    last_event,
    has_topic,
)
from tallyhouse.functions.numbers import share
from tallyhouse.functions.times import HOUR, MINUTE, elapsed, truncate_to_month

RESPONSE_TARGET_MINUTES = 2
RESOLUTION_TARGET_HOURS = 24
MIN_SATISFIED_RATING = 4


def compute_support_metrics(events: DataFrame) -> DataFrame:
    """Compute response and resolution times, first-contact resolution and satisfaction per month and channel."""
    reply_id = when(has_status("replied"), col("event_id"))
    tickets = (
        events.filter(has_topic("ticket"))
        .groupBy("entity_key")
        .agg(
            first_event("method", where=has_status("opened")).alias("opening"),
            first_event_time(has_status("replied")).alias("replied_at"),
            first_event_time(has_status("resolved")).alias("resolved_at"),
            F.min(reply_id).eqNullSafe(F.max(reply_id)).alias("one_reply_at_most"),
            last_event(
                "quantity", where=has_status("rated") & all_not_null("quantity")
            )["quantity"].alias("score"),
        )
    )
    response_minutes = elapsed("opening.event_time", "replied_at", MINUTE)
    resolution_hours = elapsed("opening.event_time", "resolved_at", HOUR)
    group_keys = truncate_to_month("opening.event_time").alias("month"), or_unknown(
        "opening.method"
    ).alias("channel")
    return (
        tickets.filter(all_not_null("opening"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("tickets"),
            avg(response_minutes).alias("avg_response_minutes"),
            avg(resolution_hours).alias("avg_resolution_hours"),
            share(response_minutes < RESPONSE_TARGET_MINUTES).alias(
                "fast_response_rate"
            ),
            share(resolution_hours < RESOLUTION_TARGET_HOURS).alias(
                "fast_resolution_rate"
            ),
            share("one_reply_at_most", among=all_not_null("resolved_at")).alias(
                "first_contact_rate"
            ),
            share(
                col("score") >= MIN_SATISFIED_RATING, among=all_not_null("score")
            ).alias("satisfaction"),
        )
    )
