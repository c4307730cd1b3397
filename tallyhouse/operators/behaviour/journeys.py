"""Customer sessionization, conversion paths and traffic source attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.columns import (
    null_as_false,
    explode_rows,
    or_unknown,
    all_not_null,
)
from tallyhouse.functions.events import (
    EVENT_ORDER,
    deduplicate_events,
    first_event,
    has_event_type,
)
from tallyhouse.functions.numbers import money_total, or_zero
from tallyhouse.functions.times import DAY, MINUTE
from tallyhouse.plans.frames import semi_join, materialize, union_all
from tallyhouse.plans.lookback import sum_covering_intervals
from tallyhouse.plans.ordered import last_non_null, previous, running_count, scan
from tallyhouse.plans.ranking import top_per_key

ATTRIBUTION_MODELS = ("first", "last", "linear")
_WINDOW_OPENS, _TOUCH, _WINDOW_CLOSES = 0, 1, 2


def impute_session_ids(events: DataFrame, gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Return an imputed ``session_id`` for each customer event that lacks one.

    The customer's previous session ID is forward-filled unless inactivity exceeds ``gap``. In that case, a new ID is
    generated from the first event after the gap and flagged as ``derived``.
    """
    customer_events = events.filter(all_not_null("customer_id"))
    affected_events = semi_join(
        customer_events,
        customer_events.filter(~all_not_null("session_id")).select("customer_id"),
    )
    deduplicated = deduplicate_events(
        affected_events, "customer_id", "event_time", "session_id"
    )
    exceeds_gap = ~null_as_false(col("event_time") <= col("time_before") + gap)
    session_id = coalesce("session_id", concat(lit("derived-"), "event_id")).alias(
        "session_id"
    )
    session = when(
        all_not_null("session_id") | exceeds_gap,
        struct(session_id, (~all_not_null("session_id")).alias("derived")),
    )
    lag_columns = {"time_before": previous("event_time")}
    forward_filled = scan(
        deduplicated,
        ["customer_id"],
        EVENT_ORDER,
        lag_columns,
        session=last_non_null(session),
    )
    return forward_filled.filter(~all_not_null("session_id")).select(
        "event_id", "customer_id", "session.*"
    )


def touchpoints(events: DataFrame) -> DataFrame:
    """Return each customer's events with their ``position`` (sequence number) and ``journey`` (prior purchase count).

    ``starts_run`` flags events whose type differs from that of the previous event.
    """
    customer_events = events.filter(
        col("customer_id").isNotNull() & ~has_event_type("exposure")
    )
    ordered = scan(
        deduplicate_events(
            customer_events, "customer_id", "event_time", "event_type", "amount"
        ),
        ["customer_id"],
        EVENT_ORDER,
        position=running_count(),
        journey=running_count(has_event_type("purchase"), inclusive=False),
        type_before=previous("event_type"),
    )
    return ordered.withColumn(
        "starts_run", ~col("type_before").eqNullSafe(col("event_type"))
    ).drop("type_before")


def paths_to_purchase(touchpoint_events: DataFrame, max_steps: int = 5) -> DataFrame:
    """Aggregate purchases by their last ``max_steps`` touchpoint types, collapsing consecutive duplicates."""
    journey_keys = ["customer_id", "journey"]
    purchases = (
        touchpoint_events.groupBy(*journey_keys)
        .agg(
            count_if(~has_event_type("purchase")).alias("touchpoints"),
            F.max(when(has_event_type("purchase"), or_zero("amount"))).alias("amount"),
        )
        .filter(col("amount").isNotNull())
    )
    run_starts = touchpoint_events.filter(
        col("starts_run") & ~has_event_type("purchase")
    )
    ordered_types = sort_array(collect_list(struct("position", "event_type")))[
        "event_type"
    ]
    paths = top_per_key(
        run_starts, journey_keys, [desc("position")], max_steps, "from_end"
    ).groupBy(*journey_keys)
    return (
        purchases.join(
            paths.agg(array_join(ordered_types, ">").alias("path")),
            journey_keys,
            "left",
        )
        .groupBy(coalesce("path", lit("")).alias("path"))
        .agg(
            count("*").alias("purchases"),
            count_distinct("customer_id").alias("customers"),
            money_total("amount").alias("revenue"),
            avg("touchpoints").alias("avg_touchpoints"),
        )
    )


def attribute_revenue(events: DataFrame, lookback: timedelta = 30 * DAY) -> DataFrame:
    """Attribute purchases and revenue to traffic sources using the first-touch, last-touch and linear models.

    A touch is the start of a customer's session. Touches are numbered per customer, so each purchase maps to a range
    of touch numbers, and each touch sums the credit from the ranges that contain it. This avoids joining purchases to
    touches. A purchase with no touches is attributed to its own traffic source.
    """
    purchases = deduplicate_events(
        events.filter(has_event_type("purchase")),
        "customer_id",
        "event_time",
        "traffic_source",
        "amount",
    )
    numbered = materialize(_number_touches(events, purchases, lookback))
    touch_ranges = (
        numbered.filter(col("kind") != _TOUCH)
        .groupBy("customer_id", "event_id", "traffic_source", "amount")
        .agg((F.min("number") + 1).alias("first"), F.max("number").alias("last"))
    )
    first, last = col("first"), col("last")
    credit_intervals = touch_ranges.filter(first <= last).select(
        "customer_id",
        explode_rows(
            _allocate_credit("first", first, first),
            _allocate_credit("last", last, last),
            _allocate_credit("linear", first, last),
        ),
    )
    exploded_models = explode(lit(list(ATTRIBUTION_MODELS))).alias("model")
    touches = numbered.filter(col("kind") == _TOUCH).select(
        "customer_id", "number", "traffic_source", exploded_models
    )
    credited_touches = sum_covering_intervals(
        touches,
        credit_intervals,
        ["customer_id", "model"],
        "number",
        ["purchases", "revenue"],
    )
    unmatched_purchases = touch_ranges.filter(first > last).select(
        "traffic_source",
        exploded_models,
        lit(1).alias("purchases"),
        or_zero("amount").alias("revenue"),
    )
    return (
        union_all([credited_touches.filter(col("purchases") > 0), unmatched_purchases])
        .groupBy("model", or_unknown("traffic_source").alias("source"))
        .agg(
            *(
                F.sum(metric).cast("double").alias(metric)
                for metric in ("purchases", "revenue")
            )
        )
    )


def _number_touches(
    events: DataFrame, purchases: DataFrame, lookback: timedelta
) -> DataFrame:
    """Union touches with each purchase's lookback window bounds and add a running touch count as ``number``."""
    touches = (
        events.filter(all_not_null("customer_id", "session_id"))
        .groupBy("customer_id", "session_id")
        .agg(first_event("traffic_source").alias("touch"))
        .select("customer_id", "touch.*", lit(_TOUCH).alias("kind"))
    )
    purchase_time = col("event_time")
    window_bounds = explode_rows(
        {"event_time": purchase_time - lookback, "kind": _WINDOW_OPENS},
        {"event_time": purchase_time, "kind": _WINDOW_CLOSES},
    )
    timeline = union_all(
        [
            touches,
            purchases.select(
                "customer_id", "event_id", "traffic_source", "amount", window_bounds
            ),
        ]
    )
    order_by = ["event_time", "kind", "event_id"]
    return scan(
        timeline, ["customer_id"], order_by, number=running_count(col("kind") == _TOUCH)
    )


def _allocate_credit(
    model: str, first_touch: Column, last_touch: Column
) -> dict[str, object]:
    """Split credit equally across a range of touches, using decimals so it cancels exactly at the end of the range."""
    touch_count = last_touch - first_touch + 1
    return {
        "model": model,
        "starts": first_touch,
        "ends": last_touch + 1,
        "purchases": (1 / touch_count).cast("decimal(19,18)"),
        "revenue": (or_zero("amount") / touch_count).cast("decimal(27,11)"),
    }
