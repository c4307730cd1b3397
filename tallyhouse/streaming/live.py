"""Live sales totals and the number of visitors online."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_trunc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    to_date,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import explode_rows, all_not_null
from tallyhouse.functions.events import last_event, has_event_type
from tallyhouse.functions.numbers import money_total, safe_divide
from tallyhouse.functions.times import MINUTE
from tallyhouse.plans.frames import materialize
from tallyhouse.sources.store import KeyedTable, Store
from tallyhouse.streaming.runner import add_to_totals, deduplicate_across_batches

SALES_COLUMNS = ("event_id", "event_type", "event_time", "session_id", "amount")
ONLINE_COLUMNS = ("event_id", "event_time", "session_id", "page_url")
ONLINE_MINUTES = 5

# 2^13 HyperLogLog registers give a standard error of 1.2%.
SKETCH_BITS = 13


def update_sales(events: DataFrame, store: Store, token: str) -> None:
    """Add a micro-batch to the daily totals in ``live_sales``.

    Each event is exploded into one row per unit counted once a day: the event, its session and its buying session. These
    rows are deduplicated across batches, so only new ones increment the totals.
    """
    is_purchase = has_event_type("purchase")
    session_id = col("session_id")
    event_id = when(has_event_type("purchase", "page_view"), col("event_id"))
    metric_rows = explode_rows(
        {
            "kind": col("event_type"),
            "event_id": event_id,
            "session_id": None,
            "amount": when(is_purchase, col("amount")),
        },
        {"kind": "session", "event_id": None, "session_id": session_id, "amount": None},
        {
            "kind": "buyer",
            "event_id": None,
            "session_id": when(is_purchase, session_id),
            "amount": None,
        },
    )
    new_rows = deduplicate_across_batches(
        events.select(to_date("event_time").alias("day"), metric_rows),
        store,
        "live_sales_seen",
        token,
    )
    kind = col("kind")
    increments = new_rows.groupBy("day").agg(
        count_if(kind == "purchase").alias("orders"),
        money_total("amount").alias("gmv"),
        count_if(kind == "page_view").alias("page_views"),
        count_if((kind == "session") & all_not_null("session_id")).alias("sessions"),
        count_if((kind == "buyer") & all_not_null("session_id")).alias(
            "buying_sessions"
        ),
    )
    totals = add_to_totals(increments, store.table("live_sales_counts"), "day", token)
    report = totals.withColumn(
        "conversion_rate", safe_divide("buying_sessions", "sessions")
    ).drop("buying_sessions")
    store.table("live_sales").replace(report, token)


def aggregate_minute_activity(events: DataFrame) -> DataFrame:
    """Compute each minute's HLL sketch of sessions, last event time and last page. Duplicate events have no effect."""
    return (
        events.filter(all_not_null("session_id"))
        .groupBy(date_trunc("minute", "event_time").alias("minute"))
        .agg(
            hll_sketch_agg(xxhash64("session_id"), SKETCH_BITS).alias("sessions"),
            F.max("event_time").alias("last_seen_at"),
            last_event("page_url", where=all_not_null("page_url")).alias("last_view"),
        )
    )


def update_online(events: DataFrame, store: Store, token: str) -> None:
    """Merge a micro-batch into the per-minute aggregates and recompute the affected sliding windows."""
    minute_table = store.keyed_table("online_minutes", ["minute"], lookup_by="minute")
    activity = aggregate_minute_activity(events)
    if minute_table.exists():
        activity = materialize(activity)
        activity = (
            activity.unionByName(minute_table.read_matching(activity.select("minute")))
            .groupBy("minute")
            .agg(
                hll_union_agg("sessions").alias("sessions"),
                *(F.max(name).alias(name) for name in ("last_seen_at", "last_view")),
            )
        )
    minute_table.upsert(activity, token)
    updated_minutes = minute_table.read_written(token)

    def explode_minute_range(before: int, after: int) -> Column:
        return explode(
            sequence(
                col("minute") - before * MINUTE,
                col("minute") + after * MINUTE,
                lit(MINUTE),
            )
        )

    max_offset = ONLINE_MINUTES - 1
    window_start = explode_minute_range(max_offset, 0).alias("window_start")
    windows = (
        minute_table.read_matching(
            updated_minutes.select(
                explode_minute_range(max_offset, max_offset).alias("minute")
            )
        )
        .select("*", window_start)
        .join(
            updated_minutes.select(window_start).distinct(), "window_start", "left_semi"
        )
        .groupBy("window_start")
        .agg(
            hll_sketch_estimate(hll_union_agg("sessions")).alias("online"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.max("last_view")["page_url"].alias("last_page"),
        )
    )
    online_table(store).upsert(windows, token)


def online_table(store: Store) -> KeyedTable:
    """Return the output table of online visitor counts per sliding window."""
    return store.keyed_table("online_users", ["window_start"])
