"""Sessionize each customer's events into visits using an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date, when

from tallyhouse.functions.columns import first_match, null_as_false, all_not_null
from tallyhouse.functions.events import has_event_type
from tallyhouse.functions.numbers import money_total
from tallyhouse.functions.times import MINUTE, floor_time
from tallyhouse.plans.frames import materialize, overall, union_all
from tallyhouse.sources.store import KeyedTable, Store
from tallyhouse.streaming.runner import deduplicate_across_batches

IDLE_GAP = 30 * MINUTE
_VISIT_KEYS = ["customer_id", "started_at"]


def select_customer_events(events: DataFrame) -> DataFrame:
    """Select the events that have a customer id, keeping the columns needed for sessionization."""
    return events.filter(all_not_null("customer_id")).select(
        "event_id",
        "customer_id",
        "event_time",
        "event_type",
        "amount",
        to_date("event_time").alias("day"),
    )


def to_single_event_visits(events: DataFrame) -> DataFrame:
    """Convert each deduplicated event to a single-event visit."""
    outcome_conditions = {
        "converted": has_event_type("purchase"),
        "abandoned": has_event_type("add_to_cart", "checkout_started"),
    }
    outcome = first_match(outcome_conditions, "browsed")
    return events.select(
        "customer_id",
        col("event_time").alias("started_at"),
        col("event_time").alias("ended_at"),
        lit(1).alias("events"),
        when(has_event_type("purchase"), col("amount")).alias("revenue"),
        outcome.alias("outcome"),
    )


def merge_visits(visits: DataFrame, gap: timedelta = IDLE_GAP) -> DataFrame:
    """Merge each customer's visits that overlap or are at most ``gap`` apart. Also works on batch tables."""

    def aggregate_visits(df: DataFrame, group_key: Column) -> DataFrame:
        outcome_conditions = {
            name: F.max(col("outcome") == name) for name in ("converted", "abandoned")
        }
        return (
            df.groupBy("customer_id", group_key.alias("group"))
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("events").alias("events"),
                money_total("revenue").alias("revenue"),
                first_match(outcome_conditions, "browsed").alias("outcome"),
            )
            .drop("group")
        )

    # Visits that start in the same gap-sized time bucket always merge, so pre-aggregate them before sorting.
    bucketed = aggregate_visits(visits, floor_time("started_at", gap))
    # Each customer now has at most one row per bucket, so the time range bounds the size of each window partition.
    customer_window = Window.partitionBy("customer_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bucketed.withColumn(
        "opens", ~null_as_false(col("started_at") <= previous_end + gap)
    )
    return aggregate_visits(
        flagged.withColumn("visit", count_if("opens").over(customer_window)),
        col("visit"),
    )


def update(events: DataFrame, store: Store, token: str) -> None:
    """Merge a micro-batch's new events with their customers' stored visits, and upsert the visits that changed.

    A late event may move a visit's start or merge two visits; the superseded visits are soft-deleted as ``withdrawn``.
    """
    new_events = deduplicate_across_batches(
        events, store, "visit_events_seen", token, ["event_id"]
    )
    table = _table(store)
    if not table.exists():
        table.upsert(
            merge_visits(to_single_event_visits(new_events)).withColumn(
                "withdrawn", lit(False)
            ),
            token,
        )
        return
    is_merge_candidate = col("ended_at") >= overall(
        new_events, F.min("event_time") - IDLE_GAP
    )
    stored = materialize(
        _exclude_withdrawn(
            table.read_matching(new_events.select("customer_id"), is_merge_candidate)
        )
    )
    merged = materialize(
        merge_visits(union_all([stored, to_single_event_visits(new_events)]))
    )
    changed = merged.join(stored, merged.columns, "left_anti").withColumn(
        "withdrawn", lit(False)
    )
    superseded = stored.join(merged, _VISIT_KEYS, "left_anti").withColumn(
        "withdrawn", lit(True)
    )
    table.upsert(changed.unionByName(superseded), token)


def read_visits(store: Store) -> DataFrame:
    """Read all current visits, including those still open."""
    return _exclude_withdrawn(_table(store).read())


def _exclude_withdrawn(visits: DataFrame) -> DataFrame:
    return visits.filter(~col("withdrawn")).drop("withdrawn")


def _table(store: Store) -> KeyedTable:
    return store.keyed_table("visits", _VISIT_KEYS, lookup_by="ended_at")
