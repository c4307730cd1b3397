"""Hourly and daily rollup tables, refreshed incrementally to include late-arriving events."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_trunc,
    lit,
    to_date,
    when,
)

from tallyhouse.functions.events import deduplicate_events, has_event_type
from tallyhouse.functions.numbers import money_total
from tallyhouse.functions.times import DAY, midnight, in_time_range
from tallyhouse.plans.frames import materialize, union_all
from tallyhouse.sources.store import Store, Table

ROLLUP_TABLES = {"hour": "hourly_metrics", "day": "daily_metrics"}


def hourly_activity(events: DataFrame) -> DataFrame:
    """Aggregate events by hour, session and customer, the coarsest grain that preserves exact distinct counts."""
    hour = date_trunc("hour", "event_time").alias("hour")
    deduplicated = deduplicate_events(
        events, hour, "session_id", "customer_id", "event_type", "amount"
    )
    return deduplicated.groupBy("hour", "session_id", "customer_id").agg(
        F.count("*").alias("events"),
        count_if(has_event_type("page_view")).alias("page_views"),
        count_if(has_event_type("purchase")).alias("purchases"),
        F.sum(when(has_event_type("purchase"), col("amount"))).alias("revenue"),
    )


def period_metrics(activity: DataFrame, grain: str) -> DataFrame:
    """Aggregate events, sessions, users, page views, purchases and revenue by hour or day."""
    return activity.groupBy(
        lit(grain).alias("grain"), date_trunc(grain, "hour").alias("period_start")
    ).agg(
        F.sum("events").alias("events"),
        count_distinct("session_id").alias("sessions"),
        count_distinct("customer_id").alias("users"),
        F.sum("page_views").alias("page_views"),
        F.sum("purchases").alias("purchases"),
        money_total("revenue").alias("revenue"),
    )


def refresh_rollups(
    events: DataFrame, store: Store, received_before: datetime | None = None
) -> None:
    """Recompute date partitions whose source row count has grown since the last refresh, regardless of arrival time.

    Counting reads only the timestamp columns. The counts are saved after both tables are written, so an interrupted
    refresh is repeated on the next run.
    """
    progress = store.table("rollup_progress")
    processed_counts = dict(progress.read().collect()) if progress.exists() else {}
    received_events = events.filter(in_time_range("received_at", None, received_before))
    current_counts = received_events.groupBy(to_date("event_time")).count().collect()
    increased_counts = {
        day: count
        for day, count in current_counts
        if count > processed_counts.get(day, 0)
    }
    if progress.exists() and not increased_counts:
        return

    stale_dates = sorted(increased_counts)
    affected_events = received_events.filter(to_date("event_time").isin(stale_dates))
    if stale_dates:
        # Logically redundant, but a range predicate enables file skipping, which the date list does not.
        affected_events = affected_events.filter(
            in_time_range(
                "event_time", midnight(stale_dates[0]), midnight(stale_dates[-1]) + DAY
            )
        )
    activity = materialize(hourly_activity(affected_events))
    for grain in ROLLUP_TABLES:
        metrics = period_metrics(activity, grain).withColumn(
            "date", to_date("period_start")
        )
        _rollup_table(store, grain).replace_partitions(metrics)
    processed_counts |= increased_counts
    counts_table = pa.table(
        {
            "date": pa.array(processed_counts.keys(), pa.date32()),
            "rows": pa.array(processed_counts.values(), pa.int64()),
        }
    )
    progress.replace(store.spark.createDataFrame(counts_table).coalesce(1))


def read_rollup_metrics(store: Store) -> DataFrame:
    """Return the union of the hourly and daily rollup tables."""
    return union_all(
        _rollup_table(store, grain).read() for grain in ROLLUP_TABLES
    ).drop("date")


def _rollup_table(store: Store, grain: str) -> Table:
    return store.table(ROLLUP_TABLES[grain], partition_by=["date"])
