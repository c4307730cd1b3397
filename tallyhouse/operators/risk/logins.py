"""Brute-force and account takeover detection from login events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lead, least, lit, struct, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.events import EVENT_ORDER, deduplicate_events, has_event_type
from tallyhouse.functions.geo import distance_km
from tallyhouse.functions.times import HOUR, MINUTE, elapsed, floor_time
from tallyhouse.plans.frames import materialize, union_all
from tallyhouse.plans.lookback import sum_covering_intervals
from tallyhouse.plans.ordered import previous, scan

# Coordinates within this distance are treated as the same location.
SAME_PLACE_KM = 1


def detect_brute_force(
    events: DataFrame, lookback: timedelta = 15 * MINUTE, max_failures: int = 5
) -> DataFrame:
    """Return failed logins where an IP exceeds ``max_failures`` within ``lookback``, with the targeted account count."""
    failed_logins = events.filter(
        has_event_type("login_failed") & (col("ip_address") != "")
    )
    attempts = materialize(
        deduplicate_events(failed_logins, "ip_address", "event_time", "customer_id")
    )
    failure_intervals = attempts.select(
        "ip_address",
        col("event_time").alias("starts"),
        (col("event_time") + lookback).alias("ends"),
        lit(1).alias("failures"),
    )
    intervals = union_all(
        [failure_intervals, _get_targeted_intervals(attempts, lookback)]
    )
    rolling_counts = sum_covering_intervals(
        attempts.drop("customer_id"),
        intervals,
        ["ip_address"],
        "event_time",
        ["failures", "accounts"],
    )
    return rolling_counts.filter(col("failures") > max_failures)


def _get_targeted_intervals(attempts: DataFrame, lookback: timedelta) -> DataFrame:
    """Return non-overlapping intervals, per IP address and account, during which an attempt is within ``lookback``.

    Attempts are merged per tumbling window of length ``lookback``, so the time range bounds the number of intervals.
    """
    intervals = (
        attempts.filter(all_not_null("customer_id"))
        .groupBy("ip_address", "customer_id", floor_time("event_time", lookback))
        .agg(
            F.min("event_time").alias("starts"),
            (F.max("event_time") + lookback).alias("ends"),
        )
    )
    next_start = lead("starts").over(
        Window.partitionBy("ip_address", "customer_id").orderBy("starts")
    )
    return intervals.select(
        "ip_address",
        "starts",
        least("ends", next_start).alias("ends"),
        lit(1).alias("accounts"),
    )


def detect_impossible_travel(events: DataFrame, max_kmh: float = 900) -> DataFrame:
    """Return login attempts that imply travel faster than ``max_kmh`` since the customer's last successful login."""
    geolocated = events.filter(
        has_event_type("login", "login_failed")
        & all_not_null("customer_id", "latitude", "longitude")
    )
    attempts = deduplicate_events(
        geolocated, "customer_id", "event_type", "event_time", "latitude", "longitude"
    )
    attempt = struct("event_id", "event_time", "latitude", "longitude")
    with_last_login = scan(
        attempts,
        ["customer_id"],
        EVENT_ORDER,
        base=previous(when(has_event_type("login"), attempt)),
    )
    travel_metrics = with_last_login.select(
        "event_id",
        "customer_id",
        col("base.event_id").alias("previous_event_id"),
        distance_km(col("base"), attempt).alias("distance_km"),
        elapsed("base.event_time", "event_time", HOUR).alias("hours"),
    )
    distance = col("distance_km")
    return travel_metrics.filter(
        ~isnan(distance)
        & (distance > SAME_PLACE_KM)
        & (distance > max_kmh * col("hours"))
    )
