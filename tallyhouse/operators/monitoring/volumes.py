"""Event loss and traffic anomaly detection based on event counts over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    least,
    lit,
    sequence,
    stddev_samp,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

from tallyhouse.functions.columns import explode_rows
from tallyhouse.functions.events import deduplicate_events, has_event_type
from tallyhouse.functions.numbers import exact, floor_div, or_zero, safe_divide, total
from tallyhouse.functions.times import MICROSECOND, MINUTE, days
from tallyhouse.plans.reporting import fill_gaps

LOSS_HISTORY_DAYS = 7
LOSS_THRESHOLD = "0.8"

ANOMALY_WINDOW = 15 * MINUTE
_ROUNDING_TOLERANCE = 1e-12


def detect_daily_event_loss(storefront: DataFrame, service: DataFrame) -> DataFrame:
    """Count daily events per kind, flagging counts below ``LOSS_THRESHOLD`` times the mean of the preceding week."""

    def count_daily_events(events: DataFrame, source: str, kind_col: str) -> DataFrame:
        keys = (
            lit(source).alias("source"),
            col(kind_col).alias("event_kind"),
            to_date("event_time").alias("day"),
        )
        return events.groupBy(*keys).agg(count_distinct("event_id").alias("events"))

    counts = count_daily_events(storefront, "storefront", "event_type").unionByName(
        count_daily_events(service, "service", "topic")
    )
    last_day = F.max("day").over(Window.partitionBy("source"))
    series = fill_gaps(
        counts, ["source", "event_kind"], "day", days(1), through=last_day
    )
    trailing_week = (
        Window.partitionBy("source", "event_kind")
        .orderBy("day")
        .rowsBetween(-LOSS_HISTORY_DAYS, -1)
    )
    week_total = when(
        count("*").over(trailing_week) == LOSS_HISTORY_DAYS,
        F.sum("events").over(trailing_week),
    )
    results = series.withColumns(
        {
            "week_mean": week_total / LOSS_HISTORY_DAYS,
            "alert": col("events") * LOSS_HISTORY_DAYS
            < week_total * exact(LOSS_THRESHOLD),
        }
    )
    return results.filter(col("week_mean").isNotNull())


def detect_anomalies(
    events: DataFrame, lookback: int = 96, z_threshold: float = 3
) -> DataFrame:
    """Return the 15-minute buckets in which a metric's absolute z-score exceeds ``z_threshold``.

    The z-score is computed against the preceding ``lookback`` buckets.
    """
    bucket_micros = ANOMALY_WINDOW // MICROSECOND
    metrics = {
        "events": count("*"),
        "searches": count_if(has_event_type("search")),
        "errors": count_if(has_event_type("error")),
        "purchases": count_if(has_event_type("purchase")),
        "revenue": total(when(has_event_type("purchase"), col("amount"))),
    }
    bucket = floor_div(unix_micros("event_time"), bucket_micros).alias("slot")
    metric_values = (
        deduplicate_events(events, bucket, "event_type", "amount")
        .groupBy("slot")
        .agg(*(metric.cast("double").alias(name) for name, metric in metrics.items()))
        .select(
            "slot",
            explode_rows(
                *({"metric": name, "observed": col(name)} for name in metrics)
            ),
        )
    )
    metric_window = Window.partitionBy("metric").orderBy("slot")
    # Fill at most ``lookback`` empty buckets per gap. More would not change the result, and the cap keeps an outlier
    # timestamp from generating a huge number of rows.
    gap = least(
        or_zero(lead("slot").over(metric_window) - col("slot") - 1), lit(lookback)
    )
    series = (
        metric_values.withColumn("gap", gap)
        .withColumn("offset", explode(sequence(lit(0), "gap")))
        .withColumn("slot", col("slot") + col("offset"))
        .withColumn(
            "observed", when(col("offset") == 0, col("observed")).otherwise(0.0)
        )
    )
    baseline_window = metric_window.rowsBetween(-lookback, -1)
    rolling_stats = series.select(
        "metric",
        timestamp_micros(col("slot") * bucket_micros).alias("window_start"),
        "observed",
        avg("observed").over(baseline_window).alias("baseline"),
        when(
            count("*").over(baseline_window) == lookback,
            stddev_samp("observed").over(baseline_window),
        ).alias("deviation"),
    )
    z_score = safe_divide(col("observed") - col("baseline"), "deviation")
    return rolling_stats.withColumn("z", z_score).filter(
        F.abs("z") > z_threshold + _ROUNDING_TOLERANCE
    )
