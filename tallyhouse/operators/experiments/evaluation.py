"""Significance tests and guardrail checks of experiment variants against the control."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_trunc,
    datediff,
    lit,
    nullif,
    sqrt,
    when,
)

from tallyhouse.functions.columns import first_match, all_not_null
from tallyhouse.functions.events import deduplicate_events, has_event_type
from tallyhouse.functions.numbers import safe_divide, share, total
from tallyhouse.operators.experiments.assignment import get_exposed_sessions

CONTROL_VARIANT = "A"

# A winner requires 95% confidence, two full weeks and a minimum sample size. No winner after four weeks is inconclusive.
CRITICAL_Z_SCORE = 1.96
MIN_RUNTIME_DAYS = 14
MAX_RUNTIME_DAYS = 28
MIN_SESSIONS = 10_000

# Guardrail thresholds: the maximum degradation allowed relative to the control within one hour.
MAX_ERROR_FACTOR = 2
MAX_ADDED_LATENCY_MS = 200
MAX_ADDED_PAYMENT_FAILURE_POINTS = 1


def evaluate_experiments(
    events: DataFrame, min_sessions: int = MIN_SESSIONS
) -> DataFrame:
    """Compute conversion and secondary metrics per variant, with a pooled two-proportion z-test and a verdict."""
    purchase_amount = when(has_event_type("purchase"), col("amount"))
    session_events = deduplicate_events(
        events.filter(all_not_null("session_id")), "session_id", "event_type", "amount"
    )
    sessions = session_events.groupBy("session_id").agg(
        F.max(has_event_type("purchase")).alias("converted"),
        F.max(has_event_type("error")).alias("failed"),
        (count_if(~has_event_type("exposure")) <= 1).alias("bounced"),
        F.sum(purchase_amount).alias("revenue"),
        F.count(purchase_amount).alias("paid_orders"),
    )
    variants = (
        get_exposed_sessions(events)
        .join(sessions, "session_id")
        .groupBy("experiment", "variant")
        .agg(
            F.count("*").alias("sessions"),
            share("converted").alias("conversion_rate"),
            share("failed").alias("error_rate"),
            share("bounced").alias("bounce_rate"),
            safe_divide(F.sum("revenue"), F.sum("paid_orders")).alias(
                "avg_order_value"
            ),
            count_if("converted").alias("conversions"),
            F.min("first_exposed").alias("first_exposed"),
            F.max("last_exposed").alias("last_exposed"),
        )
    )

    window = Window.partitionBy("experiment")
    variant_size = col("sessions")
    control_size = _control_value("sessions")
    pooled_rate = (col("conversions") + _control_value("conversions")) / (
        variant_size + control_size
    )
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / variant_size + 1 / control_size)
    )
    z = when(
        ~_is_control(),
        safe_divide(
            col("conversion_rate") - _control_value("conversion_rate"), standard_error
        ),
    )
    runtime_days = (
        datediff(
            F.max("last_exposed").over(window), F.min("first_exposed").over(window)
        )
        + 1
    )
    has_enough_data = (
        (runtime_days >= MIN_RUNTIME_DAYS)
        & (variant_size >= min_sessions)
        & (control_size >= min_sessions)
    )
    verdict = first_match(
        {
            "control": _is_control(),
            "winner_declared": (F.abs(z) > CRITICAL_Z_SCORE) & has_enough_data,
            "inconclusive": runtime_days > MAX_RUNTIME_DAYS,
        },
        "running",
    )
    results = variants.withColumns(
        {"z": z, "runtime_days": runtime_days, "verdict": verdict}
    )
    return results.drop("conversions", "first_exposed", "last_exposed")


def evaluate_guardrails(events: DataFrame) -> DataFrame:
    """Check each variant's hourly errors, payment failures and latency, and recommend stop, pause or continue."""
    hourly_metrics = _compute_hourly_health(events)

    def cross_multiply(variant_col: str, control_col: str) -> Column:
        """Multiply a variant count by a control count, so rates can be compared exactly without division."""
        return col(variant_col).cast("decimal(15,0)") * _control_value(
            control_col, "hour_start"
        ).cast("decimal(15,0)")

    error_breach = cross_multiply(
        "errors", "events"
    ) > MAX_ERROR_FACTOR * cross_multiply("events", "errors")
    latency_breach = (
        col("p95_ms").cast("long") - _control_value("p95_ms", "hour_start")
        > MAX_ADDED_LATENCY_MS
    )
    failure_delta_numerator = cross_multiply("failures", "payments") - cross_multiply(
        "payments", "failures"
    )
    failure_delta_denominator = nullif(cross_multiply("payments", "payments"), lit(0))
    action = first_match(
        {
            "control": _is_control(),
            "stop": error_breach | latency_breach,
            "pause": 100 * failure_delta_numerator
            > MAX_ADDED_PAYMENT_FAILURE_POINTS * failure_delta_denominator,
        },
        "continue",
    )
    return hourly_metrics.select(
        "experiment",
        "variant",
        "hour_start",
        safe_divide("errors", "events").alias("error_rate"),
        safe_divide("failures", "payments").alias("payment_failure_rate"),
        "p95_ms",
        action.alias("action"),
    )


def _compute_hourly_health(events: DataFrame) -> DataFrame:
    """Compute hourly event counts and exact p95 latency per variant, using a histogram of integer milliseconds."""
    group_keys = ["experiment", "variant", "hour_start"]
    hour = date_trunc("hour", "event_time").alias("hour_start")
    counts = {
        "events": F.count("*"),
        "errors": count_if(has_event_type("error")),
        "payments": count_if(has_event_type("payment_initiated")),
        "failures": count_if(has_event_type("payment_failed")),
        "timed": F.count("latency_ms"),
    }
    sums = [total(name).alias(name) for name in counts]
    # Pre-aggregate events before the join to reduce skew from hot sessions.
    histogram = (
        deduplicate_events(
            events.filter(all_not_null("session_id")),
            "session_id",
            "event_type",
            "latency_ms",
            hour,
        )
        .groupBy("session_id", "hour_start", "latency_ms")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(get_exposed_sessions(events), "session_id")
        .groupBy(*group_keys, "latency_ms")
        .agg(*sums)
    )
    window = Window.partitionBy(*group_keys)
    in_tail = 100 * F.sum("timed").over(window.orderBy("latency_ms")) >= 95 * F.sum(
        "timed"
    ).over(window)
    return (
        histogram.withColumn("tail_latency", when(in_tail, col("latency_ms")))
        .groupBy(*group_keys)
        .agg(F.min("tail_latency").alias("p95_ms"), *sums)
    )


def _is_control() -> Column:
    return col("variant") == CONTROL_VARIANT


def _control_value(column: str, *partition_cols: str) -> Column:
    return F.max(when(_is_control(), col(column))).over(
        Window.partitionBy("experiment", *partition_cols)
    )
