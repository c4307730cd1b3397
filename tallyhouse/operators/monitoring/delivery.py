"""Reliability and latency of event delivery between services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    count_if,
    date_trunc,
    greatest,
    percentile_approx,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.events import EVENT_ORDER, deduplicate_events, has_status
from tallyhouse.functions.numbers import or_zero, share
from tallyhouse.functions.times import MILLISECOND, elapsed
from tallyhouse.plans.frames import materialize
from tallyhouse.plans.ordered import (
    key_total,
    previous,
    equals_previous,
    running_count,
    running_max,
    scan,
)

DELAY_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Limits the rank error of an approximate percentile to 1/2,000 of the row count.
_PERCENTILE_ACCURACY = 2_000


def find_sequence_errors(events: DataFrame) -> DataFrame:
    """Return entities whose event sequences have gaps, duplicates or out-of-order arrivals."""
    entity_keys = ["topic", "entity_key"]
    seq_num = col("sequence_number")
    # Duplicates are adjacent in this sort order, so detecting them needs no extra shuffle. Using the input partition
    # ID as a tiebreaker lets a heavily duplicated event be split across tasks.
    arrival_order = ["received_at", "event_id", "sequence_number"]
    arrivals = events.filter(seq_num >= 1).select(
        *entity_keys, *arrival_order, spark_partition_id().alias("split")
    )
    scan_columns = {
        "is_copy": equals_previous(*arrival_order),
        "highest_before": running_max(seq_num, inclusive=False),
    }
    is_out_of_sequence = seq_num - 1 != or_zero(col("highest_before"))
    ordered = scan(
        arrivals,
        entity_keys,
        [*arrival_order, "split"],
        scan_columns,
        out_of_turn=key_total(is_out_of_sequence.cast("int")),
    )
    # Skip entities whose sequence numbers arrive consecutively from 1, since they have no errors to count.
    candidates = ordered.filter(col("out_of_turn") > 0)
    is_first_delivery = ~col("is_copy")
    error_counts = {
        "missing": F.max(seq_num) - count_distinct(seq_num),
        "redelivered": count_if("is_copy"),
        "republished": count_if(is_first_delivery) - count_distinct(seq_num),
        "out_of_order": count_if(is_first_delivery & (seq_num < col("highest_before"))),
    }
    summary = candidates.groupBy(*entity_keys).agg(
        F.max(seq_num).alias("highest"),
        *(count.alias(name) for name, count in error_counts.items()),
    )
    return summary.filter(greatest(*error_counts) > 0)


def compute_latency_metrics(events: DataFrame) -> DataFrame:
    """Compute throughput, redeliveries, failure rate and approximate latency percentiles per topic and day received."""
    arrivals = materialize(
        events.groupBy(
            "event_id",
            "topic",
            date_trunc("minute", "received_at").alias("minute"),
            has_status("failed").alias("failed"),
            elapsed("event_time", "received_at", MILLISECOND).alias("delay"),
        )
        .count()
        .withColumn("day", to_date("minute"))
        .drop("event_id")
    )
    minute_counts = arrivals.groupBy("topic", "day", "minute").count()
    peaks = minute_counts.groupBy("topic", "day").agg(
        F.max("count").alias("peak_per_minute")
    )
    daily_metrics = arrivals.groupBy("topic", "day").agg(
        F.count("*").alias("events"),
        (F.sum("count") - F.count("*")).alias("redeliveries"),
        share("failed").alias("failure_rate"),
        percentile_approx(
            "delay", list(DELAY_PERCENTILES.values()), _PERCENTILE_ACCURACY
        ).alias("delays"),
    )
    percentiles = (
        col("delays")[index].alias(name) for index, name in enumerate(DELAY_PERCENTILES)
    )
    return daily_metrics.join(peaks, ["topic", "day"]).select(
        "topic",
        "day",
        "events",
        "redeliveries",
        "peak_per_minute",
        "failure_rate",
        *percentiles,
    )


def summarize_traces(events: DataFrame) -> DataFrame:
    """Return each trace's service path, error count, duration and slowest step."""
    trace_events = deduplicate_events(
        events.filter(all_not_null("trace_id")),
        "trace_id",
        "event_time",
        "topic",
        "status",
    )
    steps = scan(
        trace_events,
        ["trace_id"],
        EVENT_ORDER,
        position=running_count(),
        time_before=previous("event_time"),
    )
    step = concat_ws(".", "topic", "status").alias("step")
    duration = elapsed("time_before", "event_time")
    slowest = F.max(
        when(
            duration.isNotNull(),
            struct(duration.alias("seconds"), -col("position"), step),
        )
    )
    return steps.groupBy("trace_id").agg(
        sort_array(collect_list(struct("position", step)))["step"].alias("path"),
        size(collect_set("topic")).cast("long").alias("topics"),
        count_if(has_status("failed")).alias("errors"),
        elapsed(F.min("event_time"), F.max("event_time")).alias("total_seconds"),
        slowest["step"].alias("slowest_step"),
        slowest["seconds"].alias("slowest_seconds"),
    )
