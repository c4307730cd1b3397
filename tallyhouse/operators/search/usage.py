"""Search analytics: volume, click-through, conversion and trends."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    to_date,
    when,
)

from tallyhouse.functions.columns import explode_rows, all_not_null
from tallyhouse.functions.events import deduplicate_events, has_event_type
from tallyhouse.functions.numbers import share, total
from tallyhouse.functions.text import typed_phrase
from tallyhouse.functions.times import DAY, elapsed, in_time_range
from tallyhouse.plans.frames import (
    prepare_skew_join_lookup,
    with_columns_evaluated_once,
)
from tallyhouse.plans.ranking import top_per_key

TREND_WINDOW_DAYS = (1, 7, 30)


def compute_search_metrics(events: DataFrame) -> DataFrame:
    """Compute search volume, zero-result counts, latency, click-through rate and conversion rate per day and phrase."""
    columns = (
        "event_time",
        "session_id",
        "customer_id",
        "search_text",
        "result_count",
        "latency_ms",
    )
    clicks = (
        events.filter(has_event_type("search_click"))
        .select(col("search_event_id").alias("event_id"))
        .distinct()
    )
    purchases = (
        events.filter(has_event_type("purchase"))
        .groupBy("session_id")
        .agg(F.max("event_time").alias("bought_at"))
    )
    return (
        _with_phrase(
            deduplicate_events(events.filter(has_event_type("search")), *columns)
        )
        .join(clicks.withColumn("clicked", lit(True)), "event_id", "left")
        .join(prepare_skew_join_lookup(purchases), "session_id", "left")
        .groupBy(to_date("event_time").alias("day"), "phrase")
        .agg(
            count("*").alias("searches"),
            count_distinct("customer_id").alias("users"),
            count_if(col("result_count") == 0).alias("zero_results"),
            avg("result_count").alias("avg_results"),
            avg("latency_ms").alias("avg_latency_ms"),
            share(all_not_null("clicked")).alias("click_rate"),
            share(
                all_not_null("clicked") & (col("bought_at") > col("event_time"))
            ).alias("conversion_rate"),
        )
    )


def compute_search_trends(
    events: DataFrame,
    as_of: datetime,
    window_sizes: Sequence[int] = TREND_WINDOW_DAYS,
    limit: int = 50,
) -> DataFrame:
    """For each window size in days, return the top phrases by search volume and by growth over the previous window."""
    recent_searches = events.filter(
        has_event_type("search")
        & in_time_range("event_time", as_of - 2 * max(window_sizes) * DAY, as_of)
    )
    days_ago = col("days_ago")
    window_days = col("span_days")
    daily = recent_searches.groupBy(
        "search_text", ceil(elapsed("event_time", lit(as_of), DAY)).alias("days_ago")
    )
    counts = (
        _with_phrase(daily.agg(count_distinct("event_id").alias("count")))
        .withColumn("span_days", explode(lit(list(window_sizes))))
        .groupBy("span_days", "phrase")
        .agg(
            total(when(days_ago <= window_days, col("count"))).alias("searches"),
            total(
                when(days_ago.between(window_days + 1, 2 * window_days), col("count"))
            ).alias("earlier"),
        )
        .filter(col("searches") > 0)
        .withColumn("trend", col("searches") / (col("earlier") + 1))
    )
    rankings = explode_rows(
        {"ranking": "popular", "lead": 0.0},
        {"ranking": "trending", "lead": col("trend")},
    )
    order = [desc("lead"), desc("searches"), "phrase"]
    ranked = top_per_key(
        counts.select("*", rankings), ["span_days", "ranking"], order, limit
    )
    return ranked.select(
        "span_days", "ranking", "position", "phrase", "searches", "earlier", "trend"
    )


def _with_phrase(searches: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        searches, phrase=typed_phrase("search_text")
    ).filter(col("phrase") != "")
