"""Storefront banner views, clicks and revenue attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, to_date

from tallyhouse.functions.columns import explode_rows, or_unknown, all_not_null
from tallyhouse.functions.events import EVENT_ORDER, deduplicate_events, has_event_type
from tallyhouse.functions.numbers import money_total, safe_divide, total
from tallyhouse.functions.times import DAY
from tallyhouse.plans.frames import union_all
from tallyhouse.plans.lookback import aggregate_as_of
from tallyhouse.plans.ordered import running_max

ATTRIBUTION_WINDOW = DAY
_BANNER_KEYS = ("banner_code", "placement", "variant")
_DAILY_KEYS = ("day", *_BANNER_KEYS)


def compute_engagement(
    banners: DataFrame, events: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Aggregate views, clicks and attributed purchases by day, banner, placement and variant."""
    normalized = banners.withColumns(
        {"day": to_date("event_time")}
        | {name: or_unknown(name) for name in _BANNER_KEYS}
    )
    action = col("action")
    interactions = deduplicate_events(
        normalized.filter(action.isin("view", "click")), *_DAILY_KEYS, action
    )
    attributed_clicks = get_attributed_clicks(
        normalized.filter(action == "click"), events, window
    )
    views = count_if(action == "view")
    clicks = count_if(action == "click")
    return (
        union_all([interactions, attributed_clicks])
        .groupBy(*_DAILY_KEYS)
        .agg(
            views.alias("views"),
            clicks.alias("clicks"),
            safe_divide(clicks, views).alias("click_rate"),
            total("purchases").alias("purchases"),
            money_total("revenue").alias("revenue"),
            safe_divide(count("purchases"), clicks).alias("conversion_rate"),
        )
    )


def get_attributed_clicks(
    clicks: DataFrame, events: DataFrame, window: timedelta
) -> DataFrame:
    """Return purchases and revenue per click, using last-click attribution by session or customer within ``window``."""

    def key_by_visitor(df: DataFrame) -> DataFrame:
        keys = explode_rows(
            *(
                {"by": key, "visitor": col(key).cast("string")}
                for key in ("session_id", "customer_id")
            )
        )
        return (
            df.select("*", keys)
            .filter(all_not_null("visitor"))
            .drop("session_id", "customer_id")
        )

    purchases = deduplicate_events(
        events.filter(has_event_type("purchase")),
        "event_time",
        "amount",
        "session_id",
        "customer_id",
    )
    click_events = clicks.select(
        "session_id",
        "customer_id",
        "event_time",
        struct(*EVENT_ORDER, *_DAILY_KEYS).alias("pressed"),
    )
    return (
        aggregate_as_of(
            *map(key_by_visitor, (purchases, click_events)),
            ["by", "visitor"],
            ["event_time"],
            click=running_max("pressed"),
        )
        .filter(col("click.event_time") >= col("event_time") - window)
        .groupBy("event_id", "amount")
        .agg(F.max("click").alias("click"))
        .groupBy("click")
        .agg(count("*").alias("purchases"), F.sum("amount").alias("revenue"))
        .select(*(f"click.{name}" for name in _DAILY_KEYS), "purchases", "revenue")
    )
