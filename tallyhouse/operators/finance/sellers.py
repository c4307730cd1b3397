"""Seller performance scores and tiers."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_sub,
    datediff,
    lag,
    least,
    lit,
    pmod,
    to_date,
    unix_date,
    when,
)

from tallyhouse.functions.columns import first_match, lookup, all_not_null
from tallyhouse.functions.commerce import is_cancelled
from tallyhouse.functions.events import (
    first_event,
    first_event_time,
    has_status,
    has_topic,
)
from tallyhouse.functions.numbers import mean, share
from tallyhouse.functions.times import HOUR, elapsed
from tallyhouse.operators.returns.requests import SELLER_FAULT_REASONS
from tallyhouse.plans.ranking import latest_per_key

PERIOD_DAYS = 30
SHIPPING_HOURS = 24
INTERNATIONAL_SHIPPING_HOURS = 48
REPLY_HOURS = 24

# Metric name -> (weight, target). A metric contributes its full weight to the score when it meets its target.
MIN_TARGETS = {"replies": (15, 0.9), "on_time": (30, 0.95), "rating": (10, 4.5)}
MAX_TARGETS = {"wait": (10, 4), "cancels": (20, 0.03), "faults": (15, 0.05)}

TIERS_WORST_FIRST = ("suspended", "observation", "standard", "preferred", "star")
SUSPENSION_SCORE, SUSPENSION_PERIODS = 40, 3
_SELLER_PERIOD_KEYS = ["seller_code", "period_start"]


def compute_seller_metrics(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    events: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Compute each seller's service metrics per 30-day period with orders. Periods are anchored at ``as_of``."""
    anchor_date = as_of.date()
    ratings = (
        reviews.filter(has_status("approved"))
        .join(products.select("product_id", "seller_code"), "product_id")
        .groupBy("seller_code", _period_start("created_at", anchor_date))
        .agg(mean("rating").alias("rating"))
    )
    return (
        _compute_order_metrics(orders, lines, events, anchor_date)
        .join(ratings, _SELLER_PERIOD_KEYS, "left")
        .join(_compute_ticket_metrics(events, anchor_date), _SELLER_PERIOD_KEYS, "left")
    )


def score(metrics: DataFrame) -> DataFrame:
    """Add the weighted ``score`` out of 100 and the ``tier``. A null metric contributes its full weight."""
    attainments = [
        (weight, col(name) / target) for name, (weight, target) in MIN_TARGETS.items()
    ]
    attainments += [
        (weight, when(col(name) > 0, target / col(name)))
        for name, (weight, target) in MAX_TARGETS.items()
    ]
    seller_score = col("score")
    suspension_window = (
        Window.partitionBy("seller_code")
        .orderBy(unix_date("period_start"))
        .rangeBetween(-PERIOD_DAYS * (SUSPENSION_PERIODS - 1), 0)
    )
    tier = first_match(
        {
            "suspended": count_if(seller_score < SUSPENSION_SCORE).over(
                suspension_window
            )
            == SUSPENSION_PERIODS,
            "star": seller_score > 90,
            "preferred": seller_score >= 75,
            "standard": seller_score >= 60,
        },
        "observation",
    )
    weighted_score = sum(
        weight * least(attainment, lit(1.0)) for weight, attainment in attainments
    )
    return metrics.withColumn("score", F.round(weighted_score, 6)).withColumn(
        "tier", tier
    )


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest score and tier for each seller."""
    return latest_per_key(
        scores.select(*_SELLER_PERIOD_KEYS, "score", "tier"),
        ["seller_code"],
        ["period_start"],
    )


def find_downgrades(scores: DataFrame) -> DataFrame:
    """Return the periods in which a seller's tier was downgraded, including suspensions."""
    tier_ranks = {tier: rank for rank, tier in enumerate(TIERS_WORST_FIRST)}
    previous_tier = lag("tier").over(
        Window.partitionBy("seller_code").orderBy("period_start")
    )
    tier_history = scores.select(
        *_SELLER_PERIOD_KEYS, "score", "tier", previous_tier.alias("previous_tier")
    )
    return tier_history.filter(
        lookup("tier", tier_ranks) < lookup("previous_tier", tier_ranks)
    )


def _period_start(time_col: str, anchor_date: date) -> Column:
    day = to_date(time_col)
    return date_sub(day, pmod(datediff(day, lit(anchor_date)), PERIOD_DAYS)).alias(
        "period_start"
    )


def _compute_order_metrics(
    orders: DataFrame, lines: DataFrame, events: DataFrame, anchor_date: date
) -> DataFrame:
    seller_fault_returns = events.filter(
        has_topic("return") & col("reason").isin(*SELLER_FAULT_REASONS)
    )
    seller_fault_returns = seller_fault_returns.select(
        "seller_code", "order_id", lit(True).alias("faulty")
    ).distinct()
    sla_hours = lookup(
        "shipping_type", {"international": INTERNATIONAL_SHIPPING_HOURS}, SHIPPING_HOURS
    )
    return (
        lines.filter(all_not_null("seller_code"))
        .select("seller_code", "order_id")
        .distinct()
        .join(seller_fault_returns, ["seller_code", "order_id"], "left")
        .join(orders, "order_id")
        .groupBy("seller_code", _period_start("created_at", anchor_date))
        .agg(
            share(
                elapsed("created_at", "shipped_at", HOUR) <= sla_hours,
                among=all_not_null("shipped_at"),
            ).alias("on_time"),
            share(is_cancelled()).alias("cancels"),
            share("faulty").alias("faults"),
        )
    )


def _compute_ticket_metrics(events: DataFrame, anchor_date: date) -> DataFrame:
    tickets = (
        events.filter(has_topic("ticket", "opened", "replied"))
        .groupBy("entity_key")
        .agg(
            first_event("seller_code", where=has_status("opened")).alias("opening"),
            first_event_time(has_status("replied")).alias("replied_at"),
        )
    )
    response_hours = elapsed("opening.event_time", "replied_at", HOUR)
    return tickets.groupBy(
        "opening.seller_code", _period_start("opening.event_time", anchor_date)
    ).agg(
        share(response_hours <= REPLY_HOURS).alias("replies"),
        avg(response_hours).alias("wait"),
    )
