"""Seller earnings, payouts and bank reconciliation."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from tallyhouse.functions.columns import first_match, all_not_null
from tallyhouse.functions.commerce import line_revenue
from tallyhouse.functions.events import deduplicate_events, has_topic
from tallyhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    exact,
    money_total,
    or_zero,
    whole,
)
from tallyhouse.functions.times import DAY, truncate_to_period
from tallyhouse.operators.common import join_order_lines, with_product
from tallyhouse.plans.frames import prepare_skew_join_lookup, union_all
from tallyhouse.plans.ranking import first_per_key

DEFAULT_COMMISSION = "0.05"
PAYMENT_FEE = "0.02"
HOLD_PERIOD = 7 * DAY


def with_commission_rate(
    lines: DataFrame, products: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Add ``commission_rate`` from the product's direct category, falling back to the default rate."""
    rates = products.join(
        nodes.select(col("node_id").alias("category_id"), "commission_rate"),
        "category_id",
    )
    lines_with_rate = with_product(lines, rates, "commission_rate")
    return lines_with_rate.withColumn(
        "commission_rate", coalesce("commission_rate", exact(DEFAULT_COMMISSION))
    )


def compute_earnings(
    orders: DataFrame, lines: DataFrame, products: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compute the seller's ``net`` earnings per completed order line: revenue minus commission and payment fee."""
    completed_lines = join_order_lines(
        orders.filter(all_not_null("completed_at")),
        lines.filter(all_not_null("seller_code")),
        "completed_at",
    )
    net = whole(line_revenue() * (1 - exact(PAYMENT_FEE) - col("commission_rate")))
    return with_commission_rate(completed_lines, products, nodes).select(
        "line_id",
        "order_id",
        "seller_code",
        "completed_at",
        "total_price",
        net.alias("net"),
    )


def build_ledger(
    earnings: DataFrame,
    events: DataFrame,
    as_of: datetime,
    hold_period: timedelta = HOLD_PERIOD,
) -> DataFrame:
    """Add each line's ``state``: held during an open return, else matured after the hold period, else pending."""
    closed_returns = (
        events.filter(has_topic("return", "rejected", "completed"))
        .select("entity_key")
        .distinct()
    )
    requested_returns = (
        events.filter(has_topic("return", "requested"))
        .select("entity_key", "line_id")
        .distinct()
    )
    open_returns = requested_returns.join(
        prepare_skew_join_lookup(closed_returns), "entity_key", "left_anti"
    )
    flagged_earnings = earnings.join(
        open_returns.select("line_id", lit(True).alias("disputed")).distinct(),
        "line_id",
        "left",
    )
    state = first_match(
        {
            "held": col("disputed"),
            "matured": col("completed_at") <= as_of - hold_period,
        },
        "pending",
    )
    return flagged_earnings.withColumn("state", state).drop("disputed")


def compute_balances(line_ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each seller's gross sales, net earnings by state, penalties and payable balance."""
    states = ("matured", "pending", "held")
    seller_totals = line_ledger.groupBy("seller_code").agg(
        money_total("total_price").alias("gross"),
        *(
            money_total(when(col("state") == state, col("net"))).alias(state)
            for state in states
        ),
    )
    penalties = (
        _get_penalties(events)
        .groupBy("seller_code")
        .agg(F.sum("amount").alias("penalties"))
    )
    return (
        seller_totals.join(penalties, "seller_code", "left")
        .withColumn("penalties", or_zero("penalties").cast(MONEY_TOTAL_TYPE))
        .withColumn(
            "payable",
            greatest(col("matured") - col("penalties"), lit(0)).cast(MONEY_TOTAL_TYPE),
        )
    )


def build_payout_instructions(
    seller_balances: DataFrame, issued_instructions: DataFrame | None, as_of: datetime
) -> DataFrame:
    """Build payout instructions for each seller's payable balance, net of previously issued instructions."""
    amounts = [seller_balances.select("seller_code", col("payable").alias("amount"))]
    if issued_instructions is not None:
        amounts.append(
            issued_instructions.select("seller_code", (-col("amount")).alias("amount"))
        )
    amounts_due = (
        union_all(amounts)
        .groupBy("seller_code")
        .agg(money_total("amount").alias("amount"))
    )
    return amounts_due.filter(col("amount") > 0).withColumn("issued_at", lit(as_of))


def reconcile(
    earnings: DataFrame, events: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Compare expected and disbursed amounts per seller and week, deduplicating transfers by ``transfer_ref``."""

    def to_weekly_entries(df: DataFrame, time_col: str, **amounts: Column) -> DataFrame:
        return df.withColumns(amounts).select(
            "seller_code",
            truncate_to_period(time_col, "week").alias("week_start"),
            *amounts,
        )

    entries = [
        to_weekly_entries(earnings, "completed_at", expected=col("net")),
        to_weekly_entries(
            _get_penalties(events), "event_time", expected=-col("amount")
        ),
        to_weekly_entries(
            first_per_key(transfers, ["transfer_ref"], ["record_id"]),
            "week_start",
            disbursed=col("amount"),
        ),
    ]
    difference = col("difference")
    return (
        union_all(entries)
        .groupBy("seller_code", "week_start")
        .agg(
            money_total("expected").alias("expected"),
            money_total("disbursed").alias("disbursed"),
        )
        .withColumn(
            "difference", (col("disbursed") - col("expected")).cast(MONEY_TOTAL_TYPE)
        )
        .withColumn(
            "status",
            first_match(
                {"underpaid": difference < 0, "overpaid": difference > 0}, "matched"
            ),
        )
    )


def build_corrections(discrepancies: DataFrame) -> DataFrame:
    """Build a corrective transfer for each underpayment and a next-cycle deduction for each overpayment."""
    action = when(col("difference") < 0, "corrective_transfer").otherwise(
        "next_cycle_deduction"
    )
    return discrepancies.select(
        "seller_code",
        "week_start",
        action.alias("action"),
        F.abs("difference").alias("amount"),
    )


def _get_penalties(events: DataFrame) -> DataFrame:
    penalty_events = events.filter(has_topic("penalty") & all_not_null("seller_code"))
    return deduplicate_events(penalty_events, "seller_code", "event_time", "amount")
