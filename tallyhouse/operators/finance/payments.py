"""Payment performance metrics and gateway reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, to_date

from tallyhouse.functions.columns import first_match, or_unknown, all_not_null
from tallyhouse.functions.events import (
    first_event,
    first_event_time,
    has_status,
    has_topic,
)
from tallyhouse.functions.numbers import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    money_total,
    or_zero,
    share,
)
from tallyhouse.functions.times import HOUR, elapsed, truncate_to_month

DAILY_ALERT_THRESHOLD = 10_000_000


def compute_payment_metrics(events: DataFrame) -> DataFrame:
    """Compute outcome counts, success and capture rates, and capture and refund times per month, provider and method."""
    statuses = ("authorized", "captured", "failed", "refunded", "chargeback")
    transactions = (
        events.filter(has_topic("payment"))
        .groupBy("entity_key")
        .agg(
            first_event("provider", "method").alias("first"),
            *(
                first_event_time(has_status(status)).alias(status)
                for status in statuses
            ),
        )
    )
    return transactions.groupBy(
        truncate_to_month("first.event_time").alias("month"),
        or_unknown("first.provider").alias("provider"),
        or_unknown("first.method").alias("method"),
    ).agg(
        count("*").alias("transactions"),
        count("captured").alias("captured"),
        count("failed").alias("failed"),
        count("refunded").alias("refunded"),
        count("chargeback").alias("chargebacks"),
        share(all_not_null("captured")).alias("success_rate"),
        share(all_not_null("captured"), among=all_not_null("authorized")).alias(
            "capture_rate"
        ),
        avg(elapsed("authorized", "captured")).alias("avg_capture_seconds"),
        avg(elapsed("captured", "refunded", HOUR)).alias("avg_refund_hours"),
    )


def reconcile(events: DataFrame, settlements: DataFrame) -> DataFrame:
    """Reconcile captured payments with gateway settlements. A payment may have multiple settlement lines."""
    captures = (
        events.filter(has_topic("payment", "captured"))
        .groupBy(col("entity_key").alias("txn_id"))
        .agg(
            first_event(
                "order_id", or_zero("amount").cast(MONEY_TYPE).alias("captured_amount")
            ).alias("capture")
        )
        .select("txn_id", "capture.*")
    )
    settlement_totals = (
        settlements.select("body", "txn_id", "settled_on", "amount")
        .distinct()
        .groupBy("txn_id")
        .agg(
            money_total("amount").alias("settled_amount"),
            F.min("settled_on").alias("settled_on"),
        )
    )
    discrepancy = (or_zero("settled_amount") - or_zero("captured_amount")).cast(
        MONEY_TOTAL_TYPE
    )
    status = first_match(
        {
            "gateway_only": ~all_not_null("captured_amount"),
            "pending_settlement": ~all_not_null("settled_amount"),
            "matched": discrepancy == 0,
        },
        "amount_mismatch",
    )
    return captures.join(settlement_totals, "txn_id", "full").select(
        "txn_id",
        "order_id",
        "captured_amount",
        "settled_amount",
        status.alias("status"),
        discrepancy.alias("discrepancy"),
        coalesce(to_date("event_time"), "settled_on").alias("report_date"),
    )


def compute_daily_discrepancies(
    reconciled: DataFrame, alert_threshold: int = DAILY_ALERT_THRESHOLD
) -> DataFrame:
    """Sum absolute discrepancies per report date and flag dates that exceed ``alert_threshold``."""
    daily_totals = reconciled.groupBy("report_date").agg(
        money_total(F.abs("discrepancy")).alias("total_discrepancy")
    )
    return daily_totals.withColumn(
        "day_alert", col("total_discrepancy") > alert_threshold
    )
