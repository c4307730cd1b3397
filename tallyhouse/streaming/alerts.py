"""Operational alerts over 15-minute tumbling windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, to_date, when

from tallyhouse.functions.columns import first_match, explode_rows
from tallyhouse.functions.events import has_event_type, has_topic
from tallyhouse.functions.numbers import exact, money_total, or_zero, safe_divide
from tallyhouse.functions.times import MINUTE, floor_time
from tallyhouse.plans.frames import overall
from tallyhouse.sources.store import Store
from tallyhouse.streaming.runner import add_to_totals, deduplicate_across_batches

WINDOW = 15 * MINUTE

# An alert fires when its metric exceeds the threshold.
ALERT_THRESHOLDS = {
    "gmv_drop": "0.3",
    "payment_failures": "0.05",
    "order_errors": "0.01",
    "empty_searches": "0.2",
    "abandonment_spike": "0.2",
}


def _storefront_kinds() -> dict[str, Column]:
    return {
        "empty_searches": has_event_type("search") & (col("result_count") == 0),
        "other_searches": has_event_type("search"),
        "checkouts": has_event_type("checkout_started"),
        "purchases": has_event_type("purchase"),
    }


def _service_kinds() -> dict[str, Column]:
    return {
        "new_orders": has_topic("order", "pending"),
        "failed_orders": has_topic("order", "failed"),
        "captures": has_topic("payment", "captured"),
        "failed_payments": has_topic("payment", "failed"),
    }


def build_alert_signals(storefront_df: DataFrame, service_df: DataFrame) -> DataFrame:
    """Union both streams into a common schema. Events with a null ``kind`` only mark their window as started."""

    def to_signals(
        events_df: DataFrame, kind_conditions: dict[str, Column]
    ) -> DataFrame:
        kind = first_match(kind_conditions)
        return events_df.select(
            to_date("event_time").alias("day"),
            floor_time("event_time", WINDOW).alias("window_start"),
            kind.alias("kind"),
            when(kind.isNotNull(), col("event_id")).alias("event_id"),
            when(kind == "new_orders", col("amount")).alias("amount"),
        )

    return to_signals(storefront_df, _storefront_kinds()).unionByName(
        to_signals(service_df, _service_kinds())
    )


def update(batch: DataFrame, store: Store, token: str) -> None:
    """Add a micro-batch to the window counts and recompute all alerts, correcting or retracting earlier ones."""
    kinds = (*_storefront_kinds(), *_service_kinds())
    increments_df = (
        deduplicate_across_batches(batch, store, "alert_signals_seen", token)
        .groupBy("window_start")
        .agg(
            money_total("amount").alias("gmv"),
            *(count_if(col("kind") == kind).alias(kind) for kind in kinds),
        )
    )
    counts_df = add_to_totals(
        increments_df, store.table("alert_window_counts"), "window_start", token
    )
    store.table("metric_alerts").replace(evaluate_alerts(counts_df), token)


def evaluate_alerts(counts_df: DataFrame) -> DataFrame:
    """Return the alerts that fire in each window up to the latest. Threshold checks use exact arithmetic."""
    current_df = counts_df.select(
        "window_start", struct(*counts_df.drop("window_start").columns).alias("now")
    )
    previous_df = current_df.select(
        (col("window_start") + WINDOW).alias("window_start"), col("now").alias("before")
    )
    has_started = col("window_start") <= overall(counts_df, F.max("window_start"))
    windows_df = current_df.join(previous_df, "window_start", "full").filter(
        has_started
    )

    def current(name: str) -> Column:
        return or_zero(f"now.{name}")

    def previous(name: str) -> Column:
        return or_zero(f"before.{name}")

    # Put both abandonment rates over a common denominator. The previous value is positive only if all divisors are.
    current_abandonment = (current("checkouts") - current("purchases")).cast(
        "decimal(15,0)"
    ) * previous("checkouts")
    previous_abandonment = (previous("checkouts") - previous("purchases")).cast(
        "decimal(15,0)"
    ) * current("checkouts")
    ratios = {
        "gmv_drop": (previous("gmv") - current("gmv"), previous("gmv")),
        "payment_failures": (
            current("failed_payments"),
            current("failed_payments") + current("captures"),
        ),
        "order_errors": (
            current("failed_orders"),
            current("failed_orders") + current("new_orders"),
        ),
        "empty_searches": (
            current("empty_searches"),
            current("empty_searches") + current("other_searches"),
        ),
        "abandonment_spike": (
            current_abandonment - previous_abandonment,
            previous_abandonment,
        ),
    }
    checks = (
        {
            "alert": name,
            "measure": safe_divide(numerator, denominator),
            "fires": (denominator > 0)
            & (numerator > denominator * exact(ALERT_THRESHOLDS[name])),
        }
        for name, (numerator, denominator) in ratios.items()
    )
    return (
        windows_df.select("window_start", explode_rows(*checks))
        .filter("fires")
        .drop("fires")
    )
