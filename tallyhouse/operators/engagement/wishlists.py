"""Price drop and restock alerts for wishlisted products.

A popular product has many wishlist entries and many change events, so a direct many-to-many join is avoided. The
entries that each change applies to are determined once per product.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, explode, lit

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.commerce import not_deleted
from tallyhouse.functions.events import (
    EVENT_ORDER,
    deduplicate_events,
    has_event_type,
    has_topic,
)
from tallyhouse.functions.numbers import exact, share
from tallyhouse.functions.times import DAY, HOUR, MICROSECOND, truncate_to_month
from tallyhouse.operators.common import join_order_lines, placed_orders
from tallyhouse.operators.engagement.messages import with_conversion
from tallyhouse.plans.chains import traverse_chains
from tallyhouse.plans.frames import materialize, union_all
from tallyhouse.plans.lookback import asof_join_bounded, asof_join_forward, range_join
from tallyhouse.plans.ordered import previous, scan

MAX_ALERT_PRICE_RATIO = "0.95"
RESTOCK_COOLDOWN = 72 * HOUR
WISHLIST_KEYS = ["customer_id", "product_id"]


def get_wishlist_entries(events: DataFrame) -> DataFrame:
    """Return the time each customer first added each product to their wishlist."""
    add_events = events.filter(
        has_event_type("wishlist_add") & all_not_null(*WISHLIST_KEYS)
    )
    return add_events.groupBy(*WISHLIST_KEYS).agg(F.min("event_time").alias("since"))


def build_price_drop_alerts(
    wishlist_entries: DataFrame, events: DataFrame
) -> DataFrame:
    """Build alerts for drops of at least 5% to a price lower than in any of the customer's earlier alerts for a product.

    A drop applies to the wishlist entries added before it, but not before the last drop to an equal or lower price.
    """
    changes = events.filter(
        has_topic("price") & all_not_null("product_id") & (col("amount") > 0)
    )
    prices = deduplicate_events(
        changes, "product_id", "event_time", col("amount").alias("new_price")
    )
    lagged = scan(prices, ["product_id"], EVENT_ORDER, old_price=previous("new_price"))
    drops = materialize(
        lagged.filter(
            col("new_price") <= col("old_price") * exact(MAX_ALERT_PRICE_RATIO)
        )
    )
    # The ``turn`` tiebreaker sorts each probe row before its own history row, so a drop cannot match itself.
    history = drops.withColumns({"turn": lit(1), "starts": col("event_time")})
    intervals = asof_join_bounded(
        drops.withColumn("turn", lit(0)),
        history,
        ["product_id"],
        [*EVENT_ORDER, "turn"],
        "new_price",
        "starts",
    )
    alerts = range_join(
        wishlist_entries,
        intervals.withColumnRenamed("event_time", "ends"),
        ["product_id"],
        "since",
    )
    return alerts.select(
        "customer_id",
        "event_id",
        "product_id",
        "old_price",
        "new_price",
        col("ends").alias("alerted_at"),
    )


def build_restock_alerts(
    wishlist_entries: DataFrame,
    events: DataFrame,
    shoppers: DataFrame,
    cooldown: timedelta = RESTOCK_COOLDOWN,
) -> DataFrame:
    """Build restock alerts for opted-in customers, at least ``cooldown`` apart per customer and product.

    The next alert is always the first restock after the cooldown, regardless of customer. Restocks are chained on that
    basis, and each wishlist entry joins the chain at the first restock after it was added.
    """
    opted_in = shoppers.filter(
        (col("email_opt_in") | col("push_opt_in")) & not_deleted()
    )
    eligible_entries = wishlist_entries.join(opted_in, "customer_id", "left_semi")
    restocks = materialize(_get_restock_times(events))
    probes = [
        eligible_entries.select(
            *WISHLIST_KEYS, (col("since") + MICROSECOND).alias("from")
        ),
        restocks.withColumn("from", col("restocked_at") + cooldown),
    ]
    candidates = restocks.select(
        "product_id",
        col("restocked_at").alias("from"),
        col("restocked_at").alias("next"),
    )
    joined = materialize(
        asof_join_forward(union_all(probes), candidates, ["product_id"], "from", "next")
    )
    chains = traverse_chains(
        joined.filter(all_not_null("restocked_at")),
        ["product_id"],
        "restocked_at",
        "next",
    )
    first_alerts = joined.filter(all_not_null("customer_id")).select(
        *WISHLIST_KEYS, col("next").alias("restocked_at")
    )
    alert_chains = first_alerts.join(chains, ["product_id", "restocked_at"])
    return alert_chains.select(*WISHLIST_KEYS, explode("chain").alias("alerted_at"))


def _get_restock_times(events: DataFrame) -> DataFrame:
    stock_events = events.filter(
        has_topic("stock") & all_not_null("inventory_id", "product_id", "free_stock")
    )
    stock_levels = deduplicate_events(
        stock_events, "inventory_id", "product_id", "event_time", "free_stock"
    )
    lagged = scan(
        stock_levels, ["inventory_id"], EVENT_ORDER, stock_before=previous("free_stock")
    )
    restocks = lagged.filter((col("free_stock") > 0) & (col("stock_before") <= 0))
    return restocks.select(
        "product_id", col("event_time").alias("restocked_at")
    ).distinct()


def compute_alert_conversion(
    alerts: dict[str, DataFrame],
    orders: DataFrame,
    lines: DataFrame,
    window: timedelta = 7 * DAY,
) -> DataFrame:
    """Compute the share of alerts followed by an order for the product within ``window``, per alert type and month."""
    sent = union_all(
        df.select(
            lit(alert_type).alias("alert_type"),
            *WISHLIST_KEYS,
            col("alerted_at").alias("sent_at")
        )
        for alert_type, df in alerts.items()
    )
    purchases = join_order_lines(
        placed_orders(orders), lines, "customer_id", "created_at"
    )
    outcomes = with_conversion(sent, purchases, WISHLIST_KEYS, window)
    return outcomes.groupBy(
        "alert_type", truncate_to_month("sent_at").alias("month")
    ).agg(
        count("*").alias("alerts"),
        count_distinct("customer_id").alias("customers"),
        count_if("converted").alias("converted"),
        share("converted").alias("conversion_rate"),
    )
