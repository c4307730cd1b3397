"""Cart abandonment metrics, plus merging and revalidation of open carts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    to_date,
    when,
)

from tallyhouse.functions.columns import (
    first_match,
    null_as_false,
    or_unknown,
    all_not_null,
)
from tallyhouse.functions.commerce import is_active_product
from tallyhouse.functions.events import (
    deduplicate_events,
    first_event,
    last_event,
    has_event_type,
)
from tallyhouse.functions.numbers import money_total, or_zero, safe_divide
from tallyhouse.functions.times import DAY
from tallyhouse.operators.common import available_stock_by, with_product
from tallyhouse.plans.frames import prepare_skew_join_lookup

MAX_CART_QUANTITY = 99
MERGE_STRATEGIES = {"sum": F.sum, "max": F.max}


def summarize_abandonment(
    events: DataFrame, as_of: datetime, idle_timeout: timedelta = DAY
) -> DataFrame:
    """Count converted, abandoned (after ``idle_timeout``) and open carts by the day and device of their first item."""
    is_add_to_cart = has_event_type("add_to_cart")
    columns = (
        "cart_id",
        "event_type",
        "event_time",
        "device_type",
        "quantity",
        "amount",
    )
    carts = (
        deduplicate_events(events.filter(col("cart_id").isNotNull()), *columns)
        .groupBy("cart_id")
        .agg(
            first_event("device_type", where=is_add_to_cart).alias("start"),
            F.max(has_event_type("purchase")).alias("bought"),
            F.max("event_time").alias("last_at"),
            F.sum(
                when(is_add_to_cart, coalesce("quantity", lit(1)) * col("amount"))
            ).alias("value"),
        )
    )
    is_abandoned = ~col("bought") & (col("last_at") <= as_of - idle_timeout)
    return (
        carts.filter(col("start").isNotNull())
        .groupBy(
            to_date("start.event_time").alias("day"),
            or_unknown("start.device_type").alias("device_type"),
        )
        .agg(
            count("*").alias("started"),
            count_if("bought").alias("converted"),
            count_if(is_abandoned).alias("abandoned"),
            count_if(~col("bought") & ~is_abandoned).alias("still_open"),
            safe_divide(
                count_if(is_abandoned), count_if(col("bought") | is_abandoned)
            ).alias("abandonment_rate"),
            money_total(when(is_abandoned, col("value"))).alias("abandoned_value"),
        )
    )


def merge_open_carts(
    events: DataFrame, since: datetime, strategy: str = "sum"
) -> DataFrame:
    """Merge open carts into one row per customer and product, assigning guest items to the customer who logged in.

    A product in several carts gets the ``sum`` or ``max`` of its quantities, capped at ``MAX_CART_QUANTITY``.
    """
    purchased_carts = (
        events.filter(has_event_type("purchase")).select("cart_id").distinct()
    )
    logins = (
        events.filter(
            has_event_type("login") & all_not_null("session_id", "customer_id")
        )
        .groupBy("session_id")
        .agg(first_event("customer_id")["customer_id"].alias("logged_in"))
    )
    add_events = events.filter(
        has_event_type("add_to_cart")
        & (col("event_time") >= since)
        & all_not_null("product_id", "cart_id")
    )
    columns = (
        "event_time",
        "cart_id",
        "session_id",
        "customer_id",
        "product_id",
        "quantity",
        "amount",
    )
    cart_items = (
        deduplicate_events(add_events, *columns)
        .join(prepare_skew_join_lookup(purchased_carts), "cart_id", "left_anti")
        .join(prepare_skew_join_lookup(logins), "session_id", "left")
        .groupBy(
            coalesce("customer_id", "logged_in").alias("owner"), "product_id", "cart_id"
        )
        .agg(
            F.sum(coalesce("quantity", lit(1))).alias("quantity"),
            F.max(col("customer_id").isNull()).alias("from_guest"),
            last_event("amount").alias("last"),
        )
    )
    return (
        cart_items.filter(col("owner").isNotNull())
        .groupBy(col("owner").alias("customer_id"), "product_id")
        .agg(
            least(MERGE_STRATEGIES[strategy]("quantity"), lit(MAX_CART_QUANTITY)).alias(
                "quantity"
            ),
            F.max("from_guest").alias("from_guest"),
            F.max("last")["amount"].alias("cart_price"),
        )
    )


def revalidate_cart_items(
    items: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Add each cart item's ``current_price`` and its ``state``: removed, unavailable, repriced or unchanged."""
    items_with_price = with_product(
        items,
        products,
        is_active_product().alias("live"),
        col("list_price").alias("current_price"),
    )
    state = first_match(
        {
            "removed": ~null_as_false("live") | col("current_price").isNull(),
            "unavailable": or_zero("stock") < col("quantity"),
            "repriced": ~col("cart_price").eqNullSafe(col("current_price")),
        },
        "unchanged",
    )
    items_with_stock = items_with_price.join(
        available_stock_by(inventory, "product_id"), "product_id", "left"
    )
    return items_with_stock.select(
        *items.columns, "current_price", state.alias("state")
    )
