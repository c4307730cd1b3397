"""Order repricing to compute the expected checkout totals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.functions.columns import null_as_false, all_not_null
from tallyhouse.functions.events import deduplicate_events, has_topic
from tallyhouse.functions.numbers import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    divide_half_up,
    exact,
    money_total,
    or_zero,
    sum_amounts,
    whole,
)
from tallyhouse.functions.times import DAY
from tallyhouse.operators.common import placed_orders, with_shopper
from tallyhouse.operators.pricing import promotions
from tallyhouse.operators.pricing.currency import to_buyer_currency
from tallyhouse.operators.pricing.tax import INCLUSIVE, with_taxes
from tallyhouse.plans.frames import materialize
from tallyhouse.plans.lookback import asof_join_forward
from tallyhouse.plans.ordered import running_sum, scan

# Value of one loyalty point, minimum points per redemption, and maximum share of an order payable with points.
POINT_VALUE = 10
MIN_REDEMPTION = 100
MAX_POINTS_SHARE = "0.5"
# Maximum time from a points redemption to the order it is matched to.
REDEMPTION_MATCH_WINDOW = DAY


def reprice_orders(
    orders: DataFrame,
    priced_lines: DataFrame,
    shoppers: DataFrame,
    rules: DataFrame,
    events: DataFrame,
    point_value: int = POINT_VALUE,
    redemption_window: timedelta = REDEMPTION_MATCH_WINDOW,
) -> DataFrame:
    """Recompute order totals from repriced lines: subtract promotions and points, then add exclusive tax and shipping.

    ``priced_lines`` comes from ``price_lines``; a line without a list price falls back to its sold price. Discounts
    are prorated across lines before tax, so only the discounted amount is taxed. A redemption's order may be inferred,
    so ``overcharge_before_points`` reports the overcharge with no redemptions applied.
    """
    list_total = coalesce("final_total", "total_price").cast(MONEY_TYPE)
    unit_price = coalesce(
        divide_half_up(list_total, col("quantity").cast("long"), 2), "unit_price"
    ).cast(MONEY_TYPE)
    context_cols = ("created_at", "ship_to", "product_type", "customer_group")
    lines = materialize(
        priced_lines.withColumns(
            {"total_price": list_total, "unit_price": unit_price}
        ).select(
            "order_id",
            "line_id",
            "price_id",
            "quantity",
            "unit_price",
            "total_price",
            *context_cols,
        )
    )
    redemptions = _match_redemptions_to_orders(
        orders, events, redemption_window
    ).withColumn("worth", col("points") * point_value)
    discounts = materialize(
        _compute_order_discounts(
            with_shopper(orders, shoppers, "customer_group"), lines, rules, redemptions
        )
    )
    shipping = (
        when(col("free_shipping"), 0)
        .otherwise(or_zero("shipping_amount"))
        .cast(MONEY_TOTAL_TYPE)
    )
    pre_tax_total = col("goods") - col("promotion_discount") + shipping
    due = pre_tax_total - col("points_discount") + col("added_tax")
    due_before_points = pre_tax_total + col("tax_before_points")
    amount_cols = {
        "shipping": shipping,
        "repriced_total": whole(due),
        "overcharge": (col("total_amount") - whole(due)).cast(MONEY_TOTAL_TYPE),
        "overcharge_before_points": (
            col("total_amount") - whole(due_before_points)
        ).cast(MONEY_TOTAL_TYPE),
    }
    totals = (
        discounts.join(_compute_order_taxes(lines, discounts, rules), "order_id")
        .join(
            orders.select(
                "order_id",
                "created_at",
                "buyer_currency",
                "shipping_amount",
                "total_amount",
            ),
            "order_id",
        )
        .withColumns(amount_cols)
    )
    return to_buyer_currency(totals, rules, "repriced_total", "buyer_total").select(
        *discounts.columns,
        "added_tax",
        "included_tax",
        *amount_cols,
        "buyer_currency",
        "buyer_total",
    )


def _compute_order_discounts(
    orders: DataFrame, lines: DataFrame, rules: DataFrame, redemptions: DataFrame
) -> DataFrame:
    """Compute each order's subtotal (``goods``), coupon discount and points discount.

    Coupons apply before points. The combined discount never exceeds the subtotal.
    """
    subtotals = lines.groupBy("order_id").agg(
        money_total("total_price").alias("goods"),
        count_if(~all_not_null("price_id")).alias("unpriced_lines"),
    )
    points_limit = whole(
        greatest(col("goods") - or_zero("discount"), lit(0)) * exact(MAX_POINTS_SHARE)
    )
    with_promotions = subtotals.join(
        promotions.compute_discounts(orders, lines, rules), "order_id", "left"
    )
    return with_promotions.join(redemptions, "order_id", "left").select(
        *subtotals.columns,
        coalesce("rule_ids", array()).alias("promotion_ids"),
        or_zero("discount").alias("promotion_discount"),
        null_as_false("free_shipping").alias("free_shipping"),
        least(or_zero("worth"), points_limit)
        .cast(MONEY_TOTAL_TYPE)
        .alias("points_discount"),
    )


def _match_redemptions_to_orders(
    orders: DataFrame, events: DataFrame, match_window: timedelta
) -> DataFrame:
    """Return the total ``points`` redeemed per order.

    A redemption without an order ID is matched to the customer's next non-cancelled order within ``match_window``.
    """
    redeem_events = events.filter(
        has_topic("points", "redeem") & (col("quantity") >= MIN_REDEMPTION)
    )
    redemptions = deduplicate_events(
        redeem_events, "customer_id", "event_time", "order_id", "quantity"
    )
    candidate_orders = placed_orders(orders.filter(all_not_null("customer_id"))).select(
        "customer_id",
        col("created_at").alias("event_time"),
        struct("order_id", "created_at").alias("next"),
    )
    inferred_order_id = when(
        col("next.created_at") <= col("event_time") + match_window, col("next.order_id")
    )
    return (
        asof_join_forward(
            redemptions, candidate_orders, ["customer_id"], "event_time", "next"
        )
        .groupBy(coalesce("order_id", inferred_order_id).alias("order_id"))
        .agg(F.sum("quantity").alias("points"))
    )


def _compute_order_taxes(
    lines: DataFrame, discounts: DataFrame, rules: DataFrame
) -> DataFrame:
    def prorate_discount(cumulative_amount: Column) -> Column:
        """Return the share of the order discount allocated to a running total of line prices.

        Rounding cumulative rather than per-line shares ensures that the line allocations sum exactly to the discount.
        """
        return or_zero(
            divide_half_up(
                col("reduction") * cumulative_amount.cast(MONEY_TYPE), col("goods"), 2
            )
        )

    def sum_taxes(included: bool, with_points: bool = True) -> Column:
        line_tax = sum_amounts(
            F.filter("taxes", lambda tax: (tax["operation"] == INCLUSIVE) == included)[
                "tax"
            ]
        )
        return money_total(
            when(
                col("reduction")
                == (total_discount if with_points else promotion_discount),
                line_tax,
            )
        )

    promotion_discount = col("promotion_discount").cast(MONEY_TYPE)
    total_discount = (col("promotion_discount") + col("points_discount")).cast(
        MONEY_TYPE
    )
    price = col("total_price")
    running_total = col("through")
    cumulative_lines = scan(
        lines, ["order_id"], ["line_id"], through=running_sum(price)
    ).join(discounts, "order_id")
    scenarios = cumulative_lines.withColumn(
        "reduction", explode(array_distinct(array(total_discount, promotion_discount)))
    )
    tax_base = (
        price
        - prorate_discount(running_total)
        + prorate_discount(running_total - price)
    ).cast(MONEY_TYPE)
    return (
        with_taxes(scenarios.withColumn("base", tax_base), rules)
        .groupBy("order_id")
        .agg(
            sum_taxes(included=False).alias("added_tax"),
            sum_taxes(included=True).alias("included_tax"),
            sum_taxes(included=False, with_points=False).alias("tax_before_points"),
        )
    )
