"""Eligibility checks, risk scoring and reporting for return requests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tallyhouse.functions.columns import (
    first_match,
    explode_rows,
    or_unknown,
    all_not_null,
    sum_flag_weights,
)
from tallyhouse.functions.commerce import line_revenue
from tallyhouse.functions.events import EVENT_ORDER, first_event, has_status, has_topic
from tallyhouse.functions.numbers import (
    MONEY_TYPE,
    divide_half_up,
    exact,
    money_total,
    or_zero,
    safe_divide,
    total,
)
from tallyhouse.functions.times import DAY, MICROSECOND, truncate_to_month
from tallyhouse.operators.common import join_order_lines, with_product
from tallyhouse.plans.frames import prepare_skew_join_lookup, materialize, union_all
from tallyhouse.plans.lookback import sum_covering_intervals
from tallyhouse.plans.ordered import running_count, scan

# Return policy settings.
RETURN_WINDOW = 30 * DAY
MAX_RETURNS_PER_ORDER = 3
RESTRICTED_TYPES = ("perishable", "personalized", "intimate")
SELLER_FAULT_REASONS = ("defective", "wrong_item")
RESTOCKING_FEE = "0.15"

# Risk signal thresholds and weights, and the minimum score that triggers manual review.
HIGH_RETURN_RATE = "0.3"
HIGH_ORDER_VALUE = 5_000_000
RISK_WEIGHTS = {
    "returns_often": 35,
    "returned_lately": 30,
    "high_value": 20,
    "weak_reason": 15,
}
MANUAL_REVIEW_THRESHOLD = 50


def return_requests(events: DataFrame) -> DataFrame:
    """Build one row per return from its first request event, with the amount ``paid`` on completion."""
    fields = ("order_id", "line_id", "customer_id", "quantity", "reason")
    returns = (
        events.filter(has_topic("return", "requested", "completed"))
        .groupBy("entity_key")
        .agg(
            first_event(*fields, where=has_status("requested")).alias("request"),
            first_event("amount", where=has_status("completed"))["amount"].alias(
                "paid"
            ),
        )
    )
    return returns.filter(all_not_null("request")).select(
        "entity_key", "request.*", "paid"
    )


def apply_return_policy(
    requests: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each request's ``decision`` under the return policy and, if it is eligible, its ``refund``.

    Shipping is refunded once per order, with the first eligible return that is the seller's fault.
    """
    request_details = requests.select(
        "entity_key",
        "line_id",
        *EVENT_ORDER,
        "reason",
        col("quantity").alias("returned"),
    )
    requested_lines = join_order_lines(
        orders,
        lines.join(request_details, "line_id"),
        "delivered_at",
        "shipping_amount",
    )
    requested_at = col("event_time")
    delivered_at = col("delivered_at")
    rejection_reason = first_match(
        {
            "not_delivered": delivered_at.isNull() | (delivered_at > requested_at),
            "too_late": requested_at > delivered_at + RETURN_WINDOW,
            "restricted": col("product_type").isin(*RESTRICTED_TYPES),
        }
    )
    is_valid_quantity = col("returned").between(1, col("quantity"))
    is_seller_liable = (
        rejection_reason.isNull()
        & is_valid_quantity
        & col("reason").isin(*SELLER_FAULT_REASONS)
    )
    numbered_requests = scan(
        with_product(requested_lines, products, "product_type"),
        ["order_id"],
        EVENT_ORDER,
        number=running_count(),
        fault_number=running_count(is_seller_liable),
    )
    eligibility_rules = {
        "over_limit": col("number") > MAX_RETURNS_PER_ORDER,
        "eligible": is_valid_quantity,
    }
    decision = coalesce(
        rejection_reason, first_match(eligibility_rules, "bad_quantity")
    )
    shipping_refund = or_zero(
        when(is_seller_liable & (col("fault_number") == 1), col("shipping_amount"))
    )
    refund = when(
        decision == "eligible", (_goods_refund() + shipping_refund).cast(MONEY_TYPE)
    )
    decisions = numbered_requests.select(
        "entity_key", decision.alias("decision"), refund.alias("refund")
    )
    all_requests = request_details.select("entity_key", "line_id").join(
        decisions, "entity_key", "left"
    )
    return all_requests.fillna({"decision": "unknown_line"})


def _goods_refund() -> Column:
    has_restocking_fee = (col("reason") == "changed_mind") & (
        col("product_type") == "electronics"
    )
    fee = or_zero(when(has_restocking_fee, col("total_price") * exact(RESTOCKING_FEE)))
    return divide_half_up(
        (line_revenue() + or_zero("tax_amount") - fee) * col("returned"),
        col("quantity"),
    )


def score_risk(
    requests: DataFrame, orders: DataFrame, weights: Mapping[str, int] | None = None
) -> DataFrame:
    """Score each request's risk from its reason, its order value and the customer's prior orders and returns."""
    requests = materialize(
        requests.select("entity_key", "customer_id", "order_id", "event_time", "reason")
    )

    def build_count_intervals(
        df: DataFrame, time_column: str, count_column: str, unbounded: bool = True
    ) -> DataFrame:
        start_time = col(time_column) + MICROSECOND
        end_time = (
            lit(None).cast("timestamp") if unbounded else start_time + RETURN_WINDOW
        )
        columns = {"starts": start_time, "ends": end_time, count_column: lit(1)}
        return (
            df.filter(all_not_null("customer_id"))
            .withColumns(columns)
            .select("customer_id", *columns)
        )

    requester_orders = orders.join(
        prepare_skew_join_lookup(requests.select("customer_id").distinct()),
        "customer_id",
        "left_semi",
    )
    count_columns = ["earlier_returns", "recent_returns", "earlier_orders"]
    intervals = [
        build_count_intervals(requests, "event_time", "earlier_returns"),
        build_count_intervals(
            requests, "event_time", "recent_returns", unbounded=False
        ),
        build_count_intervals(requester_orders, "created_at", "earlier_orders"),
    ]
    signals = {
        "returns_often": col("earlier_returns")
        > col("earlier_orders") * exact(HIGH_RETURN_RATE),
        "returned_lately": col("recent_returns") >= 2,
        "high_value": col("total_amount") > HIGH_ORDER_VALUE,
        "weak_reason": ~all_not_null("reason") | (col("reason") == "changed_mind"),
    }
    return (
        sum_covering_intervals(
            requests, union_all(intervals), ["customer_id"], "event_time", count_columns
        )
        .join(orders.select("order_id", "total_amount"), "order_id", "left")
        .withColumns(signals)
        .select(
            "entity_key",
            *count_columns,
            sum_flag_weights(weights or RISK_WEIGHTS).alias("risk_score"),
        )
        .withColumn("needs_review", col("risk_score") >= MANUAL_REVIEW_THRESHOLD)
    )


def build_return_report(
    requests: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate units sold and returned, refund cost and the top reason by category or SKU and delivery month."""
    group_keys = ["dimension", "dimension_value", "month"]
    delivered = join_order_lines(
        orders.filter(all_not_null("delivered_at")),
        lines,
        truncate_to_month("delivered_at").alias("month"),
    )
    delivered = with_product(delivered, products, "category_id")
    dimensions = explode_rows(
        {"dimension": "category", "dimension_value": or_unknown("category_id")},
        {"dimension": "sku", "dimension_value": col("sku")},
    )
    sales = (
        delivered.select("*", dimensions)
        .groupBy(*group_keys)
        .agg(F.sum("quantity").alias("units_sold"))
    )
    returns = requests.select(
        "line_id", "reason", "paid", col("quantity").alias("returned")
    )
    returns_by_reason = (
        delivered.join(returns, "line_id")
        .select("*", dimensions)
        .groupBy(*group_keys, or_unknown("reason").alias("reason"))
        .agg(
            count("*").alias("returns"),
            F.sum("returned").alias("units"),
            F.sum("paid").alias("paid"),
        )
    )
    return (
        union_all([sales, returns_by_reason])
        .groupBy(*group_keys)
        .agg(
            total("units_sold").alias("units_sold"),
            total("returns").alias("returns"),
            total("units").alias("units_returned"),
            money_total("paid").alias("refund_cost"),
            safe_divide(total("units"), total("units_sold")).alias("return_rate"),
            F.min(when(all_not_null("reason"), struct(-col("returns"), "reason")))[
                "reason"
            ].alias("top_reason"),
        )
    )
