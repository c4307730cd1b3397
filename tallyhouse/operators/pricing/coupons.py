"""Coupon validation and redemption in purchase order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    get,
    greatest,
)

from tallyhouse.functions.columns import first_match, null_as_false, all_not_null
from tallyhouse.functions.numbers import or_zero
from tallyhouse.operators.common import placed_orders
from tallyhouse.plans.frames import prepare_skew_join_lookup, materialize
from tallyhouse.plans.ordered import running_count, scan
from tallyhouse.plans.rules import (
    get_active_rules,
    matches_condition,
    covers_type,
    with_rules,
)

GRANTED = "granted"
_COUPON_USE_KEYS = ["order_id", "code"]
_CHRONOLOGICAL_ORDER = ["created_at", "order_id"]
_RULE_FIELDS = [
    "rule_id",
    "customer_group",
    "min_value",
    "product_types",
    "total_limit",
    "customer_limit",
]


def redeem(
    orders: DataFrame, lines: DataFrame, rules: DataFrame, product_lists: DataFrame
) -> DataFrame:
    """Return the ``outcome`` of each distinct coupon code per placed order: granted, or the first rejection reason.

    ``orders`` must have ``customer_group`` and ``lines`` must have ``product_type``. ``product_lists`` has a
    ``rule_id`` (null for all rules), a ``product_id`` and an ``excluded`` flag. False includes the product regardless
    of its type; exclusions take precedence.

    Rejected uses do not count towards limits, but sequential processing is not needed: each customer's eligible uses
    are granted up to the per-customer limit until the rule's total limit is reached, after which all are rejected.
    """
    is_eligible = ~all_not_null("refusal")
    uses = scan(
        _validate_coupon_uses(orders, lines, rules, product_lists),
        ["rule_id", "customer_id"],
        _CHRONOLOGICAL_ORDER,
        own_uses=running_count(is_eligible, inclusive=False),
    )
    at_customer_limit = null_as_false(
        all_not_null("customer_id") & (col("own_uses") >= col("customer_limit"))
    )
    uses = scan(
        uses,
        ["rule_id"],
        _CHRONOLOGICAL_ORDER,
        grants=running_count(is_eligible & ~at_customer_limit, inclusive=False),
    )
    limit_outcome = first_match(
        {
            "total_limit": col("grants") >= col("total_limit"),
            "customer_limit": at_customer_limit,
        },
        GRANTED,
    )
    return uses.select(
        *_COUPON_USE_KEYS,
        "rule_id",
        coalesce("refusal", limit_outcome).alias("outcome"),
        "customer_id",
        "created_at"
    )


def _validate_coupon_uses(
    orders: DataFrame, lines: DataFrame, rules: DataFrame, product_lists: DataFrame
) -> DataFrame:
    """Return each coupon use with its rule's limits and its first failed eligibility check as ``refusal``."""
    codes = explode(array_distinct(array_compact("coupon_codes"))).alias("code")
    entered_codes = placed_orders(orders).select(
        *_CHRONOLOGICAL_ORDER, "customer_id", "customer_group", codes
    )
    matched = with_rules(
        entered_codes,
        get_active_rules(rules, "promotion"),
        "created_at",
        _RULE_FIELDS,
        code="code",
    )
    rule = col("rule")
    uses = materialize(
        matched.withColumn("rule", get("rules", 0)).drop("rules")
    ).select("*", "rule.rule_id")

    overrides = product_lists.groupBy("rule_id", "product_id").agg(
        F.max("excluded").alias("excluded")
    )
    global_overrides = overrides.filter(~all_not_null("rule_id")).select(
        "product_id", col("excluded").alias("excluded_for_all")
    )
    is_covered = coalesce(
        ~greatest("excluded", "excluded_for_all"), covers_type(rule, "product_type")
    )
    baskets = (
        uses.join(
            lines.join(
                prepare_skew_join_lookup(global_overrides), "product_id", "left"
            ),
            "order_id",
        )
        .join(prepare_skew_join_lookup(overrides), ["rule_id", "product_id"], "left")
        .groupBy(_COUPON_USE_KEYS)
        .agg(F.sum("total_price").alias("goods"), F.max(is_covered).alias("covered"))
    )
    rejection_reason = first_match(
        {
            "invalid": ~all_not_null("rule"),
            "wrong_group": ~null_as_false(
                matches_condition(rule, "customer_group", "customer_group")
            ),
            "below_minimum": or_zero("goods") < rule["min_value"],
            "no_product": ~null_as_false("covered"),
        }
    )
    return uses.join(baskets, _COUPON_USE_KEYS, "left").select(
        *_CHRONOLOGICAL_ORDER,
        "code",
        "customer_id",
        "rule_id",
        "rule.total_limit",
        "rule.customer_limit",
        rejection_reason.alias("refusal")
    )
