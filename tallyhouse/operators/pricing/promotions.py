"""Coupon discounts, usage limits and campaign results."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.columns import (
    null_as_false,
    lookup,
    explode_rows,
    all_not_null,
)
from tallyhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    floor_div,
    growth,
    money_total,
    or_zero,
    percent_of,
    sum_amounts,
    whole,
)
from tallyhouse.operators.common import placed_orders
from tallyhouse.plans.ordered import next_value, running_count, scan
from tallyhouse.plans.rules import (
    get_active_rules,
    matches_condition,
    covers_type,
    highest_priority_first,
    join_rules,
)


def get_coupon_uses(
    orders: DataFrame, rules: DataFrame, fields: Sequence[Column | str]
) -> DataFrame:
    """Return one row per order and effective promotion matched by coupon code, with ``fields`` in a ``rule`` struct."""
    order_coupons = orders.withColumn(
        "coupon", explode(array_distinct("coupon_codes"))
    ).drop("coupon_codes")
    promotions = get_active_rules(rules, "promotion")
    return join_rules(
        order_coupons,
        promotions,
        "created_at",
        [*fields, "code"],
        lambda rule: rule["code"] == col("coupon"),
    )


def compute_discounts(
    orders: DataFrame, lines: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the applied promotions and total discount for each order with an eligible coupon.

    ``orders`` requires ``customer_group`` and ``lines`` requires ``product_type``.
    """
    return _apply_stacking_rules(_find_eligible_offers(orders, lines, rules))


def _find_eligible_offers(
    orders: DataFrame, lines: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each order's eligible coupons with their discount ``amount`` before stacking."""
    rule = col("rule")
    condition_fields = ("customer_group", "min_value", "product_types")
    action_fields = (
        "operation",
        "rule_value",
        "max_discount",
        "is_stackable",
        "stop_processing",
    )
    uses = get_coupon_uses(
        orders,
        rules,
        [highest_priority_first(), "rule_id", *condition_fields, *action_fields],
    )
    value = when(rule["rule_value"] >= 0, rule["rule_value"])

    def eligible_amount(amount: Column) -> Column:
        return when(covers_type(rule, "product_type"), amount)

    offers = (
        uses.filter(matches_condition(rule, "customer_group", "customer_group"))
        .select("order_id", "rule")
        .join(lines, "order_id")
        .groupBy("order_id", "rule")
        .agg(
            F.sum("total_price").alias("goods"),
            F.sum(eligible_amount(col("total_price"))).alias("covered"),
            F.min(eligible_amount(col("unit_price"))).alias("cheapest"),
            F.sum(
                eligible_amount(floor_div("quantity", value + 1) * col("unit_price"))
            ).alias("free_goods"),
        )
        .filter(
            all_not_null("covered") & ~null_as_false(col("goods") < rule["min_value"])
        )
    )
    discount_by_operation = {
        "percent_off": percent_of(col("covered"), value),
        "amount_off": whole(value),
        "buy_x_get_one": whole(col("free_goods")),
        "cheapest_percent": percent_of(col("cheapest"), value),
    }
    return offers.withColumn(
        "amount",
        least(
            or_zero(lookup(rule["operation"], discount_by_operation)),
            rule["max_discount"],
        ),
    )


def _apply_stacking_rules(offers: DataFrame) -> DataFrame:
    """Apply all stackable offers and the best non-stackable one, by priority through the first ``stop_processing`` rule."""
    offer = struct(
        "rule.precedence",
        "rule.rule_id",
        "amount",
        null_as_false("rule.is_stackable").alias("stacks"),
        null_as_false("rule.stop_processing").alias("stops"),
        null_as_false(col("rule.operation") == "free_shipping").alias("ships_free"),
    )
    stop_position = array_position("offers.stops", True).cast("int")
    non_stackable = F.filter("reached", lambda x: ~x["stacks"])
    best_non_stackable = get(
        non_stackable,
        (
            array_position(non_stackable["amount"], array_max(non_stackable["amount"]))
            - 1
        ).cast("int"),
    )
    # An order has at most one offer per promotion rule, so the array size is bounded by the number of rules.
    return (
        offers.groupBy("order_id", "goods")
        .agg(sort_array(collect_list(offer)).alias("offers"))
        .withColumn(
            "reached",
            when(stop_position > 0, F.slice("offers", 1, stop_position)).otherwise(
                col("offers")
            ),
        )
        .withColumn("best_rival", best_non_stackable["rule_id"])
        .withColumn(
            "applied",
            F.filter(
                "reached", lambda x: x["stacks"] | (x["rule_id"] == col("best_rival"))
            ),
        )
        .select(
            "order_id",
            col("applied.rule_id").alias("rule_ids"),
            least(sum_amounts(col("applied.amount")), "goods")
            .cast(MONEY_TOTAL_TYPE)
            .alias("discount"),
            array_contains("applied.ships_free", True).alias("free_shipping"),
        )
    )


def find_uses_over_limit(orders: DataFrame, rules: DataFrame) -> DataFrame:
    """Return coupon uses that exceed a promotion's total or per-customer limit."""
    sort_cols = ["created_at", "order_id"]
    uses = get_coupon_uses(
        placed_orders(orders), rules, ["rule_id", "total_limit", "customer_limit"]
    ).select(
        "rule.rule_id",
        "rule.total_limit",
        "rule.customer_limit",
        "customer_id",
        *sort_cols,
    )
    limited_uses = uses.filter(
        all_not_null("total_limit") | all_not_null("customer_limit")
    )
    numbered_uses = scan(
        limited_uses, ["rule_id"], sort_cols, use_number=running_count()
    )
    numbered_uses = scan(
        numbered_uses, ["rule_id", "customer_id"], sort_cols, own_number=running_count()
    )
    customer_use_number = when(all_not_null("customer_id"), col("own_number"))
    return numbered_uses.select(
        "rule_id",
        "order_id",
        "use_number",
        customer_use_number.alias("customer_use_number"),
        null_as_false(col("use_number") > col("total_limit")).alias("over_total"),
        null_as_false(customer_use_number > col("customer_limit")).alias(
            "over_customer"
        ),
    ).filter(col("over_total") | col("over_customer"))


def compute_campaign_results(
    orders: DataFrame, rules: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each campaign's usage, sales, cost and remaining budget, and the overall sales uplift while it ran."""
    placed = placed_orders(orders)
    campaigns = (
        rules.filter((col("rule_type") == "promotion") & all_not_null("campaign"))
        .groupBy("campaign")
        .agg(
            money_total("budget").alias("budget"),
            F.min("effective_from").alias("starts"),
            F.max(coalesce("effective_to", lit(as_of))).alias("ends"),
        )
    )
    usage = (
        get_coupon_uses(placed, rules, ["rule_id", "campaign"])
        .groupBy(
            "rule.campaign",
            "order_id",
            "customer_id",
            "total_amount",
            "discount_amount",
        )
        .count()
        .groupBy("campaign")
        .agg(
            F.sum("count").alias("uses"),
            count("*").alias("orders"),
            count_distinct("customer_id").alias("customers"),
            F.sum("total_amount").alias("gmv"),
            F.sum("discount_amount").alias("voucher_cost"),
        )
    )
    return (
        campaigns.join(usage, "campaign", "left")
        .join(_compute_uplift(placed, campaigns), "campaign", "left")
        .select(
            "campaign",
            *(
                or_zero(name).alias(name)
                for name in ("uses", "orders", "customers", "gmv", "voucher_cost")
            ),
            (col("budget") - or_zero("voucher_cost"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("budget_left"),
            "uplift",
        )
    )


def _compute_uplift(orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute sales growth during each campaign relative to the preceding period of equal length.

    Orders are pre-aggregated into disjoint intervals so that overlapping periods do not fan out order rows.
    """
    start_time = col("starts")
    end_time = col("ends")
    periods = campaigns.select(
        "campaign",
        explode_rows(
            {"running": True, "effective_from": start_time, "effective_to": end_time},
            {
                "running": False,
                "effective_from": start_time - (end_time - start_time),
                "effective_to": start_time,
            },
        ),
    )
    is_running = col("rule.running")
    amount = col("total_amount")
    campaign_sales = money_total(when(is_running, amount))
    baseline_sales = money_total(when(~is_running, amount))
    boundaries = periods.select(
        explode(array("effective_from", "effective_to")).alias("edge")
    ).distinct()
    intervals = scan(
        boundaries, [], ["edge"], effective_to=next_value("edge")
    ).withColumnRenamed("edge", "effective_from")
    orders_by_interval = join_rules(orders, intervals, "created_at", []).groupBy(
        col("rule.effective_from").alias("since")
    )
    sales = join_rules(
        orders_by_interval.agg(F.sum(amount).alias("total_amount")),
        periods,
        "since",
        ["campaign", "running"],
    )
    return sales.groupBy("rule.campaign").agg(
        growth(campaign_sales, baseline_sales).alias("uplift")
    )
