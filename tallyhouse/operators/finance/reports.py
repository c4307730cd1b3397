"""Finance reports, tax reports and order total audits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, inline, lit, to_date

from tallyhouse.functions.columns import ALL, first_match, all_not_null
from tallyhouse.functions.commerce import is_cancelled, line_revenue
from tallyhouse.functions.events import deduplicate_events, has_topic
from tallyhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_total,
    or_zero,
    safe_divide,
    total,
    whole,
)
from tallyhouse.functions.text import safe_partition_name
from tallyhouse.functions.times import in_months, truncate_to_month
from tallyhouse.operators.common import (
    join_order_lines,
    placed_orders,
    with_product,
    with_shopper,
)
from tallyhouse.operators.finance.payouts import with_commission_rate
from tallyhouse.operators.pricing.currency import to_buyer_currency
from tallyhouse.operators.pricing.tax import with_taxes
from tallyhouse.plans.frames import union_all
from tallyhouse.plans.reporting import explode_grains


def compute_period_results(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    nodes: DataFrame,
    events: DataFrame,
    months: Sequence[date] = (),
) -> DataFrame:
    """Compute daily and monthly GMV, commission, refunds and net revenue for ``months`` (all months if empty).

    Refunds of cancelled orders are excluded because those orders are not counted in GMV.
    """
    period_orders = (
        placed_orders(orders)
        .filter(in_months("created_at", months))
        .withColumn("day", to_date("created_at"))
    )
    events = events.filter(in_months("event_time", months))
    daily_sales = period_orders.groupBy("day").agg(
        count("*").alias("orders"), F.sum("total_amount").alias("gmv")
    )
    daily_commission = (
        with_commission_rate(
            join_order_lines(period_orders, lines, "day"), products, nodes
        )
        .groupBy("day")
        .agg(F.sum(whole(line_revenue() * col("commission_rate"))).alias("commission"))
    )
    daily_refunds = (
        deduplicate_events(
            events.filter(has_topic("payment", "refunded")),
            "order_id",
            "event_time",
            "amount",
        )
        .join(orders.filter(is_cancelled()), "order_id", "left_anti")
        .groupBy(to_date("event_time").alias("day"))
        .agg(F.sum("amount").alias("refunds"))
    )
    gmv = money_total("gmv")
    refunds = money_total("refunds")
    periods = union_all([daily_sales, daily_commission, daily_refunds]).select(
        "*", explode_grains("day", ("day", "month"))
    )
    return periods.groupBy("grain", "period_start").agg(
        total("orders").alias("orders"),
        gmv.alias("gmv"),
        safe_divide(gmv, total("orders")).alias("avg_order_value"),
        money_total("commission").alias("commission"),
        refunds.alias("refunds"),
        (gmv - refunds).cast(MONEY_TOTAL_TYPE).alias("net_revenue"),
        safe_divide(refunds, gmv).alias("refund_rate"),
    )


def tax_lines(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    shoppers: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """Return one row per completed order line and applicable tax rule, with the rule's jurisdiction."""
    completed_orders = with_shopper(
        orders.filter(all_not_null("completed_at")), shoppers, "customer_group"
    )
    completed_lines = join_order_lines(
        completed_orders,
        lines,
        "created_at",
        "completed_at",
        "ship_to",
        "customer_group",
    )
    taxed_lines = with_taxes(
        with_product(completed_lines, products, "product_type").withColumn(
            "base", line_revenue()
        ),
        rules,
    )
    return (
        taxed_lines.select("line_id", "completed_at", "base", inline("taxes"))
        .select(
            truncate_to_month("completed_at").alias("month"),
            coalesce("country", lit(ALL)).alias("country"),
            coalesce("province", lit(ALL)).alias("province"),
            "code",
            "tax_rate",
            "line_id",
            "base",
            "tax",
        )
        .withColumn(
            "jurisdiction", safe_partition_name(concat_ws("-", "country", "province"))
        )
    )


def build_tax_report(taxed_lines: DataFrame) -> DataFrame:
    """Aggregate taxable amount and tax collected by month, jurisdiction, tax code and rate."""
    return taxed_lines.groupBy("month", "country", "province", "code", "tax_rate").agg(
        money_total("base").alias("taxable_amount"),
        money_total("tax").alias("tax_collected"),
    )


def audit_totals(orders: DataFrame, lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Recompute each order's total from its lines, convert it to buyer currency and classify any discrepancy."""
    order_totals = lines.groupBy("order_id").agg(
        money_total(line_revenue()).alias("goods"),
        money_total("tax_amount").alias("line_tax"),
    )
    expected_total = whole(
        or_zero("goods") + or_zero("line_tax") + or_zero("shipping_amount")
    )
    difference = (col("total_amount") - col("expected_total")).cast(MONEY_TOTAL_TYPE)
    finding = first_match(
        {
            "no_lines": ~all_not_null("goods"),
            "ok": difference == 0,
            "double_tax": difference == col("line_tax"),
        },
        "mismatch",
    )
    recomputed = orders.join(order_totals, "order_id", "left").withColumn(
        "expected_total", expected_total
    )
    return to_buyer_currency(recomputed, rules, "expected_total", "buyer_total").select(
        "order_id",
        "expected_total",
        difference.alias("difference"),
        finding.alias("finding"),
        "buyer_total",
    )
