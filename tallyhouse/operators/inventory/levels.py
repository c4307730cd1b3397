"""Stock alerts, turnover and ABC classification."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.columns import (
    first_match,
    explode_rows,
    or_unknown,
    all_not_null,
)
from tallyhouse.functions.commerce import free_stock, line_revenue
from tallyhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    exact,
    money_total,
    or_zero,
    safe_divide,
    total,
)
from tallyhouse.functions.times import DAY
from tallyhouse.operators.common import join_order_lines, placed_orders, with_product
from tallyhouse.plans.ordered import key_total, running_count, running_sum, scan
from tallyhouse.plans.reporting import rollup

STOCK_KEYS = ["warehouse_id", "product_id"]
DEMAND_DAYS = 90
EXPIRY_NOTICE_DAYS = 30

# Upper bound of each class, as a cumulative share of warehouse revenue.
ABC_THRESHOLDS = {"A": "0.80", "B": "0.95"}


def compute_recent_demand(
    orders: DataFrame, lines: DataFrame, as_of: datetime
) -> DataFrame:
    """Sum the units sold per warehouse and product over the last ``DEMAND_DAYS`` days."""
    order_lines = join_order_lines(
        placed_orders(orders, as_of - DEMAND_DAYS * DAY, as_of), lines
    )
    return order_lines.groupBy(*STOCK_KEYS).agg(F.sum("quantity").alias("demand"))


def alerts(inventory: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per batch and alert (low stock, overstock or expiring). Only low-stock alerts have a priority."""
    free_units = free_stock()
    reorder_point = col("reorder_point")
    available = col("quantity_available")
    priority = first_match(
        {
            "critical": free_units <= 0,
            "high": 4 * free_units <= reorder_point,
            "medium": 2 * free_units <= reorder_point,
        },
        "low",
    )
    is_expiring = (available > 0) & (
        col("expiry_date") <= as_of.date() + EXPIRY_NOTICE_DAYS * DAY
    )
    checks = explode_rows(
        {
            "alert_type": "low_stock",
            "raised": free_units <= reorder_point,
            "priority": priority,
        },
        {
            "alert_type": "overstock",
            "raised": available > col("max_stock_level"),
            "priority": None,
        },
        {"alert_type": "expiring", "raised": is_expiring, "priority": None},
    )
    return (
        inventory.select("*", checks)
        .filter("raised")
        .select(
            "inventory_id",
            "alert_type",
            "product_id",
            "warehouse_id",
            free_units.alias("free_stock"),
            "priority",
        )
    )


def turnover(inventory: DataFrame, products: DataFrame, demand: DataFrame) -> DataFrame:
    """Roll up stock, value, shortages and turnover per warehouse and product type, per warehouse and overall."""
    stock_totals = inventory.groupBy(*STOCK_KEYS).agg(
        F.sum("quantity_available").alias("units"),
        F.sum("quantity_reserved").alias("reserved"),
        F.sum(col("quantity_available") * col("unit_cost")).alias("value"),
        total("reorder_point").alias("reorder_point"),
    )
    enriched = with_product(
        stock_totals.join(demand, STOCK_KEYS, "left"),
        products,
        "product_type",
        "cost_price",
    ).withColumns(
        {
            "warehouse": or_unknown("warehouse_id"),
            "product_type": or_unknown("product_type"),
        }
    )
    free_units = col("units") - col("reserved")
    units_sold = or_zero("demand")
    return rollup(
        enriched,
        ["warehouse", "product_type"],
        count("*").alias("holdings"),
        F.sum("units").alias("units"),
        F.sum("reserved").alias("reserved"),
        money_total("value").alias("stock_value"),
        count_if(free_units <= 0).alias("out_of_stock"),
        count_if((free_units > 0) & (free_units <= col("reorder_point"))).alias(
            "low_stock"
        ),
        count_if((free_units > 0) & (units_sold == 0)).alias("slow_movers"),
        safe_divide(total(units_sold * col("cost_price")), F.sum("value")).alias(
            "turnover"
        ),
        safe_divide(DEMAND_DAYS * F.sum(free_units), F.sum(units_sold)).alias(
            "days_of_supply"
        ),
    )


def classify_abc(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank each warehouse's products by revenue and classify them by the cumulative share of higher-ranked products."""
    revenue = col("revenue")
    product_revenue = (
        join_order_lines(
            placed_orders(orders), lines.filter(all_not_null("warehouse_id"))
        )
        .groupBy(*STOCK_KEYS)
        .agg(money_total(line_revenue()).alias("revenue"))
        .filter(revenue > 0)
    )
    ranked = scan(
        product_revenue,
        ["warehouse_id"],
        [revenue.desc(), "product_id"],
        position=running_count(),
        through=running_sum(revenue),
        overall=key_total(revenue),
    )
    preceding_revenue = col("through").cast(MONEY_TOTAL_TYPE) - revenue
    total_revenue = col("overall").cast(MONEY_TOTAL_TYPE)
    abc_class = first_match(
        {
            name: preceding_revenue < total_revenue * exact(threshold)
            for name, threshold in ABC_THRESHOLDS.items()
        },
        "C",
    )
    return ranked.select(
        *product_revenue.columns,
        "position",
        safe_divide("through", total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class")
    )
