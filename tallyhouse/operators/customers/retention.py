"""Customer growth and retention metrics."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    sequence,
    when,
)

from tallyhouse.functions.columns import explode_rows
from tallyhouse.functions.events import deduplicate_events, has_topic
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, or_zero, safe_divide, total
from tallyhouse.functions.times import MICROSECOND, truncate_to_month
from tallyhouse.operators.common import placed_orders
from tallyhouse.plans.frames import union_all


def compute_cohort_retention(
    shoppers: DataFrame, orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute monthly revenue and retention (the share of the cohort that ordered) for each registration cohort."""
    cohort_months = (
        shoppers.groupBy(truncate_to_month("created_at").alias("cohort_month"))
        .agg(count("*").alias("cohort_size"))
        .select(
            "*", _explode_months("cohort_month", as_of).alias("months_since", "month")
        )
    )
    activity = (
        _aggregate_monthly_spend(shoppers, orders)
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("buyers"), F.sum("spend").alias("revenue"))
    )
    return cohort_months.join(activity, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        or_zero("buyers").alias("buyers"),
        safe_divide(or_zero("buyers"), "cohort_size").alias("retention"),
        or_zero("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
    )


def compute_monthly_metrics(
    shoppers: DataFrame, orders: DataFrame, service_events: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute monthly growth, retention, churn, lifetime value and acquisition cost since the first registration."""
    registrations = shoppers.groupBy(
        truncate_to_month("created_at").alias("month")
    ).agg(count("*").alias("joined"))
    marketing_spend = (
        deduplicate_events(
            service_events.filter(has_topic("marketing")), "event_time", "amount"
        )
        .groupBy(truncate_to_month("event_time").alias("month"))
        .agg(F.sum("amount").alias("marketing"))
    )
    # Replicate each month's rows into all later months, so that summing by report month gives running totals.
    history = union_all(
        [registrations, marketing_spend, _aggregate_monthly_buyers(shoppers, orders)]
    )
    exploded = history.select(
        "*", _explode_months("month", as_of).alias("age", "report_month")
    )

    def sum_current_month(column_name: str) -> Column:
        return total(when(col("age") == 0, col(column_name)))

    new_customers = sum_current_month("joined")
    total_customers = total("joined")
    retention = when(
        total_customers > new_customers,
        safe_divide(sum_current_month("returned"), sum_current_month("active_before")),
    )
    monthly_metrics = exploded.groupBy(col("report_month").alias("month")).agg(
        new_customers.alias("new_customers"),
        total_customers.alias("total_customers"),
        sum_current_month("active").alias("active_customers"),
        safe_divide(new_customers, total_customers - new_customers).alias("growth"),
        retention.alias("retention"),
        (1 - retention).alias("churn"),
        safe_divide(total("spend"), total_customers).alias("avg_lifetime_value"),
        safe_divide(sum_current_month("marketing"), new_customers).alias(
            "acquisition_cost"
        ),
    )
    return monthly_metrics.filter(col("total_customers") > 0)


def _aggregate_monthly_spend(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum each shopper's spend for every month in which they placed an order."""
    grouped_orders = placed_orders(orders).groupBy(
        "customer_id", truncate_to_month("created_at").alias("month")
    )
    cohorts = shoppers.select(
        "customer_id", truncate_to_month("created_at").alias("cohort_month")
    )
    return grouped_orders.agg(F.sum("total_amount").alias("spend")).join(
        cohorts, "customer_id"
    )


def _aggregate_monthly_buyers(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly spend and the number of buyers active in that month, in the previous month and in both."""
    current_and_next_month = explode_rows(
        {"month": col("month"), "spend": col("spend"), "is_own": True},
        {"month": add_months("month", 1), "spend": None, "is_own": False},
    )
    exploded = _aggregate_monthly_spend(shoppers, orders).select(
        "customer_id", current_and_next_month
    )
    customer_activity = exploded.groupBy("customer_id", "month").agg(
        F.sum("spend").alias("spend"),
        F.max("is_own").alias("now"),
        F.max(~col("is_own")).alias("before"),
    )
    return customer_activity.groupBy("month").agg(
        F.sum("spend").alias("spend"),
        count_if("now").alias("active"),
        count_if("before").alias("active_before"),
        count_if(col("now") & col("before")).alias("returned"),
    )


def _explode_months(start_col: str, as_of: datetime) -> Column:
    """Generate (offset, month) rows from ``start_col`` through the last month that began before ``as_of``."""
    last_month: date = (as_of - MICROSECOND).date().replace(day=1)
    return posexplode(
        when(
            col(start_col) <= last_month,
            sequence(start_col, lit(last_month), expr("INTERVAL 1 MONTH")),
        )
    )
