"""Customer segmentation by RFM (recency, frequency, monetary) score, lifetime value or configurable rules."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    when,
)

from tallyhouse.functions.columns import first_match, lookup, explode_rows, or_unknown
from tallyhouse.functions.commerce import is_effective_at, not_deleted
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, floor_div, mean, safe_divide
from tallyhouse.functions.times import DAY, elapsed, years_before
from tallyhouse.operators.customers.profiles import compute_order_history
from tallyhouse.plans.frames import broadcast_if_small, materialize, overall
from tallyhouse.plans.ordered import key_total, running_sum, scan
from tallyhouse.plans.ranking import top_per_key
from tallyhouse.plans.rules import get_active_rules

TOP_SCORE = 5
VALUE_SEGMENTS = {1: "very_low", 2: "low", 3: "medium", 4: "high", 5: "top"}
NUMERIC_RULE_FIELDS = {
    "total_orders": "orders",
    "total_spent": "total_spent",
    "idle_days": "idle_days",
}
STRING_RULE_FIELDS = ("email", "customer_group")


def rfm_segment() -> Column:
    """Map the ``r``, ``f`` and ``m`` scores to a segment. Conditions overlap, so the first match takes precedence."""
    r, f, m = col("r"), col("f"), col("m")
    return first_match(
        {
            "Champions": (r >= 4) & (f >= 4) & (m >= 4),
            "Loyal Customers": (r >= 3) & (f >= 3),
            "New Customers": (r >= 4) & (f == 1),
            "Potential Loyalists": (r >= 4) & (f >= 2) & (m <= 2),
            "At-Risk Customers": (r <= 2) & (f >= 3),
            "Lost Customers": (r == 1) & (f == 1),
        },
        "Other",
    )


def compute_rfm_scores(
    orders: DataFrame, shoppers: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute RFM quintile scores and segments for customers who ordered in the last year, flagging segment changes."""
    history = compute_order_history(
        orders.filter(col("created_at") >= years_before(as_of, 1)), as_of
    )
    buyers = materialize(
        history.join(shoppers.select("customer_id", "segment"), "customer_id").select(
            "customer_id",
            col("idle_days").alias("recency_days"),
            col("orders").alias("frequency"),
            col("total_spent").alias("spend"),
            col("segment").alias("old_segment"),
        )
    )
    metrics = {"r": -col("recency_days"), "f": col("frequency"), "m": col("spend")}
    return (
        buyers.withColumns(_quintile_scores(buyers, metrics))
        .withColumn("segment", rfm_segment())
        .withColumn("changed", ~col("segment").eqNullSafe(col("old_segment")))
        .drop("old_segment")
    )


def segment_by_lifetime_value(
    orders: DataFrame, shoppers: DataFrame, as_of: datetime
) -> DataFrame:
    """Segment buyers by lifetime value quintile and compute their annualized spend since registration."""
    history = compute_order_history(orders, as_of).join(
        shoppers.filter(not_deleted()), "customer_id"
    )
    tenure_years = greatest(elapsed("created_at", lit(as_of), 365 * DAY), lit(1))
    ltv = col("total_spent").alias("lifetime_value")
    buyers = materialize(
        history.select(
            "customer_id",
            "orders",
            ltv,
            safe_divide(ltv, tenure_years).alias("yearly_value"),
        )
    )
    scored = buyers.withColumns(
        _quintile_scores(buyers, {"fifth": col("lifetime_value")})
    )
    return scored.withColumn("segment", lookup("fifth", VALUE_SEGMENTS)).drop("fifth")


def _quintile_scores(df: DataFrame, metrics: dict[str, Column]) -> dict[str, Column]:
    """Build a 1-5 score expression for each metric, based on the exact fraction of rows with a lower value.

    Only distinct values are ranked, and only the quintile lower bounds (up to five per metric) are collected.
    """
    values = (
        {"merit": name, "value": metric.cast(MONEY_TOTAL_TYPE)}
        for name, metric in metrics.items()
    )
    histogram = df.select(explode_rows(*values)).groupBy("merit", "value").count()
    ranked = scan(
        histogram,
        ["merit"],
        ["value"],
        worse=running_sum("count", inclusive=False),
        size=key_total("count"),
    )
    score = (floor_div(TOP_SCORE * col("worse"), col("size")) + 1).alias("score")
    bounds = ranked.groupBy("merit", score).agg(F.min("value").alias("value")).collect()
    return {
        name: array_max(
            array(
                lit(1),
                *(
                    when(metric >= bound.value, bound.score)
                    for bound in bounds
                    if bound.merit == name
                )
            )
        )
        for name, metric in metrics.items()
    }


def segment_by_rules(
    profiles: DataFrame, rules: DataFrame, as_of: datetime, top_n: int = 2
) -> DataFrame:
    """Return each customer's ``top_n`` segments, ranked by the total priority of the matching segment rules."""
    null_number = lit(None).cast(MONEY_TOTAL_TYPE)
    null_text = lit(None).cast("string")
    numeric_fields = (
        {
            "field_name": field,
            "number": col(column).cast(MONEY_TOTAL_TYPE),
            "text": null_text,
        }
        for field, column in NUMERIC_RULE_FIELDS.items()
    )
    string_fields = (
        {"field_name": field, "number": null_number, "text": col(field)}
        for field in STRING_RULE_FIELDS
    )
    number = col("number")
    threshold = col("rule_value")
    predicates = {
        "gt": number > threshold,
        "lt": number < threshold,
        "eq": number == threshold,
        "contains": col("text").contains(col("rule_text")),
    }
    scores = (
        profiles.select("customer_id", explode_rows(*numeric_fields, *string_fields))
        .join(
            broadcast_if_small(
                get_active_rules(rules, "segment").filter(is_effective_at(as_of))
            ),
            "field_name",
        )
        .filter(lookup("operation", predicates))
        .groupBy("customer_id", col("code").alias("segment"))
        .agg(F.sum("priority").alias("score"))
    )
    return top_per_key(
        scores.filter(col("score") > 0),
        ["customer_id"],
        [desc("score"), "segment"],
        top_n,
    )


def summarize_by_attribute(profiles: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute customer count, percentage and mean lifetime value for each value of each attribute in a single pass."""
    dimensions = explode_rows(
        *(
            {"dimension": name, "dimension_value": or_unknown(name)}
            for name in attributes
        )
    )
    summary = (
        profiles.select("orders", "total_spent", dimensions)
        .groupBy("dimension", "dimension_value")
        .agg(
            count("*").alias("customers"),
            count_if(col("orders") > 0).alias("buyers"),
            mean("total_spent").alias("avg_lifetime_value"),
        )
    )
    total_customers = F.sum("customers").over(Window.partitionBy("dimension"))
    return summary.withColumn(
        "percentage", 100 * safe_divide("customers", total_customers)
    )


def summarize_segments(
    members: DataFrame, spend_col: str, population: DataFrame
) -> DataFrame:
    """Compute customer count, population share and mean spend per segment."""
    summary = members.groupBy("segment").agg(
        count("*").alias("customers"), mean(spend_col).alias("avg_spend")
    )
    return summary.withColumn(
        "share", safe_divide("customers", overall(population, count("*")))
    )
