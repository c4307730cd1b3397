"""Personalized search ranking and per-customer product visibility."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, day, desc, month, size, year

from tallyhouse.functions.columns import null_as_false, all_not_null
from tallyhouse.functions.commerce import is_active_product
from tallyhouse.functions.numbers import or_zero, safe_divide
from tallyhouse.operators.common import join_order_lines, with_product
from tallyhouse.operators.search.analysis import get_distinct_phrases
from tallyhouse.operators.search.retrieval import (
    PAGE_SIZE,
    relevance_order,
    match_product_names,
)
from tallyhouse.plans.frames import (
    prepare_skew_join_lookup,
    materialize,
    repartition_scan,
)
from tallyhouse.plans.ranking import top_per_key

VIEWER_COLUMNS = ("date_of_birth", "customer_group", "country")


def is_restricted() -> Column:
    """Return whether a product's visibility rules are enforced."""
    return null_as_false(col("visibility.enforcement") == "hard")


def is_visible(as_of: datetime) -> Column:
    """Return whether the viewer passes a product's enforced age, group and country rules.

    A null viewer attribute fails any rule that depends on it.
    """
    rule = col("visibility")
    birth_date = col("date_of_birth")
    is_before_birthday = (
        month(birth_date) * 100 + day(birth_date) > as_of.month * 100 + as_of.day
    )
    age = as_of.year - year(birth_date) - is_before_birthday.cast("int")

    def check_list_rule(rule_name: str, condition: Column) -> Column:
        return ~null_as_false(size(rule[rule_name]) > 0) | condition

    meets_min_age = rule["min_age"].isNull() | null_as_false(age >= rule["min_age"])
    in_group = null_as_false(
        array_contains(rule["allowed_groups"], col("customer_group"))
    )
    not_blocked = all_not_null("country") & ~null_as_false(
        array_contains(rule["blocked_countries"], col("country"))
    )
    return ~is_restricted() | (
        meets_min_age
        & check_list_rule("allowed_groups", in_group)
        & check_list_rule("blocked_countries", not_blocked)
    )


def compute_type_affinity(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``affinity``, the fraction of a customer's product interactions that involve each product type."""
    counts = (
        with_product(interactions, products, "product_type")
        .groupBy("customer_id", "product_type")
        .count()
    )
    totals = counts.groupBy("customer_id").agg(F.sum("count").alias("total"))
    return counts.join(totals, "customer_id").select(
        "customer_id", "product_type", safe_divide("count", "total").alias("affinity")
    )


def rerank(
    events: DataFrame,
    products: DataFrame,
    shoppers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Filter each customer's result page to visible products and rerank it by purchase affinity."""
    searches = materialize(
        get_distinct_phrases(events.filter(all_not_null("customer_id")), "customer_id")
    )
    hits = match_product_names(
        repartition_scan(products.filter(is_active_product()), "product_id"),
        searches.select("phrase").distinct(),
    )
    pages = top_per_key(
        hits, ["phrase"], [desc("relevance"), "product_id"], PAGE_SIZE
    ).drop("position")
    affinities = compute_type_affinity(
        join_order_lines(
            orders.filter(all_not_null("customer_id")), lines, "customer_id"
        ),
        products,
    )
    scored = (
        searches.join(shoppers.select("customer_id", *VIEWER_COLUMNS), "customer_id")
        .join(
            prepare_skew_join_lookup(
                with_product(pages, products, "product_type", "visibility")
            ),
            "phrase",
        )
        .filter(is_visible(as_of))
        .join(affinities, ["customer_id", "product_type"], "left")
        .withColumn("score", col("relevance") + or_zero("affinity"))
    )
    ranked = top_per_key(
        scored, ["customer_id", "phrase"], relevance_order(), PAGE_SIZE
    )
    return ranked.select("customer_id", "phrase", "position", "product_id", "score")
