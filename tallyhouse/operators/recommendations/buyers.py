"""Item-based collaborative filtering, backtested against a popularity baseline."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, lit, sequence

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.commerce import is_active_product
from tallyhouse.functions.numbers import or_zero, safe_divide, share
from tallyhouse.operators.common import join_order_lines, placed_orders
from tallyhouse.operators.recommendations.baskets import find_cooccurring_products
from tallyhouse.plans.frames import overall, union_all
from tallyhouse.plans.ordered import key_total, running_count, scan
from tallyhouse.plans.ranking import top_per_key

NUM_RECOMMENDATIONS = 10

# Neighbours kept per product, the buyer pseudocount that shrinks scores from rare products, and the weight of
# global popularity relative to one purchase.
NUM_NEIGHBOURS = 30
DAMPING_BUYERS = 10
POPULARITY_WEIGHT = 2.0

_PURCHASE_KEYS = ["customer_id", "product_id"]


def purchases(
    orders: DataFrame, lines: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the distinct products that each customer ordered in a period."""
    customer_orders = placed_orders(orders, start, end).filter(
        all_not_null("customer_id")
    )
    return (
        join_order_lines(customer_orders, lines, "customer_id")
        .select(*_PURCHASE_KEYS)
        .distinct()
    )


def generate_popular_candidates(
    purchased: DataFrame, products: DataFrame, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return enough of the most popular active products per customer to leave ``top_k`` after excluding purchases."""
    active_products = products.filter(is_active_product()).select("product_id")
    buyer_counts = active_products.join(
        purchased.groupBy("product_id").count(), "product_id", "left"
    ).fillna(0)
    ranked = scan(
        buyer_counts,
        [],
        [desc("count"), "product_id"],
        place=running_count(),
        overall=key_total("count"),
    )
    candidate_counts = purchased.groupBy("customer_id").agg(
        (count("*") + top_k).alias("needed")
    )
    ranks = candidate_counts.select(
        "customer_id", explode(sequence(lit(1), "needed")).alias("place")
    )
    top_products = ranked.filter(
        col("place") <= overall(candidate_counts, F.max("needed"))
    )
    return ranks.join(top_products, "place").select(
        *_PURCHASE_KEYS, or_zero(safe_divide("count", "overall")).alias("score")
    )


def generate_copurchase_candidates(
    purchased: DataFrame, products: DataFrame, popular_candidates: DataFrame
) -> DataFrame:
    """Score candidates by their co-purchase rate with each customer's products, blended with popularity.

    A customer's full history is treated as one basket, so purchases co-occur regardless of how far apart they were.
    """
    neighbours = find_cooccurring_products(
        purchased.withColumnRenamed("customer_id", "basket"), NUM_NEIGHBOURS
    )
    damped_confidence = col("together") / (
        col("together") / col("confidence") + DAMPING_BUYERS
    )
    active_products = products.filter(is_active_product()).select(
        col("product_id").alias("other_product_id")
    )
    scores = purchased.join(
        neighbours.join(active_products, "other_product_id", "left_semi"), "product_id"
    ).select(
        "customer_id",
        col("other_product_id").alias("product_id"),
        damped_confidence.alias("score"),
    )
    popularity_scores = popular_candidates.withColumn(
        "score", POPULARITY_WEIGHT * col("score")
    )
    return (
        scores.unionByName(popularity_scores)
        .groupBy(*_PURCHASE_KEYS)
        .agg(F.round(F.sum("score"), 9).alias("score"))
    )


def select_top_unpurchased(
    candidates: DataFrame, purchased: DataFrame, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's ``top_k`` highest-scoring candidates, excluding products they already purchased."""
    unpurchased = candidates.join(purchased, _PURCHASE_KEYS, "left_anti")
    top_candidates = top_per_key(
        unpurchased, ["customer_id"], [desc("score"), "product_id"], top_k
    )
    return top_candidates.select("customer_id", "position", "product_id", "score")


def compute_hit_rates(
    recs_by_method: dict[str, DataFrame], holdout_purchases: DataFrame
) -> DataFrame:
    """Compute each method's hit rate: the fraction of customers who later bought a recommended product."""
    recommendations = union_all(
        df.withColumn("method", lit(method)) for method, df in recs_by_method.items()
    )
    customer_hits = (
        recommendations.join(
            holdout_purchases.withColumn("hit", lit(True)), _PURCHASE_KEYS, "left"
        )
        .groupBy("method", "customer_id")
        .agg(F.max("hit").alias("hit"))
    )
    return customer_hits.groupBy("method").agg(
        count("*").alias("customers"),
        count_if("hit").alias("hits"),
        share("hit").alias("hit_rate"),
    )
