"""Recommendation jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import utc
from tallyhouse.operators.common import join_order_lines, placed_orders
from tallyhouse.operators.recommendations import baskets, buyers, vectors
from tallyhouse.plans.frames import materialize
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store

TRAINING_CUTOFF = utc(2025, 4, 1)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the "frequently bought together" list for each product."""
    shop = Shop(spark, data_dir)
    return baskets.find_cooccurring_products(
        join_order_lines(placed_orders(shop.orders), shop.lines).withColumnRenamed(
            "order_id", "basket"
        )
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Recommend ten unpurchased products to each customer with a purchase before ``cutoff``.

    Writes ``recommendations`` and ``recommendation_hit_rates``, a post-cutoff backtest against a popularity baseline.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    purchased = materialize(buyers.purchases(shop.orders, shop.lines, None, cutoff))
    popular_candidates = materialize(
        buyers.generate_popular_candidates(purchased, shop.products)
    )
    candidates = buyers.generate_copurchase_candidates(
        purchased, shop.products, popular_candidates
    )
    recommendations = store.publish(
        "recommendations", buyers.select_top_unpurchased(candidates, purchased)
    )
    recs_by_method = {
        "similar_buyers": recommendations,
        "popularity": buyers.select_top_unpurchased(popular_candidates, purchased),
    }
    holdout_purchases = buyers.purchases(shop.orders, shop.lines, cutoff, None)
    store.table("recommendation_hit_rates").replace(
        buyers.compute_hit_rates(recs_by_method, holdout_purchases)
    )
    return recommendations


def similar_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each product image embedding."""
    return vectors.find_nearest_neighbours(
        vectors.normalize_embeddings(Shop(spark, data_dir).embeddings)
    )
