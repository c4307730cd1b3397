"""Customer jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.commerce import not_deleted
from tallyhouse.functions.times import SNAPSHOT, utc
from tallyhouse.operators import classifier
from tallyhouse.operators.customers import churn, profiles, retention, segments
from tallyhouse.plans.frames import materialize
from tallyhouse.plans.merging import diff_membership, merge
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store

CHURN_CUTOFF = utc(2025, 4, 1)


def customer_profiles(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT
) -> DataFrame:
    """Return each customer's order count, spend, recency and preferred categories."""
    shop = Shop(spark, data_dir)
    return profiles.build_purchase_profiles(
        shop.shoppers, shop.orders, shop.lines, shop.products, as_of
    )


def customer_breakdown(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT,
    attributes: Sequence[str] = ("segment", "status", "customer_group", "country"),
) -> DataFrame:
    """Summarize customer count and value by each attribute (by default segment, status, group and country)."""
    shop = Shop(spark, data_dir)
    enriched_customers = profiles.with_order_history(
        shop.shoppers.filter(not_deleted()), shop.orders, as_of
    )
    return segments.summarize_by_attribute(enriched_customers, attributes)


def customer_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT
) -> DataFrame:
    """Compute monthly customer growth, retention and value metrics."""
    shop = Shop(spark, data_dir)
    return retention.compute_monthly_metrics(
        shop.shoppers, shop.orders, shop.service, as_of
    )


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
) -> DataFrame:
    """Compute the retention matrix by registration cohort and publish it as ``cohort_retention``."""
    shop = Shop(spark, data_dir)
    return Store(spark, output_dir).publish(
        "cohort_retention",
        retention.compute_cohort_retention(shop.shoppers, shop.orders, as_of),
    )


def rfm_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
) -> DataFrame:
    """Update the RFM segment in the ``shoppers`` table for customers who ordered in the past year.

    Also writes ``rfm_movements`` and ``rfm_summary``.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    shoppers = store.working_copy("shoppers", shop.shoppers, "customer_id")
    rfm_scores = segments.compute_rfm_scores(shop.orders, shoppers, as_of)
    labels = rfm_scores.select("customer_id", "segment")
    old_labels = (
        shoppers.filter(all_not_null("segment"))
        .join(labels, "customer_id", "left_semi")
        .select(labels.columns)
    )
    store.table("rfm_movements").replace(diff_membership(old_labels, labels))
    store.table("rfm_summary").replace(
        segments.summarize_segments(rfm_scores, "spend", rfm_scores)
    )
    store.table("shoppers").replace(
        merge(shoppers, labels, ["customer_id"], ["segment"], insert=False)
    )
    return rfm_scores


def lifetime_value_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT
) -> DataFrame:
    """Compute each buyer's lifetime value and its quintile."""
    shop = Shop(spark, data_dir)
    return segments.segment_by_lifetime_value(shop.orders, shop.shoppers, as_of)


def rule_based_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
) -> DataFrame:
    """Apply the marketing segmentation rules. Appends to ``segment_memberships`` and overwrites ``segment_summary``."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    accounts = shop.shoppers.filter(not_deleted()).select(
        "customer_id", *segments.STRING_RULE_FIELDS
    )
    enriched_customers = materialize(
        profiles.with_order_history(accounts, shop.orders, as_of)
    )
    members = materialize(
        segments.segment_by_rules(enriched_customers, shop.rules, as_of)
    )
    store.table("segment_memberships").append_new(members, ["customer_id", "segment"])
    summary = segments.summarize_segments(
        members.join(enriched_customers, "customer_id"),
        "total_spent",
        enriched_customers,
    )
    store.table("segment_summary").replace(summary)
    return members


def guest_order_linking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match guest orders to customer accounts and backfill ``customer_id`` in the ``shop_orders`` table."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    orders = store.working_copy("shop_orders", shop.orders, "order_id")
    links = materialize(profiles.link_guest_orders(orders, shop.shoppers))
    updated_orders = merge(
        orders,
        links.filter(all_not_null("customer_id")),
        ["order_id"],
        ["customer_id"],
        insert=False,
    )
    store.table("shop_orders").replace(updated_orders)
    return links


def churn_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CHURN_CUTOFF,
) -> DataFrame:
    """Return each buyer's predicted probability of not ordering in the 90 days from ``cutoff``, with the actual label.

    Writes ``churn_model`` and ``churn_evaluation``.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    model = classifier.save_and_reload(
        churn.train(shop.orders, shop.shoppers, cutoff), store, "churn_model"
    )
    predictions = classifier.score(
        model,
        churn.build_churn_features(shop.orders, shop.shoppers, cutoff),
        "churn_score",
    )
    scores = materialize(predictions.select("customer_id", "churned", "churn_score"))
    store.table("churn_evaluation").replace(
        classifier.evaluate_predictions(scores, "churned", "churn_score")
    )
    return scores
