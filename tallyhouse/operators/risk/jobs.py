"""Security and fraud jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.times import utc
from tallyhouse.operators import classifier
from tallyhouse.operators.risk import logins, payments
from tallyhouse.plans.frames import materialize
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store

FRAUD_CUTOFF = utc(2025, 1, 1)


def brute_force_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of failed logins from one IP address that suggest a brute-force attack."""
    return logins.detect_brute_force(Shop(spark, data_dir).storefront)


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect login attempts that imply an impossible travel speed since the last successful login."""
    return logins.detect_impossible_travel(Shop(spark, data_dir).storefront)


def payment_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payment attempts that trigger a risk rule and determine whether to block them."""
    shop = Shop(spark, data_dir)
    return payments.flag_risky_payments(shop.service, shop.orders)


def payment_fraud_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = FRAUD_CUTOFF,
) -> DataFrame:
    """Score payments captured at or after ``cutoff`` for fraud. Writes ``fraud_model`` and ``fraud_evaluation``."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    features = materialize(
        payments.build_payment_features(shop.service, shop.orders, shop.shoppers)
    )
    model = classifier.save_and_reload(
        payments.train_fraud_model(features, cutoff), store, "fraud_model"
    )
    predictions = classifier.score(
        model, features.filter(col("captured_at") >= cutoff), "fraud_score"
    )
    scores = materialize(
        predictions.select(
            "entity_key",
            all_not_null("charged_back_at").alias("is_fraud"),
            "fraud_score",
        )
    )
    store.table("fraud_evaluation").replace(
        classifier.evaluate_predictions(scores, "is_fraud", "fraud_score")
    )
    return scores
