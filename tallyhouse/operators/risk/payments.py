"""Payment risk scoring with fixed rules and a fraud model trained on chargebacks."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p, when

from tallyhouse.functions.columns import (
    any_of,
    null_as_false,
    all_not_null,
    sum_flag_weights,
)
from tallyhouse.functions.events import (
    first_event,
    first_event_time,
    has_status,
    has_topic,
)
from tallyhouse.functions.numbers import or_zero
from tallyhouse.functions.times import DAY, elapsed
from tallyhouse.operators import classifier
from tallyhouse.operators.common import with_shopper
from tallyhouse.plans.lookback import with_rolling_count, sum_covering_intervals

# Thresholds and weights for the rule-based flags, and the score above which a payment is blocked.
MAX_DAILY_ATTEMPTS = 10
MAX_AMOUNT = 250_000_000
RISKY_COUNTRIES = ("XB", "XC")
FLAG_WEIGHTS = {"high_velocity": 40, "high_amount": 40, "risky_country": 30}
BLOCK_SCORE_THRESHOLD = 50

_NEW_ACCOUNT_DAYS = (1, 7, 30)
_NUMERIC_FEATURES = (
    "log_amount",
    "log_failures",
    *(f"newer_than_{days}" for days in _NEW_ACCOUNT_DAYS),
)


def flag_risky_payments(
    events: DataFrame,
    orders: DataFrame,
    risky_countries: Sequence[str] = RISKY_COUNTRIES,
    weights: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return payment attempts flagged for high velocity, a high amount or a risky shipping country, with risk scores."""
    attempts = (
        events.filter(has_topic("payment"))
        .groupBy("entity_key")
        .agg(first_event("amount", "customer_id", "order_id").alias("first"))
        .select("entity_key", "first.*")
    )
    rolling_counts = with_rolling_count(
        attempts, ["customer_id"], "event_time", "event_id", DAY, "recent"
    )
    recent_attempts = when(all_not_null("customer_id"), col("recent")).otherwise(0)
    flagged = rolling_counts.join(
        orders.select("order_id", "ship_to.country"), "order_id", "left"
    ).select(
        "entity_key",
        recent_attempts.alias("recent_attempts"),
        (recent_attempts > MAX_DAILY_ATTEMPTS).alias("high_velocity"),
        null_as_false(col("amount") > MAX_AMOUNT).alias("high_amount"),
        null_as_false(col("country").isin(*risky_countries)).alias("risky_country"),
    )
    return (
        flagged.filter(any_of(col(name) for name in FLAG_WEIGHTS))
        .withColumn("risk_score", sum_flag_weights(weights or FLAG_WEIGHTS))
        .withColumn("blocked", col("risk_score") > BLOCK_SCORE_THRESHOLD)
    )


def build_payment_features(
    events: DataFrame, orders: DataFrame, shoppers: DataFrame
) -> DataFrame:
    """Build point-in-time features for each captured payment as of its capture, plus the time of any chargeback."""
    transactions = (
        events.filter(has_topic("payment", "captured", "failed", "chargeback"))
        .groupBy("entity_key")
        .agg(
            first_event(
                "amount",
                "method",
                "customer_id",
                "order_id",
                where=has_status("captured"),
            ).alias("capture"),
            first_event("order_id", where=has_status("failed")).alias("failure"),
            first_event_time(has_status("chargeback")).alias("charged_back_at"),
        )
    )
    captures = transactions.filter(all_not_null("capture")).select(
        "entity_key", "charged_back_at", "capture.*"
    )
    failure_intervals = transactions.filter(all_not_null("failure.order_id")).select(
        "failure.order_id",
        col("failure.event_time").alias("starts"),
        lit(None).cast("timestamp").alias("ends"),
        lit(1).alias("failures"),
    )
    payments = sum_covering_intervals(
        captures, failure_intervals, ["order_id"], "event_time", ["failures"]
    )
    payments = payments.join(
        orders.select("order_id", "ship_to.country", "shipping_type"),
        "order_id",
        "left",
    )
    payments = with_shopper(payments, shoppers, "created_at").withColumn(
        "guest", ~all_not_null("created_at")
    )
    account_age_days = elapsed("created_at", "event_time", DAY)
    return payments.select(
        "entity_key",
        col("event_time").alias("captured_at"),
        "charged_back_at",
        log1p(F.abs(or_zero("amount"))).alias("log_amount"),
        log1p("failures").alias("log_failures"),
        *(
            null_as_false(account_age_days < days)
            .cast("double")
            .alias(f"newer_than_{days}")
            for days in _NEW_ACCOUNT_DAYS
        ),
        classifier.traits("method", "country", "shipping_type", "guest").alias(
            "traits"
        ),
    )


def train_fraud_model(payments: DataFrame, cutoff: datetime) -> PipelineModel:
    """Train a fraud classifier using only payments and chargebacks that occurred before ``cutoff``."""
    training_data = payments.filter(col("captured_at") < cutoff).select(
        null_as_false(col("charged_back_at") < cutoff).alias("is_fraud"),
        *_NUMERIC_FEATURES,
        "traits",
    )
    featurizers = [
        HashingTF(inputCol="traits", outputCol="trait_counts", numFeatures=1024),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, "trait_counts"], outputCol="features"
        ),
    ]
    return classifier.train(
        training_data, featurizers, "is_fraud", regParam=0.01, maxIter=30
    )
