"""Feature engineering and model training for customer churn prediction."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, log1p, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.times import DAY, elapsed
from tallyhouse.operators import classifier
from tallyhouse.operators.common import placed_orders, with_shopper

CHURN_HORIZON = 90 * DAY
_ACTIVITY_DAYS = (30, 90, 180, 365)
_NUMERIC_FEATURES = (
    "idle_days",
    "tenure_days",
    "orders",
    "spend",
    *(f"orders_{days}" for days in _ACTIVITY_DAYS),
)


def build_churn_features(
    orders: DataFrame, shoppers: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build features and a churn label for each buyer, using orders before ``cutoff`` for the features.

    ``churned`` is true if the buyer placed no order in the ``CHURN_HORIZON`` starting at ``cutoff``.
    """
    is_before_cutoff = col("created_at") < cutoff
    order_age_days = when(is_before_cutoff, elapsed("created_at", lit(cutoff), DAY))
    buyers = (
        placed_orders(orders, end=cutoff + CHURN_HORIZON)
        .filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.min(is_before_cutoff).alias("churned"),
            F.min(order_age_days).alias("idle_days"),
            F.max(order_age_days).alias("tenure_days"),
            count_if(is_before_cutoff).alias("orders"),
            greatest(F.sum(when(is_before_cutoff, col("total_amount"))), lit(0)).alias(
                "spend"
            ),
            *(
                count_if(order_age_days <= days).alias(f"orders_{days}")
                for days in _ACTIVITY_DAYS
            ),
        )
    )
    return with_shopper(
        buyers.filter(col("orders") > 0), shoppers, "customer_group", "country"
    ).select(
        "customer_id",
        "churned",
        *(log1p(name).alias(name) for name in _NUMERIC_FEATURES),
        classifier.traits("customer_group", "country").alias("traits"),
    )


def train(orders: DataFrame, shoppers: DataFrame, cutoff: datetime) -> PipelineModel:
    """Train on features as of ``cutoff - CHURN_HORIZON``, so that all labels are known by ``cutoff``."""
    featurizers = [
        HashingTF(inputCol="traits", outputCol="trait_counts", numFeatures=256),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, "trait_counts"], outputCol="features"
        ),
    ]
    examples = build_churn_features(orders, shoppers, cutoff - CHURN_HORIZON).drop(
        "customer_id"
    )
    return classifier.train(examples, featurizers, "churned", regParam=0.02, maxIter=30)
