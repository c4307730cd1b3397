"""A/B testing jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.commerce import not_deleted
from tallyhouse.operators.experiments import assignment, evaluation
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store


def variant_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to variants with a deterministic 50/50 split for each storefront experiment."""
    shop = Shop(spark, data_dir)
    return assignment.assign_variants(
        shop.shoppers.filter(not_deleted()), shop.storefront
    )


def experiment_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each variant against its control and write ``experiment_results``, sorted by experiment."""
    summary = evaluation.evaluate_experiments(Shop(spark, data_dir).storefront)
    return Store(spark, output_dir).publish(
        "experiment_results", summary, sort_by=["experiment"]
    )


def experiment_guardrails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly guardrail metrics, flagging variants that should be stopped or paused."""
    return evaluation.evaluate_guardrails(Shop(spark, data_dir).storefront)
