"""Product return jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.returns import requests
from tallyhouse.sources.shop import Shop


def return_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the eligibility and refund amount of each return request."""
    shop = Shop(spark, data_dir)
    return requests.apply_return_policy(
        requests.return_requests(shop.service), shop.orders, shop.lines, shop.products
    )


def return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score return requests for abuse risk and flag those that need manual review."""
    shop = Shop(spark, data_dir)
    return requests.score_risk(requests.return_requests(shop.service), shop.orders)


def return_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report return rates, top reasons and refund costs by category and SKU."""
    shop = Shop(spark, data_dir)
    return requests.build_return_report(
        requests.return_requests(shop.service), shop.orders, shop.lines, shop.products
    )
