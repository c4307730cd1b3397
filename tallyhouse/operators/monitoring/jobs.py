"""Monitoring jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.functions.times import SNAPSHOT
from tallyhouse.operators.monitoring import delivery, quality, volumes
from tallyhouse.plans.frames import materialize
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store


def event_loss_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check daily event counts for data loss and write the flagged days to ``event_loss_alerts``."""
    shop = Shop(spark, data_dir)
    results = materialize(
        volumes.detect_daily_event_loss(shop.storefront, shop.service)
    )
    Store(spark, output_dir).table("event_loss_alerts").replace(results.filter("alert"))
    return results


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 15-minute windows with anomalous traffic, searches, errors or sales relative to the preceding 24 hours."""
    return volumes.detect_anomalies(Shop(spark, data_dir).storefront)


def sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders, payments and other entities with missing, duplicate or out-of-order events."""
    return delivery.find_sequence_errors(Shop(spark, data_dir).service)


def event_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily throughput, failure rate and approximate delivery latency per topic."""
    return delivery.compute_latency_metrics(Shop(spark, data_dir).service)


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the service path and timing of each traced request."""
    return delivery.summarize_traces(Shop(spark, data_dir).service)


def data_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
    extra_checks: Sequence[quality.Check] = (),
) -> DataFrame:
    """Run the standard checks and any ``extra_checks``, and append the results to ``quality_results``."""
    shop = Shop(spark, data_dir)
    history = Store(spark, output_dir).table("quality_results")
    results = materialize(
        quality.run_checks(
            [*quality.build_standard_checks(as_of), *extra_checks], shop.read
        )
    )
    run_number = (
        history.read().agg(F.max("run_number")).first()[0] + 1
        if history.exists()
        else 1
    )
    history.append(
        results.withColumns({"run_number": lit(run_number), "as_of": lit(as_of)}).hint(
            "rebalance"
        )
    )
    return results
