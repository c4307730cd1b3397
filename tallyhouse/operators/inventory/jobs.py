"""Inventory jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.times import SNAPSHOT, utc
from tallyhouse.operators.inventory import (
    forecast,
    ledger,
    levels,
    planning,
    reservations,
)
from tallyhouse.plans.frames import materialize
from tallyhouse.plans.merging import merge
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store

FORECAST_CUTOFF = utc(2025, 6, 2)


def stock_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
) -> DataFrame:
    """Flag low-stock, overstocked and expiring batches. Writes ``stock_alerts``."""
    return Store(spark, output_dir).publish(
        "stock_alerts", levels.alerts(Shop(spark, data_dir).inventory, as_of)
    )


def stock_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
) -> DataFrame:
    """Correct reserved quantities in the stored ``inventory`` and write discrepancies to ``stock_corrections``."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    inventory = store.working_copy("inventory", shop.inventory, "inventory_id")
    reconciled = materialize(ledger.reconcile(inventory, shop.service, as_of))
    has_discrepancy = (col("reserved_drift") != 0) | (col("count_difference") != 0)
    store.table("stock_corrections").replace(reconciled.filter(has_discrepancy))
    store.table("inventory").replace(
        _merge_corrections(inventory, reconciled, "quantity_reserved", "live_reserved")
    )
    return reconciled


def stock_ledger_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored ``inventory`` levels from the ledger. Writes ``stock_movements`` with running balances."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    inventory = store.working_copy("inventory", shop.inventory, "inventory_id")
    balances = store.publish(
        "stock_movements", ledger.compute_running_balances(shop.service)
    )
    rebuilt_levels = materialize(ledger.rebuild_stock_levels(balances, shop.inventory))
    store.table("inventory").replace(
        _merge_corrections(inventory, rebuilt_levels, "quantity_available", "balance")
    )
    return rebuilt_levels


def inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the stock on hand using FIFO, LIFO, weighted average cost and latest cost."""
    shop = Shop(spark, data_dir)
    return ledger.compute_valuation(shop.inventory, shop.service)


def inventory_turnover(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT
) -> DataFrame:
    """Report stock levels and turnover by warehouse and product type."""
    shop = Shop(spark, data_dir)
    return levels.turnover(
        shop.inventory,
        shop.products,
        levels.compute_recent_demand(shop.orders, shop.lines, as_of),
    )


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each warehouse's products to ABC classes by revenue contribution."""
    shop = Shop(spark, data_dir)
    return levels.classify_abc(shop.orders, shop.lines)


def replenishment_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT
) -> DataFrame:
    """Compute the quantities each warehouse should order from its suppliers."""
    shop = Shop(spark, data_dir)
    return planning.plan_replenishment(
        shop.inventory, levels.compute_recent_demand(shop.orders, shop.lines, as_of)
    )


def transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers that rebalance stock across warehouses."""
    return planning.plan_transfers(Shop(spark, data_dir).inventory)


def reservation_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
) -> DataFrame:
    """Report reservation outcomes. Writes ``expired_reservations``, whose stock should be released."""
    outcomes = materialize(
        reservations.reservations(Shop(spark, data_dir).service, as_of)
    )
    Store(spark, output_dir).table("expired_reservations").replace(
        outcomes.filter(col("outcome") == "expired")
    )
    return reservations.build_outcome_report(outcomes)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast four weeks of product demand from ``cutoff``. Writes ``demand_forecasts`` and ``forecast_accuracy``."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    results = store.publish(
        "demand_forecasts", forecast.backtest(shop.orders, shop.lines, cutoff)
    )
    store.table("forecast_accuracy").replace(forecast.evaluate_forecast(results))
    return results.drop("naive_units")


def _merge_corrections(
    inventory: DataFrame, corrections: DataFrame, target_col: str, source_col: str
) -> DataFrame:
    updates = corrections.select("inventory_id", col(source_col).alias(target_col))
    # Cast to long because a sum of many movements can overflow a 32-bit integer.
    widened = inventory.withColumn(target_col, col(target_col).cast("long"))
    return merge(widened, updates, ["inventory_id"], [target_col], insert=False)
