"""Replenishment and inter-warehouse transfer planning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    sqrt,
    when,
)

from tallyhouse.functions.commerce import free_stock
from tallyhouse.functions.numbers import ceil_div, exact, floor_div
from tallyhouse.operators.common import available_stock_by
from tallyhouse.operators.inventory.levels import DEMAND_DAYS, STOCK_KEYS
from tallyhouse.plans.allocation import allocate_fifo

SAFETY_DAYS = 7
DEFAULT_LEAD_DAYS = 14

# Economic order quantity (EOQ) parameters.
PERIODS_PER_YEAR = 4
COST_PER_ORDER = 200_000
HOLDING_COST_RATE = "0.2"

IMBALANCE_TOLERANCE = "0.2"


def plan_replenishment(inventory: DataFrame, demand: DataFrame) -> DataFrame:
    """Compute safety stock, reorder level and order quantity for each product that a warehouse stocks and sells."""
    stock_positions = inventory.groupBy(*STOCK_KEYS).agg(
        F.sum(free_stock() + col("quantity_on_order")).alias("stock_position"),
        coalesce(F.max("lead_time_days"), lit(DEFAULT_LEAD_DAYS))
        .cast("long")
        .alias("lead_days"),
        F.max("unit_cost").alias("unit_cost"),
    )
    units_sold = col("demand")
    shortfall = col("reorder_level") - col("stock_position")
    order_quantity = when(
        shortfall >= 0,
        greatest(shortfall, _economic_order_quantity(units_sold, col("unit_cost"))),
    )
    return (
        demand.filter(units_sold > 0)
        .join(stock_positions, STOCK_KEYS)
        .withColumn("safety_stock", ceil_div(units_sold * SAFETY_DAYS, DEMAND_DAYS))
        .withColumn(
            "reorder_level",
            ceil_div(units_sold * (col("lead_days") + SAFETY_DAYS), DEMAND_DAYS),
        )
        .withColumn("order_quantity", order_quantity.otherwise(0))
        .drop("lead_days", "unit_cost")
    )


def _economic_order_quantity(demand: Column, unit_cost: Column) -> Column:
    """Compute the EOQ, rounded up. Rounding up before ``sqrt`` is equivalent and avoids floating-point error."""
    numerator = demand.cast("decimal(20,0)") * (2 * PERIODS_PER_YEAR * COST_PER_ORDER)
    return when(
        unit_cost > 0,
        ceil(sqrt(ceil_div(numerator, unit_cost * exact(HOLDING_COST_RATE)))),
    ).otherwise(1)


def plan_transfers(inventory: DataFrame) -> DataFrame:
    """Plan transfers from warehouses with a surplus to those with a deficit, largest imbalances first.

    A warehouse qualifies if its relative deviation from the product's mean stock exceeds ``IMBALANCE_TOLERANCE``.
    """
    # After aggregation a product has one row per warehouse, so these window partitions stay small.
    product_window = Window.partitionBy("product_id")
    stock = greatest("stock", lit(0))
    warehouse_count = count("*").over(product_window)
    total_stock = F.sum(stock).over(product_window)
    scaled_excess = stock * warehouse_count - total_stock
    is_unbalanced = F.abs(scaled_excess) > total_stock * exact(IMBALANCE_TOLERANCE)
    allocation_window = Window.partitionBy("product_id", "gives").orderBy(
        desc("units"), "warehouse_id"
    )
    imbalances = (
        available_stock_by(inventory, *STOCK_KEYS)
        .withColumns(
            {
                "gives": scaled_excess > 0,
                "units": when(
                    is_unbalanced, floor_div(F.abs(scaled_excess), warehouse_count)
                ),
            }
        )
        .filter(col("units") > 0)
        .withColumn("through", F.sum("units").over(allocation_window))
    )
    return allocate_fifo(
        imbalances.filter(~col("gives")), imbalances.filter("gives"), ["product_id"]
    ).select(
        "product_id",
        col("supply.warehouse_id").alias("from_warehouse_id"),
        col("demand.warehouse_id").alias("to_warehouse_id"),
        col("units").alias("quantity"),
    )
