"""Allocation of open order lines to warehouses and inventory batches."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    least,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.columns import null_as_false, all_not_null
from tallyhouse.functions.commerce import is_awaiting_fulfilment, free_stock
from tallyhouse.functions.geo import distance_km, has_coordinates
from tallyhouse.functions.numbers import or_zero
from tallyhouse.operators.common import join_order_lines, available_stock_by
from tallyhouse.operators.fulfilment.places import get_geocoded_warehouses
from tallyhouse.plans.allocation import allocate_fifo
from tallyhouse.plans.frames import (
    prepare_skew_join_lookup,
    broadcast_if_small,
    materialize,
    union_all,
)
from tallyhouse.plans.ordered import running_count, running_sum, scan

STOCK_KEYS = ["product_id", "warehouse_id"]
QUEUE_ORDER = ["can_wait", "created_at", "line_id"]


def can_wait() -> Column:
    """Return a sort key that is false for express orders, so they sort first."""
    return (~null_as_false(col("shipping_type") == "express")).alias("can_wait")


def warehouse_score(
    km: Column,
    stock: Column,
    quantity: Column,
    cost_ratio: Column,
    is_preferred: Column,
) -> Column:
    """Score a warehouse for an order line, mainly on distance, then stock coverage, operating cost and preference."""
    stock_coverage = least(stock / quantity, lit(1))
    cost_efficiency = 1 - coalesce(cost_ratio, lit(1))
    return (
        0.4 * (1000 - km)
        + 30 * stock_coverage
        + 10 * cost_efficiency
        + when(is_preferred, 2).otherwise(0)
    )


def allocate_to_warehouses(
    orders: DataFrame, lines: DataFrame, inventory: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Split each open line across the highest-scoring warehouses. Stock is not decremented between lines."""
    quantity = col("quantity")
    stock = col("stock")
    site = col("site")
    requested_lines = lines.filter(quantity > 0).withColumnRenamed(
        "warehouse_id", "preferred_id"
    )
    demand = join_order_lines(
        orders.filter(is_awaiting_fulfilment() & has_coordinates(col("ship_to"))),
        requested_lines,
        "ship_to",
    )
    supply = available_stock_by(inventory, *STOCK_KEYS).filter(stock > 0)
    supply = supply.join(
        broadcast_if_small(get_geocoded_warehouses(nodes)), "warehouse_id"
    )
    is_preferred = col("warehouse_id") == col("preferred_id")
    score = warehouse_score(
        distance_km(site, col("ship_to")),
        stock,
        quantity,
        site["cost_ratio"],
        is_preferred,
    )

    # A line has at most one candidate per warehouse, so these window partitions stay small.
    line_window = Window.partitionBy("line_id")
    higher_ranked_stock = (
        F.sum(stock).over(line_window.orderBy(desc("score"), "warehouse_id")) - stock
    )
    allocations = (
        demand.join(supply, "product_id")
        .withColumn("score", score)
        .select(
            "line_id",
            "warehouse_id",
            "score",
            least(stock, quantity - higher_ranked_stock).alias("allocated"),
            greatest(quantity - F.sum(stock).over(line_window), lit(0)).alias(
                "shortfall"
            ),
        )
    )
    return allocations.filter(col("allocated") > 0)


def build_allocation_queue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the open order lines that have an assigned warehouse, with their required ``units``."""
    eligible_lines = lines.filter((col("quantity") > 0) & all_not_null("warehouse_id"))
    queue = join_order_lines(
        orders.filter(is_awaiting_fulfilment()),
        eligible_lines,
        can_wait(),
        "created_at",
    )
    return queue.select(
        *STOCK_KEYS, *QUEUE_ORDER, col("quantity").cast("long").alias("units")
    )


def allocate_to_batches(
    queue: DataFrame, inventory: DataFrame, as_of: datetime
) -> DataFrame:
    """Allocate unexpired batches, earliest expiry first (FEFO). Each queued line is fully allocated or backordered."""
    expiry = col("expiry_date")
    batches = inventory.filter(
        (free_stock() > 0) & (expiry.isNull() | (expiry >= as_of.date()))
    ).select(*STOCK_KEYS, "inventory_id", "expiry_date", free_stock().alias("units"))
    expiry_order = [expiry.asc_nulls_last(), "inventory_id"]
    supplies = scan(batches, STOCK_KEYS, expiry_order, through=running_sum("units"))
    stock_totals = batches.groupBy(*STOCK_KEYS).agg(F.sum("units").alias("stock"))
    fulfillable_lines = _select_fulfillable_lines(
        queue.join(prepare_skew_join_lookup(stock_totals), STOCK_KEYS)
    )
    demands = scan(
        fulfillable_lines, STOCK_KEYS, QUEUE_ORDER, through=running_sum("units")
    )
    # Every allocation takes at least one unit, so a line's quantity bounds the size of its window partition.
    allocation_number = row_number().over(
        Window.partitionBy("demand.line_id").orderBy("supply.through")
    )
    allocations = allocate_fifo(demands, supplies, STOCK_KEYS).select(
        "demand.line_id",
        allocation_number.alias("draw_number"),
        "supply.inventory_id",
        "units",
    )
    return (
        queue.select("line_id")
        .join(allocations, "line_id", "left")
        .fillna(0, ["draw_number", "units"])
    )


def _select_fulfillable_lines(queue: DataFrame) -> DataFrame:
    """Greedily select lines in queue order, skipping any that exceed the remaining ``stock``.

    The queue prefix whose running total fits in stock is selected first. The remaining stock is then less than one
    line's quantity, and among later lines of q units only the first remaining / q can be fulfilled. Only those few
    candidates are processed sequentially, regardless of queue length.
    """
    columns = [*STOCK_KEYS, *QUEUE_ORDER, "units"]
    units = col("units")
    running_totals = materialize(
        scan(queue, STOCK_KEYS, QUEUE_ORDER, through=running_sum(units))
    )
    fits_in_stock = col("through") <= col("stock")
    remaining_stock = running_totals.groupBy(*STOCK_KEYS).agg(
        (F.max("stock") - or_zero(F.sum(when(fits_in_stock, units)))).alias("left")
    )
    tail = (
        running_totals.filter(~fits_in_stock)
        .join(prepare_skew_join_lookup(remaining_stock), STOCK_KEYS)
        .filter(units <= col("left"))
    )
    candidates = scan(tail, [*STOCK_KEYS, "units"], QUEUE_ORDER, alike=running_count())
    candidates = candidates.filter(col("alike") * units <= col("left"))

    def allocate_line(acc: Column, line: Column) -> Column:
        remaining = acc["left"] - line["units"]
        updated_acc = struct(
            remaining.alias("left"), array_append(acc["lines"], line).alias("lines")
        )
        return when(remaining >= 0, updated_acc).otherwise(acc)

    grouped_candidates = candidates.groupBy(*STOCK_KEYS, "left").agg(
        sort_array(collect_list(struct(*QUEUE_ORDER, "units"))).alias("waiting")
    )
    empty_lines = (
        array().cast(dict(grouped_candidates.dtypes)["waiting"]).alias("lines")
    )
    fulfillable_tail = grouped_candidates.select(
        *STOCK_KEYS,
        inline(
            aggregate("waiting", struct("left", empty_lines), allocate_line)["lines"]
        ),
    )
    return union_all(
        [running_totals.filter(fits_in_stock).select(columns), fulfillable_tail]
    )


def allocate_incoming_stock(
    queue: DataFrame, batch_allocations: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Allocate on-order stock to backordered lines in priority order, allowing partial allocations.

    Incoming stock is consumed in order of lead time. Returns each line's ``promised`` and ``uncovered`` units and the
    days until its last promised unit arrives.
    """
    backordered = queue.join(
        batch_allocations.filter(col("draw_number") == 0), "line_id", "left_semi"
    )
    demands = materialize(
        scan(backordered, STOCK_KEYS, QUEUE_ORDER, through=running_sum("units"))
    )
    incoming_stock = inventory.filter(col("quantity_on_order") > 0).select(
        *STOCK_KEYS,
        "inventory_id",
        "lead_time_days",
        col("quantity_on_order").alias("units"),
    )
    supplies = scan(
        incoming_stock,
        STOCK_KEYS,
        [asc_nulls_last("lead_time_days"), "inventory_id"],
        through=running_sum("units"),
    )
    incoming_allocations = (
        allocate_fifo(demands, supplies, STOCK_KEYS)
        .groupBy("demand.line_id")
        .agg(
            F.sum("units").alias("promised"),
            max_by("supply.lead_time_days", "supply.through").alias("wait_days"),
        )
    )
    return demands.join(incoming_allocations, "line_id", "left").select(
        "line_id",
        *STOCK_KEYS,
        or_zero("promised").alias("promised"),
        (col("units") - or_zero("promised")).alias("uncovered"),
        "wait_days",
    )
