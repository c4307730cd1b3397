"""Fulfilment jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.times import DAY, SNAPSHOT
from tallyhouse.operators.fulfilment import (
    allocation,
    lifecycle,
    picking,
    places,
    shipping,
)
from tallyhouse.plans.frames import materialize
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store


def warehouse_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each open order line to one or more warehouses."""
    shop = Shop(spark, data_dir)
    return allocation.allocate_to_warehouses(
        shop.orders, shop.lines, shop.inventory, shop.nodes
    )


def batch_allocation(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT
) -> DataFrame:
    """Allocate open order lines to inventory batches and identify backordered lines."""
    shop = Shop(spark, data_dir)
    return allocation.allocate_to_batches(
        materialize(allocation.build_allocation_queue(shop.orders, shop.lines)),
        shop.inventory,
        as_of,
    )


def backorder_allocation(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT
) -> DataFrame:
    """Allocate on-order stock to backordered lines and report the lead time for each line."""
    shop = Shop(spark, data_dir)
    queue = materialize(allocation.build_allocation_queue(shop.orders, shop.lines))
    return allocation.allocate_incoming_stock(
        queue,
        allocation.allocate_to_batches(queue, shop.inventory, as_of),
        shop.inventory,
    )


def fulfilment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each order into per-warehouse fulfilments with their cash-on-delivery amounts."""
    shop = Shop(spark, data_dir)
    return picking.split_by_warehouse(shop.orders, shop.lines)


def pick_lists(spark: SparkSession, data_dir: str, batch_size: int = 20) -> DataFrame:
    """Build a pick list for each batch of open orders, sequenced by bin location."""
    shop = Shop(spark, data_dir)
    return picking.build_picking_batches(
        shop.orders, shop.lines, shop.inventory, batch_size
    )


def quality_check_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders for pre-shipment inspection."""
    shop = Shop(spark, data_dir)
    return picking.flag_orders_for_inspection(
        shop.orders, shop.lines, shop.products, shop.service
    )


def warehouse_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily capacity utilization per warehouse."""
    shop = Shop(spark, data_dir)
    return picking.compute_capacity_utilization(shop.orders, shop.lines, shop.nodes)


def fulfilment_sla(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
) -> DataFrame:
    """Compute shipping SLA compliance and write orders with a warning or breach to ``late_orders``."""
    sla_checks = shipping.check_shipping_sla(Shop(spark, data_dir).orders, as_of)
    Store(spark, output_dir).table("late_orders").replace(
        sla_checks.filter(col("warned") | col("breached"))
    )
    return shipping.compute_service_levels(sla_checks)


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly performance metrics per carrier."""
    return shipping.compute_carrier_metrics(Shop(spark, data_dir).service)


def best_shipping_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best carrier for each order, by price and by speed."""
    shop = Shop(spark, data_dir)
    return shipping.select_best_rates(
        shop.orders, shop.lines, shop.products, shop.rules
    )


def order_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status history, handling duplicate events and backward status transitions."""
    return shipping.build_status_timeline(Shop(spark, data_dir).service)


def delivery_coverage(
    spark: SparkSession, data_dir: str, radius_km: float = 300
) -> DataFrame:
    """Find the warehouses within ``radius_km`` of each shipping address and estimate delivery dates."""
    shop = Shop(spark, data_dir)
    return places.compute_delivery_coverage(shop.orders, shop.nodes, radius_km)


def address_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each shipping address to a ward and check the match against the confidence threshold."""
    shop = Shop(spark, data_dir)
    return places.validate_addresses(shop.orders, shop.nodes)


def order_lifecycle_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
    completion_days: int = lifecycle.COMPLETION_DELAY.days,
) -> DataFrame:
    """Find due order actions (complete, hold, capture, refund, follow up) and append new ones to ``order_actions``."""
    shop = Shop(spark, data_dir)
    actions = materialize(
        lifecycle.find_due_actions(
            shop.orders, shop.service, as_of, completion_days * DAY
        )
    )
    timestamped_actions = actions.withColumn("issued_at", lit(as_of))
    Store(spark, output_dir).table("order_actions").append_new(
        timestamped_actions, ["order_id", "action"]
    )
    return actions
