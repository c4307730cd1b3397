"""Warehouse operations: fulfilments, pick lists, inspections and capacity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    greatest,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.columns import (
    first_match,
    null_as_false,
    all_not_null,
    hash_bucket,
)
from tallyhouse.functions.commerce import is_awaiting_fulfilment
from tallyhouse.functions.events import has_topic
from tallyhouse.functions.numbers import (
    MONEY_TYPE,
    ceil_div,
    divide_half_up,
    exact,
    money_total,
    or_zero,
    safe_divide,
)
from tallyhouse.operators.common import join_order_lines, placed_orders, with_product
from tallyhouse.operators.fulfilment.allocation import STOCK_KEYS, can_wait
from tallyhouse.plans.frames import prepare_skew_join_lookup, materialize
from tallyhouse.plans.ordered import running_count, scan

# Mandatory inspection thresholds, the sampling rate for other orders, and parcel weight tolerances.
HIGH_VALUE_THRESHOLD = 5_000_000
RETURN_RATE_THRESHOLD = "0.08"
SAMPLE_PERCENT = 10
WEIGHT_TOLERANCE = "0.05"
WEIGHT_TOLERANCE_GRAMS = 50


def split_by_warehouse(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one fulfilment per order and warehouse, prorating the cash-on-delivery amount by goods value.

    The rounding remainder goes to the last fulfilment, so the shares sum to the order total.
    """
    fulfilments = lines.groupBy("order_id", "warehouse_id").agg(
        F.sum("quantity").alias("units"),
        money_total("total_price").alias("goods_value"),
    )
    order_window = Window.partitionBy("order_id")
    sequence_window = order_window.orderBy(asc_nulls_last("warehouse_id"))
    cod_total = when(col("payment_method") == "cod", col("total_amount")).otherwise(0)
    fulfilment_number = col("fulfilment_number")
    prorated_amount = divide_half_up(
        cod_total * col("goods_value").cast(MONEY_TYPE), col("order_value"), 2
    )
    cod_share = coalesce(
        prorated_amount, when(fulfilment_number == 1, cod_total), lit(0)
    )
    preceding_shares = or_zero(
        F.sum("share").over(sequence_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    cod_amount = when(
        fulfilment_number == count("*").over(order_window), cod_total - preceding_shares
    ).otherwise(col("share"))
    return (
        join_order_lines(
            placed_orders(orders), fulfilments, "payment_method", "total_amount"
        )
        .withColumn("fulfilment_number", row_number().over(sequence_window))
        .withColumn("order_value", F.sum("goods_value").over(order_window))
        .withColumn("share", cod_share)
        .withColumn("cod_amount", cod_amount.cast(MONEY_TYPE))
        .select(
            "order_id",
            "fulfilment_number",
            "warehouse_id",
            "units",
            "goods_value",
            "cod_amount",
        )
    )


def build_picking_batches(
    orders: DataFrame, lines: DataFrame, inventory: DataFrame, batch_size: int = 20
) -> DataFrame:
    """Batch each warehouse's open orders, express first, and sequence each batch's products by bin location."""
    open_orders = orders.filter(is_awaiting_fulfilment())
    open_lines = join_order_lines(
        open_orders,
        lines.filter(all_not_null("warehouse_id")),
        can_wait(),
        "created_at",
    )
    sort_keys = ["can_wait", "created_at", "order_id"]
    open_lines = materialize(open_lines.select(*STOCK_KEYS, *sort_keys, "quantity"))
    queue = scan(
        open_lines.select("warehouse_id", *sort_keys).distinct(),
        ["warehouse_id"],
        sort_keys,
        turn=running_count(),
    )
    batches = queue.select(
        "warehouse_id", "order_id", ceil_div("turn", batch_size).alias("batch_number")
    )
    batch_keys = ["warehouse_id", "batch_number"]
    bins = inventory.groupBy(*STOCK_KEYS).agg(
        F.min("bin_location").alias("bin_location")
    )
    picks = (
        open_lines.join(batches, ["warehouse_id", "order_id"])
        .groupBy(*batch_keys, "product_id")
        .agg(
            F.sum("quantity").alias("units"), count_distinct("order_id").alias("orders")
        )
        .join(prepare_skew_join_lookup(bins), STOCK_KEYS, "left")
    )
    pick_route = scan(
        picks,
        batch_keys,
        [asc_nulls_last("bin_location"), "product_id"],
        pick_number=running_count(),
    )
    return pick_route.select(
        *batch_keys,
        "product_id",
        col("pick_number").cast("int"),
        "bin_location",
        "units",
        "orders",
    )


def flag_orders_for_inspection(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    events: DataFrame,
    high_value_threshold: int = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Flag orders for inspection by rule or deterministic sampling, and check packed weights against the tolerance."""
    line_grams = col("quantity").cast("long") * col("weight_grams")
    order_attributes = (
        with_product(lines, products, "is_fragile", "weight_grams")
        .join(
            prepare_skew_join_lookup(_compute_seller_history(orders, lines, events)),
            "seller_code",
            "left",
        )
        .groupBy("order_id")
        .agg(
            F.max("is_fragile").alias("fragile"),
            F.max(col("order_id") == col("first_order")).alias("new_seller"),
            F.max("often_returned").alias("flagged_seller"),
            when(count(line_grams) == count("*"), F.sum(line_grams)).alias(
                "expected_grams"
            ),
        )
    )
    rules = {name: col(name) for name in ("fragile", "new_seller", "flagged_seller")}
    expected_grams = col("expected_grams")
    tolerance = greatest(
        expected_grams * exact(WEIGHT_TOLERANCE), lit(WEIGHT_TOLERANCE_GRAMS)
    )
    checks = (
        placed_orders(orders)
        .join(order_attributes, "order_id")
        .select(
            "order_id",
            first_match(
                {"high_value": col("total_amount") > high_value_threshold} | rules
            ).alias("mandatory"),
            expected_grams,
            (F.abs(col("packed_grams") - expected_grams) <= tolerance).alias(
                "weight_ok"
            ),
            (hash_bucket(100, lit("inspection"), "order_id") < SAMPLE_PERCENT).alias(
                "sampled"
            ),
        )
    )
    return checks.withColumn("inspect", all_not_null("mandatory") | col("sampled"))


def _compute_seller_history(
    orders: DataFrame, lines: DataFrame, events: DataFrame
) -> DataFrame:
    returned_lines = (
        events.filter(has_topic("return"))
        .select("line_id", lit(True).alias("returned"))
        .distinct()
    )
    seller_lines = join_order_lines(
        orders, lines.filter(all_not_null("seller_code")), "created_at"
    ).join(returned_lines, "line_id", "left")
    return seller_lines.groupBy("seller_code").agg(
        F.min(struct("created_at", "order_id"))["order_id"].alias("first_order"),
        (count("returned") > count("*") * exact(RETURN_RATE_THRESHOLD)).alias(
            "often_returned"
        ),
    )


def compute_capacity_utilization(
    orders: DataFrame, lines: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compare each warehouse's orders per day and units per hour with its capacity limits."""
    hourly_volume = (
        join_order_lines(
            placed_orders(orders),
            lines.filter(all_not_null("warehouse_id")),
            "created_at",
        )
        .groupBy("warehouse_id", date_trunc("hour", "created_at").alias("hour"))
        .agg(
            count_distinct("order_id").alias("orders"), F.sum("quantity").alias("units")
        )
    )
    limits = nodes.select(
        col("node_id").alias("warehouse_id"), "orders_per_day", "units_per_hour"
    )
    return (
        hourly_volume.join(limits, "warehouse_id", "left")
        .groupBy("warehouse_id", to_date("hour").alias("day"))
        .agg(
            F.sum("orders").alias("orders"),
            safe_divide(F.sum("orders"), F.max("orders_per_day")).alias("utilisation"),
            F.max("units").alias("peak_units"),
            count_if(null_as_false(col("units") > col("units_per_hour"))).alias(
                "hours_over"
            ),
        )
    )
