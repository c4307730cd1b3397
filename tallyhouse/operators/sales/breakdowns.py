"""Sales by product, category and any other dimension of an order line."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    lower,
    when,
    year,
)

from tallyhouse.functions.columns import all_of, or_unknown
from tallyhouse.functions.commerce import (
    is_cancelled,
    is_active_product,
    line_revenue,
    not_deleted,
)
from tallyhouse.functions.events import deduplicate_events, has_event_type
from tallyhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_total,
    or_zero,
    safe_divide,
    share,
)
from tallyhouse.functions.times import DAY, midnight, truncate_to_month, in_time_range
from tallyhouse.operators.common import (
    join_order_lines,
    placed_orders,
    available_stock_by,
    with_product,
)
from tallyhouse.plans.frames import broadcast_if_small, materialize, overall
from tallyhouse.plans.ranking import top_per_key, with_top_rank
from tallyhouse.plans.reporting import cube

CUBE_DIMENSIONS = ("year", "category", "brand", "seller")


def build_sales_facts(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    start: date | None = None,
    end: date | None = None,
    categories: Sequence[int] = (),
    brands: Sequence[str] = (),
    statuses: Sequence[str] = (),
    warehouses: Sequence[int] = (),
) -> DataFrame:
    """Return order lines enriched with reporting dimensions.

    Lines are filtered by the date range and each non-empty list. If ``statuses`` is empty, every status except
    cancelled is included.
    """
    status_filter = (
        lower("status").isin([status.lower() for status in statuses])
        if statuses
        else ~is_cancelled()
    )
    filtered_orders = orders.filter(
        status_filter & in_time_range("created_at", midnight(start), midnight(end))
    )
    filters = {"category_id": categories, "brand": brands, "warehouse_id": warehouses}
    enriched = with_product(
        lines, products, "category_id", "brand", "product_type", "cost_price"
    )
    enriched = enriched.filter(
        all_of(
            col(name).isin(list(values)) for name, values in filters.items() if values
        )
    )
    # This join leaves the lines partitioned by order, so counting distinct orders later needs no extra shuffle.
    return join_order_lines(
        filtered_orders.hint("merge"), enriched, "created_at", "customer_id", "channel"
    ).withColumns(
        {
            "year": year("created_at"),
            "month": truncate_to_month("created_at"),
            "product": col("product_id"),
            "category": col("category_id"),
            "seller": col("seller_code"),
            "warehouse": col("warehouse_id"),
            "revenue": line_revenue(),
        }
    )


def build_revenue_cube(
    facts: DataFrame,
    dimensions: Sequence[str] = CUBE_DIMENSIONS,
    measures: Mapping[str, Column] | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Aggregate revenue and measures for every subset of dimensions, with share of total and top-N ranks per level."""
    if measures is None:
        measures = {"units": F.sum("quantity"), "orders": count_distinct("order_id")}
    filled_facts = facts.withColumns({name: or_unknown(name) for name in dimensions})
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    cells = materialize(
        cube(
            filled_facts,
            dimensions,
            money_total("revenue").alias("revenue"),
            *agg_exprs
        )
    )
    grand_total = overall(
        cells.filter(col("level") == 2 ** len(dimensions) - 1), F.sum("revenue")
    )
    revenue_shares = cells.withColumn(
        "percentage", 100 * safe_divide("revenue", grand_total)
    )
    return with_top_rank(revenue_shares, ["level"], "revenue", dimensions, top_n)


def rank_dimension_values(
    facts: DataFrame, dimension: str, top_n: int, sort_by: str = "revenue"
) -> DataFrame:
    """Return the top N values of a dimension by revenue, units or orders, with margin and share of total revenue."""
    cost = col("quantity") * col("cost_price")
    metrics = materialize(
        facts.groupBy(
            lit(dimension).alias("dimension"),
            or_unknown(dimension).alias("dimension_value"),
        ).agg(
            money_total("revenue").alias("revenue"),
            F.sum("quantity").alias("units"),
            count_distinct("order_id").alias("orders"),
            (
                1
                - safe_divide(
                    F.sum(cost), F.sum(when(cost.isNotNull(), col("revenue")))
                )
            ).alias("margin"),
        )
    )
    top_values = top_per_key(
        metrics, ["dimension"], [desc(sort_by), "dimension_value"], top_n
    )
    return top_values.withColumn(
        "percentage", 100 * safe_divide("revenue", overall(metrics, F.sum("revenue")))
    )


def compute_product_metrics(
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    events: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    lookback_days: int = 90,
    top_n: int = 100,
) -> DataFrame:
    """Compute recent sales, traffic, conversion, stock and margin per non-deleted product, and rank the top sellers."""
    start = as_of - lookback_days * DAY
    sales = (
        join_order_lines(placed_orders(orders, start, as_of), lines)
        .groupBy("product_id")
        .agg(
            money_total(line_revenue()).alias("revenue"),
            F.sum("quantity").alias("units"),
            count_distinct("order_id").alias("orders"),
        )
    )
    traffic_events = events.filter(
        has_event_type("product_view", "add_to_cart")
        & in_time_range("event_time", start, as_of)
    )
    traffic = (
        deduplicate_events(traffic_events, "product_id", "event_type")
        .groupBy("product_id")
        .agg(
            count_if(has_event_type("product_view")).alias("views"),
            count_if(has_event_type("add_to_cart")).alias("cart_adds"),
        )
    )
    base_metrics = materialize(
        products.filter(not_deleted())
        .select("product_id", "cost_price")
        .join(sales, "product_id", "left")
        .join(traffic, "product_id", "left")
        .join(available_stock_by(inventory, "product_id"), "product_id", "left")
        .withColumn("revenue", or_zero("revenue").cast(MONEY_TOTAL_TYPE))
        .fillna(0, ["units", "orders", "views", "cart_adds", "stock"])
    )
    metrics = base_metrics.withColumns(
        {
            "conversion_rate": safe_divide("orders", "views"),
            "popularity": safe_divide("units", overall(base_metrics, F.max("units"))),
            "margin": safe_divide(
                col("revenue") - col("units").cast("decimal(18,0)") * col("cost_price"),
                "revenue",
            ),
        }
    )
    return with_top_rank(
        metrics.drop("cost_price"),
        [],
        "revenue",
        ["product_id"],
        top_n,
        where=col("revenue") > 0,
    )


def product_summary(metrics: DataFrame) -> DataFrame:
    """Return one row with the total, sold and out-of-stock product counts and the average conversion rate."""
    return metrics.agg(
        count("*").alias("products"),
        count_if(col("orders") > 0).alias("products_sold"),
        count_if(col("stock") <= 0).alias("out_of_stock"),
        avg("conversion_rate").alias("avg_conversion_rate"),
    )


def compute_category_metrics(
    ancestors: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    inventory: DataFrame,
) -> DataFrame:
    """Compute monthly sales, margin and stock-out rate per category, including its descendants.

    ``ancestors`` is a closure table that maps each ``category_id`` to every ``ancestor_id``, including itself.
    """
    ancestors = broadcast_if_small(ancestors)
    cost = col("quantity") * col("cost_price")
    enriched = with_product(lines, products, "category_id", "cost_price")
    sales = (
        join_order_lines(
            placed_orders(orders),
            enriched,
            truncate_to_month("created_at").alias("month"),
        )
        .join(ancestors, "category_id")
        .groupBy("ancestor_id", "month")
        .agg(
            money_total(line_revenue()).alias("gmv"),
            count_distinct("order_id").alias("orders"),
            (
                1
                - safe_divide(
                    F.sum(cost), F.sum(when(cost.isNotNull(), line_revenue()))
                )
            ).alias("margin"),
        )
    )
    stockouts = (
        products.filter(is_active_product())
        .join(available_stock_by(inventory, "product_id"), "product_id", "left")
        .join(ancestors, "category_id")
        .groupBy("ancestor_id")
        .agg(share(or_zero("stock") <= 0).alias("stockout_rate"))
    )
    return sales.join(stockouts, "ancestor_id", "left").withColumnRenamed(
        "ancestor_id", "category_id"
    )
