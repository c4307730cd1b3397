"""Sales jobs."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import SNAPSHOT, midnight, in_time_range
from tallyhouse.operators.catalog.trees import category_ancestors
from tallyhouse.operators.sales import breakdowns, channels, daily, revenue
from tallyhouse.plans.frames import materialize, union_all
from tallyhouse.sources.feeds import (
    MARKET_B,
    parse_csv,
    parse_market_a,
    quarantine_malformed_records,
)
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store


def revenue_series(
    spark: SparkSession, data_dir: str, grains: Sequence[str] = revenue.GRAINS
) -> DataFrame:
    """Return daily, weekly and monthly time series of revenue, orders and buyers for charting."""
    return revenue.series(Shop(spark, data_dir).orders, grains)


def revenue_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT, horizon: int = 28
) -> DataFrame:
    """Forecast daily revenue per channel, with a backtest for evaluating accuracy."""
    return revenue.forecast(Shop(spark, data_dir).orders, as_of, horizon)


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly orders by status; the cancelled row gives the cancellation rate."""
    return revenue.summarize_by_status(Shop(spark, data_dir).orders)


def dashboard_overview(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT
) -> DataFrame:
    """Compute dashboard KPIs over trailing windows ranging from one day to one year."""
    shop = Shop(spark, data_dir)
    return revenue.compute_dashboard_kpis(
        shop.orders, shop.lines, shop.products, shop.storefront, as_of
    )


def sales_cube(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = breakdowns.CUBE_DIMENSIONS,
    measures: Mapping[str, Column] | None = None,
    start: date | None = None,
    end: date | None = None,
    categories: Sequence[int] = (),
    brands: Sequence[str] = (),
    statuses: Sequence[str] = (),
    warehouses: Sequence[int] = (),
) -> DataFrame:
    """Build a sales cube with all subtotals, using configurable dimensions, measures and filters."""
    shop = Shop(spark, data_dir)
    facts = breakdowns.build_sales_facts(
        shop.orders,
        shop.lines,
        shop.products,
        start,
        end,
        categories,
        brands,
        statuses,
        warehouses,
    )
    return breakdowns.build_revenue_cube(facts, dimensions, measures)


def top_sellers(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    count: int = 10,
    sort_by: str = "revenue",
) -> DataFrame:
    """Return the dashboard's top products and categories for a date range (all time by default)."""
    shop = Shop(spark, data_dir)
    facts = breakdowns.build_sales_facts(
        shop.orders, shop.lines, shop.products, start, end
    )
    facts = materialize(
        facts.select(
            "product", "category", "order_id", "quantity", "cost_price", "revenue"
        )
    )
    return union_all(
        breakdowns.rank_dimension_values(facts, dimension, count, sort_by)
        for dimension in ("product", "category")
    )


def product_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
) -> DataFrame:
    """Compute product metrics for the last 90 days. Writes ``product_performance`` and ``product_summary``."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    metrics = breakdowns.compute_product_metrics(
        shop.products, shop.orders, shop.lines, shop.storefront, shop.inventory, as_of
    )
    published = store.publish("product_performance", metrics)
    store.table("product_summary").replace(breakdowns.product_summary(published))
    return published


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales, margin and stock-out rate at every level of the category tree."""
    shop = Shop(spark, data_dir)
    ancestors = category_ancestors(shop.nodes)
    return breakdowns.compute_category_metrics(
        ancestors, shop.products, shop.orders, shop.lines, shop.inventory
    )


def daily_aggregation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Refresh ``daily_summary`` from ``start`` to ``end`` (exclusive), or for all days by default.

    Other days are left unchanged. If the last stored day is before ``start``, the run starts from that day instead
    to backfill missed runs.
    """
    shop = Shop(spark, data_dir)
    table = Store(spark, output_dir).table("daily_summary")
    if start and table.exists():
        start = min(start, table.read().agg(F.max("day")).first()[0] or start)
    metrics = daily.compute_daily_metrics(
        shop.orders,
        shop.lines,
        shop.shoppers,
        shop.storefront,
        shop.service,
        midnight(start),
        midnight(end),
    )
    table.replace_where(metrics, in_time_range("day", start, end))
    return table.read()


def marketplace_consolidation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare shop channels with external marketplaces. Writes ``channel_orders`` and ``ill_formed_records``."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    reports = quarantine_malformed_records(
        union_all([parse_market_a(shop.landing), parse_csv(shop.landing, MARKET_B)]),
        store,
    )
    channel_orders = store.publish(
        "channel_orders",
        channels.combine_channel_orders(shop.orders, reports, shop.rules),
    )
    return channels.build_channel_report(channel_orders)
