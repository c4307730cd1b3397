"""Test job options, predicate pushdown and column pruning."""

from datetime import date

import pytest
from pyspark.sql.functions import col, count_distinct

from tallyhouse.functions.times import utc
from tallyhouse.operators.behaviour.carts import merge_open_carts
from tallyhouse.operators.catalog.jobs import attribute_grid
from tallyhouse.operators.migration.jobs import field_change_audit
from tallyhouse.operators.sales.daily import compute_daily_metrics
from tallyhouse.operators.sales.jobs import revenue_series, sales_cube
from tallyhouse.sources.shop import Shop
from tests.builders import at, make_df, collect_by_key, collect_rows
from tests.comparison import assert_tables_equal, run_sql


def test_sales_cube_accepts_custom_dimensions_measures_and_filters(spark, small):
    cube = sales_cube(
        spark,
        small,
        dimensions=["channel"],
        measures={"buyers": count_distinct("customer_id")},
        start=date(2025, 1, 1),
        end=date(2025, 6, 1),
        statuses=["Completed", "cancelled"],
        warehouses=[1043, 1044],
    )
    reference_sql = """
        SELECT coalesce(channel, 'unknown') AS channel, count(DISTINCT customer_id) AS buyers
        FROM shop_orders JOIN order_lines USING (order_id)
        WHERE created_at >= '2025-01-01' AND created_at < '2025-06-01' AND warehouse_id IN (1043, 1044)
          AND lower(status) IN ('completed', 'cancelled')
        GROUP BY ALL"""
    assert_tables_equal(
        cube.filter("level = 0").select("channel", "buyers"),
        run_sql(reference_sql, small),
    )


def test_total_revenue_is_consistent_across_grains(spark, small):
    series = revenue_series(spark, small, grains=["day", "quarter", "year"])
    assert (
        len({total for _, total in series.groupBy("grain").sum("revenue").collect()})
        == 1
    )


def test_attribute_grid_offset_and_keyset_pagination_match(spark, small):
    attributes = {"warranty_months": "number", "series": "text"}
    first_page, second_page = (
        collect_rows(attribute_grid(spark, small, attributes, page_size=100, page=page))
        for page in (1, 2)
    )
    assert list(first_page[0]) == ["product_id", *attributes]
    assert (
        collect_rows(
            attribute_grid(
                spark, small, attributes, page_size=100, after=first_page[-1]
            )
        )
        == second_page
    )


def test_field_change_audit_filters_by_table_and_time(spark, small):
    since = utc(2025, 3, 1)
    stock_changes = field_change_audit(spark, small, table_prefix="").filter(
        "source_table = 'stock_item'"
    )
    filtered = field_change_audit(spark, small, table_prefix="stock", since=since)
    assert 0 < filtered.count() < stock_changes.count()
    assert_tables_equal(filtered, stock_changes.filter(col("changed_at") >= since))


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(("strategy", "quantity"), [("sum", 99), ("max", 70)])
def test_guest_cart_merges_by_capped_sum_or_max(strategy, quantity):
    add_event = {"event_type": "add_to_cart", "product_id": 1}
    events = [
        add_event | {"cart_id": "guest", "quantity": 70},
        {"event_type": "login", "customer_id": 1},
        add_event | {"cart_id": "own", "customer_id": 1, "quantity": 40},
    ]
    merged = merge_open_carts(
        make_df("storefront_events", events, session_id="s", event_time=at()),
        at(),
        strategy,
    )
    assert collect_by_key(merged, "customer_id", "quantity", "from_guest") == {
        1: (quantity, True)
    }


def test_daily_metrics_push_down_date_filter_and_prune_columns(spark, small, capsys):
    shop = Shop(spark, small)
    metrics = compute_daily_metrics(
        shop.orders,
        shop.lines,
        shop.shoppers,
        shop.storefront,
        shop.service,
        utc(2025, 6, 1),
    )
    metrics.explain("formatted")
    plan = capsys.readouterr().out
    assert all(
        f"GreaterThanOrEqual({column}," in plan
        for column in ("created_at", "shipped_at", "event_time")
    )
    assert not any(
        column in plan for column in ("user_agent", "notes", "ship_to", "email")
    )
