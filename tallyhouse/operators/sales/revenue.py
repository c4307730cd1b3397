"""Revenue time series, forecasts and dashboard KPIs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    greatest,
    lag,
    lit,
    lower,
    make_dt_interval,
    make_interval,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    to_date,
    weekday,
    when,
)

from tallyhouse.functions.columns import lookup, explode_rows, or_unknown
from tallyhouse.functions.commerce import line_revenue
from tallyhouse.functions.events import has_event_type
from tallyhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    growth,
    money_total,
    or_zero,
    safe_divide,
    share,
)
from tallyhouse.functions.times import DAY, truncate_to_month, in_time_range
from tallyhouse.operators.common import join_order_lines, placed_orders
from tallyhouse.plans.reporting import explode_grains, fill_gaps

GRAINS = ("day", "week", "month")
DASHBOARD_WINDOW_DAYS = (1, 7, 30, 90, 365)
_GRAIN_DAYS = {"day": 1, "week": 7}
_GRAIN_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def _sales_measures() -> list[Column]:
    return [
        money_total("total_amount").alias("revenue"),
        count("*").alias("orders"),
        count_distinct("customer_id").alias("customers"),
    ]


def series(orders: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Return a gap-filled time series of revenue, orders and buyers, with period-over-period growth."""
    period_orders = placed_orders(orders).select(
        "total_amount", "customer_id", explode_grains("created_at", grains)
    )
    sales = period_orders.groupBy("grain", "period_start").agg(*_sales_measures())
    step = make_interval(
        months=lookup("grain", _GRAIN_MONTHS, 0), days=lookup("grain", _GRAIN_DAYS, 0)
    )
    grain_window = Window.partitionBy("grain").orderBy("period_start")
    return fill_gaps(sales, ["grain"], "period_start", step).withColumns(
        {
            "avg_order_value": safe_divide("revenue", "orders"),
            "revenue_growth": growth("revenue", lag("revenue").over(grain_window)),
            "order_growth": growth("orders", lag("orders").over(grain_window)),
        }
    )


def forecast(
    orders: DataFrame, as_of: datetime, horizon: int = 28, history_weeks: int = 26
) -> DataFrame:
    """Forecast daily revenue per channel for ``horizon`` days as a linear trend plus the mean residual per weekday.

    The ``forecast`` run starts at ``as_of``. The ``backtest`` run applies the same method one horizon earlier and
    includes actual revenue.
    """
    day = col("day")
    offset = col("offset")
    revenue = col("revenue")
    series_keys = ["channel", "run"]
    history_days = 7 * history_weeks
    daily_revenue = (
        placed_orders(orders, as_of - (history_days + horizon) * DAY, as_of)
        .groupBy(
            or_unknown("channel").alias("channel"), to_date("created_at").alias("day")
        )
        .agg(F.sum("total_amount").alias("revenue"))
    )
    runs = explode_rows(
        {"run": "forecast", "back": 0}, {"run": "backtest", "back": horizon}
    )
    daily_series = (
        daily_revenue.select("channel")
        .distinct()
        .select("*", runs)
        .withColumn("offset", explode(sequence(lit(-history_days), lit(horizon - 1))))
        .withColumn("day", date_add(lit(as_of.date()), offset - col("back")))
        .join(daily_revenue, ["channel", "day"], "left")
    )
    observed = when(offset < 0, or_zero(revenue).cast("double"))
    series_window = Window.partitionBy(*series_keys)
    trend = (
        regr_intercept(observed, offset).over(series_window)
        + regr_slope(observed, offset).over(series_window) * offset
    )
    weekday_effect = avg(observed - col("trend")).over(
        Window.partitionBy(*series_keys, weekday(day))
    )
    predictions = daily_series.withColumn("trend", trend).withColumn(
        "predicted", col("trend") + weekday_effect
    )
    return predictions.filter(offset >= 0).select(
        *series_keys,
        day,
        greatest("predicted", lit(0)).alias("forecast_revenue"),
        when(day < as_of.date(), or_zero(revenue)).alias("actual_revenue"),
    )


def summarize_by_status(orders: DataFrame) -> DataFrame:
    """Aggregate order count and amount by month and status, with share of monthly orders and month-over-month growth."""
    monthly = orders.groupBy(
        truncate_to_month("created_at").alias("month"), lower("status").alias("status")
    ).agg(count("*").alias("orders"), money_total("total_amount").alias("amount"))
    status_window = Window.partitionBy("status").orderBy("month")
    prev_month_orders = when(
        lag("month").over(status_window) == add_months("month", -1),
        lag("orders").over(status_window),
    )
    return monthly.withColumns(
        {
            "avg_order_value": safe_divide("amount", "orders"),
            "percentage": 100
            * safe_divide("orders", F.sum("orders").over(Window.partitionBy("month"))),
            "growth": growth("orders", prev_month_orders),
        }
    )


def compute_dashboard_kpis(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    events: DataFrame,
    as_of: datetime,
    window_days: Sequence[int] = DASHBOARD_WINDOW_DAYS,
) -> DataFrame:
    """Compute KPIs per trailing window ending at ``as_of``, with growth over the previous window of equal length."""
    windows = orders.sparkSession.range(0, 1, 1, 1).select(
        _explode_windows(window_days)
    )
    metrics = (
        windows.join(
            _compute_window_sales(orders, as_of, window_days), "span_days", "left"
        )
        .join(
            _compute_window_margins(orders, lines, products, as_of, window_days),
            "span_days",
            "left",
        )
        .join(
            _compute_window_conversion(events, as_of, window_days), "span_days", "left"
        )
    )
    revenue, order_count, customer_count = (
        or_zero(f"current.{name}") for name in ("revenue", "orders", "customers")
    )
    return metrics.select(
        "span_days",
        revenue.cast(MONEY_TOTAL_TYPE).alias("revenue"),
        order_count.alias("orders"),
        customer_count.alias("customers"),
        safe_divide(revenue, order_count).alias("avg_order_value"),
        safe_divide(revenue, "span_days").alias("avg_daily_revenue"),
        growth(revenue, "previous.revenue").alias("revenue_growth"),
        growth(order_count, "previous.orders").alias("order_growth"),
        growth(customer_count, "previous.customers").alias("customer_growth"),
        "gross_margin",
        "conversion_rate",
    )


def _explode_windows(window_days: Sequence[int]) -> Column:
    return explode(lit(list(window_days))).alias("span_days")


def _window_start(as_of: datetime, num_windows: int = 1) -> Column:
    return lit(as_of) - make_dt_interval(col("span_days") * num_windows)


def _compute_window_sales(
    orders: DataFrame, as_of: datetime, window_days: Sequence[int]
) -> DataFrame:
    recent_orders = placed_orders(orders, as_of - 2 * max(window_days) * DAY, as_of)
    period_sales = (
        recent_orders.select(
            "created_at", "total_amount", "customer_id", _explode_windows(window_days)
        )
        .filter(col("created_at") >= _window_start(as_of, 2))
        .groupBy(
            "span_days", (col("created_at") >= _window_start(as_of)).alias("is_current")
        )
        .agg(struct(*_sales_measures()).alias("sales"))
    )
    return period_sales.groupBy("span_days").agg(
        F.max(when(col("is_current"), col("sales"))).alias("current"),
        F.max(when(~col("is_current"), col("sales"))).alias("previous"),
    )


def _compute_window_margins(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    as_of: datetime,
    window_days: Sequence[int],
) -> DataFrame:
    costs = products.filter(col("cost_price").isNotNull()).select(
        "product_id", "cost_price"
    )
    recent_lines = join_order_lines(
        placed_orders(orders, as_of - max(window_days) * DAY, as_of),
        lines,
        "created_at",
    )
    cost_ratio = safe_divide(
        F.sum(col("quantity") * col("cost_price")), F.sum(line_revenue())
    )
    return (
        recent_lines.join(costs, "product_id")
        .select("*", _explode_windows(window_days))
        .filter(col("created_at") >= _window_start(as_of))
        .groupBy("span_days")
        .agg((1 - cost_ratio).alias("gross_margin"))
    )


def _compute_window_conversion(
    events: DataFrame, as_of: datetime, window_days: Sequence[int]
) -> DataFrame:
    recent_events = events.filter(
        col("session_id").isNotNull()
        & in_time_range("event_time", as_of - max(window_days) * DAY, as_of)
    )
    sessions = recent_events.groupBy("session_id").agg(
        F.max("event_time").alias("seen_at"),
        F.max(when(has_event_type("purchase"), col("event_time"))).alias("bought_at"),
    )
    return (
        sessions.select("*", _explode_windows(window_days))
        .filter(col("seen_at") >= _window_start(as_of))
        .groupBy("span_days")
        .agg(share(col("bought_at") >= _window_start(as_of)).alias("conversion_rate"))
    )
