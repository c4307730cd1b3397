"""Weekly demand forecasting and backtesting."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    when,
)

from tallyhouse.functions.numbers import or_zero, safe_divide, total
from tallyhouse.functions.times import DAY, truncate_to_period
from tallyhouse.operators.common import join_order_lines, placed_orders
from tallyhouse.plans.frames import materialize, overall

WEEK = 7 * DAY

# Weekly decay factor for exponential smoothing, and the weight of the prior (the catalog mean) in recent weeks.
DECAY = 0.93
PRIOR_WEEKS = 1.0


def compute_weekly_demand(
    orders: DataFrame, lines: DataFrame, end: datetime
) -> DataFrame:
    """Sum the ``units`` ordered per product and week. Weeks start on Monday."""
    order_lines = join_order_lines(
        placed_orders(orders, end=end),
        lines,
        truncate_to_period("created_at", "week").alias("week_start"),
    )
    return order_lines.groupBy("product_id", "week_start").agg(
        F.sum("quantity").alias("units")
    )


def backtest(
    orders: DataFrame, lines: DataFrame, cutoff: datetime, horizon_weeks: int = 4
) -> DataFrame:
    """Forecast ``horizon_weeks`` of demand from ``cutoff``, alongside actuals and a naive last-week baseline.

    ``cutoff`` must be a Monday, and only earlier orders feed the forecast.

    Most products sell rarely and a few orders are very large, so a simple average is dominated by noise. Demand is
    therefore exponentially smoothed on a log scale, shrunk towards the catalog mean, and then rescaled so that
    the forecasts sum to the catalog's smoothed demand.
    """
    if cutoff.weekday() != 0:
        raise ValueError("The cutoff must be a Monday.")
    demand = materialize(
        compute_weekly_demand(orders, lines, cutoff + horizon_weeks * WEEK)
    )
    age_weeks = datediff(lit(cutoff.date()), "week_start") / 7 - 1
    weight = (1 - DECAY) * F.pow(DECAY, age_weeks)
    units = greatest("units", lit(0))
    levels = materialize(
        demand.filter(age_weeks >= 0)
        .groupBy("product_id")
        .agg(
            F.sum(weight * log1p(units)).alias("log_level"),
            F.sum(weight * units).alias("level"),
            total(when(age_weeks == 0, units)).alias("naive_units"),
        )
    )
    prior_weight = PRIOR_WEEKS * (1 - DECAY)
    base_forecast = expm1(
        (col("log_level") + prior_weight * overall(levels, avg("log_level")))
        / (1 + prior_weight)
    )
    bias_correction = or_zero(
        overall(levels, safe_divide(F.sum("level"), F.sum(expm1("log_level"))))
    )
    horizon = explode(
        lit([(cutoff + week * WEEK).date() for week in range(horizon_weeks)])
    ).alias("week_start")
    forecasts = levels.withColumn(
        "forecast_units", F.round(base_forecast * bias_correction, 6)
    ).select("*", horizon)
    return forecasts.join(demand, ["product_id", "week_start"], "left").select(
        "product_id",
        "week_start",
        "forecast_units",
        or_zero("units").alias("actual_units"),
        "naive_units",
    )


def evaluate_forecast(results: DataFrame) -> DataFrame:
    """Return one row with the forecast-to-actual ratio and the mean squared log errors of the forecast and baseline."""

    def mean_squared_log_error(forecast_col: str) -> Column:
        return avg(
            F.pow(log1p(forecast_col) - log1p(greatest("actual_units", lit(0))), 2)
        )

    return results.agg(
        safe_divide(F.sum("forecast_units"), F.sum("actual_units")).alias(
            "total_ratio"
        ),
        mean_squared_log_error("forecast_units").alias("squared_log_error"),
        mean_squared_log_error("naive_units").alias("naive_squared_log_error"),
    )
