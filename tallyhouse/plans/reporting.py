"""Shared reporting helpers for multi-grain aggregation, subtotals and time series gap filling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    posexplode,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.columns import ALL, explode_rows
from tallyhouse.functions.times import truncate_to_period


def explode_grains(time_column: str, grains: Sequence[str]) -> Column:
    """Explode each row into ``grain`` and ``period_start`` pairs, so one aggregation can cover several grains."""
    return explode_rows(
        *(
            {"grain": grain, "period_start": truncate_to_period(time_column, grain)}
            for grain in grains
        )
    )


def cube(df: DataFrame, dimensions: Sequence[str], *measures: Column) -> DataFrame:
    """Aggregate by every subset of the string dimensions. ``level`` is a bitmask of the rolled-up dimensions."""
    last_index = len(dimensions) - 1
    grouping_sets = {
        level: [
            name
            for index, name in enumerate(dimensions)
            if not level >> (last_index - index) & 1
        ]
        for level in range(2 ** len(dimensions))
    }
    return _compute_subtotals(df, dimensions, grouping_sets, measures)


def rollup(df: DataFrame, dimensions: Sequence[str], *measures: Column) -> DataFrame:
    """Aggregate by every prefix of the string dimensions. ``level`` is the number of rolled-up dimensions."""
    grouping_sets = {
        level: dimensions[: len(dimensions) - level]
        for level in range(len(dimensions) + 1)
    }
    return _compute_subtotals(df, dimensions, grouping_sets, measures)


def _compute_subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    grouping_sets: Mapping[int, Sequence[str]],
    measures: Sequence[Column],
) -> DataFrame:
    # Unlike DataFrame.cube, a generator preserves the input partitioning. Data already partitioned by order can
    # therefore be used to count distinct orders without shuffling every exploded row.
    grouping_rows = (
        {"level": level}
        | {
            name: col("_labels")[name] if name in grouping_set else ALL
            for name in dimensions
        }
        for level, grouping_set in grouping_sets.items()
    )
    exploded_df = (
        df.withColumn("_labels", struct(*dimensions))
        .drop(*dimensions)
        .select("*", explode_rows(*grouping_rows))
    )
    return exploded_df.groupBy("level", *dimensions).agg(*measures)


def fill_gaps(
    series_df: DataFrame,
    keys: Sequence[str],
    period_column: str,
    step: Column,
    through: Column | None = None,
) -> DataFrame:
    """Zero-fill missing periods between each key's first and last period, or up to ``through`` if given.

    The series must already be aggregated, so that the rows per key are bounded by the number of periods.
    """
    value_dtypes = {
        name: dtype
        for name, dtype in series_df.dtypes
        if name not in (*keys, period_column)
    }
    gap_end = (
        lead(period_column).over(Window.partitionBy(*keys).orderBy(period_column))
        - step
    )
    bounds_df = series_df.withColumn(
        "_through", col(period_column) if through is None else through
    )
    bounds_df = bounds_df.withColumn("_through", coalesce(gap_end, "_through"))
    periods = posexplode(sequence(period_column, "_through", step)).alias(
        "_offset", period_column
    )
    filled_df = bounds_df.select(*keys, periods, *value_dtypes)
    filled_values = {
        name: when(col("_offset") == 0, col(name)).otherwise(0).cast(dtype)
        for name, dtype in value_dtypes.items()
    }
    return filled_df.withColumns(filled_values).drop("_offset")
