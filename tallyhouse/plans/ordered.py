"""Skew-tolerant window functions: running totals and previous or next values per key.

A window function sorts all rows of a key in one task, so ``scan`` first counts rows per key to detect hot keys. Regular
keys use a standard window. Hot keys are range-partitioned into roughly equal parts; each range is scanned independently
and then adjusted using a one-row summary of the other ranges. Both paths produce the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import all_of, as_column
from tallyhouse.functions.numbers import or_zero
from tallyhouse.plans.frames import materialize
from tallyhouse.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.tallyhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
_HOT_KEYS_PER_TASK = 4


@dataclass(frozen=True)
class Measure:
    """A window calculation over a key's ordered rows that can be split across range partitions.

    ``local`` computes the value within one window, ``summary`` aggregates a range given its sort key, ``carried``
    derives the other ranges' contribution from their summaries, and ``combine`` merges the local and carried results.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_window(window: WindowSpec, inclusive: bool = False) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column | str, inclusive: bool = True) -> Measure:
    """Compute the cumulative sum, including the current row if ``inclusive``. An empty sum is 0."""
    return Measure(
        local=lambda window: or_zero(
            F.sum(value).over(_cumulative_window(window, inclusive))
        ),
        summary=lambda order: F.sum(value),
        carried=lambda summary, summary_window: or_zero(
            F.sum(summary).over(_cumulative_window(summary_window))
        ),
        combine=lambda local, carried: local + carried,
    )


def running_count(where: Column | None = None, inclusive: bool = True) -> Measure:
    """Compute the cumulative count of rows, or of those matching ``where``. With no arguments, this is ``row_number``."""
    return running_sum(lit(1) if where is None else where.cast("int"), inclusive)


def running_max(value: Column | str, inclusive: bool = True) -> Measure:
    """Compute the cumulative maximum, including the current row if ``inclusive``."""
    return Measure(
        local=lambda window: F.max(value).over(_cumulative_window(window, inclusive)),
        summary=lambda order: F.max(value),
        carried=lambda summary, summary_window: F.max(summary).over(
            _cumulative_window(summary_window)
        ),
        combine=greatest,
    )


def last_non_null(value: Column | str, inclusive: bool = True) -> Measure:
    """Forward-fill the last non-null value, including the current row if ``inclusive``."""
    return Measure(
        local=lambda window: last(value, ignorenulls=True).over(
            _cumulative_window(window, inclusive)
        ),
        summary=lambda order: max_by(value, when(as_column(value).isNotNull(), order)),
        carried=lambda summary, summary_window: last(summary, ignorenulls=True).over(
            _cumulative_window(summary_window)
        ),
        combine=coalesce,
    )


def previous(value: Column | str) -> Measure:
    """Get the last non-null value before the current row."""
    return last_non_null(value, inclusive=False)


def next_value(value: Column | str) -> Measure:
    """Get the next row's value, or null on a key's last row. ``value`` must never be null."""
    return Measure(
        local=lambda window: lead(value).over(window),
        summary=lambda order: min_by(value, order),
        carried=lambda summary, summary_window: lead(summary).over(summary_window),
        combine=coalesce,
    )


def equals_previous(*columns: str) -> Measure:
    """Check null-safe equality with the previous row. The sort order must start with ``columns``, ascending."""
    values = struct(*columns)

    def matches_previous_row(window: WindowSpec) -> Column:
        # Compare columns individually, since a struct in a window function would be shuffled along with its fields.
        all_equal = all_of(
            lag(name).over(window).eqNullSafe(col(name)) for name in columns
        )
        return all_equal & (row_number().over(window) > 1)

    return Measure(
        local=matches_previous_row,
        summary=lambda order: F.max(values),
        carried=lambda summary, summary_window: lag(summary).over(summary_window),
        combine=lambda local, carried: local | values.eqNullSafe(carried),
    )


def key_total(value: Column | str) -> Measure:
    """Compute the sum over all rows of the key. An empty sum is 0."""
    return Measure(
        local=lambda window: or_zero(F.sum(value).over(_unbounded_window(window))),
        summary=lambda order: F.sum(value),
        carried=lambda summary, summary_window: or_zero(
            F.sum(summary).over(_unbounded_window(summary_window))
        ),
        combine=lambda local, carried: carried,
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *earlier_passes: dict[str, Measure],
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, partitioning by ``keys`` and sorting by ``order``.

    ``order`` must be unique within a key, and ascending for ``last_non_null``, ``previous`` and ``next_value``.
    Measures may reference columns from ``earlier_passes``, which share the sort. Null is treated as a normal key value.
    Without keys, the whole table is a single key, split like any other if hot. The input is materialized eagerly.
    """
    if not keys:
        return scan(
            rows.withColumn("_table", lit(0)),
            ["_table"],
            order,
            *earlier_passes,
            **measures,
        ).drop("_table")
    regular_df, hot_df = split_hot_keys(materialize(rows), keys)
    window = Window.partitionBy(*keys).orderBy(*order)
    for pass_measures in (*earlier_passes, measures):
        regular_df = regular_df.withColumns(
            {name: measure.local(window) for name, measure in pass_measures.items()}
        )
        if hot_df is not None:
            hot_df = scan_in_ranges(hot_df, keys, order, **pass_measures)
    return regular_df if hot_df is None else regular_df.unionByName(hot_df)


def get_hot_key_threshold(rows: DataFrame) -> int:
    """Return the row count above which the session treats a key as hot."""
    return int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the regular-key rows and the hot-key rows (None if no key is hot). Counts rows per key eagerly.

    Only the largest keys are treated as hot, up to ``_HOT_KEYS_PER_TASK`` per shuffle partition. Any remaining key then
    holds only a fraction of an average partition's rows.
    """
    key_hash = xxhash64(*keys)
    key_counts_df = (
        rows.groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(col("count") > get_hot_key_threshold(rows))
    )
    hot_keys = key_counts_df.orderBy(desc("count")).take(
        _HOT_KEYS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    )
    is_hot = key_hash.isin([row.key_hash for row in hot_keys])
    return (rows.filter(~is_hot), rows.filter(is_hot)) if hot_keys else (rows, None)


def scan_in_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: Measure,
) -> DataFrame:
    """Run a range-partitioned ``scan`` without hot key detection. Use when all keys are hot or there are no keys."""
    if not keys:
        return scan_in_ranges(
            rows.withColumn("_table", lit(0)), ["_table"], order, **measures
        ).drop("_table")
    num_ranges = get_shuffle_partitions(rows.sparkSession)
    # Range boundaries are nondeterministic, so materialize the partitions before reading them twice.
    partitioned_df = rows.repartitionByRange(num_ranges, *keys, *order)
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    group_keys = [*keys, "_range"]

    summaries_df = partitioned_df.groupBy(*group_keys).agg(
        *(
            measure.summary(struct(*order)).alias(name)
            for name, measure in measures.items()
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy("_range")
    carry_columns = (
        measure.carried(col(name), summary_window).alias(name)
        for name, measure in measures.items()
    )
    # Safe to broadcast: keys are split only at range boundaries, so there are fewer rows than ranges plus hot keys.
    carry_df = broadcast(
        summaries_df.select(struct(*group_keys, *carry_columns).alias("_carry"))
    )

    window = Window.partitionBy(*group_keys).orderBy(*order)
    return (
        partitioned_df.repartitionById(num_ranges, "_range")
        .withColumns(
            {name: measure.local(window) for name, measure in measures.items()}
        )
        .join(
            carry_df,
            all_of(col(name).eqNullSafe(col("_carry")[name]) for name in group_keys),
        )
        .withColumns(
            {
                name: measure.combine(col(name), col("_carry")[name])
                for name, measure in measures.items()
            }
        )
        .drop("_range", "_carry")
    )
