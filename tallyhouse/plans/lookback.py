"""Point-in-time operations: as-of joins, range joins and rolling windows.

Joining each probe row with its key's full history is quadratic for a hot key. Instead, both inputs are unioned, sorted
and processed in a single ``scan``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    unix_micros,
    when,
)

from tallyhouse.functions.columns import explode_rows
from tallyhouse.functions.numbers import floor_div
from tallyhouse.plans.frames import materialize, union_all
from tallyhouse.plans.ordered import (
    Measure,
    key_total,
    last_non_null,
    running_count,
    running_max,
    running_sum,
    scan,
)

_POINTS_PER_BUCKET = 256


def aggregate_as_of(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: Sequence[str],
    **measures: Measure
) -> DataFrame:
    """Add ``measures`` to each probe row, computed over its key's history up to and including its ``at``.

    Both DataFrames must have the ``keys`` and ``at`` columns. The measures read columns that exist only in
    ``history``. With ``last_non_null``, this is an as-of join.
    """
    scanned = _union_and_scan(probes, history, keys, at, measures)
    return scanned.filter("_is_probe").select(*probes.columns, *measures)


def asof_join_forward(
    probes: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the first row with the same key at or after each probe's time. Ties use the lowest value."""
    negated_time = (-unix_micros(time_col)).alias("_countdown")
    min_values = lookup_df.groupBy(*keys, negated_time).agg(
        F.min(value_col).alias(value_col)
    )
    joined = aggregate_as_of(
        probes.select("*", negated_time),
        min_values,
        keys,
        ["_countdown"],
        **{value_col: last_non_null(value_col)}
    )
    return joined.drop("_countdown")


def range_join(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str
) -> DataFrame:
    """Join distinct intervals to points on ``keys`` and ``starts <= at < ends``. A null start is unbounded.

    Points are numbered in order, which maps each interval to a range of row numbers. An interval is joined only with
    the buckets of points that its range overlaps, so the cost scales with the output size.
    """
    interval_columns = [name for name in intervals.columns if name not in keys]
    endpoints = intervals.select(
        *keys,
        struct(*interval_columns).alias("_span"),
        explode(array("starts", "ends")).alias(at)
    )
    numbered = materialize(
        _union_and_scan(
            points, endpoints, keys, [at], {"_number": running_count(col("_is_probe"))}
        )
    )
    first, last = col("_first"), col("_last")
    bucketed_intervals = (
        numbered.filter(~col("_is_probe"))
        .groupBy(*keys, "_span")
        .agg((F.min("_number") + 1).alias("_first"), F.max("_number").alias("_last"))
        .filter(first <= last)
        .withColumn(
            "_run",
            explode(
                sequence(
                    floor_div(first, _POINTS_PER_BUCKET),
                    floor_div(last, _POINTS_PER_BUCKET),
                )
            ),
        )
    )
    bucketed_points = (
        numbered.filter("_is_probe")
        .drop("_span")
        .withColumn("_run", floor_div("_number", _POINTS_PER_BUCKET))
    )
    matched = bucketed_points.join(bucketed_intervals, [*keys, "_run"]).filter(
        col("_number").between(first, last)
    )
    return matched.select(*points.columns, "_span.*")


def sum_covering_intervals(
    probes: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """For each probe, sum ``value_columns`` over its key's intervals with ``starts <= at < ends``. A null end is unbounded."""
    start_delta = {at: col("starts")} | {name: col(name) for name in value_columns}
    end_delta = {at: col("ends")} | {name: -col(name) for name in value_columns}
    deltas = intervals.select(*keys, explode_rows(start_delta, end_delta)).filter(
        col(at).isNotNull()
    )
    return aggregate_as_of(
        probes,
        deltas,
        keys,
        [at],
        **{name: running_sum(name) for name in value_columns}
    )


def with_rolling_count(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    window_size: timedelta,
    output_col: str,
) -> DataFrame:
    """Add a per-key count of preceding rows within ``window_size`` (inclusive), ordered by time, then ``tiebreak_col``."""
    start_delta = {"_at": col(time_col), "_change": 1}
    end_delta = {"_at": col(time_col) + window_size, "_change": -1}
    deltas = df.select("*", explode_rows(start_delta, end_delta))
    counted = scan(
        deltas,
        keys,
        ["_at", desc("_change"), tiebreak_col],
        **{output_col: running_sum("_change", inclusive=False)}
    )
    return counted.filter(col("_change") == 1).drop("_at", "_change")


def asof_join_bounded(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: Sequence[str],
    bound_col: str,
    value_col: str,
) -> DataFrame:
    """Perform an as-of join that skips history rows whose ``bound_col`` exceeds the probe's.

    Adds ``value_col`` from the latest qualifying row, or null. Probes must be distinct. Usually the latest row
    qualifies. Otherwise, the n rows before it are covered by at most log2(n) aligned blocks of 1, 2, 4... rows, and
    each block is searched by ``bound_col``, so the cost is O(n log n) regardless of how a key's history overlaps.
    """
    is_history = ~col("_is_probe")
    measures = {
        "_seen": running_count(is_history),
        "_total": key_total(is_history.cast("int")),
        "_last": last_non_null(when(is_history, struct(bound_col, value_col))),
    }
    scanned = materialize(_union_and_scan(probes, history, keys, at, measures))
    latest_within_bound = col("_last")[bound_col] <= col(bound_col)
    is_resolved = (col("_seen") <= 1) | latest_within_bound
    fast_path_results = scanned.filter(~is_history & is_resolved).withColumn(
        value_col, when(latest_within_bound, col("_last")[value_col])
    )

    # Rows are zero-indexed. Each set bit in n selects the block just before n's at that level; together they cover [0, n).
    index = col("_seen") - 1
    block = call_function("shiftright", index, col("_level"))
    probe_blocks = _explode_bit_levels(
        scanned.filter(~is_history & ~is_resolved), index
    ).filter(block.bitwiseAND(1) == 1)
    history_blocks = _explode_bit_levels(
        scanned.filter(is_history), col("_total")
    ).filter(block.bitwiseAND(1) == 0)
    block_matches = aggregate_as_of(
        probe_blocks.select(*probes.columns, "_level", (block - 1).alias("_block")),
        history_blocks.select(
            *keys,
            bound_col,
            "_level",
            block.alias("_block"),
            struct("_seen", value_col).alias("_entry")
        ),
        [*keys, "_level", "_block"],
        [bound_col],
        _best=running_max("_entry"),
    )
    fallback_results = block_matches.groupBy(*probes.columns).agg(
        F.max("_best")[value_col].alias(value_col)
    )
    return fast_path_results.select(fallback_results.columns).unionByName(
        fallback_results
    )


def _explode_bit_levels(df: DataFrame, number: Column) -> DataFrame:
    """Replicate each row once per binary digit of ``number``, with the bit position as ``_level``."""
    return df.withColumn("_level", explode(sequence(lit(0), length(F.bin(number)) - 1)))


def _union_and_scan(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: Sequence[str],
    measures: dict[str, Measure],
) -> DataFrame:
    combined = union_all(
        [
            probes.withColumn("_is_probe", lit(True)),
            history.withColumn("_is_probe", lit(False)),
        ]
    )
    # An arbitrary tiebreaker lets a large number of rows with the same timestamp be split across tasks.
    combined = combined.withColumn("_tiebreak", monotonically_increasing_id())
    return scan(combined, keys, [*at, "_is_probe", "_tiebreak"], **measures)
