"""Upsert, conflict resolution and table comparison helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import first_match
from tallyhouse.plans.frames import overall, union_all

# IDs for rows that a job inserts into its replica start after this offset, to avoid collisions with source IDs.
GENERATED_ID_OFFSET = 10**15


def merge(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] = (),
    insert: bool = True,
    newer: str | None = None,
) -> DataFrame:
    """Upsert changes into the target and return the result. Expects at most one change per key.

    Matched rows have their ``update`` columns overwritten, even with nulls; if ``update`` is empty, they are unchanged.
    If ``newer`` is set, only a change with a greater value in that column updates a row. If ``insert`` is true,
    unmatched changes are inserted, with nulls for any missing columns.
    """
    change_columns = [name for name in changes_df.columns if name not in keys]
    packed_df = changes_df.select(*keys, struct(*change_columns).alias("_change"))
    joined_df = target_df.withColumn("_stored", lit(True)).join(
        packed_df, list(keys), "full" if insert else "left"
    )

    change = col("_change")
    is_new = col("_stored").isNull()
    should_update = change.isNotNull()
    if newer:
        should_update &= col(newer).isNull() | (change[newer] > col(newer))
    merged_columns = {
        name: when(
            is_new | should_update if name in update else is_new,
            change[name].cast(dtype),
        ).otherwise(col(name))
        for name, dtype in target_df.dtypes
        if name in change_columns
    }
    return joined_df.withColumns(merged_columns).select(target_df.columns)


def last_generated_id(df: DataFrame, key: str) -> Column:
    """Return the ID after which a job can assign new IDs without colliding with current or future source IDs."""
    return greatest(overall(df, F.max(key)), lit(GENERATED_ID_OFFSET))


def hash_columns(df: DataFrame, key: str) -> DataFrame:
    """Return the key column and a hash of each non-key column."""
    return df.select(
        key, *(_value_hash(col(name)).alias(name) for name in df.columns if name != key)
    )


def merge_source_changes(
    replica_df: DataFrame, source_df: DataFrame, baseline_hashes_df: DataFrame, key: str
) -> DataFrame:
    """Three-way merge source changes into a replica that jobs have modified.

    ``baseline_hashes_df`` holds the source's previous column hashes. Values that have since changed in the source
    overwrite the replica's; all others are preserved. Source inserts and deletes are propagated, and rows inserted by
    a job are retained.
    """
    value_columns = [name for name in source_df.columns if name != key]
    ours = col("ours")
    theirs = col("theirs")
    baseline = col("before")

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, struct(*value_columns).alias(name))

    def merge_column(name: str) -> Column:
        keep_ours = theirs.isNull() | (
            ours.isNotNull() & (baseline[name] == _value_hash(theirs[name]))
        )
        return when(keep_ours, ours[name]).otherwise(theirs[name])

    return (
        pack_values(replica_df, "ours")
        .join(pack_values(baseline_hashes_df, "before"), key, "left")
        .join(pack_values(source_df, "theirs"), key, "full")
        .filter(theirs.isNotNull() | baseline.isNull())
        .select(
            *(
                key if name == key else merge_column(name).alias(name)
                for name in source_df.columns
            )
        )
    )


def _value_hash(value: Column) -> Column:
    """Hash a value together with its JSON form, because ``xxhash64`` skips nulls, even inside arrays and structs."""
    return xxhash64(to_json(array(value)), value)


def resolve_conflicts(
    ours_df: DataFrame,
    theirs_df: DataFrame,
    keys: Sequence[str],
    newer: str | None = None,
    counters: Sequence[str] = (),
) -> DataFrame:
    """Merge two independently modified replicas of a table into one row per key.

    The row from ``ours_df`` takes precedence unless the one from ``theirs_df`` has a greater value in the ``newer``
    column. The ``counters`` columns are summed across both rows.
    """
    value_columns = [name for name in ours_df.columns if name not in (*keys, *counters)]
    combined_df = union_all(
        [
            ours_df.withColumn("_ours", lit(True)),
            theirs_df.withColumn("_ours", lit(False)),
        ]
    )
    winner = max_by(
        struct(*value_columns), struct(newer, "_ours") if newer else "_ours"
    ).alias("_winner")
    resolved_df = combined_df.groupBy(*keys).agg(
        winner, *(F.sum(name).alias(name) for name in counters)
    )
    return resolved_df.select("*", "_winner.*").select(ours_df.columns)


def compare_tables(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts, ``source_rows`` and ``target_rows``, differ between the two tables."""
    combined_df = union_all(
        [
            source_df.withColumn("_in_source", lit(True)),
            target_df.withColumn("_in_source", lit(False)),
        ]
    )
    counts_df = combined_df.groupBy(*source_df.columns).agg(
        count_if("_in_source").alias("source_rows"),
        count_if(~col("_in_source")).alias("target_rows"),
    )
    return counts_df.filter(col("source_rows") != col("target_rows"))


def diff_membership(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each distinct row of either DataFrame with a ``movement`` of "entered", "left" or "stayed"."""
    combined_df = union_all(
        [
            before_df.withColumn("_after", lit(False)),
            after_df.withColumn("_after", lit(True)),
        ]
    )
    movement = first_match(
        {"entered": F.min("_after"), "left": ~F.max("_after")}, "stayed"
    )
    return combined_df.groupBy(*after_df.columns).agg(movement.alias("movement"))
