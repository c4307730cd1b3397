"""Partition a table into evenly sized slices by date, so that several steps can reuse one shuffle.

Unlike a ``repartitionByRange`` partition, a row's slice ID is a deterministic column. A second table can therefore be
co-partitioned with ``repartitionById`` and joined within the same partitions.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, pmod, xxhash64

from tallyhouse.plans.frames import materialize
from tallyhouse.plans.ordered import get_hot_key_threshold
from tallyhouse.plans.ranking import first_per_key
from tallyhouse.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"
SLICE_ROWS = 1_000_000


def with_slices(rows: DataFrame, day: str, key: str) -> tuple[DataFrame, int]:
    """Return the rows with a slice ID in ``SLICE_COLUMN``, and the number of slices. Counts rows per day eagerly.

    Each slice covers consecutive days. A day that does not fit is split by a hash of ``key``, so rows with the same day
    and key stay together. There is one slice per shuffle partition, or more if slices would exceed ``SLICE_ROWS``.
    """
    daily_counts_df = materialize(
        rows.groupBy(col(day).alias("_day")).agg(count("*").alias("_rows"))
    )
    total_rows = daily_counts_df.agg(F.sum("_rows")).first()[0] or 1
    num_slices = max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(total_rows / SLICE_ROWS)
    )
    # One row per day regardless of table size, so the unpartitioned window and the broadcast are safe.
    end_offsets_df = broadcast(
        daily_counts_df.withColumn("_end", F.sum("_rows").over(Window.orderBy("_day")))
    )
    position = col("_end") - 1 - pmod(xxhash64(key), "_rows")
    slice_id = (position / math.ceil(total_rows / num_slices)).cast("int")
    return (
        rows.join(end_offsets_df, col(day).eqNullSafe(col("_day"))).select(
            *rows.columns, slice_id.alias(SLICE_COLUMN)
        ),
        num_slices,
    )


def deduplicate_in_slices(
    sliced_df: DataFrame, num_slices: int, day: str, counts: DataFrame
) -> DataFrame:
    """Return the deduplicated rows, partitioned by slice and sorted by day within each partition.

    The ``count`` column of ``counts`` must sum to each slice's row count. Deduplication reuses the sort that a write
    partitioned by day already needs, whereas ``distinct`` would buffer the rows a second time. A heavily duplicated row
    would skew its slice, so oversized slices are deduplicated before repartitioning.
    """
    slice_sizes = dict(counts.groupBy(SLICE_COLUMN).sum("count").collect())
    skew_threshold = max(
        2 * sum(slice_sizes.values()) / num_slices, get_hot_key_threshold(sliced_df)
    )
    if skewed_slice_ids := [
        slice_id for slice_id, size in slice_sizes.items() if size > skew_threshold
    ]:
        is_skewed = col(SLICE_COLUMN).isin(skewed_slice_ids)
        sliced_df = sliced_df.filter(~is_skewed).unionByName(
            sliced_df.filter(is_skewed).distinct()
        )
    return first_per_key(
        sliced_df.repartitionById(num_slices, SLICE_COLUMN),
        [day, *sliced_df.drop(day).columns],
        [day],
    )
