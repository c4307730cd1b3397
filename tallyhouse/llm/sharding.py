"""Assign indivisible groups of rows to size-balanced shards using Karmarkar-Karp differencing.

Differencing is sequential, so groups are hashed into bounded-size buckets that are processed in parallel. Each bucket
starts with its share of the current shard loads and therefore corrects its share of the imbalance. Buckets run in a
few waves: the largest groups first, then most of the others, and finally one reserved bucket that corrects the
remaining imbalance.
"""

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import carried, unpack_carried_columns
from tallyhouse.plans.frames import prepare_skew_join_lookup, materialize, union_all
from tallyhouse.plans.ordered import running_count, scan_in_ranges

# A group runs one wave earlier for each power of this factor by which it exceeds the mean size.
_WAVE_FACTOR = 16
_LAST_WAVE = 1


def assign_shards(
    df: DataFrame,
    size: Column,
    group_key: Column,
    num_shards: int,
    carry: Sequence[str] = ("doc_id",),
    bucket_groups: int = 4096,
) -> DataFrame:
    """Return each row's ``size``, zero-based ``shard`` and ``slot`` (its zero-based row number within the shard).

    Rows with the same ``group_key`` get the same shard and consecutive slots, and total shard sizes are approximately
    balanced by differencing. Groups are identified by a 64-bit hash; a collision only co-locates two groups. A group
    larger than the mean shard size gets its own shard. Each task holds about ``bucket_groups`` groups or 32 per shard,
    whichever is greater.

    Null keys form a single group, and a null or negative size counts as 0. Ties in group size are broken by hash.
    Returns one row per input row, including duplicates; empty input produces empty output.
    """
    sized_rows = materialize(
        df.select(
            carried(carry),
            greatest(size.cast("long"), lit(0)).alias("size"),
            xxhash64(group_key).alias("group"),
        )
    )
    groups = materialize(sized_rows.groupBy("group").agg(F.sum("size").alias("size")))
    assignments = _assign_groups(
        groups, num_shards, max(bucket_groups, 2 * _WAVE_FACTOR * num_shards)
    )
    assigned_rows = sized_rows.join(
        prepare_skew_join_lookup(assignments), "group"
    ).withColumn("tie", xxhash64(col("carried").cast("string")))
    numbered_rows = scan_in_ranges(
        assigned_rows, ["shard"], ["group", "tie"], slot=running_count(inclusive=False)
    )
    return unpack_carried_columns(numbered_rows, "size", "shard", "slot")


def write_shards(assigned_rows: DataFrame, output_dir: str) -> None:
    """Write Parquet files to a new directory, partitioned by shard and sorted by slot."""
    sorted_rows = assigned_rows.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_rows.write.partitionBy("shard").parquet(output_dir)


def difference(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Return a shard index for each size, given the existing shard loads.

    Each size starts as its own partial partition, and the loads form one more. The two partitions with the largest
    spread in subset totals are repeatedly merged, pairing largest subsets with smallest, until one remains. A
    partition stores only the subsets in use, as (total, highest member index) tuples in descending order.
    """
    num_shards = len(loads)
    parent = list(range(len(sizes) + num_shards))

    def make_heap_entry(
        subsets: list[tuple[int, int]],
    ) -> tuple[int, list[tuple[int, int]]]:
        subsets.sort(reverse=True)
        return (subsets[-1][0] if len(subsets) == num_shards else 0) - subsets[0][
            0
        ], subsets

    heap = [make_heap_entry([(size, member)]) for member, size in enumerate(sizes)]
    heap.append(
        make_heap_entry(
            [(load, len(sizes) + shard) for shard, load in enumerate(loads)]
        )
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, left), (_, right) = heapq.heappop(heap), heapq.heappop(heap)
        merged = left[: num_shards - len(right)] + right[: num_shards - len(left)]
        for (left_total, left_root), (right_total, right_root) in zip(
            left[num_shards - len(right) :], reversed(right)
        ):
            parent[min(left_root, right_root)] = max(left_root, right_root)
            merged.append((left_total + right_total, max(left_root, right_root)))
        heapq.heappush(heap, make_heap_entry(merged))

    for member in reversed(range(len(sizes))):
        parent[member] = parent[parent[member]]
    return [root - len(sizes) for root in parent[: len(sizes)]]


def _assign_groups(groups: DataFrame, num_shards: int, bucket_groups: int) -> DataFrame:
    num_groups, mean_size = groups.agg(count("*"), avg("size")).first()
    if not num_groups:
        return groups.select("group", lit(0).alias("shard"))
    size_tier = floor(
        log(float(_WAVE_FACTOR), greatest(col("size") / max(mean_size, 1.0), lit(1.0)))
    )
    is_reserved = pmod("group", math.ceil(num_groups / bucket_groups)) == 0
    wave = when(size_tier > 0, -size_tier).when(is_reserved, _LAST_WAVE).otherwise(0)

    loads, wave_assignments = [0] * num_shards, []
    for wave_id, groups_in_wave in sorted(groups.groupBy(wave).count().collect()):
        wave_assignments.append(
            _difference_buckets(
                groups.filter(wave == wave_id),
                math.ceil(groups_in_wave / bucket_groups),
                loads,
            )
        )
        for shard, added_load in (
            wave_assignments[-1].groupBy("shard").sum("size").collect()
        ):
            loads[shard] += added_load
    return union_all(wave_assignments).drop("size")


def _difference_buckets(
    groups: DataFrame, num_buckets: int, loads: Sequence[int]
) -> DataFrame:
    loads_per_bucket = [load // num_buckets for load in loads]

    def assign_bucket_shards(bucket: pa.Table) -> pa.Table:
        sorted_groups = bucket.select(["group", "size"]).sort_by("group")
        return sorted_groups.append_column(
            "shard",
            pa.array(
                difference(sorted_groups["size"].to_pylist(), loads_per_bucket),
                pa.int32(),
            ),
        )

    bucketed = groups.withColumn(
        "bucket", pmod(xxhash64("group"), num_buckets)
    ).groupBy("bucket")
    return materialize(
        bucketed.applyInArrow(assign_bucket_shards, "group long, size long, shard int")
    )
