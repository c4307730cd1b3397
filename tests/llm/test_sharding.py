"""Test that shards are balanced, co-locate each group and number their rows without gaps."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, octet_length

from tallyhouse.llm.queries import balanced_shards
from tallyhouse.llm.sharding import assign_shards, difference, write_shards
from tests.builders import read_rows
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    canonicalize_rows,
    make_edge_case_rows,
)


def check_and_get_shard_sizes(assignments, get_group_key):
    """Return sorted shard sizes in bytes, asserting that no group spans shards and slots are contiguous from 0."""
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    shard_sizes = defaultdict(int)
    for row in assignments:
        shards_by_group[get_group_key(row)].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(shard_sizes.values())


def reference_karmarkar_karp(sizes, num_shards):
    partitions = [[size] + [0] * (num_shards - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=np.ptp)
        partitions.append(
            sorted(np.add(partitions.pop(), partitions.pop()[::-1]), reverse=True)
        )
    return partitions[0]


def test_karmarkar_karp_matches_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(difference(sizes, [0, 0]), sizes)) == [14, 16]
    assert difference([5, 3], [0, 9, 2]) == [0, 2]


@pytest.mark.parametrize("shards", [1, 2, 5, 8])
def test_karmarkar_karp_matches_reference_implementation(shards):
    sizes = random.Random(shards).sample(range(10**12), 60)
    shard_sizes = np.bincount(difference(sizes, [0] * shards), sizes)
    assert sorted(shard_sizes, reverse=True) == reference_karmarkar_karp(sizes, shards)


@pytest.mark.parametrize("copies", [600, 3000])
def test_balances_skewed_groups_with_many_buckets(spark, copies):
    sizes = np.random.default_rng(1).lognormal(6, 1.2, 6000).astype(int)
    table = pa.table(
        {"name": [*range(6000), *[-1] * copies], "bytes": [*sizes, *[800] * copies]}
    )
    input_df = spark.createDataFrame(table)
    assigned_df = assign_shards(
        input_df, col("bytes"), col("name"), 8, ["name"], bucket_groups=256
    )
    shard_sizes = check_and_get_shard_sizes(assigned_df.collect(), lambda row: row.name)
    if 800 * copies > sizes.sum() / 7:
        assert shard_sizes.pop() == 800 * copies
    assert np.ptp(shard_sizes) < 100


def test_writes_in_slot_order_with_edge_cases_duplicates_and_conflicting_columns(
    tmp_path,
):
    rows = make_edge_case_rows("long " * 400_000)
    input_df = with_conflicting_columns(documents(rows))
    assigned_df = assign_shards(
        input_df, octet_length("text"), col("text"), 3, ["doc_id", "text", "size"]
    )
    assignments = assigned_df.collect()
    assert check_and_get_shard_sizes(assignments, lambda row: row.text)[-1] == 2_000_000
    assert canonicalize_rows(row[:3] for row in assignments) == canonicalize_rows(
        (row["doc_id"], row["text"], len((row["text"] or "").encode())) for row in rows
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard in range(3):
        slots = pq.read_table(
            sorted((tmp_path / "shards").glob(f"shard={shard}/*.parquet"))
        )["slot"].to_pylist()
        assert slots == list(range(sum(row.shard == shard for row in assignments)))


def test_empty_input_returns_no_rows():
    assert assign_shards(documents([]), length("text"), col("text"), 8).collect() == []


def test_sample_corpus_shards_are_balanced(spark, small):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_rows(small, "documents")
    }
    assignments = balanced_shards(spark, small).collect()
    assert sorted((*row[:4], row.grown_shard) for row in assignments) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    shard_sizes = check_and_get_shard_sizes(assignments, lambda row: texts[row.doc_id])
    assert len(shard_sizes) == 8 and np.ptp(shard_sizes) < 50
