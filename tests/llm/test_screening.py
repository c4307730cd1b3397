"""Test that the Bloom filter has no false negatives, even when saturated."""

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.screening import screen
from tests.llm.samples import canonicalize_rows, get_physical_plan


@pytest.mark.parametrize(("blocks", "most_strays"), [(1, 2500), (4, 150), (2048, 1)])
def test_no_false_negatives_and_bounded_false_positives(spark, blocks, most_strays):
    split_dfs = screen(spark.range(20_000), spark.range(0, 20_000, 2), blocks)
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert all(row_id % 2 for row_id in unmatched_ids)
    assert len(candidate_ids) - 10_000 <= most_strays


def test_handles_null_duplicate_and_missing_keys(spark):
    input_df = spark.createDataFrame(
        [(None, "a"), (None, "b"), (1, "c"), (1, "c"), (2, "d")], "id long, text string"
    )
    keys_df = spark.createDataFrame([(None,), (1,), (1,)], "id long")
    candidates_df, unmatched_df = screen(input_df, keys_df)
    assert canonicalize_rows(candidates_df.collect()) == canonicalize_rows(
        [(None, "a"), (None, "b"), (1, "c"), (1, "c")]
    )
    assert unmatched_df.collect() == [(2, "d")]
    assert [df.count() for df in screen(input_df, keys_df.limit(0))] == [0, 5]


def test_only_keys_are_shuffled(spark):
    input_df = spark.range(100).withColumn("text", col("id").cast("string"))
    for df in screen(input_df, spark.range(10)):
        input_plan, keys_plan = get_physical_plan(df).split("BroadcastExchange")
        assert "Exchange" not in input_plan and "Exchange" in keys_plan
