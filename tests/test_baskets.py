"""Test that product co-occurrence counts are exact regardless of basket size."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tallyhouse.operators.recommendations import baskets as counting
from tallyhouse.operators.recommendations.baskets import find_cooccurring_products


@pytest.mark.parametrize(("large_baskets", "seed"), [(1, 1), (2, 2), (7, 3), (80, 4)])
def test_cooccurrence_matches_brute_force_pair_counts(spark, large_baskets, seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, 4) for _ in range(60)] + [
        rng.randint(20, 70) for _ in range(large_baskets)
    ]
    baskets = [rng.sample(range(90), size) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for product_id in range(90):
        ranked_products = sorted(
            (-count, other_id)
            for (source_id, other_id), count in pair_counts.items()
            if source_id == product_id and count >= 2
        )
        expected += [
            (product_id, rank, other_id, -neg_count)
            for rank, (neg_count, other_id) in enumerate(ranked_products[:10], 1)
        ]

    items = [
        (basket_id, product_id)
        for basket_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    result_df = find_cooccurring_products(
        spark.createDataFrame(items * 2, "basket long, product_id long"), tile_size=8
    )
    assert sorted(tuple(row[:4]) for row in result_df.collect()) == expected


def test_full_catalog_baskets_are_not_expanded_into_pairs(spark):
    items_df = spark.range(200_000).select(
        explode(lit([1, 2])).alias("basket"), col("id").alias("product_id")
    )
    summary_df = find_cooccurring_products(items_df).agg(
        F.count("*"), F.max("other_product_id"), F.min("together"), F.max("together")
    )
    assert tuple(summary_df.first()) == (2_000_000, 10, 2, 2)


def test_skips_basket_masks_when_nearly_all_are_distinct(spark, monkeypatch):
    monkeypatch.setattr(
        counting,
        "_with_giant_baskets",
        lambda *_: pytest.fail("The masks were compared."),
    )
    items_df = spark.range(600).select(
        explode(lit(list(range(40)))).alias("basket"), col("id").alias("product_id")
    )
    assert (
        find_cooccurring_products(
            items_df.filter("pmod(xxhash64(basket, product_id), 3) = 0"), tile_size=64
        ).count()
        == 6_000
    )
