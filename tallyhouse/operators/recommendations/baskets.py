"""Exact product co-occurrence counts for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from tallyhouse.functions.columns import lookup, explode_rows
from tallyhouse.functions.numbers import ceil_div, or_zero, safe_divide
from tallyhouse.plans.frames import materialize, overall
from tallyhouse.plans.ranking import top_per_key
from tallyhouse.session import get_shuffle_partitions

TILE_SIZE = 256

# Each skewed basket takes one bit of a signed 64-bit integer, excluding the sign bit.
_MAX_SKEWED_BASKETS = 63
# Bitmasks are compared pairwise, so cap the number of distinct values.
_MAX_BITMASKS = 256
_PAIR_KEYS = ["product_id", "other_product_id"]


def find_cooccurring_products(
    items: DataFrame, top_k: int = 10, min_support: int = 2, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the ``top_k`` most frequently co-occurring products for each product, with confidence and lift.

    ``items`` has ``basket`` and ``product_id`` columns. Baskets are never truncated. Products below ``min_support``
    are pruned first, then pairs are counted in tiles of bounded size. If a few skewed baskets dominate the work, they
    are not exploded into pairs: their counts come from intersecting per-product bitmasks of basket membership.
    """
    items = materialize(items.select("basket", "product_id").distinct())
    supports = items.groupBy("product_id").agg(count("*").alias("support"))
    supports = materialize(supports.filter(col("support") >= min_support))
    frequent_items = items.join(supports, "product_id", "left_semi")
    basket_sizes = frequent_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(col("size") > tile_size))
    skewed_baskets = _select_skewed_baskets(frequent_items, large_baskets)

    pairs = _count_pairs_in_tiles(
        frequent_items.filter(~col("basket").isin(skewed_baskets)),
        large_baskets,
        tile_size,
    )
    if skewed_baskets:
        pairs = _with_giant_baskets(
            pairs, frequent_items, skewed_baskets, top_k, min_support
        )
    sort_order = [desc("together"), "other_product_id"]
    top_pairs = top_per_key(
        pairs.filter(col("together") >= min_support), ["product_id"], sort_order, top_k
    )
    confidence = safe_divide("together", "support")
    expected_confidence = safe_divide(
        "other_support", overall(items, count_distinct("basket"))
    )
    return (
        top_pairs.join(supports, "product_id")
        .join(supports.toDF("other_product_id", "other_support"), "other_product_id")
        .withColumns(
            {"confidence": confidence, "lift": confidence / expected_confidence}
        )
        .select(
            "product_id",
            "position",
            "other_product_id",
            "together",
            "confidence",
            "lift",
        )
    )


def _select_skewed_baskets(items: DataFrame, large_baskets: DataFrame) -> list[object]:
    """Return the largest baskets within the bitmask limit, or none if they cover under half of large-basket pairs."""
    largest = large_baskets.orderBy(desc("size"), "basket").take(_MAX_SKEWED_BASKETS)
    if not largest:
        return []
    masks = (
        _build_basket_bitmasks(items, [row.basket for row in largest])
        .select("mask")
        .distinct()
    )
    low_bits = posexplode(
        lit([(2 << index) - 1 for index in range(len(largest))])
    ).alias("index", "bits")
    truncated_masks = (
        masks.select("mask", low_bits)
        .select("index", col("mask").bitwiseAND(col("bits")))
        .distinct()
    )
    selected = largest[
        : truncated_masks.groupBy("index")
        .count()
        .filter(col("count") <= _MAX_BITMASKS)
        .count()
    ]
    total_pairs = large_baskets.agg(F.sum(F.pow("size", 2))).first()[0]
    return (
        [row.basket for row in selected]
        if 2 * sum(row.size**2 for row in selected) >= total_pairs
        else []
    )


def _build_basket_bitmasks(items: DataFrame, basket_ids: list[object]) -> DataFrame:
    basket_bit = lookup(
        "basket",
        {
            basket: lit(1 << index).cast("long")
            for index, basket in enumerate(basket_ids)
        },
    )
    return (
        items.filter(col("basket").isin(basket_ids))
        .groupBy("product_id")
        .agg(bit_or(basket_bit).alias("mask"))
    )


def _count_pairs_in_tiles(
    items: DataFrame, large_baskets: DataFrame, tile_size: int
) -> DataFrame:
    """Count co-occurrences in both directions, tiling large baskets to distribute their pairs across tasks."""
    chunk_id = pmod(
        xxhash64("product_id"), coalesce(ceil_div("size", tile_size), lit(1))
    )
    chunks = items.join(large_baskets, "basket", "left").groupBy(
        "basket", "size", chunk_id.alias("part")
    )
    chunks = chunks.agg(collect_list("product_id").alias("products"))
    is_small = col("size").isNull()
    small_baskets = chunks.filter(is_small & (size("products") > 1)).select(
        "products", col("products").alias("others")
    )
    split_baskets = chunks.filter(~is_small).select("basket", "products")
    tiles = split_baskets.join(
        split_baskets.withColumnRenamed("products", "others"), "basket"
    ).drop("basket")
    low, high = col("low"), col("high")
    pair_counts = (
        small_baskets.unionByName(
            tiles.repartition(get_shuffle_partitions(items.sparkSession))
        )
        .select(explode("products").alias("low"), "others")
        .select(low, explode("others").alias("high"))
        .filter(low < high)
        .groupBy(low, high)
        .agg(count("*").alias("together"))
    )
    return pair_counts.select(
        explode_rows(
            dict(zip(_PAIR_KEYS, (low, high))), dict(zip(_PAIR_KEYS, (high, low)))
        ),
        "together",
    )


def _with_giant_baskets(
    pairs: DataFrame,
    items: DataFrame,
    skewed_baskets: list[object],
    top_k: int,
    min_support: int,
) -> DataFrame:
    """Add skewed baskets to the pair counts, including top-k candidates that co-occur only in those baskets.

    Such candidates tie within a bitmask and the lower ID wins, so only the lowest ``top_k + 1`` IDs per mask are needed.
    """
    masks = materialize(_build_basket_bitmasks(items, skewed_baskets))
    shared_bits = col("mask").bitwiseAND(col("other_mask"))

    lowest_ids = top_per_key(
        masks.filter(bit_count("mask") >= min_support),
        ["mask"],
        ["product_id"],
        top_k + 1,
    )
    masks_by_bit = (
        lowest_ids.groupBy("mask")
        .agg(collect_list("product_id").alias("offered"))
        .withColumn(
            "bit", explode(lit([1 << index for index in range(len(skewed_baskets))]))
        )
        .filter(col("mask").bitwiseAND(col("bit")) != 0)
    )
    candidates = (
        masks_by_bit.drop("offered")
        .join(masks_by_bit.withColumnRenamed("mask", "other_mask"), "bit")
        .filter(
            (shared_bits.bitwiseAND(-shared_bits) == col("bit"))
            & (bit_count(shared_bits) >= min_support)
        )
        .select(
            "mask",
            bit_count(shared_bits).alias("shared"),
            explode("offered").alias("other_product_id"),
        )
    )
    top_candidates = top_per_key(
        candidates, ["mask"], [desc("shared"), "other_product_id"], top_k + 1
    )
    candidate_pairs = masks.join(top_candidates, "mask").filter(
        col("product_id") != col("other_product_id")
    )
    return (
        pairs.unionByName(candidate_pairs.select(*_PAIR_KEYS, lit(0).alias("together")))
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("together").alias("together"))
        .join(masks, "product_id", "left")
        .join(masks.toDF("other_product_id", "other_mask"), "other_product_id", "left")
        .select(
            *_PAIR_KEYS,
            (col("together") + or_zero(bit_count(shared_bits))).alias("together")
        )
    )
