"""A bounded-size Bloom filter for pre-filtering texts before a shuffle.

The filter is a table of at most ``num_blocks`` 4 KB bitmaps regardless of the key count, so it can always be broadcast.
Each key sets three bits in one bitmap. At the default size of 8 MB, the false positive rate is under 1% with five
million keys and about 20% with twenty million. A more saturated filter prunes fewer rows, but the result of the
subsequent exact join is unaffected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    pmod,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tallyhouse.functions.columns import all_of

_BIT_INDEX_MASK = (1 << 15) - 1
_BIT_INDEX_SHIFTS = (19, 34, 49)


def screen(
    df: DataFrame, keys: DataFrame, num_blocks: int = 2048
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against ``keys``, without shuffling it.

    Rows are compared on the columns of ``keys``, which must have the same types on both sides. The comparison is
    null-safe.
    """
    key_hash = xxhash64(*keys.columns)
    block = pmod(key_hash, num_blocks)
    bit_indices = [
        shiftrightunsigned(key_hash, shift).bitwiseAND(_BIT_INDEX_MASK)
        for shift in _BIT_INDEX_SHIFTS
    ]
    # Repartition the bit indices by block before aggregating; otherwise every task would shuffle a full filter.
    bitmaps = (
        keys.select(block.alias("_block"), array(*bit_indices).alias("places"))
        .repartition("_block")
        .select("_block", explode("places").alias("place"))
        .groupBy("_block")
        .agg(bitmap_construct_agg("place").alias("_bitmap"))
    )
    joined = df.join(broadcast(bitmaps), block == col("_block"), "left")
    might_match = all_of(
        _is_bit_set(col("_bitmap"), bit_index.cast("int")) for bit_index in bit_indices
    )
    return joined.filter(might_match).drop(*bitmaps.columns), joined.filter(
        ~might_match
    ).drop(*bitmaps.columns)


def _is_bit_set(bitmap: Column, bit_index: Column) -> Column:
    byte = conv(F.hex(substring(bitmap, shiftright(bit_index, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    return bit_get(byte, bit_index % 8).eqNullSafe(1)
