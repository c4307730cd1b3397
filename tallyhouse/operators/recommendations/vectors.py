"""Approximate nearest neighbour search by cosine similarity, using locality-sensitive hashing (LSH).

Vectors are hashed to their nearest anchors, so similar vectors tend to share a bucket, and are compared only within
blocks of bounded size. Independent hash tables are added until recall, estimated against exact results for a sample,
reaches the target. Functions that run on executors are nested so that they are pickled by value.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    transform,
    try_divide,
    xxhash64,
)

from tallyhouse.functions.numbers import ceil_div, floor_div
from tallyhouse.plans.frames import (
    broadcast_if_small,
    materialize,
    with_columns_evaluated_once,
)
from tallyhouse.plans.ranking import top_per_key
from tallyhouse.session import get_shuffle_partitions

DIMENSIONS = 64

_RECALL_SAMPLE_SIZE = 256
_ANCHOR_POOL_SIZE = 4_096
_ANCHORS_PER_HASH = 256
_BUCKET_SIZES = (128, 2_048)
_TABLES_PER_PASS = 16
_MAX_TABLES = 4_096
_SIMILARITY_TOLERANCE = 5e-6


def normalize_embeddings(
    embeddings: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """L2-normalize embeddings into ``vector``, dropping any with the wrong size, null or non-finite values, or zero norm."""
    values = col("embedding").cast("array<double>")
    norm = sqrt(aggregate(values, lit(0.0), lambda acc, value: acc + value * value))
    with_norm = with_columns_evaluated_once(
        embeddings.filter(F.size("embedding") == dimensions), length=norm
    )
    valid_embeddings = with_norm.filter(
        (col("length") > 0) & (col("length") < math.inf)
    )
    normalized = transform(values, lambda value: value / col("length"))
    return valid_embeddings.select(
        "vec_id", normalized.cast("array<float>").alias("vector")
    )


def find_nearest_neighbours(
    vectors: DataFrame, top_k: int = 10, target_recall: float = 0.9
) -> DataFrame:
    """Return the ``top_k`` approximate nearest neighbours of each unit vector, with exact cosine similarities.

    Raises ``RuntimeError`` if the input is too large and uniform to reach ``target_recall`` within the hash table limit.
    """
    vectors = materialize(vectors)
    # A result needs at most top_k + 1 copies of a vector. Excess duplicates reuse the last kept copy's neighbours.
    representatives = materialize(
        top_per_key(vectors, ["vector"], ["vec_id"], top_k + 1)
    )
    neighbours = _search_hash_tables(
        representatives.drop("position"), top_k, target_recall
    )
    last_copies = (
        representatives.filter(col("position") > top_k)
        .join(neighbours, "vec_id")
        .withColumnRenamed("vec_id", "last_id")
    )
    duplicates = vectors.join(
        broadcast_if_small(materialize(last_copies), weight=F.size("vector")), "vector"
    )
    all_neighbours = neighbours.unionByName(
        duplicates.filter(col("vec_id") > col("last_id")).select(neighbours.columns)
    )
    exploded = all_neighbours.select(
        "vec_id", posexplode(sort_array("neighbours")).alias("index", "neighbour")
    )
    return exploded.select(
        "vec_id",
        (col("index") + 1).alias("position"),
        col("neighbour.id").alias("neighbour_id"),
        (-col("neighbour.negated_similarity")).alias("similarity"),
    )


def _search_hash_tables(
    vectors: DataFrame, top_k: int, target_recall: float
) -> DataFrame:
    """Find each vector's nearest ``neighbours``, adding hash tables until estimated recall reaches the target."""
    size = vectors.count()
    bucket_size = int(np.clip(4 * math.sqrt(size), *_BUCKET_SIZES))
    block_size = 2 * bucket_size
    # Initialize from random blocks so that every vector starts with a full neighbour list.
    random_block = pmod(xxhash64("vec_id"), max(1, math.ceil(size / block_size)))
    neighbours = materialize(
        _find_block_neighbours(vectors.withColumn("block", random_block), top_k)
    )
    ids, points = _sample_anchors(
        vectors, size, _ANCHOR_POOL_SIZE + _RECALL_SAMPLE_SIZE
    )
    thresholds = materialize(
        _compute_exact_thresholds(
            vectors, ids[-_RECALL_SAMPLE_SIZE:], points[-_RECALL_SAMPLE_SIZE:], top_k
        )
    )
    num_tables = 0
    while (recall := _estimate_recall(neighbours, thresholds)) < target_recall:
        if num_tables >= _MAX_TABLES:
            raise RuntimeError(
                f"{num_tables} hash tables reach a recall of only {recall:.2f}."
            )
        table_ids = range(
            num_tables,
            num_tables
            + _estimate_additional_tables(num_tables + 1, recall, target_recall),
        )
        blocks = _split_buckets_into_blocks(
            _assign_hash_buckets(
                vectors, points[:_ANCHOR_POOL_SIZE], table_ids, size / bucket_size
            ),
            block_size,
        )
        neighbours = materialize(
            _merged(
                neighbours.unionByName(_find_block_neighbours(blocks, top_k)), top_k
            )
        )
        num_tables = table_ids.stop
    return neighbours


def _sample_anchors(
    vectors: DataFrame, size: int, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deterministically sample ``sample_size`` anchors from ``size`` vectors and return their IDs and coordinates."""
    uniform_hash = xxhash64("vec_id") / 2.0**64 + 0.5
    sample = (
        vectors.filter(uniform_hash * size <= 2 * sample_size)
        .orderBy(uniform_hash)
        .limit(sample_size)
        .toArrow()
    )
    return sample["vec_id"].to_numpy(), np.array(
        sample["vector"].to_pylist(), np.float32
    )


def _estimate_additional_tables(
    num_tables: int, recall: float, target_recall: float
) -> int:
    """Estimate how many tables to add next, assuming each finds the same fraction of the missing neighbours."""
    required_tables = (
        num_tables * math.log(1 - target_recall) / math.log(1 - max(recall, 1e-6))
    )
    return int(
        np.clip(math.ceil(1.1 * required_tables) - num_tables, 1, _TABLES_PER_PASS)
    )


def _assign_hash_buckets(
    vectors: DataFrame, anchor_pool: np.ndarray, table_ids: range, num_buckets: float
) -> DataFrame:
    """Emit one row per vector and hash table, with a ``bucket`` encoding its nearest anchor in each anchor set.

    ``detail`` is its nearest anchor in one additional set, used to split oversized buckets.
    """
    num_sets = math.ceil(math.log(num_buckets, _ANCHORS_PER_HASH))
    set_size = math.ceil(num_buckets ** (1 / num_sets))
    anchors = [
        np.random.default_rng(table_id).choice(
            anchor_pool, (num_sets + 1, set_size), replace=False
        )
        for table_id in table_ids
    ]

    @arrow_udf("array<long>")
    def compute_hash_codes(batch: pa.Array) -> pa.Array:
        points = batch.flatten().to_numpy().reshape(len(batch), -1)
        hash_codes = np.tile(np.array(table_ids), (len(batch), 1))
        for index, anchor_sets in enumerate(anchors):
            for anchor_set in anchor_sets:
                hash_codes[:, index] = hash_codes[:, index] * set_size + (
                    points @ anchor_set.T
                ).argmax(axis=1)
        return pa.FixedSizeListArray.from_arrays(hash_codes.ravel(), len(anchors)).cast(
            pa.list_(pa.int64())
        )

    hashed = materialize(vectors.withColumn("numbers", compute_hash_codes("vector")))
    return hashed.withColumn("number", explode("numbers")).select(
        "vec_id",
        "vector",
        floor_div("number", set_size).alias("bucket"),
        pmod("number", set_size).alias("detail"),
    )


def _split_buckets_into_blocks(hashed: DataFrame, block_size: int) -> DataFrame:
    """Map each bucket to a ``block``, splitting oversized buckets by ``detail`` to keep similar vectors together.

    Blocks that remain oversized are split into chunks of half the block size. Each pair of chunks forms a new block,
    so every pair of vectors in the oversized block is still compared.
    """

    def assign_chunks(
        blocks: DataFrame, split_column: str, chunk_size: int
    ) -> DataFrame:
        oversized = broadcast_if_small(
            materialize(
                blocks.groupBy("block").count().filter(col("count") > block_size)
            )
        )
        num_chunks = coalesce(ceil_div("count", chunk_size), lit(1))
        chunk_id = pmod(xxhash64(split_column, "block"), num_chunks)
        return (
            blocks.join(oversized, "block", "left")
            .withColumns({"parts": num_chunks, "part": chunk_id})
            .drop("count")
        )

    sub_buckets = assign_chunks(
        hashed.withColumn("block", col("bucket")), "detail", block_size
    )
    chunks = assign_chunks(
        sub_buckets.withColumn("block", xxhash64("block", "part")),
        "vec_id",
        block_size // 2,
    )
    tiles = chunks.withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
    tiles = tiles.filter((col("other") != col("part")) | (col("parts") == 1))
    tile_id = xxhash64("block", least("part", "other"), greatest("part", "other"))
    return tiles.select("vec_id", "vector", tile_id.alias("block"))


def _find_block_neighbours(blocks: DataFrame, top_k: int) -> DataFrame:
    """Find each vector's ``top_k`` nearest ``neighbours`` within its block."""

    def search_block(block: pa.Table) -> pa.Table:
        ids = block["vec_id"].to_numpy()
        points = (
            block["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        num_neighbours = min(top_k, len(ids) - 1)
        negated_similarities = points @ -points.T
        np.fill_diagonal(negated_similarities, np.inf)
        top_indices = np.argpartition(negated_similarities, num_neighbours, axis=1)[
            :, :num_neighbours
        ]
        # Recompute similarity per pair so that a pair gets an identical floating-point value in every block.
        exact_scores = -np.clip(
            (points[top_indices].astype(np.float64) * points[:, None]).sum(axis=2),
            -1,
            1,
        )
        entries = pa.StructArray.from_arrays(
            [exact_scores.ravel(), ids[top_indices].ravel()],
            ["negated_similarity", "id"],
        )
        offsets = np.arange(len(ids) + 1, dtype=np.int32) * num_neighbours
        return pa.table(
            {"vec_id": ids, "neighbours": pa.ListArray.from_arrays(offsets, entries)}
        )

    schema = "vec_id long, neighbours array<struct<negated_similarity double, id long>>"
    grouped = blocks.repartition(
        get_shuffle_partitions(blocks.sparkSession), "block"
    ).groupBy("block")
    return grouped.applyInArrow(search_block, schema)


def _merged(neighbours: DataFrame, top_k: int) -> DataFrame:
    candidates = array_distinct(sort_array(flatten(collect_list("neighbours"))))
    return neighbours.groupBy("vec_id").agg(
        F.slice(candidates, 1, top_k).alias("neighbours")
    )


def _compute_exact_thresholds(
    vectors: DataFrame, ids: np.ndarray, points: np.ndarray, top_k: int
) -> DataFrame:
    """Compute each sampled vector's exact similarity to its k-th nearest neighbour in one pass over all vectors."""

    def compute_top_similarities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarities = (
                points @ batch["vector"].flatten().to_numpy().reshape(len(batch), -1).T
            )
            similarities[ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            top_similarities = np.sort(similarities, axis=1)[:, -top_k:]
            yield pa.record_batch(
                {
                    "vec_id": ids.repeat(top_similarities.shape[1]),
                    "bar": top_similarities.ravel(),
                }
            )

    candidates = vectors.mapInArrow(compute_top_similarities, "vec_id long, bar float")
    top_candidates = top_per_key(candidates, ["vec_id"], [desc("bar")], top_k)
    return top_candidates.groupBy("vec_id").agg(F.min("bar").alias("bar"))


def _estimate_recall(neighbours: DataFrame, thresholds: DataFrame) -> float:
    def is_true_neighbour(negated_similarity: Column) -> Column:
        return -negated_similarity >= col("bar") - _SIMILARITY_TOLERANCE

    true_positives = F.size(
        F.filter("neighbours.negated_similarity", is_true_neighbour)
    )
    recall = coalesce(avg(try_divide(true_positives, F.size("neighbours"))), lit(1.0))
    return neighbours.join(broadcast(thresholds), "vec_id").agg(recall).first()[0]
