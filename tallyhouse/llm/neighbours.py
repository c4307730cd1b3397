"""Approximate nearest neighbour search with learned partitions.

A classifier (see ``router``) assigns each vector to a partition and routes each query to its most probable partitions,
whose vectors are then reranked by exact distance. Queries and vectors are grouped into tiles of bounded size, so
neither side is broadcast and skewed partitions are split across tasks.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tallyhouse.llm.arrays import counts_to_offsets
from tallyhouse.llm.frames import Batches, map_batches, write_staging_table
from tallyhouse.llm.router import Router
from tallyhouse.plans.frames import materialize
from tallyhouse.plans.ranking import first_per_key, top_per_key

_SAMPLE_ROWS_PER_PARTITION = 64
_TUNING_QUERIES = 256
_TILE_ROWS = 4096
_VALUES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class VectorIndex:
    """Indexed vectors (``id``, ``vector``, ``partition``) with their router, partition sizes and probes per query."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    probes: int


def build_index(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    sample_rows: int = 16_384,
    target_recall: float = 0.97,
    neighbours: int = 10,
) -> VectorIndex:
    """Index all vectors, learning the partitions from at most ``sample_rows`` rows sampled by id hash.

    The probe count is tuned by running an exhaustive search for 256 rows and choosing the count that reaches
    ``target_recall`` on their top ``neighbours``. Clustered vectors need few probes; uniformly spread ones need many.

    Rows are skipped if the id is null, or if the vector is null, all zeros, has a null or non-finite component, or
    differs from the most common length. Duplicate ids keep the smallest vector. Empty input gives an empty index.
    Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors, vec_id, vector)
    length_counts = valid_df.groupBy(size("vector").alias("length")).count()
    dimensions, _ = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    valid_df = materialize(_deduplicate_by_id(valid_df, dimensions))
    num_rows = valid_df.count()

    sample = _to_matrix(
        _sample_by_hash(valid_df, num_rows, sample_rows, "fitting").toArrow()["vector"],
        dimensions,
    )
    num_partitions = max(
        1, min(math.isqrt(num_rows) // 2, len(sample) // _SAMPLE_ROWS_PER_PARTITION)
    )
    router = Router.fit(sample, num_partitions)
    indexed_df = write_staging_table(
        map_batches(
            valid_df,
            partial(_assign_partitions, router=router),
            ["id", "vector"],
            "partition int",
        )
    )
    exact_index = VectorIndex(
        indexed_df, router, _partition_sizes(indexed_df, num_partitions), num_partitions
    )
    return replace(
        exact_index, probes=_tune_probe_count(exact_index, target_recall, neighbours)
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int = 10,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the Euclidean distance in double precision, with ties broken by the smaller id. The row with the
    query's own id is excluded. Extra partitions are probed until they hold enough vectors, so a query gets fewer than
    ``neighbours`` results only if the index is too small. Invalid queries (see ``build_index``) return no rows.
    """
    valid_queries = _deduplicate_by_id(
        _filter_valid_vectors(queries, vec_id, vector), len(index.router.weights)
    )
    return _search(index, valid_queries, neighbours).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, neighbours: int = 10, **columns: str
) -> float | None:
    """Return the recall of ``search`` against an exhaustive search, or None if there are no true neighbours."""
    retrieved = search(index, queries, neighbours, **columns).select(
        "query_id", "vec_id", lit(1).alias("found")
    )
    ground_truth = search(
        replace(index, probes=len(index.sizes)), queries, neighbours, **columns
    )
    return (
        ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("found", lit(0))))
        .first()[0]
    )


def _filter_valid_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    df = vectors.select(
        col(vec_id).cast("long").alias("id"), col(vector).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _deduplicate_by_id(valid_df: DataFrame, dimensions: int) -> DataFrame:
    return first_per_key(
        valid_df.filter(size("vector") == dimensions), ["id"], ["vector"]
    )


def _sample_by_hash(
    df: DataFrame, num_rows: int, sample_size: int, salt: str
) -> DataFrame:
    """Sample ``sample_size`` of ``num_rows`` rows. Prefilter so tasks don't each send that many to a single task."""
    id_hash = xxhash64(lit(salt), "id") / 2.0**64 + 0.5
    return (
        df.select("id", "vector")
        .filter(id_hash * num_rows <= 2 * sample_size + 20)
        .orderBy(id_hash, "id")
        .limit(sample_size)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, dimensions)
    )


def _partition_sizes(df: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(num_partitions)])


def _assign_partitions(batches: Batches, router: Router) -> Batches:
    for batch in batches:
        partition_ids = router.scores(
            _to_matrix(batch["vector"], len(router.weights))
        ).argmax(axis=1)
        yield batch.append_column("partition", pa.array(partition_ids, pa.int32()))


def _route_queries(
    batches: Batches, router: Router, sizes: np.ndarray, probes: int, neighbours: int
) -> Batches:
    for batch in batches:
        ranked = router.rank(_to_matrix(batch["vector"], len(router.weights)))
        preceding_rows = sizes[ranked].cumsum(axis=1) - sizes[ranked]
        is_probed = (np.arange(len(sizes)) < probes) | (preceding_rows <= neighbours)
        partitions = pa.ListArray.from_arrays(
            counts_to_offsets(is_probed.sum(axis=1)), ranked[is_probed].astype(np.int32)
        )
        yield batch.append_column("partitions", partitions)


def _tune_probe_count(
    exact_index: VectorIndex, target_recall: float, neighbours: int
) -> int:
    if len(exact_index.sizes) == 1:
        return 1
    queries = materialize(
        _sample_by_hash(
            exact_index.rows, int(exact_index.sizes.sum()), _TUNING_QUERIES, "tuning"
        )
    )
    query_table = queries.toArrow().sort_by("id")
    ground_truth = _search(exact_index, queries, neighbours).toArrow()
    probe_ranks = exact_index.router.rank(
        _to_matrix(query_table["vector"], len(exact_index.router.weights))
    ).argsort(axis=1)
    query_idx = np.searchsorted(
        query_table["id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    return (
        int(
            np.quantile(
                probe_ranks[query_idx, ground_truth["partition"].to_numpy()],
                target_recall,
                method="higher",
            )
        )
        + 1
    )


def _search(index: VectorIndex, queries: DataFrame, neighbours: int) -> DataFrame:
    route = partial(
        _route_queries,
        router=index.router,
        sizes=index.sizes,
        probes=index.probes,
        neighbours=neighbours,
    )
    routed = materialize(
        map_batches(queries, route, ["id", "vector"], "partitions array<int>")
    )
    query_probes = routed.select(
        "id", "vector", explode("partitions").alias("partition")
    )

    row_blocks = _block_counts(index.sizes, min(_TILE_ROWS, 2 * index.sizes.mean() + 1))
    query_blocks = _block_counts(
        _partition_sizes(query_probes, len(index.sizes)), _TILE_ROWS
    )
    index_tiles = _assign_tiles(
        index.rows, "row_block", row_blocks, "query_block", query_blocks
    ).withColumn("asks", lit(False))
    query_tiles = _assign_tiles(
        query_probes, "query_block", query_blocks, "row_block", row_blocks
    ).withColumn("asks", lit(True))
    dimensions = len(index.router.weights)

    def rerank(tile: pa.Table) -> pa.Table:
        return _rerank(tile, dimensions, neighbours)

    candidates = (
        index_tiles.unionByName(query_tiles)
        .groupBy("partition", "row_block", "query_block")
        .applyInArrow(rerank, "query_id long, vec_id long, score double, partition int")
    )
    return top_per_key(
        candidates, ["query_id"], ["score", "vec_id"], neighbours, "rank"
    )


def _block_counts(sizes: np.ndarray, rows_per_block: float) -> Column:
    return lit(np.ceil(sizes / rows_per_block).clip(min=1).astype(np.int32))[
        col("partition")
    ]


def _assign_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: Column,
    other_col: str,
    num_other_blocks: Column,
) -> DataFrame:
    """Hash each row into one block on its own side, and replicate it for every block on the other side."""
    blocked_df = df.withColumn(block_col, pmod(F.hash("id"), num_blocks))
    return blocked_df.withColumn(
        other_col, explode(sequence(lit(0), num_other_blocks - 1))
    )


def _rerank(tile: pa.Table, dimensions: int, neighbours: int) -> pa.Table:
    """Return each query's nearest neighbours within a tile.

    Shortlist candidates with a matrix product, allowing for rounding error, then rank them by exact distance.
    """
    queries = tile.filter(tile["asks"])
    rows = tile.filter(pc.invert(tile["asks"]))
    query_ids = queries["id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"], dimensions)
    ids = rows["id"].to_numpy()
    vectors = _to_matrix(rows["vector"], dimensions)
    sq_norms = (vectors**2).sum(axis=1)
    kth = min(neighbours, len(ids) - 1)
    batch_size = max(1, _VALUES_PER_BATCH // max(vectors.size, 1))

    results = [(ids[:0], ids[:0], sq_norms[:0])]
    for start in range(0, len(queries) if len(ids) else 0, batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch_vectors = query_vectors[start : start + batch_size]
        sq_norm_sums = (batch_vectors**2).sum(axis=1, keepdims=True) + sq_norms
        approx_sq_dists = sq_norm_sums - 2 * batch_vectors @ vectors.T
        tolerance = 1e-15 * (dimensions + 2) * sq_norm_sums
        thresholds = np.partition(approx_sq_dists + tolerance, kth, axis=1)[:, [kth]]
        query_idx, row_idx = np.nonzero(
            (approx_sq_dists - tolerance <= thresholds) & (batch_ids[:, None] != ids)
        )
        scores = np.sqrt(
            ((batch_vectors[query_idx] - vectors[row_idx]) ** 2).sum(axis=1)
        )
        top_k = np.lexsort((ids[row_idx], scores, query_idx))[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            < neighbours
        ]
        results.append(
            (batch_ids[query_idx[top_k]], ids[row_idx[top_k]], scores[top_k])
        )

    nearest = pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
    return nearest.append_column(
        "partition", pa.repeat(tile["partition"][0], len(nearest))
    )
