"""Near-duplicate detection: circulant MinHash LSH generates candidates, and exact Jaccard similarity verifies them.

Candidate pairs are never materialized, since a single LSH bucket may hold a third of the corpus.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Use each bucket's smallest id as its leader, and merge all buckets with the same leader into a cell. Every candidate
   pair shares a cell, but each text is shuffled to only a few cells, regardless of the number of bands.
3. Split cells into tiles. A task compares the sets in a tile exactly and emits one edge per document. A small cell is
   a single tile. A large cell is split into tiles that each include the leader, which resolves a cluster of near
   duplicates in linear time.
4. If a large cell still spans several connected components, prune documents that share too few shingles with the other
   components, such as those with only a passage in common. Compare the rest in a second, all-pairs round of tiles.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import enumerate_runs
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.frames import (
    Batches,
    map_batches,
    write_staging_table,
    sanitize_text,
)
from tallyhouse.llm.minhash import CirculantMinHash, cluster_by_jaccard, shingle_sets
from tallyhouse.llm.screening import screen
from tallyhouse.plans.frames import prepare_skew_join_lookup, materialize, union_all
from tallyhouse.plans.ranking import first_per_key

# When sizing blocks, a document takes one slot plus one more per this many shingles.
_SHINGLES_PER_SLOT = 4096


def group_near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 48,
    band_size: int = 6,
    block_documents: int = 256,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``component_id`` (its group's smallest id) and a ``kept`` flag.

    Two documents share an edge if their shingle sets (see ``shingle_sets``) have a Jaccard similarity of at least
    ``min_percent``; groups are the connected components. Every edge is verified on the full sets. An edge is missed
    only if no band matches, which by default has a probability of one in two million at 80% and far less above. A tile
    holds at most two blocks of about ``block_documents`` documents; the block size does not affect the result.

    Null texts and texts without words match nothing, and long texts are not truncated. The output has one row per input
    row, so empty input gives empty output. Rows with the same integer id are treated as one document with the edges of
    all their texts. Rows with a null id are excluded from matching and kept with a null ``component_id``. Other columns
    are ignored. The input is scanned twice.
    """
    texts = documents.select(
        col(doc_id).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    compute_sketches = partial(
        _compute_sketches, width=shingle_words, bands=bands, band_size=band_size
    )
    sketches = write_staging_table(
        map_batches(
            texts,
            compute_sketches,
            ["id"],
            "n_shingles long, digest binary, bands array<long>",
        )
    )
    valid_sketches = sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0))
    distinct_sets = write_staging_table(
        first_per_key(valid_sketches, ["digest"], ["id"])
    )
    exact_edges = valid_sketches.join(
        distinct_sets.select("digest", col("id").alias("smaller")), "digest"
    )
    exact_edges = exact_edges.select("id", "smaller").filter(
        col("id") != col("smaller")
    )

    members = _cell_members(distinct_sets, block_documents)
    prefiltered, _ = screen(texts, members.select("id"))
    candidates = materialize(prefiltered.join(members, "id", "left_semi").distinct())
    verify = partial(_verify_candidates, width=shingle_words, min_percent=min_percent)
    components = connected_components(
        verify(_assign_leader_tiles(members), candidates).unionByName(exact_edges)
    )

    unresolved = _filter_mixed_cells(
        _with_component(members.filter(col("blocks") > 1), components)
    )
    if not unresolved.isEmpty():
        prefiltered, _ = screen(candidates, unresolved.select("id"))
        candidates = materialize(prefiltered)
        unresolved = _filter_mixed_cells(
            _prune_candidates(unresolved, candidates, shingle_words, min_percent)
        )
    if not unresolved.isEmpty():
        edges = verify(_assign_all_pairs_tiles(unresolved, block_documents), candidates)
        components = connected_components(
            edges.unionByName(components.toDF("id", "smaller"))
        )

    grouped = _with_component(sketches.select("id", "n_shingles"), components)
    is_kept = col("id").eqNullSafe(col("component_id"))
    return grouped.select(
        col("id").alias("doc_id"), "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Keep the first row of each ``group_near_duplicates`` group, ordered by id and then text, with all its columns.

    Rows with a null id are deduplicated by exact text. Rows that ``screen`` identifies as neither dropped nor
    duplicated bypass the shuffle.
    """
    id_counts = (
        group_near_duplicates(documents, doc_id, text, **options)
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(id_counts.filter(~col("kept") | (col("count") > 1)))
    df = documents.select(
        col(doc_id).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    df, passthrough_df = screen(df, duplicate_ids.select("doc_id"))
    text_col = col("row")[text]
    with_id_df = first_per_key(
        df.filter(col("doc_id").isNotNull()), ["doc_id"], [text_col]
    )
    null_id_df = first_per_key(
        df.filter(col("doc_id").isNull()).withColumn("text", text_col),
        ["text"],
        ["doc_id"],
    )
    deduplicated_df = with_id_df.join(
        duplicate_ids.filter(~col("kept")), "doc_id", "left_anti"
    )
    return union_all(
        part.select("row") for part in (passthrough_df, deduplicated_df, null_id_df)
    ).select("row.*")


def _compute_sketches(
    batches: Batches, width: int, bands: int, band_size: int
) -> Batches:
    minhash = CirculantMinHash.drawn(bands * band_size)
    for batch in batches:
        sets = shingle_sets(batch["text"], width)
        band_keys = minhash.band_keys(sets, bands)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(sets) + 1) * bands, band_keys.ravel()
                ),
            }
        )


def _block_count(block_documents: int, condition: Column) -> Column:
    total_slots = F.sum(when(condition, 1 + col("n_shingles") / _SHINGLES_PER_SLOT))
    return ceil(total_slots / block_documents)


def _block(num_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "id"), num_blocks)


def _cell_members(distinct_sets: DataFrame, block_documents: int) -> DataFrame:
    """Return one row per cell ``leader`` and member ``id`` (leader included), with the cell's number of ``blocks``."""
    banded = distinct_sets.select("id", "n_shingles", explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("id").alias("leader"), count("*").alias("held")
    )
    leaders = prepare_skew_join_lookup(buckets.filter(col("held") > 1).drop("held"))
    members = materialize(banded.join(leaders, "bucket").drop("bucket").distinct())
    cells = members.groupBy("leader").agg(
        _block_count(block_documents, lit(True)).alias("blocks")
    )
    return materialize(members.join(prepare_skew_join_lookup(cells), "leader"))


def _assign_leader_tiles(members: DataFrame) -> DataFrame:
    tile = struct("leader", _block(col("blocks")).alias("block"))
    return members.select(
        tile.alias("tile"), explode(array("id", "leader")).alias("seated")
    ).distinct()


def _assign_all_pairs_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Assign a tile to each pair of blocks in a cell, skipping pairs entirely within its largest component."""
    is_outside_largest = col("component_id") != col("largest")
    cells = members.groupBy("leader").agg(
        _block_count(block_documents, is_outside_largest).alias("outside"),
        _block_count(block_documents, ~is_outside_largest).alias("inside"),
    )
    num_outside = col("outside")
    num_inside = col("inside")
    assignments = members.join(prepare_skew_join_lookup(cells), "leader").select(
        "leader",
        "id",
        when(is_outside_largest, _block(num_outside))
        .otherwise(num_outside + _block(num_inside))
        .alias("own"),
        explode(
            sequence(
                lit(0),
                num_outside + when(is_outside_largest, num_inside).otherwise(0) - 1,
            )
        ).alias("other"),
    )
    tile = struct(
        "leader",
        least("own", "other").alias("first"),
        greatest("own", "other").alias("second"),
    )
    return assignments.select(tile.alias("tile"), col("id").alias("seated"))


def _verify_candidates(
    seats: DataFrame, texts: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Cluster each tile by exact Jaccard similarity and link each document to the smallest id in its cluster."""

    def compute_tile_edges(tile: pa.Table) -> pa.Table:
        sorted_tile = tile.sort_by("id")
        ids = sorted_tile["id"].to_numpy()
        min_ids = ids[
            cluster_by_jaccard(
                shingle_sets(sorted_tile["text"].combine_chunks(), width), min_percent
            )
        ]
        return pa.table({"id": ids[min_ids < ids], "smaller": min_ids[min_ids < ids]})

    tiles = seats.withColumnRenamed("seated", "id").join(texts, "id").groupBy("tile")
    return tiles.applyInArrow(compute_tile_edges, "id long, smaller long")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "id", "left").withColumn(
        "component_id", coalesce("component_id", "id")
    )


def _filter_mixed_cells(members: DataFrame) -> DataFrame:
    """Return the members of cells that span multiple components, with each cell's ``largest`` component."""
    # Spark would not split a skewed cell if the members were still partitioned by leader from an earlier join.
    members = materialize(members.select("leader", "id", "n_shingles", "component_id"))
    largest = max_by("component_id", struct("count", "component_id")).alias("largest")
    component_sizes = members.groupBy("leader", "component_id").count()
    cells = (
        component_sizes.groupBy("leader")
        .agg(largest, count("*").alias("groups"))
        .filter(col("groups") > 1)
    )
    return materialize(members.join(prepare_skew_join_lookup(cells), "leader"))


def _prune_candidates(
    members: DataFrame, texts: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Keep only the members that could still match a member of another component.

    Sets of sizes a and b reach similarity t only if their overlap is at least t * max(a, b) and t / (1 + t) * (a + b).
    The number of shingles a document shares with all other components combined is an upper bound on that overlap.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            doc_keys = batch.select(["id", "component_id"]).take(
                enumerate_runs(np.array(list(map(len, sets))))[0]
            )
            yield doc_keys.append_column(
                "shingle", pa.array(np.concatenate(sets).view(np.int64))
            )

    documents = texts.join(members.select("id", "component_id").distinct(), "id")
    shingles = materialize(
        map_batches(documents, explode_shingles, ["id", "component_id"], "shingle long")
    )
    spans_groups = (F.min("component_id") < F.max("component_id")).alias("spans_groups")
    shared_shingles = prepare_skew_join_lookup(
        shingles.groupBy("shingle").agg(spans_groups).filter("spans_groups")
    )
    overlap_counts = (
        shingles.join(shared_shingles, "shingle")
        .groupBy("id")
        .agg(count("*").alias("shared"))
    )

    overlap = col("shared")
    size = col("n_shingles")
    min_size = col("smallest")
    candidates = materialize(
        members.join(overlap_counts, "id").filter(100 * overlap >= min_percent * size)
    )
    cells = prepare_skew_join_lookup(
        candidates.groupBy("leader").agg(F.min(size).alias("smallest"))
    )
    return candidates.join(cells, "leader").filter(
        (100 + min_percent) * overlap >= min_percent * (size + min_size)
    )
