"""DataFrame helpers for controlling materialization, partitioning and join strategy."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, inline, struct

from tallyhouse.session import get_shared_dir, get_shuffle_partitions

MAX_BROADCAST_ROWS = 200_000


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def is_small(
    rows: DataFrame, limit: int = MAX_BROADCAST_ROWS, weight: Column | None = None
) -> bool:
    """Return whether the row count is at most ``limit``. If given, ``weight`` is summed instead to account for row width."""
    return (
        rows.count() if weight is None else rows.agg(F.sum(weight)).first()[0] or 0
    ) <= limit


def broadcast_if_small(
    rows: DataFrame, limit: int = MAX_BROADCAST_ROWS, weight: Column | None = None
) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small (see ``is_small``); otherwise leave it for a shuffle join."""
    return broadcast(rows) if is_small(rows, limit, weight) else rows


def semi_join(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Left semi join on all columns of ``filter_keys``. A small key set is broadcast to avoid shuffling ``rows``."""
    distinct_keys = broadcast_if_small(materialize(filter_keys.distinct()))
    return rows.join(distinct_keys, filter_keys.columns, "left_semi").select(
        rows.columns
    )


def prepare_skew_join_lookup(aggregated: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate for a join with a potentially skewed DataFrame.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, and it does not shuffle an
    aggregate that is already partitioned by the join key. Passing the rows through a generator hides that partitioning.
    """
    return aggregated.select(inline(array(struct(*aggregated.columns))))


def repartition_scan(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a table scan by ``unique_key`` to parallelize expensive per-row work.

    A small input may fit in a single row group, which is read by one task. Streaming inputs and inputs with more
    partitions than the default parallelism are returned unchanged.
    """
    spark = rows.sparkSession
    if (
        rows.isStreaming
        or rows.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
    ):
        return rows
    return rows.repartition(
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        unique_key,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated once per row.

    Spark inlines a regular column's expression into each filter that uses it. A generator's output is not inlined.
    """
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def overall(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in another DataFrame's expressions."""
    return rows.agg(aggregate).scalar()
