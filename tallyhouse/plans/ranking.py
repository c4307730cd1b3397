"""Top-N selection and ranking per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_column``.

    Spark applies limits of up to 1,000 within each task before the shuffle, so a hot key shuffles only ``limit`` rows
    per task.
    """
    ranked_df = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version_columns`` values for each key."""
    return first_per_key(df, keys, [desc(name) for name in version_columns])


def with_top_rank(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    id_columns: Sequence[str],
    limit: int,
    where: Column | None = None,
) -> DataFrame:
    """Add ``top_rank`` for the ``limit`` rows with the highest ``measure`` per key; it is null for all other rows.

    ``id_columns`` uniquely identify rows within a key and break ties. Only the top rows are sorted. The input is read
    twice.
    """
    candidates_df = (df if where is None else df.filter(where)).select(
        *keys, *id_columns, measure
    )
    top_df = top_per_key(
        candidates_df, keys, [desc(measure), *id_columns], limit, "top_rank"
    ).drop(measure)
    return df.join(top_df, [*keys, *id_columns], "left").select(*df.columns, "top_rank")
