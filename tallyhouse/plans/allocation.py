"""FIFO allocation of supply to demand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, struct

from tallyhouse.plans.frames import union_all
from tallyhouse.plans.ordered import last_non_null, scan


def allocate_fifo(
    demands: DataFrame, supplies: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the ``units`` allocated from each supply to each demand in FIFO order.

    Both inputs have positive ``units`` and their running total ``through``, so each row defines an interval of its
    key's cumulative quantity. A sweep line finds overlapping intervals without comparing all pairs. The result
    contains the keys, the matched rows as ``demand`` and ``supply`` structs, and ``units``.
    """

    def to_intervals(df: DataFrame, struct_name: str) -> DataFrame:
        value_columns = [column for column in df.columns if column not in keys]
        return df.select(
            *keys,
            (col("through") - col("units")).alias("_start"),
            struct(*value_columns).alias(struct_name),
        )

    intervals = union_all(
        [to_intervals(demands, "demand"), to_intervals(supplies, "supply")]
    )
    # When two intervals share a start, the first is paired with the other side's exhausted interval and yields no units.
    order = ["_start", col("demand").isNull()]
    forward_filled = scan(
        intervals,
        keys,
        order,
        _demand=last_non_null("demand"),
        _supply=last_non_null("supply"),
    )
    overlaps = forward_filled.filter(
        col("_demand").isNotNull() & col("_supply").isNotNull()
    ).select(
        *keys,
        col("_demand").alias("demand"),
        col("_supply").alias("supply"),
        (least("_demand.through", "_supply.through") - col("_start")).alias("units"),
    )
    return overlaps.filter(col("units") > 0)
