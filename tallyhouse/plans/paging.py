"""Page-number and keyset pagination."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, lit

from tallyhouse.functions.numbers import floor_div
from tallyhouse.plans.ordered import running_count, scan


class SortKey(NamedTuple):
    """A sort column and direction. Null sorts as the greatest value."""

    name: str
    descending: bool = False

    def order(self) -> Column:
        """Return the sort expression."""
        return (
            desc_nulls_first(self.name)
            if self.descending
            else asc_nulls_last(self.name)
        )

    def after(self, value: object) -> Column:
        """Check whether a row sorts strictly after ``value``."""
        column = col(self.name)
        if value is None:
            return column.isNotNull() if self.descending else lit(False)
        return column < value if self.descending else column.isNull() | (column > value)


def paginate(df: DataFrame, sort_keys: Sequence[SortKey], page_size: int) -> DataFrame:
    """Add each row's ``page`` and its ``position`` within the page, both 1-based. The last sort key must be unique."""
    numbered_df = scan(
        df,
        [],
        [key.order() for key in sort_keys],
        _before=running_count(inclusive=False),
    )
    return numbered_df.withColumns(
        {
            "page": floor_div("_before", page_size) + 1,
            "position": (col("_before") % page_size + 1).cast("int"),
        }
    ).drop("_before")


def get_page_by_number(
    df: DataFrame, sort_keys: Sequence[SortKey], page_size: int, page: int
) -> DataFrame:
    """Return a page by its 1-based number. Rows are numbered in parallel, so deep pages cost no more than the first."""
    return (
        paginate(df, sort_keys, page_size)
        .filter(col("page") == page)
        .orderBy("position")
        .select(df.columns)
    )


def get_page_after(
    df: DataFrame,
    sort_keys: Sequence[SortKey],
    page_size: int,
    last_row: Mapping[str, object] | None,
) -> DataFrame:
    """Return the page after ``last_row``, or the first page if None. Uses a keyset filter and top-k, not a full sort."""
    is_after_cursor = lit(last_row is None)
    for key in reversed(sort_keys if last_row else ()):
        is_after_cursor = key.after(last_row[key.name]) | (
            col(key.name).eqNullSafe(last_row[key.name]) & is_after_cursor
        )
    return (
        df.filter(is_after_cursor)
        .orderBy(*(key.order() for key in sort_keys))
        .limit(page_size)
    )
