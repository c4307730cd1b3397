"""Declarative data quality checks."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, lower, when

from tallyhouse.functions.commerce import free_stock
from tallyhouse.functions.numbers import total
from tallyhouse.functions.times import DAY
from tallyhouse.plans.frames import union_all

TableLoader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class RowCheck:
    """Row-level check: every row matching ``fails_when`` counts as a failure."""

    name: str
    table: str
    fails_when: Column

    def count(self, load_table: TableLoader) -> DataFrame:
        """Return a single row with the ``checked`` and ``failed`` row counts."""
        return load_table(self.table).agg(
            F.count("*").alias("checked"), count_if(self.fails_when).alias("failed")
        )


@dataclass(frozen=True)
class UniqueCheck:
    """Uniqueness check: every occurrence of a value after the first counts as a failure."""

    name: str
    table: str
    value: Column | str

    def count(self, load_table: TableLoader) -> DataFrame:
        """Return a single row with the ``checked`` and ``failed`` row counts."""
        value_counts = load_table(self.table).groupBy(self.value).count()
        return value_counts.agg(
            total("count").alias("checked"), total(col("count") - 1).alias("failed")
        )


@dataclass(frozen=True)
class ForeignKeyCheck:
    """Referential integrity check: every non-null value must exist in the same column of the target table."""

    name: str
    table: str
    column: str
    target: str

    def count(self, load_table: TableLoader) -> DataFrame:
        """Return a single row with the ``checked`` and ``failed`` row counts."""
        target_keys = (
            load_table(self.target)
            .select(self.column)
            .distinct()
            .withColumn("known", lit(True))
        )
        key_counts = (
            load_table(self.table)
            .groupBy(self.column)
            .count()
            .join(target_keys, self.column, "left")
        )
        is_orphan = col(self.column).isNotNull() & col("known").isNull()
        return key_counts.agg(
            total("count").alias("checked"),
            total(when(is_orphan, col("count"))).alias("failed"),
        )


Check = RowCheck | UniqueCheck | ForeignKeyCheck


def build_standard_checks(as_of: datetime) -> list[Check]:
    """Build the standard checks for the shop's main tables."""
    is_open = lower("status").isin("pending", "confirmed", "processing")
    quantity = col("quantity")
    has_invalid_total = (quantity < 1) | (
        col("total_price") != quantity * col("unit_price")
    )
    return [
        RowCheck("missing_session", "storefront_events", col("session_id").isNull()),
        UniqueCheck("repeated_event", "storefront_events", "event_id"),
        ForeignKeyCheck(
            "unknown_viewed_product", "storefront_events", "product_id", "products"
        ),
        RowCheck(
            "late_service_event",
            "service_events",
            col("received_at") > col("event_time") + DAY,
        ),
        ForeignKeyCheck(
            "unknown_event_order", "service_events", "order_id", "shop_orders"
        ),
        ForeignKeyCheck(
            "order_without_lines", "shop_orders", "order_id", "order_lines"
        ),
        ForeignKeyCheck("unknown_customer", "shop_orders", "customer_id", "shoppers"),
        RowCheck(
            "stale_open_order",
            "shop_orders",
            is_open & (col("updated_at") < as_of - 30 * DAY),
        ),
        ForeignKeyCheck(
            "unknown_line_product", "order_lines", "product_id", "products"
        ),
        RowCheck("bad_line_total", "order_lines", has_invalid_total),
        UniqueCheck("repeated_email", "shoppers", lower("email")),
        RowCheck("negative_stock", "inventory", free_stock() < 0),
    ]


def run_checks(checks: Iterable[Check], load_table: TableLoader) -> DataFrame:
    """Run the checks and return one result row per check.

    ``load_table`` loads a table by name. Each check reads only the columns it tests.
    """
    results = union_all(
        check.count(load_table).select(lit(check.name).alias("check_name"), "*")
        for check in checks
    )
    return results.withColumn("passed", col("failed") == 0)
