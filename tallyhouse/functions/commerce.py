"""Shared definitions of core business rules and metrics."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lower

from tallyhouse.functions.numbers import or_zero


def is_cancelled() -> Column:
    """Check whether an order is cancelled. Status casing varies, so the comparison is case-insensitive."""
    return lower("status") == "cancelled"


def is_awaiting_fulfilment() -> Column:
    """Check whether an order is accepted but not yet shipped."""
    return lower("status").isin("confirmed", "processing")


def not_deleted() -> Column:
    """Check that a customer or product has not been soft-deleted."""
    return col("deleted_at").isNull()


def is_active_product() -> Column:
    """Check whether a product is active and not soft-deleted."""
    return (col("status") == "active") & not_deleted()


def is_effective_at(as_of: Column | datetime) -> Column:
    """Check whether a price or rule is in effect at ``as_of``. A null ``effective_to`` is open-ended."""
    end_time = col("effective_to")
    return (
        col("is_active")
        & (col("effective_from") <= as_of)
        & (end_time.isNull() | (end_time > as_of))
    )


def free_stock() -> Column:
    """Return the unreserved quantity of an inventory row."""
    return col("quantity_available").cast("long") - col("quantity_reserved")


def line_revenue() -> Column:
    """Return order line revenue after discount and before tax."""
    return col("total_price") - or_zero("discount_amount")
