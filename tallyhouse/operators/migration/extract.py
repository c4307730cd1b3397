"""Incremental load of changed orders into a reporting table using a high-water mark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from tallyhouse.plans.frames import materialize
from tallyhouse.sources.store import KeyedTable, Store


def build_order_documents(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per order with its lines nested as an array of structs."""
    line = struct("line_id", "product_id", "quantity", "total_price")
    lines_by_order = lines.join(orders, "order_id", "left_semi").groupBy("order_id")
    return orders.join(
        lines_by_order.agg(sort_array(collect_list(line)).alias("lines")),
        "order_id",
        "left",
    ).select(
        "order_id",
        lower("status").alias("status"),
        "total_amount",
        "updated_at",
        coalesce("lines", array()).alias("lines"),
    )


def get_target_table(store: Store) -> KeyedTable:
    """Return the ``reporting_orders`` table, keyed by ``order_id``."""
    return store.keyed_table("reporting_orders", ["order_id"])


def upsert_changed_orders(orders: DataFrame, lines: DataFrame, store: Store) -> None:
    """Upsert orders updated after the stored watermark into the reporting table, then advance the watermark.

    The upsert is idempotent, so if a run fails between the two steps, the next one safely reprocesses the same orders.
    """
    progress = store.table("extract_progress")
    last_run, watermark = progress.read().first() if progress.exists() else (0, None)
    changed = (
        orders
        if watermark is None
        else orders.filter(col("updated_at") > timestamp_micros(lit(watermark)))
    )
    run_number = lit(last_run + 1).alias("run_number")
    documents = materialize(build_order_documents(changed, lines))
    get_target_table(store).upsert(
        documents.select("order_id", run_number, *documents.columns[1:])
    )
    new_watermark = coalesce(unix_micros(F.max("updated_at")), lit(watermark))
    progress.replace(documents.agg(run_number, new_watermark.alias("updated_through")))
