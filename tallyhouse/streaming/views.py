"""Materialized views of each entity's latest state, maintained from a change stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.events import has_topic
from tallyhouse.functions.text import safe_partition_name
from tallyhouse.plans.frames import materialize
from tallyhouse.plans.ranking import latest_per_key
from tallyhouse.sources.changes import (
    CHANGE_ORDER,
    DELETE,
    ENTITY_KEYS,
    get_latest_changes,
    parse_changes,
    stable_uuid,
)
from tallyhouse.sources.store import KeyedTable, Store


def select_stock_and_price_changes(events: DataFrame) -> DataFrame:
    """Select the stock and price events and project them to the view's schema."""
    free_stock = when(has_topic("stock"), col("free_stock"))
    return events.filter(has_topic("stock") | has_topic("price")).select(
        "topic",
        "entity_key",
        "product_id",
        "sequence_number",
        col("event_time").alias("updated_at"),
        free_stock.alias("free_stock"),
        (free_stock > 0).alias("in_stock"),
        when(has_topic("price"), col("amount")).alias("price"),
        "event_id",
    )


def update_stock_and_prices(changes: DataFrame, store: Store, token: str) -> None:
    """Upsert a micro-batch into the view and quarantine events that are missing a required field."""
    changes = materialize(changes)
    view = stock_price_table(store)
    is_valid = all_not_null("sequence_number", "product_id") & (
        all_not_null("free_stock") | all_not_null("price")
    )
    store.table("incomplete_stock_price_events").append(
        changes.filter(~is_valid), token
    )
    view.upsert(
        latest_per_key(changes.filter(is_valid), view.keys, view.version), token
    )


def stock_price_table(store: Store) -> KeyedTable:
    """Return the stock and price view. Rows are versioned by sequence number, so stale events have no effect."""
    return store.keyed_table(
        "stock_price_view",
        ["topic", "entity_key"],
        version=["sequence_number", "event_id"],
    )


def update_mirrors(landing: DataFrame, store: Store, token: str) -> None:
    """Merge a micro-batch of the legacy shop's CDC log into the mirror tables and their id map."""
    changes = materialize(
        parse_changes(landing)
        .drop("before", "after")
        .withColumn("body", when(~col("well_formed"), col("body")))
    )
    malformed = changes.filter(~col("well_formed") & ~col("tombstone")).select(
        "record_id", "body"
    )
    store.table("legacy_dead_letters").append(malformed, token)
    latest_changes = materialize(get_latest_changes(changes))
    id_map = latest_changes.select(
        *ENTITY_KEYS, stable_uuid(*ENTITY_KEYS).alias("new_id")
    )
    store.table("legacy_id_map", lookup_by="entity_id").append_new(
        id_map, ENTITY_KEYS, token
    )
    _mirror_table(store).upsert(
        latest_changes.withColumn("mirror", safe_partition_name("source_table")), token
    )


def read_mirrored_rows(store: Store) -> DataFrame:
    """Read the non-deleted entities. The tables retain deletes so that an older change cannot restore a deleted entity."""
    return _mirror_table(store).read().filter(col("op") != DELETE).drop("mirror")


def _mirror_table(store: Store) -> KeyedTable:
    return store.keyed_table(
        "legacy_mirrors", ENTITY_KEYS, version=CHANGE_ORDER, partition_by=["mirror"]
    )
