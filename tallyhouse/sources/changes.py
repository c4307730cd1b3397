"""Parse the legacy shop's change data capture (CDC) log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    lit,
    regexp_replace,
    sha2,
    try_element_at,
    when,
)

from tallyhouse.functions.columns import all_of, null_as_false
from tallyhouse.functions.parsing import (
    is_missing_or_null,
    json_integer,
    json_string,
    parse_json_strict,
    member,
)
from tallyhouse.plans.frames import repartition_scan, with_columns_evaluated_once
from tallyhouse.plans.ranking import latest_per_key
from tallyhouse.sources.feeds import get_feed_records

SNAPSHOT_READ = "r"
CREATE = "c"
UPDATE = "u"
DELETE = "d"
ENTITY_KEYS = ("source_table", "entity_id")
CHANGE_ORDER = ("ts_ms", "record_id")

_IMAGES_SCHEMA = "payload struct<before map<string,string>, after map<string,string>>"


def parse_changes(landing_df: DataFrame) -> DataFrame:
    """Parse the CDC log into one row per record. Supports batch and streaming input.

    ``before`` and ``after`` map field names to strings. ``image`` is the row image that describes the entity:
    ``before`` for deletes, otherwise ``after``. ``tombstone`` flags records with no image, sent for log compaction.
    """
    records_df = with_columns_evaluated_once(
        repartition_scan(get_feed_records(landing_df, "legacy"), "record_id"),
        _message=parse_json_strict(col("body")),
    )
    message = col("_message")
    before = member(message, "payload.before")
    after = member(message, "payload.after")
    operation = json_string(member(message, "payload.op"))
    parsed_df = with_columns_evaluated_once(
        records_df,
        op=operation,
        source_table=json_string(member(message, "payload.source.table")),
        ts_ms=json_integer(member(message, "payload.source.ts_ms")),
        entity_id=json_integer(
            member(when(operation == DELETE, before).otherwise(after), "entity_id")
        ),
        tombstone=col("body").isNull()
        | (
            message.isNotNull() & is_missing_or_null(before) & is_missing_or_null(after)
        ),
        _images=from_json("body", _IMAGES_SCHEMA)["payload"],
    )
    has_required_fields = all_of(
        col(name).isNotNull() for name in (*ENTITY_KEYS, "ts_ms")
    )
    return parsed_df.withColumns(
        {
            "before": col("_images.before"),
            "after": col("_images.after"),
            "image": when(col("op") == DELETE, col("_images.before")).otherwise(
                col("_images.after")
            ),
            "well_formed": null_as_false(
                col("op").isin(SNAPSHOT_READ, CREATE, UPDATE, DELETE)
            )
            & has_required_fields,
        }
    ).drop("_message", "_images")


def image_field(name: str) -> Column:
    """Extract a field from a change's row image as a string."""
    return try_element_at("image", lit(name))


def get_snapshot_rows(changes_df: DataFrame, table: str) -> DataFrame:
    """Return the most recently ingested snapshot image for each entity in a legacy table."""
    snapshot_df = changes_df.filter(
        col("well_formed")
        & (col("op") == SNAPSHOT_READ)
        & (col("source_table") == table)
    )
    return latest_per_key(
        snapshot_df.select("entity_id", "record_id", "image"),
        ["entity_id"],
        ["record_id"],
    )


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each entity, including deletes."""
    valid_df = changes_df.filter("well_formed").select(
        *ENTITY_KEYS, "op", *CHANGE_ORDER, "image"
    )
    return latest_per_key(valid_df, ENTITY_KEYS, CHANGE_ORDER)


def get_current_rows(changes_df: DataFrame, table: str) -> DataFrame:
    """Return the latest row image for each entity in a legacy table, excluding deleted entities."""
    return get_latest_changes(changes_df.filter(col("source_table") == table)).filter(
        col("op") != DELETE
    )


def stable_uuid(table: Column | str, entity_id: Column | str) -> Column:
    """Derive a version 8 UUID to replace a legacy integer ID. Hashing keeps it deterministic across runs and retries."""
    digest = sha2(concat_ws(":", table, entity_id), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )
