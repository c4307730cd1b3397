"""Field-level audit trail built from the change log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_filter,
    map_zip_with,
    sha2,
    struct,
    timestamp_micros,
    try_multiply,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.times import in_time_range
from tallyhouse.plans.ranking import first_per_key
from tallyhouse.sources.changes import UPDATE


def extract_changed_fields(
    changes: DataFrame, table_prefix: str, since: datetime | None = None
) -> DataFrame:
    """Return one row per field changed by an update, for tables whose name starts with ``table_prefix``.

    Redelivered records are deduplicated by a hash of their body.
    """
    is_relevant = (
        (col("op") == UPDATE)
        & col("source_table").startswith(table_prefix)
        & all_not_null("before")
    )
    value_pairs = map_zip_with(
        "before",
        "after",
        lambda _, old, new: struct(old.alias("old"), new.alias("new")),
    )
    updates = changes.filter(col("well_formed") & is_relevant).select(
        "record_id",
        "source_table",
        "entity_id",
        timestamp_micros(try_multiply("ts_ms", lit(1000))).alias("changed_at"),
        map_filter(
            value_pairs, lambda _, pair: ~pair["old"].eqNullSafe(pair["new"])
        ).alias("differences"),
        sha2("body", 256).alias("fingerprint"),
    )
    deduplicated = first_per_key(
        updates.filter(in_time_range("changed_at", since, None)),
        ["fingerprint"],
        ["record_id"],
    )
    return deduplicated.select(
        "*", explode("differences").alias("field_name", "pair")
    ).select(
        "record_id",
        "field_name",
        "source_table",
        "entity_id",
        "changed_at",
        col("pair.old").alias("old_value"),
        col("pair.new").alias("new_value"),
    )
