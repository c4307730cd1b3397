"""Deliver each entity's events in sequence order. Time is measured by ``received_at``."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.functions.columns import first_match
from tallyhouse.functions.times import MINUTE
from tallyhouse.plans.frames import materialize, overall
from tallyhouse.plans.ordered import previous, running_count, running_max, scan
from tallyhouse.sources.store import KeyedTable, Store

MAX_HOLD = 5 * MINUTE
_ENTITY_KEYS = ["topic", "entity_key"]
_ARRIVAL_COLUMNS = ["event_id", *_ENTITY_KEYS, "sequence_number", "received_at"]


def select_sequenced_events(events: DataFrame) -> DataFrame:
    """Select the events with a positive sequence number."""
    return events.filter(col("sequence_number") >= 1).select(*_ARRIVAL_COLUMNS)


def resolve_outcomes(
    events: DataFrame, as_of: Column, max_hold: timedelta = MAX_HOLD
) -> DataFrame:
    """Classify distinct events as ``delivered``, ``duplicate``, ``dead_letter``, or still ``held`` at ``as_of``.

    An event is ready once all lower sequence numbers have arrived, including dead-lettered ones.
    """
    is_original = ~col("sequence_number").eqNullSafe(col("number_before"))
    with_running_stats = scan(
        events,
        _ENTITY_KEYS,
        ["sequence_number", "received_at", "event_id"],
        {"number_before": previous("sequence_number")},
        arrived=running_count(is_original),
        latest=running_max(when(is_original, col("received_at"))),
    )
    ready_at = when(col("arrived") == col("sequence_number"), col("latest"))
    deadline = col("received_at") + max_hold
    outcome = first_match(
        {
            "duplicate": ~is_original,
            "delivered": ready_at <= deadline,
            "held": ready_at.isNull() & (as_of <= deadline),
        },
        "dead_letter",
    )
    resolved = with_running_stats.withColumn("outcome", outcome)
    return resolved.select(
        *_ARRIVAL_COLUMNS,
        "outcome",
        when(col("outcome") == "delivered", ready_at).alias("released_at")
    )


def update(events: DataFrame, store: Store, token: str) -> None:
    """Recompute the outcomes for entities with new or held events, and upsert those that changed."""
    table = outcome_table(store)
    as_of = overall(events, F.max("received_at"))
    if not table.exists():
        table.upsert(resolve_outcomes(events.distinct(), as_of), token)
        return
    affected_entities = events.select(*_ENTITY_KEYS).unionByName(
        _find_held_candidates(table)
    )
    stored = materialize(table.read_matching(affected_entities))
    combined = events.unionByName(stored.select(*_ARRIVAL_COLUMNS)).distinct()
    decision = struct("event_id", "outcome", "released_at").alias("decision")
    resolved = resolve_outcomes(combined, as_of).select("*", decision)
    table.upsert(
        resolved.join(stored.select(decision), "decision", "left_anti").drop(
            "decision"
        ),
        token,
    )


def dead_letter_held_events(store: Store) -> None:
    """Dead-letter the events still held when the stream ends. A later run may deliver them if they were ready in time."""
    table = outcome_table(store)
    held = materialize(
        table.read_matching(_find_held_candidates(table)).filter(
            col("outcome") == "held"
        )
    )
    if not held.isEmpty():
        table.upsert(held.withColumn("outcome", lit("dead_letter")))


def outcome_table(store: Store) -> KeyedTable:
    """Return the table of event outcomes, partitioned by ``outcome``."""
    return store.keyed_table(
        "sequenced_events",
        ["event_id"],
        partition_by=["outcome"],
        lookup_by="entity_key",
    )


def _find_held_candidates(table: KeyedTable) -> DataFrame:
    """Find the entities that may have held events, scanning only the small ``held`` partitions."""
    return table.read_changes().filter(col("outcome") == "held").select(*_ENTITY_KEYS)
