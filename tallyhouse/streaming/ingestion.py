"""Exactly-once ingestion of raw events into a fact table, with dead-letter replay."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from tallyhouse.functions.columns import first_match, null_as_false, all_not_null
from tallyhouse.functions.text import safe_partition_name
from tallyhouse.plans.frames import (
    prepare_skew_join_lookup,
    materialize,
    repartition_scan,
)
from tallyhouse.plans.ranking import first_per_key
from tallyhouse.sources.envelopes import parse_envelopes, to_facts
from tallyhouse.sources.store import KeyedTable, Store, Table
from tallyhouse.streaming.runner import deduplicate_across_batches

MAX_REPLAYS = 3
RENAMED_TYPES = {"payment.confirmed": "payment.processed"}
_SUPERSEDED_TABLE = "superseded_records"
_RELAYED_TABLE = "distinct_service_events"


def ingest(records: DataFrame, store: Store, token: str) -> None:
    """Write a micro-batch's new events to the fact table and its invalid records to the dead-letter table.

    Records are deduplicated by event key, keeping the lowest ``record_id``. If that record arrives after a duplicate
    was stored, the duplicate is marked as superseded. ``processed_keys`` determines which events are new and is written
    last, so retries are idempotent.
    """
    parsed_df = parse_envelopes(repartition_scan(records, "record_id"))
    parsed_df = materialize(
        parsed_df.withColumn("body", when(all_not_null("reason"), col("body")))
    )
    store.table("dead_letters").append(
        parsed_df.filter(all_not_null("reason")).select("record_id", "reason", "body"),
        token,
    )

    deduplicated_df = _with_stored_record(
        first_per_key(
            parsed_df.filter(~all_not_null("reason")), ["event_key"], ["record_id"]
        ),
        store,
    )
    accepted_df = materialize(
        deduplicated_df.filter(~null_as_false(col("stored_record") <= col("record_id")))
    )
    superseded_df = accepted_df.filter(all_not_null("stored_record")).select(
        col("stored_record").alias("record_id")
    )
    if _key_table(store).exists() and not superseded_df.isEmpty():
        store.table(_SUPERSEDED_TABLE).append(superseded_df, token)
    _fact_table(store).append(_build_facts(accepted_df), token)
    _key_table(store).append(accepted_df.select("event_key", "record_id"), token)


def read_facts(store: Store) -> DataFrame:
    """Read the deduplicated event facts."""
    return _fact_table(store).read()


def replay_dead_letters(store: Store, renamed_types: Mapping[str, str]) -> DataFrame:
    """Retry unresolved dead letters with fewer than ``MAX_REPLAYS`` attempts and return the full replay log."""
    dead_letters_df = _read_unresolved_dead_letters(store).filter(
        col("attempts") < MAX_REPLAYS
    )
    retried_df = materialize(
        parse_envelopes(
            dead_letters_df.withColumnRenamed("reason", "cause"), renamed_types
        ).drop("body")
    )

    first_records_df = retried_df.groupBy("event_key").agg(
        F.min("record_id").alias("first_letter")
    )
    # If a dead letter is already the stored record, an earlier replay recovered it but failed before updating the log.
    canonical_id = coalesce("stored_record", "first_letter")
    outcome = first_match(
        {
            "failed": all_not_null("reason"),
            "recovered": col("record_id") == canonical_id,
        },
        "duplicate",
    )
    outcomes_df = retried_df.join(
        prepare_skew_join_lookup(_with_stored_record(first_records_df, store)),
        "event_key",
        "left",
    )
    outcomes_df = materialize(outcomes_df.withColumn("outcome", outcome))

    recovered_df = outcomes_df.filter(
        (col("outcome") == "recovered") & ~all_not_null("stored_record")
    )
    _fact_table(store).append_new(_build_facts(recovered_df), ["record_id"])
    _key_table(store).append(recovered_df.select("event_key", "record_id"))
    replay_log = _replay_log_table(store)
    replay_log.upsert(
        outcomes_df.select(
            "record_id",
            col("cause").alias("reason"),
            "outcome",
            "event_key",
            (col("attempts") + 1).alias("attempts"),
            (col("outcome") != "failed").alias("resolved"),
        )
    )
    return replay_log.read()


def dismiss_dead_letters(store: Store, record_ids: Sequence[int]) -> None:
    """Manually mark dead letters as resolved without ingesting them, so they are not retried."""
    dead_letters_df = _read_unresolved_dead_letters(store).filter(
        col("record_id").isin(list(record_ids))
    )
    status_cols = {
        "outcome": lit("dismissed"),
        "event_key": lit(None).cast("string"),
        "resolved": lit(True),
    }
    _replay_log_table(store).upsert(
        dead_letters_df.drop("body").withColumns(status_cols)
    )


def relay_once(events: DataFrame, store: Store, token: str) -> None:
    """Relay a micro-batch's events, deduplicating against all previous batches with no time limit."""
    deduplicate_across_batches(
        events.withColumn("day", to_date("received_at")),
        store,
        _RELAYED_TABLE,
        token,
        ["event_id"],
    )


def read_relayed_events(store: Store) -> DataFrame:
    """Read the events written by ``relay_once``."""
    return store.table(_RELAYED_TABLE).read().drop("day")


def _replay_log_table(store: Store) -> KeyedTable:
    return store.keyed_table("dead_letter_replays", ["record_id"])


def _read_unresolved_dead_letters(store: Store) -> DataFrame:
    """Read the unresolved dead letters with their replay count in ``attempts``."""
    dead_letters_df = store.table("dead_letters").read()
    replay_log = _replay_log_table(store)
    if not replay_log.exists():
        return dead_letters_df.withColumn("attempts", lit(0))
    with_status_df = dead_letters_df.join(
        replay_log.read().select("record_id", "attempts", "resolved"),
        "record_id",
        "left",
    )
    return (
        with_status_df.filter(~null_as_false("resolved"))
        .drop("resolved")
        .fillna({"attempts": 0})
    )


def _with_stored_record(events: DataFrame, store: Store) -> DataFrame:
    """Add ``stored_record``: the ID of the record already ingested for the event key, or null if there is none."""
    key_table = _key_table(store)
    if not key_table.exists():
        return events.withColumn("stored_record", lit(None).cast("long"))
    existing_df = key_table.read_matching(events.select("event_key"))
    return events.join(
        existing_df.groupBy("event_key").agg(F.min("record_id").alias("stored_record")),
        "event_key",
        "left",
    )


def _build_facts(events: DataFrame) -> DataFrame:
    return to_facts(events).withColumns(
        {"source_name": col("source"), "source": safe_partition_name("source")}
    )


def _key_table(store: Store) -> Table:
    return store.table("processed_keys", lookup_by="event_key")


def _fact_table(store: Store) -> Table:
    partition_cols = ["source", "event_type", "event_date"]
    return store.table(
        "event_facts",
        partition_by=partition_cols,
        bulk=True,
        withdrawn_in=_SUPERSEDED_TABLE,
    )
