"""Helpers for filtering and ordering events. Events are ordered by event time, then by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

EVENT_ORDER = ("event_time", "event_id")


def has_event_type(*event_types: str) -> Column:
    """Check whether a storefront event has one of the given types."""
    return col("event_type").isin(*event_types)


def has_status(*statuses: str) -> Column:
    """Check whether a row has one of the given statuses."""
    return col("status").isin(*statuses)


def has_topic(topic: str, *statuses: str) -> Column:
    """Check whether a service event matches the topic and, if any are given, one of the statuses."""
    topic_matches = col("topic") == topic
    return topic_matches & has_status(*statuses) if statuses else topic_matches


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id`` and the given columns, dropping duplicate events.

    Redelivered events are exact duplicates, so only the selected columns need to be shuffled, and partial aggregation
    collapses duplicates before the shuffle.
    """
    return events.select("event_id", *columns).distinct()


def first_event(*fields: Column | str, where: Column | None = None) -> Column:
    """Aggregate to a struct of the earliest event's time, id and given fields. Unaffected by duplicates."""
    return F.min(_sortable_event_struct(fields, where))


def last_event(*fields: Column | str, where: Column | None = None) -> Column:
    """Aggregate to a struct of the latest event's time, id and given fields. Unaffected by duplicates."""
    return F.max(_sortable_event_struct(fields, where))


def first_event_time(where: Column) -> Column:
    """Aggregate to the earliest event time among events matching ``where``."""
    return F.min(when(where, col("event_time")))


def _sortable_event_struct(
    fields: tuple[Column | str, ...], where: Column | None
) -> Column:
    event = struct(*EVENT_ORDER, *fields)
    return event if where is None else when(where, event)
