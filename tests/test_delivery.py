"""Tests for the event sequence audit."""

import pytest

from tallyhouse.operators.monitoring.delivery import find_sequence_errors
from tallyhouse.plans import ordered
from tallyhouse.plans.frames import materialize
from tests.builders import at, make_df
from tests.comparison import get_shuffle_columns, sorted_rows

pytestmark = pytest.mark.usefixtures("spark")

MAX_LONG = 2**63 - 1


def make_arrivals(
    entity_key: str | None, *events: tuple[int | None, int | None, int | None]
) -> list[dict]:
    """Build an entity's events from (event ID, sequence number, arrival minute) tuples."""
    return [
        {
            "entity_key": entity_key,
            "event_id": event_id,
            "sequence_number": sequence_number,
            "received_at": None if minute is None else at(minutes=minute),
        }
        for event_id, sequence_number, minute in events
    ]


def test_audit_shuffles_events_once(monkeypatch):
    shuffles = []

    def materialize_spy(df):
        shuffles.extend(get_shuffle_columns(df))
        return materialize(df)

    monkeypatch.setattr(ordered, "materialize", materialize_spy)
    errors = find_sequence_errors(
        make_df(
            "service_events",
            make_arrivals("a", (1, 1, 0), (1, 1, 0), (2, 3, 1)),
            topic="order",
        )
    )
    assert len(shuffles + get_shuffle_columns(errors)) == 1
    assert sorted_rows(errors) == [("order", "a", 3, 1, 1, 0, 0)]


@pytest.mark.parametrize("hot", [False, True])
def test_audit_distinguishes_duplicates_from_other_sequence_errors(request, hot):
    if hot:
        request.getfixturevalue("tiny_keys_are_hot")
    events = [
        *make_arrivals(
            "clean", (1, 1, 0), (2, 2, 0), (3, 3, 1), (4, 4, 2), (5, 0, 3), (6, None, 3)
        ),
        *make_arrivals("copied", (7, 2, 0), *[(8, 1, 1)] * 40),
        *make_arrivals("id reused", (9, 1, 0), (9, 1, 1), (9, 2, 2), (9, 2, 2)),
        *make_arrivals("no id", (10, 1, 0), (None, 2, 1), (None, 2, 1), (None, 2, 2)),
        *make_arrivals("no time", (11, 2, None), (11, 2, None), (12, 1, 0), (13, 3, 1)),
        *make_arrivals("starts late", (14, 2, 0)),
        *make_arrivals(None, (15, MAX_LONG, 0), (16, 1, 1)),
    ]
    assert sorted_rows(find_sequence_errors(make_df("service_events", events))) == [
        (None, None, MAX_LONG, MAX_LONG - 2, 0, 0, 1),
        (None, "copied", 2, 0, 39, 0, 1),
        (None, "id reused", 2, 0, 1, 1, 0),
        (None, "no id", 2, 0, 1, 1, 0),
        (None, "no time", 3, 0, 1, 0, 1),
        (None, "starts late", 2, 1, 0, 0, 0),
    ]
    assert find_sequence_errors(make_df("service_events")).isEmpty()
