"""Tests for event ingestion and dead letter replay against a record-by-record reference implementation."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyhouse.sources.envelopes import (
    DATA_STRING_FIELDS,
    ENVELOPE_STRING_FIELDS,
    ORDER_STATUSES,
    REQUIRED_DATA_FIELDS,
)
from tallyhouse.streaming import ingestion, jobs
from tests.builders import collect_by_key, read_rows, collect_rows, write_tables
from tests.comparison import sorted_rows
from tests.plain_python import mask_agent, mask_ip, sha256


def without_nulls(pairs):
    return {key: value for key, value in dict(pairs).items() if value is not None}


def is_valid_amount(value):
    return type(value) in (int, Decimal) and 0 <= value <= 10**12


def cents(value):
    return (
        None
        if value is None
        else Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def is_valid_timestamp(value):
    try:
        format_match = re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)", value
        )
        return format_match and datetime.fromisoformat(value)
    except ValueError:
        return False


def is_item(item):
    has_fields = (
        type(item) is dict
        and type(item.get("sku")) is str
        and type(item.get("quantity")) is int
    )
    return (
        has_fields
        and 1 <= item["quantity"] <= 9_999
        and is_valid_amount(item.get("price"))
    )


def is_valid_data(data, event_type):
    items = data.get("items", [])
    return (
        set(REQUIRED_DATA_FIELDS[event_type])
        <= set(data)
        <= {*DATA_STRING_FIELDS, "amount", "items"}
        and all(type(data.get(name, "")) is str for name in DATA_STRING_FIELDS)
        and is_valid_amount(data.get("amount", 0))
        and re.fullmatch("[A-Z]{3}", data.get("currency", "VND"))
        and data.get("status", "PENDING") in ORDER_STATUSES
        and type(items) is list
        and all(map(is_item, items))
    )


def validate_body(body, renamed_types):
    """Return the parsed envelope, or the rejection reason if the body is invalid."""
    if len((body or "").encode()) > 2**20:
        return "too_large"
    try:
        envelope = json.loads(
            body or "", parse_float=Decimal, object_pairs_hook=without_nulls
        )
    except ValueError:
        return "malformed"
    if type(envelope) is not dict:
        return "malformed"
    string_fields_valid = all(
        type(envelope.get(name, "")) is str for name in ENVELOPE_STRING_FIELDS
    )
    has_required_fields = "type" in envelope and type(envelope.get("data")) is dict
    if not (
        string_fields_valid
        and has_required_fields
        and is_valid_timestamp(envelope.get("time", ""))
    ):
        return "bad_envelope"
    envelope["type"] = renamed_types.get(envelope["type"], envelope["type"])
    if envelope["type"] not in REQUIRED_DATA_FIELDS:
        return "unknown_type"
    if not is_valid_data(envelope["data"], envelope["type"]):
        return "bad_data"
    return envelope | {"key": envelope.get("id") or sha256(body)}


def reference_facts(envelope):
    data = envelope["data"]
    trace_id = [*envelope.get("traceparent", "").split("-"), ""][1]
    items = data.get("items", []) if envelope["type"] == "order.created" else []
    lines = [(data.get("sku"), None, cents(data.get("amount")))]
    lines += [
        (item["sku"], item["quantity"], cents(item["price"]) * item["quantity"])
        for item in items
    ]
    header = (
        envelope["type"],
        datetime.fromisoformat(envelope["time"]),
        envelope.get("version", "v1"),
    )
    context = (
        trace_id if re.fullmatch("[0-9a-f]{32}", trace_id) else None,
        data.get("order_number"),
        data.get("cart_id"),
    )
    masked = (mask_ip(data.get("ip_address")), mask_agent(data.get("user_agent")))
    return [
        (envelope["key"], line_number, *header, *context, *line, *masked)
        for line_number, line in enumerate(lines)
    ]


def expected_results(data_dir):
    landing_records = read_rows(data_dir, "landing_records")
    records = sorted(
        (row["record_id"], row["body"])
        for row in landing_records
        if row["feed"] == "events"
    )
    stored, rejected, dead_letters = {}, [], {}
    for record_id, body in records:
        if type(outcome := validate_body(body, {})) is dict:
            stored.setdefault(outcome["key"], outcome)
        else:
            rejected.append(
                (record_id, outcome, validate_body(body, ingestion.RENAMED_TYPES))
            )
    facts = [fact for envelope in stored.values() for fact in reference_facts(envelope)]
    for record_id, reason, retried in rejected:
        if type(retried) is dict:
            dead_letters[record_id] = (
                reason,
                "duplicate" if retried["key"] in stored else "recovered",
                retried["key"],
            )
            stored.setdefault(retried["key"], retried)
        else:
            dead_letters[record_id] = (reason, "failed", None)
    return facts, dead_letters


def make_envelope_json(event_type="payment.processed", event_id=None, **data):
    data = {"order_number": "ORD-1", "amount": 1} | data
    return json.dumps(
        {
            "id": event_id,
            "type": event_type,
            "time": "2025-06-01T07:00:00+07:00",
            "data": data,
        }
    )


@pytest.fixture
def edge_cases(spark, tmp_path):
    """Write synthetic envelopes that cover validation and deduplication edge cases."""
    item = {"sku": "S", "quantity": 3, "price": 0.005}
    bodies = [
        make_envelope_json("payment.confirmed", "a"),
        make_envelope_json(event_id="a", amount=1e12),
        make_envelope_json(event_id="a", amount=2),
        make_envelope_json("payment.confirmed", "b", email="made.up@shop.example"),
        make_envelope_json("payment.confirmed", "b"),
        make_envelope_json(
            event_id="", amount=2.675, unknown=None, ip_address="2001:DB8::1"
        ),
        make_envelope_json("order.created", status="PENDING", items=[item] * 10),
        make_envelope_json(
            "order.created", status="PENDING", items=[item | {"quantity": 3.0}]
        ),
        make_envelope_json("order.created", status="PENDING", items=[None]),
        make_envelope_json(items=[item]),
        make_envelope_json(items="[]"),
        make_envelope_json(amount="1"),
        make_envelope_json(amount=-1e-30),
        make_envelope_json(amount=1e300),
        make_envelope_json(currency="VND\n"),
        make_envelope_json(cart_id="x" * 2**20),
        make_envelope_json().replace('"data": {', '"data": 1, "data": {'),
        make_envelope_json() + "}",
        "[]",
        None,
    ]
    return write_tables(
        tmp_path / "tables",
        landing_records=[{"feed": "events", "body": body} for body in bodies],
    )


@pytest.mark.parametrize("tables", ["small", "hostile", "edge_cases"])
def test_facts_and_dead_letters_match_reference(request, spark, store, tables):
    data_dir = request.getfixturevalue(tables)
    facts, dead_letters = expected_results(data_dir)
    stored = collect_rows(jobs.event_ingestion(spark, data_dir, store.path))
    assert sorted(tuple(row.values()) for row in stored) == sorted(facts)
    replayed = jobs.dead_letter_replay(spark, data_dir, store.path)
    assert (
        collect_by_key(replayed, "record_id", "reason", "outcome", "event_key")
        == dead_letters
    )


def test_dismissed_dead_letter_is_not_replayed(spark, edge_cases):
    outcomes = collect_by_key(
        jobs.dead_letter_replay(spark, edge_cases, dismiss=[4]), "record_id", "outcome"
    )
    assert (outcomes[4], outcomes[5]) == ("dismissed", "recovered")


def test_replay_is_idempotent_and_stops_after_three_attempts(spark, store, edge_cases):
    first_replay = sorted_rows(jobs.dead_letter_replay(spark, edge_cases, store.path))
    facts = sorted_rows(ingestion.read_facts(store))
    for _ in range(3):
        dead_letters = ingestion.replay_dead_letters(store, ingestion.RENAMED_TYPES)
    assert sorted_rows(dead_letters.drop("attempts", "resolved")) == first_replay
    assert set(
        collect_by_key(dead_letters, "record_id", "resolved", "attempts").values()
    ) == {(True, 1), (False, 3)}
    assert sorted_rows(ingestion.read_facts(store)) == facts
    recovered = collect_by_key(
        ingestion.read_facts(store).filter("event_key = 'b'"),
        "event_key",
        "event_type",
        "email",
    )
    assert recovered == {
        "b": ("payment.processed", f"{sha256('made.up')[:8]}@shop.example")
    }
