"""Streams give the same result however their input is cut, ordered, interrupted and resumed."""

import os
import random
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.functions.times import MINUTE
from tallyhouse.sources.store import Table
from tallyhouse.streaming import jobs
from tallyhouse.streaming.payments import read_outcomes
from tallyhouse.streaming.runner import Pace, StreamRun
from tests.builders import make_arrow_table, at, collect_by_key, read_rows
from tests.comparison import assert_tables_equal

STREAMS = [
    jobs.event_ingestion,
    jobs.event_dedupe_stream,
    jobs.live_sales_stream,
    jobs.online_users_stream,
    jobs.metric_alert_stream,
    jobs.stock_price_view_stream,
    jobs.legacy_change_stream,
    jobs.session_outcome_stream,
    jobs.event_reorder_stream,
    jobs.payment_timeout_stream,
]
PARTS = 3


def land(folder: Path, name: str, table) -> Path:
    """Add a file to a streamed table."""
    target = folder / f"{name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    file = target / f"part-{len(list(target.iterdir()))}.parquet"
    pq.write_table(table, file.with_name("_landing"))
    return file.with_name("_landing").rename(file)


def write_random_batch(source: str, folder: Path, part: int) -> None:
    for name in ("storefront_events", "service_events", "landing_records"):
        table = pq.read_table(f"{source}/{name}.parquet")
        land(
            folder,
            name,
            table.take(
                random.Random(1).sample(range(len(table)), len(table))[part::PARTS]
            ),
        )


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_survives_random_order_and_a_stop_after_every_write(
    spark, store, small, tmp_path, monkeypatch, job
):
    def run():
        return job(spark, str(tmp_path), store.path, pace=Pace(files_per_batch=1))

    def write_then_stop(table, *arguments):
        write(table, *arguments)
        if table.path not in stopped_at:
            stopped_at.add(table.path)
            raise RuntimeError("stopped for the test")

    write_random_batch(small, tmp_path, 0)
    run()
    for part in range(1, PARTS):
        write_random_batch(small, tmp_path, part)
    write = Table._write
    stopped_at = set()
    result = None
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_write", write_then_stop)
        while result is None:
            try:
                result = run()
            except StreamingQueryException as error:
                assert "stopped for the test" in str(error)
    assert stopped_at
    assert_tables_equal(result, job(spark, small))


def test_online_users_are_close_to_the_exact_count(spark, hostile):
    windows = defaultdict(list)
    for event in read_rows(hostile, "storefront_events"):
        for back in range(5 if event["session_id"] is not None else 0):
            windows[
                event["event_time"].replace(second=0, microsecond=0) - back * MINUTE
            ].append(event)
    result = collect_by_key(
        jobs.online_users_stream(spark, hostile),
        "window_start",
        "online",
        "last_seen_at",
        "last_page",
    )
    assert result.keys() == windows.keys()
    for start, events in windows.items():
        views = [
            (event["event_time"], event["event_id"], event["page_url"])
            for event in events
            if event["page_url"]
        ]
        online = pytest.approx(len({event["session_id"] for event in events}), rel=0.05)
        assert result[start] == (
            online,
            max(event["event_time"] for event in events),
            max(views)[2] if views else None,
        )


def test_an_early_event_is_held_across_restarts_until_its_turn_or_its_deadline(
    spark, store, tmp_path
):
    def arrive(*events):
        rows = [
            {
                "event_id": event_id,
                "entity_key": entity,
                "sequence_number": number,
                "received_at": at(minutes=minute),
            }
            for event_id, entity, number, minute in events
        ]
        land(
            tmp_path,
            "service_events",
            make_arrow_table("service_events", rows, topic="order"),
        )
        outcomes = jobs.event_reorder_stream(
            spark, str(tmp_path), store.path, stream_ends=False
        )
        return collect_by_key(outcomes, "event_id", "outcome")

    assert arrive((1, "a", 1, 0), (2, "a", 3, 0), (3, "b", 2, 0)) == {
        1: "delivered",
        2: "held",
        3: "held",
    }
    assert arrive((4, "a", 2, 5)) == {
        1: "delivered",
        2: "delivered",
        3: "held",
        4: "delivered",
    }
    assert arrive((5, "c", 1, 6))[3] == "dead_letter"


def test_a_waiting_order_expires_when_time_passes_without_events(
    spark, store, tmp_path
):
    order = {"topic": "order", "status": "pending", "order_id": 1, "event_time": at()}
    land(tmp_path, "service_events", make_arrow_table("service_events", [order]))
    for hours, outcome in ((23, "waiting"), (24, "expired")):
        result = jobs.payment_timeout_stream(
            spark, str(tmp_path), store.path, as_of=at(hours=hours)
        )
        assert collect_by_key(result, "order_id", "outcome") == {1: outcome}


def test_an_order_expires_while_the_stream_keeps_running(spark, store, tmp_path):
    order = {"topic": "order", "status": "pending", "order_id": 1, "event_time": at()}
    land(tmp_path, "service_events", make_arrow_table("service_events", [order]))
    elapsed = [0 * MINUTE]

    def wait_for(outcome):
        for _ in range(600):
            if (
                store.table("payment_outcomes").exists()
                and read_outcomes(store).first().outcome == outcome
            ):
                return
            time.sleep(0.2)
        pytest.fail(f"The order never became {outcome}.")

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(1) as pool:
        patch.setattr(StreamRun, "running_for", lambda run: elapsed[0])
        options = {"pace": Pace(trigger_seconds=1), "as_of": at(hours=23)}
        pool.submit(
            jobs.payment_timeout_stream, spark, str(tmp_path), store.path, **options
        )
        try:
            wait_for("waiting")
            elapsed[0] = 60 * MINUTE
            wait_for("expired")
        finally:
            for query in spark.streams.active:
                query.stop()


def test_a_file_with_an_old_modification_time_is_counted(spark, store, tmp_path):
    for event_id in (1, 2):
        purchase = {"event_id": event_id, "event_type": "purchase", "event_time": at()}
        file = land(
            tmp_path,
            "storefront_events",
            make_arrow_table("storefront_events", [purchase]),
        )
        if event_id == 2:
            os.utime(file, (1, 1))
        assert (
            jobs.live_sales_stream(spark, str(tmp_path), store.path).first().orders
            == event_id
        )


def test_an_opened_fact_table_leaves_out_a_superseded_record(spark, store, tmp_path):
    body = '{"id": "e", "type": "page.viewed", "time": "2025-06-01T00:00:00Z", "data": {"page_url": "/"}}'
    for record_id in (5, 3, 4):
        record = {"record_id": record_id, "feed": "events", "body": body}
        land(tmp_path, "landing_records", make_arrow_table("landing_records", [record]))
        jobs.event_ingestion(spark, str(tmp_path), store.path)
    assert collect_by_key(
        store.open("event_facts").read(), "event_key", "record_id"
    ) == {"e": 3}
