"""Test PII masking and customer data export, erasure and retention."""

import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.functions import masking
from tallyhouse.operators.privacy import jobs, personal_data
from tallyhouse.plans import slices
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Table
from tests import plain_python
from tests.builders import (
    at,
    make_df,
    collect_by_key,
    read_rows,
    collect_rows,
    write_tables,
)
from tests.comparison import (
    assert_tables_equal,
    get_formatted_plan,
    get_shuffle_columns,
    sorted_rows,
)


def test_mask_ip_matches_stdlib_reference(spark):
    rng = random.Random(1)
    segments = [
        "0",
        "0",
        "0",
        "",
        "",
        "ffff",
        "FFFF",
        "00a1",
        "db8",
        "12345",
        "1.2.3.4",
        "g",
    ]
    addresses = {
        ":".join(rng.choices(segments, k=rng.randint(2, 9))) for _ in range(20_000)
    }
    addresses |= {
        "192.168.1.42",
        "1.2.3.256",
        "01.2.3.4",
        "1.2.3.4\n",
        " 1.2.3.4",
        "::",
        "fe80::1%eth0",
        "",
        None,
    }
    addresses |= {
        "::ffff:102:304",
        "0:0:0:0:0:ffff:1.2.3.4",
        "1:2:3:4:5:6:7::",
        "::2:3:4:5:6:7:8",
    }
    addresses |= {"0:0:1::", "1:0:0:4::"}
    df = spark.createDataFrame([(address,) for address in addresses], "address string")
    masked = collect_by_key(
        df.withColumn("masked", masking.mask_ip("address")), "address", "masked"
    )
    assert masked == {address: plain_python.mask_ip(address) for address in addresses}


def test_masked_events_match_reference(spark, store, hostile):
    shoppers = {row["customer_id"]: row for row in read_rows(hostile, "shoppers")}
    expected = {}
    for event in read_rows(hostile, "storefront_events"):
        shopper = shoppers.get(event["customer_id"], {})
        masked_ip = plain_python.mask_ip(event["ip_address"])
        name = shopper.get("first_name")
        expected[event["event_id"]] = (
            masked_ip,
            plain_python.mask_agent(event["user_agent"]),
            plain_python.mask_email(shopper.get("email")),
            name and f"{name[0]}***",
            masked_ip != event["ip_address"],
        )
    result = jobs.pii_masking(spark, hostile, store.path)
    assert collect_by_key(result, *result.columns) == expected
    audit = collect_by_key(
        store.table("unmasked_addresses").read(), "date", "unmasked_addresses"
    )
    assert sum(audit.values()) == sum(row[-1] for row in expected.values())


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_masking_shuffles_events_once_and_limits_files_per_partition(
    spark, store, tmp_path, monkeypatch
):
    events = [
        {"event_time": at(hours=hour), "customer_id": hour % 7 + 1}
        for hour in range(240)
    ]
    data_dir = write_tables(
        tmp_path / "shop",
        storefront_events=events,
        shoppers=[{"first_name": "Made-up"}] * 5,
    )
    original_layout = Table._laid_out
    shuffle_columns = []

    def record_shuffles(table, df):
        output_df = original_layout(table, df)
        shuffle_columns.extend(get_shuffle_columns(output_df))
        return output_df

    monkeypatch.setattr(Table, "_laid_out", record_shuffles)
    jobs.pii_masking(spark, data_dir, store.path)
    assert sum("page_url" in columns for columns in shuffle_columns) == 1
    (folder,) = store.open("masked_events").current_folders()
    files_per_partition = Counter(
        file.parent.name for file in Path(folder).rglob("*.parquet")
    )
    assert len(files_per_partition) == 10 and max(files_per_partition.values()) <= 2
    assert (
        store.open("masked_events").bulk and not store.open("masked_events").clustered
    )


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_masking_keeps_edge_case_events_and_drops_only_duplicates():
    # All names and IP addresses are synthetic.
    shoppers = make_df(
        "shoppers",
        [
            {"first_name": "Ann"},
            {"first_name": "Bo"},
            {"customer_id": 2, "first_name": "Cy"},
        ],
    )
    events = [
        *[
            {
                "event_id": 1,
                "customer_id": 1,
                "event_time": at(),
                "ip_address": f"10.0.0.{octet}",
            }
            for octet in (1, 1, 2)
        ],
        {"event_id": 1, "customer_id": 1, "event_time": at(), "ip_address": "10.0.1.0"},
        *[{"event_id": 2, "customer_id": 1}] * 2,
        *[{"event_id": None, "event_time": at()}] * 2,
        {"event_id": 3, "customer_id": 2, "event_time": at(days=1)},
        {"event_id": 4, "customer_id": 9, "event_time": at(days=1), "ip_address": ""},
    ]
    masked = personal_data.masked_events(make_df("storefront_events", events), shoppers)
    assert sorted_rows(
        masked.select("event_id", "ip_address", "first_name", "was_unmasked")
    ) == [
        (1, "10.0.0.0", "A***", True),
        (1, "10.0.1.0", "A***", False),
        (2, None, "A***", False),
        (3, None, "B***", False),
        (3, None, "C***", False),
        (4, "", None, False),
        (None, None, None, False),
    ]
    assert personal_data.masked_events(make_df("storefront_events"), shoppers).isEmpty()


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_masking_partitions_single_shopper_day_by_row_count(monkeypatch):
    monkeypatch.setattr(slices, "SLICE_ROWS", 200)
    events = make_df("storefront_events", [{}] * 4000, customer_id=1, event_time=at())
    masked = personal_data.masked_events(
        events, make_df("shoppers", [{"first_name": "Made-up"}])
    )
    partition_sizes = Counter(
        row["task"]
        for row in collect_rows(masked.withColumn("task", spark_partition_id()))
    )
    assert (
        partition_sizes.total() == 4000
        and len(partition_sizes) == 20
        and max(partition_sizes.values()) < 300
    )


@pytest.mark.usefixtures("no_automatic_broadcast", "tiny_keys_are_hot")
def test_masking_deduplicates_hot_event_before_repartitioning():
    events = make_df(
        "storefront_events", [{}] * 400 + [{"event_id": 1}] * 400, event_time=at()
    )
    masked = personal_data.masked_events(events, make_df("shoppers"))
    assert "HashAggregate" in get_formatted_plan(masked)
    assert sorted(row["event_id"] for row in collect_rows(masked)) == list(
        range(1, 401)
    )


def test_export_contains_exactly_the_requesters_rows(spark, store, hostile):
    payments = [
        row for row in read_rows(hostile, "service_events") if row["topic"] == "payment"
    ]
    sections = {
        "order": (read_rows(hostile, "shop_orders"), "order_id", "order_ids"),
        "payment": (payments, "event_id", "payment_event_ids"),
        "review": (read_rows(hostile, "reviews"), "review_id", "review_ids"),
    }
    records = collect_rows(jobs.customer_data_export(spark, hostile, store.path))
    requester_ids = [
        row["customer_id"]
        for row in read_rows(hostile, "shoppers")
        if row["privacy_request"] == "export"
    ]
    assert sorted(record["customer_id"] for record in records) == sorted(requester_ids)
    for record in records:
        document = json.loads(record["document"])
        assert document.keys() == {"customer", *sections}
        assert document["customer"]["email"] == record["email"]
        assert all("votes" not in review for review in document["review"])
        for section, (rows, key, column) in sections.items():
            expected_ids = sorted(
                {
                    row[key]
                    for row in rows
                    if row["customer_id"] == record["customer_id"]
                }
            )
            assert (
                [entry[key] for entry in document[section]]
                == record[column]
                == expected_ids
            )
    assert spark.read.json(
        store.table("customer_exports").current_folders()
    ).count() == len(records)


def test_erasure_preserves_other_columns_and_is_idempotent(spark, store, small):
    jobs.customer_erasure(spark, small, store.path)
    first_run = {
        name: store.table(name).read()
        for name in ("shoppers", "shop_orders", "erasure_log")
    }
    assert_tables_equal(
        first_run["shop_orders"].drop("contact_email"),
        Shop(spark, small).orders.drop("contact_email"),
    )
    erased = first_run["shop_orders"].join(first_run["erasure_log"], "customer_id")
    assert {row.contact_email for row in erased.collect()} == {None}
    assert first_run["erasure_log"].columns == ["customer_id", "orders_cleared"]
    jobs.customer_erasure(spark, small, store.path)
    for name, df in first_run.items():
        assert_tables_equal(store.table(name).read(), df)


def test_erasure_rerun_processes_new_requests_and_shoppers(spark, store, tmp_path):
    shopper = {"first_name": "Made-up", "updated_at": at()}
    jobs.customer_erasure(
        spark, write_tables(tmp_path / "monday", shoppers=[shopper]), store.path
    )
    updated_shoppers = [
        shopper | {"privacy_request": "erase", "updated_at": at(days=1)},
        shopper,
    ]
    result = jobs.customer_erasure(
        spark, write_tables(tmp_path / "tuesday", shoppers=updated_shoppers), store.path
    )
    assert collect_by_key(result, "customer_id", "first_name") == {
        1: "Deleted",
        2: "Made-up",
    }


def test_retention_archives_each_old_order_once(spark, store, tiny):
    summary = jobs.data_retention(spark, tiny, store.path)
    assert_tables_equal(jobs.data_retention(spark, tiny, store.path), summary)
    retained = store.open("retained_shop_orders").read()
    archived = store.open("archived_shop_orders").read()
    assert not archived.isEmpty()
    assert_tables_equal(
        retained.unionByName(archived).drop("month"), Shop(spark, tiny).orders
    )
