"""Stateful jobs produce correct results when their source data changes between runs."""

import json
import math
from itertools import count

import pytest

from tallyhouse.functions.times import utc
from tallyhouse.plans.merging import GENERATED_ID_OFFSET
from tallyhouse.registry import discover_jobs
from tests.builders import at, collect_by_key, write_tables
from tests.comparison import sorted_rows

JOBS = discover_jobs()
FIRST_GENERATED_ID = GENERATED_ID_OFFSET + 1


@pytest.fixture
def run(spark, store, tmp_path):
    """Return a function that runs a job on the given tables, reusing the same output directory."""
    run_ids = count()
    return lambda name, **tables: JOBS[name](
        spark, write_tables(tmp_path / str(next(run_ids)), **tables), store.path
    )


def test_retention_counts_new_events_and_keeps_newly_purchased_cart(run, store):
    events = [
        {"cart_id": "c", "event_type": "add_to_cart", "event_time": at(days=days)}
        for days in (-200, -20)
    ]
    carts = run("data_retention", storefront_events=events).filter("dataset = 'carts'")
    assert collect_by_key(carts, "action", "item_count") == {"drop": 1}
    original_files = store.open("retained_storefront_events").read().inputFiles()
    events.append({"cart_id": "c", "event_type": "purchase", "event_time": at()})
    counts = (
        run("data_retention", storefront_events=events)
        .groupBy("dataset", "action")
        .sum("item_count")
    )
    assert sorted_rows(counts) == [
        ("carts", "keep", 1),
        ("storefront_events", "drop", 1),
        ("storefront_events", "keep", 2),
    ]
    retained = store.open("retained_storefront_events").read()
    assert sorted_rows(retained.select("event_id")) == [(2,), (3,)] and set(
        original_files
    ) < set(retained.inputFiles())
    assert collect_by_key(
        store.open("retained_carts").read(), "cart_id", "purchased"
    ) == {"c": True}


def test_reconciliation_detects_drift_since_last_correction(run, store):
    run(
        "stock_reconciliation",
        inventory=[{"quantity_available": 10, "quantity_reserved": 3}] * 2,
    )
    updated = [
        {"quantity_available": 99, "quantity_reserved": reserved}
        for reserved in (7, 3, 1)
    ]
    assert collect_by_key(
        run("stock_reconciliation", inventory=updated), "inventory_id", "reserved_drift"
    ) == {1: 7, 2: 0, 3: 1}
    assert collect_by_key(
        store.open("stock_corrections").read(), "inventory_id", "reserved_drift"
    ) == {1: 7, 3: 1}
    corrected = store.open("inventory").read()
    assert (
        sorted_rows(corrected.select("quantity_available", "quantity_reserved"))
        == [(99, 0)] * 3
    )


def test_receipt_between_rebuilds_is_not_reported_as_drift(run, store):
    receipt = {
        "topic": "stock",
        "status": "in",
        "inventory_id": 1,
        "quantity": 5,
        "event_time": at(),
    }
    for receipt_count in (1, 2):
        inventory = [{"quantity_available": 5 * receipt_count}] * 2
        rebuilt = run(
            "stock_ledger_rebuild",
            inventory=inventory,
            service_events=[receipt] * receipt_count,
        )
        assert collect_by_key(rebuilt, "inventory_id", "drift") == {1: 0}
    assert collect_by_key(
        store.open("inventory").read(), "inventory_id", "quantity_available"
    ) == {1: 10, 2: 10}


def test_import_updates_new_source_products_without_reusing_ids(run, store):
    def make_catalog_records(*bodies):
        return [{"feed": "catalog", "body": body} for body in bodies]

    run(
        "product_bulk_import",
        products=[{"sku": "A"}],
        landing_records=make_catalog_records("N,Draft,,5", "O,Overtaken,,5"),
    )
    products = [{"sku": sku, "weight_grams": 1} for sku in "ABO"]
    report = run(
        "product_bulk_import",
        products=products,
        landing_records=make_catalog_records("B,Bee,,7", "P,Pea,,8", "Q,,,1"),
    )
    assert collect_by_key(report, "sku", "outcome") == {
        "B": "updated",
        "P": "created",
        "Q": "rejected",
    }
    catalog = collect_by_key(
        store.open("products").read(), "sku", "product_id", "list_price", "weight_grams"
    )
    assert {sku: catalog.pop(sku) for sku in "ABON"} == {
        "A": (1, None, 1),
        "B": (2, 7, 1),
        "O": (3, None, 1),
        "N": (FIRST_GENERATED_ID, 5, None),
    }
    assert catalog == {
        f"O~{FIRST_GENERATED_ID + 1}": (FIRST_GENERATED_ID + 1, 5, None),
        "P": (FIRST_GENERATED_ID + 2, 8, None),
    }
    assert sorted_rows(store.open("import_summary").read()) == [(3, 2, 1)]
    assert collect_by_key(store.open("import_errors").read(), "record_id", "error") == {
        3: "missing_name"
    }


def make_legacy_customers(*entity_ids, **fields):
    """Yield CDC snapshot records for synthetic customers."""
    for entity_id in entity_ids:
        row_image = {
            "entity_id": entity_id,
            "email": f"old{entity_id}@shop.example",
            "created_at": "2024-01-01 00:00:00",
        }
        payload = {
            "op": "r",
            "source": {"table": "customer", "ts_ms": 1},
            "after": row_image | fields,
        }
        yield {"feed": "legacy", "body": json.dumps({"payload": payload})}


def test_migration_preserves_shoppers_registered_since_last_run(run, store):
    run(
        "legacy_customer_migration",
        shoppers=[{"phone": "1"}],
        landing_records=make_legacy_customers(70),
    )
    shoppers = [{"phone": "1"}, {"phone": "2"}, {"phone": "3", "legacy_key": "71"}]
    report = run(
        "legacy_customer_migration",
        shoppers=shoppers,
        landing_records=make_legacy_customers(70, 71),
    )
    assert collect_by_key(report, "entity_id", "action") == {70: "insert", 71: "update"}
    assert collect_by_key(
        store.open("shoppers").read(), "customer_id", "phone", "email"
    ) == {
        1: ("1", None),
        2: ("2", None),
        3: ("3", "old71@shop.example"),
        FIRST_GENERATED_ID: (None, "old70@shop.example"),
    }


def test_conflict_check_stores_pending_changes_for_each_system(run, store):
    shoppers = [
        {"legacy_key": key, "updated_at": utc(year, 1, 1)}
        for key, year in zip("124", (2023, 2025, 2025))
    ]
    records = make_legacy_customers(1, 2, 3, updated_at="2024-01-01 00:00:00")
    run("migration_conflict_check", shoppers=shoppers, landing_records=records)
    to_platform = collect_by_key(
        store.open("changes_for_platform").read(), "legacy_key", "finding"
    )
    to_legacy = collect_by_key(
        store.open("changes_for_legacy").read(), "legacy_key", "finding"
    )
    assert to_platform == {"1": "legacy_newer", "3": "legacy_only"}
    assert to_legacy == {"2": "platform_newer", "4": "platform_only"}
    counts = dict.fromkeys([*to_platform.values(), *to_legacy.values()], 1) | {
        "legacy_rows": 3,
        "platform_rows": 3,
    }
    assert (
        collect_by_key(store.open("conflict_counts").read(), "measure", "rows")
        == counts
    )


def test_rollup_counts_events_received_at_or_before_last_refresh(run):
    events = [
        {"event_time": at(), "received_at": at(days=days)} for days in (25, 25, 1)
    ]
    for event_count in (1, 2, 3):
        metrics = run("metric_rollup_refresh", storefront_events=events[:event_count])
        assert collect_by_key(metrics, "grain", "events") == {
            "hour": event_count,
            "day": event_count,
        }


def test_price_history_restores_overridden_price_without_duplicating_intervals_on_rerun(
    run,
):
    def make_price(amount, start, end=None):
        interval = {
            "effective_from": at(days=start),
            "effective_to": end and at(days=end),
        }
        return {"product_id": 1, "base_price": amount, "is_active": True, **interval}

    def run_price_history(*prices):
        return collect_by_key(
            run("price_history", prices=prices),
            "valid_from",
            "valid_to",
            "price_id",
            "price",
            "change",
        )

    assert run_price_history(
        make_price(10, 0, 5), make_price(8, 1, 2), make_price(10, 7)
    ) == {
        at(days=0): (at(days=1), 1, 10, None),
        at(days=1): (at(days=2), 2, 8, -2),
        at(days=2): (at(days=5), 1, 10, 2),
        at(days=7): (None, 3, 10, 0),
    }
    assert run_price_history(
        make_price(10, 0, 7), make_price(10, 1, 2), make_price(10, 7)
    ) == {at(): (None, 1, 10, None)}


def test_bonuses_are_awarded_incrementally_without_duplicates(run, store):
    shoppers = [
        {"created_at": utc(2024, 2, 29)},
        {"created_at": at(), "deleted_at": at()},
        {"created_at": at()},
    ]
    referral_rows = [(2, 2, None), (1, 2, None), (3, 2, None), (1, 3, at(days=1))]
    referrals = [
        dict(zip(("referrer_id", "referee_id", "expires_at"), row), created_at=at())
        for row in referral_rows
    ]
    run("signup_bonuses", shoppers=shoppers, referrals=referrals)
    orders = [
        {"customer_id": customer_id, "completed_at": at(days=1)}
        for customer_id in (2, 3)
    ]
    run("signup_bonuses", shoppers=shoppers, referrals=referrals, shop_orders=orders)
    awards = store.open("bonus_awards").read()
    assert collect_by_key(
        awards, "new_customer_id", "customer_id", "referral_id", "points", "due_at"
    ) == {
        1: (1, None, 500, utc(2026, 2, 28)),
        2: (1, 2, 1_000, utc(2027, 6, 3)),
        3: (3, None, 500, utc(2027, 6, 2)),
    }


def test_lifecycle_sweep_emits_each_action_once(run, store):
    def make_events(*topic_statuses):
        defaults = {"entity_key": "k", "order_id": 1, "event_time": at()}
        return [
            defaults | {"topic": topic, "status": status}
            for topic, status in topic_statuses
        ]

    orders = [
        {"status": "Delivered", "delivered_at": utc(2025, 6, day)} for day in (24, 25)
    ]
    history = [
        ("payment", "authorized"),
        ("return", "requested"),
        ("return", "rejected"),
    ]
    for event_count, expected_action in ((2, "hold"), (3, "complete")):
        actions = run(
            "order_lifecycle_sweep",
            shop_orders=orders,
            service_events=make_events(*history[:event_count]),
        )
        assert collect_by_key(actions, "action", "since") == {
            "capture": at(),
            expected_action: utc(2025, 6, 24),
        }
    assert collect_by_key(store.open("order_actions").read(), "action", "order_id") == {
        "capture": 1,
        "hold": 1,
        "complete": 1,
    }


def test_content_search_reflects_created_updated_and_deleted_pages(
    run, spark, tmp_path
):
    searches = [{"event_type": "search", "search_text": "Đổi  TRẢ"}]
    page = {"status": "published", "content_type": "help", "title": "doi tra"}
    assert (
        run(
            "content_search", storefront_events=searches, content_pages=[page] * 2
        ).count()
        == 2
    )
    tagged_page = page | {
        "content_type": "faq",
        "title": "other",
        "tags": ["tra", None, "doi"],
    }
    pages = [page | {"deleted_at": at()}, page | {"title": "doi"}, tagged_page, page]
    results = run("content_search", storefront_events=searches, content_pages=pages)
    assert collect_by_key(results, "position", "content_id") == {1: 4, 2: 3}
    faq_results = JOBS["content_search"](
        spark, str(tmp_path / "1"), content_types=["faq"], page_size=1
    )
    assert collect_by_key(faq_results, "content_id", "position", "score") == {
        3: (1, pytest.approx(2 * math.log(4 / 3)))
    }
