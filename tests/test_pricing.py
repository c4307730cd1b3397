"""Test checkout repricing, tax and refunds with worked examples."""

from decimal import Decimal

import pytest

from tallyhouse.operators.finance.reports import audit_totals
from tallyhouse.operators.pricing import jobs
from tallyhouse.operators.returns import requests
from tests.builders import (
    at,
    make_df,
    collect_by_key,
    read_rows,
    collect_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")
ACTIVE_RULE_DEFAULTS = {"is_active": True, "effective_from": at(days=-9), "priority": 0}


def test_checkout_repricing_applies_all_pricing_steps(spark, tmp_path):
    rules = [
        {
            "rule_type": "price",
            "operation": "percent_off",
            "rule_value": 10,
            "min_value": 10,
            "max_value": 49,
        },
        {
            "rule_type": "promotion",
            "code": "TEN",
            "operation": "percent_off",
            "rule_value": 10,
            "is_stackable": True,
        },
        {"rule_type": "promotion", "code": "SHIP", "operation": "free_shipping"},
        {"rule_type": "tax", "operation": "exclusive", "rule_value": "0.1"},
        {
            "rule_type": "tax",
            "operation": "inclusive",
            "rule_value": "0.25",
            "product_types": ["books"],
        },
        {"rule_type": "exchange", "code": "USD", "rule_value": 25_000},
    ]
    order = {
        "customer_id": 1,
        "created_at": at(),
        "coupon_codes": ["TEN", "SHIP"],
        "buyer_currency": "USD",
    }
    redemption = {
        "topic": "points",
        "status": "redeem",
        "customer_id": 1,
        "quantity": 10_000,
    }
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            order
            | {"status": "pending", "shipping_amount": 30_000, "total_amount": 900_000}
        ],
        order_lines=[
            {
                "order_id": 1,
                "product_id": 1,
                "sku": "LISTED",
                "quantity": 10,
                "total_price": 1,
            },
            {
                "order_id": 1,
                "product_id": 2,
                "sku": "UNLISTED",
                "quantity": 1,
                "total_price": 100_000,
            },
        ],
        products=[{"product_type": "home"}, {"product_type": "books"}],
        prices=[
            ACTIVE_RULE_DEFAULTS
            | {
                "product_id": 1,
                "currency": "VND",
                "base_price": 120_000,
                "sale_price": 100_000,
            }
        ],
        commerce_rules=[ACTIVE_RULE_DEFAULTS | rule for rule in rules],
        service_events=[
            redemption | {"event_time": at(hours=hours)} for hours in (-1, 1)
        ],
    )
    assert collect_rows(jobs.checkout_repricing(spark, data_dir)) == [
        {
            "order_id": 1,
            "goods": 1_000_000,
            "unpriced_lines": 1,
            "promotion_ids": [2, 3],
            "promotion_discount": 100_000,
            "free_shipping": True,
            "points_discount": 100_000,
            "added_tax": 80_000,
            "included_tax": 16_000,
            "shipping": 0,
            "repriced_total": 880_000,
            "overcharge": 20_000,
            "overcharge_before_points": -90_000,
            "buyer_currency": "USD",
            "buyer_total": Decimal("35.20"),
        }
    ]


def test_points_apply_only_to_non_cancelled_order_within_redemption_window(
    spark, tmp_path
):
    order = {"buyer_currency": "VND", "total_amount": 10_000}
    order_rows = [
        (1, at(hours=25), "pending"),
        (2, at(hours=1), "Cancelled"),
        (2, at(hours=24), "pending"),
    ]
    redemption = {
        "topic": "points",
        "status": "redeem",
        "quantity": 100,
        "event_time": at(),
    }
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            order | dict(zip(("customer_id", "created_at", "status"), row))
            for row in order_rows
        ],
        order_lines=[
            {"order_id": order_id, "quantity": 1, "total_price": 10_000}
            for order_id in (1, 2, 3)
        ],
        service_events=[
            redemption | {"customer_id": customer_id} for customer_id in (1, 2)
        ],
    )
    repriced = jobs.checkout_repricing(spark, data_dir, point_value=7)
    assert collect_by_key(
        repriced, "order_id", "overcharge", "overcharge_before_points"
    ) == {1: (0, 0), 2: (0, 0), 3: (700, 0)}


def test_repriced_subtotal_equals_sum_of_line_totals(spark, hostile):
    repriced = collect_by_key(
        jobs.line_pricing(spark, hostile), "line_id", "final_total"
    )
    subtotals = {}
    for line in read_rows(hostile, "order_lines"):
        if line["line_id"] in repriced:
            line_total = repriced[line["line_id"]]
            subtotals[line["order_id"]] = subtotals.get(line["order_id"], 0) + (
                line["total_price"] if line_total is None else line_total
            )
    assert (
        collect_by_key(jobs.checkout_repricing(spark, hostile), "order_id", "goods")
        == subtotals
    )


def test_audit_totals_detects_double_tax():
    totals = [{"total_amount": total} for total in (253_000, 286_000, 290_950, 1)]
    orders = make_df("shop_orders", totals, buyer_currency="VND", created_at=at())
    lines = make_df(
        "order_lines",
        [{"order_id": order_id} for order_id in (1, 2, 3)],
        total_price=220_000,
        tax_amount=33_000,
    )
    findings = collect_by_key(
        audit_totals(orders, lines, make_df("commerce_rules")), "order_id", "finding"
    )
    assert findings == {1: "ok", 2: "double_tax", 3: "mismatch", 4: "no_lines"}


def test_return_policy_refunds_shipping_once_and_rejects_fourth_return():
    request = {
        "topic": "return",
        "status": "requested",
        "line_id": 1,
        "quantity": 1,
        "reason": "defective",
    }
    events = make_df(
        "service_events",
        [{"entity_key": key} for key in "abcd"],
        event_time=at(days=30),
        **request,
    )
    line = {
        "order_id": 1,
        "quantity": 1,
        "total_price": 299_000,
        "tax_amount": 29_900,
        "discount_amount": 15_000,
    }
    orders = make_df("shop_orders", [{"delivered_at": at(), "shipping_amount": 25_000}])
    decisions = requests.apply_return_policy(
        requests.return_requests(events),
        orders,
        make_df("order_lines", [line]),
        make_df("products"),
    )
    assert collect_by_key(decisions, "entity_key", "refund") == {
        "a": 338_900,
        "b": 313_900,
        "c": 313_900,
        "d": None,
    }
