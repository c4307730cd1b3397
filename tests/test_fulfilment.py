"""Tests for stock allocation, order splitting, address validation and delivery coverage."""

import random
from decimal import Decimal

import pytest

from tallyhouse.functions.times import SNAPSHOT
from tallyhouse.operators.fulfilment import allocation, jobs, picking, places
from tests.builders import at, make_df, collect_by_key, read_rows, collect_rows
from tests.plain_python import edit_distance, fold_case_and_accents

pytestmark = pytest.mark.usefixtures("spark")


def reference_ward_match(address, nodes):
    def similarity(left, right):
        left, right = (
            " ".join(fold_case_and_accents(name).split()) for name in (left, right)
        )
        return 1 - edit_distance(left, right) / max(len(left), len(right), 1)

    if not address or not all(
        fold_case_and_accents(address[field] or "").strip()
        for field in ("country", *places.ADDRESS_LEVELS)
    ):
        return None, 0, False
    candidates = [
        (1, -n["node_id"])
        for n in nodes
        if n["kind"] == "country" and n["name"] == address["country"]
    ]
    scores = []
    for level in places.ADDRESS_LEVELS:
        children = [
            n
            for n in nodes
            if candidates
            and n["kind"] == level
            and n["parent_id"] == -max(candidates)[1]
        ]
        candidates = [
            (similarity(address[level], child["name"]), -child["node_id"])
            for child in children
        ]
        if not candidates:
            return None, 0, False
        scores.append(max(candidates)[0])
    return -max(candidates)[1], min(scores), min(scores) > 0.8


@pytest.mark.parametrize("tables", ["small", "hostile"])
def test_address_validation_matches_reference_tree_traversal(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    nodes = read_rows(data_dir, "tree_nodes")
    result = jobs.address_validation(spark, data_dir)
    expected = {
        row["order_id"]: reference_ward_match(row["ship_to"], nodes)
        for row in read_rows(data_dir, "shop_orders")
    }
    assert collect_by_key(result, *result.columns) == expected


def test_coverage_extends_across_date_line_and_pole():
    locations = [(0.0, 179.9), (89.9, 0.0), (0.0, -177.0), (0.0, -179.9), (89.9, 180.0)]
    locations = [
        {"latitude": latitude, "longitude": longitude}
        for latitude, longitude in locations
    ]
    orders = make_df(
        "shop_orders",
        [{"ship_to": location} for location in locations[:3]],
        created_at=at(),
    )
    nodes = make_df("tree_nodes", locations[3:], kind="warehouse")
    assert collect_by_key(
        places.compute_delivery_coverage(orders, nodes), "order_id", "warehouse_id"
    ) == {1: 1, 2: 2}


def test_warehouse_score_and_shortfall():
    location = {"latitude": 10.0, "longitude": 100.0}
    allocated = allocation.allocate_to_warehouses(
        make_df("shop_orders", [{"status": "CONFIRMED", "ship_to": location}]),
        make_df(
            "order_lines",
            [{"order_id": 1, "product_id": 1, "warehouse_id": 1, "quantity": 10}],
        ),
        make_df(
            "inventory",
            [
                {
                    "product_id": 1,
                    "warehouse_id": 1,
                    "quantity_available": 8,
                    "quantity_reserved": 3,
                }
            ],
        ),
        make_df("tree_nodes", [location | {"kind": "warehouse", "cost_ratio": 0.2}]),
    )
    assert collect_by_key(allocated, "line_id", "score", "allocated", "shortfall") == {
        1: (400 + 15 + 8 + 2, 5, 5)
    }


@pytest.mark.usefixtures("tiny_keys_are_hot")
def test_small_lines_are_allocated_after_large_line_is_rejected():
    rng = random.Random(1)
    lines = [
        {"product_id": rng.randrange(12), "quantity": rng.choice([1, 2, 3, 7, 30, 90])}
        for _ in range(600)
    ]
    remaining = dict.fromkeys(range(12), 100)
    expected = {}
    for line_id, line in enumerate(lines, 1):
        expected[line_id] = (
            line["quantity"] if line["quantity"] <= remaining[line["product_id"]] else 0
        )
        remaining[line["product_id"]] -= expected[line_id]

    orders = make_df("shop_orders", [{"status": "processing", "created_at": at()}])
    queue = allocation.build_allocation_queue(
        orders, make_df("order_lines", lines, order_id=1, warehouse_id=1)
    )
    batches = [
        {"product_id": product_id, "quantity_available": units}
        for product_id in remaining
        for units in (5, 60, 35)
    ]
    allocated = allocation.allocate_to_batches(
        queue,
        make_df("inventory", batches, warehouse_id=1, quantity_reserved=0),
        SNAPSHOT,
    )
    assert dict(allocated.groupBy("line_id").sum("units").collect()) == expected


@pytest.mark.parametrize(
    ("value", "shares"), [(1, ["33.33", "33.33", "33.34"]), (0, ["100", "0", "0"])]
)
def test_cash_on_delivery_shares_sum_to_order_total(value, shares):
    orders = make_df(
        "shop_orders",
        [{"status": "pending", "payment_method": "cod", "total_amount": 100}],
    )
    lines = make_df(
        "order_lines",
        [{"warehouse_id": warehouse_id} for warehouse_id in (None, 1, 2)],
        order_id=1,
        total_price=value,
    )
    fulfilments = collect_rows(
        picking.split_by_warehouse(orders, lines).orderBy("fulfilment_number")
    )
    assert [row["warehouse_id"] for row in fulfilments] == [1, 2, None]
    assert [row["cod_amount"] for row in fulfilments] == [
        Decimal(amount) for amount in shares
    ]
