"""Tests for loyalty points and tiers."""

import random
from collections import defaultdict

import pytest

from tallyhouse.functions.times import DAY, SNAPSHOT, utc
from tallyhouse.operators.loyalty import earning, jobs
from tests.builders import at, make_df, collect_by_key, read_rows, write_tables

FAR_FUTURE = utc(9999, 1, 1)


def replay_account_events(events):
    histories, accounts = defaultdict(dict), {}
    for event in events:
        is_eligible = (
            event["topic"] == "points"
            and event["status"] in ("earn", "redeem")
            and event["event_time"] < SNAPSHOT
        )
        if (
            is_eligible
            and event["customer_id"] is not None
            and (event["quantity"] or 0) > 0
        ):
            histories[event["customer_id"]][
                event["event_time"], event["event_id"]
            ] = event
    for customer_id, history in histories.items():
        lots, earned, shortfall = [], 0, 0
        for (event_time, _), event in sorted(history.items()):
            points = event["quantity"]
            if event["status"] == "earn":
                lots.append({"left": points, "due": event["due_at"] or FAR_FUTURE})
                earned += points
                continue
            for lot in lots:
                redeemed = min(points, lot["left"]) if event_time < lot["due"] else 0
                lot["left"], points = lot["left"] - redeemed, points - redeemed
            shortfall += points
        remaining = sum(lot["left"] for lot in lots)
        expired = sum(lot["left"] for lot in lots if lot["due"] <= SNAPSHOT)
        expiring_soon = sum(
            lot["left"] for lot in lots if SNAPSHOT < lot["due"] < SNAPSHOT + 30 * DAY
        )
        accounts[customer_id] = (
            earned,
            earned - remaining,
            shortfall,
            expired,
            remaining - expired,
            expiring_soon,
        )
    return accounts


@pytest.fixture
def tangled_lots(spark, tmp_path):
    """Write point lots that expire in random order, including before they are earned or exactly at redemption time."""
    rng = random.Random(1)
    events = [
        {
            "topic": "points",
            "status": rng.choice(["earn", "earn", "redeem"]),
            "customer_id": rng.choice([1, 1, rng.randrange(30)]),
            "quantity": rng.randrange(1, 20),
            "event_time": at(days=day),
            "due_at": rng.choice([None, *[at(days=day + rng.randrange(-1, 25))] * 9]),
        }
        for day in rng.choices(range(-60, 31), k=400)
    ]
    return write_tables(tmp_path, service_events=events)


@pytest.mark.usefixtures("tiny_keys_are_hot")
@pytest.mark.parametrize("tables", ["small", "hostile", "tangled_lots"])
def test_points_expiry_matches_sequential_replay(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    result = jobs.points_expiry(spark, data_dir)
    assert collect_by_key(result, *result.columns) == replay_account_events(
        read_rows(data_dir, "service_events")
    )


@pytest.mark.usefixtures("spark")
def test_tier_depends_on_prior_orders_and_multiplies_category_bonus():
    totals = [4_999_999, 1, 10_000_000, 1_000_000]
    completed = [
        {"total_amount": total, "completed_at": at(days=day)}
        for day, total in enumerate(totals)
    ]
    orders = make_df("shop_orders", completed, customer_id=1)
    lines = make_df(
        "order_lines", [{"order_id": 4, "product_id": 1, "total_price": 1_000_000}]
    )
    awards = earning.compute_order_points(
        orders, lines, make_df("products", [{"product_type": "electronics"}])
    )
    assert collect_by_key(awards, "order_id", "tier") == {
        1: "Bronze",
        2: "Bronze",
        3: "Silver",
        4: "Gold",
    }
    assert collect_by_key(awards, "order_id", "points") == {1: 0, 2: 0, 3: 0, 4: 3_000}
