"""Hand-calculated boundary tests for payouts, reconciliations and reports. All payments and transfers are synthetic."""

from datetime import date

import pytest

from tallyhouse.functions.times import DAY, MICROSECOND, SNAPSHOT, utc
from tallyhouse.operators.finance import jobs, reports
from tallyhouse.sources.shop import Shop
from tests.builders import at, collect_by_key, write_tables
from tests.comparison import assert_tables_equal, get_formatted_plan, sorted_rows

JUNE, MONDAY = date(2025, 6, 1), date(2025, 6, 2)
SOLD_LINE_DEFAULTS = {"seller_code": "S", "product_id": 9, "total_price": 1_000}


def test_order_line_matures_after_exactly_seven_days_unless_return_is_open(
    spark, tmp_path
):
    cutoff = SNAPSHOT - 7 * DAY
    return_rows = [
        ("open", "requested", 3),
        ("closed", "requested", 4),
        ("closed", "rejected", 4),
    ]
    returns = [
        dict(zip(("entity_key", "status", "line_id"), row), topic="return")
        for row in return_rows
    ]
    penalty = {
        "event_id": 9,
        "topic": "penalty",
        "status": "charged",
        "seller_code": "S",
        "amount": 30,
    }
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            {"completed_at": time} for time in (cutoff, cutoff + MICROSECOND, None)
        ],
        order_lines=[
            *(SOLD_LINE_DEFAULTS | {"order_id": order_id} for order_id in (1, 2, 1)),
            SOLD_LINE_DEFAULTS
            | {
                "order_id": 1,
                "product_id": 1,
                "total_price": 60,
                "discount_amount": 10,
            },
            SOLD_LINE_DEFAULTS | {"order_id": 3},
        ],
        products=[{"category_id": 1}],
        tree_nodes=[{"commission_rate": "0.09"}],
        service_events=[*returns, penalty, penalty],
    )
    # 1,000 less 5% and 2% is 930; 50 less 9% and 2% is 44.5, which rounds up.
    balances = jobs.seller_payouts(spark, data_dir).select(
        "gross", "matured", "pending", "held", "payable"
    )
    assert sorted_rows(balances) == [(3_060, 975, 930, 930, 945)]


def test_one_cent_payout_discrepancy_opens_ticket(spark, store, tmp_path):
    transfers = [
        *["a,exact,2025-06-02,930"] * 2,
        "b,under,2025-06-02,929.99",
        "c,over,2025-06-02,930.01",
    ]
    data_dir = write_tables(
        tmp_path,
        shop_orders=[{"completed_at": at(days=7) - MICROSECOND}],
        order_lines=[
            SOLD_LINE_DEFAULTS | {"order_id": 1, "seller_code": seller}
            for seller in ("exact", "under", "over")
        ],
        landing_records=[{"feed": "payout", "body": body} for body in transfers],
    )
    report = jobs.payout_reconciliation(spark, data_dir, store.path)
    tickets = {"under": (MONDAY, "underpaid"), "over": (MONDAY, "overpaid")}
    assert collect_by_key(report, "seller_code", "week_start", "status") == tickets | {
        "exact": (MONDAY, "matched")
    }
    assert (
        collect_by_key(
            store.open("payout_tickets").read(), "seller_code", "week_start", "status"
        )
        == tickets
    )
    assert sorted_rows(
        store.open("payout_corrections")
        .read()
        .selectExpr("seller_code", "action", "100 * amount")
    ) == [("over", "next_cycle_deduction", 1), ("under", "corrective_transfer", 1)]


def test_daily_alert_fires_only_when_discrepancies_exceed_ten_million(
    spark, store, tmp_path
):
    capture_event = {"topic": "payment", "status": "captured", "event_time": at()}
    captured_amounts = {"split": 100, "short": 100, "unsettled": 9_999_999}
    settlements = [
        "split,g,2025-06-03,60",
        "split,g,2025-06-04,40",
        "split,g,2025-06-04,40",
        "short,g,2025-06-03,99",
    ]
    data_dir = write_tables(
        tmp_path,
        service_events=[
            capture_event | {"entity_key": key, "amount": amount}
            for key, amount in captured_amounts.items()
        ],
        landing_records=[
            {"feed": "settlement", "body": body}
            for body in (*settlements, "alien,g,2025-06-01,10000000.01")
        ],
    )
    report = jobs.payment_reconciliation(spark, data_dir, store.path)
    assert collect_by_key(report, "txn_id", "status", "report_date", "day_alert") == {
        "split": ("matched", MONDAY, False),
        "short": ("amount_mismatch", MONDAY, False),
        "unsettled": ("pending_settlement", MONDAY, False),
        "alien": ("gateway_only", JUNE, True),
    }
    assert_tables_equal(store.open("reconciliation_reports").read(), report)
    assert collect_by_key(
        store.open("reconciliation_alerts").read(), "report_date", "day_alert"
    ) == {JUNE: True}


@pytest.mark.parametrize("months", [[], [JUNE]])
def test_monthly_results_exclude_cancelled_orders_and_their_refunds(
    spark, tmp_path, months
):
    orders = [
        ("pending", utc(2025, 6, 1)),
        ("CANCELLED", at()),
        ("pending", utc(2025, 7, 1)),
    ]
    refund = {
        "topic": "payment",
        "status": "refunded",
        "event_time": utc(2025, 7, 1) - MICROSECOND,
        "amount": 100,
    }
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            {"status": status, "created_at": time, "total_amount": 1_000}
            for status, time in orders
        ],
        order_lines=[
            SOLD_LINE_DEFAULTS | {"order_id": order_id, "total_price": 10}
            for order_id in (1, 1, 2, 3)
        ],
        service_events=[refund | {"order_id": order_id} for order_id in (1, 2, 404)],
    )
    monthly = jobs.finance_report(spark, data_dir, months=months).filter(
        "grain = 'month'"
    )
    results = collect_by_key(
        monthly,
        "period_start",
        "orders",
        "gmv",
        "commission",
        "refunds",
        "net_revenue",
        "refund_rate",
    )
    assert results[JUNE] == (1, 1_000, 2, 200, 800, 0.2) and len(results) == (
        1 if months else 2
    )


def test_month_filter_is_pushed_down_to_scans(spark, tiny):
    shop = Shop(spark, tiny)
    results = reports.compute_period_results(
        shop.orders, shop.lines, shop.products, shop.nodes, shop.service, [JUNE]
    )
    plan = get_formatted_plan(results)
    for column in ("created_at", "event_time"):
        assert (
            f"GreaterThanOrEqual({column},2025-06-01" in plan
            and f"LessThan({column},2025-07-01" in plan
        )


def test_compound_tax_uses_rounded_exclusive_tax(spark, tmp_path):
    rates = {"exclusive": "0.1", "inclusive": "0.1", "compound": "0.25"}
    rule = {"rule_type": "tax", "is_active": True, "effective_from": at()}
    data_dir = write_tables(
        tmp_path,
        commerce_rules=[
            rule | {"code": tax_type, "operation": tax_type, "rule_value": rate}
            for tax_type, rate in rates.items()
        ],
        shop_orders=[
            {"created_at": time, "completed_at": at(days=1)}
            for time in (at(), at() - MICROSECOND)
        ],
        order_lines=[
            {"order_id": order_id, "total_price": 1_010, "discount_amount": 5}
            for order_id in (1, 2)
        ],
    )
    # 100.5 rounds to 101, and 25% of 1,106 is 276.5; without that rounding it would be 276.375.
    taxes = collect_by_key(
        jobs.monthly_tax_report(spark, data_dir, months=[JUNE]),
        "code",
        "taxable_amount",
        "tax_collected",
    )
    assert taxes == {
        "exclusive": (1_005, 101),
        "inclusive": (1_005, 91),
        "compound": (1_005, 277),
    }
