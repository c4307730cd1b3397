"""Test cart offers and coupon redemption against sequential reference implementations and worked examples."""

import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.operators.pricing import jobs
from tallyhouse.operators.pricing.offers import BuyXGetY, ProductFilter
from tests.builders import at, collect_by_key, read_rows, write_tables
from tests.comparison import sorted_rows

PRODUCT_TYPES = ["electronics", "fashion", "books", "home"]
PROMOTION_DEFAULTS = {
    "rule_type": "promotion",
    "is_active": True,
    "effective_from": at(days=-9),
    "priority": 0,
}


def reference_free_unit_prices(lines, offer):
    """Apply the offer repeatedly and return the prices of the free units."""
    units = [
        (row["unit_price"], row["line_id"], row["product_id"])
        for row in lines
        for _ in range(row["quantity"])
    ]
    free_prices = []
    while True:
        for count, product_filter, sort_sign in (
            (offer.x, offer.buy, -1),
            (offer.y, offer.get, 1),
        ):
            eligible_units = [unit for unit in units if unit[2] in product_filter.ids]
            selected_units = sorted(
                eligible_units, key=lambda unit: (sort_sign * unit[0], unit[1])
            )[:count]
            if len(selected_units) < count:
                return free_prices
            for unit in selected_units:
                units.remove(unit)
        free_prices += [price for price, *_ in selected_units]


@pytest.mark.usefixtures("tiny_keys_are_hot")
def test_buy_x_get_y_matches_reference(spark, tmp_path):
    rng = random.Random(1)
    lines = [
        {
            "order_id": order_id,
            "product_id": rng.randint(1, 4),
            "quantity": rng.randint(1, 5),
            "unit_price": price,
        }
        for order_id in range(1, 601)
        for price in rng.choices(range(1, rng.randint(2, 5)), k=rng.randint(1, 9))
    ]
    data_dir = write_tables(tmp_path, order_lines=lines, shop_orders=[{}] * 600)
    offers = {
        f"{x} for {y}": BuyXGetY(
            x, ProductFilter(ids=[1, 2]), y, ProductFilter(ids=[2, 3])
        )
        for x, y in ((2, 1), (2, 3))
    }
    lines_by_order = defaultdict(list)
    for line in read_rows(data_dir, "order_lines"):
        lines_by_order[line["order_id"]].append(line)
    assert set(sorted_rows(jobs.cart_offer_discounts(spark, data_dir, offers))) == {
        (order_id, name, len(free_prices), sum(free_prices))
        for order_id, order_lines in lines_by_order.items()
        for name, offer in offers.items()
        if (free_prices := reference_free_unit_prices(order_lines, offer))
    }


def test_default_offers_at_threshold_boundaries(spark, tmp_path):
    lines = [
        (1, 4, 9, "111111.11"),
        (2, 4, 10, 100_000),
        (3, 1, 2, 2_499_976),
        (3, 2, 1, 1),
        (3, 3, 47, 1),
    ]
    lines += [(4, 4, 1, 2), (4, 1, -50, 900_000), (4, 2, 50, 0), (5, 1, 1, 100)]
    data_dir = write_tables(
        tmp_path,
        shop_orders=[{}] * 4,
        products=[{"product_type": name} for name in PRODUCT_TYPES],
        order_lines=[
            dict(zip(("order_id", "product_id", "quantity", "unit_price"), line))
            for line in lines
        ],
    )
    assert sorted_rows(jobs.cart_offer_discounts(spark, data_dir)) == [
        (1, "dearest_item", 1, 22_222),
        (2, "dearest_item", 1, 20_000),
        (2, "quantity_tier", 10, 50_000),
        (2, "spend_tier", 10, 50_000),
        (3, "buy_x_get_y", 1, 1),
        (3, "dearest_item", 1, 499_995),
        (3, "quantity_tier", 50, 500_000),
        (3, "spend_tier", 50, 500_000),
    ]


def reference_redemptions(data_dir):
    customer_groups = {
        row["customer_id"]: row["customer_group"]
        for row in read_rows(data_dir, "shoppers")
    }
    products = defaultdict(
        dict, {row["product_id"]: row for row in read_rows(data_dir, "products")}
    )
    rules = [
        row
        for row in read_rows(data_dir, "commerce_rules")
        if row["rule_type"] == "promotion"
    ]
    lines_by_order = defaultdict(list)
    usage_counts = Counter()
    for line in read_rows(data_dir, "order_lines"):
        lines_by_order[line["order_id"]].append(line)

    def is_product_eligible(rule, product):
        type_matches = rule["product_types"] is None or product.get("product_type") in {
            *rule["product_types"]
        } - {None}
        return product.get("sku") != "SKU-000001" and (
            type_matches or product.get("seller_code") == "S-1"
        )

    def try_redeem(rule, customer_id, order_lines):
        if rule["customer_group"] not in (None, customer_groups.get(customer_id)):
            return "wrong_group"
        if (
            rule["min_value"] is not None
            and sum(line["total_price"] for line in order_lines) < rule["min_value"]
        ):
            return "below_minimum"
        if not any(
            is_product_eligible(rule, products[line["product_id"]])
            for line in order_lines
        ):
            return "no_product"
        if (
            rule["total_limit"] is not None
            and usage_counts[rule["rule_id"]] >= rule["total_limit"]
        ):
            return "total_limit"
        customer_limit = rule["customer_limit"]
        if (
            None not in (customer_id, customer_limit)
            and usage_counts[rule["rule_id"], customer_id] >= customer_limit
        ):
            return "customer_limit"
        usage_counts.update([rule["rule_id"], (rule["rule_id"], customer_id)])
        return "granted"

    for order in sorted(
        read_rows(data_dir, "shop_orders"),
        key=lambda row: (row["created_at"], row["order_id"]),
    ):
        order_time = order["created_at"]
        started_rules = [
            row
            for row in rules
            if row["is_active"] and row["effective_from"] <= order_time
        ]
        active_rules = [
            row
            for row in started_rules
            if row["effective_to"] is None or order_time < row["effective_to"]
        ]
        for code in (
            {*(order["coupon_codes"] or ())} - {None}
            if order["status"].lower() != "cancelled"
            else ()
        ):
            rule = min(
                (row for row in active_rules if row["code"] == code),
                key=lambda row: row["rule_id"],
                default=None,
            )
            outcome = (
                try_redeem(
                    rule, order["customer_id"], lines_by_order[order["order_id"]]
                )
                if rule
                else "invalid"
            )
            yield order["order_id"], code, rule and rule["rule_id"], outcome


@pytest.mark.usefixtures("tiny_keys_are_hot")
@pytest.mark.parametrize("tables", ["medium", "hostile"])
def test_coupon_redemption_matches_reference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    assert Counter(sorted_rows(jobs.coupon_redemption(spark, data_dir))) == Counter(
        reference_redemptions(data_dir)
    )


def test_coupon_usage_excludes_rejections_and_is_idempotent(spark, store, tmp_path):
    purchases = [(1, 1), (1, 2), (1, 3), (1, 3), (None, 3), (None, 3), (2, 3)]
    order = {"status": "pending", "created_at": at(), "coupon_codes": ["A", "A", None]}
    data_dir = write_tables(
        tmp_path,
        commerce_rules=[
            PROMOTION_DEFAULTS
            | {
                "code": "A",
                "product_types": PRODUCT_TYPES[:1],
                "customer_limit": 1,
                "total_limit": 3,
            }
        ],
        products=[{"product_type": name} for name in PRODUCT_TYPES],
        shop_orders=[
            order | {"customer_id": customer_id} for customer_id, _ in purchases
        ],
        order_lines=[
            {"order_id": order_id, "product_id": product_id}
            for order_id, (_, product_id) in enumerate(purchases, 1)
        ],
    )
    product_lists = spark.createDataFrame(
        [(1, 1, True), (1, 3, False), (2, 2, False)],
        ["rule_id", "product_id", "excluded"],
    )
    expected = [
        "no_product",
        "no_product",
        "granted",
        "customer_limit",
        "granted",
        "granted",
        "total_limit",
    ]
    for _ in range(2):
        outcomes = jobs.coupon_redemption(
            spark, data_dir, store.path, product_lists=product_lists
        )
        assert collect_by_key(outcomes, "order_id", "outcome") == dict(
            enumerate(expected, 1)
        )
    assert collect_by_key(
        store.open("coupon_usages").read(), "order_id", "rule_id"
    ) == {3: 1, 5: 1, 6: 1}
    assert sorted_rows(store.open("coupon_usage_counts").read()) == [(1, 3)]


def test_stackable_coupons_combine_with_best_non_stackable_until_stop_rule(
    spark, tmp_path
):
    rules = [
        {
            "code": "A",
            "priority": 9,
            "operation": "percent_off",
            "rule_value": 10,
            "max_discount": 60,
        },
        {"code": "B", "priority": 8, "operation": "amount_off", "rule_value": 70},
        {
            "code": "C",
            "priority": 7,
            "operation": "percent_off",
            "rule_value": "0.05",
            "is_stackable": True,
        },
        {
            "code": "D",
            "priority": 6,
            "operation": "amount_off",
            "rule_value": 70,
            "stop_processing": True,
        },
        {
            "code": "E",
            "priority": 5,
            "operation": "free_shipping",
            "is_stackable": True,
        },
    ]
    data_dir = write_tables(
        tmp_path,
        commerce_rules=[PROMOTION_DEFAULTS | rule for rule in rules],
        shop_orders=[{"created_at": at(), "coupon_codes": list("EDCBA")}],
        order_lines=[
            {"order_id": 1, "quantity": 1, "unit_price": 1_000, "total_price": 1_000}
        ],
    )
    assert sorted_rows(jobs.promotion_discounts(spark, data_dir)) == [
        (1, (2, 3), 71, False)
    ]
