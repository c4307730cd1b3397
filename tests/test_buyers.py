"""Test that co-purchase recommendations use each customer's full purchase history."""

import pytest

from tallyhouse.operators.recommendations.buyers import (
    DAMPING_BUYERS,
    NUM_NEIGHBOURS,
    generate_copurchase_candidates,
)
from tests.builders import collect_by_key


@pytest.mark.parametrize("length", [65, 321])
def test_earliest_and_latest_purchases_in_long_history_count_as_copurchases(
    spark, length
):
    history = [
        (customer_id, product_id, product_id)
        for customer_id in (1, 2)
        for product_id in range(length)
    ]
    purchases_df = spark.createDataFrame(
        [*history, (3, length - 1, 0)],
        "customer_id long, product_id long, bought_at long",
    )
    products_df = spark.range(length).selectExpr(
        "id AS product_id", "'active' AS status", "timestamp(NULL) AS deleted_at"
    )
    empty_popular_df = purchases_df.limit(0).selectExpr(
        "customer_id", "product_id", "0D AS score"
    )
    candidates_df = generate_copurchase_candidates(
        purchases_df, products_df, empty_popular_df
    ).filter("customer_id = 3")
    expected = dict.fromkeys(
        range(NUM_NEIGHBOURS), pytest.approx(2 / (3 + DAMPING_BUYERS))
    )
    assert collect_by_key(candidates_df, "product_id", "score") == expected
