"""Tests for ML models and approximate algorithms, including holdout accuracy and data leakage checks."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from tallyhouse.operators.behaviour.activity import estimate_distinct_users
from tallyhouse.operators.behaviour.jobs import active_users_approx
from tallyhouse.operators.customers.jobs import CHURN_CUTOFF, churn_model
from tallyhouse.operators.inventory.jobs import FORECAST_CUTOFF, demand_forecast
from tallyhouse.operators.monitoring.jobs import event_latency_approx
from tallyhouse.operators.recommendations.jobs import (
    TRAINING_CUTOFF,
    product_recommendations,
    similar_items_approx,
)
from tallyhouse.operators.reviews import models as review_models
from tallyhouse.operators.risk.jobs import payment_fraud_model
from tests.builders import collect_by_key, read_rows, collect_rows, write_tables
from tests.comparison import assert_tables_equal, run_sql


@pytest.mark.parametrize(
    ("job", "name", "label", "least_area"),
    [
        (churn_model, "churn", "churned", 0.7),
        (payment_fraud_model, "fraud", "is_fraud", 0.72),
    ],
)
def test_classifier_meets_minimum_auc_on_holdout(
    spark, store, medium, job, name, label, least_area
):
    scored = job(spark, medium, store.path).toPandas()
    scores = scored[f"{name}_score"]
    assert scores.between(0, 1).all()
    positives, negatives = (
        scores[scored[label].isin([label_value])].to_numpy()
        for label_value in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= least_area
    assert store.table(
        f"{name}_evaluation"
    ).read().first().area_under_roc == pytest.approx(auc)


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (churn_model, CHURN_CUTOFF, ["churned"]),
        (demand_forecast, FORECAST_CUTOFF, ["actual_units"]),
        (product_recommendations, TRAINING_CUTOFF, []),
    ],
)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, hostile, tmp_path, job, cutoff, outcome
):
    tables = {
        name: read_rows(hostile, name)
        for name in ("order_lines", "shoppers", "products")
    }
    prior_orders = [
        order
        for order in read_rows(hostile, "shop_orders")
        if order["created_at"] < cutoff
    ]
    baseline = job(spark, write_tables(tmp_path, shop_orders=prior_orders, **tables))
    assert_tables_equal(baseline.drop(*outcome), job(spark, hostile).drop(*outcome))


def test_feature_hashing_keeps_all_tokens_when_vocabulary_exceeds_feature_count(
    spark, monkeypatch
):
    monkeypatch.setattr(review_models, "HASHED_FEATURES", 8)
    examples = spark.range(100).selectExpr(
        "array(string(id)) AS tokens", "id < 50 AS spam"
    )
    featurized = review_models.train(examples, "spam").transform(examples)
    assert {row.features.numNonzeros() for row in featurized.collect()} == {1}


def test_forecast_beats_naive_baseline(spark, store, medium):
    forecasts = demand_forecast(spark, medium, store.path).toPandas()
    assert forecasts["forecast_units"].between(0, 1e6).all()
    assert set(forecasts.groupby("product_id").size()) == {4}
    accuracy = store.table("forecast_accuracy").read().first()
    assert 0.5 < accuracy.total_ratio < 2
    assert accuracy.squared_log_error < 0.9 * accuracy.naive_squared_log_error


def test_recommendations_are_active_unpurchased_products_and_beat_popularity_baseline(
    spark, store, medium
):
    purchases_sql = """SELECT customer_id, list(product_id) AS bought FROM shop_orders JOIN order_lines USING (order_id)
        WHERE lower(status) <> 'cancelled' AND created_at < '2025-04-01' AND customer_id IS NOT NULL GROUP BY ALL"""
    purchased = {
        row["customer_id"]: set(row["bought"])
        for row in run_sql(purchases_sql, medium).to_pylist()
    }
    products = read_rows(medium, "products")
    active_ids = {
        row["product_id"]
        for row in products
        if row["status"] == "active" and not row["deleted_at"]
    }
    recommendations = defaultdict(list)
    for row in collect_rows(
        product_recommendations(spark, medium, store.path).orderBy("position")
    ):
        recommendations[row["customer_id"]].append(row)
    assert recommendations.keys() == purchased.keys()
    for customer_id, rows in recommendations.items():
        assert (
            len(
                {row["product_id"] for row in rows}
                & (active_ids - purchased[customer_id])
            )
            == len(rows)
            == 10
        )
        assert all(
            previous["score"] >= current["score"]
            for previous, current in zip(rows, rows[1:])
        )
    hits = collect_by_key(
        store.table("recommendation_hit_rates").read(), "method", "hits"
    )
    assert hits["similar_buyers"] > hits["popularity"]


@pytest.fixture
def odd_vectors(spark, tmp_path):
    """Write embeddings where a third are identical, a third are tightly clustered and a few are invalid."""
    vectors = np.random.default_rng(1).normal(size=(1_500, 64))
    vectors[:500] = vectors[0]
    vectors[500:1_000] = vectors[500] + 0.05 * vectors[500:1_000]
    invalid = [
        None,
        [1.0] * 63,
        [0.0] * 64,
        [math.nan] * 64,
        [math.inf] * 64,
        [None, *[1.0] * 63],
    ]
    return write_tables(
        tmp_path,
        embeddings=[{"embedding": vector} for vector in [*vectors.tolist(), *invalid]],
    )


@pytest.fixture
def three_vectors(spark, tmp_path):
    return write_tables(
        tmp_path,
        embeddings=[{"embedding": vector} for vector in np.eye(3, 64).tolist()],
    )


@pytest.mark.parametrize("tables", ["medium", "odd_vectors", "three_vectors"])
def test_approximate_neighbours_meet_minimum_recall(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    embeddings = {
        row["vec_id"]: np.array(row["embedding"] or [], float)
        for row in read_rows(data_dir, "embeddings")
    }
    norms = {
        key: np.linalg.norm(vector)
        for key, vector in embeddings.items()
        if len(vector) == 64
    }
    normalized = {
        key: embeddings[key] / norm
        for key, norm in norms.items()
        if 0 < norm < math.inf
    }
    index_by_id = {key: index for index, key in enumerate(normalized)}
    vectors = np.array(list(normalized.values()))
    cosines = vectors @ vectors.T - 3 * np.eye(len(vectors))
    k = min(10, len(vectors) - 1)
    thresholds = np.sort(cosines, axis=1)[:, -k]

    neighbours = similar_items_approx(spark, data_dir).toPandas()
    query_idx = neighbours["vec_id"].map(index_by_id)
    neighbour_idx = neighbours["neighbour_id"].map(index_by_id)
    assert (
        len(neighbours.drop_duplicates(["vec_id", "neighbour_id"]))
        == len(neighbours)
        == k * len(normalized)
    )
    assert np.allclose(
        neighbours["similarity"], cosines[query_idx, neighbour_idx], atol=1e-6
    )
    assert (neighbours["similarity"] >= thresholds[query_idx] - 1e-5).mean() >= 0.8
    ranked = neighbours.sort_values(
        ["vec_id", "similarity", "neighbour_id"], ascending=[True, False, True]
    )
    assert list(ranked["position"]) == list(range(1, k + 1)) * len(normalized)


@pytest.mark.parametrize("count", [0, 1])
def test_fewer_than_two_vectors_yield_no_neighbours(spark, tmp_path, count):
    assert similar_items_approx(
        spark, write_tables(tmp_path, embeddings=[{"embedding": [1.0] * 64}] * count)
    ).isEmpty()


def test_active_user_estimates_are_close_to_exact_counts(spark, store, medium):
    daily_sql = "SELECT event_time::DATE AS day, list(DISTINCT customer_id) AS users FROM storefront_events"
    daily_rows = run_sql(
        f"{daily_sql} WHERE customer_id IS NOT NULL GROUP BY ALL", medium
    ).to_pylist()
    users_by_day = {row["day"]: row["users"] for row in daily_rows}

    def expected_count(last_day, window_days):
        count = len(
            {
                user
                for offset in range(window_days)
                for user in users_by_day.get(last_day - timedelta(offset), ())
            }
        )
        return pytest.approx(count, rel=0.03)

    estimates = collect_by_key(
        active_users_approx(spark, medium, store.path), "day", "dau", "wau", "mau"
    )
    assert estimates == {
        day: (expected_count(day, 1), expected_count(day, 7), expected_count(day, 30))
        for day in users_by_day
    }
    sketches = store.table("daily_user_sketches").read()
    assert estimate_distinct_users(
        sketches, date(2025, 4, 1), date(2025, 6, 1)
    ).first().users == expected_count(date(2025, 5, 31), 61)


def test_latency_counts_are_exact_and_percentiles_within_one_point(spark, hostile):
    reference_sql = """
        SELECT topic, received_at::DATE AS day, count(*) AS events, sum(copies - 1)::BIGINT AS redeliveries,
               max(in_minute) AS peak_per_minute, avg((status = 'failed')::INT) AS failure_rate,
               list_sort(list((epoch_us(received_at) - epoch_us(event_time)) / 1000)) AS delays
        FROM (SELECT *, count(*) OVER (PARTITION BY topic, date_trunc('minute', received_at)) AS in_minute
              FROM (SELECT *, count(*) AS copies FROM service_events GROUP BY ALL))
        GROUP BY ALL"""
    expected = run_sql(reference_sql, hostile)
    result = event_latency_approx(spark, hostile).toArrow()
    assert_tables_equal(
        result.drop(["p50_ms", "p95_ms", "p99_ms"]), expected.drop(["delays"])
    )
    delays = {(row["topic"], row["day"]): row["delays"] for row in expected.to_pylist()}
    for row in result.to_pylist():
        sorted_delays = delays[row["topic"], row["day"]]
        for percentile in (50, 95, 99):
            low, high = (
                sorted_delays[math.ceil(len(sorted_delays) * bound / 100) - 1]
                for bound in (percentile - 1, percentile + 1)
            )
            assert low <= row[f"p{percentile}_ms"] <= high
