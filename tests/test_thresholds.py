"""Boundary tests for business rule thresholds that the sample tables rarely or never reach."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions.times import DAY, SNAPSHOT
from tallyhouse.operators.customers.segments import rfm_segment
from tallyhouse.operators.experiments import assignment, evaluation
from tallyhouse.operators.finance import sellers
from tallyhouse.operators.inventory import levels
from tallyhouse.operators.monitoring import volumes
from tallyhouse.operators.reviews import ratings
from tests.builders import at, make_df, collect_by_key, collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_rfm_segment_uses_first_matching_rule(spark):
    expected = {
        "555": "Champions",
        "431": "Loyal Customers",
        "511": "New Customers",
        "422": "Potential Loyalists",
        "233": "At-Risk Customers",
        "111": "Lost Customers",
        "322": "Other",
    }
    scores = spark.createDataFrame(
        [(code, *map(int, code)) for code in expected],
        "code string, r int, f int, m int",
    )
    assert (
        collect_by_key(scores.withColumn("segment", rfm_segment()), "code", "segment")
        == expected
    )


def test_event_loss_alerts_below_but_not_at_80_percent():
    events = [
        {"event_type": str(last_day_count), "event_time": at(days=day)}
        for last_day_count in (0, 79, 80)
        for day, count in enumerate([100] * 7 + [last_day_count])
        for _ in range(count)
    ]
    result = volumes.detect_daily_event_loss(
        make_df("storefront_events", events), make_df("service_events")
    )
    assert collect_by_key(result, "event_kind", "alert") == {
        "0": True,
        "79": True,
        "80": False,
    }


def test_outlier_timestamp_does_not_mask_anomaly():
    event_times = [at(days=-20_000), at(), *[at(hours=1)] * 5]
    anomalies = volumes.detect_anomalies(
        make_df(
            "storefront_events",
            [{"event_time": time} for time in event_times],
            event_type="login",
        )
    )
    assert collect_by_key(anomalies, "window_start", "observed", "baseline") == {
        at(hours=1): (5, pytest.approx(1 / 96))
    }


@pytest.mark.parametrize(
    ("days", "verdict"), [(13, "running"), (14, "winner_declared")]
)
def test_experiment_winner_requires_significance_sample_size_and_two_weeks(
    days, verdict
):
    events = [
        {
            "session_id": f"{variant}{n}",
            "variant": variant,
            "event_type": event_type,
            "event_time": at(days=n % days),
        }
        for variant, conversions in (("A", 1_000), ("B", 1_100))
        for event_type, count in (("exposure", 10_000), ("purchase", conversions))
        for n in range(count)
    ]
    results = collect_by_key(
        evaluation.evaluate_experiments(
            make_df("storefront_events", events, experiment="x")
        ),
        "variant",
        "z",
        "verdict",
    )
    assert results == {
        "A": (None, "control"),
        "B": (pytest.approx(2.307, abs=1e-3), verdict),
    }


def test_variant_assignment_matches_traffic_split_across_many_experiments(spark):
    experiments = spark.range(2_500).select(
        col("id").cast("string").alias("experiment")
    )
    assignments = assignment.assign_variants(
        make_df("shoppers", [{}] * 4), experiments, {"A": 90, "B": 10}
    )
    variant_counts = dict(assignments.groupBy("variant").count().collect())
    assert (sum(variant_counts.values()), variant_counts["B"]) == (
        10_000,
        pytest.approx(1_000, abs=100),
    )


def test_low_stock_priorities():
    batches = [
        {"quantity_available": free_stock + 10} for free_stock in (0, 25, 50, 100, 101)
    ]
    alerts = levels.alerts(
        make_df("inventory", batches, quantity_reserved=10, reorder_point=100), SNAPSHOT
    )
    assert collect_by_key(alerts, "free_stock", "priority") == {
        0: "critical",
        25: "high",
        50: "medium",
        100: "low",
    }


def test_seller_is_suspended_only_after_three_consecutive_poor_periods(spark):
    period_starts = [
        ("S", date(2025, 1, 1) + 30 * period_index * DAY)
        for period_index in (0, 2, 3, 4)
    ]
    periods = spark.createDataFrame(period_starts, ["seller_code", "period_start"])
    poor_metrics = {
        "on_time": 0.0,
        "cancels": 1.0,
        "faults": 1.0,
        "rating": None,
        "replies": None,
        "wait": None,
    }
    scored = sellers.score(
        periods.withColumns(
            {name: lit(value).cast("double") for name, value in poor_metrics.items()}
        )
    )
    assert [row["tier"] for row in collect_rows(scored.orderBy("period_start"))] == [
        *["observation"] * 3,
        "suspended",
    ]
    assert collect_by_key(sellers.find_downgrades(scored), "tier", "previous_tier") == {
        "suspended": "observation"
    }


def test_repeating_a_vote_withdraws_it():
    vote_sequences = [[True, True], [True] * 3, [True, False], []]
    reviews = [
        {"votes": [{"voter": "v", "helpful": vote, "voted_at": at()} for vote in votes]}
        for votes in vote_sequences
    ]
    vote_counts = collect_by_key(
        ratings.compute_helpfulness_votes(make_df("reviews", reviews)),
        "review_id",
        "total_votes",
        "helpful_votes",
    )
    assert vote_counts == {1: (0, 0), 2: (1, 1), 3: (1, 0), 4: (0, 0)}
