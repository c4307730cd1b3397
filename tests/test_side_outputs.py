"""Tests that side output tables are consistent with each job's main result."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.registry import discover_jobs
from tests.builders import at, collect_by_key, write_tables
from tests.comparison import assert_tables_equal, sorted_rows

JOBS = discover_jobs()


@pytest.mark.parametrize(
    ("name", "conditions"),
    [
        ("points_expiry", {"expiry_warnings": "expiring_soon > 0"}),
        (
            "search_index_drift",
            {
                "skus_to_index": "finding <> 'orphan'",
                "skus_to_delete": "finding = 'orphan'",
            },
        ),
    ],
)
def test_side_output_matches_filtered_result(spark, store, medium, name, conditions):
    result = JOBS[name](spark, medium, store.path)
    for table, condition in conditions.items():
        side_output = store.open(table).read()
        assert 0 < side_output.count() < result.count()
        assert_tables_equal(
            side_output, result.filter(condition).select(side_output.columns)
        )


@pytest.mark.parametrize(
    ("name", "table"),
    [("rfm_segmentation", "rfm_summary"), ("rule_based_segments", "segment_summary")],
)
def test_segment_summary_matches_member_counts(spark, store, small, name, table):
    member_counts = JOBS[name](spark, small, store.path).groupBy("segment").count()
    assert (
        collect_by_key(store.open(table).read(), "segment", "customers")
        == collect_by_key(member_counts, "segment", "count")
        != {}
    )


def test_late_orders_match_sla_report_counts(spark, store, small):
    report = JOBS["fulfilment_sla"](spark, small, store.path)
    late_orders = store.open("late_orders").read()
    assert (
        late_orders.filter("NOT warned AND NOT breached").isEmpty()
        and not late_orders.isEmpty()
    )
    assert sorted_rows(
        late_orders.agg(count_if("warned"), count_if("breached"))
    ) == sorted_rows(report.agg(F.sum("warned"), F.sum("breached")))


def test_product_summary_matches_report_counts(spark, store, small):
    report = JOBS["product_performance"](spark, small, store.path)
    expected = report.agg(
        count("*"), count_if(col("orders") > 0), count_if(col("stock") <= 0)
    )
    assert [
        row[:3] for row in sorted_rows(store.open("product_summary").read())
    ] == sorted_rows(expected)


def test_only_expired_reservations_are_listed_for_release(spark, store, tmp_path):
    status_changes = [("lapsed", "active"), ("paid", "active"), ("paid", "fulfilled")]
    base_event = {"topic": "reservation", "event_time": at()}
    events = [
        base_event | {"entity_key": key, "status": status}
        for key, status in status_changes
    ]
    JOBS["reservation_outcomes"](
        spark, write_tables(tmp_path, service_events=events), store.path
    )
    assert collect_by_key(
        store.open("expired_reservations").read(), "entity_key", "outcome"
    ) == {"lapsed": "expired"}


def test_dead_letters_include_malformed_changes_but_not_tombstones(
    spark, store, tmp_path
):
    # The first record is synthetic and deliberately truncated.
    records = [{"feed": "legacy", "body": body} for body in ('{"payload": {"op', None)]
    JOBS["legacy_change_stream"](
        spark, write_tables(tmp_path / "tables", landing_records=records), store.path
    )
    assert sorted_rows(store.open("legacy_dead_letters").read()) == [
        (1, '{"payload": {"op')
    ]
