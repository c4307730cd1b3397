"""Test that jobs write idempotently when rerun in full or for a date range."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from tallyhouse.functions.times import DAY, SNAPSHOT
from tallyhouse.operators.behaviour import rollups
from tallyhouse.operators.migration.customers import CountMismatchError, verify_counts
from tallyhouse.operators.monitoring.quality import RowCheck
from tallyhouse.registry import discover_jobs
from tallyhouse.sources.shop import Shop
from tests.builders import at, make_df, collect_by_key
from tests.comparison import assert_tables_equal

JOBS = discover_jobs()
IDEMPOTENT_TABLES_BY_JOB = {
    "guest_order_linking": ["shop_orders"],
    "incremental_order_extract": ["reporting_orders"],
    "legacy_customer_migration": ["shoppers", "customer_id_map", "ill_formed_records"],
    "points_earning": ["points_awards"],
    "points_expiry": ["points_expiries"],
    "product_bulk_import": ["products"],
    "rfm_segmentation": ["shoppers"],
    "rule_based_segments": ["segment_memberships"],
    "seller_payouts": ["payout_instructions"],
    "stock_ledger_rebuild": ["inventory"],
}


@pytest.mark.parametrize("name", IDEMPOTENT_TABLES_BY_JOB)
def test_job_is_idempotent(spark, store, small, name):
    JOBS[name](spark, small, store.path)
    first_run = {
        table: store.table(table).read() for table in IDEMPOTENT_TABLES_BY_JOB[name]
    }
    JOBS[name](spark, small, store.path)
    for table, df in first_run.items():
        assert not df.isEmpty()
        assert_tables_equal(store.table(table).read(), df)


@pytest.mark.parametrize(
    ("name", "table", "key", "changed"),
    [
        (
            "product_bulk_import",
            "products",
            "product_id",
            ["name", "brand", "list_price"],
        ),
        (
            "legacy_customer_migration",
            "shoppers",
            "customer_id",
            ["email", "first_name", "last_name", "updated_at"],
        ),
    ],
)
def test_upsert_inserts_rows_with_new_ids_and_preserves_other_columns(
    spark, store, small, name, table, key, changed
):
    JOBS[name](spark, small, store.path)
    before = Shop(spark, small).read(table)
    after = store.table(table).read()
    assert (
        after.select(key).dropna().distinct().count() == after.count() > before.count()
    )
    assert_tables_equal(
        after.join(before, key, "left_semi").drop(*changed), before.drop(*changed)
    )


def test_verify_counts_raises_on_missing_customer(spark):
    migrated = spark.createDataFrame(
        [(1, None), (2, "b@shop.example")], "entity_id long, email string"
    )
    with pytest.raises(CountMismatchError, match="found 1"):
        verify_counts(migrated, make_df("shoppers", [{"legacy_key": "1"}]))


def test_migrated_payments_are_not_duplicated(spark, store, small):
    for _ in range(2):
        result = JOBS["legacy_payment_migration"](spark, small, store.path)
    stored = store.open("migrated_payments").read()
    assert_tables_equal(
        stored.unionByName(store.table("orphan_payments").read()), result
    )


def test_payout_rerun_pays_only_newly_payable_amounts(spark, store, small):
    JOBS["seller_payouts"](spark, small, store.path, as_of=SNAPSHOT - 200 * DAY)
    balances = JOBS["seller_payouts"](spark, small, store.path)
    paid = (
        store.table("payout_instructions")
        .read()
        .groupBy("seller_code")
        .agg(F.sum("amount").alias("payable"))
    )
    assert_tables_equal(paid, balances.filter("payable > 0").select(paid.columns))


def test_stock_reconciliation_rerun_reports_no_drift(spark, store, small):
    runs = [JOBS["stock_reconciliation"](spark, small, store.path) for _ in range(2)]
    assert [run.filter("reserved_drift <> 0").isEmpty() for run in runs] == [
        False,
        True,
    ]


def test_daily_aggregation_backfills_gaps_and_overwrites_only_requested_days(
    spark, store, small, tiny
):
    job = JOBS["daily_aggregation"]
    june = date(2025, 6, 1)
    full_summary = job(spark, small)
    job(spark, small, store.path, end=date(2025, 5, 1))
    assert_tables_equal(job(spark, small, store.path, start=june), full_summary)
    expected = full_summary.filter(col("day") < june).unionByName(
        job(spark, tiny).filter(col("day") >= june)
    )
    assert_tables_equal(job(spark, tiny, store.path, start=june), expected)


def test_late_event_rewrites_only_its_date_partition(store):
    events = make_df(
        "storefront_events",
        [
            {"event_time": at(days=event_day), "received_at": at(days=received_day)}
            for event_day, received_day in ((0, 0), (1, 1), (0, 5))
        ],
    )
    for received_before in (at(days=2), None, None):
        rollups.refresh_rollups(events, store, received_before)
    written_partitions = sorted(
        folder.name for folder in Path(store.path).glob("daily_metrics/*/date=*")
    )
    assert written_partitions == [
        "date=2025-06-02",
        "date=2025-06-02",
        "date=2025-06-03",
    ]
    daily = rollups.read_rollup_metrics(store).filter("grain = 'day'")
    assert collect_by_key(daily, "period_start", "events") == {at(): 2, at(days=1): 1}


def test_tax_report_rerun_overwrites_only_requested_month(spark, store, small, tiny):
    june = date(2025, 6, 1)
    initial_report = JOBS["monthly_tax_report"](spark, tiny, store.path)
    june_report = JOBS["monthly_tax_report"](spark, small, store.path, months=[june])
    stored = store.open("tax_reports").read()
    assert_tables_equal(
        stored, initial_report.filter(col("month") != june).unionByName(june_report)
    )


def test_quality_report_stores_results_per_run_and_accepts_custom_checks(
    spark, store, tiny
):
    JOBS["data_quality_report"](spark, tiny, store.path)
    null_brand_check = RowCheck("no_brand", "products", isnull("brand"))
    JOBS["data_quality_report"](
        spark, tiny, store.path, further_checks=[null_brand_check]
    )
    assert dict(
        store.table("quality_results").read().groupBy("run_number").count().collect()
    ) == {1: 12, 2: 13}
