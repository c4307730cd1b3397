"""Finance jobs."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.times import DAY, SNAPSHOT, in_months, truncate_to_month
from tallyhouse.operators.finance import payments, payouts, reports, sellers
from tallyhouse.plans.frames import materialize
from tallyhouse.sources.feeds import (
    PAYOUT,
    SETTLEMENT,
    parse_csv,
    quarantine_malformed_records,
)
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store, Table


def payment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly payment metrics by provider and method."""
    return payments.compute_payment_metrics(Shop(spark, data_dir).service)


def payment_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_dates: Sequence[date] = (),
) -> DataFrame:
    """Reconcile gateway settlements with captured payments for ``report_dates``, or all dates if empty.

    Overwrites those dates in ``reconciliation_reports`` (CSV) and ``reconciliation_alerts``.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    settlements = quarantine_malformed_records(
        parse_csv(shop.landing, SETTLEMENT), store
    )
    date_filter = (
        col("report_date").isin(list(report_dates)) if report_dates else lit(True)
    )
    reconciled = materialize(
        payments.reconcile(shop.service, settlements).filter(date_filter)
    )
    daily_discrepancies = materialize(payments.compute_daily_discrepancies(reconciled))
    report = reconciled.join(daily_discrepancies, "report_date").select(
        *reconciled.columns, "day_alert"
    )
    report_table = store.table(
        "reconciliation_reports", partition_by=["report_date"], file_format="csv"
    )
    _replace_periods(report_table, report, report_dates)
    store.table("reconciliation_alerts").replace_where(
        daily_discrepancies.filter("day_alert"), date_filter
    )
    return report


def seller_payouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
    hold_days: int = payouts.HOLD_PERIOD.days,
) -> DataFrame:
    """Compute seller balances, write ``payout_ledger`` and append newly payable amounts to ``payout_instructions``."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    earnings = payouts.compute_earnings(
        shop.orders, shop.lines, shop.products, shop.nodes
    )
    ledger = store.publish(
        "payout_ledger",
        payouts.build_ledger(earnings, shop.service, as_of, hold_days * DAY),
    )
    balances = materialize(payouts.compute_balances(ledger, shop.service))
    instructions = store.table("payout_instructions")
    instructions.append(
        payouts.build_payout_instructions(balances, instructions.read_or(None), as_of)
    )
    return balances


def payout_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile weekly bank transfers to sellers and write ``payout_tickets`` and ``payout_corrections``."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    transfers = quarantine_malformed_records(parse_csv(shop.landing, PAYOUT), store)
    earnings = payouts.compute_earnings(
        shop.orders, shop.lines, shop.products, shop.nodes
    )
    reconciled = materialize(payouts.reconcile(earnings, shop.service, transfers))
    tickets = reconciled.filter(col("status") != "matched")
    store.table("payout_tickets").replace(tickets)
    store.table("payout_corrections").replace(payouts.build_corrections(tickets))
    return reconciled


def monthly_tax_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[date] = (),
) -> DataFrame:
    """Build the tax report for ``months`` (month start dates), or all months if empty.

    Overwrites those months in ``tax_lines`` and ``tax_reports``.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    orders = shop.orders.filter(in_months("completed_at", months))
    tax_lines = materialize(
        reports.tax_lines(orders, shop.lines, shop.products, shop.shoppers, shop.rules)
    )
    _replace_periods(
        store.table("tax_lines", partition_by=["month", "jurisdiction"]),
        tax_lines,
        months,
    )
    report = materialize(reports.build_tax_report(tax_lines))
    _replace_periods(
        store.table("tax_reports", partition_by=["month"], file_format="csv"),
        report,
        months,
    )
    return report


def finance_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[date] = (),
) -> DataFrame:
    """Compute financial results for ``months`` (month start dates), or all months if empty.

    Overwrites those months in the CSV reports ``finance_by_day`` and ``finance_by_month``.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    results = reports.compute_period_results(
        shop.orders, shop.lines, shop.products, shop.nodes, shop.service, months
    )
    report = materialize(results.withColumn("month", truncate_to_month("period_start")))
    for grain in ("day", "month"):
        table = store.table(
            f"finance_by_{grain}",
            partition_by=["month"],
            sort_by=["period_start"],
            file_format="csv",
        )
        _replace_periods(table, report.filter(col("grain") == grain), months)
    return report.drop("month")


def order_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each order's charged total matches the total computed from its line items."""
    shop = Shop(spark, data_dir)
    return reports.audit_totals(shop.orders, shop.lines, shop.rules)


def seller_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
) -> DataFrame:
    """Score seller performance and write ``seller_scores`` and ``seller_downgrades``."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    metrics = sellers.compute_seller_metrics(
        shop.orders, shop.lines, shop.products, shop.reviews, shop.service, as_of
    )
    scores = materialize(sellers.score(metrics))
    store.table("seller_scores").replace(sellers.get_latest_scores(scores))
    store.table("seller_downgrades").replace(sellers.find_downgrades(scores))
    return scores


def _replace_periods(table: Table, df: DataFrame, periods: Sequence[date]) -> None:
    if periods:
        table.replace_partitions(df, emptied=periods)
    else:
        table.replace(df)
