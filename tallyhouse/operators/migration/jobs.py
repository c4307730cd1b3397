"""Migration and synchronisation jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.times import utc, in_time_range
from tallyhouse.operators.migration import audit, customers, extract, payments, stock
from tallyhouse.plans.frames import materialize
from tallyhouse.sources.changes import parse_changes
from tallyhouse.sources.feeds import quarantine_malformed_records
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store

BACKFILL_STAGES = (utc(2025, 5, 1), utc(2025, 6, 1))


def legacy_customer_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract, transform and load legacy customers into the stored ``shoppers`` table.

    New mappings are appended to ``customer_id_map`` before loading, so IDs are stable across reruns. Malformed records
    are quarantined in ``ill_formed_records``. Raises ``CountMismatchError`` if a customer is missing after the load.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    changes = quarantine_malformed_records(parse_changes(shop.landing), store)
    migrated = materialize(customers.transform(changes, shop.shoppers))
    accounts = store.working_copy("shoppers", shop.shoppers, "customer_id")
    id_map = store.table("customer_id_map")
    id_map.append(
        customers.build_new_id_mappings(migrated, id_map.read_or(None), accounts)
    )
    loaded = store.publish(
        "shoppers", customers.load(accounts, migrated, id_map.read())
    )
    customers.verify_counts(migrated, loaded)
    return migrated.drop("created_at", "updated_at")


def legacy_payment_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert legacy payments that match an order into ``migrated_payments``; write the rest to ``orphan_payments``."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    transformed = materialize(
        payments.transform(parse_changes(shop.landing), shop.orders)
    )
    store.keyed_table("migrated_payments", ["entity_id"]).upsert(
        transformed.filter(all_not_null("order_id"))
    )
    store.table("orphan_payments").replace(
        transformed.filter(~all_not_null("order_id"))
    )
    return transformed


def migration_conflict_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile customers while the legacy system and the platform run in parallel.

    Writes ``conflict_counts``, ``changes_for_platform`` and ``changes_for_legacy``.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    findings = materialize(
        customers.compare_systems(parse_changes(shop.landing), shop.shoppers)
    )
    store.table("conflict_counts").replace(customers.summarize_comparison(findings))
    store.table("changes_for_platform").replace(
        customers.get_changes_to_sync(findings, "legacy")
    )
    store.table("changes_for_legacy").replace(
        customers.get_changes_to_sync(findings, "platform")
    )
    return findings


def migration_stock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between legacy and warehouse stock levels that must be resolved before the cutover."""
    shop = Shop(spark, data_dir)
    return stock.differences(parse_changes(shop.landing), shop.products, shop.inventory)


def field_change_audit(
    spark: SparkSession,
    data_dir: str,
    table_prefix: str = "customer",
    since: datetime | None = None,
) -> DataFrame:
    """Return field-level changes to legacy records, with the change time and the old and new values."""
    return audit.extract_changed_fields(
        parse_changes(Shop(spark, data_dir).landing), table_prefix, since
    )


def incremental_order_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stages: Sequence[datetime] = BACKFILL_STAGES,
) -> DataFrame:
    """Incrementally update ``reporting_orders`` and return it.

    Runs one load for the orders updated before each cutoff in ``stages``, then a final load with no cutoff.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    for cutoff in (*stages, None):
        extract.upsert_changed_orders(
            shop.orders.filter(in_time_range("updated_at", None, cutoff)),
            shop.lines,
            store,
        )
    return extract.get_target_table(store).read()
