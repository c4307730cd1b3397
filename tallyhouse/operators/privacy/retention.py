"""Deletion and archival of data past its retention period."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, xxhash64

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.events import has_event_type
from tallyhouse.functions.times import DAY, in_months, truncate_to_month, years_before
from tallyhouse.sources.store import Store


@dataclass(frozen=True)
class RetentionPolicy:
    """A dataset's expiry rule. Expired rows are archived if ``archive_key`` names their unique key, otherwise dropped."""

    dataset: str
    time: str
    expired: Column
    archive_key: str | None = None


def build_standard_policies(as_of: datetime) -> list[RetentionPolicy]:
    """Return the shop's retention policies, with cutoffs relative to ``as_of``."""
    return [
        RetentionPolicy(
            "storefront_events", "event_time", col("event_time") < as_of - 90 * DAY
        ),
        RetentionPolicy(
            "service_events", "event_time", col("event_time") < years_before(as_of, 1)
        ),
        RetentionPolicy(
            "shop_orders",
            "created_at",
            col("created_at") < years_before(as_of, 2),
            archive_key="order_id",
        ),
        RetentionPolicy(
            "carts",
            "started_at",
            (col("started_at") < as_of - 30 * DAY) & ~col("purchased"),
        ),
    ]


def carts(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per cart, with its start time and a purchased flag."""
    return (
        events.filter(all_not_null("cart_id"))
        .groupBy("cart_id")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max(has_event_type("purchase")).alias("purchased"),
        )
    )


def enforce_policy(
    policy: RetentionPolicy, source: DataFrame, store: Store
) -> DataFrame:
    """Sync a dataset's retained table with the unexpired source rows, and count all source rows by month and action.

    Only month partitions that differ are overwritten. Rows are archived idempotently before they are removed from the
    retained table, so the job is safe to rerun after a failure at any point.
    """
    target = store.table(
        f"retained_{policy.dataset}", partition_by=["month"], bulk=True
    )
    records = source.withColumn("month", truncate_to_month(policy.time))
    if policy.archive_key:
        archive = store.table(
            f"archived_{policy.dataset}", partition_by=["month"], bulk=True
        )
        archive.append_new(records.filter(policy.expired), [policy.archive_key])

    retained = records.filter(~policy.expired)
    if not target.exists():
        target.replace(retained)
    elif changed_months := sorted(
        {
            month
            for month, *_ in _compute_monthly_checksums(retained)
            ^ _compute_monthly_checksums(target.read())
        }
    ):
        target.replace_partitions(
            retained.filter(in_months(policy.time, changed_months)),
            emptied=changed_months,
        )

    action = when(
        policy.expired, "archive" if policy.archive_key else "drop"
    ).otherwise("keep")
    return records.groupBy(
        lit(policy.dataset).alias("dataset"), "month", action.alias("action")
    ).agg(
        count("*").alias("item_count"),
        F.min(policy.time).alias("oldest"),
        F.max(policy.time).alias("newest"),
    )


def _compute_monthly_checksums(df: DataFrame) -> set[tuple]:
    """Return a (month, row count, sum of row hashes) tuple for each month."""
    row_hash = xxhash64(*(part for name in df.columns for part in (name, isnull(name))))
    return set(
        df.groupBy("month")
        .agg(count("*"), F.sum(row_hash.cast("decimal(20,0)")))
        .collect()
    )
