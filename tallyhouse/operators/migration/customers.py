"""Legacy customer migration, and reconciliation while both systems run in parallel."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from tallyhouse.functions.columns import first_match, null_as_false, all_not_null
from tallyhouse.functions.events import has_status
from tallyhouse.functions.parsing import plain_date, parse_plain_timestamp
from tallyhouse.functions.times import utc
from tallyhouse.plans.frames import union_all
from tallyhouse.plans.merging import last_generated_id, merge
from tallyhouse.plans.ordered import running_count, scan
from tallyhouse.plans.ranking import first_per_key
from tallyhouse.sources.changes import (
    get_current_rows,
    image_field,
    get_snapshot_rows,
    stable_uuid,
)

MIN_ACCOUNT_CREATED_AT = utc(2020, 1, 1)
ATTRIBUTES = ("firstname", "lastname", "dob", "gender")
UPDATED_COLUMNS = ("email", "first_name", "last_name", "updated_at")


class CountMismatchError(RuntimeError):
    """Raised when the source and target counts of migrated rows differ."""


def transform(
    changes: DataFrame, shoppers: DataFrame, since: datetime = MIN_ACCOUNT_CREATED_AT
) -> DataFrame:
    """Return legacy customers created at or after ``since``, with pivoted attributes and any existing account ID."""

    def max_attribute_value(attribute: str) -> Column:
        return F.max(
            when(image_field("attribute") == attribute, image_field("value"))
        ).alias(attribute)

    attributes = (
        get_snapshot_rows(changes, "customer_attribute")
        .groupBy(image_field("owner_id").try_cast("long").alias("entity_id"))
        .agg(*map(max_attribute_value, ATTRIBUTES))
    )
    accounts = shoppers.groupBy("legacy_key").agg(
        F.min("customer_id").alias("customer_id")
    )
    return (
        get_snapshot_rows(changes, "customer")
        .withColumn("created_at", parse_plain_timestamp(image_field("created_at")))
        .filter(col("created_at") >= since)
        .join(attributes, "entity_id", "left")
        .join(accounts, col("legacy_key") == col("entity_id").cast("string"), "left")
        .select(
            "entity_id",
            stable_uuid(lit("customer"), "entity_id").alias("new_id"),
            "customer_id",
            when(all_not_null("customer_id"), "update")
            .otherwise("insert")
            .alias("action"),
            image_field("email").alias("email"),
            coalesce("firstname", lit("")).alias("first_name"),
            coalesce("lastname", lit("")).alias("last_name"),
            plain_date(col("dob")).alias("date_of_birth"),
            "gender",
            _is_active().alias("is_active"),
            "created_at",
            coalesce(
                parse_plain_timestamp(image_field("updated_at")), "created_at"
            ).alias("updated_at"),
        )
    )


def build_new_id_mappings(
    migrated: DataFrame, id_map: DataFrame | None, accounts: DataFrame
) -> DataFrame:
    """Build ID mappings for unmapped customers, assigning an unused ``customer_id`` to those without an account."""
    unmapped = migrated.select("entity_id", "new_id", "customer_id")
    used_ids = [accounts.select("customer_id"), unmapped.select("customer_id")]
    if id_map is not None:
        unmapped = unmapped.join(id_map, "entity_id", "left_anti")
        used_ids.append(id_map.select("customer_id"))
    numbered = scan(
        unmapped, [], ["entity_id"], number=running_count(~all_not_null("customer_id"))
    )
    next_id = last_generated_id(union_all(used_ids), "customer_id") + col("number")
    return numbered.withColumn("customer_id", coalesce("customer_id", next_id)).drop(
        "number"
    )


def load(accounts: DataFrame, migrated: DataFrame, id_map: DataFrame) -> DataFrame:
    """Return ``accounts`` with the migrated customers upserted. Existing rows change only in ``UPDATED_COLUMNS``."""
    changes = migrated.join(
        id_map.withColumnRenamed("customer_id", "mapped_id"), "entity_id"
    ).select(
        coalesce("customer_id", "mapped_id").alias("customer_id"),
        *UPDATED_COLUMNS,
        "date_of_birth",
        "created_at",
        when(col("is_active"), "active").otherwise("inactive").alias("status"),
        col("entity_id").cast("string").alias("legacy_key"),
    )
    return merge(accounts, changes, ["customer_id"], UPDATED_COLUMNS)


def verify_counts(migrated: DataFrame, loaded_accounts: DataFrame) -> None:
    """Raise ``CountMismatchError`` unless every migrated customer matches an account on legacy key and email."""
    expected = migrated.select(
        struct(col("entity_id").cast("string").alias("legacy_key"), "email").alias(
            "account"
        )
    )
    actual = loaded_accounts.filter(all_not_null("legacy_key")).select(
        struct("legacy_key", "email").alias("account")
    )
    source_count = expected.count()
    loaded_count = expected.join(actual.distinct(), "account", "left_semi").count()
    if source_count != loaded_count:
        raise CountMismatchError(
            f"Migrated {source_count} customers but found {loaded_count} of them after loading."
        )


def compare_systems(changes: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Reconcile customers by legacy key, reporting whether the systems match, which is newer and the resolved values."""
    legacy_customers = get_current_rows(changes, "customer").select(
        col("entity_id").cast("string").alias("legacy_key"),
        struct(
            image_field("email").alias("email"), _is_active().alias("is_active")
        ).alias("old"),
        parse_plain_timestamp(image_field("updated_at")).alias("old_time"),
    )
    accounts = shoppers.filter(all_not_null("legacy_key")).select(
        "legacy_key",
        "customer_id",
        struct("email", null_as_false(has_status("active")).alias("is_active")).alias(
            "new"
        ),
        col("updated_at").alias("new_time"),
    )
    finding = first_match(
        {
            "legacy_only": ~all_not_null("new"),
            "platform_only": ~all_not_null("old"),
            "equal": col("old") == col("new"),
            "legacy_newer": col("old_time") > col("new_time"),
            "tie": col("old_time") == col("new_time"),
        },
        "platform_newer",
    )
    joined = legacy_customers.join(
        first_per_key(accounts, ["legacy_key"], ["customer_id"]), "legacy_key", "full"
    )
    classified = joined.withColumn("finding", finding)
    resolved_values = when(_is_source_of_truth("legacy"), col("old")).otherwise(
        col("new")
    )
    return classified.withColumn("winner", resolved_values).select(
        "legacy_key", "customer_id", "finding", "winner.*"
    )


def summarize_comparison(findings: DataFrame) -> DataFrame:
    """Count ``rows`` per system and per finding, returning one row per ``measure``."""
    measures = array(
        "finding",
        when(col("finding") != "platform_only", "legacy_rows"),
        when(col("finding") != "legacy_only", "platform_rows"),
    )
    return (
        findings.select(explode(array_compact(measures)).alias("measure"))
        .groupBy("measure")
        .agg(count("*").alias("rows"))
    )


def get_changes_to_sync(findings: DataFrame, source_system: str) -> DataFrame:
    """Return the records to sync from ``source_system`` ("legacy" or "platform") to the other system."""
    return findings.filter(_is_source_of_truth(source_system))


def _is_source_of_truth(system: str) -> Column:
    return col("finding").isin(f"{system}_only", f"{system}_newer")


def _is_active() -> Column:
    return null_as_false(image_field("is_active") == "1")
