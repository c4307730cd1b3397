"""Bulk import of seller product records."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit

from tallyhouse.functions.columns import first_match, null_as_false
from tallyhouse.plans.frames import prepare_skew_join_lookup, union_all
from tallyhouse.plans.merging import GENERATED_ID_OFFSET, last_generated_id, merge
from tallyhouse.plans.ordered import running_count, scan
from tallyhouse.plans.ranking import latest_per_key

MAX_LIST_PRICE = 1_000_000_000
IMPORTED_COLUMNS = ("name", "brand", "list_price")
NEW_PRODUCT_STATUS = "draft"


def validate_import_lines(parsed_lines: DataFrame) -> DataFrame:
    """Validate parsed catalog lines, setting ``error`` to the first failed check, or null if the line is valid."""
    price = col("amount")
    error = first_match(
        {
            "bad_line": ~col("splits"),
            "missing_sku": col("sku").isNull(),
            "missing_name": col("name").isNull(),
            "bad_price": ~null_as_false((price > 0) & (price <= MAX_LIST_PRICE)),
        }
    )
    return parsed_lines.select(
        "record_id",
        "sku",
        "name",
        "brand",
        price.alias("list_price"),
        error.alias("error"),
    )


def soft_delete_superseded_drafts(catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Soft-delete previously imported products whose SKU now exists in the shop's source catalog.

    Each product keeps its ID to prevent reuse, and the ID is appended to its SKU to keep SKUs unique.
    """
    is_imported = col("product_id") > GENERATED_ID_OFFSET
    superseded = catalog.filter(is_imported).join(
        catalog.filter(~is_imported), "sku", "left_semi"
    )
    soft_deletes = superseded.select(
        "product_id",
        concat_ws("~", "sku", "product_id").alias("sku"),
        lit(as_of).alias("deleted_at"),
    )
    imported = merge(
        catalog.filter(is_imported),
        soft_deletes,
        ["product_id"],
        ["sku", "deleted_at"],
        insert=False,
    )
    return catalog.filter(~is_imported).unionByName(imported)


def get_latest_valid_lines(validated_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the latest valid line per SKU, with ``is_new`` flagging SKUs that are not in the catalog."""
    latest_lines = latest_per_key(
        validated_lines.filter(col("error").isNull()), ["sku"], ["record_id"]
    )
    joined = latest_lines.join(
        catalog.select("sku", lit(False).alias("is_new")).distinct(), "sku", "left"
    )
    return joined.drop("error").fillna({"is_new": True})


def upsert_catalog(
    catalog: DataFrame, latest_lines: DataFrame, as_of: datetime
) -> DataFrame:
    """Update existing SKUs and insert new ones as drafts, with generated IDs outside the shop's ID range."""
    updated = merge(
        catalog,
        latest_lines.select("sku", *IMPORTED_COLUMNS),
        ["sku"],
        IMPORTED_COLUMNS,
        insert=False,
    )
    created = scan(
        latest_lines.filter("is_new"), [], ["sku"], number=running_count()
    ).select(
        (col("number") + last_generated_id(catalog, "product_id")).alias("product_id"),
        "sku",
        *IMPORTED_COLUMNS,
        lit(NEW_PRODUCT_STATUS).alias("status"),
        lit(as_of).alias("created_at"),
        lit(as_of).alias("updated_at"),
    )
    return union_all([updated, created])


def build_import_report(
    validated_lines: DataFrame, latest_lines: DataFrame, imported_catalog: DataFrame
) -> DataFrame:
    """Return each line's import outcome and the current stored price of its SKU."""
    outcome = first_match(
        {
            "rejected": col("error").isNotNull(),
            "superseded": col("is_new").isNull(),
            "created": col("is_new"),
        },
        "updated",
    )
    prices = imported_catalog.groupBy("sku").agg(
        F.max("list_price").alias("stored_price")
    )
    return (
        validated_lines.join(
            latest_lines.select("record_id", "is_new"), "record_id", "left"
        )
        .join(prepare_skew_join_lookup(prices), "sku", "left")
        .select("record_id", "sku", outcome.alias("outcome"), "error", "stored_price")
    )


def import_summary(report: DataFrame) -> DataFrame:
    """Return a single row with the line, success and error counts."""
    return report.agg(
        count("*").alias("lines"),
        count_if(col("outcome").isin("created", "updated")).alias("success_count"),
        count("error").alias("error_count"),
    )
