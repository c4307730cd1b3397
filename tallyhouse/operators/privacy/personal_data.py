"""PII masking for analytics, and processing of erasure and export requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    sort_array,
    struct,
    to_date,
    to_json,
    when,
)

from tallyhouse.functions.columns import null_as_false, all_not_null
from tallyhouse.functions.events import has_topic
from tallyhouse.functions.masking import mask_email, mask_ip, mask_name, mask_user_agent
from tallyhouse.operators.common import with_shopper
from tallyhouse.plans.frames import broadcast_if_small, materialize
from tallyhouse.plans.slices import SLICE_COLUMN, deduplicate_in_slices, with_slices

ERASED_COLUMNS = ("email", "first_name", "last_name", "phone", "date_of_birth")
_EXPORT_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def masked_events(events: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Deduplicate events, mask their IP address and user agent, and add the shopper's masked email and first name.

    ``was_unmasked`` flags events whose source IP address still identified a device. Output is clustered by ``date``.
    """
    sliced, num_slices = with_slices(
        events.withColumn("date", to_date("event_time")), "date", "event_id"
    )
    masked = sliced.withColumns(
        {
            "stored_address": col("ip_address"),
            "ip_address": mask_ip("ip_address"),
            "user_agent": mask_user_agent("user_agent"),
        }
    )
    flagged = masked.withColumn(
        "was_unmasked", null_as_false(col("ip_address") != col("stored_address"))
    )

    # Event rows are wide, so shuffle them only once, by slice, and co-partition the shopper lookup with them.
    join_keys = [SLICE_COLUMN, "customer_id"]
    event_counts = materialize(sliced.groupBy(*join_keys).count())
    masked_cols = mask_email("email").alias("email"), mask_name("first_name").alias(
        "first_name"
    )
    masked_shoppers = with_shopper(
        event_counts.select(join_keys).filter(all_not_null("customer_id")),
        shoppers,
        *masked_cols,
    )
    # A hash join preserves event order, and its build side has no more shoppers than the slice has events.
    lookup = masked_shoppers.repartitionById(num_slices, SLICE_COLUMN).hint(
        "shuffle_hash"
    )
    joined = deduplicate_in_slices(
        flagged.drop("stored_address"), num_slices, "date", event_counts
    ).join(lookup, join_keys, "left")
    return joined.select(*joined.drop(SLICE_COLUMN, "date").columns, "date")


def has_privacy_request(request_type: str) -> Column:
    """Return whether a shopper has made a privacy request of the given type."""
    return null_as_false(col("privacy_request") == request_type)


def anonymise_shoppers(shoppers: DataFrame) -> DataFrame:
    """Replace personal data with placeholders or nulls for shoppers who requested erasure."""
    placeholders = {
        "email": format_string("anonymized_%s@deleted.com", "customer_id"),
        "first_name": "Deleted",
        "last_name": "User",
    }
    return shoppers.withColumns(
        {
            name: when(has_privacy_request("erase"), placeholders.get(name)).otherwise(
                col(name)
            )
            for name in ERASED_COLUMNS
        }
    )


def anonymise_orders(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Set ``contact_email`` to null on the orders of shoppers who requested erasure."""
    flagged = with_shopper(
        orders, shoppers.filter(has_privacy_request("erase")), lit(True).alias("erased")
    )
    anonymised = flagged.withColumn(
        "contact_email", when(col("erased").isNull(), col("contact_email"))
    )
    return anonymised.select(orders.columns)


def erasure_log(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the orders that still contain a contact email for each shopper who requested erasure."""
    email_counts = orders.groupBy("customer_id").agg(
        count("contact_email").alias("orders_cleared")
    )
    return (
        shoppers.filter(has_privacy_request("erase"))
        .select("customer_id")
        .join(email_counts, "customer_id", "left")
        .fillna(0)
    )


def build_export_records(
    shoppers: DataFrame, orders: DataFrame, events: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build one JSON ``document`` per shopper who requested an export, along with the IDs of the exported rows.

    Rows are filtered to the requesters and serialised in parallel; only the resulting JSON fragments are aggregated.
    """
    requesters = shoppers.filter(has_privacy_request("export"))
    requester_ids = broadcast_if_small(requesters.select("customer_id"))
    sections = {
        "order": (orders, "order_id", "order_ids"),
        "payment": (
            events.filter(has_topic("payment")),
            "event_id",
            "payment_event_ids",
        ),
        "review": (reviews.drop("votes"), "review_id", "review_ids"),
    }
    records = requesters.select(
        "customer_id", "email", _as_json(shoppers).alias("customer")
    )
    json_parts = [lit('{"customer":'), col("customer")]
    for section, (df, id_col, _) in sections.items():
        requester_rows = df.join(requester_ids, "customer_id", "left_semi")
        entries = requester_rows.select(
            "customer_id", col(id_col).alias("id"), _as_json(df).alias("json")
        ).distinct()
        entry_arrays = entries.groupBy("customer_id").agg(
            sort_array(collect_list(struct("id", "json"))).alias(section)
        )
        records = records.join(entry_arrays, "customer_id", "left")
        json_parts += [
            lit(f',"{section}":['),
            concat_ws(",", col(section)["json"]),
            lit("]"),
        ]
    id_arrays = (
        coalesce(col(section)["id"], array()).alias(name)
        for section, (_, _, name) in sections.items()
    )
    return records.select(
        "customer_id",
        "email",
        *id_arrays,
        concat(*json_parts, lit("}")).alias("document"),
    )


def _as_json(df: DataFrame) -> Column:
    return to_json(struct(*df.columns), _EXPORT_OPTIONS)
