"""Validate raw event envelopes and convert them to fact rows with PII masked."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    lit,
    map_filter,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    sha2,
    size,
    struct,
    to_date,
    transform,
    when,
)

from tallyhouse.functions.columns import (
    all_of,
    any_of,
    first_match,
    null_as_false,
    lookup,
)
from tallyhouse.functions.masking import mask_email, mask_ip, mask_user_agent
from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.functions.parsing import (
    instant,
    is_missing_or_null,
    is_object,
    is_string,
    json_integer,
    json_number,
    json_string,
    parse_json_strict,
    member,
)
from tallyhouse.plans.frames import with_columns_evaluated_once

# Data contract for the events that upstream services publish.
MAX_BODY_BYTES = 1_048_576
MAX_AMOUNT = 10**12
MAX_ITEM_QUANTITY = 9_999
DEFAULT_VERSION = "v1"
ENVELOPE_STRING_FIELDS = (
    "id",
    "source",
    "type",
    "specversion",
    "version",
    "time",
    "traceparent",
)
DATA_STRING_FIELDS = (
    "page_url",
    "sku",
    "email",
    "order_number",
    "status",
    "customer_ref",
    "cart_id",
    "ip_address",
    "user_agent",
    "currency",
)
REQUIRED_DATA_FIELDS = {
    "page.viewed": ("page_url",),
    "product.viewed": ("sku",),
    "customer.registered": ("email",),
    "payment.processed": ("order_number", "amount"),
    "order.created": ("order_number", "amount", "status"),
}
ORDER_STATUSES = (
    "PENDING",
    "CONFIRMED",
    "PROCESSING",
    "SHIPPED",
    "DELIVERED",
    "CANCELLED",
)


def parse_envelopes(
    records_df: DataFrame, type_aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse and validate each record's ``body``. Supports batch and streaming input.

    For invalid records, ``reason`` names the first failed check. Valid records get an ``event_key`` (the envelope ID,
    falling back to a hash of the body) and an ``event`` struct with PII already masked. ``type_aliases`` maps
    deprecated event type names to current ones.
    """
    is_too_large = null_as_false(octet_length("body") > MAX_BODY_BYTES)
    envelope = col("_envelope")
    data = col("_data")
    parsed_df = with_columns_evaluated_once(
        records_df, _json=parse_json_strict(when(~is_too_large, col("body")))
    )
    parsed_df = with_columns_evaluated_once(
        parsed_df,
        _envelope=_extract_members(col("_json"), ENVELOPE_STRING_FIELDS),
        _data=_extract_members(
            member(col("_json"), "data"), (*DATA_STRING_FIELDS, "amount", "items")
        ),
    )
    raw_type = envelope["type"].cast("string")
    parsed_df = with_columns_evaluated_once(
        parsed_df,
        _type=lookup(raw_type, type_aliases or {}, raw_type),
        _time=instant(envelope["time"].cast("string")),
        _amount=_amount(data["amount"]),
        _items=transform(data["items"].try_cast("array<variant>"), _parse_item),
    )
    is_valid_envelope = (
        _all_strings_or_absent(envelope, ENVELOPE_STRING_FIELDS)
        & col("_type").isNotNull()
        & col("_time").isNotNull()
    )
    reason = first_match(
        {
            "too_large": is_too_large,
            "malformed": ~is_object(col("_json")),
            "bad_envelope": ~is_valid_envelope | data.isNull(),
            "unknown_type": ~col("_type").isin(*REQUIRED_DATA_FIELDS),
            "bad_data": ~_is_valid_data(data),
        }
    )
    is_valid = col("reason").isNull()
    event_key = coalesce(
        nullif(envelope["id"].cast("string"), lit("")), sha2("body", 256)
    )
    return with_columns_evaluated_once(parsed_df, reason=reason).select(
        *records_df.columns,
        "reason",
        when(is_valid, event_key).alias("event_key"),
        when(is_valid, _masked_event(envelope, data)).alias("event"),
    )


def to_facts(events_df: DataFrame) -> DataFrame:
    """Build one fact row per valid event (``item_number`` 0) and one per ``order.created`` item, numbered from 1."""
    event_fact = struct(
        "event.sku", lit(None).cast("int").alias("quantity"), "event.amount"
    )
    item_facts = transform(
        when(col("event.event_type") == "order.created", col("event.items")),
        lambda item: struct(
            item["sku"].alias("sku"),
            item["quantity"].alias("quantity"),
            (item["price"] * item["quantity"]).cast(MONEY_TYPE).alias("amount"),
        ),
    )
    exploded_facts = posexplode(
        concat(array(event_fact), coalesce(item_facts, array()))
    ).alias("item_number", "part")
    shared_fields = col("event").dropFields("sku", "amount", "items").alias("shared")
    facts_df = events_df.select("event_key", "record_id", shared_fields, exploded_facts)
    facts_df = facts_df.select(
        "event_key", "record_id", "item_number", "shared.*", "part.*"
    )
    return facts_df.withColumn("event_date", to_date("event_time"))


def _extract_members(value: Column, field_names: tuple[str, ...]) -> Column:
    """Extract the named fields of a JSON object into a struct. Returns null if the value is not an object."""
    return value.try_cast(
        f"struct<{', '.join(f'`{name}` variant' for name in field_names)}>"
    )


def _all_strings_or_absent(fields: Column, field_names: tuple[str, ...]) -> Column:
    return all_of(
        is_missing_or_null(fields[name]) | is_string(fields[name])
        for name in field_names
    )


def _amount(value: Column) -> Column:
    number = json_number(value)
    # Check the sign on the double, since a tiny negative number rounds to 0 as a decimal.
    return when(
        (value.try_cast("double") >= 0) & (number <= MAX_AMOUNT),
        F.round(number, 2).cast(MONEY_TYPE),
    )


def _parse_item(item: Column) -> Column:
    quantity = json_integer(member(item, "quantity"))
    return struct(
        json_string(member(item, "sku")).alias("sku"),
        when(quantity.between(1, MAX_ITEM_QUANTITY), quantity.cast("int")).alias(
            "quantity"
        ),
        _amount(member(item, "price")).alias("price"),
    )


def _is_valid_data(data: Column) -> Column:
    def is_valid_item(item: Column) -> Column:
        return all_of(item[name].isNotNull() for name in ("sku", "quantity", "price"))

    def is_unknown_field(key: Column, value: Column) -> Column:
        return ~key.isin(*DATA_STRING_FIELDS, "amount", "items") & ~is_missing_or_null(
            value
        )

    has_required_fields = any_of(
        (col("_type") == event_type)
        & all_of(~is_missing_or_null(data[name]) for name in field_names)
        for event_type, field_names in REQUIRED_DATA_FIELDS.items()
    )
    field_checks = {
        "amount": col("_amount").isNotNull(),
        "currency": data["currency"].cast("string").rlike(r"\A[A-Z]{3}\z"),
        "status": data["status"].cast("string").isin(*ORDER_STATUSES),
        "items": forall("_items", is_valid_item),
    }
    unknown_fields = map_filter(
        member(col("_json"), "data").try_cast("map<string,variant>"), is_unknown_field
    )
    return null_as_false(
        has_required_fields
        & _all_strings_or_absent(data, DATA_STRING_FIELDS)
        & all_of(
            is_missing_or_null(data[name]) | check
            for name, check in field_checks.items()
        )
        & (size(unknown_fields) == 0)
    )


def _masked_event(envelope: Column, data: Column) -> Column:
    mask_functions = {
        "email": mask_email,
        "ip_address": mask_ip,
        "user_agent": mask_user_agent,
    }
    string_fields = {name: data[name].cast("string") for name in DATA_STRING_FIELDS}
    trace_id = regexp_extract(
        envelope["traceparent"].cast("string"), r"\A[^-]*-([0-9a-f]{32})(?:-|\z)", 1
    )
    return struct(
        envelope["source"].cast("string").alias("source"),
        col("_type").alias("event_type"),
        col("_time").alias("event_time"),
        coalesce(envelope["version"].cast("string"), lit(DEFAULT_VERSION)).alias(
            "schema_version"
        ),
        nullif(trace_id, lit("")).alias("trace_id"),
        *(
            (mask_functions[name](value) if name in mask_functions else value).alias(
                name
            )
            for name, value in string_fields.items()
        ),
        col("_amount").alias("amount"),
        col("_items").alias("items"),
    )
