"""Migration of legacy payment history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.functions.columns import first_match, all_not_null
from tallyhouse.functions.numbers import exact
from tallyhouse.functions.parsing import (
    is_missing_or_null,
    parse_json_strict,
    member,
    plain_amount,
)
from tallyhouse.plans.frames import with_columns_evaluated_once
from tallyhouse.sources.changes import image_field, get_snapshot_rows

AMOUNT_TOLERANCE = "0.01"
MASKED_DIGITS = "****"


def transform(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Parse each legacy payment's JSON details, mask its card digits and validate its amount against the order."""
    info = col("info")
    parsed = with_columns_evaluated_once(
        get_snapshot_rows(changes, "payment"),
        info=parse_json_strict(image_field("info")),
    ).select(
        "entity_id",
        image_field("txn_id").alias("txn_id"),
        image_field("order_number").alias("order_number"),
        plain_amount(member(info, "amount_ordered").cast("string")).alias("amount"),
        member(info, "order_currency_code").cast("string").alias("currency"),
        when(~is_missing_or_null(member(info, "card.last4")), MASKED_DIGITS).alias(
            "card_last4"
        ),
    )
    validation_status = first_match(
        {
            "orphan": ~all_not_null("order_id"),
            "unreadable": ~all_not_null("amount"),
            "mismatch": F.abs(col("amount") - col("total_amount"))
            > exact(AMOUNT_TOLERANCE),
        },
        "ok",
    )
    joined = parsed.join(
        orders.select("order_number", "order_id", "total_amount"),
        "order_number",
        "left",
    )
    return joined.select(
        "entity_id",
        "txn_id",
        "order_id",
        "amount",
        "currency",
        "card_last4",
        validation_status.alias("verdict"),
    )
