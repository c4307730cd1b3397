"""Price history resolved from overlapping effective-dated prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, least, struct

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE
from tallyhouse.operators.pricing.prices import with_effective_price
from tallyhouse.plans.ordered import next_value, previous, scan

PRICE_SCOPE_KEYS = ["product_id", "sku", "warehouse_id", "currency"]


def build_price_intervals(prices: DataFrame) -> DataFrame:
    """Build constant-price validity intervals per price scope, with the change from the previous interval.

    A scope's price can change only at an ``effective_from`` or ``effective_to`` boundary. The effective price is
    resolved at each boundary, and each interval runs from one price change to the next.
    """
    active_prices = prices.filter("is_active").withColumn(
        "price", struct("price_id", least("base_price", "sale_price").alias("amount"))
    )
    boundaries = active_prices.select(
        *PRICE_SCOPE_KEYS,
        explode(array("effective_from", "effective_to")).alias("moment"),
    )
    effective_prices = with_effective_price(
        boundaries.filter(all_not_null("moment")).distinct(),
        active_prices,
        PRICE_SCOPE_KEYS,
    )
    amount = col("amount")
    timeline = scan(
        effective_prices.select(*PRICE_SCOPE_KEYS, "moment", "price.*"),
        PRICE_SCOPE_KEYS,
        ["moment"],
        before=previous(struct(amount)),
    )
    changes = timeline.filter(~amount.eqNullSafe(col("before.amount"))).drop("before")
    intervals = scan(
        changes,
        PRICE_SCOPE_KEYS,
        ["moment"],
        valid_to=next_value("moment"),
        previous_price=previous(amount),
    )
    return intervals.filter(all_not_null("amount")).select(
        *PRICE_SCOPE_KEYS,
        col("moment").alias("valid_from"),
        "valid_to",
        "price_id",
        amount.alias("price"),
        "previous_price",
        (amount - col("previous_price")).cast(MONEY_TOTAL_TYPE).alias("change"),
    )
