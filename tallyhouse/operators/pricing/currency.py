"""Currency conversion at the exchange rate in effect when an order was created."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, try_element_at, when

from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, divide_half_up, whole
from tallyhouse.plans.rules import get_active_rules, with_rules

HOME_CURRENCY = "VND"


def with_exchange_rate(
    df: DataFrame, rules: DataFrame, currency_col: str, time_col: str = "created_at"
) -> DataFrame:
    """Add ``rate``, the home currency value of one unit of the row's currency, from the latest rule in effect."""
    newer_rules = (
        Window.partitionBy("code")
        .orderBy(desc("effective_from"), desc("rule_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A rule is permanently superseded once a newer open-ended rule starts. Expiring it then keeps rule arrays small.
    superseded_at = F.min(
        when(col("effective_to").isNull(), col("effective_from"))
    ).over(newer_rules)
    rates = get_active_rules(rules, "exchange").filter(col("rule_value").isNotNull())
    rates = rates.withColumn("effective_to", least("effective_to", superseded_at))
    fields = [col("effective_from").alias("since"), "rule_id", "rule_value"]
    matched = with_rules(df, rates, time_col, fields, code=currency_col)
    return matched.withColumn(
        "rate", try_element_at("rules", lit(-1))["rule_value"]
    ).drop("rules")


def to_home_currency(df: DataFrame, rules: DataFrame, output_col: str) -> DataFrame:
    """Add ``amount`` converted from ``currency`` to whole units of the home currency; null without a rate."""
    amount = col("amount")
    converted = when(col("currency") == HOME_CURRENCY, amount).otherwise(
        whole(amount * col("rate"))
    )
    return (
        with_exchange_rate(df, rules, "currency")
        .withColumn(output_col, converted.cast(MONEY_TOTAL_TYPE))
        .drop("rate")
    )


def to_buyer_currency(
    orders: DataFrame, rules: DataFrame, amount_col: str, output_col: str
) -> DataFrame:
    """Add a home currency amount converted to ``buyer_currency``, to two decimals; null without a positive rate."""
    with_rates = with_exchange_rate(
        orders, rules.filter(col("rule_value") > 0), "buyer_currency"
    )
    converted = divide_half_up(col(amount_col), col("rate"), 2)
    is_home_currency = col("buyer_currency") == HOME_CURRENCY
    return with_rates.withColumn(
        output_col,
        when(is_home_currency, col(amount_col))
        .otherwise(converted)
        .cast(MONEY_TOTAL_TYPE),
    ).drop("rate")
