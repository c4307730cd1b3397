"""Tax calculation for order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, transform, when

from tallyhouse.functions.columns import all_of, lookup
from tallyhouse.functions.numbers import divide_half_up, sum_amounts, whole
from tallyhouse.plans.frames import with_columns_evaluated_once
from tallyhouse.plans.rules import (
    get_active_rules,
    matches_condition,
    covers_type,
    with_rules,
)

EXCLUSIVE = "exclusive"
INCLUSIVE = "inclusive"
COMPOUND = "compound"
_JURISDICTION_FIELDS = ("country", "province", "postcode")


def with_taxes(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``taxes`` array with one entry per tax rule that applies to the line's ``base`` amount.

    ``lines`` requires ``created_at``, ``ship_to``, ``product_type`` and ``customer_group``. Exclusive taxes are added to
    the base, inclusive taxes are part of it, and compound taxes are charged on the base plus exclusive taxes.
    """
    base = col("base")

    def matches_line(rule: Column) -> Column:
        in_jurisdiction = all_of(
            matches_condition(rule, name, col("ship_to")[name])
            for name in _JURISDICTION_FIELDS
        )
        return (
            in_jurisdiction
            & covers_type(rule, "product_type")
            & matches_condition(rule, "customer_group", "customer_group")
        )

    def build_tax_entry(rule: Column) -> Column:
        rate = rule["rule_value"]
        tax_by_operation = {
            EXCLUSIVE: whole(base * rate),
            INCLUSIVE: divide_half_up(base * rate, 1 + rate),
            COMPOUND: whole((base + col("_exclusive")) * rate),
        }
        rule_cols = (
            rule[name].alias(name)
            for name in ("country", "province", "code", "operation")
        )
        return struct(
            *rule_cols,
            rate.alias("tax_rate"),
            lookup(rule["operation"], tax_by_operation).alias("tax")
        )

    def compute_exclusive_tax(rule: Column) -> Column:
        return when(rule["operation"] == EXCLUSIVE, whole(base * rule["rule_value"]))

    is_valid_rule = col("operation").isin(EXCLUSIVE, INCLUSIVE, COMPOUND) & (
        col("rule_value") >= 0
    )
    fields = [
        "rule_id",
        "code",
        "operation",
        "rule_value",
        *_JURISDICTION_FIELDS,
        "product_types",
        "customer_group",
    ]
    lines_with_rules = with_rules(
        lines,
        get_active_rules(rules, "tax").filter(is_valid_rule),
        "created_at",
        fields,
        matches_line,
    )
    lines_with_rules = lines_with_rules.withColumn(
        "_exclusive", sum_amounts(transform("rules", compute_exclusive_tax))
    )
    return with_columns_evaluated_once(
        lines_with_rules, taxes=transform("rules", build_tax_entry)
    ).drop("rules", "_exclusive")
