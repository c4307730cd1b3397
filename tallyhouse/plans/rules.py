"""Match rows against a table of effective-dated business rules.

Rules are exploded to one row per calendar quarter they overlap, so finding those in effect is an equi-join on the
quarter. Small rule tables are broadcast to avoid shuffling the input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    quarter,
    sequence,
    sort_array,
    struct,
    when,
    year,
)

from tallyhouse.functions.columns import as_column
from tallyhouse.plans.frames import is_small

RulePredicate = Callable[[Column], Column]

MAX_BROADCAST_RULES = 10_000

# Timestamps outside this range are clamped to the first or last quarter, so any date is supported.
_FIRST_QUARTER = 2020 * 4 + 1
_LAST_QUARTER = 2034 * 4 + 4


def get_active_rules(rules_df: DataFrame, rule_type: str) -> DataFrame:
    """Return the active rules of the given type."""
    return rules_df.filter((col("rule_type") == rule_type) & col("is_active"))


def join_rules(
    df: DataFrame,
    rules_df: DataFrame,
    time_column: str,
    fields: Sequence[Column | str],
    predicate: RulePredicate | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join each row to every rule that is in effect at ``time_column`` and satisfies ``predicate``.

    The matched rule's ``fields`` are added as a struct named ``rule``.
    """
    quarterly_rules_df = _explode_quarters(rules_df).select(
        "_quarter", _entry(fields).alias("rule")
    )
    join_condition = (_quarter(col(time_column)) == col("_quarter")) & _rule_matches(
        col("rule"), time_column, predicate
    )
    return df.join(
        _broadcast_if_few_rules(quarterly_rules_df, rules_df), join_condition, how
    ).drop("_quarter")


def with_rules(
    df: DataFrame,
    rules_df: DataFrame,
    time_column: str,
    fields: Sequence[Column | str],
    predicate: RulePredicate | None = None,
    code: str | None = None,
) -> DataFrame:
    """Match rules like ``join_rules``, but return each row once with a ``rules`` array sorted by ``fields``.

    If ``code`` is set, only rules whose code equals the row's value in that column are considered.
    """
    keys = ["_quarter", col("code").alias("_code")] if code else ["_quarter"]
    quarterly_rules_df = (
        _explode_quarters(rules_df)
        .groupBy(*keys)
        .agg(sort_array(collect_list(_entry(fields))).alias("_filed"))
    )
    join_condition = _quarter(col(time_column)) == col("_quarter")
    if code:
        join_condition &= col(code) == col("_code")
    matching_rules = coalesce(
        F.filter("_filed", lambda rule: _rule_matches(rule, time_column, predicate)),
        array(),
    )
    return df.join(
        _broadcast_if_few_rules(quarterly_rules_df, rules_df), join_condition, "left"
    ).select(*df.columns, matching_rules.alias("rules"))


def highest_priority_first() -> Column:
    """Return a column that sorts rules by descending priority when placed first in ``fields``."""
    return (-col("priority").cast("long")).alias("precedence")


def in_force_at(rule: Column, time_column: str) -> Column:
    """Check whether the timestamp is in ``[effective_from, effective_to)``. A null ``effective_to`` is open-ended."""
    timestamp = col(time_column)
    effective_to = rule["effective_to"]
    return (rule["effective_from"] <= timestamp) & (
        effective_to.isNull() | (effective_to > timestamp)
    )


def matches_condition(
    rule: Column, condition_field: str, value: Column | str
) -> Column:
    """Check whether the rule's condition is null (a wildcard) or equals ``value``. Nulls match only the wildcard."""
    return rule[condition_field].isNull() | (rule[condition_field] == as_column(value))


def covers_type(rule: Column, product_type: Column | str) -> Column:
    """Check whether the rule applies to all product types or lists ``product_type``."""
    return rule["product_types"].isNull() | array_contains(
        rule["product_types"], as_column(product_type)
    )


def in_bounds(rule: Column, value: Column | str) -> Column:
    """Check whether ``value`` is within the rule's inclusive bounds. A null bound means no limit."""
    min_value = rule["min_value"]
    max_value = rule["max_value"]
    value = as_column(value)
    return (min_value.isNull() | (value >= min_value)) & (
        max_value.isNull() | (value <= max_value)
    )


def _entry(fields: Sequence[Column | str]) -> Column:
    return struct(*fields, "effective_from", "effective_to")


def _rule_matches(
    rule: Column, time_column: str, predicate: RulePredicate | None
) -> Column:
    return (
        in_force_at(rule, time_column)
        if predicate is None
        else in_force_at(rule, time_column) & predicate(rule)
    )


def _broadcast_if_few_rules(
    quarterly_rules_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    return (
        broadcast(quarterly_rules_df)
        if is_small(rules_df, MAX_BROADCAST_RULES)
        else quarterly_rules_df
    )


def _explode_quarters(rules_df: DataFrame) -> DataFrame:
    effective_from = col("effective_from")
    effective_to = col("effective_to")
    last_quarter = when(effective_to.isNull(), _LAST_QUARTER).otherwise(
        _quarter(effective_to)
    )
    valid_rules_df = rules_df.filter(
        effective_to.isNull() | (effective_to > effective_from)
    )
    return valid_rules_df.withColumn(
        "_quarter", explode(sequence(_quarter(effective_from), last_quarter))
    )


def _quarter(timestamp: Column) -> Column:
    quarter_index = year(timestamp) * 4 + quarter(timestamp)
    return least(greatest(quarter_index, lit(_FIRST_QUARTER)), lit(_LAST_QUARTER))
