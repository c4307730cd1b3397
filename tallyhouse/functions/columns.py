"""Small general-purpose column helpers."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    conv,
    inline,
    lit,
    sha2,
    struct,
    substring,
    when,
)

UNKNOWN = "unknown"
ALL = "all"


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return col(value) if isinstance(value, str) else value


def null_as_false(condition: Column | str) -> Column:
    """Coalesce a nullable condition to false."""
    return coalesce(condition, lit(False))


def or_unknown(value: Column | str) -> Column:
    """Cast a value to a string label for reporting, replacing null with ``UNKNOWN``."""
    return coalesce(as_column(value).cast("string"), lit(UNKNOWN))


def first_match(cases: Mapping[object, Column], default: object = None) -> Column:
    """Return the first label whose condition is true, or ``default`` if none is."""
    (label, condition), *rest = cases.items()
    case_expr = when(condition, lit(label))
    for label, condition in rest:
        case_expr = case_expr.when(condition, lit(label))
    return case_expr.otherwise(default)


def lookup(
    value: Column | str, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up a value in a small constant mapping, falling back to ``default``."""
    case_expr = when(lit(False), None)
    for key, mapped_value in mapping.items():
        case_expr = case_expr.when(as_column(value) == key, lit(mapped_value))
    return case_expr.otherwise(lit(default))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with OR."""
    return reduce(operator.or_, conditions, lit(False))


def sum_flag_weights(weights: Mapping[str, int]) -> Column:
    """Sum the weights of the named boolean columns that are true."""
    return reduce(
        operator.add,
        (when(col(name), weight).otherwise(0) for name, weight in weights.items()),
    )


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Explode each input row into one row per mapping of column names to expressions or literals."""
    return inline(
        array(
            *(
                struct(*(lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    """Hash the keys uniformly into ``[0, num_buckets)``. The result is reproducible in any engine with SHA-256."""
    digest = sha2(concat_ws(":", *(as_column(key).cast("string") for key in keys)), 256)
    return (conv(substring(digest, 1, 8), 16, 10).cast("long") % num_buckets).cast(
        "int"
    )


def all_not_null(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return all_of(col(name).isNotNull() for name in names)
