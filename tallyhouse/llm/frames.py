"""Shared DataFrame helpers and conventions for the corpus operators.

An operator reads only the specified columns, so other columns may have any name. Columns listed in ``carry`` pass
through to the result, unless an output column of the same name replaces them.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.types import StructType

from tallyhouse.session import new_shared_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

Batches = Iterator[pa.RecordBatch]


def sanitize_text(column_name: str) -> Column:
    """Cast a column to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def carried(carry: Sequence[str]) -> Column:
    """Pack the passthrough columns into a ``carried`` struct to avoid name collisions with intermediate columns."""
    return struct(*(col(f"`{name.replace('`', '``')}`") for name in carry)).alias(
        "carried"
    )


def unpack_carried_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Select the fields of ``carried``, followed by the output columns."""
    names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in output_columns
    ]
    return df.select(
        *(col("carried")[name].alias(name) for name in names), *output_columns
    )


def write_staging_table(df: DataFrame) -> DataFrame:
    """Write Parquet to a new shared path and read it back. Unlike a checkpoint, this allows column pruning."""
    spark = df.sparkSession
    path = new_shared_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    passthrough_columns: Sequence[str],
    added_schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` on batches of a few MB. The result has ``passthrough_columns``, then ``added_schema``."""
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, _BATCH_BYTES))
    return df.mapInArrow(
        func,
        StructType(
            [
                *(df.schema[name] for name in passthrough_columns),
                *StructType.fromDDL(added_schema),
            ]
        ),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even in lambdas, where Spark skips subexpression elimination."""
    return aggregate(array(), value, lambda acc, _: acc, body)
