"""Helpers for building small input tables. All people, addresses and payments in the tests are fictional."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.times import utc
from tallyhouse.sources.schemas import SCHEMAS

START = utc(2025, 6, 2)


def at(**offset: float) -> datetime:
    """Return a timestamp offset from ``START``, a fixed Monday."""
    return START + timedelta(**offset)


def make_arrow_table(name: str, rows: Iterable[dict], **defaults: object) -> pa.Table:
    """Build an Arrow table with its declared schema. By default, ids count up from 1 and other columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    filled_rows = [
        {schema.names[0]: row_id, **defaults, **row}
        for row_id, row in enumerate(rows, 1)
    ]
    typed_rows = [
        row
        | {
            key: Decimal(str(row[key]))
            for key in decimal_columns
            if row.get(key) is not None
        }
        for row in filled_rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_df(name: str, rows: Iterable[dict] = (), **defaults: object) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(name, rows, **defaults)
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, *value_columns: str) -> dict:
    """Collect a DataFrame as a dict from a unique key to a single value, or to a tuple for multiple value columns."""
    rows = collect_rows(df)
    mapping = {
        row[key]: (
            tuple(row[name] for name in value_columns)
            if len(value_columns) > 1
            else row[value_columns[0]]
        )
        for row in rows
    }
    assert len(mapping) == len(rows), f"{key} is not unique"
    return mapping
