"""Tests for readers, feed parsers and output tables."""

import re
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from tallyhouse.plans.frames import MAX_BROADCAST_ROWS
from tallyhouse.sources.feeds import CATALOG, parse_csv
from tallyhouse.sources.shop import read_table
from tests.builders import make_df, collect_by_key
from tests.comparison import assert_tables_equal, get_formatted_plan, sorted_rows

SCHEMA = "day string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_tables_are_read_with_their_declared_schema(spark, rows, tmp_path, file_format):
    expected = rows(("007", 1), ("x", None))
    expected.write.save(str(tmp_path / "table"), file_format)
    assert_tables_equal(
        read_table(spark, str(tmp_path / "table"), SCHEMA, file_format), expected
    )


def test_jdbc_read_requires_partition_column(spark):
    with pytest.raises(ValueError, match="partitionColumn"):
        read_table(
            spark, "jdbc:postgresql://db.invalid/shop", SCHEMA, "jdbc", dbtable="orders"
        )


@pytest.mark.usefixtures("spark")
def test_parse_csv_handles_quoted_fields():
    bodies = [
        ' A , "x, ""y"" " ,,1.5',
        CATALOG.header,
        'B,"cut off,b,1',
        'C,15" pan,b,1',
        "D,n,b,1,",
        None,
        "E,n,b,x",
    ]
    parsed = parse_csv(
        make_df("landing_records", [{"body": body} for body in bodies], feed="catalog"),
        CATALOG,
    )
    assert collect_by_key(
        parsed, "record_id", "sku", "name", "amount", "splits", "well_formed"
    ) == {
        1: ("A", 'x, "y"', Decimal("1.50"), True, True),
        3: (None, None, None, False, False),
        4: ("C", '15" pan', Decimal(1), True, True),
        5: (None, None, None, False, False),
        6: (None, None, None, False, False),
        7: ("E", "n", None, True, False),
    }


def test_reads_are_snapshot_isolated_and_exclude_failed_writes(store, rows):
    table = store.table("t")
    table.replace(rows(("a", 1)))
    old_snapshot = table.read()
    with pytest.raises(PySparkException):
        table.replace(
            rows(("b", 2)).withColumn("value", raise_error("stopped").cast("int"))
        )
    assert sorted_rows(table.read()) == [("a", 1)]
    table.replace(table.read().withColumn("value", col("value") + 1))
    assert (sorted_rows(old_snapshot), sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert len(table.obsolete_folders()) == 2
    assert not set(table.obsolete_folders()) & set(table.current_folders())


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_partitions_are_replaced_and_emptied_independently(store, rows, file_format):
    table = store.table("t", partition_by=["day"], file_format=file_format)
    table.replace_partitions(rows())
    assert sorted_rows(table.read()) == []
    table.replace_partitions(rows(("a", 1), ("b", 1), ("b", 2), ("c", 1)))
    table.replace_partitions(rows(("b", 3)), emptied=["b", "c"])
    table.append(rows(("a", 4)))
    assert sorted_rows(store.open("t").read()) == [("a", 1), ("a", 4), ("b", 3)]
    obsolete = [
        re.sub(r".*commit=0*|-\w+", "", folder) for folder in table.obsolete_folders()
    ]
    assert obsolete == ["1", "2/day=b", "2/day=c"]


def test_csv_partition_is_written_as_single_file_with_header(store, rows):
    table = store.table("t", partition_by=["day"], file_format="csv")
    table.replace(rows(*((day, value) for day in "ab" for value in range(50))))
    files = list(Path(table.current_folders()[0]).glob("*/*.csv"))
    assert [file.read_text().splitlines()[0] for file in files] == ["value", "value"]


def test_retried_append_is_idempotent(store, rows):
    table = store.table("t")
    for token in ("first", "second", "second"):
        table.append(rows((token, 1)), token)
    assert sorted_rows(table.read()) == [("first", 1), ("second", 1)]
    assert sorted_rows(table.read_written("first")) == [("first", 1)]


def test_compaction_limits_folder_count_and_keeps_retries_idempotent(spark, store):
    table = store.table("t", merge_every=3, lookup_by="id")
    for batch_id in range(28):
        for attempted_id in (batch_id, batch_id, max(batch_id - 2, 0)):
            table.append(
                spark.range(attempted_id, attempted_id + 1, 1, 1),
                f"batch {attempted_id}",
            )
    assert sorted_rows(table.read()) == sorted_rows(spark.range(28))
    assert len(table.current_folders()) == 2
    assert sorted_rows(table.read_written("batch 27")) == [(27,)]


@pytest.mark.parametrize(
    ("wanted", "pushed"), [(2, "In(value"), (300, "LessThanOrEqual(value,299)")]
)
def test_lookup_is_null_safe_and_uses_predicate_pushdown(store, rows, wanted, pushed):
    table = store.table("t", lookup_by="value")
    table.append(rows(("a", 1), ("b", 1), (None, 1), ("a", None), ("a", 500)))
    matches = table.read_matching(
        rows((None, 1), ("a", None), *(("a", value) for value in range(wanted)))
    )
    assert sorted_rows(matches) == [(None, 1), ("a", 1), ("a", None)]
    assert pushed in get_formatted_plan(matches)


def test_working_copy_merges_source_changes_per_field(spark, store):
    def sync_working_copy(*source_rows):
        return store.working_copy(
            "t",
            spark.createDataFrame(list(source_rows), "id int, a string, b string"),
            "id",
        )

    edited = sync_working_copy((1, "a", "b"), (2, "a", "b"), (3, "a", "b")).withColumn(
        "a", lit("ours")
    )
    store.table("t").replace(
        edited.unionByName(edited.filter("id = 1").withColumn("id", lit(9)))
    )
    for _ in range(2):
        synced = sync_working_copy((1, "a", "new"), (2, None, "b"), (4, "a", "b"))
        assert sorted_rows(synced) == [
            (1, "ours", "new"),
            (2, None, "b"),
            (4, "a", "b"),
            (9, "ours", "b"),
        ]


def test_keyed_table_keeps_highest_version_after_compaction(store, rows):
    table = store.keyed_table("t", ["day"], version=["value"], merge_every=2)
    for change in [("a", 5), ("a", 3), ("b", 1), ("c", 1), ("a", 4), ("b", 2)]:
        table.upsert(rows(change))
    assert sorted_rows(store.open("t").read()) == [("a", 5), ("b", 2), ("c", 1)]
    assert len(table.current_folders()) == 3


def test_keyed_table_handles_upserts_above_broadcast_limit(spark, store):
    table = store.keyed_table("t", ["id"])
    for value in (1, 2):
        table.upsert(
            spark.range(MAX_BROADCAST_ROWS + 1).withColumn("value", lit(value))
        )
    assert sorted_rows(table.read().groupBy("value").count()) == [
        (2, MAX_BROADCAST_ROWS + 1)
    ]
