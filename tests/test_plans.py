"""Test scalable query patterns against plain Python reference implementations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, sha1, spark_partition_id, when

from tallyhouse.functions.times import HOUR, utc
from tallyhouse.plans import ordered
from tallyhouse.plans.chains import traverse_chains
from tallyhouse.plans.frames import prepare_skew_join_lookup, broadcast_if_small
from tallyhouse.plans.lookback import (
    with_rolling_count,
    sum_covering_intervals,
    asof_join_bounded,
    range_join,
)
from tallyhouse.plans.merging import (
    compare_tables,
    diff_membership,
    merge,
    resolve_conflicts,
)
from tallyhouse.plans.paging import SortKey, get_page_after, get_page_by_number
from tallyhouse.plans.rules import with_rules
from tallyhouse.session import configure_session
from tests.builders import at, make_df, collect_by_key, collect_rows
from tests.comparison import sorted_rows


@pytest.fixture(params=["whole keys", "split keys"])
def either_way(request):
    if request.param == "split keys":
        request.getfixturevalue("tiny_keys_are_hot")


def make_random_rows(count: int, seed: int) -> list[tuple]:
    """Generate (id, key, time, value) rows with a hot key, a null key and duplicate times."""
    rng = random.Random(seed)
    keys = [0, 0, 0, None, *range(1, 4)]
    return [
        (row_id, rng.choice(keys), rng.randrange(40), rng.randrange(-9, 30))
        for row_id in range(count)
    ]


@pytest.mark.usefixtures("either_way")
def test_scan_matches_reference(spark):
    rows = [
        (row_id, key, time, value if value % 4 else None)
        for row_id, key, time, value in make_random_rows(300, 1)
    ]
    measures = {
        "sum": ordered.running_sum("value"),
        "number": ordered.running_count(),
        "best_before": ordered.running_max("value", inclusive=False),
        "before": ordered.previous("value"),
        "next_id": ordered.next_value("id"),
        "total": ordered.key_total("value"),
    }
    df = spark.createDataFrame(rows, "id int, key int, time int, value int")
    expected = {}
    for key in {row[1] for row in rows}:
        _, ids, values = zip(
            *sorted(
                (time, row_id, value)
                for row_id, row_key, time, value in rows
                if row_key == key
            )
        )
        sums = list(accumulate(value or 0 for value in values))
        for index, row_id in enumerate(ids):
            preceding = [value for value in values[:index] if value is not None] or [
                None
            ]
            expected[row_id] = (
                sums[index],
                index + 1,
                max(preceding),
                preceding[-1],
                [*ids, None][index + 1],
                sums[-1],
            )
    assert (
        collect_by_key(
            ordered.scan(df, ["key"], ["time", "id"], **measures), "id", *measures
        )
        == expected
    )


def test_scan_splits_hot_key_across_partitions(spark):
    df = spark.range(1_200_000).withColumn(
        "key", when(col("id") >= 600_000, col("id")).otherwise(0)
    )
    # Without a payload, the partitions are small enough that Spark coalesces them again.
    df = df.withColumn("payload", sha1(col("id").cast("string")))
    scanned = ordered.scan(df, ["key"], ["id"], n=ordered.running_count())
    by_partition = (
        scanned.withColumn("task", spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
    )
    mismatch_count = count_if(col("n") != col("id") + 1)
    partition_stats = by_partition.agg(
        F.count("*").alias("rows"), mismatch_count.alias("wrong"), F.max("payload")
    ).collect()
    assert sum(stats.rows for stats in partition_stats) == 600_000
    assert max(stats.rows for stats in partition_stats) < 300_000
    assert not any(stats.wrong for stats in partition_stats)


@pytest.mark.usefixtures("either_way")
def test_asof_join_bounded_matches_reference(spark):
    probes = make_random_rows(150, 3)
    history = make_random_rows(200, 4)
    joined = asof_join_bounded(
        spark.createDataFrame(
            probes, "probe int, key int, time int, bound int"
        ).withColumn("id", lit(999)),
        spark.createDataFrame(
            history, "id int, key int, time int, bound int"
        ).withColumn("answer", col("id")),
        ["key"],
        ["time", "id"],
        "bound",
        "answer",
    )
    expected = {}
    for probe_id, key, time, bound in probes:
        candidates = [
            (t, row_id)
            for row_id, k, t, b in history
            if k == key and t <= time and b <= bound
        ]
        expected[probe_id] = max(candidates)[1] if candidates else None
    assert collect_by_key(joined, "probe", "answer") == expected


@pytest.mark.usefixtures("either_way")
def test_range_join_and_interval_sums_match_reference(spark):
    points = [
        (row_id, key or 0, time) for row_id, key, time, _ in make_random_rows(900, 5)
    ]
    intervals = [
        (row_id, key or 0, time, time + abs(value))
        for row_id, key, time, value in make_random_rows(40, 6)
    ]
    points_df = spark.createDataFrame(points, "point int, key int, at int")
    intervals_df = spark.createDataFrame(
        intervals, "span int, key int, starts int, ends int"
    )
    expected_pairs = [
        (point, interval)
        for point, key, time in points
        for interval, k, start, end in intervals
        if k == key and start <= time < end
    ]
    joined = range_join(points_df, intervals_df, ["key"], "at")
    assert (
        sorted(map(tuple, joined.select("point", "span").collect())) == expected_pairs
    )
    sums = collect_by_key(
        sum_covering_intervals(points_df, intervals_df, ["key"], "at", ["span"]),
        "point",
        "span",
    )
    assert sums == {
        point: sum(
            interval
            for matched_point, interval in expected_pairs
            if matched_point == point
        )
        for point, _, _ in points
    }


def test_rolling_count_includes_window_boundary_and_preceding_ties(spark):
    times = [at(), at(), at(hours=1), at(hours=1, microseconds=1)]
    df = spark.createDataFrame(
        [(row_id, 1, time) for row_id, time in enumerate(times)],
        "id int, key int, time timestamp",
    )
    assert collect_by_key(
        with_rolling_count(df, ["key"], "time", "id", HOUR, "n"), "id", "n"
    ) == {0: 0, 1: 1, 2: 2, 3: 1}


def test_traverse_chains_handles_deep_chains_cycles_and_missing_parents(spark):
    parents = {node: node + 1 for node in range(150)} | {
        150: None,
        200: 201,
        201: 202,
        202: 201,
        300: 999,
        400: 400,
    }
    edges = spark.createDataFrame(parents.items(), "node int, up int")
    chains = collect_by_key(traverse_chains(edges, [], "node", "up"), "node", "chain")
    assert chains[0] == list(range(151))
    assert [chains[node] for node in (200, 202, 300, 400)] == [
        [200, 201, 202],
        [202, 201],
        [300],
        [400],
    ]


def test_rules_apply_over_half_open_effective_range_in_any_year(spark):
    rules = make_df(
        "commerce_rules",
        [
            {"effective_from": utc(1999, 1, 1), "effective_to": utc(2001, 1, 1)},
            {"effective_from": utc(2000, 1, 1)},
            {"effective_from": utc(2050, 1, 1), "effective_to": utc(9999, 1, 1)},
            {"effective_from": utc(2026, 1, 1), "effective_to": utc(2024, 1, 1)},
        ],
    )
    years = (1990, 2000, 2001, 2025, 2050)
    df = spark.createDataFrame(
        [(year, utc(year, 1, 1)) for year in years], "year int, at timestamp"
    )
    matched = with_rules(df, rules, "at", ["rule_id"]).select("year", "rules.rule_id")
    assert collect_by_key(matched, "year", "rule_id") == {
        1990: [],
        2000: [1, 2],
        2001: [2],
        2025: [2],
        2050: [2, 3],
    }


def test_aggregate_self_join_uses_skew_join(spark):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(90_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    joined = df.join(prepare_skew_join_lookup(df.groupBy("key").count()), "key")
    assert len(joined.collect()) == 90_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_broadcast_if_small_respects_row_limit(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, limit=9) is df
    assert broadcast_if_small(df, limit=10) is not df


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, {1: "old", 2: "old", 3: "old", 4: "new"}),
        ({"update": ["value"]}, {1: None, 2: "stale", 3: "old", 4: "new"}),
        (
            {"update": ["value"], "newer": "version", "insert": False},
            {1: None, 2: "old", 3: "old"},
        ),
    ],
)
def test_merge_modes(spark, options, expected):
    schema = "id int, version int, value string"
    target = spark.createDataFrame(
        [(1, 5, "old"), (2, 5, "old"), (3, 5, "old")], schema
    )
    changes = spark.createDataFrame(
        [(1, 6, None), (2, 5, "stale"), (4, 1, "new")], schema
    )
    assert (
        collect_by_key(merge(target, changes, ["id"], **options), "id", "value")
        == expected
    )


@pytest.mark.parametrize(("newer", "second"), [(None, "ours"), ("version", "theirs")])
def test_resolve_conflicts_prefers_ours_or_newer_version_and_sums_counters(
    spark, newer, second
):
    schema = "id int, version int, value string, views int"
    ours = spark.createDataFrame([(1, 5, "ours", 1), (2, 5, "ours", 1)], schema)
    theirs = spark.createDataFrame(
        [(1, 5, "theirs", 2), (2, 6, "theirs", None), (3, 1, "theirs", 4)], schema
    )
    resolved = resolve_conflicts(ours, theirs, ["id"], newer, counters=["views"])
    assert collect_by_key(resolved, "id", "value", "views") == {
        1: ("ours", 3),
        2: (second, 1),
        3: ("theirs", 4),
    }


def test_table_comparison_handles_duplicates_and_nulls(spark):
    before = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "value string")
    after = spark.createDataFrame([("a",), (None,), ("c",)], "value string")
    assert sorted_rows(compare_tables(before, after)) == [
        ("a", 2, 1),
        ("b", 1, 0),
        ("c", 0, 1),
    ]
    movements = collect_by_key(diff_membership(before, after), "value", "movement")
    assert movements == {"a": "stayed", None: "stayed", "b": "left", "c": "entered"}


@pytest.mark.parametrize("descending", [False, True])
def test_offset_and_keyset_pagination_match(spark, descending):
    df = spark.createDataFrame(
        [(row_id, [None, "red", "blue"][row_id % 3]) for row_id in range(11)],
        "id int, color string",
    )
    sort_keys = [SortKey("color", descending), SortKey("id")]
    last_row = None
    seen_ids = []
    for page in range(1, 5):
        page_rows = collect_rows(get_page_after(df, sort_keys, 3, last_row))
        assert page_rows == collect_rows(get_page_by_number(df, sort_keys, 3, page))
        last_row = page_rows[-1]
        seen_ids = seen_ids + [row["id"] for row in page_rows]
    assert sorted(seen_ids) == list(range(11))
