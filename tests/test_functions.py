"""Tests for column helpers, using the standard library as a reference."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit, struct

from tallyhouse.functions import parsing, text
from tallyhouse.functions.geo import distance_km
from tallyhouse.functions.numbers import ceil_div, divide_half_up, floor_div, percent_of
from tallyhouse.functions.times import HOUR, utc
from tests.builders import collect_by_key


def applied(spark, column_fn, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return collect_by_key(
        df.withColumn("result", column_fn(col("value"))), "value", "result"
    )


@pytest.mark.parametrize("places", [0, 2])
def test_division_avoids_double_rounding(spark, places):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randrange(-9999, 9999)) / 100, Decimal(rng.randrange(-40, 40)))
        for _ in range(500)
    ]
    pairs.append((Decimal("499999999999.99"), Decimal(10**12)))
    df = spark.createDataFrame(pairs, "a decimal(28,2), b decimal(28,2)")
    for a, b, quotient in df.withColumn(
        "quotient", divide_half_up(col("a"), col("b"), places)
    ).collect():
        assert quotient == (
            (a / b).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP) if b else None
        )


def test_integer_division_and_percentages(spark):
    for number, floor, ceiling in (
        spark.range(-7, 8).select("id", floor_div("id", 3), ceil_div("id", 3)).collect()
    ):
        assert (floor, ceiling) == (number // 3, -(-number // 3))
    just_under_half = (Decimal("0.01"), Decimal("4999.9999"))
    df = spark.createDataFrame(
        [just_under_half], "amount decimal(28,2), percent decimal(18,4)"
    )
    assert df.select(percent_of(col("amount"), col("percent"))).first()[0] == 0


def test_search_words_ignore_case_accents_and_unicode_form(spark):
    expected = {
        "ĐỒNG hồ, 2-pack": ["dong", "ho", "2", "pack"],
        "e\u0301t_ét": ["et", "et"],
        "!": [],
        None: None,
    }
    assert applied(spark, text.search_words, expected) == expected


def test_typed_phrase_preserves_accents(spark):
    expected = {"\u00a0E\u0301te\u0301 \t x\n": "été x", "": "", None: None}
    assert applied(spark, text.typed_phrase, expected) == expected


def test_prefixes_count_code_points(spark):
    expected = {"a": None, "a𝒷cd": ["a𝒷", "a𝒷c"], None: None}
    assert (
        applied(spark, lambda value: text.prefixes(value, 2, 3), expected) == expected
    )


@pytest.mark.parametrize(
    ("reader", "good", "bad"),
    [
        (
            parsing.plain_amount,
            {"-1.5": Decimal("-1.50")},
            ["1.", "1.234", "1e3", "+1", "1\n", "1" * 16, ""],
        ),
        (
            parsing.plain_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-01", "0000-00-00", "2025"],
        ),
        (
            parsing.instant,
            {"2025-01-01T08:00:00.0+07:00": utc(2025, 1, 1) + HOUR},
            [
                "2025-01-01T08:00:00",
                "2025-01-01T24:00:00Z",
                "2025-01-01 08:00:00Z",
                "2025-01-01T08:00:00.1234567Z",
            ],
        ),
    ],
)
def test_strict_parsers_accept_only_valid_input(spark, reader, good, bad):
    assert applied(spark, reader, [*good, *bad]) == good | dict.fromkeys(bad)


def test_json_must_be_a_single_well_formed_value(spark):
    expected = {
        ' {"a": 1} ': True,
        '{"a": 1} x': False,
        '{"a": 1},{}': False,
        '{"a": 1}]': False,
        "{'a': 1}": False,
    }
    assert (
        applied(
            spark,
            lambda value: parsing.is_object(parsing.parse_json_strict(value)),
            expected,
        )
        == expected
    )


def test_distance_across_date_line(spark):
    def make_point(longitude):
        return struct(lit(0.0).alias("latitude"), lit(longitude).alias("longitude"))

    one_degree_km = (
        spark.range(1)
        .select(distance_km(make_point(179.5), make_point(-179.5)))
        .first()[0]
    )
    assert one_degree_km == pytest.approx(111.195, abs=1e-3)


def test_normalize_unicode_accepts_column_name(spark):
    df = spark.createDataFrame([("plain",), ("e\u0301",), (None,)], "value string")
    normalized = df.withColumn("result", text.normalize_unicode("value", "NFC"))
    assert collect_by_key(normalized, "value", "result") == {
        "plain": "plain",
        "e\u0301": "\u00e9",
        None: None,
    }
