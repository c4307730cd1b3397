"""Test how many times jobs scan their largest input and which data they pass to Python UDFs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, udf

from tallyhouse.functions.text import normalize_unicode
from tallyhouse.operators.behaviour.funnels import PURCHASE_STEPS, session_progress
from tallyhouse.operators.search.retrieval import (
    match_all_terms,
    explode_phrase_words,
    search,
)
from tests.builders import at, make_df
from tests.comparison import get_formatted_plan, sorted_rows


def with_scan_counter(df):
    scan_count = df.sparkSession.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    return df.coalesce(1).mapInArrow(count_scan, df.schema), scan_count


@pytest.mark.usefixtures("tiny_keys_are_hot")
def test_funnel_with_hot_session_scans_events_at_most_three_times(spark):
    steps = [
        {"event_type": step, "event_time": at(minutes=minute)}
        for minute, step in enumerate(PURCHASE_STEPS)
    ]
    events, scan_count = with_scan_counter(
        make_df("storefront_events", steps, session_id="hot")
    )
    (session,) = session_progress(events).collect()
    assert len(session.times) == len(PURCHASE_STEPS) and scan_count.value <= 3


def test_search_scans_catalog_once(spark):
    products = spark.createDataFrame(
        [(1, "Red desk lamp"), (2, "Lamp"), (3, "Chair")],
        "product_id long, name string",
    )
    catalog, scan_count = with_scan_counter(products)
    hits = search(
        catalog, spark.createDataFrame([("lamp",)], "phrase string"), {"name": 1}
    )
    assert (
        sorted_rows(hits.select("position", "product_id")) == [(1, 2), (2, 1)]
        and scan_count.value == 1
    )


def test_fields_missing_a_term_are_filtered_before_aggregation(spark):
    term_suffixes = range(20)
    posting_rows = [
        (product_id, "name", f"{prefix}{product_id % 20}")
        for product_id in range(100)
        for prefix in ("brand", "item")
    ]
    postings = spark.createDataFrame(
        posting_rows, "product_id long, field string, word string"
    )
    phrases = spark.createDataFrame(
        [(f"brand{a} item{b}",) for a in term_suffixes for b in term_suffixes],
        "phrase string",
    )
    call_count = spark.sparkContext.accumulator(0)

    @udf("int")
    def count_call(slot, product_id):
        call_count.add(1)
        return slot

    matches = match_all_terms(
        explode_phrase_words(phrases),
        postings,
        F.max(count_call("slot", "product_id")).alias("last"),
    )
    expected = {
        (f"brand{product_id % 20} item{product_id % 20}", 2, product_id, "name", 1)
        for product_id in range(100)
    }
    assert sorted(map(tuple, matches.collect())) == sorted(expected)
    assert 200 <= call_count.value <= 220


def test_field_with_saturated_signature_must_still_match_all_terms(spark):
    posting_rows = [(1, "name", f"word{index}") for index in range(2000)] + [
        (2, "name", "lamp"),
        (3, "name", "lamp"),
    ]
    postings = spark.createDataFrame(
        posting_rows, "product_id long, field string, word string"
    )
    phrases = spark.createDataFrame(
        [("word1 lamp",), ("word1 word1999",)], "phrase string"
    )
    assert sorted_rows(match_all_terms(explode_phrase_words(phrases), postings)) == [
        ("word1 word1999", 2, 1, "name")
    ]


def test_normalize_unicode_passes_only_non_ascii_text_to_udf(spark):
    texts = spark.createDataFrame(
        [("plain",), ("é",), ("é",), ("",), (None,)], "text string"
    )
    normalized = texts.select(normalize_unicode(col("text"), "NFC").alias("composed"))
    assert sorted_rows(normalized) == [("",), (None,), ("plain",), ("é",), ("é",)]
    assert "unicode_form(CASE WHEN (octet_length(" in get_formatted_plan(normalized)
