"""Tests for search behaviour that has no SQL definition."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.functions.times import utc
from tallyhouse.operators.search import analysis, jobs, ranking, retrieval, suggestions
from tallyhouse.operators.search.browsing import ProductFilter
from tallyhouse.plans.ranking import top_per_key
from tests.builders import (
    make_df,
    collect_by_key,
    read_rows,
    collect_rows,
    write_tables,
)
from tests.comparison import assert_tables_equal, get_shuffle_columns, sorted_rows
from tests.plain_python import edit_distance, words


def reference_nearest_word(word, frequencies):
    candidates = (
        (edit_distance(word, term), -count, term) for term, count in frequencies.items()
    )
    distance, _, correction = min(candidates, default=(3, 0, None))
    return (correction, distance) if distance <= 2 else (None, None)


def test_spelling_corrections_match_brute_force_search(spark, hostile):
    active_products = [
        row
        for row in read_rows(hostile, "products")
        if row["status"] == "active" and not row["deleted_at"]
    ]
    vocabulary = Counter(
        word for product in active_products for word in set(words(product["name"]))
    )
    events = read_rows(hostile, "storefront_events")
    zero_result_searches = {
        e["event_id"]: e["search_text"]
        for e in events
        if e["event_type"] == "search" and e["result_count"] == 0
    }
    unknown_word_counts = Counter(
        word
        for text in zero_result_searches.values()
        for word in set(words(text)) - set(vocabulary)
    )
    result = jobs.spelling_corrections(spark, hostile)
    expected = {
        word: (count, *reference_nearest_word(word, vocabulary))
        for word, count in unknown_word_counts.items()
    }
    assert collect_by_key(result, *result.columns) == expected


def test_finds_corrections_at_any_word_length(spark):
    rng = random.Random(1)

    def apply_random_edits(word):
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(word) + 1)
            word = (
                word[:position]
                + rng.choice(["", "a", "𝒷"])
                + word[position + rng.randint(0, 1) :]
            )
        return word

    vocabulary = {
        "".join(rng.choices("abcd", k=length)): rng.randint(1, 2)
        for length in [*range(1, 24), 60] * 2
    }
    unknown_words = {
        apply_random_edits(word) for word in vocabulary for _ in range(12)
    } - {"", *vocabulary}
    result = suggestions.find_nearest_words(
        spark.createDataFrame([(word,) for word in unknown_words], "word string"),
        spark.createDataFrame(vocabulary.items(), "word string, frequency long"),
    )
    expected = {
        word: reference_nearest_word(word, vocabulary) for word in unknown_words
    }
    assert collect_by_key(result, "word", "correction", "distance") == {
        word: nearest for word, nearest in expected.items() if nearest[0]
    }


def test_term_index_avoids_shuffling_terms_and_is_sorted_within_partitions(spark):
    index = analysis.term_index(
        make_df("products", [{"name": "Red desk lamp", "description": "A lamp"}] * 50)
    )
    (shuffle_columns,) = get_shuffle_columns(index)
    assert "term" not in shuffle_columns
    postings = [
        (row["task"], row["term"])
        for row in collect_rows(index.withColumn("task", spark_partition_id()))
    ]
    assert postings and postings == sorted(postings)


def test_term_index_aggregates_duplicate_ids_and_skips_missing_text(spark):
    products = [
        {
            "product_id": 1,
            "name": "aaaa x",
            "description": "The Notebook, the computer",
        },
        {"product_id": 1, "name": "AAA", "description": None},
        {"product_id": 2, "name": None, "description": "Đèn đe\u0300n"},
        {"product_id": 3, "name": "", "description": "?!"},
        *[{"product_id": None, "name": "Đỏ"}] * 2,
    ]
    assert sorted_rows(analysis.term_index(make_df("products", products))) == [
        ("description", "den", 2, 2),
        ("description", "laptop", 1, 2),
        ("name", "aaa", 1, 1),
        ("name", "aaaa", 1, 1),
        ("name", "do", None, 2),
        ("name", "x", 1, 1),
        ("name_ngram", "aaa", 1, 3),
        ("name_ngram", "aaaa", 1, 1),
        ("name_prefix", "aa", 1, 2),
        ("name_prefix", "aaa", 1, 2),
        ("name_prefix", "aaaa", 1, 1),
        ("name_prefix", "đỏ", None, 2),
    ]
    assert analysis.term_index(make_df("products")).isEmpty()


def test_phrases_may_overlap_but_not_span_fields(spark):
    products = make_df(
        "products",
        [
            {"name": "La, la LÀ land", "description": "la"},
            {"name": "la", "description": "la"},
        ],
    )
    phrases = spark.createDataFrame([("la la",), ("land la",)], "phrase string")
    assert sorted_rows(retrieval.match_exact_phrases(products, phrases)) == [
        ("la la", 1, 2, 0)
    ]


@pytest.fixture
def lamp_shop(spark, tmp_path):
    """Write tables with four identically named lamps: 1 is sold out, 2 is restricted and the only shopper viewed 4."""
    lamp = {
        "name": "Desk lamp",
        "status": "active",
        "product_type": "home",
        "category_id": 1,
        "brand": "Plain",
    }
    products = [
        lamp,
        lamp | {"visibility": {"enforcement": "hard", "allowed_groups": ["member"]}},
        lamp | {"attributes": [{"code": "color", "value_text": "red"}]},
        lamp | {"product_type": "electronics", "brand": "Fancy"},
        lamp | {"name": "Slim notebook"},
    ]
    product_ids = range(1, len(products) + 1)
    price = {
        "is_active": True,
        "currency": "VND",
        "effective_from": utc(2025, 1, 1),
        "base_price": 100,
    }
    search_texts = ("lamp", "the computer", "sli", "slom", "sofa")
    searches = [{"event_type": "search", "search_text": text} for text in search_texts]
    stock = {"warehouse_id": 1, "quantity_reserved": 1}
    shopper_events = [
        {"event_type": "search", "search_text": "LAMP"},
        {"event_type": "product_view", "product_id": 4},
    ]
    return write_tables(
        tmp_path / "tables",
        products=products,
        prices=[
            price | {"product_id": product_id, "sale_price": 10 * product_id}
            for product_id in product_ids
        ],
        inventory=[
            stock | {"product_id": product_id, "quantity_available": product_id}
            for product_id in product_ids
        ],
        reviews=[{"product_id": 3, "rating": 4, "status": "approved"}],
        shoppers=[{"customer_group": "member"}],
        storefront_events=searches
        + [event | {"customer_id": 1} for event in shopper_events],
    )


def test_full_ranking_applies_inexact_matching_visibility_rules_and_boosts(
    spark, lamp_shop
):
    pages = {}
    for row in collect_rows(
        jobs.full_search_ranking(spark, lamp_shop).orderBy("position")
    ):
        pages.setdefault((row["customer_id"], row["phrase"]), []).append(
            row["product_id"]
        )
    inexact_match_pages = {
        (None, phrase): [5] for phrase in ("the computer", "sli", "slom")
    }
    assert (
        pages
        == {(None, "lamp"): [3, 4, 1], (1, "lamp"): [4, 3, 2, 1]} | inexact_match_pages
    )


def test_pruning_hits_does_not_change_result_pages(spark, hostile, monkeypatch):
    pruned = (
        jobs.full_search_ranking(spark, hostile, page_size=2)
        .drop("score", "relevance")
        .toArrow()
    )
    monkeypatch.setattr(ranking, "_contenders", lambda hits, count: hits)
    assert_tables_equal(
        pruned,
        jobs.full_search_ranking(spark, hostile, page_size=2).drop(
            "score", "relevance"
        ),
    )


@pytest.fixture
def crowded_shop(tmp_path):
    """Write tables with 120 lamps and 20 customers who each search for a different misspelling.

    Each lamp has one of five product types or a null type, and a third have visibility rules.
    """
    rng, product_ids = random.Random(1), range(1, 121)

    def make_lamp(product_id):
        visibility_rules = {
            "enforcement": rng.choice(["hard", "soft"]),
            "min_age": rng.randrange(10, 50),
        }
        return {
            "name": "Lamp" + " light" * rng.randrange(4),
            "status": "active",
            "product_type": rng.choice([*"abcde", None]),
            "visibility": None if product_id % 3 else visibility_rules,
        }

    events = [
        {"event_type": "search", "search_text": text}
        for text in ("lamp", "lamp0 lamp1", "lamp sofa")
    ]
    for customer_id, letter in enumerate("abcdefghijklmnopqrst", 1):
        views = [
            {"event_type": "product_view", "product_id": product_id}
            for product_id in rng.sample(product_ids, customer_id % 4)
        ]
        search = {"event_type": "search", "search_text": f"lamp{letter}"}
        events += [event | {"customer_id": customer_id} for event in (search, *views)]
    price = {
        "is_active": True,
        "currency": "VND",
        "effective_from": utc(2025, 1, 1),
        "base_price": 100,
    }
    stock = {"warehouse_id": 1, "quantity_reserved": 0}
    return write_tables(
        tmp_path / "tables",
        products=[make_lamp(product_id) for product_id in product_ids],
        prices=[price | {"product_id": product_id} for product_id in product_ids],
        inventory=[
            stock | {"product_id": product_id, "quantity_available": product_id % 5}
            for product_id in product_ids
        ],
        reviews=[
            {"product_id": product_id, "rating": 4, "status": "approved"}
            for product_id in rng.choices(product_ids, k=300)
        ],
        shoppers=[{"date_of_birth": date(year, 1, 1)} for year in range(1975, 2011, 2)],
        storefront_events=events,
    )


def test_full_ranking_does_not_duplicate_hits_per_misspelling_or_customer(
    spark, crowded_shop, monkeypatch
):
    row_counts = []

    def spy_top_per_key(df, *args):
        row_counts.append(df.count())
        return top_per_key(df, *args)

    monkeypatch.setattr(ranking, "top_per_key", spy_top_per_key)
    assert jobs.full_search_ranking(spark, crowded_shop, page_size=5).count() == 22 * 5
    # Each lamp matches three query variants: the exact term, one misspelling and two misspellings.
    assert max(row_counts) == 3 * 120
    assert row_counts[-1] <= 2 * 22 * 5


def test_full_ranking_page_matches_top_of_untruncated_ranking(spark, crowded_shop):
    expected = (
        jobs.full_search_ranking(spark, crowded_shop, page_size=121)
        .filter("position <= 5")
        .toArrow()
    )
    assert_tables_equal(
        jobs.full_search_ranking(spark, crowded_shop, page_size=5), expected
    )
    top_relevance = {
        row["phrase"]: row["relevance"]
        for row in expected.to_pylist()
        if row["position"] == 1
    }
    assert top_relevance["lamp0 lamp1"] == pytest.approx(
        2 * ranking.FUZZY_WEIGHT * top_relevance["lamp"]
    )


@pytest.mark.parametrize(
    ("wanted", "expected"),
    [
        (ProductFilter(brands=["Fancy"]), {4}),
        (ProductFilter(min_price=30, max_price=40), {3, 4}),
        (ProductFilter(min_rating=4), {3}),
        (ProductFilter(attributes={"color": "red"}), {3}),
    ],
)
def test_listing_filters(spark, lamp_shop, wanted, expected):
    assert {
        row["product_id"]
        for row in collect_rows(jobs.sale_listing(spark, lamp_shop, wanted=wanted))
    } == expected


def test_interrupted_sync_preserves_previous_index_and_resumes(
    spark, store, lamp_shop, monkeypatch
):
    assert jobs.search_index_sync(spark, lamp_shop, store.path).count() == 5
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr("tallyhouse.operators.search.documents.build")
        jobs.search_index_sync(spark, lamp_shop, store.path, currency="USD")
    assert store.table("search_documents").read().count() == 5
    staged_folders = store.table("search_sync_offers").current_folders()
    assert (
        jobs.search_index_sync(spark, lamp_shop, store.path, currency="USD").count()
        == 0
    )
    assert store.table("search_sync_offers").current_folders() == staged_folders
    assert collect_by_key(
        store.table("search_sync_runs").read(), "run_number", "synced", "skipped"
    ) == {1: (5, 0), 2: (0, 5)}
