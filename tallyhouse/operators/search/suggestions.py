"""Spelling correction and autocomplete suggestions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    count,
    count_distinct,
    desc,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
)

from tallyhouse.functions.commerce import is_active_product
from tallyhouse.functions.events import has_event_type
from tallyhouse.functions.text import ngrams, prefixes, search_words
from tallyhouse.operators.catalog.trees import with_category_name
from tallyhouse.operators.search.analysis import PREFIX_LENGTHS
from tallyhouse.plans.frames import materialize, with_columns_evaluated_once
from tallyhouse.plans.ranking import top_per_key

MAX_EDIT_DISTANCE = 2

# Words of at least _LONG_WORD_LENGTH characters have too many deletion variants, so they are indexed by segment.
_SEGMENT_LENGTH = 6
_LONG_WORD_LENGTH = _SEGMENT_LENGTH * (MAX_EDIT_DISTANCE + 1)


def build_name_vocabulary(products: DataFrame) -> DataFrame:
    """Return each ``word`` in active product names, with the number of products containing it as ``frequency``."""
    name_words = products.filter(is_active_product()).select(
        explode(array_distinct(search_words("name"))).alias("word")
    )
    return name_words.groupBy("word").agg(count("*").alias("frequency"))


def find_nearest_words(unknown_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find the closest ``correction`` within two edits of each unknown ``word``, preferring the most frequent on ties.

    Words within two edits share a variant with at most two characters deleted, and at least one of a long word's three
    segments is unaffected by two edits. Joining on these blocking keys finds every candidate, which is then verified
    by Levenshtein distance.
    """
    word = col("word")
    known_words = vocabulary.withColumn("correction", col("word"))
    is_long = length(word) >= _LONG_WORD_LENGTH
    segments = array(
        *(
            substring(word, 1 + start, _SEGMENT_LENGTH)
            for start in range(0, _LONG_WORD_LENGTH, _SEGMENT_LENGTH)
        )
    )
    vocabulary_keys = _generate_deletion_variants(
        known_words.filter(~is_long)
    ).unionByName(_explode_segments(known_words.filter(is_long), segments))

    query_terms = unknown_words.select("word")
    can_match_short = length(word) < _LONG_WORD_LENGTH + MAX_EDIT_DISTANCE
    can_match_long = length(word) >= _LONG_WORD_LENGTH - MAX_EDIT_DISTANCE
    query_keys = _generate_deletion_variants(query_terms.filter(can_match_short))
    query_keys = query_keys.unionByName(
        _explode_segments(
            query_terms.filter(can_match_long), ngrams(word, _SEGMENT_LENGTH)
        )
    )

    distance = levenshtein(word, "correction", MAX_EDIT_DISTANCE).alias("distance")
    candidates = query_keys.join(
        vocabulary_keys.drop("word"), ["key", "is_piece"]
    ).select("*", distance)
    best_match = F.min(struct("distance", -col("frequency"), "correction")).alias(
        "best"
    )
    nearest = candidates.filter(col("distance") >= 0).groupBy("word").agg(best_match)
    return nearest.select("word", "best.correction", "best.distance")


def _explode_segments(df: DataFrame, segments: Column) -> DataFrame:
    return df.withColumn("key", explode(array_distinct(segments))).withColumn(
        "is_piece", lit(True)
    )


def _generate_deletion_variants(df: DataFrame) -> DataFrame:
    """Generate the variants of each word with up to ``MAX_EDIT_DISTANCE`` characters deleted.

    Deletions are applied left to right. Deleting past the end of the word is a no-op.
    """
    key, position = col("key"), col("place")
    variants = df.withColumns(
        {"key": col("word"), "place": lit(1), "is_piece": lit(False)}
    )
    for _ in range(MAX_EDIT_DISTANCE):
        variants = variants.withColumn(
            "place", explode(sequence(position, length(key) + 1))
        )
        variants = variants.withColumn("key", overlay(key, lit(""), position, 1))
    return variants.drop("place")


def suggest_corrections(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return out-of-vocabulary words from zero-result searches, with search counts and suggested corrections."""
    vocabulary = materialize(build_name_vocabulary(products))
    unknown_words = materialize(
        _count_searches(events, col("result_count") == 0)
        .select(explode(array_distinct(search_words("text"))).alias("word"), "weight")
        .groupBy("word")
        .agg(F.sum("weight").alias("searches"))
        .join(vocabulary, "word", "left_anti")
    )
    return unknown_words.join(
        find_nearest_words(unknown_words, vocabulary), "word", "left"
    )


def build_completions(
    events: DataFrame, products: DataFrame, category_nodes: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top suggestions per prefix by weight, from names, brands, categories and searches with results."""
    catalog = with_category_name(products.filter(is_active_product()), category_nodes)
    catalog = catalog.select(
        explode(array("name", "brand", "category_name")).alias("text")
    )
    texts = catalog.groupBy("text").agg(count("*").alias("weight"))
    texts = texts.unionByName(_count_searches(events, col("result_count") > 0))
    suggestions = (
        with_columns_evaluated_once(
            texts, suggestion=array_join(search_words("text"), " ")
        )
        .groupBy("suggestion")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("prefix", explode(prefixes(col("suggestion"), *PREFIX_LENGTHS)))
    )
    ranked = top_per_key(suggestions, ["prefix"], [desc("weight"), "suggestion"], limit)
    return ranked.select("prefix", "position", "suggestion", "weight")


def _count_searches(events: DataFrame, condition: Column) -> DataFrame:
    searches = events.filter(has_event_type("search") & condition)
    return searches.groupBy(col("search_text").alias("text")).agg(
        count_distinct("event_id").alias("weight")
    )
