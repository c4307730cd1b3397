"""Batch retrieval: match a table of search phrases against a table of documents.

A document is any row with a unique key and text fields. By default, documents are products.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    log,
    octet_length,
    pmod,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.functions.columns import all_of, lookup, explode_rows
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import search_words
from tallyhouse.plans.frames import (
    prepare_skew_join_lookup,
    broadcast_if_small,
    materialize,
    with_columns_evaluated_once,
)
from tallyhouse.plans.ranking import top_per_key

FIELD_WEIGHTS = {"name": 3, "description": 1, "brand": 1, "category_name": 1}
PAGE_SIZE = 20

# BM25 parameters for term frequency saturation and field length normalization.
K1, B = 1.2, 0.75

_FIELD_KEYS = ["product_id", "field"]
# Sentinel that never occurs as a real token. It is appended to each field, so one pass counts both words and fields.
_FIELD_MARKER = " "
# Number of 64-bit parts in the Bloom filter. Each word sets one bit in each part.
_BLOOM_FILTER_PARTS = 4


def tokenize(
    documents: DataFrame,
    fields: Iterable[str],
    tokenizer: Callable[[str], Column] = search_words,
    keep: Sequence[str] = ("product_id",),
) -> DataFrame:
    """Return one row per document and field with a non-empty ``words`` array, retaining the ``keep`` columns."""
    texts = documents.select(
        *keep, explode_rows(*({"field": name, "text": col(name)} for name in fields))
    )
    return (
        with_columns_evaluated_once(texts, words=tokenizer("text"))
        .filter(size("words") > 0)
        .drop("text")
    )


def explode_phrase_words(phrases: DataFrame, words: Column | None = None) -> DataFrame:
    """Explode each phrase into one row per word, with its position as ``slot``. ``words`` defaults to its distinct words."""
    tokenized = with_columns_evaluated_once(
        phrases, words=array_distinct(split("phrase", " ")) if words is None else words
    )
    return tokenized.select(
        "phrase",
        size("words").alias("slots"),
        posexplode("words").alias("slot", "word"),
    )


def match_all_terms(
    query_terms: DataFrame,
    postings: DataFrame,
    *aggregates: Column,
    keys: Sequence[str] = ("product_id",),
) -> DataFrame:
    """Return the document fields that contain every term of a phrase, with aggregates over the matching postings.

    Candidates are limited to fields containing the phrase's rarest term, which avoids the join fan-out of very common
    terms. Within that join, a Bloom filter rejects fields that are missing a term, so few false positives are shuffled
    and verified term by term. Fields with hundreds of query terms saturate their filter and always need verification.

    Both inputs are read more than once. The first of ``keys`` identifies a document; the rest are passed through.
    """
    doc_frequencies = postings.groupBy("field", "word").agg(count("*").alias("holders"))
    rarest_terms = (
        query_terms.join(prepare_skew_join_lookup(doc_frequencies), "word")
        .groupBy("phrase", "slots", "field")
        .agg(
            F.min(struct("holders", "word"))["word"].alias("word"),
            collect_list(struct("slot", "word")).alias("wanted"),
            array(*_bloom_filter_aggregates()).alias("needed"),
        )
        .filter(size("wanted") == col("slots"))
    )
    row_weight = col("slots") + octet_length("phrase") / 32
    field_bloom_filter = array(
        *(
            part.over(Window.partitionBy(keys[0], "field"))
            for part in _bloom_filter_aggregates()
        )
    )
    missing_bits = (
        col("needed")[part].bitwiseAND(bitwise_not(col("held")[part]))
        for part in range(_BLOOM_FILTER_PARTS)
    )
    return (
        postings.select(*keys, "field", "word", field_bloom_filter.alias("held"))
        .join(
            broadcast_if_small(materialize(rarest_terms), weight=row_weight),
            ["field", "word"],
        )
        .filter(all_of(bits == 0 for bits in missing_bits))
        .select("phrase", "slots", *keys, "field", inline("wanted"))
        .join(postings.drop(*keys[1:]), [keys[0], "field", "word"])
        .groupBy("phrase", "slots", *keys, "field")
        .agg(count("*").alias("found"), *aggregates)
        .filter(col("found") == col("slots"))
        .drop("found")
    )


def _bloom_filter_aggregates() -> list[Column]:
    """Return one aggregate expression for each part of a Bloom filter over ``word``."""
    bit_positions = (
        pmod(F.hash("word", lit(part)), lit(64)) for part in range(_BLOOM_FILTER_PARTS)
    )
    return [
        bit_or(call_function("shiftleft", lit(1).cast("long"), position))
        for position in bit_positions
    ]


def score_bm25_postings(
    tokens: DataFrame, query_terms: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Compute the weighted BM25 ``score`` of each query term in each field containing it. ``tokens`` is read once."""
    keys = tokens.drop("field", "words").columns
    is_word = col("word") != _FIELD_MARKER
    frequency = col("frequency")
    counted_words = query_terms.select(
        explode(array("word", lit(_FIELD_MARKER))).alias("word")
    ).distinct()
    counts = materialize(
        tokens.withColumn("length", size("words"))
        .select(
            *keys,
            "field",
            "length",
            explode(array_append("words", _FIELD_MARKER)).alias("word"),
        )
        .join(prepare_skew_join_lookup(counted_words), "word")
        .groupBy(
            *(when(is_word, col(key)).alias(key) for key in keys),
            "field",
            "length",
            "word",
        )
        .agg(count("*").alias("frequency"))
    )
    postings = counts.filter(is_word)
    marker_counts = counts.filter(~is_word)
    field_stats = marker_counts.groupBy("field").agg(
        F.sum(frequency).alias("documents"),
        (F.sum(frequency * col("length")) / F.sum(frequency)).alias("avg_length"),
    )
    term_stats = (
        postings.groupBy("field", "word")
        .agg(count("*").alias("holders"))
        .join(field_stats, "field")
    )
    idf = log(1 + (col("documents") - col("holders") + 0.5) / (col("holders") + 0.5))
    normalized_tf = (
        (K1 + 1)
        * frequency
        / (frequency + K1 * (1 - B + B * col("length") / col("avg_length")))
    )
    score = lookup("field", weights) * idf * normalized_tf
    return postings.join(
        prepare_skew_join_lookup(term_stats), ["field", "word"]
    ).select(*keys, "field", "word", score.alias("score"))


def relevance_order(key: str = "product_id") -> list[Column | str]:
    """Return the sort order for results. Scores are rounded so floating-point summation order cannot affect it."""
    return [F.round("score", 6).desc(), key]


def search(
    documents: DataFrame,
    phrases: DataFrame,
    weights: Mapping[str, float] | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the top products for each phrase by BM25 score."""
    weights = weights or FIELD_WEIGHTS
    hits = rank_tokenized_documents(
        tokenize(documents, weights), phrases, weights, page_size
    )
    return hits.select("phrase", "position", "product_id", "score")


def rank_tokenized_documents(
    tokens: DataFrame, phrases: DataFrame, weights: Mapping[str, float], page_size: int
) -> DataFrame:
    """Return the top documents for each phrase, ranked by their highest-scoring field that contains every term."""
    keys = tokens.drop("field", "words").columns
    query_terms = materialize(explode_phrase_words(phrases))
    postings = materialize(score_bm25_postings(tokens, query_terms, weights))
    field_matches = match_all_terms(
        query_terms, postings, F.sum("score").alias("score"), keys=keys
    )
    hits = field_matches.groupBy("phrase", *keys).agg(F.max("score").alias("score"))
    return top_per_key(hits, ["phrase"], relevance_order(keys[0]), page_size)


def match_product_names(products: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the products whose name contains every term of a phrase.

    ``relevance`` is the fraction of the name's distinct words that the phrase matches.
    """
    query_terms = materialize(explode_phrase_words(phrases))
    names = tokenize(products, ["name"]).withColumn("words", array_distinct("words"))
    postings = names.select(
        *_FIELD_KEYS, size("words").alias("length"), explode("words").alias("word")
    )
    hits = match_all_terms(
        query_terms, materialize(postings), F.max("length").alias("length")
    )
    return hits.select(
        "phrase", "product_id", (col("slots") / col("length")).alias("relevance")
    )


def match_exact_phrases(
    documents: DataFrame,
    phrases: DataFrame,
    fields: tuple[str, ...] = ("name", "description"),
) -> DataFrame:
    """Count the exact occurrences of each phrase per field, for documents with at least one occurrence."""
    query_terms = materialize(explode_phrase_words(phrases, split("phrase", " ")))
    postings = materialize(
        tokenize(documents, fields)
        .select(*_FIELD_KEYS, posexplode("words").alias("place", "word"))
        .join(prepare_skew_join_lookup(query_terms.select("word").distinct()), "word")
        .groupBy(*_FIELD_KEYS, "word")
        .agg(collect_list("place").alias("places"))
    )
    # Each term's positions minus its offset in the phrase are candidate starts; their intersection gives the matches.
    start_positions = collect_list(
        transform("places", lambda position: position - col("slot"))
    ).alias("starts")
    match_count = size(aggregate("starts", col("starts")[0], array_intersect))
    occurrences = with_columns_evaluated_once(
        match_all_terms(query_terms, postings, start_positions), hits=match_count
    ).filter(col("hits") > 0)
    return occurrences.groupBy("phrase", "product_id").agg(
        *(
            total(when(col("field") == field, col("hits"))).alias(f"{field}_hits")
            for field in fields
        )
    )
