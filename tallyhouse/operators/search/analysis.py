"""Tokenization and normalization of product text and logged search queries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    count,
    explode,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    transform,
    when,
)

from tallyhouse.functions.columns import lookup, explode_rows
from tallyhouse.functions.events import has_event_type
from tallyhouse.functions.text import (
    ngrams,
    normalize_unicode,
    prefixes,
    search_words,
    strip_accents,
    words,
)
from tallyhouse.plans.frames import with_columns_evaluated_once
from tallyhouse.session import get_shuffle_partitions

# Stop words are excluded from the index; synonyms are indexed under their canonical term.
STOP_WORDS = ("a", "and", "for", "of", "the", "with")
SYNONYMS = {
    "notebook": "laptop",
    "computer": "laptop",
    "mobile": "phone",
    "smartphone": "phone",
}

NGRAM_SIZES = (3, 4)
PREFIX_LENGTHS = (2, 10)

# Shuffle partition multiplier: counting sorts every term occurrence, not just distinct terms, so it needs more tasks.
_DEDUP_PARTITIONS = 2


def index_terms(normalized_tokens: Column | str) -> Column:
    """Remove stop words and replace synonyms with their canonical term."""
    filtered_tokens = F.filter(
        normalized_tokens, lambda token: ~token.isin(*STOP_WORDS)
    )
    return transform(filtered_tokens, lambda token: lookup(token, SYNONYMS, token))


def get_distinct_phrases(events: DataFrame, *group_cols: str) -> DataFrame:
    """Return each distinct non-empty search ``phrase`` per combination of ``group_cols``."""
    queries = (
        events.filter(has_event_type("search"))
        .select("search_text", *group_cols)
        .distinct()
    )
    phrases = with_columns_evaluated_once(
        queries, phrase=array_join(search_words("search_text"), " ")
    )
    return phrases.filter(col("phrase") != "").select("phrase", *group_cols).distinct()


def term_index(products: DataFrame) -> DataFrame:
    """Compute term frequencies for each product's name, description, name n-grams and name prefixes.

    Each output partition is sorted by term so that it compresses well in a later shuffle.
    """
    fields = explode_rows(
        *({"field": name, "text": col(name)} for name in ("name", "description"))
    )
    tokenized = with_columns_evaluated_once(
        products.select("product_id", fields),
        words=words(lower(normalize_unicode("text", "NFC"))),
    )
    normalized = tokenized.select(
        "product_id",
        "field",
        # Accents are stripped after tokenizing. Rejoin the tokens first so this takes only one call per text.
        strip_accents(array_join("words", " ")).alias("folded"),
        when(col("field") == "name", col("words")).alias("name_words"),
    )
    # The text is far smaller than its exploded terms, so repartition by product now and count terms without a shuffle.
    # This must come after normalization, because Spark loses partitioning information across that step.
    repartitioned = normalized.repartition(
        _DEDUP_PARTITIONS * get_shuffle_partitions(products.sparkSession), "product_id"
    )

    def extract_name_terms(tokenizer: Callable[..., Column], *lengths: int) -> Column:
        return flatten(
            array_compact(
                transform("name_words", lambda token: tokenizer(token, *lengths))
            )
        )

    term_lists = explode_rows(
        {
            "field": col("field"),
            "terms": index_terms(regexp_extract_all("folded", lit("[^ ]+"), 0)),
        },
        *(
            {"field": "name_ngram", "terms": extract_name_terms(ngrams, size)}
            for size in NGRAM_SIZES
        ),
        {
            "field": "name_prefix",
            "terms": extract_name_terms(prefixes, *PREFIX_LENGTHS),
        },
    )
    terms = repartitioned.select("product_id", term_lists).select(
        "field", explode("terms").alias("term"), "product_id"
    )
    # A window counts and orders the terms in a single sort; grouping and then sorting would buffer them three times.
    posting_window = Window.partitionBy("term", "field", "product_id").orderBy("term")
    term_counts = terms.withColumns(
        {
            "frequency": count("*").over(posting_window),
            "occurrence": row_number().over(posting_window),
        }
    )
    return term_counts.filter(col("occurrence") == 1).drop("occurrence")
