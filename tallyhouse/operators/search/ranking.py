"""End-to-end search ranking: prefix and fuzzy matching, filters, visibility rules and boosts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    lit,
    log1p,
    map_from_entries,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.commerce import is_active_product
from tallyhouse.functions.events import deduplicate_events, has_event_type
from tallyhouse.functions.numbers import or_zero
from tallyhouse.functions.text import prefixes, search_words
from tallyhouse.operators.catalog.trees import with_category_name
from tallyhouse.operators.common import with_shopper
from tallyhouse.operators.search import retrieval
from tallyhouse.operators.search.analysis import (
    PREFIX_LENGTHS,
    index_terms,
    get_distinct_phrases,
)
from tallyhouse.operators.search.personal import (
    VIEWER_COLUMNS,
    is_restricted,
    is_visible,
    compute_type_affinity,
)
from tallyhouse.operators.search.suggestions import find_nearest_words
from tallyhouse.plans.frames import (
    prepare_skew_join_lookup,
    materialize,
    repartition_scan,
    union_all,
)
from tallyhouse.plans.ranking import top_per_key

# Weights of prefix and fuzzy matches on product name words, relative to an exact match.
PARTIAL_WEIGHT, FUZZY_WEIGHT = 0.5, 0.4

# Relative boosts: for being in stock, per unit of log review count, and for a product type affinity of 1.
STOCK_BOOST = 0.3
POPULARITY_BOOST = 0.1
PERSONAL_BOOST = 0.5

# Results are sorted by rounded score, so a hit just below a threshold may still tie with it.
_ROUNDING_MARGIN = 1e-5


def rank(
    events: DataFrame,
    products: DataFrame,
    offers: DataFrame,
    category_nodes: DataFrame,
    shoppers: DataFrame,
    as_of: datetime,
    page_size: int = retrieval.PAGE_SIZE,
) -> DataFrame:
    """Return the result page for each logged customer and phrase pair; guests share a null ``customer_id``.

    ``offers`` is the output of ``filter_offers``. Filters and visibility rules are applied before the page size limit,
    so pages are full whenever enough products match.
    """
    searches = materialize(get_distinct_phrases(events, "customer_id"))
    documents = with_category_name(
        repartition_scan(products.filter(is_active_product()), "product_id"),
        category_nodes,
    )
    sellable = offers.groupBy(
        "product_id", "product_type", "visibility", "review_count"
    ).agg(F.max(col("stock") > 0).alias("in_stock"))
    popularity = log1p(or_zero("review_count"))
    boost = (1 + STOCK_BOOST * col("in_stock").cast("int")) * (
        1 + POPULARITY_BOOST * popularity
    )
    canonical_queries, matches = find_text_matches(
        documents, searches.select("phrase").distinct()
    )
    hits = matches.join(prepare_skew_join_lookup(sellable), "product_id").withColumn(
        "score", col("relevance") * boost
    )
    candidates = materialize(_contenders(hits.drop("review_count"), page_size))

    # Attach affinities and a score threshold to each search first, so the final join can prune low-scoring hits.
    threshold = array_max(
        transform(
            "bars",
            lambda cutoff: _personalized_score(cutoff["score"], cutoff["product_type"]),
        )
    )
    enriched_searches = (
        searches.join(canonical_queries, "phrase")
        .join(
            prepare_skew_join_lookup(
                _build_viewer_profiles(searches, events, products, shoppers)
            ),
            "customer_id",
            "left",
        )
        .join(
            prepare_skew_join_lookup(_compute_score_thresholds(candidates, page_size)),
            "meaning",
            "left",
        )
        .withColumn("bar", or_zero(threshold) - _ROUNDING_MARGIN)
        .drop("bars")
    )
    scored = (
        prepare_skew_join_lookup(enriched_searches)
        .join(candidates, "meaning")
        .withColumn("score", _personalized_score(col("score"), col("product_type")))
        .filter((col("score") >= col("bar")) & is_visible(as_of))
    )
    # The join fans out, so repartition its output to balance the tasks before sorting.
    search_keys = ["customer_id", "phrase"]
    ranked = top_per_key(
        scored.repartition(*search_keys),
        search_keys,
        retrieval.relevance_order(),
        page_size,
    )
    return ranked.select(
        *search_keys, "position", "product_id", "score", "relevance", "in_stock"
    )


def find_text_matches(
    documents: DataFrame, phrases: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each phrase's canonical query (``meaning``) and the BM25 ``relevance`` of documents matching all its terms.

    Terms can have exact, prefix or fuzzy matches. Phrases that differ only in word order, stop words, synonyms or how
    a word is misspelled share a canonical query, so their matches are computed and stored once.
    """
    query_terms = materialize(
        retrieval.explode_phrase_words(
            phrases, array_distinct(index_terms(split("phrase", " ")))
        )
    )
    tokens = retrieval.tokenize(
        documents, retrieval.FIELD_WEIGHTS, lambda text: index_terms(search_words(text))
    )
    tokens = materialize(tokens)
    expansions = materialize(
        _expand_terms(query_terms.select("word").distinct(), tokens)
    )
    canonical_queries = materialize(_build_canonical_queries(query_terms, expansions))
    postings = (
        retrieval.score_bm25_postings(tokens, expansions, retrieval.FIELD_WEIGHTS)
        .join(prepare_skew_join_lookup(expansions.drop("term").distinct()), "word")
        .groupBy("product_id", lit("any").alias("field"), col("sense").alias("word"))
        .agg(F.max(col("score") * col("weight")).alias("score"))
    )
    distinct_queries = canonical_queries.select(
        col("meaning").alias("phrase")
    ).distinct()
    canonical_terms = retrieval.explode_phrase_words(
        distinct_queries, split("phrase", " ")
    )
    matches = retrieval.match_all_terms(
        canonical_terms, materialize(postings), F.sum("score").alias("relevance")
    )
    return canonical_queries, matches.select(
        col("phrase").alias("meaning"), "product_id", "relevance"
    )


def _expand_terms(terms: DataFrame, tokens: DataFrame) -> DataFrame:
    """Expand each query ``term`` to its matching catalog words, with a ``weight`` for the match type.

    Terms with the same canonical form (``sense``) have the same expansions. Misspellings of a word share one form,
    unless they are also a prefix of a product name word. Any other term is its own canonical form.
    """
    word, term = col("word"), col("term")
    vocabulary = tokens.select(
        "field", explode(array_distinct("words")).alias("word")
    ).groupBy("word")
    vocabulary = materialize(
        vocabulary.agg(count_if(col("field") == "name").alias("frequency"))
    )
    name_vocabulary = vocabulary.filter(col("frequency") > 0)
    name_prefixes = name_vocabulary.select(
        "word", explode(prefixes(word, *PREFIX_LENGTHS)).alias("term")
    )
    exact = terms.join(vocabulary, "word", "left_semi").withColumn("term", word)
    partial = name_prefixes.join(terms.select(word.alias("term")), "term", "left_semi")
    fuzzy = (
        find_nearest_words(terms.join(vocabulary, "word", "left_anti"), name_vocabulary)
        .select(word.alias("term"), col("correction").alias("word"))
        .join(partial.select("term", term.alias("sense")).distinct(), "term", "left")
    )
    canonical_fuzzy_term = concat(word, lit("~"))
    return union_all(
        [
            exact.withColumns({"sense": term, "weight": lit(1.0)}),
            partial.withColumns({"sense": term, "weight": lit(PARTIAL_WEIGHT)}),
            fuzzy.withColumns(
                {
                    "sense": coalesce("sense", canonical_fuzzy_term),
                    "weight": lit(FUZZY_WEIGHT),
                }
            ),
        ]
    )


def _build_canonical_queries(
    query_terms: DataFrame, expansions: DataFrame
) -> DataFrame:
    """Build each phrase's ``meaning`` from its sorted canonical terms, dropping the phrase if any term has no expansion."""
    canonical_terms = expansions.select(col("term").alias("word"), "sense").distinct()
    return (
        query_terms.join(prepare_skew_join_lookup(canonical_terms), "word")
        .groupBy("phrase", "slots")
        .agg(sort_array(collect_list("sense")).alias("senses"))
        .filter(size("senses") == col("slots"))
        .select("phrase", array_join("senses", " ").alias("meaning"))
    )


def _contenders(hits: DataFrame, page_size: int) -> DataFrame:
    """Prune hits that cannot appear on any result page, so they are not scored for each customer.

    Personalization preserves the order within a product type. A hit can therefore be dropped if it is outranked by a
    full page of hits of the same type that are unrestricted or have the same visibility rules.
    """
    group_keys = ["meaning", "product_type"]
    order = retrieval.relevance_order()
    normalized_hits = hits.withColumn(
        "visibility", when(is_restricted(), col("visibility"))
    )
    top_hits = top_per_key(
        normalized_hits, [*group_keys, "visibility"], order, page_size
    ).drop("position")
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    top_hits = top_hits.withColumn(
        "open_ahead", count_if(~is_restricted()).over(preceding_window)
    )
    return top_hits.filter(col("open_ahead") < page_size).drop("open_ahead")


def _compute_score_thresholds(hits: DataFrame, page_size: int) -> DataFrame:
    """Compute each canonical query's score thresholds (``bars``), per product type and overall.

    A threshold is the lowest score on a full page of unrestricted hits. Those hits are visible to every customer, so
    a hit that scores below any threshold after personalization can be pruned.
    """
    unrestricted = hits.filter(~is_restricted()).select(
        "meaning", "product_type", "product_id", "score"
    )
    per_type_and_overall = union_all(
        [
            unrestricted.filter(all_not_null("product_type")),
            unrestricted.drop("product_type"),
        ]
    )
    return (
        top_per_key(
            per_type_and_overall,
            ["meaning", "product_type"],
            [desc("score")],
            page_size,
        )
        .filter(col("position") == page_size)
        .groupBy("meaning")
        .agg(collect_list(struct("product_type", "score")).alias("bars"))
    )


def _build_viewer_profiles(
    searches: DataFrame, events: DataFrame, products: DataFrame, shoppers: DataFrame
) -> DataFrame:
    """Return visibility attributes and a product type affinity map (``tastes``) for each customer who searched."""
    views = events.filter(has_event_type("product_view") & all_not_null("customer_id"))
    affinities = (
        compute_type_affinity(
            deduplicate_events(views, "customer_id", "product_id"), products
        )
        .filter(all_not_null("product_type"))
        .groupBy("customer_id")
        .agg(
            map_from_entries(collect_list(struct("product_type", "affinity"))).alias(
                "tastes"
            )
        )
    )
    customers = (
        searches.filter(all_not_null("customer_id")).select("customer_id").distinct()
    )
    return with_shopper(customers, shoppers, *VIEWER_COLUMNS).join(
        affinities, "customer_id", "left"
    )


def _personalized_score(score: Column, product_type: Column) -> Column:
    return score * (
        1 + PERSONAL_BOOST * or_zero(try_element_at("tastes", product_type))
    )
