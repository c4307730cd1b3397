"""Search jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim

from tallyhouse.functions.commerce import is_active_product, not_deleted
from tallyhouse.functions.events import has_status
from tallyhouse.functions.times import SNAPSHOT
from tallyhouse.operators.catalog.trees import with_category_name
from tallyhouse.operators.pricing.currency import HOME_CURRENCY
from tallyhouse.operators.pricing.prices import build_warehouse_offers
from tallyhouse.operators.search import (
    analysis,
    browsing,
    content,
    documents,
    personal,
    ranking,
    retrieval,
    suggestions,
    usage,
)
from tallyhouse.operators.search.browsing import ProductFilter
from tallyhouse.plans.frames import materialize, repartition_scan
from tallyhouse.sources.feeds import INDEX_DUMP, parse_csv, quarantine_malformed_records
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store, make_idempotency_token


def search_index_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
    status: str = "active",
    currency: str = HOME_CURRENCY,
) -> DataFrame:
    """Publish a new version of ``search_documents`` and append the run's counts to ``search_sync_runs``.

    Readers see the old version until the new one is complete. The expensive join of prices and stock is checkpointed
    in ``search_sync_offers``, so an interrupted sync resumes from there when rerun with the same options.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    runs_table = store.table("search_sync_runs")
    offers_table = store.table("search_sync_offers")
    run_number = runs_table.read().count() + 1 if runs_table.exists() else 1
    token = make_idempotency_token(run_number, as_of, status, currency)
    products = shop.products.filter(has_status(status) & not_deleted())

    offers_table.replace(
        build_warehouse_offers(shop.inventory, shop.prices, as_of, currency), token
    )
    index_table = store.table("search_documents")
    index_table.replace(
        documents.build(products, offers_table.read(), shop.nodes, shop.reviews), token
    )
    runs_table.append(
        documents.compute_sync_counts(products, index_table.read()).withColumn(
            "run_number", lit(run_number)
        )
    )
    return index_table.read()


def search_index_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the search index against the catalog. Writes ``skus_to_index`` and ``skus_to_delete``."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    index_dump = quarantine_malformed_records(
        parse_csv(shop.landing, INDEX_DUMP), store
    )
    findings = materialize(documents.drift(index_dump, shop.products))
    is_orphan = col("finding") == "orphan"
    store.table("skus_to_index").replace(findings.filter(~is_orphan).select("sku"))
    store.table("skus_to_delete").replace(findings.filter(is_orphan).select("sku"))
    return findings


def search_term_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the inverted index. Writes ``term_index`` sorted by term so that lookups scan few files."""
    index = materialize(analysis.term_index(_load_live_products(Shop(spark, data_dir))))
    return Store(spark, output_dir).publish("term_index", index, sort_by=["term"])


def bulk_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of BM25-ranked products for every logged search phrase."""
    shop = Shop(spark, data_dir)
    catalog = with_category_name(_load_live_products(shop), shop.nodes)
    return retrieval.search(catalog, analysis.get_distinct_phrases(shop.storefront))


def content_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    content_types: Sequence[str] = (),
    page_size: int = content.PAGE_SIZE,
) -> DataFrame:
    """Return the top content pages for every logged search, optionally filtered by ``content_types``.

    Rebuilds ``content_index``.
    """
    shop = Shop(spark, data_dir)
    index = Store(spark, output_dir).publish(
        "content_index",
        content.build_index(repartition_scan(shop.content, "content_id")),
    )
    filtered_index = (
        index.filter(col("content_type").isin(*content_types))
        if content_types
        else index
    )
    return content.search(
        filtered_index, analysis.get_distinct_phrases(shop.storefront), page_size
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with an exact phrase match for each double-quoted search query."""
    shop = Shop(spark, data_dir)
    query = trim("search_text")
    quoted_searches = shop.storefront.filter(
        query.startswith('"') & query.endswith('"')
    )
    return retrieval.match_exact_phrases(
        _load_live_products(shop), analysis.get_distinct_phrases(quoted_searches)
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute facet hit counts for every logged search phrase."""
    shop = Shop(spark, data_dir)
    hits = retrieval.match_product_names(
        _load_live_products(shop), analysis.get_distinct_phrases(shop.storefront)
    )
    return browsing.count_facets(hits, shop.products, shop.reviews)


def sale_listing(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT,
    wanted: ProductFilter | None = None,
) -> DataFrame:
    """Build the "on sale" page for each warehouse and category, with an optional product filter."""
    return browsing.build_sale_listing(
        _load_filtered_offers(Shop(spark, data_dir), as_of, wanted)
    )


def personalized_search(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT
) -> DataFrame:
    """Rerank each customer's search results by their product preferences, excluding restricted products."""
    shop = Shop(spark, data_dir)
    return personal.rerank(
        shop.storefront, shop.products, shop.shoppers, shop.orders, shop.lines, as_of
    )


def full_search_ranking(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT,
    wanted: ProductFilter | None = None,
    page_size: int = retrieval.PAGE_SIZE,
) -> DataFrame:
    """Replay each logged search and return its current result page, for offline ranking tuning."""
    shop = Shop(spark, data_dir)
    offers = _load_filtered_offers(shop, as_of, wanted)
    return ranking.rank(
        shop.storefront,
        shop.products,
        offers,
        shop.nodes,
        shop.shoppers,
        as_of,
        page_size,
    )


def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate "did you mean" suggestions for zero-result searches."""
    shop = Shop(spark, data_dir)
    return suggestions.suggest_corrections(shop.storefront, _load_live_products(shop))


def autocomplete_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build search autocomplete suggestions. Writes ``autocomplete`` sorted by prefix."""
    shop = Shop(spark, data_dir)
    completions = materialize(
        suggestions.build_completions(shop.storefront, shop.products, shop.nodes)
    )
    return Store(spark, output_dir).publish(
        "autocomplete", completions, sort_by=["prefix"]
    )


def trending_searches(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT
) -> DataFrame:
    """Return the top and rising searches for the last day, week and month."""
    return usage.compute_search_trends(Shop(spark, data_dir).storefront, as_of)


def search_effectiveness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute effectiveness metrics per search phrase. Writes ``search_effectiveness`` partitioned by day."""
    report = materialize(usage.compute_search_metrics(Shop(spark, data_dir).storefront))
    Store(spark, output_dir).table(
        "search_effectiveness", partition_by=["day"]
    ).replace(report)
    return report


def _load_live_products(shop: Shop) -> DataFrame:
    return repartition_scan(shop.products.filter(is_active_product()), "product_id")


def _load_filtered_offers(
    shop: Shop, as_of: datetime, wanted: ProductFilter | None
) -> DataFrame:
    offers = build_warehouse_offers(shop.inventory, shop.prices, as_of)
    return browsing.filter_offers(
        shop.products, offers, shop.reviews, wanted or ProductFilter()
    )
