"""Catalog jobs."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.times import SNAPSHOT
from tallyhouse.operators.catalog import imports, products, trees
from tallyhouse.plans.frames import materialize
from tallyhouse.plans.paging import (
    SortKey,
    get_page_after,
    get_page_by_number,
    paginate,
)
from tallyhouse.sources.feeds import CATALOG, parse_csv
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store


def catalog_views_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish new versions of ``product_view`` and ``category_statistics``, and return the latter."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    view = store.publish(
        "product_view", products.product_view(shop.products, shop.nodes)
    )
    return store.publish("category_statistics", products.category_statistics(view))


def hierarchy_closure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the category and location closure table as ``tree_closure``, flagging cycles and missing parents."""
    return Store(spark, output_dir).publish(
        "tree_closure", trees.build_closure_table(Shop(spark, data_dir).nodes)
    )


def attribute_grid(
    spark: SparkSession,
    data_dir: str,
    attributes: Mapping[str, str] | None = None,
    page_size: int = 20,
    page: int | None = None,
    after: Mapping[str, object] | None = None,
) -> DataFrame:
    """Pivot product attributes into columns, sort by the first attribute in descending order, and paginate.

    ``attributes`` maps each code to its type: text, number or boolean. To fetch a single page, pass a ``page`` number
    or pass the last row of the previous page as ``after`` (keyset pagination).
    """
    attributes = attributes or products.GRID_ATTRIBUTES
    grid = products.flatten_attributes(Shop(spark, data_dir).products, attributes)
    sort_keys = [
        SortKey(next(iter(attributes)), descending=True),
        SortKey("product_id"),
    ]
    if page is not None:
        return get_page_by_number(grid, sort_keys, page_size, page)
    return (
        paginate(grid, sort_keys, page_size)
        if after is None
        else get_page_after(grid, sort_keys, page_size, after)
    )


def variant_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a variant SKU for every combination of each product's options, such as size and colour."""
    return products.expand_variants(Shop(spark, data_dir).products)


def product_bulk_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
) -> DataFrame:
    """Upsert seller CSV uploads into the ``products`` table and return a per-line report.

    Also writes ``import_summary`` and ``import_errors`` as CSV. The catalog upsert is idempotent.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    catalog = imports.soft_delete_superseded_drafts(
        store.working_copy("products", shop.products, "product_id"), as_of
    )
    validated_lines = materialize(
        imports.validate_import_lines(parse_csv(shop.landing, CATALOG))
    )
    latest_lines = materialize(imports.get_latest_valid_lines(validated_lines, catalog))
    imported_catalog = store.publish(
        "products", imports.upsert_catalog(catalog, latest_lines, as_of)
    )
    report = materialize(
        imports.build_import_report(validated_lines, latest_lines, imported_catalog)
    )
    store.table("import_summary", file_format="csv").replace(
        imports.import_summary(report)
    )
    store.table("import_errors", file_format="csv").replace(
        report.filter(col("error").isNotNull())
    )
    return report
