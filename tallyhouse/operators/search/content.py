"""Full-text search over help articles, blog posts, FAQs and policy pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join

from tallyhouse.functions.commerce import not_deleted
from tallyhouse.functions.events import has_status
from tallyhouse.operators.search import retrieval

FIELD_WEIGHTS = {"title": 3, "body": 1, "tags": 1}
PAGE_SIZE = 10


def build_index(pages: DataFrame) -> DataFrame:
    """Tokenize each searchable field of the published pages, keeping the page's ``content_type``."""
    published = pages.filter(has_status("published") & not_deleted()).withColumn(
        "tags", array_join("tags", " ")
    )
    return retrieval.tokenize(
        published, FIELD_WEIGHTS, keep=["content_id", "content_type"]
    )


def search(
    index: DataFrame, phrases: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the top pages per phrase by BM25, using term statistics from only the pages in ``index``."""
    hits = retrieval.rank_tokenized_documents(index, phrases, FIELD_WEIGHTS, page_size)
    return hits.select("phrase", "position", "content_id", "content_type", "score")
