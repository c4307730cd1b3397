"""Bag-of-words models for spam and sentiment."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    log2,
    lower,
    substring_index,
)

from tallyhouse.functions.columns import or_unknown
from tallyhouse.functions.text import words
from tallyhouse.operators import classifier

NEGATIVE_RATING_THRESHOLD = 3
# Number of feature hashing buckets. Every token is hashed, regardless of frequency.
HASHED_FEATURES = 2**18


def text_tokens() -> Column:
    """Tokenize a review's title and content into distinct lowercase words."""
    return array_distinct(words(lower(concat_ws(" ", "title", "content"))))


def spam_tokens() -> Column:
    """Return a review's text tokens, plus tokens for its rating, IP subnet and length bucket."""
    metadata_features = {
        "rating": col("rating"),
        "network": substring_index("ip_address", ".", 3),
        "length": floor(log2(length("content") + 1)),
    }
    metadata_tokens = (
        concat(lit(f"{name}="), or_unknown(feature))
        for name, feature in metadata_features.items()
    )
    return concat(text_tokens(), array(*metadata_tokens))


def train(reviews: DataFrame, label_column: str) -> PipelineModel:
    """Train a classifier on ``tokens``. Elastic net regularization zeroes the weights of uninformative tokens.

    Only observed hashes are indexed, which keeps the model compact. The vocabulary fits them all, so no token is dropped.
    """
    hash_expr = (
        f"transform(tokens, token -> string(pmod(hash(token), {HASHED_FEATURES})))"
    )
    hasher = SQLTransformer(statement=f"SELECT *, {hash_expr} AS hashes FROM __THIS__")
    vectorizer = CountVectorizer(
        inputCol="hashes", outputCol="features", vocabSize=HASHED_FEATURES, binary=True
    )
    reg_params = {"regParam": 0.004, "elasticNetParam": 0.8, "standardization": False}
    return classifier.train(
        reviews.select("tokens", label_column),
        [hasher, vectorizer],
        label_column,
        maxIter=25,
        **reg_params,
    )
