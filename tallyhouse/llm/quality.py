"""Quality filtering: flag documents whose text statistics are outliers for their language and source."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from tallyhouse.llm.frames import (
    carried,
    write_staging_table,
    sanitize_text,
    unpack_carried_columns,
)
from tallyhouse.llm.text_statistics import text_statistics
from tallyhouse.plans.frames import with_columns_evaluated_once

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Maps each feature expression to its minimum standard deviation. Square roots stabilize the variance of ratios.
# Document length is excluded so that long texts are not penalized.
_FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_words)": 0.04,
    "sqrt(n_repeat_words / n_words)": 0.12,
}
# Word count at which sampling noise doubles the variance of the features.
_NOISY_WORDS = 60
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def evaluate_quality(
    documents: DataFrame,
    text: str = "text",
    group_cols: Sequence[str] = ("lang", "source"),
    carry: Sequence[str] = ("doc_id",),
    support_fraction: float = 0.75,
    false_positive_rate: float = 1e-6,
    min_group_size: int = 50,
) -> DataFrame:
    """Return each document's counts (see ``text_statistics``), ``base_failed``, ``kept`` and a robust ``distance``.

    A document fails the base rules if it has fewer than ten words or over 20% of them are in repeated runs. The rest
    are scored against their group's minimum covariance determinant estimate, fitted on the most typical
    ``support_fraction`` of the group. They are kept unless their Mahalanobis distance is above the threshold that
    normally distributed data would exceed at ``false_positive_rate``. A group with fewer than ``min_group_size``
    documents falls back to the next broader estimate: its language, then the corpus. If the corpus is also too small,
    ``distance`` is null and only the base rules apply.

    A null text is treated as empty and fails the base rules; long texts are not truncated. A null language or source is
    a regular group value. Every input row, including duplicates, is used and produces one output row, so empty input
    gives empty output.
    """
    counts_df = with_columns_evaluated_once(
        documents.select(
            carried(carry),
            _nested_group_keys(group_cols).alias("groups"),
            sanitize_text(text).alias("text"),
        ),
        counts=text_statistics(col("text")),
    ).select("carried", "groups", "counts.*")
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    feature_vector = when(~base_failed, array(*map(expr, _FEATURES)))
    features_df = write_staging_table(
        counts_df.withColumns({"base_failed": base_failed, "point": feature_vector})
    )

    training_df = features_df.filter(~col("base_failed")).select(
        explode("groups").alias("group"), "point"
    )
    estimates = fit_robust_covariance(
        training_df, list(_FEATURES.values()), support_fraction, min_group_size
    )
    distance = sqrt(
        squared_mahalanobis_distance(len(_FEATURES))
        * col("n_words")
        / (col("n_words") + _NOISY_WORDS)
    )
    threshold = math.sqrt(chi_square_quantile(1 - false_positive_rate, len(_FEATURES)))
    scored_df = with_columns_evaluated_once(
        _with_narrowest_estimate(features_df, estimates, len(group_cols) + 1),
        distance=distance,
    ).withColumn(
        "kept", ~col("base_failed") & coalesce(col("distance") <= threshold, lit(True))
    )
    return unpack_carried_columns(
        scored_df, *_COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def _nested_group_keys(group_cols: Sequence[str]) -> Column:
    """Return a row's group key at each rollup level, from the most specific to the whole corpus."""
    values = [
        struct(col(name).isNull(), col(name).cast("string")) for name in group_cols
    ]
    return array(
        *(
            xxhash64(lit(depth), *values[:depth])
            for depth in range(len(group_cols), -1, -1)
        )
    )


def _with_narrowest_estimate(
    df: DataFrame, estimates: DataFrame, num_levels: int
) -> DataFrame:
    for level in range(num_levels):
        level_estimates = estimates.select(
            "group", struct("centre", "precision").alias(f"estimate_{level}")
        )
        df = df.withColumn("group", col("groups")[level]).join(
            level_estimates, "group", "left"
        )
    narrowest = coalesce(*(f"estimate_{level}" for level in range(num_levels)))
    return df.withColumns(
        {"centre": narrowest["centre"], "precision": narrowest["precision"]}
    )
