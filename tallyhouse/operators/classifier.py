"""Shared training, persistence, scoring and evaluation helpers for binary classifiers."""

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count_if, lit

from tallyhouse.functions.columns import or_unknown
from tallyhouse.functions.numbers import mean, safe_divide, total
from tallyhouse.plans.frames import materialize
from tallyhouse.plans.ordered import running_sum, scan
from tallyhouse.sources.store import Store

# Round scores so they do not depend on the order in which gradients are summed across tasks.
SCORE_DECIMALS = 6


def traits(*column_names: str) -> Column:
    """Encode categorical columns as an array of ``name=value`` tokens for feature hashing."""
    return array(*(concat(lit(f"{name}="), or_unknown(name)) for name in column_names))


def train(
    examples: DataFrame,
    featurizers: Sequence[Transformer],
    label_col: str,
    **hyperparams: float,
) -> PipelineModel:
    """Fit a logistic regression with ``hyperparams`` on the ``features`` column produced by the featurizers.

    ``examples`` must contain a boolean label and only numeric or array inputs. One dummy example per class is added so
    that an empty or single-class training set still produces a usable model.
    """
    input_types = {name: dtype for name, dtype in examples.dtypes if name != label_col}
    dummy_examples = examples.sparkSession.range(0, 2, 1, 1).select(
        (col("id") == 1).alias(label_col),
        *(
            lit([0] if "array" in dtype else 0).cast(dtype).alias(name)
            for name, dtype in input_types.items()
        ),
    )
    training = materialize(
        examples.unionByName(dummy_examples).withColumn(
            "_label", col(label_col).cast("double")
        )
    )
    regression = LogisticRegression(labelCol="_label", family="binomial", **hyperparams)
    return Pipeline(stages=[*featurizers, regression]).fit(training)


def save_and_reload(model: PipelineModel, store: Store, name: str) -> PipelineModel:
    """Save the model to a new directory in the store and reload it, so that scoring uses the persisted model."""
    path = f"{store.path}/{name}/{uuid.uuid4().hex}"
    model.save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame, score_col: str) -> DataFrame:
    """Add the probability of the positive class as ``score_col``."""
    probability = F.round(vector_to_array(col("probability"))[1], SCORE_DECIMALS)
    return model.transform(df).select(*df.columns, probability.alias(score_col))


def evaluate_predictions(
    predictions: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Return a single row with the class counts, exact ROC AUC and Brier score of the labelled rows."""
    label = col(label_col)
    by_score = (
        predictions.filter(label.isNotNull())
        .groupBy(score_col)
        .agg(
            count_if(label).alias("positives"),
            count_if(~label).alias("negatives"),
            mean(F.pow(col(score_col) - label.cast("int"), 2)).alias("squared_error"),
        )
    )
    ranked = scan(
        by_score,
        [],
        [score_col],
        lower_negatives=running_sum("negatives", inclusive=False),
    )
    row_count = col("positives") + col("negatives")
    concordant_pairs = F.sum(
        col("positives") * (col("lower_negatives") + col("negatives") / 2)
    )
    return ranked.agg(
        total("positives").alias("positives"),
        total("negatives").alias("negatives"),
        safe_divide(
            safe_divide(concordant_pairs, F.sum("positives")), F.sum("negatives")
        ).alias("area_under_roc"),
        safe_divide(F.sum(col("squared_error") * row_count), F.sum(row_count)).alias(
            "brier_score"
        ),
    )
