"""Fitting and applying a logistic regression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onblock.functions.columns import row_sum
from onblock.sources.scratch import materialize_with_metrics

# A little regularisation keeps the fit finite where a feature separates the classes.
REGULARISATION = 1e-3
TOLERANCE = 1e-4


def fit_and_score(
    examples: DataFrame,
    keys: Sequence[str],
    label: str,
    is_training: Column,
    score_as: str,
) -> DataFrame:
    """Learn the boolean ``label`` from the training rows and give all others its probability.

    Every column but ``keys`` and ``label`` is a feature: a number or boolean that is never null.
    They are computed once. Without training rows there is no model, and the result is empty.
    """
    features = [name for name in examples.columns if name not in (*keys, label)]
    stored, seen = materialize_with_metrics(
        examples,
        rows=F.count_if(is_training),
        positive=F.count_if(is_training & F.col(label)),
    )
    if 0 < seen["positive"] < seen["rows"]:
        probability = _fitted_probability(stored.filter(is_training), features, label)
    else:
        # With a single class there is nothing to learn but how sure one can be of it.
        probability = F.lit((seen["positive"] + 1) / (seen["rows"] + 2))
    wanted = stored.filter(~is_training & F.lit(seen["rows"] > 0))
    return wanted.select(*keys, label, probability.alias(score_as))


def _fitted_probability(
    training: DataFrame, features: Sequence[str], label: str
) -> Column:
    """The model as a plain formula, so that scoring stays in generated code."""
    numbers = [F.col(feature).cast("double") for feature in features]
    points = training.select(
        array_to_vector(F.array(*numbers)).alias("features"),
        F.col(label).cast("double").alias("label"),
    )
    learner = LogisticRegression(
        family="binomial", regParam=REGULARISATION, tol=TOLERANCE
    )
    model = learner.fit(points)
    terms = [
        number * float(weight) for number, weight in zip(numbers, model.coefficients)
    ]
    return 1 / (1 + F.exp(-(model.intercept + row_sum(terms))))
