"""Fit, save and apply a logistic regression on named numeric columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, least, lit

from playmart.folders import Folder, materialize

# Clip log-odds so that probabilities stay strictly between 0 and 1 in floating point.
_MAX_LOG_ODDS = 20.0


def fit_and_save(examples: DataFrame, features: Sequence[str], folder: Folder) -> None:
    """Fit and save the model. `examples` must have the feature columns, a boolean `label` and a `weight`."""
    assembled = examples.selectExpr(
        f"array({', '.join(f'double({feature})' for feature in features)}) AS features",
        "double(label) AS label",
        "double(weight) AS weight",
    )
    # A half-weight example of each class acts as a prior, so single-class or empty input still yields a model.
    prior = folder.spark.range(0, 2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(features)})", "double(id)", "0.5D"
    )
    training = (
        materialize(assembled, "examples")
        .union(prior)
        .withColumn("features", array_to_vector("features"))
    )
    model = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=50, tol=1e-4
    ).fit(training)
    model.save(folder.path)


def predict_probability(features: Sequence[str], folder: Folder) -> Column:
    """Return the saved model's predicted probability as a native expression over the feature columns."""
    model = LogisticRegressionModel.load(folder.path)
    terms = (
        col(feature) * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    log_odds = greatest(
        lit(-_MAX_LOG_ODDS), least(sum(terms, lit(model.intercept)), lit(_MAX_LOG_ODDS))
    )
    return 1 / (1 + exp(-log_odds))
