"""Logistic regression shared by the classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, try_divide

from mastline.runtime import materialize_with_metrics


def fit_logistic_regression(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression over the features.

    Features should be roughly unit scale, such as flags and logarithms. Duplicate examples are aggregated
    into weighted rows, so each solver iteration processes them only once. If only one class is present,
    the probability is the positive rate (0 or 1); with no examples, it is 0.5.
    """
    feature_array = array(*(col(name).cast("double") for name in feature_cols))
    weighted = examples.groupBy(
        feature_array.alias("features"), col(label_col).cast("double").alias("label")
    ).count()
    weighted, metrics = materialize_with_metrics(
        weighted, share=try_divide(F.sum(col("label") * col("count")), F.sum("count"))
    )
    positive_rate = 0.5 if metrics["share"] is None else metrics["share"]
    if metrics["share"] in (None, 0.0, 1.0):
        return lit(positive_rate)
    regression = LogisticRegression(weightCol="count", regParam=penalty, tol=1e-4)
    model = regression.fit(
        weighted.withColumn("features", array_to_vector(col("features")))
    )
    terms = (
        col(name).cast("double") * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-(sum(terms) + model.intercept)))
