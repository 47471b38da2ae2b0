"""Logistic regression shared by the binary classification models."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from footfall.sinks.scratch import stage_with_metrics


def fit_probability_column(
    examples: DataFrame, label: str, features: list[Column]
) -> Column:
    """Fit a model for the boolean ``label`` and return its probability as a column expression.

    Falls back to the smoothed base rate if the training set is empty or has only one class.
    """
    training, metrics = stage_with_metrics(
        examples.select(
            col(label).cast("double").alias("label"),
            array(*(feature.cast("double") for feature in features)).alias("features"),
        ),
        total=count("*"),
        positive=count_if(col("label") == 1),
    )
    if metrics["positive"] in (0, metrics["total"]):
        return lit((metrics["positive"] + 1) / (metrics["total"] + 2))
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        training.withColumn("features", array_to_vector("features"))
    )
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
