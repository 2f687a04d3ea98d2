"""Logistic regression with weights stored as a table and applied as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, exp, lit

from reconflow.operators.reshape import create_literal_df
from reconflow.session import materialize

INTERCEPT = "intercept"


def fit(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Fit the model and return one row of weights: the intercept and one column per feature.

    Identical feature vectors are aggregated first, so with coarse features each solver iteration
    reads only a few rows, regardless of the training set size. A prior of one pseudo-observation
    per weight, labelled 0.5, keeps the weights finite when the data is separable, constant or
    empty.
    """
    values = array(lit(1.0), *(col(name).cast("double") for name in feature_cols))
    aggregated = training_df.groupBy(values.alias("values")).agg(
        avg(col(label_col).cast("double")).alias("label"), count("*").alias("weight")
    )
    weight_names = [INTERCEPT, *feature_cols]
    prior = training_df.sparkSession.range(len(weight_names), numPartitions=1).select(
        array(*((col("id") == i).cast("double") for i in range(len(weight_names)))),
        lit(0.5),
        lit(1),
    )
    data = materialize(aggregated.union(prior)).withColumn(
        "features", array_to_vector("values")
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", fitIntercept=False, weightCol="weight", tol=1e-3
    )
    weights = estimator.fit(data).coefficients.toArray().tolist()
    return create_literal_df(
        training_df.sparkSession, [dict(zip(weight_names, weights))]
    )


def probability(weights: DataFrame) -> Column:
    """Return the predicted probability as an expression over the fitted feature columns."""
    coefficients = weights.first().asDict()
    margin = lit(coefficients.pop(INTERCEPT))
    for name, weight in coefficients.items():
        margin += weight * col(name).cast("double")
    return 1 / (1 + exp(-margin))
