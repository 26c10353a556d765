"""Odds ratios from a logistic regression fitted to the whole population."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode

from wardcast.model.training import WEIGHT, count_patterns, spread, to_patterns
from wardcast.schema import (
    DOUBLE,
    LABEL,
    NUMERIC_PREDICTORS,
    STRING,
    columns,
    empty_dataframe,
)
from wardcast.scratch import staged

# L2 regularisation strength: weights the sum of squared coefficients against the mean log loss.
RIDGE_PENALTY = 0.0005
YEARS_PER_AGE_UNIT = 10

_TERMS = [*NUMERIC_PREDICTORS, "intercept"]


def odds_ratios(examples: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Return each numeric predictor's adjusted odds ratio (age in decades) and the baseline odds.

    The result is empty unless ``examples`` contains both classes.
    """
    spark = examples.sparkSession
    with staged(to_patterns(examples, NUMERIC_PREDICTORS)) as patterns:
        n_patterns, n_negative, n_positive = count_patterns(patterns)
        if not (n_negative and n_positive):
            return empty_dataframe(spark, columns(term=STRING, odds_ratio=DOUBLE))
        feature_cols = {
            "age": col("age") / YEARS_PER_AGE_UNIT,
            "is_emergency": col("is_emergency").cast("int"),
            "intercept": lit(1),
        }
        train_df = spread(patterns, n_patterns).withColumns(feature_cols)
        coefficients = _newton_step(train_df, _fit(train_df, penalty), penalty)
    return spark.createDataFrame(
        pa.table({"term": _TERMS, "odds_ratio": np.exp(coefficients)})
    )


def _fit(df: DataFrame, penalty: float) -> np.ndarray:
    # MLlib halves regParam. With tol=0 it runs until the loss stops decreasing.
    regression = LogisticRegression(
        labelCol=LABEL,
        weightCol=WEIGHT,
        regParam=2 * penalty,
        standardization=False,
        tol=0.0,
        maxIter=1_000,
    )
    assembler = VectorAssembler(inputCols=NUMERIC_PREDICTORS, outputCol="features")
    model = regression.fit(assembler.transform(df))
    return np.append(model.coefficients.toArray(), model.intercept)


def _newton_step(df: DataFrame, coefficients: np.ndarray, penalty: float) -> np.ndarray:
    """Refine the coefficients with one Newton step, in a single extra pass over the data.

    The loss is so flat near its minimum that it stops decreasing while half the digits of the
    coefficients are still inaccurate and depend on partitioning. The gradient remains informative.
    """
    products = (
        f"{b!r}D * {term}"
        for b, term in zip(coefficients.tolist(), _TERMS, strict=True)
    )
    scored = df.withColumn("p", expr(f"1 / (1 + exp(-({' + '.join(products)})))"))
    by_term = scored.select("*", posexplode(array(_TERMS)).alias("position", "x"))
    derivatives = [
        f"(p - {LABEL}) * x",
        *(f"p * (1 - p) * x * {term}" for term in _TERMS),
    ]
    weighted_means = (
        expr(f"sum({WEIGHT} * {sql}) / sum({WEIGHT})") for sql in derivatives
    )
    aggregates = np.array(
        sorted(by_term.groupBy("position").agg(*weighted_means).collect())
    )

    gradient = aggregates[:, 1]
    hessian = aggregates[:, 2:]
    ridge = np.diag([0 if term == "intercept" else 2 * penalty for term in _TERMS])
    step = np.linalg.solve(hessian + ridge, gradient + ridge @ coefficients)
    # Constant predictors already have a coefficient of exactly zero, so leave them unchanged.
    return np.where(coefficients == 0, 0, coefficients - step)
