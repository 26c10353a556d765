"""The risk model and its default training procedure for datasets of any size."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, pmod, when, xxhash64, zeroifnull

from wardcast.model import newton
from wardcast.model.encoding import dot_product, model_inputs, with_vectors
from wardcast.model.postcodes import PostcodeEncoding, encoding_fold
from wardcast.operators.skew import broadcast_if_small
from wardcast.schema import LABEL, PREDICTORS
from wardcast.scratch import materialise, scratch_scope, staged

WEIGHT, EVIDENCE_FOLD = "weight", "evidence_fold"

# Ridge penalty in units of stays. It shrinks small-sample estimates and weakens as samples grow.
PRIOR_STAYS = 10
MIN_ROWS_PER_TASK = 25_000
# MLlib caches its training data. Above this many patterns, fit in a few file scans instead.
MOST_CACHED_PATTERNS = 500_000
STARTING_PATTERNS = 100_000


class MissingLabelError(ValueError):
    """Raised when one of the two classes has no training rows."""


@dataclass(frozen=True)
class RiskModel:
    """A classifier and the postcode encoding it was trained with.

    Linear models may also have ``effects``, a table of the log-odds ``effect`` per ``postcode``.
    """

    classifier: Model
    encoding: PostcodeEncoding
    effects: DataFrame | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Prepend a ``risk`` column with the predicted probability of readmission."""
        df = df.drop("risk")
        return self.score_placed(self.place(df)).select("risk", *df.columns)

    def place(self, df: DataFrame) -> DataFrame:
        """Enrich each row with its postcode encoding and, if available, its postcode effect."""
        encoded = self.encoding.with_rates(df).drop("area_rate", "district_rate")
        if self.effects is None:
            return encoded
        effects = broadcast_if_small(self.effects, self.encoding.n_postcodes)
        return encoded.join(effects, "postcode", "left")

    def score_placed(self, df: DataFrame) -> DataFrame:
        """Like :meth:`score`, for rows already enriched by :meth:`place`. Performs no joins."""
        scored, classifier = df, self.classifier
        if isinstance(classifier, LogisticRegressionModel):
            margin = classifier.intercept + dot_product(
                classifier.coefficients.toArray().tolist()
            )
            if self.effects is not None:
                margin += zeroifnull("effect")
            risk = 1 / (1 + exp(-margin))
        else:
            scored = classifier.transform(with_vectors(scored))
            risk = vector_to_array("probability")[1]
        return scored.select(risk.alias("risk"), *df.columns)


def fit_logistic(examples: DataFrame) -> RiskModel:
    """Fit a ridge logistic regression to all ``examples``."""
    with staged(to_patterns(examples, PREDICTORS)) as patterns:
        return fit_logistic_to_patterns(patterns)


def to_patterns(examples: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Group examples by ``input_cols``, label and encoding fold, with the row count as ``weight``.

    The fitted model is unchanged, but each iteration scans only the distinct patterns, whose count
    plateaus as the number of stays grows.
    """
    fold = encoding_fold().alias(EVIDENCE_FOLD)
    return examples.groupBy(*input_cols, LABEL, fold).agg(count("*").alias(WEIGHT))


def fit_logistic_to_patterns(
    patterns: DataFrame, like: RiskModel | None = None
) -> RiskModel:
    """Like :func:`fit_logistic`, for the materialised output of :func:`to_patterns`.

    Pass a model trained on similar data as ``like`` to warm-start a large fit and save iterations.
    """
    n_patterns, n_negative, n_positive = count_patterns(patterns)
    require_both_labels(n_negative, n_positive)
    fold = col(EVIDENCE_FOLD)
    postcode_stats = PostcodeEncoding.fit(patterns, fold, col(WEIGHT)).evidence
    encoding = PostcodeEncoding(materialise(postcode_stats))
    encoded = encoding.with_rates(patterns, fold)
    n_stays = n_negative + n_positive
    if n_patterns <= MOST_CACHED_PATTERNS:
        classifier = _fit_cached(encoded, n_patterns, n_stays)
    else:
        start = (
            _coefficients(like)
            if like
            else _initial_coefficients(patterns, n_patterns, encoding)
        )
        classifier = _fit_newton(encoded, start)
    model = RiskModel(classifier, encoding)
    return replace(model, effects=materialise(_postcode_effects(model.score(patterns))))


def _fit_cached(
    encoded: DataFrame, n_patterns: int, n_stays: int
) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        labelCol=LABEL,
        weightCol=WEIGHT,
        regParam=PRIOR_STAYS / n_stays,
        standardization=False,
        tol=1e-4,
    )
    return estimator.fit(spread(with_vectors(encoded), n_patterns))


def _coefficients(model: RiskModel) -> np.ndarray:
    return np.append(
        model.classifier.intercept, model.classifier.coefficients.toArray()
    )


def _initial_coefficients(
    patterns: DataFrame, n_patterns: int, encoding: PostcodeEncoding
) -> np.ndarray:
    """Estimate coefficients on a sample, used only to warm-start the fit on all patterns."""
    is_sampled = (
        pmod(xxhash64("*"), lit(math.ceil(n_patterns / STARTING_PATTERNS))) == 0
    )
    initial_guess = np.zeros(1 + len(PREDICTORS))
    with scratch_scope():
        sample = materialise(patterns.filter(is_sampled))
        n_sampled, n_negative, n_positive = count_patterns(sample)
        if not (n_negative and n_positive):
            return initial_guess
        initial_guess[0] = math.log(n_positive / n_negative)
        encoded = encoding.with_rates(sample, col(EVIDENCE_FOLD))
        train_df = materialise(encoded.select(LABEL, WEIGHT, *model_inputs()))
        return newton.minimise(spread(train_df, n_sampled), PRIOR_STAYS, initial_guess)


def _fit_newton(encoded: DataFrame, start: np.ndarray) -> LogisticRegressionModel:
    train_df = encoded.select(LABEL, WEIGHT, *model_inputs())
    intercept, *weights = newton.minimise(train_df, PRIOR_STAYS, start).tolist()
    # PySpark cannot construct a model from known coefficients, so use the JVM constructor.
    jvm_ml = encoded.sparkSession._jvm.org.apache.spark.ml
    coefficients = _py2java(encoded.sparkSession.sparkContext, Vectors.dense(weights))
    java_model = jvm_ml.classification.LogisticRegressionModel(
        "ridge_logistic", coefficients, intercept
    )
    return LogisticRegressionModel(java_model)._resetUid(java_model.uid())


def _postcode_effects(scored: DataFrame) -> DataFrame:
    """Estimate the residual effect per postcode that the shared rate coefficient does not explain.

    This is one Newton step for penalised one-hot postcode indicators. The indicators are mutually
    exclusive, so the step reduces to an aggregation and the result can remain a DataFrame.
    """
    risk, weight = col("risk"), col(WEIGHT)
    gradient = F.sum(weight * (col(LABEL) - risk))
    hessian = F.sum(weight * risk * (1 - risk))
    return scored.groupBy("postcode").agg(
        (gradient / (hessian + PRIOR_STAYS)).alias("effect")
    )


def count_patterns(patterns: DataFrame) -> tuple[int, int, int]:
    """Return the number of patterns and the numbers of negative and positive stays they represent."""
    stay_counts = [F.sum(when(col(LABEL) == label, col(WEIGHT))) for label in (0, 1)]
    return tuple(n or 0 for n in patterns.agg(count("*"), *stay_counts).first())


def require_both_labels(n_negative: int, n_positive: int) -> None:
    if not (n_negative and n_positive):
        raise MissingLabelError(
            f"Cannot train on {n_positive} readmitted and {n_negative} other stays."
        )


def spread(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce ``df`` to limit the per-task overhead incurred on every training iteration."""
    return df.coalesce(math.ceil(n_rows / MIN_ROWS_PER_TASK))
