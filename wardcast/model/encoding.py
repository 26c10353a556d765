"""Encode the sixteen predictors as numeric features.

Only the postcode encoding needs fitting. Risk models use the target-encoded readmission rate from
:mod:`wardcast.model.postcodes`. A one-hot encoding is available for other tools.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    when,
)

from wardcast.operators.skew import prepare_lookup
from wardcast.schema import NUMERIC_PREDICTORS, STAY_KEY

_LOG_ODDS = "ln((0.001D + {0}) / (1.001D - {0}))"
# Scale age and emergency count to match the binary flags, so that one regularisation penalty suits
# all predictors and outliers, such as a patient who attends daily, do not dominate the fit.
_NUMERIC_INPUT_SQL = {name: f"double({name})" for name in NUMERIC_PREDICTORS} | {
    "age": "age / 40",
    "emergencies_12m": "log1p(emergencies_12m)",
    "postcode": f"{_LOG_ODDS.format('postcode_rate')} - {_LOG_ODDS.format('all_rate')}",
}


@dataclass(frozen=True)
class PredictorEncoding:
    """A fitted encoding. ``vocabulary`` has the columns ``postcode`` and ``n_stays``."""

    vocabulary: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> "PredictorEncoding":
        return cls(df.groupBy("postcode").agg(count("*").alias("n_stays")))

    def named_features(self, df: DataFrame) -> DataFrame:
        """Unpivot each stay's unscaled, non-zero features to ``feature_name``/``feature_value``.

        The postcode is encoded as ``postcode=<value>``, or ``postcode_unseen`` if out of vocabulary.
        """
        indicator = when(col("n_stays").isNull(), "postcode_unseen").otherwise(
            concat(lit("postcode="), "postcode")
        )
        names = array(*map(lit, NUMERIC_PREDICTORS), indicator)
        values = array(
            *(col(name).cast("double") for name in NUMERIC_PREDICTORS), lit(1.0)
        )
        features = inline(arrays_zip(names, values)).alias(
            "feature_name", "feature_value"
        )
        return (
            df.join(prepare_lookup(self.vocabulary), "postcode", "left")
            .select(*STAY_KEY, features)
            .filter(col("feature_value") != 0)
        )


def model_inputs() -> list[Column]:
    """Return the numeric feature expressions. Requires the predictor and postcode rate columns."""
    return [expr(sql).alias(name) for name, sql in _NUMERIC_INPUT_SQL.items()]


def with_vectors(df: DataFrame) -> DataFrame:
    """Add the MLlib ``features`` vector. Requires the predictor and postcode rate columns."""
    return df.withColumn("features", array_to_vector(array(*model_inputs())))


def dot_product(weights: Sequence[float]) -> Column:
    """Compute the dot product of a row's ``features`` and ``weights`` without building the vector.

    MLlib models run as JVM UDFs that box and unbox every row; this stays in whole-stage codegen.
    """
    terms = zip(weights, _NUMERIC_INPUT_SQL.values(), strict=True)
    return expr(" + ".join(f"{weight!r}D * ({sql})" for weight, sql in terms))
