"""Calibrate risk scores, which rank patients well, into reliable probabilities."""

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, when

from wardcast.functions.risk import is_probability
from wardcast.operators.outcomes import readmission_counts, with_readmission_rate
from wardcast.operators.stays import open_stays
from wardcast.scratch import materialise


@dataclass(frozen=True)
class Calibration:
    """Isotonic regression of observed outcomes on risk scores.

    ``counts`` holds the stay and readmission counts for each distinct risk in the calibration data.
    """

    counts: DataFrame
    fitted: IsotonicRegressionModel

    @classmethod
    def fit(cls, outcomes: DataFrame) -> "Calibration":
        """Fit with MLlib, which pools adjacent risks per range partition, then merges the pools."""
        valid_outcomes = outcomes.filter(is_probability(col("risk")))
        counts = materialise(valid_outcomes.groupBy("risk").agg(*readmission_counts()))
        regression = IsotonicRegression(
            featuresCol="risk", labelCol="readmission_rate", weightCol="n_stays"
        )
        return cls(counts, regression.fit(with_readmission_rate(counts)))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``calibrated_risk``; null if ``risk`` is null or the calibration data was empty."""
        is_fitted = lit(len(self.fitted.boundaries) > 0)
        calibrated_risk = when(is_fitted & col("risk").isNotNull(), col("prediction"))
        predictions = self.fitted.transform(df)
        return predictions.select(*df.columns, calibrated_risk.alias("calibrated_risk"))


def expected_readmissions(stays: DataFrame, calibration: Calibration) -> DataFrame:
    """Return the expected number of readmissions among scored open stays, by postcode.

    ``standard_deviation`` is the standard deviation of that count, assuming independent outcomes.
    """
    probability = col("calibrated_risk")
    return (
        calibration.apply(open_stays(stays))
        .groupBy("postcode")
        .agg(
            count("*").alias("n_open"),
            count("risk").alias("n_scored"),
            F.sum(probability).alias("n_expected"),
            sqrt(F.sum(probability * (1 - probability))).alias("standard_deviation"),
        )
    )
