"""Jobs that monitor the accuracy, calibration and drift of production risk scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardcast.model.calibration import Calibration, expected_readmissions
from wardcast.operators import accuracy, predictors, sketches
from wardcast.policy import AS_OF
from wardcast.sources.inputs import read_admissions, read_scores


def rag_outcomes(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count readmissions by RAG (Red/Amber/Green) rating."""
    return accuracy.rag_outcomes(read_admissions(spark, data_dir), as_of)


def score_calibration(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare stored risk scores with observed readmission rates in ten equal-width bins."""
    return accuracy.score_calibration(read_admissions(spark, data_dir), as_of)


def score_roc_area(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the exact ROC AUC of the stored risk scores for each admission year."""
    return accuracy.roc_area_by_year(read_admissions(spark, data_dir), as_of)


def roc_area_by_patient_group(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare the ROC AUC of the stored risk scores across age groups and admission types."""
    return accuracy.roc_area_by_patient_group(read_admissions(spark, data_dir), as_of)


def compare_scorers(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Test whether the external scorer ranks readmissions better than the stored risk scores."""
    stays = read_admissions(spark, data_dir)
    return accuracy.compare_scorers(stays, read_scores(spark, data_dir), as_of)


def risk_threshold_tradeoffs(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the trade-off between workload and recall at each possible Amber or Red threshold."""
    return accuracy.threshold_tradeoffs(read_admissions(spark, data_dir), as_of)


def recalibrate_stored_risk(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Recalibrate each stored risk score against observed readmission rates."""
    calibration = Calibration.fit(
        accuracy.final_outcomes(read_admissions(spark, data_dir), as_of)
    )
    return calibration.apply(calibration.counts)


def expected_readmissions_by_postcode(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each postcode's readmissions from the recalibrated risk scores of its open stays."""
    stays = read_admissions(spark, data_dir)
    return expected_readmissions(
        stays, Calibration.fit(accuracy.final_outcomes(stays, as_of))
    )


def predictor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each predictor's drift between the training stays and the open stays."""
    return predictors.predictor_drift(read_admissions(spark, data_dir))


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate risk quantiles for each scoring run to help detect score drift."""
    return sketches.risk_quantiles(read_scores(spark, data_dir))
