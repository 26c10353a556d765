"""Jobs that analyse observed readmission outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators import combinations, outcomes, predictors, stays
from wardcast.policy import AS_OF
from wardcast.sources.inputs import read_admissions


def readmission_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and trailing 12-month readmission rates for planned and emergency stays."""
    return outcomes.readmission_rate_by_month(read_admissions(spark, data_dir))


def readmission_rate_by_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate per predictor value, to show each predictor's signal."""
    return predictors.readmission_rate_by_predictor(read_admissions(spark, data_dir))


def condition_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of co-occurring past conditions and compare each set's risk with its subsets'."""
    return combinations.condition_combinations(read_admissions(spark, data_dir))


def standardised_readmission_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each postcode's observed-to-expected readmission ratio, adjusted for case mix."""
    return outcomes.standardised_readmission_ratio(read_admissions(spark, data_dir))


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each patient's chains of one or more consecutive emergency readmissions."""
    return stays.readmission_chains(read_admissions(spark, data_dir))


def time_to_readmission(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate Kaplan-Meier curves for days from admission to the next emergency admission."""
    return outcomes.time_to_readmission(read_admissions(spark, data_dir), as_of)
