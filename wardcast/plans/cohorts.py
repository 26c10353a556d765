"""Jobs that build training data from discharged stays in postcodes that have an open stay."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators import cohorts
from wardcast.policy import SEED, TRAINING_ROWS_PER_CLASS
from wardcast.sources.inputs import read_admissions
from wardcast.sources.warehouse import Warehouse


def live_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the available training stays per class for each postcode with an open stay."""
    return cohorts.live_postcode_counts(read_admissions(spark, data_dir))


def training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    per_class: int = TRAINING_ROWS_PER_CLASS,
    seed: int = SEED,
) -> DataFrame:
    """Sample the stays used to train the model, with their predictors and labels."""
    return cohorts.training_set(read_admissions(spark, data_dir), per_class, seed=seed)


def training_set_fanout(
    spark: SparkSession,
    data_dir: str,
    *,
    per_class: int = TRAINING_ROWS_PER_CLASS,
    seed: int = SEED,
) -> DataFrame:
    """Sample the training set with the emergency count inflated by join fan-out.

    Intended for reconciliation with a join-based training query, not for training.
    """
    stays = read_admissions(spark, data_dir)
    return cohorts.training_set(stays, per_class, fanout_count=True, seed=seed)


def fanout_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the discharged stays whose emergency count a join-based training query inflates."""
    return cohorts.fanout_count_audit(read_admissions(spark, data_dir))


def training_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all stays eligible for the training set to ``training_candidates``."""
    candidates = cohorts.training_candidates(read_admissions(spark, data_dir))
    return Warehouse(spark, out_dir)["training_candidates"].replace(candidates)


def balanced_training_sample(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Return the largest possible class-balanced sample of eligible stays."""
    return cohorts.balanced_sample(read_admissions(spark, data_dir), seed)
