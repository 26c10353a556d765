"""Jobs that generate synthetic patients and stays. Output is deterministic for a given seed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators import synthetic
from wardcast.policy import AS_OF, BED_CAPACITY, FIRST_DAY, SEED
from wardcast.sources.admissions import replace_admissions
from wardcast.sources.inputs import read_candidates, read_patients
from wardcast.sources.warehouse import Warehouse


def health_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each registered patient's health bias, used to generate synthetic stays."""
    return synthetic.with_health_bias(read_patients(spark, data_dir))


def synth_patients(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Generate a synthetic population of the same size as the patient register."""
    return synthetic.synth_patients(spark, read_patients(spark, data_dir).count(), seed)


def synth_stays(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Generate candidate stays for the registered patients."""
    return synthetic.synth_stays(read_patients(spark, data_dir), first_day, as_of, seed)


def synth_admission_flags(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Convert candidate stays to admissions by generating their emergency and condition flags."""
    return synthetic.synth_admissions(
        read_candidates(spark, data_dir), read_patients(spark, data_dir), seed
    )


def seed_test_admissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_patients: int | None = None,
    first_day: date = FIRST_DAY,
    as_of: date = AS_OF,
    capacity: int = BED_CAPACITY,
    seed: int = SEED,
) -> DataFrame:
    """Overwrite the admissions table with synthetic stays.

    Uses ``n_patients`` synthetic patients if given, otherwise the registered patients.
    """
    if n_patients is None:
        patients = read_patients(spark, data_dir)
    else:
        patients = synthetic.synth_patients(spark, n_patients, seed)
    warehouse = Warehouse(spark, out_dir)
    replace_admissions(
        warehouse, synthetic.synth_table(patients, first_day, as_of, capacity, seed)
    )
    return warehouse["admissions"].read()
