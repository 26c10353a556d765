"""Jobs that validate candidate stays, allocate beds and measure hospital utilisation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators import acceptance, beds, overlaps, sketches, stays
from wardcast.policy import AS_OF, BED_CAPACITY, FIRST_DAY
from wardcast.sources.inputs import read_admissions, read_candidates
from wardcast.sources.warehouse import Warehouse


def overlapping_stays(
    spark: SparkSession, data_dir: str, *, rule: str = "endpoints"
) -> DataFrame:
    """Return candidate stays that span a stored admission or discharge date of the same patient.

    With the rule ``full``, any day shared with a stored stay counts as an overlap.
    """
    return overlaps.overlapping_stays(
        read_candidates(spark, data_dir), read_admissions(spark, data_dir), rule
    )


def candidates_without_open_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate stays of patients who have no open stay."""
    return overlaps.without_open_stay(
        read_candidates(spark, data_dir), read_admissions(spark, data_dir)
    )


def screen_incoming_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each candidate stay against the stored stays and report any rejection reason."""
    return overlaps.screen_stays(
        read_candidates(spark, data_dir), read_admissions(spark, data_dir)
    )


def resolve_stay_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve overlaps among a patient's candidate stays in favour of the one proposed first."""
    return acceptance.accept_in_order(read_candidates(spark, data_dir))


def allocate_beds(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    capacity: int = BED_CAPACITY,
) -> DataFrame:
    """Allocate beds to ongoing candidate stays up to ``capacity``; end the rest on ``as_of``."""
    return beds.allocate_beds(read_candidates(spark, data_dir), as_of, capacity)


def daily_bed_occupancy(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    as_of: date = AS_OF,
    capacity: int = BED_CAPACITY,
) -> DataFrame:
    """Compute the midnight census for each day and flag the days over capacity."""
    return beds.daily_occupancy(
        read_admissions(spark, data_dir), first_day, as_of, capacity
    )


def continuous_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stays that share a day, such as transfers, into continuous hospital spells."""
    return stays.continuous_spells(read_admissions(spark, data_dir))


def approx_patients_by_postcode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct patients admitted per postcode, by year and overall.

    The estimates come from the ``patient_sketches`` table, which this job writes. Its sketches can
    be merged for any other set of years or postcodes without rescanning the stays.
    """
    yearly_sketches = sketches.patient_sketches(read_admissions(spark, data_dir))
    stored_sketches = Warehouse(spark, out_dir)["patient_sketches"].replace(
        yearly_sketches
    )
    return sketches.patients_by_postcode(stored_sketches)


def approx_stay_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length-of-stay quantiles for each postcode and admission type."""
    return sketches.stay_length_quantiles(read_admissions(spark, data_dir))
