"""Stay filters, anomaly checks and gaps-and-islands grouping over each patient's timeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    lag,
    last,
    lead,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from wardcast.functions.risk import is_out_of_range
from wardcast.functions.stays import (
    has_reversed_dates,
    is_discharged,
    is_open,
    last_covered_day,
    open_end_sentinel,
)
from wardcast.functions.timeline import prior_stays_window, timeline_window
from wardcast.operators.skew import with_keys_in
from wardcast.policy import READMISSION_DAYS
from wardcast.schema import STAY_KEY


def open_stays(stays: DataFrame) -> DataFrame:
    """Return the stays of patients who are currently in hospital."""
    return stays.filter(is_open())


def discharged_stays(stays: DataFrame) -> DataFrame:
    return stays.filter(is_discharged())


def filter_by_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``patient_id`` occurs in ``patients``."""
    return with_keys_in(df, patients, ["patient_id"])


def stay_anomalies(stays: DataFrame) -> DataFrame:
    """Return invalid stays that the table's constraints do not catch, with a flag per anomaly."""
    has_later_stay = lead("admission_date").over(timeline_window()).isNotNull()
    anomalies = {
        "discharged_before_admission": has_reversed_dates(),
        "overlaps_earlier": _overlaps_earlier(),
        "open_with_later_stay": is_open() & has_later_stay,
        "risk_out_of_range": is_out_of_range(col("risk")),
    }
    return (
        stays.withColumns(anomalies)
        .select(*STAY_KEY, *anomalies)
        .filter(greatest(*anomalies))
    )


def without_overlaps(stays: DataFrame) -> DataFrame:
    """Drop each stay that begins on a day covered by an earlier stay of the same patient."""
    flagged = stays.withColumn("overlaps", _overlaps_earlier())
    return flagged.filter(~col("overlaps")).drop("overlaps")


def continuous_spells(stays: DataFrame) -> DataFrame:
    """Merge stays that overlap by at least a day into one row per continuous hospital spell."""
    covered_until = F.max(last_covered_day()).over(timeline_window())
    flagged = stays.withColumns(
        {"continues": _overlaps_earlier(), "until": covered_until}
    )
    return _last_of_each_run(flagged).select(
        "patient_id",
        col("first.admission_date").alias("spell_start"),
        nullif("until", open_end_sentinel()).alias("spell_end"),
        "n_stays",
        col("first.is_emergency").alias("starts_as_emergency"),
    )


def readmission_chains(
    stays: DataFrame, max_gap_days: int = READMISSION_DAYS
) -> DataFrame:
    """Return a row per chain of emergency readmissions admitted at most ``max_gap_days`` apart."""
    gap_days = datediff("admission_date", lag("admission_date").over(timeline_window()))
    is_readmission = col("is_emergency") & coalesce(
        gap_days <= max_gap_days, lit(False)
    )
    return (
        _last_of_each_run(stays.withColumn("continues", is_readmission))
        .filter(col("n_stays") > 1)
        .select(
            "patient_id",
            col("first.admission_date").alias("chain_start"),
            col("admission_date").alias("last_admission_date"),
            (col("n_stays") - 1).alias("n_readmissions"),
            is_open().alias("ends_open"),
        )
    )


def _overlaps_earlier() -> Column:
    covered_until = F.max(last_covered_day()).over(prior_stays_window())
    return coalesce(covered_until >= col("admission_date"), lit(False))


def _last_of_each_run(stays: DataFrame) -> DataFrame:
    """Return the last stay of each run, with the run's ``first`` stay and its ``n_stays``.

    A stay flagged ``continues`` belongs to the same run as the previous stay. Most runs are a
    single stay, so forward-filling over the timeline window is much cheaper than grouping by run.
    """
    current_stay = struct("position", "admission_date", "is_emergency")
    run_exprs = {
        "first": last(when(~col("continues"), current_stay), ignorenulls=True).over(
            timeline_window()
        ),
        "is_last": ~lead("continues", default=False).over(timeline_window()),
    }
    return (
        stays.withColumn("position", row_number().over(timeline_window()))
        .withColumns(run_exprs)
        .filter("is_last")
        .withColumn(
            "n_stays", (col("position") - col("first.position") + 1).cast("long")
        )
    )
