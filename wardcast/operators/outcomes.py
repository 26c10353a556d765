"""Observed readmission rates and time to readmission for discharged patients.

Each operator aggregates stays to counts before applying its windows, so window size depends on the
date range and the number of postcodes, not on the number of stays.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    least,
    lit,
    month,
    product,
    trunc,
    try_divide,
    year,
)

from wardcast.functions.timeline import next_emergency_date
from wardcast.operators.labels import labelled_discharges
from wardcast.operators.stays import discharged_stays
from wardcast.policy import AS_OF
from wardcast.schema import LABEL


def readmission_counts() -> list[Column]:
    """Return the ``n_stays`` and ``n_readmitted`` aggregate expressions for labelled stays."""
    return [count("*").alias("n_stays"), F.sum(LABEL).alias("n_readmitted")]


def with_readmission_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("readmission_rate", col("n_readmitted") / col("n_stays"))


def readmission_rate_by_month(stays: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Compute monthly and trailing readmission rates by admission type, using calendar months."""
    month_index = year("admission_month") * 12 + month("admission_month")
    window = (
        Window.partitionBy("is_emergency")
        .orderBy(month_index)
        .rangeBetween(1 - trailing_months, 0)
    )
    counts = (
        labelled_discharges(stays)
        .groupBy(
            trunc("admission_date", "month").alias("admission_month"), "is_emergency"
        )
        .agg(*readmission_counts())
    )
    trailing_rate = F.sum("n_readmitted").over(window) / F.sum("n_stays").over(window)
    return with_readmission_rate(counts).withColumn("trailing_rate", trailing_rate)


def standardised_readmission_ratio(stays: DataFrame) -> DataFrame:
    """Compute observed/expected readmissions per postcode, adjusted for age and admission type."""
    strata = ["age", "is_emergency"]
    window = Window.partitionBy(strata)
    stratum_rate = F.sum("n_readmitted").over(window) / F.sum("n_stays").over(window)
    return (
        labelled_discharges(stays)
        .groupBy("postcode", *strata)
        .agg(*readmission_counts())
        .withColumn("expected", col("n_stays") * stratum_rate)
        .groupBy("postcode")
        .agg(
            F.sum("n_stays").alias("n_stays"),
            F.sum("n_readmitted").alias("n_observed"),
            F.sum("expected").alias("n_expected"),
        )
        .withColumn("ratio", try_divide("n_observed", "n_expected"))
    )


def time_to_readmission(stays: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute Kaplan-Meier curves of days from admission to the next emergency, by admission type.

    Stays with no subsequent emergency by ``as_of`` are right-censored at that date.
    """
    next_emergency = col("next_emergency_date")
    days_after = datediff(least(next_emergency, lit(as_of)), "admission_date")
    exits = (
        discharged_stays(stays.withColumn("next_emergency_date", next_emergency_date()))
        .filter(col("admission_date") < as_of)
        .groupBy("is_emergency", days_after.alias("days_after"))
        .agg(
            count("*").alias("n_exits"),
            count_if(next_emergency <= as_of).alias("n_events"),
        )
    )
    window = Window.partitionBy("is_emergency")
    conditional_survival = 1 - col("n_events") / col("n_at_risk")
    return (
        exits.withColumn(
            "n_at_risk", F.sum("n_exits").over(window.orderBy(desc("days_after")))
        )
        .filter(col("n_events") > 0)
        .withColumn(
            "survival", product(conditional_survival).over(window.orderBy("days_after"))
        )
        .select("is_emergency", "days_after", "n_at_risk", "n_events", "survival")
    )
