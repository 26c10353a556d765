"""Readmission labels: whether and when a stay was followed by an emergency admission."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    desc,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from wardcast.functions.stays import is_discharged
from wardcast.functions.timeline import next_emergency_date, readmitted
from wardcast.operators.stays import discharged_stays
from wardcast.policy import AS_OF, READMISSION_DAYS
from wardcast.schema import LABEL, STAY_KEY


def with_readmission_label(stays: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Add ``readmitted_<days>d``, measured from admission rather than discharge."""
    return stays.withColumn(f"readmitted_{days}d", readmitted(days))


def labelled_discharges(stays: DataFrame) -> DataFrame:
    """Return discharged stays with their label. Readmissions count even if still open."""
    return discharged_stays(with_readmission_label(stays))


def filter_complete_follow_up(labelled_df: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Keep rows admitted early enough for their label to be final on ``as_of``."""
    return labelled_df.filter(
        col("admission_date") <= as_of - timedelta(READMISSION_DAYS)
    )


def readmission_labels(stays: DataFrame) -> DataFrame:
    """Return each discharged stay's label and next emergency date, even beyond the label window."""
    label_cols = {"next_emergency_date": next_emergency_date(), LABEL: readmitted()}
    return discharged_stays(stays.withColumns(label_cols)).select(
        *STAY_KEY, *label_cols
    )


def discharge_based_labels(stays: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return the admission-based label alongside one measured from discharge.

    The discharge-based label is null until a readmission occurs or follow-up ends. Stays can
    overlap, so the first emergency after discharge may not be the patient's next one. Discharges
    and emergencies are therefore combined into one event timeline, scanned in reverse date order.
    """
    follow_up_start = greatest("discharge_date", date_add("admission_date", 1))
    discharge = struct(follow_up_start.alias("day"), lit(False).alias("is_return"))
    emergency = struct(col("admission_date").alias("day"), lit(True).alias("is_return"))
    events = array(
        when(is_discharged(), discharge), when(col("is_emergency"), emergency)
    )

    reverse_window = Window.partitionBy("patient_id").orderBy(desc("day"))
    next_emergency = F.min(when(col("is_return"), col("day"))).over(reverse_window)
    is_readmitted = datediff(next_emergency, "discharge_date") <= READMISSION_DAYS
    is_final = col("discharge_date") <= as_of - timedelta(READMISSION_DAYS)
    return (
        with_readmission_label(stays)
        .select(*STAY_KEY, "discharge_date", LABEL, inline(events))
        .filter(col("day").isNotNull())
        .withColumn(
            "readmitted_after_discharge", when(is_readmitted, 1).when(is_final, 0)
        )
        .filter(~col("is_return"))
        .select(*STAY_KEY, LABEL, "readmitted_after_discharge")
    )
