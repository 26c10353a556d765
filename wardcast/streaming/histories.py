"""Patient histories kept in a stream's own tables, so micro-batches never scan the stored stays.

A history has two layers: a snapshot of the feature-relevant stored stays, taken when the stream
first starts, and the latest message for each stay, which overrides it. Both are tables. Nothing
expires, since a stay from any year may be reopened, but a patient has at most one stay per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_from_unix_date,
    expr,
    lead,
    lit,
    unix_date,
)

from wardcast.functions.stays import has_flag, is_open
from wardcast.operators.history import LOOK_BACK_MONTHS, history_columns
from wardcast.operators.skew import broadcast_or_merge, prefilter_for_join
from wardcast.operators.stays import discharged_stays
from wardcast.schema import FEATURES, STAY, STAY_KEY
from wardcast.scratch import materialise


def filter_feature_relevant_stays(stored_stays: DataFrame) -> DataFrame:
    """Return the stays that can affect a feature: those that are open or have a flag set."""
    return stored_stays.filter(is_open() | has_flag())


def build_updated_histories(
    batch: DataFrame, snapshot: DataFrame, latest_messages: DataFrame
) -> DataFrame:
    """Return the stays of each patient in ``batch``, from the start of the look-back window onwards.

    ``latest_messages`` overrides matching stays in ``snapshot`` and adds new ones. The ``since``
    column holds the patient's earliest admission date in the batch.
    """
    batch_patients = materialise(
        batch.groupBy("patient_id").agg(F.min("admission_date").alias("since"))
    )
    look_back_start = add_months("since", -LOOK_BACK_MONTHS)
    agg_exprs = (
        count("*"),
        F.min(unix_date(look_back_start)),
        F.min("patient_id"),
        F.max("patient_id"),
    )
    n_patients, min_epoch_day, *patient_range = batch_patients.agg(*agg_exprs).first()

    def prepare_layer(stays: DataFrame, precedence: int) -> DataFrame:
        # Literal bounds are pushed down to Parquet to skip files and pages.
        is_recent = col("admission_date") >= date_from_unix_date(lit(min_epoch_day))
        pruned = stays.filter(is_recent & col("patient_id").between(*patient_range))
        return pruned.select(*STAY.names, lit(precedence).alias("layer"))

    versions = prepare_layer(snapshot, 0).union(prepare_layer(latest_messages, 1))
    patient_window = Window.partitionBy("patient_id").orderBy("admission_date", "layer")
    return (
        prefilter_for_join(versions, batch_patients, ["patient_id"], n_patients)
        .join(broadcast_or_merge(batch_patients, n_patients), "patient_id")
        .filter(col("admission_date") >= look_back_start)
        .withColumn("next_day", lead("admission_date").over(patient_window))
        .filter("next_day IS DISTINCT FROM admission_date")
        .select(*STAY.names, "since")
    )


def recompute_subject_features(histories: DataFrame) -> DataFrame:
    """Return the key and recomputed features of the open stays affected by the changes."""
    features = histories.withColumns(history_columns())
    return features.filter(is_open() & expr("admission_date >= since")).select(
        FEATURES.names
    )


def get_discharged_stay_keys(batch: DataFrame) -> DataFrame:
    return discharged_stays(batch).select(STAY_KEY)
