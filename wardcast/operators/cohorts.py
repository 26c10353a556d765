"""Training cohort selection from discharged stays.

A postcode is *live* if it has at least one open stay. Discharged stays in live postcodes are
*eligible* for training.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, count_if, expr, greatest, lit, when

from wardcast.functions.stays import is_discharged, is_open
from wardcast.functions.timeline import emergency_count_sql, later_stay_count
from wardcast.operators.history import with_history_and_label
from wardcast.operators.labels import labelled_discharges, with_readmission_label
from wardcast.operators.sampling import (
    balance_classes,
    cap_per_class,
    class_sizes,
    sample_draw,
)
from wardcast.operators.skew import broadcast_if_small, with_keys_in
from wardcast.operators.stays import discharged_stays, filter_by_patients, open_stays
from wardcast.policy import SEED, TRAINING_ROWS_PER_CLASS
from wardcast.schema import FEATURES, LABEL, STAY_KEY
from wardcast.scratch import materialise

TRAINING_COLUMNS = [*FEATURES.names, LABEL]

# Stays shortlisted per requested row. Sufficient if at least 1 in 20 is an eligible readmission.
SHORTLIST_FACTOR = 25
SHORTLIST_GROWTH = 50


def live_postcodes(stays: DataFrame) -> DataFrame:
    return open_stays(stays).select("postcode").distinct()


def in_live_postcodes(rows: DataFrame, stays: DataFrame) -> DataFrame:
    """Filter ``rows`` to the postcodes that are live in ``stays``."""
    return with_keys_in(rows, live_postcodes(stays), ["postcode"])


def live_postcode_counts(stays: DataFrame) -> DataFrame:
    """Count open stays and eligible positive and negative stays per live postcode."""
    return (
        with_readmission_label(stays)
        .groupBy("postcode")
        .agg(
            count_if(is_open()).alias("n_open"),
            count_if(is_discharged() & (col(LABEL) == 1)).alias("n_positive"),
            count_if(is_discharged() & (col(LABEL) == 0)).alias("n_negative"),
        )
        .filter(col("n_open") > 0)
    )


def discharged_examples(stays: DataFrame) -> DataFrame:
    """Return the features and label of every discharged stay, regardless of eligibility."""
    return discharged_stays(with_history_and_label(stays)).select(TRAINING_COLUMNS)


def all_examples(stays: DataFrame) -> DataFrame:
    """Return the features and label of every stay. The label is null for open stays."""
    known_label = when(is_discharged(), col(LABEL))
    return (
        with_history_and_label(stays)
        .withColumn(LABEL, known_label)
        .select(TRAINING_COLUMNS)
    )


def training_candidates(stays: DataFrame) -> DataFrame:
    """Return the features and label of every eligible stay."""
    return in_live_postcodes(discharged_examples(stays), stays)


def training_set(
    stays: DataFrame,
    per_class: int = TRAINING_ROWS_PER_CLASS,
    fanout_count: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to ``per_class`` eligible stays per class and return their features and labels.

    The sample takes the lowest random draws in each class. Sampling shuffles only the columns
    needed for the label; features are then computed for the sampled patients only.

    ``fanout_count`` inflates ``emergencies_12m`` as described in :func:`fanout_count_audit`.
    """
    sampled = cap_per_class(_eligible_stays(stays), LABEL, STAY_KEY, per_class, seed)
    return _build_training_examples(sampled, stays, 2 * per_class, fanout_count)


def training_snapshot(
    stays: DataFrame, per_class: int = TRAINING_ROWS_PER_CLASS, seed: int = SEED
) -> DataFrame:
    """Eagerly compute the same sample as :func:`training_set` without a full-table shuffle.

    Draws depend only on the key, so the stays with the lowest draws can be labelled first, using
    only their patients' histories. If this shortlist fills both classes, it contains the whole
    sample. Otherwise it is expanded, up to the full table.
    """
    fraction = SHORTLIST_FACTOR * per_class / max(stays.count(), 1)
    while True:
        is_sampled = sample_draw(STAY_KEY, seed) < fraction
        patients = materialise(stays.filter(is_sampled).select("patient_id"))
        examples = discharged_examples(filter_by_patients(stays, patients)).filter(
            is_sampled
        )
        shortlist = materialise(in_live_postcodes(examples, stays))
        if fraction >= 1 or min(class_sizes(shortlist, LABEL)) >= per_class:
            return cap_per_class(shortlist, LABEL, STAY_KEY, per_class, seed)
        fraction *= SHORTLIST_GROWTH


def balanced_sample(stays: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the keys and labels of the largest class-balanced sample of eligible stays."""
    eligible = in_live_postcodes(labelled_discharges(stays), stays)
    return balance_classes(eligible.select(*STAY_KEY, LABEL), LABEL, STAY_KEY, seed)


def union_cohorts(*cohorts: DataFrame) -> DataFrame:
    """Union the cohorts by column name, without deduplicating."""
    return reduce(DataFrame.unionByName, cohorts)


def fanout_count_audit(stays: DataFrame) -> DataFrame:
    """Return the discharged stays whose emergency count would be inflated by join fan-out.

    A query that joins each stay to both its earlier and its later stays before summing counts
    every earlier emergency once per later stay. This leaks future data into the feature and causes
    training-serving skew.
    """
    counts = {
        "emergencies_12m": expr(emergency_count_sql()),
        "n_later_stays": later_stay_count(),
    }
    return (
        discharged_stays(stays.withColumns(counts))
        .select(*STAY_KEY, *counts)
        .withColumn(
            "fanout_count", _fanout_count(col("emergencies_12m"), col("n_later_stays"))
        )
        .filter(col("fanout_count") != col("emergencies_12m"))
    )


def _eligible_stays(stays: DataFrame) -> DataFrame:
    """Return the keys and labels of eligible stays.

    Live postcodes are computed before the labels, so Spark can decide whether to broadcast them.
    """
    live = live_postcodes(stays).hint("rebalance")
    return (
        labelled_discharges(stays)
        .join(live, "postcode", "left_semi")
        .select(*STAY_KEY, LABEL)
    )


def _build_training_examples(
    sampled: DataFrame, stays: DataFrame, max_rows: int, fanout: bool
) -> DataFrame:
    dates = sampled.groupBy("patient_id").agg(
        collect_list("admission_date").alias("chosen_days")
    )
    examples = with_history_and_label(
        stays.join(broadcast_if_small(dates, max_rows), "patient_id")
    )
    if fanout:
        inflated = _fanout_count(col("emergencies_12m"), later_stay_count())
        examples = examples.withColumn("emergencies_12m", inflated.cast("int"))
    return examples.filter("array_contains(chosen_days, admission_date)").select(
        TRAINING_COLUMNS
    )


def _fanout_count(n_emergencies: Column, n_later_stays: Column) -> Column:
    return n_emergencies.cast("long") * greatest(n_later_stays, lit(1))
