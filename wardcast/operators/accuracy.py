"""Metrics that evaluate stored or newly predicted risks against observed outcomes."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    year,
)

from wardcast.functions.risk import is_probability, rag
from wardcast.operators.labels import filter_complete_follow_up, labelled_discharges
from wardcast.operators.outcomes import readmission_counts, with_readmission_rate
from wardcast.operators.scores import latest_scores
from wardcast.operators.stays import filter_by_patients
from wardcast.policy import AS_OF
from wardcast.schema import LABEL, STAY_KEY
from wardcast.scratch import materialise

RISKS_PER_SLICE = 100_000
MAX_SLICES = 10_000
# Critical z-value for a two-sided test at the 5% significance level.
Z_95 = 1.96

_SCORERS = ["stored", "new"]


def final_outcomes(stays: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return discharged stays whose follow-up is complete, so that their labels are final."""
    return filter_complete_follow_up(labelled_discharges(stays), as_of)


def rag_outcomes(stays: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Aggregate readmissions by stored RAG rating, separating unscored stays (Green by default)."""
    risk = col("risk")
    counts = (
        final_outcomes(stays, as_of)
        .groupBy(rag("risk").alias("rag"), risk.isNotNull().alias("is_scored"))
        .agg(*readmission_counts())
    )
    global_window = Window.partitionBy()  # Covers at most four rows.
    share = try_divide("n_readmitted", F.sum("n_readmitted").over(global_window))
    return with_readmission_rate(counts).withColumn("share_of_readmissions", share)


def score_calibration(
    stays: DataFrame, as_of: date = AS_OF, n_bins: int = 10
) -> DataFrame:
    """Compute mean stored risk, observed rate and Brier score in ``n_bins`` equal-width risk bins."""
    risk = col("risk")
    risk_bin = least(floor(risk * n_bins), lit(n_bins - 1)).cast("int")
    return (
        final_outcomes(stays, as_of)
        .filter(is_probability(risk))
        .groupBy(risk_bin.alias("risk_bin"))
        .agg(
            count("*").alias("n_stays"),
            avg(risk).alias("mean_risk"),
            avg(LABEL).alias("readmission_rate"),
            avg((risk - col(LABEL)) ** 2).alias("brier_score"),
        )
    )


def threshold_tradeoffs(
    stays: DataFrame, as_of: date = AS_OF, n_steps: int = 100
) -> DataFrame:
    """Compute classification metrics for flagging stored risks at or above each ``threshold``.

    Thresholds are the multiples of 1 / ``n_steps`` below 1 at which the flagged stays change.
    ``net_benefit`` is true positives minus false positives weighted by the threshold odds, per stay
    (Vickers and Elkin, 2006).
    """
    risk = col("risk")
    threshold = col("threshold")
    # The product is subject to floating-point error, so round it and check the step by dividing.
    nearest = floor(risk * n_steps + 0.5)
    step = least(nearest - (risk < nearest / n_steps).cast("int"), lit(n_steps - 1))
    counts = (
        final_outcomes(stays, as_of)
        .filter(is_probability(risk))
        .groupBy((step / n_steps).alias("threshold"))
        .agg(*readmission_counts())
    )
    global_window = Window.partitionBy()
    running_window = Window.orderBy(threshold.desc())
    n_flagged = F.sum("n_stays").over(running_window)
    true_positives = F.sum("n_readmitted").over(running_window)
    n_stays = F.sum("n_stays").over(global_window)
    n_readmitted = F.sum("n_readmitted").over(global_window)
    false_positive_cost = (n_flagged - true_positives) * threshold / (1 - threshold)
    return counts.select(
        threshold,
        n_flagged.alias("n_flagged"),
        (n_flagged / n_stays).alias("share_flagged"),
        try_divide(true_positives, n_readmitted).alias("sensitivity"),
        (true_positives / n_flagged).alias("positive_predictive_value"),
        ((true_positives - false_positive_cost) / n_stays).alias("net_benefit"),
    )


def roc_area_by_patient_group(stays: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute the :func:`roc_area` of stored risks by ten-year age band and admission type."""
    scored = final_outcomes(stays, as_of).filter(col("risk").isNotNull())
    with_age_band = scored.withColumn("age_from", floor(col("age") / 10) * 10)
    return roc_area(with_age_band, ["age_from", "is_emergency"])


def roc_area_by_year(stays: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute the :func:`roc_area` of stored risks by admission year."""
    scored = final_outcomes(stays, as_of).filter(col("risk").isNotNull())
    with_year = scored.withColumn("admission_year", year("admission_date"))
    return roc_area(with_year, ["admission_year"])


def roc_area(
    scored: DataFrame, group_cols: Sequence[str], risks_per_slice: int = RISKS_PER_SLICE
) -> DataFrame:
    """Compute the exact ROC AUC for each group of rows with a ``risk`` and a label.

    The AUC is the fraction of positive-negative pairs that are concordant, with ties counting half,
    or null if there are no pairs. To avoid sorting a group in a single task, distinct risks are
    split into quantile slices, and concordant pairs are counted within and then across slices.
    """
    n_positive = col("n_positive")
    n_negative = col("n_negative")
    n_pairs = n_positive.cast("double") * n_negative
    sliced = _with_slice(
        _count_labels_by_risk(scored, group_cols), risks_per_slice
    ).withColumn("wins", n_pairs / 2)
    totals = _merge_concordant_counts(
        _merge_concordant_counts(sliced, [*group_cols, "slice"], "risk"),
        group_cols,
        "slice",
    )
    auc = try_divide("wins", n_pairs)
    return totals.select(*group_cols, n_positive, n_negative, auc.alias("roc_area"))


def compare_scorers(
    stays: DataFrame,
    scores: DataFrame,
    as_of: date = AS_OF,
    risks_per_slice: int = RISKS_PER_SLICE,
) -> DataFrame:
    """Compare stored risks with the latest ``scores`` using the paired test of DeLong et al. (1988).

    Uses only stays with both risks and returns one row per cohort: all, emergency and planned. A
    stay's *placement value* is the fraction of its opposite-label pairs that are ranked correctly.
    It is computed from cumulative counts over the distinct risks, so pairs are never materialised.
    """
    new_risks = latest_scores(scores).select(*STAY_KEY, col("risk").alias("new"))
    cohorts = array(
        lit("all"), when(col("is_emergency"), "emergency").otherwise("planned")
    )
    paired = materialise(
        final_outcomes(filter_by_patients(stays, scores), as_of)
        .filter(isnotnull("risk"))
        .join(new_risks, STAY_KEY)
        .select(
            explode(cohorts).alias("cohort"), LABEL, col("risk").alias("stored"), "new"
        )
    )
    placements = materialise(
        _placements(
            paired.unpivot(["cohort", LABEL], _SCORERS, "scorer", "risk"),
            risks_per_slice,
        )
    )
    for scorer in _SCORERS:
        lookup = placements.filter(col("scorer") == scorer).withColumnRenamed(
            "risk", scorer
        )
        placement = col("by_label")[col(LABEL)].alias(f"{scorer}_placement")
        paired = paired.join(lookup, ["cohort", scorer]).select(
            *paired.columns, placement
        )

    is_positive = col(LABEL) == 1
    diff = col("new_placement") - col("stored_placement")
    counts = [count_if(is_positive), count_if(~is_positive)]
    variances = [var_samp(when(is_positive, diff)), var_samp(when(~is_positive, diff))]
    metrics = {
        f"{scorer}_roc_area": avg(when(is_positive, col(f"{scorer}_placement")))
        for scorer in _SCORERS
    }
    metrics["standard_error"] = sqrt(sum(map(try_divide, variances, counts)))
    auc_diff = col("new_roc_area") - col("stored_roc_area")
    margin = Z_95 * col("standard_error")
    winner = (
        when(auc_diff > margin, "new")
        .when(-auc_diff > margin, "stored")
        .otherwise("undecided")
    )
    all_cohorts = stays.sparkSession.sql(
        "VALUES ('all'), ('emergency'), ('planned') t(cohort)"
    )
    return (
        paired.unionByName(all_cohorts, allowMissingColumns=True)
        .groupBy("cohort")
        .agg(
            counts[0].alias("n_positive"),
            counts[1].alias("n_negative"),
            *(
                when(least(*counts) > 1, value).alias(name)
                for name, value in metrics.items()
            ),
        )
        .withColumn("winner", winner)
    )


def _placements(scored: DataFrame, risks_per_slice: int) -> DataFrame:
    """Compute ``by_label``, the [negative, positive] placement values, per cohort, scorer and risk."""
    group_cols = ["cohort", "scorer"]
    count_cols = ["n_positive", "n_negative"]
    risk_counts = _with_slice(
        _count_labels_by_risk(scored, group_cols), risks_per_slice
    )
    group_window = Window.partitionBy(group_cols)
    slice_window = Window.partitionBy(*group_cols, "slice").orderBy("risk")

    def compute_slice_stats(name: str) -> Column:
        n_below = F.sum(F.sum(name)).over(group_window.orderBy("slice")) - F.sum(name)
        return struct(
            n_below.alias("below"), F.sum(F.sum(name)).over(group_window).alias("total")
        )

    def compute_fraction_below(name: str) -> Column:
        n_below = (
            col(f"{name}_slice.below") + F.sum(name).over(slice_window) - col(name) / 2
        )
        return try_divide(n_below, f"{name}_slice.total")

    slice_stats = risk_counts.groupBy(*group_cols, "slice").agg(
        *(compute_slice_stats(name).alias(f"{name}_slice") for name in count_cols)
    )
    by_label = array(
        1 - compute_fraction_below("n_positive"), compute_fraction_below("n_negative")
    ).alias("by_label")
    return risk_counts.join(slice_stats, [*group_cols, "slice"]).select(
        *group_cols, "risk", by_label
    )


def _count_labels_by_risk(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return materialise(
        scored.groupBy(*group_cols, "risk").agg(
            count_if(col(LABEL) == 1).alias("n_positive"),
            count_if(col(LABEL) == 0).alias("n_negative"),
        )
    )


def _with_slice(risk_counts: DataFrame, risks_per_slice: int) -> DataFrame:
    n_slices = min(math.ceil(risk_counts.count() / risks_per_slice), MAX_SLICES)
    if n_slices <= 1:
        return risk_counts.withColumn("slice", lit(0.0))
    probabilities = [i / n_slices for i in range(1, n_slices)]
    quantiles = risk_counts.approxQuantile(
        "risk", probabilities, relativeError=0.25 / n_slices
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    return Bucketizer(splits=splits, inputCol="risk", outputCol="slice").transform(
        risk_counts
    )


def _merge_concordant_counts(
    partial_counts: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial counts, treating each row's positives as concordant with all lower negatives."""
    running_window = Window.partitionBy(*group_cols).orderBy(order_col)
    negatives_below = F.sum("n_negative").over(running_window) - col("n_negative")
    n_concordant = col("wins") + col("n_positive").cast("double") * negatives_below
    return (
        partial_counts.withColumn("wins", n_concordant)
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins"))
        )
    )
