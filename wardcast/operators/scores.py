"""Validation, deduplication and change detection for raw scores from repeated scoring runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    last,
    struct,
    trunc,
    when,
)

from wardcast.functions.risk import is_missing, is_out_of_range, is_finite, rag
from wardcast.operators.skew import broadcast_or_merge, last_per_key, with_exists_flag
from wardcast.schema import STAY_KEY

SCORE_KEY = [*STAY_KEY, "scored_at"]
SCORING_ORDER = ["scored_at", "risk"]


def storable_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(is_finite(col("risk")))


def unstorable_scores(scores: DataFrame) -> DataFrame:
    """Return the scores whose risk is null, NaN or infinite, with a rejection ``reason``."""
    reason = when(is_missing(col("risk")), "missing_risk").otherwise("infinite_risk")
    return scores.filter(~is_finite(col("risk"))).withColumn("reason", reason)


def max_score_per_run(scores: DataFrame) -> DataFrame:
    """Deduplicate scores by stay and run, keeping the highest risk."""
    return scores.groupBy(SCORE_KEY).agg(F.max("risk").alias("risk"))


def latest_scores(scores: DataFrame) -> DataFrame:
    """Return each stay's latest storable score, the highest risk on ties. Supports streaming."""
    return last_per_key(storable_scores(scores), STAY_KEY, SCORING_ORDER)


def rescored_stays(stays: DataFrame, scores: DataFrame) -> DataFrame:
    """Return stays whose risk has changed, with the new risk. Expects at most one score each."""
    new_risks = scores.select(*STAY_KEY, col("risk").alias("new_risk"))
    return (
        stays.join(broadcast_or_merge(new_risks, new_risks.count()), STAY_KEY)
        .filter(~col("risk").eqNullSafe(col("new_risk")))
        .withColumn("risk", col("new_risk"))
        .select(stays.columns)
    )


def score_run_violations(scores: DataFrame, stays: DataFrame) -> DataFrame:
    """Count the rows that violate each data quality rule, per scoring run."""
    risk = col("risk")
    per_stay = scores.groupBy(SCORE_KEY).agg(
        count("*").alias("copies"),
        count_if(is_missing(risk)).alias("missing"),
        count_if(is_out_of_range(risk)).alias("out_of_range"),
    )
    violations = {
        "n_missing_risk": col("missing"),
        "n_out_of_range": col("out_of_range"),
        "n_repeated_key": col("copies") - 1,
        "n_unknown_stay": when(col("is_known"), 0).otherwise(col("copies")),
    }
    return (
        with_exists_flag(per_stay, stays, STAY_KEY, "is_known")
        .groupBy("scored_at")
        .agg(
            F.sum("copies").alias("n_rows"),
            *(F.sum(expr).alias(name) for name, expr in violations.items()),
        )
        .withColumn("is_clean", greatest(*violations) == 0)
    )


def rag_changes(scores: DataFrame) -> DataFrame:
    """Return each score that changes its stay's RAG rating, with the previous time and rating.

    The number of scores per stay is unbounded, so the window is partitioned by stay and week. A
    second window, over one row per week, links each week's first score to the last score before it.
    """
    score = struct("scored_at", "risk")
    week = trunc(col("scored_at").cast("date"), "week")
    week_window = Window.partitionBy(*STAY_KEY, "week").orderBy("scored_at")
    full_week_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rag_changed = rag("risk") != rag("previous.risk")
    is_first_in_week = col("previous").isNull()
    candidates = (
        max_score_per_run(storable_scores(scores))
        .withColumn("week", week)
        .withColumn("previous", lag(score).over(week_window))
        .withColumn("last_of_week", last(score).over(full_week_window))
        .filter(is_first_in_week | rag_changed)
    )

    # Rows whose previous score is already known each get their own window partition.
    subpartition_key = when(~is_first_in_week, col("scored_at"))
    cross_week_window = Window.partitionBy(*STAY_KEY, subpartition_key).orderBy("week")
    return (
        candidates.withColumn(
            "previous",
            coalesce("previous", lag("last_of_week").over(cross_week_window)),
        )
        .filter(col("previous").isNotNull() & rag_changed)
        .select(
            *SCORE_KEY,
            "risk",
            rag("risk").alias("rag"),
            col("previous.scored_at").alias("previous_scored_at"),
            rag("previous.risk").alias("previous_rag"),
        )
    )
