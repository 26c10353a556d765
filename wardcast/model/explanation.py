"""Feature attribution: how much each predictor contributes to a patient's risk."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    percentile_approx,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from wardcast.model.training import RiskModel
from wardcast.operators.cohorts import training_snapshot
from wardcast.operators.history import subject_features
from wardcast.schema import FEATURES, NUMERIC_PREDICTORS, PREDICTORS, STAY_KEY
from wardcast.scratch import scratch_scope


def explain_subjects(model: RiskModel, stays: DataFrame) -> DataFrame:
    """Run :func:`explain_risk` on the open stays, with a baseline from the training set."""
    with scratch_scope():
        baseline = compute_baseline_patient(training_snapshot(stays))
    return explain_risk(model, subject_features(stays), baseline)


def compute_baseline_patient(df: DataFrame) -> dict:
    """Return the median of each numeric predictor and the most frequent postcode in ``df``."""
    medians = [
        percentile_approx(col(name).cast("int"), 0.5)
        .cast(FEATURES[name].dataType)
        .alias(name)
        for name in NUMERIC_PREDICTORS
    ]
    most_frequent = (
        df.groupBy("postcode").count().orderBy(desc("count"), "postcode").first()
    )
    return {**df.agg(*medians).first().asDict(), "postcode": most_frequent.postcode}


def explain_risk(model: RiskModel, subjects: DataFrame, baseline: dict) -> DataFrame:
    """Attribute the difference between each subject's risk and the ``baseline`` risk to predictors.

    Predictors are switched from baseline to subject values one at a time, then switched back in the
    same order. A predictor's ``contribution`` is the mean of its two marginal contributions. The
    method is model-agnostic, sums exactly to the risk difference, and yields Shapley values when
    interactions are at most pairwise (antithetic sampling, see Mitchell et al., JMLR 2022).
    """
    n = len(PREDICTORS)
    step, risks = col("step"), col("risks")

    def value_at_step(i: int, name: str) -> Column:
        return when(step.between(i + 1, i + n), col(name)).otherwise(
            lit(baseline[name])
        )

    def explain_predictor(i: int, name: str) -> Column:
        forward_delta = risks[i + 1] - risks[i]
        reverse_delta = risks[i + n] - risks[(i + n + 1) % (2 * n)]
        return struct(
            lit(name).alias("predictor"),
            col(name).cast("string").alias("predictor_value"),
            lit(baseline[name]).cast("string").alias("baseline_value"),
            ((forward_delta + reverse_delta) / 2).alias("contribution"),
        )

    steps = subjects.withColumn("step", explode(sequence(lit(0), lit(2 * n - 1))))
    samples = steps.withColumns(
        {name: value_at_step(i, name) for i, name in enumerate(PREDICTORS)}
    )
    risks_by_step = sort_array(collect_list(struct("step", "risk")))["risk"]
    scored = model.score(samples).groupBy(STAY_KEY).agg(risks_by_step.alias("risks"))

    contribution = col("contribution")
    effect = (
        when(contribution > 0, "raises")
        .when(contribution < 0, "lowers")
        .otherwise("none")
    )
    rank_window = Window.partitionBy(STAY_KEY).orderBy(
        F.abs(contribution).desc(), "predictor"
    )
    return (
        subjects.join(scored, STAY_KEY)
        .select(
            *STAY_KEY,
            risks[n].alias("risk"),
            risks[0].alias("baseline_risk"),
            inline(
                array(
                    *(explain_predictor(i, name) for i, name in enumerate(PREDICTORS))
                )
            ),
        )
        .withColumns(
            {"effect": effect, "contribution_rank": row_number().over(rank_window)}
        )
    )
