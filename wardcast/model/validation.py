"""Full-history scoring and model validation on held-out stays."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    first,
    get,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from wardcast.functions.draws import KeyedRandom
from wardcast.model.selection import FOLDS, patient_fold
from wardcast.model.training import (
    RiskModel,
    fit_logistic,
    fit_logistic_to_patterns,
    to_patterns,
)
from wardcast.operators.accuracy import roc_area
from wardcast.operators.cohorts import all_examples, discharged_examples, union_cohorts
from wardcast.operators.labels import filter_complete_follow_up
from wardcast.parallel import parallel_map
from wardcast.policy import SEED
from wardcast.schema import (
    DOUBLE,
    INT,
    LABEL,
    LONG,
    PREDICTORS,
    STAY_KEY,
    STRING,
    columns,
)
from wardcast.scratch import materialise, staged

IMPORTANCE = columns(
    predictor=STRING,
    n_test=LONG,
    roc_area=DOUBLE,
    importance=DOUBLE,
    importance_rank=INT,
)
ROWS_PER_RING = 5_000


def full_history_risk(stays: DataFrame) -> DataFrame:
    """Score every stay with a model trained on all discharged stays. Open stays have no label."""
    with staged(all_examples(stays)) as examples:
        model = fit_logistic(examples.filter(col(LABEL).isNotNull()))
        return materialise(model.score(examples).select(*STAY_KEY, LABEL, "risk"))


def out_of_fold_risk(
    stays: DataFrame, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Score every discharged stay with a model trained on the patients in the other folds."""
    fold = col("fold")
    examples = discharged_examples(stays).withColumn("fold", patient_fold(folds, seed))
    with staged(examples) as df, staged(
        to_patterns(df, ["fold", *PREDICTORS])
    ) as patterns:

        def fit_excluding(
            held_out: int, warm_start: RiskModel | None = None
        ) -> RiskModel:
            return fit_logistic_to_patterns(
                patterns.filter(fold != held_out), warm_start
            )

        # Each loss has a unique minimum, so warm-starting from another fold only saves iterations.
        first_model = fit_excluding(0)
        other_models = parallel_map(
            stays.sparkSession, lambda i: fit_excluding(i, first_model), range(1, folds)
        )
        models = [first_model, *other_models]
        scored = (model.score(df.filter(fold == i)) for i, model in enumerate(models))
        return materialise(
            union_cohorts(*scored).select(*STAY_KEY, "fold", LABEL, "risk")
        )


def fit_before_year(stays: DataFrame, year: int) -> tuple[RiskModel, DataFrame]:
    """Return a model trained on data available before ``year``, and that year's test set.

    Both splits exclude the last days of their period, for which follow-up was still incomplete.
    """
    with staged(
        filter_complete_follow_up(discharged_examples(stays), date(year, 12, 31))
    ) as examples:
        model = fit_logistic(
            filter_complete_follow_up(examples, date(year - 1, 12, 31))
        )
        return model, materialise(
            examples.filter(col("admission_date") >= date(year, 1, 1))
        )


def permutation_importance(
    model: RiskModel, test_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the drop in ROC AUC on ``test_df`` when each predictor is permuted in turn.

    The baseline and all sixteen permuted versions are scored in one pass. Postcode features are
    looked up once and permuted together. The result is empty unless ``test_df`` contains both
    labels.
    """
    examples = test_df.select(*STAY_KEY, LABEL, *PREDICTORS)
    enriched = model.place(examples)
    version_by_col = {name: index for index, name in enumerate(PREDICTORS)}
    postcode_cols = [name for name in enriched.columns if name not in examples.columns]
    version_by_col |= dict.fromkeys(postcode_cols, version_by_col.pop("postcode"))

    version = col("version")
    predictor = col("predictor")
    feature_exprs = [
        when(version == index, col("donor")[name]).otherwise(col(name)).alias(name)
        for name, index in version_by_col.items()
    ]
    versions = (
        enriched.withColumn(
            "donor", _permute_columns(test_df.count(), seed, list(version_by_col))
        )
        .withColumn("version", explode(lit(list(range(len(PREDICTORS) + 1)))))
        .select("version", LABEL, *feature_exprs)
    )
    aucs = roc_area(model.score_placed(versions), ["version"])
    aucs = aucs.withColumn("predictor", get(lit(PREDICTORS), version))

    global_window = Window.partitionBy()
    baseline_auc = F.max(when(predictor.isNull(), col("roc_area"))).over(global_window)
    rank = row_number().over(global_window.orderBy(desc("importance"), "predictor"))
    return (
        aucs.select(
            "predictor",
            (col("n_positive") + col("n_negative")).alias("n_test"),
            baseline_auc.alias("roc_area"),
            (baseline_auc - col("roc_area")).alias("importance"),
        )
        .dropna()
        .withColumn("importance_rank", rank)
    )


def _permute_columns(
    n_rows: int, seed: int, col_names: Sequence[str] = PREDICTORS
) -> Column:
    """Return a struct of ``col_names`` from another row, using each source row exactly once.

    Rows are randomly bucketed and cyclically shifted within each bucket. Unlike numbering all rows
    twice and joining, this needs only one shuffle and no global sort.
    """
    rng = KeyedRandom(seed, STAY_KEY)
    n_buckets = max(math.ceil(n_rows / ROWS_PER_RING), 1)
    window = Window.partitionBy(rng.below("ring", n_buckets)).orderBy(
        rng.bits("seat"), *STAY_KEY
    )
    values = struct(*col_names)
    return coalesce(lead(values).over(window), first(values).over(window))
