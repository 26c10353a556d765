"""Model selection across linear, random forest and boosted models using successive halving.

Every candidate is evaluated on one fold, the top half on two, and so on, so that little time is
spent on poor candidates (Jamieson and Talwalkar, 2016). Each family keeps two finalists, which are
evaluated on all folds. The number of boosted trees is not tuned: it is set by early stopping on a
validation fold that is excluded from both training and testing.
"""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import product
from statistics import fmean

import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wardcast.functions.draws import KeyedRandom
from wardcast.model.encoding import with_vectors
from wardcast.model.postcodes import PostcodeEncoding, encoding_fold
from wardcast.model.training import RiskModel, require_both_labels, spread
from wardcast.operators.skew import top_per_group
from wardcast.parallel import parallel_map
from wardcast.policy import SEED
from wardcast.schema import LABEL, STAY_KEY
from wardcast.scratch import materialise, scratch_scope, staged

log = logging.getLogger(__name__)

FOLDS = 5
FINALISTS = 2


@dataclass(frozen=True, eq=False)
class Candidate:
    """A model family and one combination of MLlib hyperparameters."""

    family: str
    settings: dict

    def fit(self, rows: DataFrame, seed: int, **extra_params) -> Model:
        if self.family == "linear":
            estimator = LogisticRegression(standardization=False, tol=1e-4)
        else:
            estimator_cls = {
                "forest": RandomForestClassifier,
                "boosted": GBTClassifier,
            }[self.family]
            estimator = estimator_cls(seed=seed, minInstancesPerNode=5)
        return estimator.setParams(
            labelCol=LABEL, **(self.settings | extra_params)
        ).fit(rows)

    def fit_watching(
        self, rows: DataFrame, validation_fold: int | None, seed: int
    ) -> Model:
        """Fit the model. Boosted models hold out ``validation_fold`` for early stopping."""
        if self.family != "boosted" or validation_fold is None:
            return self.fit(rows, seed)
        flagged = rows.withColumn("is_watched", col("fold") == validation_fold)
        return self.fit(flagged, seed, validationIndicatorCol="is_watched")

    def fit_to_all(
        self, rows: DataFrame, validation_fold: int | None, seed: int
    ) -> Model:
        """Fit on all rows. Boosted models first choose their tree count on ``validation_fold``."""
        model = self.fit_watching(rows, validation_fold, seed)
        needs_refit = self.family == "boosted" and validation_fold is not None
        return self.fit(rows, seed, maxIter=model.getNumTrees) if needs_refit else model

    def describe(self) -> str:
        return ", ".join(f"{name}={value}" for name, value in self.settings.items())


def grid(family: str, **params: Sequence) -> list[Candidate]:
    return [
        Candidate(family, dict(zip(params, values)))
        for values in product(*params.values())
    ]


CANDIDATES = (
    *grid("boosted", maxIter=[50], maxDepth=[2, 3], stepSize=[0.2, 0.4]),
    *grid("forest", numTrees=[50], maxDepth=[3, 5, 7], minInstancesPerNode=[5, 20]),
    *grid("linear", regParam=[0.002, 0.01, 0.05], elasticNetParam=[0.0, 0.5]),
)

# A candidate and its test fold. If the fold is None, it is evaluated on the training data.
Trial = tuple[Candidate, int | None]


def patient_fold(folds: int = FOLDS, seed: int = SEED) -> Column:
    """Assign all stays of a patient to the same fold to prevent train/test leakage."""
    return KeyedRandom(seed, ["patient_id"]).below("fold", folds)


def with_folds(examples: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add a ``fold`` column, grouped by patient, so that as many folds as possible have both labels.

    A few patients with both labels are assigned round-robin first, then a few with only one label.
    The rest are assigned by :func:`patient_fold`.
    """
    patients = examples.groupBy("patient_id").agg(
        (F.min(LABEL) + F.max(LABEL)).alias("mix")
    )
    sampled = top_per_group(
        patients, ["mix"], [KeyedRandom(seed, ["patient_id"]).bits("deal")], folds
    )
    sampled_patients = sampled.collect()
    n_mixed = sum(patient.mix == 1 for patient in sampled_patients)
    fold = patient_fold(folds, seed)
    for patient in sampled_patients:
        index = patient.rank - 1 + (0 if patient.mix == 1 else n_mixed)
        fold = when(col("patient_id") == patient.patient_id, index % folds).otherwise(
            fold
        )
    return examples.withColumn("fold", fold)


def train_model(
    examples: DataFrame,
    candidates: Sequence[Candidate] = CANDIDATES,
    folds: int = FOLDS,
    seed: int = SEED,
) -> tuple[RiskModel, DataFrame]:
    """Select the finalist with the best cross-validated ROC AUC and refit it on all ``examples``.

    Returns the model and a leaderboard of each family's best candidate. Ties are broken
    alphabetically by family. If there are too few patients for every fold to have both labels,
    ``settings`` notes which data the AUC was measured on instead.
    """
    spark = examples.sparkSession
    with staged(examples) as staged_examples:
        rows = with_folds(staged_examples, folds, seed)
        counts = rows.groupBy("fold", LABEL).count().collect()
        sizes = Counter({(fold, label): n for fold, label, n in counts})
        totals = [sum(sizes[fold, label] for fold in range(folds)) for label in (0, 1)]
        require_both_labels(*totals)
        # Measuring ROC AUC requires both labels in the test split and in the training split.
        test_folds = [
            f for f in range(folds) if all(0 < sizes[f, y] < totals[y] for y in (0, 1))
        ]
        validation_folds = (
            dict(zip([None, *test_folds], test_folds * 2))
            if len(test_folds) > 2
            else {}
        )

        encoding = PostcodeEncoding(materialise(PostcodeEncoding.fit(rows).evidence))
        with _encode_per_fold(rows, [None, *test_folds], sum(totals)) as encoded:

            def evaluate_trial(trial: Trial) -> float:
                candidate, fold = trial
                train_df = encoded[fold].filter(~col("fold").eqNullSafe(fold))
                test_df = (
                    train_df
                    if fold is None
                    else encoded[fold].filter(col("fold") == fold)
                )
                scored = candidate.fit_watching(
                    train_df, validation_folds.get(fold), seed
                ).transform(test_df)
                return BinaryClassificationEvaluator(
                    labelCol=LABEL, numBins=0
                ).evaluate(scored)

            def tune_family(family: str) -> tuple[Candidate, float]:
                return successive_halving(
                    [
                        candidate
                        for candidate in candidates
                        if candidate.family == family
                    ],
                    test_folds or [None],
                    lambda trials: parallel_map(spark, evaluate_trial, trials),
                )

            best_aucs = dict(
                parallel_map(spark, tune_family, sorted({c.family for c in candidates}))
            )
            selected = max(best_aucs, key=best_aucs.get)
            log.info(
                "Selected %s with a ROC area of %.3f", selected, best_aucs[selected]
            )
            classifier = selected.fit_to_all(
                encoded[None], validation_folds.get(None), seed
            )

    measured_on = (
        f"{len(test_folds)} of {folds} folds" if test_folds else "the training rows"
    )
    caveat = f" (measured on {measured_on})" if len(test_folds) < folds else ""
    leaderboard = pa.Table.from_pylist(
        [
            {
                "model_family": candidate.family,
                "settings": candidate.describe() + caveat,
                "cv_roc_area": auc,
                "is_selected": candidate is selected,
                "n_rows": sum(totals),
                "n_positive": totals[1],
            }
            for candidate, auc in best_aucs.items()
        ]
    )
    return RiskModel(classifier, encoding), spark.createDataFrame(leaderboard)


def successive_halving(
    candidates: Sequence[Candidate],
    folds: Sequence[int | None],
    evaluate: Callable[[list[Trial]], list[float]],
) -> tuple[Candidate, float]:
    """Return the best candidate of the final round and its mean score over all ``folds``.

    Each round doubles the fold budget and halves the candidates. No trial is run twice.
    """
    scores, n_used = defaultdict(list), 0
    while n_used < len(folds):
        budget = max(1, 2 * n_used) if len(candidates) > FINALISTS else len(folds)
        trials = list(product(candidates, folds[n_used:budget]))
        for (candidate, _), score in zip(trials, evaluate(trials), strict=True):
            scores[candidate].append(score)
        ranking = sorted(candidates, key=lambda candidate: -fmean(scores[candidate]))
        candidates = ranking[: max(FINALISTS, math.ceil(len(ranking) / 2))]
        n_used = budget
    return candidates[0], fmean(scores[candidates[0]])


@contextmanager
def _encode_per_fold(
    rows: DataFrame, folds: Sequence[int | None], n_rows: int
) -> Iterator[dict]:
    """Yield a mapping from each fold to cached feature vectors for all rows.

    Each fold's postcode encoding is fitted without that fold to prevent target leakage.
    """

    def encode(fold: int | None) -> DataFrame:
        is_train = ~col("fold").eqNullSafe(fold)
        postcode_stats = materialise(
            PostcodeEncoding.fit(rows.filter(is_train)).evidence
        )
        with_rates = PostcodeEncoding(postcode_stats).with_rates(
            rows, when(is_train, encoding_fold())
        )
        ordered = spread(materialise(with_rates), n_rows).sortWithinPartitions(STAY_KEY)
        vectors = with_vectors(ordered).select("fold", LABEL, "features").persist()
        # Populate the cache now so that the parallel fits do not race to compute it.
        vectors.count()
        return vectors

    with scratch_scope():
        encoded = parallel_map(rows.sparkSession, encode, folds)
        try:
            yield dict(zip(folds, encoded, strict=True))
        finally:
            for vectors in encoded:
                vectors.unpersist()
