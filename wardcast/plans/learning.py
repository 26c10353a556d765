"""Jobs that train, evaluate and explain risk models. Training requires stays of both classes."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.model import explanation, odds, scoring, validation
from wardcast.model.encoding import PredictorEncoding
from wardcast.model.postcodes import PostcodeEncoding
from wardcast.model.selection import FOLDS, train_model
from wardcast.model.store import ModelStore
from wardcast.model.training import MissingLabelError
from wardcast.operators.cohorts import discharged_examples, training_snapshot
from wardcast.operators.history import subject_features
from wardcast.operators.labels import labelled_discharges
from wardcast.operators.stays import discharged_stays, open_stays
from wardcast.policy import AS_OF, SEED
from wardcast.schema import (
    EXPLANATION,
    LABEL,
    SCORED_FEATURES,
    STAY_KEY,
    empty_dataframe,
)
from wardcast.sources.inputs import read_admissions
from wardcast.sources.warehouse import Warehouse


def encode_predictors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode open stays as named numeric features, using the discharged stays' postcode vocabulary.

    The vocabulary is saved to ``postcode_vocabulary`` so that the encoding can be restored.
    """
    stays = read_admissions(spark, data_dir)
    encoding = PredictorEncoding.fit(discharged_stays(stays))
    vocabulary = Warehouse(spark, out_dir)["postcode_vocabulary"].replace(
        encoding.vocabulary
    )
    return PredictorEncoding(vocabulary).named_features(subject_features(stays))


def postcode_outcome_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Target-encode each stay's area, district and postcode with out-of-fold readmission rates.

    Folds are grouped by patient. The counts are saved to ``postcode_evidence`` so that the encoding
    can be restored.
    """
    stays = read_admissions(spark, data_dir)
    encoding = PostcodeEncoding.fit(labelled_discharges(stays))
    outcome_counts = Warehouse(spark, out_dir)["postcode_evidence"].replace(
        encoding.evidence
    )
    return PostcodeEncoding(outcome_counts).rates_of_stays(stays)


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Compare three model families on the training set and save the best model to ``models``."""
    examples = training_snapshot(read_admissions(spark, data_dir), seed=seed)
    model, leaderboard = train_model(examples, folds=folds, seed=seed)
    _model_store(spark, out_dir).save(model, leaderboard)
    return leaderboard


def score_subjects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tune: bool = False,
    reuse_model: bool = False,
) -> DataFrame:
    """Train a model, save it to ``models``, and score the open stays with the saved copy.

    With ``reuse_model``, skip training and score with the most recently saved model.
    """
    stays = read_admissions(spark, data_dir)
    store = _model_store(spark, out_dir)
    if open_stays(stays).isEmpty():
        return empty_dataframe(spark, SCORED_FEATURES)
    if not reuse_model:
        store.save(*scoring.train_with_leaderboard(stays, tune))
    return scoring.score_subjects(store.load(), subject_features(stays))


def score_with_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stay with a model fitted on all discharged stays, so risks are probabilities."""
    return validation.full_history_risk(read_admissions(spark, data_dir))


def temporal_backtest(
    spark: SparkSession, data_dir: str, *, year: int = AS_OF.year
) -> DataFrame:
    """Score the discharged stays of ``year`` with a model trained only on earlier years."""
    model, test_df = validation.fit_before_year(read_admissions(spark, data_dir), year)
    return model.score(test_df).select(*STAY_KEY, LABEL, "risk")


def out_of_fold_risk(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Compute out-of-fold risk scores for all discharged stays, with folds grouped by patient."""
    return validation.out_of_fold_risk(read_admissions(spark, data_dir), folds, seed)


def predictor_importance(
    spark: SparkSession, data_dir: str, *, year: int = AS_OF.year, seed: int = SEED
) -> DataFrame:
    """Rank the predictors by permutation importance on the backtest for ``year``.

    Returns an empty DataFrame if the training or test period is missing a class.
    """
    try:
        model, test_df = validation.fit_before_year(
            read_admissions(spark, data_dir), year
        )
    except MissingLabelError:
        return empty_dataframe(spark, validation.IMPORTANCE)
    return validation.permutation_importance(model, test_df, seed)


def readmission_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the adjusted odds ratio of readmission for each predictor."""
    return odds.odds_ratios(discharged_examples(read_admissions(spark, data_dir)))


def explain_subject_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each predictor's contribution to the risk score of each open stay.

    The baseline is a typical patient in the training set. If a run has stored risk scores in
    ``out_dir``, they are explained using that run's model and table. Otherwise the latest model
    saved there is used. If there is none, one is selected by cross-validation and saved.
    """
    warehouse = Warehouse(spark, out_dir)
    store = ModelStore.of(warehouse)
    model_id = scoring.get_active_model_id(warehouse["admissions"])
    stays = (
        warehouse["admissions"].read() if model_id else read_admissions(spark, data_dir)
    )
    if open_stays(stays).isEmpty():
        return empty_dataframe(spark, EXPLANATION)
    if store.is_empty():
        store.save(*scoring.train_with_leaderboard(stays, tune=True))
    return explanation.explain_subjects(store.load(model_id), stays)


def _model_store(spark: SparkSession, out_dir: str | None) -> ModelStore:
    return ModelStore.of(Warehouse(spark, out_dir))
