"""Train on stored stays and score currently admitted patients."""

import re

from pyspark.sql import DataFrame

from wardcast.model.selection import train_model
from wardcast.model.training import RiskModel, fit_logistic
from wardcast.operators.cohorts import training_snapshot
from wardcast.operators.constraints import SCORE_CONSTRAINTS
from wardcast.operators.scores import rescored_stays
from wardcast.scratch import materialise, scratch_scope
from wardcast.sources.table import Table
from wardcast.sources.warehouse import OPEN, stay_partition_sql


def train_on_stays(stays: DataFrame, tune: bool = False) -> RiskModel:
    """Fit the default model to the training set, or select the best candidate if ``tune`` is set.

    The training set is roughly class-balanced, so the risk scores rank patients but overestimate
    the true probability of readmission.
    """
    return train_with_leaderboard(stays, tune)[0]


def train_with_leaderboard(
    stays: DataFrame, tune: bool
) -> tuple[RiskModel, DataFrame | None]:
    """Like :func:`train_on_stays`, but also return the leaderboard if tuning produced one."""
    return fit_with_leaderboard(training_snapshot(stays), tune)


def fit_with_leaderboard(
    examples: DataFrame, tune: bool
) -> tuple[RiskModel, DataFrame | None]:
    return train_model(examples) if tune else (fit_logistic(examples), None)


def score_subjects(model: RiskModel, subjects: DataFrame) -> DataFrame:
    """Return each subject's risk and features. Raises on null values or duplicate stays."""
    scores = materialise(model.score(subjects))
    SCORE_CONSTRAINTS.enforce(scores)
    return scores


def write_risks(
    admissions: Table, scores: DataFrame, model_id: str, run_id: str = ""
) -> None:
    """Upsert risk scores for open stays, tagging the commit with ``model_id`` and ``run_id``."""
    rescored = rescored_stays(admissions.read([OPEN]), scores)
    with scratch_scope():
        admissions.upsert(
            rescored,
            f"risk.{model_id}.{run_id}".rstrip("."),
            places=[stay_partition_sql()],
        )


def has_risks_for_run(admissions: Table, run_id: str) -> bool:
    return admissions.last_tagged(rf"risk\.\d+\.{re.escape(run_id)}") is not None


def get_active_model_id(admissions: Table) -> str | None:
    """Return the id of the model that most recently scored the open stays."""
    commit = admissions.last_tagged(r"risk\.\d+.*")
    return commit and commit.tag.split(".")[1]
