"""Production jobs that turn stays and feed messages into updated risk scores and reports."""

from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from wardcast.model import scoring
from wardcast.model.explanation import explain_subjects
from wardcast.model.store import ModelStore
from wardcast.model.training import require_both_labels
from wardcast.operators.cohorts import training_snapshot
from wardcast.operators.feed import fingerprint
from wardcast.operators.history import subject_features
from wardcast.operators.reports import rated_open_stays
from wardcast.operators.sampling import class_sizes
from wardcast.operators.skew import with_keys_in
from wardcast.operators.stays import discharged_stays, open_stays
from wardcast.parallel import run_concurrently
from wardcast.policy import AS_OF
from wardcast.schema import (
    DOUBLE,
    LABEL,
    STAY_ID,
    STAY_KEY,
    STRING,
    columns,
    empty_dataframe,
)
from wardcast.scratch import materialise, scratch_scope
from wardcast.sources.admissions import (
    merge_messages,
    overwrite_admissions,
    get_or_create_admissions,
    write_reports,
)
from wardcast.sources.inputs import read_admissions, read_feed
from wardcast.sources.warehouse import OPEN, Warehouse

_MODEL_RUN_SCHEMA = columns(
    STAY_ID,
    previous_risk=DOUBLE,
    risk=DOUBLE,
    model_id=STRING,
    model_family=STRING,
    cv_roc_area=DOUBLE,
    explained_risk=DOUBLE,
)


def refresh_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tune: bool = False,
) -> DataFrame:
    """Retrain the model, rescore all open stays and return the updated admissions table.

    Discharged stays keep their existing scores. With ``tune``, the model is selected by
    cross-validation; otherwise it is a logistic regression. Either way it is saved in ``models``.
    Training and scoring read the same table snapshot, and scores are written only if both succeed.
    """
    warehouse = Warehouse(spark, out_dir)
    stays = _read_current_stays(warehouse, data_dir)
    if open_stays(stays).isEmpty():
        return get_or_create_admissions(warehouse, data_dir).read()
    table = warehouse["admissions"]
    scoring.write_risks(table, *_train_and_score(warehouse, stays, tune))
    return table.read()


def end_to_end_risk_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tune: bool = False,
) -> DataFrame:
    """Load the stays, merge the feed, refresh the risk scores and write the three reports.

    Returns the open stays with their new scores and ratings. Completed steps are recorded under the
    feed's content fingerprint, so an interrupted run resumes at the first incomplete step. A run
    with a different feed starts from the table written by the previous run.
    """
    warehouse = Warehouse(spark, out_dir)
    admissions = warehouse["admissions"]
    messages = read_feed(spark, data_dir)
    run_id = fingerprint(messages)

    if not admissions.exists():
        overwrite_admissions(warehouse, read_admissions(spark, data_dir))
    if not admissions.has(f"merge.{run_id}"):
        merge_messages(warehouse, messages, f"merge.{run_id}")
    stays = admissions.read()
    if (
        not scoring.has_risks_for_run(admissions, run_id)
        and not open_stays(stays).isEmpty()
    ):
        scoring.write_risks(
            admissions, *_train_and_score(warehouse, stays, tune), run_id
        )
    write_reports(warehouse)
    return rated_open_stays(admissions.read([OPEN]))


def selected_model_risk_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select and save a model, and store its risk scores and explanations for the open stays.

    Returns every stay's previous and current risk. Open stays also include model metadata and
    ``explained_risk``, the reloaded model's baseline risk plus its feature contributions. The
    leaderboard and explanations are saved with the model, and the scores are written last.
    """
    warehouse = Warehouse(spark, out_dir)
    inputs = read_admissions(spark, data_dir)
    stays = _read_current_stays(warehouse, data_dir)
    store = ModelStore.of(warehouse)
    if open_stays(stays).isEmpty():
        return _build_unscored_results(
            get_or_create_admissions(warehouse, data_dir).read()
        )

    scores, model_id = _train_and_score(warehouse, stays, tune=True)
    artifacts = store.records(model_id)
    explanations = artifacts["explanations"].replace(
        explain_subjects(store.load(model_id), stays)
    )
    table = warehouse["admissions"]
    scoring.write_risks(table, scores, model_id)

    best_candidate = artifacts["leaderboard"].read().where("is_selected").first()
    explained = explanations.groupBy(STAY_KEY).agg(
        lit(model_id).alias("model_id"),
        lit(best_candidate.model_family).alias("model_family"),
        lit(best_candidate.cv_roc_area).alias("cv_roc_area"),
        (F.max("baseline_risk") + F.sum("contribution")).alias("explained_risk"),
    )
    previous_risks = with_keys_in(inputs, scores, STAY_KEY).selectExpr(
        *STAY_KEY, "risk AS previous_risk"
    )
    scored = (
        table.read([OPEN])
        .join(previous_risks, STAY_KEY, "left")
        .join(explained, STAY_KEY)
    )
    return scored.to(_MODEL_RUN_SCHEMA).union(
        _build_unscored_results(discharged_stays(table.read()))
    )


def backfill_risk_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    months: int = 3,
    tune: bool = False,
) -> DataFrame:
    """Backfill the month-end runs after ``as_of``, using only messages sent by each run date.

    The last run uses all messages. Each run appends its features and scores to ``score_history``
    before updating admissions, so a restart preserves completed runs and adds no duplicate rows.
    """
    warehouse = Warehouse(spark, out_dir)
    messages = read_feed(spark, data_dir)
    admissions = get_or_create_admissions(warehouse, data_dir)
    history = warehouse["score_history"]
    run_dates = pd.date_range(as_of + timedelta(1), periods=months, freq="ME").date
    for run_date in run_dates:
        run_id = run_date.isoformat()
        if not admissions.has(f"merge.{run_id}"):
            is_eligible = (to_date("sent_at") <= run_date) | lit(
                run_date == run_dates[-1]
            )
            merge_messages(warehouse, messages.where(is_eligible), f"merge.{run_id}")
        if not history.has(run_id):
            with scratch_scope():
                results = _build_scored_results(warehouse, admissions.read(), tune)
                history.append(results.withColumn("run_date", lit(run_date)), run_id)
        scores = history.read().where(col("run_date") == run_date)
        if not scoring.has_risks_for_run(admissions, run_id) and (
            first_row := scores.first()
        ):
            scoring.write_risks(admissions, scores, first_row.model_id, run_id)
    return history.read().drop("model_id")


def _build_unscored_results(stays: DataFrame) -> DataFrame:
    return stays.withColumn("previous_risk", col("risk")).to(_MODEL_RUN_SCHEMA)


def _build_scored_results(
    warehouse: Warehouse, stays: DataFrame, tune: bool
) -> DataFrame:
    if open_stays(stays).isEmpty():
        return empty_dataframe(warehouse.spark, warehouse["score_history"].schema)
    scores, model_id = _train_and_score(warehouse, stays, tune)
    previous_risks = open_stays(stays).selectExpr(*STAY_KEY, "risk AS previous_risk")
    return scores.join(previous_risks, STAY_KEY).withColumn("model_id", lit(model_id))


def _read_current_stays(warehouse: Warehouse, data_dir: str) -> DataFrame:
    table = warehouse["admissions"]
    return (
        table.read() if table.exists() else read_admissions(warehouse.spark, data_dir)
    )


def _train_and_score(
    warehouse: Warehouse, stays: DataFrame, tune: bool
) -> tuple[DataFrame, str]:
    """Train and save a model, and return the scored open stays and the model ID.

    A missing admissions table is created from ``stays`` after checking that both label classes are
    present. Fitting leaves most of the cluster idle, so independent work runs concurrently.
    """
    examples = materialise(training_snapshot(stays))
    table = warehouse["admissions"]
    require_both_labels(*class_sizes(examples, LABEL))
    (model, leaderboard), features, _ = run_concurrently(
        warehouse.spark,
        lambda: scoring.fit_with_leaderboard(examples, tune),
        lambda: materialise(subject_features(stays, open_stays(stays).count())),
        lambda: table.exists() or table.replace(stays),
    )
    scores, model_id = run_concurrently(
        warehouse.spark,
        lambda: scoring.score_subjects(model, features),
        lambda: ModelStore.of(warehouse).save(model, leaderboard),
    )
    return scores, model_id
