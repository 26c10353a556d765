"""Tests that models learn signal, are evaluated without leakage, and match reference implementations."""

import random
import re
from collections import Counter
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    reference_roc_auc,
    run_sql,
    make_stay,
    to_sorted_tuples,
    write_tables,
)
from wardcast.filesystem import Folder
from wardcast.model import explanation, newton, odds, training, validation
from wardcast.model.encoding import PredictorEncoding, model_inputs, with_vectors
from wardcast.model.postcodes import encoding_fold
from wardcast.model.selection import (
    Candidate,
    grid,
    successive_halving,
    train_model,
    with_folds,
)
from wardcast.model.store import ModelStore
from wardcast.model.training import MissingLabelError, fit_logistic
from wardcast.operators import accuracy
from wardcast.plans import (
    common_sql,
    features,
    features_sql,
    learning,
    monitoring,
    monitoring_sql,
)
from wardcast.schema import (
    EXPLANATION,
    FEATURES,
    HISTORY_FEATURES,
    INT,
    LABEL,
    NUMERIC_PREDICTORS,
    PREDICTORS,
    STAY_KEY,
    columns,
    empty_dataframe,
)
from wardcast.scratch import materialise
from wardcast.sources.inputs import read_admissions, read_scores
from wardcast.sources.warehouse import Warehouse

SMALL_CANDIDATES = [
    Candidate("boosted", {"maxIter": 3, "maxDepth": 2}),
    Candidate("forest", {"numTrees": 10, "maxDepth": 4}),
    Candidate("linear", {"regParam": 0.01}),
]


def generate_labelled_examples(
    spark, n_rows: int, seed: int, postcodes=("DT1 1", "BH2 2", "")
):
    """Generate synthetic examples, positive for two or more emergencies, with 10% label noise."""
    rng = random.Random(seed)
    rows = []
    for patient_id in range(n_rows):
        emergencies = rng.randrange(4)
        row = make_stay(
            patient_id,
            "2024-01-01",
            age=rng.randrange(100),
            postcode=rng.choice(postcodes),
        )
        row |= dict.fromkeys(HISTORY_FEATURES, 0)
        row |= {"emergencies_12m": emergencies, "history_renal": rng.randrange(2)}
        rows.append(row | {LABEL: int((emergencies >= 2) != (rng.random() < 0.1))})
    return create_df(spark, rows, columns(FEATURES, readmitted_30d=INT))


@pytest.fixture(scope="module")
def examples(spark):
    return generate_labelled_examples(spark, 600, seed=1)


@pytest.fixture(scope="module")
def held_out(spark):
    return generate_labelled_examples(spark, 400, seed=2, postcodes=("DT1 1", "unseen"))


@pytest.fixture(scope="module")
def model(examples):
    return fit_logistic(examples)


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def join_features_and_labels(result_df, data_dir: str) -> pd.DataFrame:
    """Join a result to the reference features and labels, asserting that the labels match."""
    reference_pdf = run_sql(
        data_dir, f"SELECT * EXCLUDE (risk) FROM {common_sql.EXAMPLES}"
    ).to_pandas()
    scored_pdf = as_pandas(result_df).dropna(subset=[LABEL])
    joined_pdf = scored_pdf.merge(
        reference_pdf, on=[*STAY_KEY, LABEL], validate="one_to_one"
    )
    assert len(joined_pdf) == len(scored_pdf)
    return joined_pdf


def assert_beats_emergency_count_baseline(scored_pdf: pd.DataFrame) -> None:
    assert scored_pdf["risk"].between(0, 1).all()
    baseline_auc = reference_roc_auc(scored_pdf[LABEL], scored_pdf["emergencies_12m"])
    assert reference_roc_auc(scored_pdf[LABEL], scored_pdf["risk"]) > baseline_auc


def test_default_model_learns_signal_and_generalises_to_unseen_postcodes(spark, model):
    scored_pdf = as_pandas(
        model.score(
            generate_labelled_examples(
                spark, 4_000, seed=2, postcodes=("DT1 1", "unseen")
            )
        )
    )
    assert scored_pdf["risk"].between(0, 1).all()
    for _, group_pdf in scored_pdf.groupby("postcode"):
        assert reference_roc_auc(group_pdf[LABEL], group_pdf["risk"]) > 0.85


def test_learns_rare_postcode_effect_at_high_cardinality(spark):
    postcode_col = F.hex(col("patient_id") % 2_500)
    population_df = generate_labelled_examples(spark, 12_500, seed=3).withColumn(
        "postcode", postcode_col
    )
    low_risk_df = (
        population_df.where("emergencies_12m = 0").orderBy("patient_id").limit(4)
    )
    rare_df = low_risk_df.withColumns({"postcode": lit("rare"), LABEL: lit(1)})
    fitted = fit_logistic(population_df.union(rare_df))

    def mean_risk(df) -> float:
        return fitted.score(df).agg(avg("risk")).first()[0]

    assert fitted.encoding.n_postcodes == fitted.effects.count() == 2_501
    assert mean_risk(rare_df) > 1.2 * mean_risk(
        rare_df.withColumn("postcode", lit("unseen"))
    )
    assert (
        len({mean_risk(rare_df.withColumn("age", lit(age))) for age in (120, 150)}) == 2
    )


def test_sql_linear_scoring_matches_mllib(model, held_out):
    probability = vector_to_array("probability")[1].alias("risk")
    vectors_df = with_vectors(model.encoding.with_rates(held_out))
    expected_df = model.classifier.transform(vectors_df).select(
        probability, *held_out.columns
    )
    assert_same_rows(replace(model, effects=None).score(held_out), expected_df)


@pytest.mark.parametrize(
    "candidate", SMALL_CANDIDATES, ids=lambda candidate: candidate.family
)
def test_every_model_family_learns_and_round_trips_through_store(
    spark, examples, held_out, out_dir, candidate
):
    fitted, _ = train_model(examples, [candidate], folds=2)
    store = ModelStore(Folder(spark, out_dir))
    store.save(fitted)
    scored_df = store.load().score(held_out)

    assert to_sorted_tuples(scored_df) == to_sorted_tuples(fitted.score(held_out))
    assert (
        reference_roc_auc(
            *zip(*to_sorted_tuples(scored_df, LABEL, "risk"), strict=True)
        )
        > 0.85
    )


def test_store_ignores_partially_saved_model(spark, tmp_path):
    (tmp_path / "00000001" / "metadata").mkdir(parents=True)
    store = ModelStore(Folder(spark, str(tmp_path)))
    assert store.is_empty()
    with pytest.raises(FileNotFoundError):
        store.load()


def test_model_selection_picks_best_hyperparameters(examples):
    over_regularised = Candidate("linear", {"regParam": 100.0, "elasticNetParam": 1.0})
    _, leaderboard_df = train_model(
        examples, [over_regularised, SMALL_CANDIDATES[2]], folds=2
    )
    assert to_sorted_tuples(leaderboard_df, "settings", "is_selected") == [
        ("regParam=0.01", True)
    ]


def test_successive_halving_allocates_more_folds_to_top_candidates():
    candidates = grid("linear", regParam=range(8))
    trial_log = []

    def evaluate(trials):
        trial_log.extend(
            (candidate.settings["regParam"], fold) for candidate, fold in trials
        )
        return [
            0.0 if trial == (7, 4) else trial[0] / 10
            for trial in trial_log[-len(trials) :]
        ]

    assert successive_halving(candidates, range(5), evaluate) == (candidates[6], 0.6)
    assert list(Counter(reg_param for reg_param, _ in trial_log).values()) == [
        1,
        1,
        1,
        1,
        2,
        2,
        5,
        5,
    ]
    assert len(set(trial_log)) == len(trial_log)


def test_boosting_stops_early_then_refits_on_all_rows(model, examples):
    train_df = with_vectors(model.encoding.with_rates(with_folds(examples))).coalesce(1)
    boosted = Candidate("boosted", {"maxIter": 200, "maxDepth": 2})
    early_stopped = boosted.fit_watching(train_df, 0, seed=1)
    refitted = boosted.fit_to_all(train_df, 0, seed=1)
    assert early_stopped.getNumTrees == refitted.getNumTrees < 20
    assert not refitted.isSet("validationIndicatorCol")


def test_folds_are_stratified_by_label(examples):
    positives_df = examples.where(f"{LABEL} = 1").orderBy("patient_id").limit(5)
    folds_df = with_folds(examples.where(f"{LABEL} = 0").union(positives_df))
    assert set(to_sorted_tuples(folds_df, "fold", LABEL)) == {
        (fold, y) for fold in range(5) for y in (0, 1)
    }


@pytest.mark.parametrize(
    ("n_patients", "basis"), [(1, "the training rows"), (2, "2 of 5 folds")]
)
def test_reports_evaluation_fallback_with_fewer_patients_than_folds(
    examples, n_patients, basis
):
    few_patients_df = examples.withColumn("patient_id", col("patient_id") % n_patients)
    ((_, settings, auc, *_),) = train_model(few_patients_df, SMALL_CANDIDATES[2:])[
        1
    ].collect()
    assert settings == f"regParam=0.01 (measured on {basis})" and auc > 0.85


def test_model_selection_breaks_ties_alphabetically_by_family(examples):
    constant_df = examples.withColumns(
        {name: lit(1) for name in ["patient_id", *NUMERIC_PREDICTORS]}
    )
    _, leaderboard_df = train_model(
        constant_df.withColumn("postcode", lit("")), SMALL_CANDIDATES[::-1]
    )
    actual = to_sorted_tuples(
        leaderboard_df, "model_family", "is_selected", "cv_roc_area"
    )
    assert actual == [
        ("boosted", True, 0.5),
        ("forest", False, 0.5),
        ("linear", False, 0.5),
    ]


@pytest.mark.parametrize("train", [fit_logistic, train_model])
def test_training_requires_both_classes(examples, train):
    with pytest.raises(MissingLabelError):
        train(examples.where(f"{LABEL} = 0"))


def test_leaderboard_saves_best_model_for_risk_explanations(spark, medium_dir, out_dir):
    leaderboard_pdf = as_pandas(learning.model_leaderboard(spark, medium_dir, out_dir))
    assert sorted(leaderboard_pdf["model_family"]) == ["boosted", "forest", "linear"]
    assert list(leaderboard_pdf.loc[leaderboard_pdf["is_selected"], "cv_roc_area"]) == [
        leaderboard_pdf["cv_roc_area"].max()
    ]
    assert leaderboard_pdf["cv_roc_area"].between(0.65, 0.9).all()
    assert set(
        zip(leaderboard_pdf["n_rows"], leaderboard_pdf["n_positive"], strict=True)
    ) == {(1000, 500)}

    best_model = ModelStore(Folder(spark, f"{out_dir}/models")).load()
    scored_df = best_model.score(features.subject_features(spark, medium_dir)).select(
        *STAY_KEY, "risk"
    )
    explanation_df = learning.explain_subject_risk(spark, medium_dir, out_dir)
    assert explanation_df.dtypes == empty_dataframe(spark, EXPLANATION).dtypes
    assert_same_rows(
        explanation_df.where("contribution_rank = 1").select(*STAY_KEY, "risk"),
        scored_df,
    )


def test_contributions_are_additive_and_rank_informative_predictor_first(
    model, examples, held_out
):
    baseline = explanation.compute_baseline_patient(examples)
    contributions_pdf = as_pandas(
        explanation.explain_risk(model, held_out.drop(LABEL), baseline)
    )
    per_stay = contributions_pdf.groupby("patient_id")

    assert (
        per_stay["contribution_rank"].apply(sorted).eq([list(range(1, 17))] * 400).all()
    )
    risk_deltas = per_stay["risk"].first() - per_stay["baseline_risk"].first()
    assert np.allclose(per_stay["contribution"].sum(), risk_deltas)
    assert (
        contributions_pdf.query("predictor_value == baseline_value")["effect"]
        .eq("none")
        .all()
    )

    signal_pdf = contributions_pdf.query(
        "predictor == 'emergencies_12m' and predictor_value in ('0', '3')"
    )
    assert signal_pdf["contribution_rank"].eq(1).all()
    assert (
        signal_pdf["effect"]
        .eq(signal_pdf["predictor_value"].map({"0": "lowers", "3": "raises"}))
        .all()
    )


def test_score_subjects_returns_risk_with_expected_features(
    spark, awkward_dir, out_dir
):
    scored_df = learning.score_subjects(spark, awkward_dir, out_dir)
    assert_same_rows(
        scored_df.drop("risk"), run_sql(awkward_dir, features_sql.SUBJECT_FEATURES)
    )
    assert as_pandas(scored_df)["risk"].between(0, 1).all()
    assert_same_rows(
        learning.score_subjects(spark, awkward_dir, out_dir, reuse_model=True),
        scored_df,
    )


def test_stored_encoding_applies_to_new_data(spark, awkward_dir, held_out, out_dir):
    learning.encode_predictors(spark, awkward_dir, out_dir)
    encoding = PredictorEncoding(
        Warehouse(spark, out_dir)["postcode_vocabulary"].read()
    )
    names = {
        name
        for (name,) in to_sorted_tuples(
            encoding.named_features(held_out), "feature_name"
        )
    }
    assert {name for name in names if "postcode" in name} == {
        "postcode=DT1 1",
        "postcode_unseen",
    }


def test_full_history_scores_beat_baseline_and_match_observed_rate(spark, medium_dir):
    result_df = learning.score_with_full_history(spark, medium_dir)
    stays_df = read_admissions(spark, medium_dir)
    scored_pdf = join_features_and_labels(result_df, medium_dir)

    assert result_df.where("risk BETWEEN 0 AND 1").count() == stays_df.count()
    assert len(scored_pdf) == stays_df.where("discharge_date IS NOT NULL").count()
    assert_beats_emergency_count_baseline(scored_pdf)
    assert scored_pdf["risk"].mean() == pytest.approx(
        scored_pdf[LABEL].mean(), abs=0.005
    )
    assert scored_pdf.groupby(PREDICTORS)["risk"].nunique().max() == 1


def test_backtest_scores_final_year_stays_with_complete_follow_up(spark, medium_dir):
    scored_pdf = join_features_and_labels(
        learning.temporal_backtest(spark, medium_dir), medium_dir
    )
    sql = f"FROM {monitoring_sql.FINAL_OUTCOMES} WHERE year(admission_date) = 2024"
    assert len(scored_pdf) == run_sql(medium_dir, sql).num_rows
    assert (
        scored_pdf["admission_date"].between(date(2024, 1, 1), date(2024, 12, 1)).all()
    )
    assert_beats_emergency_count_baseline(scored_pdf)


def test_backtest_does_not_leak_test_year_into_training(spark, small_dir):
    stays_df = read_admissions(spark, small_dir)
    fitted, test_df = validation.fit_before_year(stays_df, 2024)
    prior_years_model, _ = validation.fit_before_year(
        stays_df.where("year(admission_date) < 2024"), 2024
    )
    assert_same_rows(fitted.score(test_df), prior_years_model.score(test_df))


def test_out_of_fold_scores_use_model_trained_on_other_patients(spark, medium_dir):
    scored_pdf = join_features_and_labels(
        learning.out_of_fold_risk(spark, medium_dir), medium_dir
    )
    assert (
        len(scored_pdf) == run_sql(medium_dir, f"FROM {common_sql.DISCHARGES}").num_rows
    )
    assert scored_pdf.groupby("patient_id")["fold"].nunique().max() == 1
    fold_fractions = scored_pdf.drop_duplicates("patient_id")["fold"].value_counts(
        normalize=True
    )
    assert dict(fold_fractions) == pytest.approx(dict.fromkeys(range(5), 0.2), abs=0.03)
    assert_beats_emergency_count_baseline(scored_pdf)

    def to_spark_df(pdf: pd.DataFrame):
        return create_df(
            spark, pdf.to_dict("records"), columns(FEATURES, readmitted_30d=INT)
        )

    test_pdf = scored_pdf[scored_pdf["fold"] == 0].sort_values(STAY_KEY)
    rescored_df = fit_logistic(to_spark_df(scored_pdf[scored_pdf["fold"] != 0])).score(
        to_spark_df(test_pdf)
    )
    assert np.allclose(
        [row[2] for row in to_sorted_tuples(rescored_df, *STAY_KEY, "risk")],
        test_pdf["risk"],
    )


def test_permutation_importance_is_high_only_for_informative_predictor(model, held_out):
    importance_pdf = as_pandas(
        validation.permutation_importance(model, held_out)
    ).set_index("predictor")
    baseline_auc = reference_roc_auc(
        *zip(*to_sorted_tuples(model.score(held_out), LABEL, "risk"), strict=True)
    )

    assert np.allclose(importance_pdf["roc_area"], baseline_auc)
    assert importance_pdf["n_test"].eq(400).all()
    assert importance_pdf.loc["emergencies_12m", "importance"] == pytest.approx(
        baseline_auc - 0.5, abs=0.1
    )
    assert importance_pdf.drop("emergencies_12m")["importance"].abs().max() < 0.03
    assert importance_pdf.loc["history_dementia", "importance"] == 0
    sorted_pdf = importance_pdf.sort_values(
        ["importance", "predictor"], ascending=[False, True]
    )
    assert list(sorted_pdf["importance_rank"]) == list(range(1, 17))


def test_importance_job_lists_every_predictor(spark, awkward_dir):
    result_df = learning.predictor_importance(spark, awkward_dir)
    assert result_df.dtypes == empty_dataframe(spark, validation.IMPORTANCE).dtypes
    assert [name for (name,) in to_sorted_tuples(result_df, "predictor")] == sorted(
        PREDICTORS
    )


@pytest.mark.parametrize(
    "job",
    [
        learning.score_subjects,
        learning.explain_subject_risk,
        learning.predictor_importance,
        learning.readmission_odds_ratios,
        monitoring.recalibrate_stored_risk,
    ],
)
def test_returns_no_rows_without_data_to_train_or_score(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path, admissions=[make_stay(1, "2020-01-01", "2020-01-02")]
    )
    assert to_sorted_tuples(job(spark, data_dir)) == []


def fit_ridge_newton(
    inputs: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    design = np.column_stack([inputs, np.ones(len(inputs))])
    ridge = np.diag([2 * penalty] * inputs.shape[1] + [0])
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (p - labels) / len(labels) + ridge @ beta
        hessian = (design.T * p * (1 - p)) @ design / len(labels) + ridge
        beta -= np.linalg.solve(hessian, gradient)
    return beta


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_odds_ratios_match_newtons_method(spark, request, data):
    data_dir = request.getfixturevalue(data)
    examples_pdf = run_sql(data_dir, f"FROM {common_sql.EXAMPLES}").to_pandas()
    inputs = examples_pdf.assign(age=examples_pdf["age"] / 10)[
        NUMERIC_PREDICTORS
    ].to_numpy(float)
    beta = fit_ridge_newton(inputs, examples_pdf[LABEL].to_numpy(), 0.0005)
    expected = dict(zip([*NUMERIC_PREDICTORS, "intercept"], np.exp(beta), strict=True))
    actual = dict(to_sorted_tuples(learning.readmission_odds_ratios(spark, data_dir)))
    assert actual == pytest.approx(expected, rel=1e-11)


def test_constant_predictor_has_odds_ratio_one(examples):
    actual = dict(
        to_sorted_tuples(odds.odds_ratios(examples.withColumn("age", lit(73))))
    )
    assert actual["age"] == actual["history_dementia"] == 1


def pool_adjacent_violators(totals: list[int], weights: list[int]) -> list[float]:
    pools = []
    for pool in zip(totals, weights, [1] * len(totals), strict=True):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = tuple(map(sum, zip(pools.pop(), pool, strict=True)))
        pools.append(pool)
    return [total / weight for total, weight, size in pools for _ in range(size)]


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_recalibration_matches_reference_isotonic_regression(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""
        SELECT risk, count(*) AS n_stays, sum(readmitted_30d)::BIGINT AS n_readmitted
        FROM {monitoring_sql.FINAL_OUTCOMES} WHERE risk BETWEEN 0 AND 1 GROUP BY risk ORDER BY risk
    """
    counts = run_sql(data_dir, sql)
    calibrated = pool_adjacent_violators(
        counts["n_readmitted"].to_pylist(), counts["n_stays"].to_pylist()
    )
    expected = counts.append_column("calibrated_risk", [calibrated])
    assert_same_rows(monitoring.recalibrate_stored_risk(spark, data_dir), expected)


def test_expected_readmissions_equal_sum_of_calibrated_risks(spark, tmp_path):
    # The observed readmission rate is 1/4 at a risk of 0.5 and 2/4 at 0.9.
    past_stays = [
        make_stay(i, "2024-01-01", "2024-01-02", risk=0.5 if i < 4 else 0.9)
        for i in range(8)
    ]
    readmissions = [
        make_stay(i, "2024-01-09", "2024-01-10", is_emergency=True) for i in (0, 4, 5)
    ]
    risks = [-1.0, 0.7, 0.9, None]
    open_stays = [
        make_stay(10 + i, "2024-12-30", risk=risk) for i, risk in enumerate(risks)
    ]

    def forecast(name: str, stays: list[dict]) -> list[tuple]:
        data_dir = write_tables(tmp_path / name, admissions=stays)
        return to_sorted_tuples(
            monitoring.expected_readmissions_by_postcode(spark, data_dir)
        )

    probabilities = np.array([0.25, 0.375, 0.5])
    expected = (
        "DT1 1",
        4,
        3,
        probabilities.sum(),
        np.sqrt(probabilities @ (1 - probabilities)),
    )
    assert forecast("with_history", past_stays + readmissions + open_stays) == [
        pytest.approx(expected)
    ]
    assert forecast("without_history", open_stays) == [("DT1 1", 4, 3, None, None)]


def test_risk_threshold_is_inclusive(spark):
    stays_df = create_df(
        spark,
        [make_stay(i, "2024-01-01", "2024-01-02", risk=i / 100) for i in range(100)],
    )
    actual = to_sorted_tuples(
        accuracy.threshold_tradeoffs(stays_df), "threshold", "n_flagged"
    )
    assert sorted(actual) == [(i / 100, 100 - i) for i in range(100)]


@pytest.mark.parametrize("risks_per_slice", [7, 100_000])
def test_roc_auc_matches_pairwise_reference_for_any_slice_size(spark, risks_per_slice):
    rng = random.Random(5)
    risks = [rng.randrange(-20, 60) ** 5 / 7 for _ in range(400)]
    rows = [(rng.randrange(2), risk, rng.randrange(2)) for risk in risks]
    scored_df = spark.createDataFrame(
        [*rows, (2, 0.5, 1)], f"ward int, risk double, {LABEL} int"
    )

    def compute_pairwise_auc(ward: int) -> float:
        negatives, positives = (
            [r for w, r, y in rows if (w, y) == (ward, k)] for k in (0, 1)
        )
        pair_counts = Counter(np.sign(p - n) for p in positives for n in negatives)
        return (pair_counts[1] + pair_counts[0] / 2) / pair_counts.total()

    actual = to_sorted_tuples(
        accuracy.roc_area(scored_df, ["ward"], risks_per_slice), "ward", "roc_area"
    )
    assert actual == [
        (0, compute_pairwise_auc(0)),
        (1, compute_pairwise_auc(1)),
        (2, None),
    ]


def test_scorer_comparison_is_independent_of_slice_size(spark, medium_dir):
    input_dfs = read_admissions(spark, medium_dir), read_scores(spark, medium_dir)
    expected = run_sql(medium_dir, monitoring_sql.SCORER_COMPARISON)
    assert_same_rows(
        accuracy.compare_scorers(*input_dfs, risks_per_slice=100), expected
    )


def test_large_dataset_fit_converges_to_same_model_in_few_passes(
    spark, model, examples, held_out, out_dir, monkeypatch
):
    original_derivatives = newton._derivatives
    calls = []

    def spy_derivatives(rows, at):
        calls.append(rows)
        return original_derivatives(rows, at)

    def predict_risks(fitted) -> list[float]:
        return [
            risk
            for _, risk in to_sorted_tuples(
                fitted.score(held_out), "patient_id", "risk"
            )
        ]

    monkeypatch.setattr(newton, "_derivatives", spy_derivatives)
    monkeypatch.setattr(training, "MOST_CACHED_PATTERNS", 0)
    monkeypatch.setattr(training, "STARTING_PATTERNS", 300)
    store = ModelStore(Folder(spark, out_dir))
    store.save(fitted := fit_logistic(examples))
    assert sum(df is calls[-1] for df in calls) <= 4
    assert np.allclose(predict_risks(store.load()), predict_risks(model), atol=1e-3)

    calls.clear()
    training.fit_logistic_to_patterns(
        training.to_patterns(examples, PREDICTORS), like=fitted
    )
    assert len(calls) == 1


def test_newton_converges_from_poor_initial_guess(spark):
    df = spark.sql("VALUES (0, 30, 0D), (1, 10, 0D), (0, 10, 1D), (1, 30, 1D)")
    coefficients = newton.minimise(df, penalty=0, start=np.array([3.0, 0.0]))
    assert np.allclose(coefficients, np.log([1 / 3, 9]), atol=1e-5)


def test_postcode_lookup_runs_once_for_all_permutations(
    model, held_out, monkeypatch, capsys
):
    def roc_area_with_explain(scored, group):
        scored.explain()
        return accuracy.roc_area(scored, group)

    monkeypatch.setattr(validation, "roc_area", roc_area_with_explain)
    importance_df = validation.permutation_importance(model, held_out, seed=1)
    post_explode_plan, explode_node, _ = capsys.readouterr().out.partition(
        "Generate explode"
    )
    assert explode_node and "Join" not in post_explode_plan

    permuted_df = held_out.withColumn(
        "postcode", validation._permute_columns(400, 1)["postcode"]
    )
    permuted_auc = reference_roc_auc(
        *zip(*to_sorted_tuples(model.score(permuted_df), LABEL, "risk"), strict=True)
    )
    actual = importance_df.where("predictor = 'postcode'").first()
    assert (
        actual.importance != 0
        and actual.roc_area - actual.importance == pytest.approx(permuted_auc)
    )


def test_scoring_and_encoding_codegen_is_within_jit_method_size_limit(
    spark, model, held_out, capsys
):
    df, jit_limit_bytes = materialise(held_out), 8_000
    encoded_df = model.encoding.with_rates(df, encoding_fold()).select(
        LABEL, *model_inputs()
    )
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        model.score(df).explain("codegen")
        encoded_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < jit_limit_bytes
