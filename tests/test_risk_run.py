"""End-to-end tests for the production jobs, including failure recovery and incremental runs."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_input_file,
    assert_same_rows,
    message,
    run_sql,
    make_stay,
    stopping_before_write,
    to_sorted_tuples,
    write_tables,
)
from wardcast.model import scoring
from wardcast.model.selection import Candidate, train_model
from wardcast.model.store import ModelStore
from wardcast.model.training import MissingLabelError
from wardcast.operators.history import subject_features
from wardcast.operators.reports import REPORTS
from wardcast.operators.stays import discharged_stays, open_stays
from wardcast.plans import learning, risk_run, streams_sql
from wardcast.schema import STAY_KEY
from wardcast.sources.inputs import read_admissions
from wardcast.sources.warehouse import Warehouse


@pytest.fixture
def quick_selection(monkeypatch):
    candidates = [
        Candidate("forest", {"numTrees": 5}),
        Candidate("linear", {"regParam": 0.1}),
    ]
    monkeypatch.setattr(
        scoring, "train_model", partial(train_model, candidates=candidates, folds=2)
    )


def select_distinct_risks(df):
    return df.select(*STAY_KEY, "risk").distinct()


def test_refresh_updates_only_risks_of_open_stays(spark, medium_dir):
    before = read_admissions(spark, medium_dir)
    after = risk_run.refresh_risk(spark, medium_dir)
    assert_same_rows(open_stays(after).drop("risk"), open_stays(before).drop("risk"))
    assert_same_rows(discharged_stays(after), discharged_stays(before))

    scored = subject_features(before).join(after.select(*STAY_KEY, "risk"), STAY_KEY)
    pdf = scored.toArrow().to_pandas()
    assert pdf["risk"].between(0, 1).all()
    repeat_emergencies = pdf.query("emergencies_12m > 1")
    no_emergencies = pdf.query("emergencies_12m == 0")
    assert repeat_emergencies["risk"].mean() > no_emergencies["risk"].mean() + 0.1


def test_refresh_is_noop_without_open_stays(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, admissions=[make_stay(1, "2024-01-01", "2024-01-02", risk=0.3)]
    )
    assert_same_rows(
        risk_run.refresh_risk(spark, data_dir), read_admissions(spark, data_dir)
    )


def test_refresh_without_readmissions_raises_and_writes_nothing(
    spark, tmp_path, out_dir
):
    stays = [
        make_stay(1, "2024-01-01", "2024-01-02"),
        make_stay(2, "2024-01-01", risk=0.3),
    ]
    data_dir = write_tables(tmp_path, admissions=stays)
    with pytest.raises(MissingLabelError):
        risk_run.refresh_risk(spark, data_dir, out_dir)
    assert not Path(out_dir).exists()


def test_run_interrupted_at_each_step_matches_uninterrupted_run(
    spark, awkward_dir, out_dir
):
    # Interrupt before the initial load, the merge, the risk write-back and the second report.
    failure_points = [
        ("admissions", 0),
        ("admissions", 1),
        ("admissions", 1),
        ("risk_by_age", 0),
    ]
    for table, allowed_writes in failure_points:
        with stopping_before_write(table, allowed_writes):
            risk_run.end_to_end_risk_run(spark, awkward_dir, out_dir)
    result = risk_run.end_to_end_risk_run(spark, awkward_dir, out_dir)
    assert_same_rows(result, risk_run.end_to_end_risk_run(spark, awkward_dir))

    columns = [*STAY_KEY, "age", "postcode"]
    inpatients = run_sql(awkward_dir, streams_sql.SUBJECTS_AFTER_FEED)
    assert to_sorted_tuples(
        result.where("risk BETWEEN 0 AND 1"), *columns
    ) == to_sorted_tuples(inpatients, *columns)

    warehouse = Warehouse(spark, out_dir)
    scored_stays = result.withColumn("discharge_date", lit(None))
    for name, build_report in REPORTS.items():
        assert_same_rows(warehouse[name].read(), build_report(scored_stays))
    invalid = run_sql(
        awkward_dir, f"FROM ({streams_sql.LANDED_MESSAGES}) WHERE reason IS NOT NULL"
    )
    quarantined = warehouse["quarantined_messages"].read()
    assert to_sorted_tuples(quarantined, "message_id", "reason") == to_sorted_tuples(
        invalid, "message_id", "reason"
    )


def test_incremental_run_continues_from_previous_state(spark, tmp_path, out_dir):
    first_feed = [message(1, "2025-04-01", 500, "2025-04-01")]
    stays = generate_edge_case_tables()["admissions"]
    first_data_dir = write_tables(
        tmp_path / "first", admissions=stays, admission_feed=first_feed
    )
    risk_run.end_to_end_risk_run(spark, first_data_dir, out_dir)

    second_data_dir = tmp_path / "second"
    add_input_file(
        second_data_dir, "admission_feed", [message(2, "2025-04-02", 501, "2025-04-02")]
    )
    add_input_file(
        second_data_dir,
        "admission_feed",
        [message(3, "2025-03-31", 500, "2025-04-01", age=9)],
    )
    result = risk_run.end_to_end_risk_run(spark, str(second_data_dir), out_dir)
    new_patients = result.where("patient_id IN (500, 501) AND risk IS NOT NULL")
    assert to_sorted_tuples(new_patients, "patient_id", "age") == [(500, 70), (501, 70)]


def test_explanations_match_stored_risks(spark, awkward_dir, out_dir, quick_selection):
    stored = risk_run.end_to_end_risk_run(spark, awkward_dir, out_dir, tune=True)
    store = ModelStore.of(Warehouse(spark, out_dir))
    assert store.records(store.newest())["leaderboard"].read().count() == 2
    # Save a newer model, but interrupt the run before its risks are written to the table.
    with stopping_before_write("admissions"):
        risk_run.refresh_risk(spark, awkward_dir, out_dir)
    explained = learning.explain_subject_risk(spark, awkward_dir, out_dir)
    assert_same_rows(select_distinct_risks(explained), select_distinct_risks(stored))


def test_scoring_reuses_model_selected_for_explanations(
    spark, awkward_dir, out_dir, quick_selection
):
    explained = learning.explain_subject_risk(spark, awkward_dir, out_dir)
    scored = learning.score_subjects(spark, awkward_dir, out_dir, reuse_model=True)
    assert_same_rows(select_distinct_risks(explained), select_distinct_risks(scored))


def test_selected_model_scores_and_explains_open_stays(
    spark, awkward_dir, out_dir, quick_selection
):
    result = risk_run.selected_model_risk_run(spark, awkward_dir, out_dir).toArrow()
    input_stays = read_admissions(spark, awkward_dir)
    warehouse = Warehouse(spark, out_dir)
    assert to_sorted_tuples(result, *STAY_KEY, "previous_risk") == to_sorted_tuples(
        select_distinct_risks(input_stays)
    )
    assert to_sorted_tuples(result, *STAY_KEY, "risk") == to_sorted_tuples(
        select_distinct_risks(warehouse["admissions"].read())
    )

    model_id = scoring.get_active_model_id(warehouse["admissions"])
    leaderboard = ModelStore.of(warehouse).records(model_id)["leaderboard"].read()
    (selected_model,) = to_sorted_tuples(
        leaderboard.where("is_selected"), "model_family", "cv_roc_area"
    )
    open_stay_keys = set(to_sorted_tuples(open_stays(input_stays), *STAY_KEY))
    for patient, admitted, previous_risk, risk, *model_details in to_sorted_tuples(
        result
    ):
        if (patient, admitted) in open_stay_keys:
            assert model_details == [
                model_id,
                *selected_model,
                pytest.approx(risk, abs=1e-9),
            ]
        else:
            assert (risk, model_details) == (previous_risk, [None] * 4)


def test_backfill_is_point_in_time_correct_and_resumes_after_failure(
    spark, tmp_path, out_dir
):
    feed = [
        message(1, "2025-01-31 23:59", 500, "2025-01-20"),
        message(2, "2025-02-01", 500, "2025-01-20", "2025-02-01"),
        message(3, "2025-02-02", 500, "2025-01-10", "2025-01-11", is_emergency=True),
        message(4, "2025-04-09", 500, "2025-01-20"),
    ]
    stays = generate_edge_case_tables()["admissions"]
    data_dir = write_tables(tmp_path, admissions=stays, admission_feed=feed)
    # Interrupt after the load and first merge, when the first run is recorded but not written back.
    with stopping_before_write("admissions", after=2):
        risk_run.backfill_risk_runs(spark, data_dir, out_dir)
    history = risk_run.backfill_risk_runs(spark, data_dir, out_dir)

    january, march = history.where("patient_id = 500").orderBy("run_date").collect()
    assert (str(january.run_date), january.emergency_30d) == ("2025-01-31", 0)
    assert (str(march.run_date), march.emergency_30d) == ("2025-03-31", 1)
    assert (january.previous_risk, march.previous_risk) == (None, january.risk)

    last_run = history.where("month(run_date) = 3")
    warehouse = Warehouse(spark, out_dir)
    expected = run_sql(data_dir, streams_sql.SUBJECTS_AFTER_FEED)
    assert_same_rows(last_run.select(expected.column_names), expected)
    assert_same_rows(
        select_distinct_risks(last_run),
        select_distinct_risks(open_stays(warehouse["admissions"].read())),
    )
    assert int(ModelStore.of(warehouse).newest()) == 3
