"""Streaming results match batch results regardless of input order, batch size and restarts."""

import random
import threading
import time
from itertools import permutations, product
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_input_file,
    assert_same_rows,
    create_df,
    message,
    run_sql,
    score,
    make_stay,
    stopping_before_write,
    to_sorted_tuples,
    write_tables,
)
from wardcast.filesystem import Folder
from wardcast.model.store import ModelStore
from wardcast.operators.reports import with_rag
from wardcast.plans import loading, streams, streams_sql
from wardcast.sources.inputs import read_stream
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming import totals
from wardcast.streaming.deliveries import deduplicate_messages
from wardcast.streaming.runner import TriggerConfig, Stream

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Maps each job to a table it writes late in a micro-batch and the SQL for its expected result.
STREAMS = {
    streams.stream_ingest_admissions: ("clean_messages", streams_sql.LANDED_MESSAGES),
    streams.stream_upsert_admissions: ("admissions", streams_sql.REPORTED_STAYS),
    streams.stream_live_postcodes: (
        "census_by_postcode",
        streams_sql.CENSUS_BY_POSTCODE,
    ),
    streams.stream_subject_features: (
        "subject_features",
        streams_sql.SUBJECTS_AFTER_FEED,
    ),
    streams.stream_readmission_alerts: (
        "readmission_alerts",
        streams_sql.READMISSION_ALERTS,
    ),
    streams.stream_score_admissions: ("arrival_scores", streams_sql.ARRIVAL_FEATURES),
    streams.stream_risk_by_postcode: (
        "current_risk_by_postcode",
        streams_sql.CURRENT_RISK_BY_POSTCODE,
    ),
    streams.stream_score_windows: ("score_windows", streams_sql.SCORE_WINDOWS),
    streams.stream_score_outcomes: ("outcome_totals", streams_sql.SCORE_OUTCOMES),
    streams.stream_unscored_admissions: (
        "unscored_admissions",
        streams_sql.UNSCORED_ADMISSIONS,
    ),
}


@pytest.mark.parametrize("job", STREAMS)
def test_shuffled_input_matches_batch_result_after_restart(
    spark, tmp_path, out_dir, job
):
    last_table, sql = STREAMS[job]
    tables = generate_edge_case_tables(seed=2)
    stream_sources = ["admission_feed", "risk_scores"]
    for name in stream_sources:
        random.Random(0).shuffle(tables[name])

    initial_rows = {name: tables[name][::3] for name in stream_sources}
    data_dir = write_tables(
        tmp_path / "in", admissions=tables["admissions"], **initial_rows
    )
    job(spark, data_dir, out_dir)
    for offset, name in product((1, 2), stream_sources):
        add_input_file(data_dir, name, tables[name][offset::3])
    with stopping_before_write(last_table):
        job(spark, data_dir, out_dir, pace=ONE_FILE_PER_BATCH)
    result = job(spark, data_dir, out_dir, pace=ONE_FILE_PER_BATCH)

    expected = run_sql(data_dir, sql)
    assert expected.num_rows > 0
    assert_same_rows(result.select(expected.column_names), expected)


def test_ingest_is_idempotent_on_batch_replay(spark, awkward_dir, tmp_path):
    ingested = to_sorted_tuples(
        streams.stream_ingest_admissions(spark, awkward_dir, str(tmp_path))
    )
    for commit_file in (
        tmp_path / "streams" / "ingest" / "checkpoint" / "commits"
    ).iterdir():
        commit_file.unlink()
    assert (
        to_sorted_tuples(
            streams.stream_ingest_admissions(spark, awkward_dir, str(tmp_path))
        )
        == ingested
    )


def test_most_duplicates_are_dropped_before_single_state_store(spark, tmp_path):
    duplicate = message(2**62 + 1, "2025-01-01", 1, "2025-01-01")
    variants = [duplicate | {"message_id": 2**62}, duplicate | {"age": None}]
    data_dir = write_tables(
        tmp_path / "in", admission_feed=[duplicate] * 30_000 + variants
    )
    deduplicated = deduplicate_messages(
        read_stream(spark, data_dir, "admission_feed", {})
    )
    writer = deduplicated.writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsTotal == 3
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_streaming_upsert_matches_batch_merge(spark, awkward_dir, out_dir):
    streams.stream_upsert_admissions(spark, awkward_dir, out_dir)
    merged = loading.merge_admission_feed(spark, awkward_dir).drop("merge_action")
    assert_same_rows(Warehouse(spark, out_dir)["admissions"].read(), merged)


@pytest.mark.parametrize(
    "jobs",
    list(
        permutations([loading.merge_admission_feed, streams.stream_upsert_admissions])
    ),
)
def test_stale_message_does_not_overwrite_update_from_other_job(
    spark, tmp_path, out_dir, jobs
):
    for job, (sent_at, age) in zip(
        jobs, [("2025-01-20", 99), ("2025-01-05", 11)], strict=True
    ):
        feed = [message(age, sent_at, 1, "2025-01-01", age=age)]
        job(spark, write_tables(tmp_path / sent_at, admission_feed=feed), out_dir)
    assert to_sorted_tuples(Warehouse(spark, out_dir)["admissions"].read(), "age") == [
        (99,)
    ]


def test_stream_reapplies_messages_after_table_reload(spark, tmp_path, out_dir):
    stay = make_stay(1, "2024-01-01", age=77)
    update = message(5, "2025-01-01", 1, "2024-01-01", age=99)
    data_dir = write_tables(tmp_path / "in", admissions=[stay], admission_feed=[update])
    for _ in range(2):
        assert to_sorted_tuples(
            loading.create_admissions_table(spark, data_dir, out_dir), "age"
        ) == [(77,)]
        result = streams.stream_upsert_admissions(spark, data_dir, out_dir)
        assert to_sorted_tuples(result, "age", "message_id") == [(99, 5)]


def test_census_applies_moves_and_discharges_as_deltas(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(totals, "MOST_APPENDS", 2)
    data_dir = write_tables(
        tmp_path / "in", admissions=[make_stay(n, "2024-12-01") for n in range(99)]
    )
    overrides = {"postcode": "BH2 2", "is_emergency": True}
    steps = [
        (message(1, "2025-01-02", 1, "2024-12-01", **overrides), [-1, 1]),
        (message(2, "2025-01-04", 1, "2024-12-01", "2025-01-04", **overrides), [-1]),
        (message(3, "2025-01-03", 1, "2024-12-01"), []),
        (message(4, "2025-01-05", 1, "2024-12-01"), [1]),
    ]
    for event, expected_deltas in steps:
        add_input_file(data_dir, "admission_feed", [event])
        counts = streams.stream_live_postcodes(spark, data_dir, out_dir)
        assert_same_rows(counts, run_sql(data_dir, streams_sql.CENSUS_BY_POSTCODE))
        latest_append = max(
            Path(out_dir).glob("streams/census/census_ledger/*-append-*")
        )
        entries = spark.read.schema("n_open long").parquet(str(latest_append))
        assert [n for (n,) in to_sorted_tuples(entries, "n_open")] == expected_deltas


def test_correcting_extreme_score_does_not_lose_precision(spark, tmp_path, out_dir):
    stays = [
        make_stay(1, "2025-01-01", risk=0.9),
        make_stay(2, "2025-01-01", risk=5e-324),
    ]
    data_dir = write_tables(
        tmp_path / "in", admissions=[*stays, make_stay(3, "2025-01-01")]
    )
    for day, risk in enumerate([-1e300, 0.1], 2):
        add_input_file(
            data_dir, "risk_scores", [score(2, "2025-01-01", f"2025-01-0{day}", risk)]
        )
        with stopping_before_write("risk_totals", after=1):
            streams.stream_risk_by_postcode(spark, data_dir, out_dir)
        report = streams.stream_risk_by_postcode(spark, data_dir, out_dir)
        assert to_sorted_tuples(report, "n_open", "n_rescored", "mean_risk") == [
            (3, 1, (0.9 + risk) / 2)
        ]


def test_features_do_not_reread_admissions_once_state_is_loaded(
    spark, tmp_path, out_dir
):
    stays = [
        make_stay(1, "2024-01-01", "2024-01-02", renal=True),
        make_stay(1, "2024-12-20"),
    ]
    feed = [message(1, "2025-01-01", 2, "2025-01-01")]
    data_dir = write_tables(tmp_path / "in", admissions=stays, admission_feed=feed)
    streams.stream_subject_features(spark, data_dir, out_dir)
    for file in Path(data_dir).glob("admissions.parquet/*"):
        file.write_bytes(b"corrupted on purpose")

    backdated = message(
        2, "2025-01-02", 1, "2024-12-01", "2024-12-02", is_emergency=True
    )
    discharge = message(3, "2025-01-02", 2, "2025-01-01", "2025-01-02")
    add_input_file(data_dir, "admission_feed", [backdated, discharge])
    subjects = streams.stream_subject_features(spark, data_dir, out_dir)
    assert to_sorted_tuples(
        subjects, "patient_id", "emergency_30d", "history_renal"
    ) == [(1, 1, 1)]


def test_outcome_is_pending_then_resolved_then_retracted(spark, tmp_path, out_dir):
    early_score = score(1, "2025-01-01", "2025-01-01", 0.75)
    data_dir = write_tables(tmp_path / "in", risk_scores=[early_score])
    discharge = message(1, "2025-01-03", 1, "2025-01-01", "2025-01-03")
    readmission = message(2, "2025-01-30", 1, "2025-01-30", is_emergency=True)
    pending = [("Red", 0, 1, 0, None, None)]
    steps = [
        ([], []),
        ([discharge, readmission], pending),
        (
            [message(3, "2025-01-31", 2, "2025-01-31")],
            [("Red", 1, 0, 1, 0.75, 0.25**2)],
        ),
        (
            [message(4, "2025-02-01", 1, "2025-01-30")],
            [("Red", 1, 0, 0, 0.75, 0.75**2)],
        ),
        ([message(5, "2025-02-02", 1, "2025-01-01")], pending),
    ]
    for events, expected in steps:
        add_input_file(data_dir, "admission_feed", events)
        metrics = streams.stream_score_outcomes(spark, data_dir, out_dir)
        assert to_sorted_tuples(metrics.drop("admission_month")) == expected


def test_alert_is_raised_updated_and_retracted(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in", admissions=[make_stay(1, "2024-12-20", "2024-12-21")]
    )
    steps = [
        (message(1, "2025-01-10", 1, "2025-01-10", is_emergency=True), [(21,)]),
        (message(2, "2025-01-05", 1, "2025-01-05", "2025-01-06"), [(5,)]),
        (message(3, "2025-01-09", 1, "2025-01-10"), [(5,)]),
        (message(4, "2025-01-11", 1, "2025-01-10"), []),
    ]
    for event, days_between in steps:
        add_input_file(data_dir, "admission_feed", [event])
        alerts = streams.stream_readmission_alerts(spark, data_dir, out_dir)
        assert to_sorted_tuples(alerts, "days_between") == days_between


def test_score_matches_only_within_48_hours_after_message(spark, tmp_path):
    times = ["01 11:59:59.999999", "01 12:00", "03 12:00", "03 12:00:00.000001"]
    data_dir = write_tables(
        tmp_path,
        admission_feed=[
            message(i, "2025-01-01 12:00", i, "2025-01-01") for i in range(4)
        ],
        risk_scores=[
            score(i, "2025-01-01", f"2025-01-{t}", 0.5) for i, t in enumerate(times)
        ],
    )
    assert to_sorted_tuples(
        streams.stream_unscored_admissions(spark, data_dir), "message_id"
    ) == [(0,), (3,)]


def test_postcode_report_reflects_table_changes_after_restart(spark, tmp_path, out_dir):
    scores = [
        score(patient_id, "2025-01-01", "2025-01-02", 1.0) for patient_id in (1, 2)
    ]
    before = [make_stay(1, "2025-01-01"), make_stay(2, "2025-01-01")]
    data_dir = write_tables(tmp_path / "in", admissions=before, risk_scores=scores)
    streams.stream_risk_by_postcode(spark, data_dir, out_dir)

    after = [
        before[0],
        make_stay(2, "2025-01-01", "2025-01-03"),
        make_stay(3, "2025-01-03", risk=0.0),
    ]
    Warehouse(spark, data_dir)["admissions"].replace(create_df(spark, after))
    report = streams.stream_risk_by_postcode(spark, data_dir, out_dir)
    assert to_sorted_tuples(report) == [("DT1 1", 2, 1, 0.5, "Amber")]


def test_scoring_reuses_initial_model_after_restart(spark, tmp_path, out_dir):
    tables = generate_edge_case_tables()
    stays = tables["admissions"]
    feed = tables["admission_feed"]
    data_dir = write_tables(tmp_path / "in", admissions=stays, admission_feed=feed[:99])
    streams.stream_score_admissions(spark, data_dir, out_dir)
    initial_model = ModelStore(
        Folder(spark, f"{out_dir}/streams/arrivals/models")
    ).load()

    add_input_file(
        data_dir,
        "admissions",
        [make_stay(i, "2024-01-01", "2024-01-02") for i in range(100, 200)],
    )
    add_input_file(data_dir, "admission_feed", feed)
    scored = streams.stream_score_admissions(spark, data_dir, out_dir)
    assert_same_rows(
        scored, with_rag(initial_model.score(scored)).select(scored.columns)
    )


def test_polling_stream_ingests_new_files_until_stopped(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "in")
    args = (spark, data_dir, out_dir)
    kwargs = {"pace": TriggerConfig(poll_seconds=1)}
    thread = threading.Thread(
        target=streams.stream_ingest_admissions, args=args, kwargs=kwargs
    )
    clean_table = Warehouse(spark, out_dir)["clean_messages"]

    def wait_until(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    thread.start()
    try:
        wait_until(clean_table.exists)
        add_input_file(
            data_dir, "admission_feed", [message(1, "2025-01-01", 1, "2025-01-01")]
        )
        wait_until(lambda: clean_table.read().count() == 1)
        wait_until(lambda: not spark.streams.active[0].status["isTriggerActive"])
    finally:
        for query in spark.streams.active:
            query.stop()
        thread.join()


def test_features_are_updated_without_per_patient_python_udf(
    spark, tmp_path, monkeypatch, capsys
):
    original_run = Stream.run

    def explain_and_run(stream, df, *args):
        df.explain(extended=True)
        original_run(stream, df, *args)

    monkeypatch.setattr(Stream, "run", explain_and_run)
    stays = [
        make_stay(1, "2022-12-20", "2022-12-21", renal=True),
        make_stay(1, "2024-12-20"),
    ]
    correction = message(1, "2025-01-01", 1, "2022-12-20", "2022-12-21", dementia=True)
    data_dir = write_tables(tmp_path, admissions=stays, admission_feed=[correction])
    subjects = streams.stream_subject_features(spark, data_dir)
    assert to_sorted_tuples(subjects, "history_renal", "history_dementia") == [(0, 1)]
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "PySpark" not in plan
