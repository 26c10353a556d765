"""Tests for constraints, quarantining and failure recovery in jobs that modify tables."""

import gzip

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    message,
    run_sql,
    score,
    make_stay,
    stopping_before_write,
    to_sorted_tuples,
    write_tables,
)
from wardcast.operators import constraints, versions
from wardcast.operators.constraints import STAY_CONSTRAINTS, ConstraintError
from wardcast.operators.history import with_history_and_label
from wardcast.plans import features, loading, loading_sql, quality_sql, reports, upkeep
from wardcast.schema import STAY
from wardcast.sources import admissions
from wardcast.sources.text_files import read_text_lines
from wardcast.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, out_dir):
    return Warehouse(spark, out_dir)


def read_patient_ids(warehouse: Warehouse) -> list[int]:
    return [
        patient_id
        for (patient_id,) in to_sorted_tuples(
            warehouse["admissions"].read(), "patient_id"
        )
    ]


def test_counts_violations_per_constraint(spark):
    rows = [
        make_stay(1, "2024-01-01"),
        make_stay(1, "2024-01-01", age=None),
        make_stay(2, "2024-01-01", postcode="DT1 100"),
        make_stay(3, None),
        make_stay(3, None),
    ]
    assert STAY_CONSTRAINTS.breaches(create_df(spark, rows)) == {
        ("duplicate_key", "patient_id,admission_date"): 1,
        ("max_length", "postcode"): 1,
        ("not_null", "admission_date"): 2,
        ("not_null", "age"): 1,
    }


def test_recounts_violations_when_task_retry_inflates_observed_metrics(
    spark, monkeypatch
):
    monkeypatch.setattr(constraints, "_observed", lambda *_: [2] * 18)
    stays_df = create_df(spark, [make_stay(1, "2024-01-01", age=None)])
    assert STAY_CONSTRAINTS.breaches(stays_df) == {("not_null", "age"): 1}


def test_batched_lookups_reflect_latest_write(spark, awkward_dir, warehouse, out_dir):
    merged_df = loading.merge_admission_feed(spark, awkward_dir, out_dir).drop(
        "merge_action"
    )
    batches = (merged_df.filter(f"pmod(patient_id, 2) = {n}") for n in (0, 1))
    first_df, second_df = (
        admissions.look_up_stays(warehouse["admissions"], b) for b in batches
    )
    assert_same_rows(
        first_df.union(second_df).filter("is_stored").drop("is_stored"), merged_df
    )


def test_overwrite_quarantines_invalid_stays_until_clean_load(spark, warehouse, caplog):
    rows = [
        make_stay(1, "2024-01-01", postcode="DT1 10   "),
        make_stay(2, "2024-01-01", postcode="DT1 100"),
        make_stay(3, "2024-01-01", age=None),
    ]
    admissions.overwrite_admissions(warehouse, create_df(spark, rows))
    quarantined = to_sorted_tuples(
        warehouse["quarantined_stays"].read(), "patient_id", "reason"
    )
    assert read_patient_ids(warehouse) == [1]
    assert quarantined == [(2, "postcode_too_long"), (3, "missing_age")]
    assert "not_null on age: 1" in caplog.text

    admissions.overwrite_admissions(warehouse, create_df(spark, []))
    assert read_patient_ids(warehouse) == []
    assert warehouse["quarantined_stays"].read().count() == 0


def test_overwrite_with_duplicate_key_leaves_table_unchanged(spark, warehouse):
    admissions.overwrite_admissions(
        warehouse, create_df(spark, [make_stay(1, "2024-01-01")])
    )
    with pytest.raises(ConstraintError, match="duplicate_key"):
        admissions.overwrite_admissions(
            warehouse, create_df(spark, [make_stay(2, "2024-01-01")] * 2)
        )
    assert read_patient_ids(warehouse) == [1]


@pytest.mark.parametrize(
    "bad", [make_stay(2, "2024-01-01"), make_stay(3, "2024-01-01", age=None)]
)
def test_replacement_is_not_published_when_audit_fails(spark, warehouse, bad):
    initial_stays = [make_stay(1, "2024-01-01"), make_stay(9, "2024-01-01", age=None)]
    admissions.overwrite_admissions(warehouse, create_df(spark, initial_stays))
    with pytest.raises(ConstraintError):
        admissions.replace_admissions(
            warehouse, create_df(spark, [make_stay(2, "2024-01-01"), bad])
        )
    assert read_patient_ids(warehouse) == [1]
    assert warehouse["quarantined_stays"].read().count() == 1

    admissions.replace_admissions(
        warehouse, create_df(spark, [make_stay(2, "2024-01-01")])
    )
    assert read_patient_ids(warehouse) == [2]
    assert warehouse["quarantined_stays"].read().count() == 0


def test_append_is_atomic(spark, warehouse):
    admissions.append_admissions(
        warehouse, create_df(spark, [make_stay(1, "2024-01-01")], STAY)
    )
    with pytest.raises(ConstraintError, match="stored_key"):
        batch_df = create_df(
            spark, [make_stay(1, "2024-01-01"), make_stay(2, "2024-01-01")]
        )
        admissions.append_admissions(warehouse, batch_df)
    admissions.append_admissions(
        warehouse, create_df(spark, [make_stay(3, "2024-01-01", risk=0.5)])
    )
    assert to_sorted_tuples(warehouse["admissions"].read(), "patient_id", "risk") == [
        (1, None),
        (3, 0.5),
    ]


def test_rejected_inserts_are_quarantined_with_reason(
    spark, tmp_path, warehouse, out_dir
):
    feed = [
        message(1, "2025-01-02", 1, "2024-01-01"),
        message(2, "2025-01-01", 2, "2025-01-01", renal=None),
        message(3, "2025-01-03", 2, "2025-01-01", age=3),
        message(4, "2025-01-02", 2, "2025-01-01", age=4),
    ]
    data_dir = write_tables(
        tmp_path, admissions=[make_stay(1, "2024-01-01")], admission_feed=feed * 2
    )
    for _ in range(2):
        result_df = loading.append_admissions(spark, data_dir, out_dir)
        quarantined = to_sorted_tuples(
            warehouse["quarantined_messages"].read(), "message_id", "reason"
        )
        assert to_sorted_tuples(result_df, "patient_id", "age") == [(1, 70), (2, 4)]
        assert quarantined == [
            (1, "stored_key"),
            (2, "missing_renal"),
            (3, "duplicate_key"),
        ]


def test_write_back_quarantines_nan_scores(spark, tmp_path, warehouse, out_dir):
    stays = [
        make_stay(i, "2024-01-01", risk=risk)
        for i, risk in enumerate([None, 0.2, 0.2], 1)
    ]
    risks = {1: 0.8, 2: float("nan"), 9: 0.8}
    scores = [
        score(patient_id, "2024-01-01", "2024-01-02", risk)
        for patient_id, risk in risks.items()
    ]
    data_dir = write_tables(tmp_path, admissions=stays, risk_scores=scores)
    result_df = loading.write_back_risk(spark, data_dir, out_dir)
    assert to_sorted_tuples(result_df, "patient_id", "risk") == [
        (1, 0.8),
        (2, 0.2),
        (3, 0.2),
    ]
    quarantined = to_sorted_tuples(
        warehouse["quarantined_scores"].read(), "patient_id", "reason"
    )
    assert quarantined == [(2, "missing_risk")]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            loading.append_admissions, loading_sql.TABLE_AFTER_INSERTS, id="append"
        ),
        pytest.param(
            loading.merge_admission_feed, loading_sql.TABLE_AFTER_MERGE, id="merge"
        ),
        pytest.param(
            loading.write_back_risk, loading_sql.TABLE_AFTER_WRITE_BACK, id="risk"
        ),
        pytest.param(
            loading.load_admissions_export, loading_sql.EXPORTED_STAYS, id="export"
        ),
    ],
)
def test_interrupted_job_leaves_table_unchanged_and_rerun_is_idempotent(
    spark, awkward_dir, out_dir, job, sql
):
    table = Warehouse(spark, out_dir)["admissions"]
    initial_df = loading.create_admissions_table(spark, awkward_dir, out_dir)
    with stopping_before_write("admissions"):
        job(spark, awkward_dir, out_dir)
    assert_same_rows(table.read(), initial_df)

    for _ in range(2):
        job(spark, awkward_dir, out_dir)
        assert_same_rows(
            table.read(), run_sql(awkward_dir, sql).select(table.schema.names)
        )


def test_export_quarantine_preserves_raw_text_of_rejected_lines(
    spark, awkward_dir, warehouse, out_dir
):
    loading.load_admissions_export(spark, awkward_dir, out_dir)
    sql = f"FROM export_lines JOIN ({quality_sql.REJECTED_LINES}) USING (line_id, file_name)"
    assert_same_rows(warehouse["quarantined_lines"].read(), run_sql(awkward_dir, sql))


def test_text_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    files = {
        "a.csv": ["a"],
        "b.csv": [f"b{n}" * (n % 3) for n in range(900)],
        "c.csv.gz": ["c"],
    }
    for name, lines in files.items():
        with (gzip.open if name.endswith(".gz") else open)(
            tmp_path / name, "wt"
        ) as file:
            file.writelines(f"{line}\n" for line in lines)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        actual = to_sorted_tuples(read_text_lines(spark, str(tmp_path)))
    ordered_lines = [(name, line) for name, lines in files.items() for line in lines]
    assert actual == [(line_id, *line) for line_id, line in enumerate(ordered_lines, 1)]


def test_later_export_file_overrides_earlier_record(spark, tmp_path):
    # A synthetic stay that appears in two yearly exports with different ages.
    for year, age in [(2023, 40), (2024, 41)]:
        line = f"7,2023-05-01,,{age},DT1 1{',0' * 12},"
        (tmp_path / f"{year}.csv").write_text(f"header\r\n{line}\r\n")
    loaded_df = loading.load_admissions_export(spark, str(tmp_path), text_files=True)
    assert to_sorted_tuples(loaded_df, "patient_id", "age") == [(7, 41)]


def test_incremental_feature_refresh_matches_full_rebuild(
    spark, awkward_dir, warehouse, out_dir
):
    with stopping_before_write("labelled_history", after=1):
        features.incremental_feature_refresh(spark, awkward_dir, out_dir)
    assert features.incremental_feature_refresh(spark, awkward_dir, out_dir).count() > 0
    assert (
        features.incremental_feature_refresh(spark, awkward_dir, out_dir).count() == 0
    )

    table = warehouse["labelled_history"]
    rebuilt_df = with_history_and_label(
        loading.merge_admission_feed(spark, awkward_dir)
    )
    assert_same_rows(table.read(), rebuilt_df.select(table.schema.names))


def test_job_output_is_readable_downstream_and_after_compaction(
    spark, tmp_path, out_dir
):
    scores = [score(1, "2024-01-01", "2024-01-02", 0.75)]
    data_dir = write_tables(
        tmp_path, admissions=[make_stay(1, "2024-01-01")], risk_scores=scores
    )
    loading.write_back_risk(spark, data_dir, out_dir)
    assert to_sorted_tuples(reports.risk_by_age(spark, out_dir)) == [(70, "75%", "Red")]

    assert upkeep.compact_table(spark, out_dir, "admissions").count() == 1
    assert to_sorted_tuples(
        upkeep.read_table(spark, out_dir, "admissions"), "risk"
    ) == [(0.75,)]


@pytest.mark.parametrize(
    "load", [loading.create_admissions_table, loading.load_admissions_export]
)
def test_full_reload_resets_merge_state(spark, tmp_path, out_dir, load):
    feed_dirs = [
        write_tables(
            tmp_path / day, admission_feed=[message(1, day, 1, "2024-01-01", age=age)]
        )
        for day, age in [("2025-02-01", 99), ("2025-01-01", 11)]
    ]
    loading.merge_admission_feed(spark, feed_dirs[0], out_dir)
    load(spark, feed_dirs[1], out_dir)
    merged_df = loading.merge_admission_feed(spark, feed_dirs[1], out_dir)
    assert to_sorted_tuples(merged_df, "age", "merge_action") == [(11, "inserted")]


def test_feature_refresh_across_two_feeds_matches_full_rebuild(
    spark, tmp_path, warehouse, out_dir
):
    stays = [make_stay(1, "2024-12-20", "2024-12-21")]
    first_feed = [message(1, "2025-01-06", 1, "2025-01-05", is_emergency=True)]
    late_message = message(2, "2025-01-05", 1, "2025-01-05")
    for name, feed in [
        ("a", first_feed),
        ("b", [message(1, "2025-01-25", 1, "2025-01-25"), late_message]),
    ]:
        data_dir = write_tables(tmp_path / name, admissions=stays, admission_feed=feed)
        features.incremental_feature_refresh(spark, data_dir, out_dir)
    table = warehouse["labelled_history"]
    final_stays = [
        *stays,
        make_stay(1, "2025-01-05", is_emergency=True),
        make_stay(1, "2025-01-25"),
    ]
    rebuilt_df = with_history_and_label(create_df(spark, final_stays))
    assert_same_rows(table.read(), rebuilt_df.select(table.schema.names))


def test_new_feed_with_reused_message_ids_is_not_skipped(
    spark, tmp_path, warehouse, out_dir
):
    for patient_id in (1, 2):
        feed = [message(n, "2025-01-01", patient_id, "2025-01-01") for n in (1, 2)]
        data_dir = write_tables(tmp_path / str(patient_id), admission_feed=feed)
        loading.append_admissions(spark, data_dir, out_dir)
    assert read_patient_ids(warehouse) == [1, 2]
    quarantined = to_sorted_tuples(
        warehouse["quarantined_messages"].read(), "message_id", "patient_id"
    )
    assert quarantined == [(2, 1), (2, 2)]


def test_version_history_matches_full_rebuild_after_two_feeds_and_restart(
    spark, awkward_dir, tmp_path, out_dir
):
    tables = generate_edge_case_tables()
    stays = tables["admissions"]
    feed = tables["admission_feed"]
    first_dir, second_dir = (
        write_tables(tmp_path / str(n), admissions=stays, admission_feed=feed[n::2])
        for n in (0, 1)
    )
    loading.stay_version_history(spark, first_dir, out_dir)
    with stopping_before_write("stay_versions"):
        loading.stay_version_history(spark, second_dir, out_dir)
    result_df = loading.stay_version_history(spark, second_dir, out_dir)
    assert_same_rows(result_df, run_sql(awkward_dir, loading_sql.STAY_VERSIONS))


def test_version_history_is_correct_for_skewed_keys(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(versions, "MOST_IN_WINDOW", 2)
    result_df = loading.stay_version_history(spark, awkward_dir)
    assert_same_rows(result_df, run_sql(awkward_dir, loading_sql.STAY_VERSIONS))
