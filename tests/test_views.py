"""Registered views always match the results of their queries on the current table."""

import pytest

from tests.support import (
    add_input_file,
    assert_same_rows,
    configured,
    run_sql,
    score,
    make_stay,
    to_sorted_tuples,
    write_tables,
)
from wardcast import scratch
from wardcast.operators import cohorts, history, reports, skew
from wardcast.plans import loading, quality, wards
from wardcast.sources.inputs import read_admissions
from wardcast.sources.views import (
    STORED_STAYS_VIEW,
    register_views_from_dir,
    register_views,
)

QUERIES = {
    "subject_features": history.subject_features,
    "training_set": cohorts.training_set,
    **reports.REPORTS,
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def assert_views_match_queries(stays) -> None:
    for name, query in QUERIES.items():
        assert_same_rows(stays.sparkSession.sql(f"SELECT * FROM {name}"), query(stays))


def test_registering_again_replaces_views(spark, small_dir, awkward_dir):
    register_views(read_admissions(spark, small_dir))
    stays = read_admissions(spark, awkward_dir)
    register_views(stays)
    assert_views_match_queries(stays)


def test_views_on_large_table_are_lazy_and_include_new_stays(
    spark, medium_dir, tmp_path
):
    data_dir = write_tables(
        tmp_path, admissions=run_sql(medium_dir, "FROM admissions").to_pylist()
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    with configured(spark, NO_BROADCAST_CONF):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", "publishing")
        register_views_from_dir(spark, data_dir)
        for query in QUERIES.values():
            query(read_admissions(spark, data_dir))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

        index_stays = [
            make_stay(-i, "2024-12-01", "2024-12-02") for i in range(10, 1_010)
        ]
        readmissions = [
            make_stay(-i, "2024-12-09", is_emergency=True) for i in range(10, 1_010)
        ]
        add_input_file(data_dir, "admissions", index_stays + readmissions)
        spark.catalog.refreshTable(STORED_STAYS_VIEW)
        assert_views_match_queries(read_admissions(spark, data_dir))
    assert not get_job_ids("publishing")


def test_views_reflect_table_writes_in_every_session(spark, tmp_path, out_dir):
    scores = [score(1, "2024-01-01", "2024-01-02", 0.75)]
    data_dir = write_tables(
        tmp_path, admissions=[make_stay(1, "2024-01-01")], risk_scores=scores
    )
    loading.create_admissions_table(spark, data_dir, out_dir)
    sessions = [spark, spark.newSession()]
    for session in sessions:
        register_views_from_dir(session, f"file:{out_dir}/")
    loading.write_back_risk(spark, data_dir, out_dir)
    for session in sessions:
        assert to_sorted_tuples(session.table("risk_by_age")) == [(70, "75%", "Red")]
    assert to_sorted_tuples(spark.newSession().table("global_temp.risk_by_age")) == [
        (70, "75%", "Red")
    ]
    assert spark.newSession().table("global_temp.subject_features").count() == 1

    register_views_from_dir(spark, data_dir)
    loading.write_back_risk(spark, data_dir, out_dir)
    assert to_sorted_tuples(spark.table("risk_by_age")) == [(70, None, "Green")]


@pytest.mark.parametrize(
    "job", [wards.screen_incoming_stays, quality.score_run_violations]
)
def test_lookups_do_not_require_shared_storage_at_any_size(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.delattr(scratch, "_shared_root")
    broadcast_result = job(spark, awkward_dir).toArrow()
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with configured(spark, NO_BROADCAST_CONF):
        assert_same_rows(job(spark, awkward_dir), broadcast_result)
