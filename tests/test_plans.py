"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from tests.support import (
    add_input_file,
    assert_same_rows,
    configured,
    create_df,
    message,
    run_sql,
    score,
    make_stay,
    to_sorted_tuples,
    write_tables,
)
from wardcast.operators import bloom, history, skew
from wardcast.operators.cohorts import (
    in_live_postcodes,
    training_candidates,
    training_set,
)
from wardcast.operators.constraints import STAY_CONSTRAINTS
from wardcast.operators.overlaps import without_open_stay
from wardcast.plans import (
    cohorts,
    cohorts_sql,
    features,
    loading,
    loading_sql,
    outcomes,
    quality,
    reports,
    risk_run,
    streams,
    wards,
)
from wardcast.scratch import materialise
from wardcast.sources import admissions, table
from wardcast.sources.bucketed import save_bucketed
from wardcast.sources.inputs import read_admissions
from wardcast.sources.views import register_views_from_dir, register_views
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming.pruning import StayRangeFilter

# Disable auto-broadcast and lower the skew thresholds so Spark plans small inputs like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def get_executed_plan(df: DataFrame) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_features_and_label_use_one_shuffle_and_one_window(spark, small_dir, plan_of):
    plan = plan_of(history.with_history_and_label(read_admissions(spark, small_dir)))
    assert (count_shuffles(plan), plan.count("Window ["), plan.count("Sort [")) == (
        1,
        1,
        1,
    )
    assert "Join" not in plan


@pytest.mark.parametrize(
    "job",
    [
        features.readmission_labels,
        features.discharge_based_labels,
        cohorts.fanout_count_audit,
        quality.stay_anomalies,
        wards.continuous_spells,
        outcomes.readmission_chains,
    ],
)
def test_timeline_jobs_shuffle_once_and_never_join(spark, small_dir, plan_of, job):
    plan = plan_of(job(spark, small_dir))
    assert count_shuffles(plan) == 1
    assert not re.search("Join|Cartesian|Python", plan)


def test_bucketed_table_avoids_shuffle(spark, small_dir, out_dir, plan_of):
    stays = read_admissions(spark, small_dir)
    bucketed = save_bucketed(stays, "stays_by_patient", out_dir, buckets=4)
    with configured(spark, LARGE_TABLE_CONF):
        assert count_shuffles(plan_of(history.subject_features(bucketed))) == 0
    assert_same_rows(bucketed, stays)
    with pytest.raises(FileExistsError):
        save_bucketed(stays, "other_name", out_dir, buckets=4)


def test_reports_prune_columns_and_push_down_open_stay_filter(
    spark, small_dir, plan_of
):
    plan = plan_of(reports.risk_by_age(spark, small_dir))
    assert "PushedFilters: [IsNull(discharge_date)]" in plan
    assert "ReadSchema: struct<discharge_date:date,age:int,risk:double>" in plan


def test_backdated_message_widens_scan_only_for_its_patient(spark, tmp_path, plan_of):
    days = ["2012-03-31", "2012-04-01", "2012-06-01", "2018-01-01", "2024-12-01"]
    stays = [make_stay(patient, admitted) for patient in (1, 2) for admitted in days]
    batch = create_df(spark, [make_stay(1, "2025-01-10"), make_stay(2, "2012-05-05")])
    stored = read_admissions(spark, write_tables(tmp_path, admissions=stays))
    filtered = StayRangeFilter(batch, months_before=1).within(stored)
    pushed_filters = (
        plan_of(filtered).partition("PushedFilters")[2].partition("ReadSchema")[0]
    )
    bounds = re.findall(r",([\d-]+)\)", pushed_filters)
    assert bounds == [
        "2012-04-01",
        "2012-06-01",
        "2",
        "2",
        "2024-12-01",
        "2025-02-01",
        "1",
        "1",
    ]
    assert [(row[0], str(row[1])) for row in to_sorted_tuples(filtered)] == [
        (1, days[4]),
        (2, days[1]),
    ]


def sum_plan_metric(df: DataFrame, node_name: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over all plan nodes named ``node_name``."""

    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        value = (
            node.metrics().apply(metric).value()
            if node.nodeName().strip() == node_name
            else 0
        )
        return value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.fixture
def year_dir(spark, tmp_path, out_dir):
    """Load twelve monthly partitions and one open stay. The feed and scores cover only March."""
    stays = [
        make_stay(month, f"2019-{month:02d}-01", "2019-12-31") for month in range(1, 13)
    ]
    data_dir = write_tables(
        tmp_path,
        admissions=[*stays, make_stay(13, "2019-07-01")],
        admission_feed=[
            message(n, "2025-01-01", n, "2019-03-01", "2019-03-09") for n in (3, 14)
        ],
        risk_scores=[score(3, "2019-03-01", "2019-03-02", 0.5)],
    )
    loading.create_admissions_table(spark, data_dir, out_dir)
    return data_dir


def test_lookup_scans_only_matching_month_and_open_partitions(
    spark, year_dir, out_dir, plan_of
):
    paths_before = sorted(Path(out_dir).rglob("*"))
    result = loading.lookup_stays_by_key(spark.newSession(), year_dir, out_dir)
    assert sum("/admissions/" in file for file in result.inputFiles()) == 2
    matched = Warehouse(spark, out_dir)["admissions"].lookup(
        create_df(spark, [make_stay(3, "2019-03-01")])
    )
    assert sum_plan_metric(matched, "Scan parquet", "numFiles") == 2
    assert re.search(
        r"PartitionFilters: \[part#\d+ IN .*EqualTo\(patient_id,3\)", plan_of(matched)
    )
    assert to_sorted_tuples(result, "patient_id", "is_stored", "age") == [
        (3, True, 70),
        (14, False, None),
    ]
    assert sorted(Path(out_dir).rglob("*")) == paths_before


def test_reports_and_views_scan_only_open_partition(spark, year_dir, out_dir):
    register_views_from_dir(spark, out_dir)
    for report in (spark.table("risk_by_age"), reports.risk_by_age(spark, out_dir)):
        assert sum_plan_metric(report, "Scan parquet", "numFiles") == 1


@pytest.mark.parametrize("operator", [history.subject_features, training_candidates])
def test_open_stay_filter_prunes_monthly_partitions(spark, year_dir, out_dir, operator):
    result = operator(read_admissions(spark, out_dir))
    assert sum_plan_metric(result, "Scan parquet", "numFiles") == 13 + 1
    assert_same_rows(result, operator(read_admissions(spark, year_dir)))


@pytest.mark.parametrize(
    ("job", "parts"),
    [
        (loading.merge_admission_feed, {"part=2019-03"}),
        (streams.stream_upsert_admissions, {"part=2019-03"}),
        (loading.append_admissions, {"part=2019-03"}),
        (loading.write_back_risk, {"part=2019-03"}),
    ],
)
def test_update_does_not_read_or_rewrite_unaffected_partitions(
    spark, year_dir, out_dir, plan_of, job, parts
):
    # Corrupt the other monthly partitions so that reading any of them fails the job.
    files = Path(out_dir).glob("admissions/*/part=2019-*/*.parquet")
    backups = {
        file: file.read_bytes() for file in files if file.parent.name != "part=2019-03"
    }
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    with configured(spark, LARGE_TABLE_CONF):
        job(spark, year_dir, out_dir)
    for file, content in backups.items():
        file.write_bytes(content)

    assert len(backups) == 11
    assert {
        part.name for part in Path(out_dir).glob("admissions/commit=00000002*/part=*")
    } == parts
    plan = plan_of(Warehouse(spark, out_dir)["admissions"].read())
    assert plan.count("FileScan") == 1 and not re.search("Join|Exchange|Union", plan)


def test_duplicate_and_stale_messages_do_not_rewrite_partitions(
    spark, year_dir, out_dir
):
    loading.merge_admission_feed(spark, year_dir, out_dir)
    partitions_before = set(Path(out_dir).rglob("part=*"))
    stale_message = message(20, "2024-12-31", 3, "2019-03-01", "2019-03-02")
    new_message = message(21, "2025-01-02", 5, "2019-05-01", "2019-05-02")
    add_input_file(year_dir, "admission_feed", [stale_message, new_message])
    merged = loading.merge_admission_feed(spark, year_dir, out_dir)
    # One partition is written for the admissions and one for their message state.
    new_partitions = set(Path(out_dir).rglob("part=*")) - partitions_before
    assert [part.name for part in new_partitions] == ["part=2019-05"] * 2
    expected = run_sql(year_dir, loading_sql.TABLE_AFTER_MERGE)
    assert_same_rows(merged.drop("merge_action"), expected.drop_columns("merge_action"))


def test_merge_rewrites_only_old_and_new_partitions_of_changed_stays(
    spark, year_dir, out_dir
):
    loading.merge_admission_feed(spark, year_dir, out_dir)
    steps = [
        (message(20, "2025-01-02", 20, "2019-05-02"), {"open"}),
        (message(21, "2025-01-03", 13, "2019-07-01", age=71), {"open"}),
        (
            message(22, "2025-01-04", 13, "2019-07-01", "2019-07-09"),
            {"open", "2019-07"},
        ),
        (message(23, "2025-01-05", 8, "2019-08-01"), {"open", "2019-08"}),
    ]
    for new_message, parts in steps:
        add_input_file(year_dir, "admission_feed", [new_message])
        merged = loading.merge_admission_feed(spark, year_dir, out_dir)
        latest_commit = max(Path(out_dir).glob("admissions/commit=*"))
        assert {
            part.name.removeprefix("part=") for part in latest_commit.glob("part=*")
        } == parts
    expected = run_sql(year_dir, loading_sql.TABLE_AFTER_MERGE)
    assert_same_rows(merged.drop("merge_action"), expected.drop_columns("merge_action"))


def test_risk_refresh_rewrites_only_open_partition(spark, awkward_dir, out_dir):
    risk_run.refresh_risk(spark, awkward_dir, out_dir)
    (rewritten_partition,) = Path(out_dir).glob("admissions/*-upsert*/part=*")
    assert rewritten_partition.name == "part=open"


def test_export_lines_are_split_once_and_not_shuffled(spark, small_dir, plan_of):
    plan = plan_of(quality.export_rejected_lines(spark, small_dir))
    assert (plan.count("split("), count_shuffles(plan)) == (1, 0)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    return spark.range(60_000, numPartitions=8).withColumn("key", key)


def test_small_lookup_is_broadcast(spark, skewed, plan_of):
    with configured(spark, LARGE_TABLE_CONF):
        plan = plan_of(
            skewed.join(
                skew.prepare_lookup(skewed.groupBy("key").count()), "key", "left"
            )
        )
    large_side, broadcast, _ = plan.partition("BroadcastExchange")
    assert broadcast and count_shuffles(large_side) == 0


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_uses_skew_join(spark, skewed, plan_of, monkeypatch, how):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    with configured(spark, LARGE_TABLE_CONF):
        plan = plan_of(
            skewed.join(skew.prepare_lookup(skewed.groupBy("key").count()), "key", how)
        )
    assert "skew=true" in plan
    assert "Broadcast" not in plan


def test_exists_flag_uses_skew_join_for_large_table(
    spark, skewed, plan_of, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    with configured(spark, LARGE_TABLE_CONF):
        flagged = skew.with_exists_flag(
            skewed, spark.range(250).toDF("key"), ["key"], "is_known"
        )
        assert "skew=true" in plan_of(flagged)
    assert flagged.filter("is_known <> (key < 250)").isEmpty()


@pytest.mark.parametrize("check", [in_live_postcodes, without_open_stay])
def test_bloom_filter_reduces_shuffle_for_large_key_check(spark, monkeypatch, check):
    postcode_expr = "if(id % 999 = 0, NULL, string(id)) AS postcode"
    df = spark.range(50_000).selectExpr("int(id) AS patient_id", postcode_expr)
    stays = spark.range(0, 50_000, 25).selectExpr(
        "id patient_id", postcode_expr, "NULL discharge_date"
    )
    expected = to_sorted_tuples(check(df, stays))
    shuffled_counts = []
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    for max_keys in (0, bloom.MAX_KEYS):
        monkeypatch.setattr(bloom, "MAX_KEYS", max_keys)
        with configured(spark, LARGE_TABLE_CONF):
            shuffled_counts.append(
                sum_plan_metric(check(df, stays), "Exchange", "shuffleRecordsWritten")
            )
            assert to_sorted_tuples(check(df, stays)) == expected
    assert shuffled_counts[1] < shuffled_counts[0] - 47_000


@pytest.mark.parametrize("most_broadcast", [0, skew.MAX_BROADCAST_ROWS])
def test_subject_features_shuffle_only_patients_with_open_stays(
    spark, monkeypatch, most_broadcast
):
    past_stays = [
        make_stay(n, "2024-06-01", "2024-06-02", is_emergency=True)
        for n in range(5_000)
    ]
    stays = create_df(
        spark, [*past_stays, *(make_stay(n, "2024-06-20") for n in range(50))]
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast)
    with configured(spark, LARGE_TABLE_CONF):
        subjects = history.subject_features(stays, n_open=50)
        assert sum_plan_metric(subjects, "Exchange", "shuffleRecordsWritten") < 300
    assert to_sorted_tuples(subjects, "patient_id", "emergency_30d") == [
        (n, 1) for n in range(50)
    ]


@pytest.mark.parametrize(
    ("update", "column", "value"),
    [(admissions.merge_messages, "age", 71), (admissions.write_back_risk, "risk", 0.5)],
)
def test_large_update_shuffles_keys_once_to_match_and_once_to_replace(
    spark, out_dir, monkeypatch, update, column, value
):
    warehouse = Warehouse(spark, out_dir)
    shuffled_counts = []
    target_table = warehouse["admissions"]
    commit = warehouse["admissions"]._commit
    stays = target_table.replace(
        create_df(spark, [make_stay(n, "2024-06-01") for n in range(20_000)])
    )
    timestamp = lit("2025-01-01").cast("timestamp")
    metadata_cols = {
        "message_id": col("patient_id"),
        "sent_at": timestamp,
        "scored_at": timestamp,
    }
    updates = stays.filter("patient_id % 10 = 0").withColumns(
        {column: lit(value), **metadata_cols}
    )

    def record_shuffled_count(df: DataFrame) -> DataFrame:
        if "risk" in df.columns:
            shuffled_counts.append(
                sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")
            )
        return df

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(
        table, "materialise", lambda df: materialise(record_shuffled_count(df))
    )
    target_table._commit = lambda kind, df, *args: commit(
        kind, record_shuffled_count(df), *args
    )
    with configured(spark, LARGE_TABLE_CONF):
        update(warehouse, updates)
    # Each step shuffles 2,000 rows per join side, plus a few Bloom filter false positives.
    assert len(shuffled_counts) == 2 and max(shuffled_counts) < 4_200
    actual = to_sorted_tuples(
        target_table.read().select("patient_id", col(column).eqNullSafe(value))
    )
    assert actual == [(n, n % 10 == 0) for n in range(20_000)]


@pytest.mark.parametrize(
    ("most_broadcast", "most_filtered"), [(500, 500), (0, 500), (0, 0)]
)
def test_anti_join_on_unique_keys_is_exact_for_every_strategy(
    spark, monkeypatch, most_broadcast, most_filtered
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast)
    monkeypatch.setattr(bloom, "MAX_KEYS", most_filtered)
    df = spark.range(10_000).selectExpr("id", "nullif(id DIV 2, 0) AS key")
    excluded_keys = spark.range(0, 5_000, 10).selectExpr("int(nullif(id, 0)) AS key")
    unmatched = skew.anti_join_unique_keys(df, excluded_keys, ["key"], 500)
    assert to_sorted_tuples(unmatched) == [
        (n, n // 2 or None) for n in range(10_000) if n < 2 or n // 2 % 10
    ]


def test_row_and_key_constraints_are_checked_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    stays = create_df(
        spark, [make_stay(1, "2024-01-01"), make_stay(1, "2024-01-01", age=None)]
    )
    assert (
        len(STAY_CONSTRAINTS.breaches(stays.mapInArrow(count_rows, stays.schema))) == 2
    )
    assert rows_read.value == 2


def test_results_are_unchanged_with_broadcast_disabled(spark, awkward_dir, monkeypatch):
    baseline = to_sorted_tuples(cohorts.training_set(spark, awkward_dir, per_class=20))
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with configured(spark, LARGE_TABLE_CONF):
        assert (
            to_sorted_tuples(cohorts.training_set(spark, awkward_dir, per_class=20))
            == baseline
        )
        candidates = cohorts.training_candidates(spark, awkward_dir)
        assert_same_rows(
            candidates, run_sql(awkward_dir, cohorts_sql.TRAINING_CANDIDATES)
        )


@pytest.mark.parametrize(("k", "safeguard"), [(10, "Partial"), (2_000, "xxhash64")])
def test_skewed_group_is_reduced_before_ranking(skewed, plan_of, k, safeguard):
    top_k = skew.top_per_group(skewed, ["key"], ["id"], k)
    hot_key_ids = [i for i in range(60_000) if i % 3 == 0 or i % 500 == 0]
    assert safeguard in plan_of(top_k)
    assert to_sorted_tuples(top_k.filter("key = 0"), "rank", "id") == list(
        enumerate(hot_key_ids[:k], 1)
    )


def test_range_filter_with_many_keys_avoids_fanout_and_broadcast(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    batch = materialise(
        create_df(spark, [make_stay(n, "2025-01-10") for n in range(100)])
    )
    days = ["2022-12-31", "2023-01-01", "2025-01-31", "2025-02-01"]
    admission_date = explode(lit(days).cast("array<date>")).alias("admission_date")
    stored = spark.range(200).select(col("id").alias("patient_id"), admission_date)
    filtered = StayRangeFilter(batch, months_before=24).within(stored)
    assert "Broadcast" not in plan_of(filtered)
    assert (
        sum_plan_metric(filtered, "Exchange", "shuffleRecordsWritten") <= 2 * 100 + 200
    )
    expected = [(n, admitted) for n in range(100) for admitted in days[1:3]]
    assert [
        (n, str(admitted)) for n, admitted in to_sorted_tuples(filtered)
    ] == expected


@pytest.mark.parametrize("query", [history.subject_features, training_set])
def test_feature_view_shuffles_only_a_subset_of_stays(spark, query):
    stays = spark.range(200_000).selectExpr(
        "id DIV 2 AS patient_id",
        "date_add(DATE '2024-01-01', int(id % 2)) AS admission_date",
        "if(id % 1000 = 1, NULL, DATE '2024-01-03') AS discharge_date",
    )
    attributes = create_df(spark, [make_stay(0, "2024-01-01", is_emergency=True)]).drop(
        *stays.columns
    )
    register_views(stays := materialise(stays.crossJoin(attributes)))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        view = spark.table(query.__name__)
        assert sum_plan_metric(view, "Exchange", "shuffleRecordsWritten") < 70_000
    assert_same_rows(view, query(stays))
