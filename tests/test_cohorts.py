"""Tests that cohort samples have the expected sizes and values, and are unbiased and deterministic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_plausible_count,
    create_df,
    run_sql,
    make_stay,
    to_sorted_tuples,
)
from wardcast.functions.draws import KeyedRandom
from wardcast.operators import cohorts, sampling
from wardcast.plans import cohorts as jobs
from wardcast.plans import cohorts_sql
from wardcast.schema import LABEL, STAY_KEY
from wardcast.sources.inputs import read_admissions


def label_counts(rows: list[tuple]) -> Counter:
    return Counter(row[-1] for row in rows)


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "empty_dir"])
def test_training_set_is_capped_subset_of_candidates(spark, request, data):
    data_dir = request.getfixturevalue(data)
    candidates = to_sorted_tuples(run_sql(data_dir, cohorts_sql.TRAINING_CANDIDATES))
    sampled = to_sorted_tuples(jobs.training_set(spark, data_dir))

    assert len(set(sampled)) == len(sampled)
    assert set(sampled) <= set(candidates)
    assert label_counts(sampled) == {
        y: min(n, 500) for y, n in label_counts(candidates).items()
    }


def test_shortlist_factor_does_not_affect_sample(spark, small_dir, monkeypatch):
    stays_df = read_admissions(spark, small_dir)
    samples = []
    insufficient_factor = 1
    sufficient_factor = 50
    unbounded_factor = 10**9
    for factor in (insufficient_factor, sufficient_factor, unbounded_factor):
        monkeypatch.setattr(cohorts, "SHORTLIST_FACTOR", factor)
        samples.append(to_sorted_tuples(cohorts.training_snapshot(stays_df, 30)))
    assert len(samples[0]) == 60
    assert (
        samples[0]
        == samples[1]
        == samples[2]
        == to_sorted_tuples(cohorts.training_set(stays_df, 30))
    )


def test_fanout_training_set_differs_only_in_rows_flagged_by_audit(spark, small_dir):
    audit = run_sql(small_dir, cohorts_sql.INFLATED_COUNTS)
    inflated_counts = {
        row[:2]: row[2] for row in to_sorted_tuples(audit, *STAY_KEY, "fanout_count")
    }
    expected = [
        (*row[:6], inflated_counts.get(row[:2], row[6]), *row[7:])
        for row in to_sorted_tuples(jobs.training_set(spark, small_dir))
    ]
    assert to_sorted_tuples(jobs.training_set_fanout(spark, small_dir)) == expected


def test_balanced_sample_keeps_minority_class_and_undersamples_uniformly(
    spark, medium_dir
):
    candidates = to_sorted_tuples(
        run_sql(medium_dir, cohorts_sql.TRAINING_CANDIDATES), *STAY_KEY, LABEL
    )
    sampled = to_sorted_tuples(jobs.balanced_training_sample(spark, medium_dir))
    class_counts = label_counts(candidates)

    assert len(set(sampled)) == len(sampled)
    assert set(sampled) <= set(candidates)
    assert label_counts(sampled) == {0: class_counts[1], 1: class_counts[1]}
    negatives_by_year = Counter(
        admitted.year for _, admitted, label in sampled if label == 0
    )
    for year, n in Counter(
        admitted.year for _, admitted, y in candidates if y == 0
    ).items():
        assert_plausible_count(
            negatives_by_year[year], n * class_counts[1] / class_counts[0]
        )


def test_balanced_sample_is_empty_for_single_class(spark):
    stays_df = create_df(
        spark, [make_stay(1, "2024-01-01", "2024-01-02"), make_stay(2, "2024-01-01")]
    )
    assert cohorts.balanced_sample(stays_df).count() == 0


def test_samples_depend_on_seed_but_not_partitioning(spark, small_dir):
    stays_df = read_admissions(spark, small_dir)
    for sample_fn in (cohorts.training_set, cohorts.balanced_sample):
        rows = to_sorted_tuples(sample_fn(stays_df))
        assert to_sorted_tuples(sample_fn(stays_df.repartition(5, "age"))) == rows
        assert to_sorted_tuples(sample_fn(stays_df, seed=7)) != rows


@pytest.mark.parametrize("n", [0, 1_000, 1_001, 25_000])
def test_cap_per_class_selects_lowest_random_values_for_any_limit(spark, n):
    df = spark.range(60_000).withColumn("label", (col("id") < 20_000).cast("int"))
    random_df = df.withColumn("draw", KeyedRandom(42, ["id"]).uniform("sample"))
    sorted_pdf = random_df.toArrow().sort_by("draw").to_pandas()
    expected = sorted(sorted_pdf.groupby("label").head(n)["id"])

    capped_df = sampling.cap_per_class(df, "label", ["id"], n, seed=42)
    assert [row[0] for row in to_sorted_tuples(capped_df)] == expected


def test_union_cohorts_keeps_duplicates_and_matches_columns_by_name(spark):
    cohort_df = create_df(spark, [make_stay(1, "2024-01-01")]).select(
        "patient_id", "age"
    )
    union_df = cohorts.union_cohorts(cohort_df, cohort_df.select("age", "patient_id"))
    assert to_sorted_tuples(union_df) == [(1, 70), (1, 70)]
