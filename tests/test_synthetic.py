"""Synthetic data follows the expected distributions, meets table constraints and is reproducible."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_plausible_count, run_sql, to_sorted_tuples
from wardcast.operators import synthetic
from wardcast.operators.stays import stay_anomalies
from wardcast.plans import seeding, seeding_sql
from wardcast.schema import CONDITIONS, FLAGS, STAY_KEY
from wardcast.sources.inputs import read_patients

VALID_PATIENTS_SQL = (
    f"FROM ({seeding_sql.HEALTH_BIAS}) WHERE health_bias > 0 AND health_bias <= 1"
)


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)


def load_health_biases(data_dir: str) -> pd.Series:
    return (
        run_sql(data_dir, VALID_PATIENTS_SQL)
        .to_pandas()
        .set_index("patient_id")["health_bias"]
    )


def assert_flags_follow_bias(stays: pd.DataFrame, bias: pd.Series) -> None:
    for flag in FLAGS:
        rarity = 8 if flag in CONDITIONS else 2
        probability = 1 - 0.5 ** (1 / (rarity * stays["patient_id"].map(bias)))
        for age_mask in (stays["age"] < 40, stays["age"] >= 40):
            assert_plausible_count(
                stays.loc[age_mask, flag].sum(), probability[age_mask].sum()
            )


def test_health_bias_of_known_postcodes(spark):
    expected = [
        ("BH1 10", 0, 1.0, 0.005),
        ("DT3 4", 65, 15.0, 0.4),
        ("DT5 1", 100, 100.0, 1.0),
    ]
    patients = spark.createDataFrame(
        [row[:2] for row in expected], "postcode string, age int"
    )
    assert to_sorted_tuples(synthetic.with_health_bias(patients)) == expected


def test_patient_ages_skew_older_and_postcodes_are_uniform(spark, medium_dir):
    patients = as_pandas(seeding.synth_patients(spark, medium_dir))
    n = read_patients(spark, medium_dir).count()
    assert sorted(patients["patient_id"]) == list(range(1, n + 1))

    age_counts = Counter(patients["age"])
    postcode_counts = Counter(patients["postcode"])
    assert set(age_counts) <= set(range(101))
    for age in range(101):
        probability = (min(age + 0.5, 100) ** 2 - max(age - 0.5, 0) ** 2) / 100**2
        assert_plausible_count(age_counts[age], n * probability)
    assert set(postcode_counts) == {
        f"{area}{d} {s}"
        for area in ("DT", "BH")
        for d in range(1, 6)
        for s in range(1, 11)
    }
    for count in postcode_counts.values():
        assert_plausible_count(count, n / 100)


def test_stay_counts_follow_health_bias_and_dates_are_uniform(spark, medium_dir):
    stays = as_pandas(seeding.synth_stays(spark, medium_dir))
    bias = load_health_biases(medium_dir)
    stay_stats = stays.groupby("patient_id")["stay_no"].agg(["nunique", "max", "size"])
    assert set(stay_stats.index) == set(bias.index)
    assert stay_stats.nunique(axis="columns").eq(1).all()

    def expected_below(k: int) -> float:
        return (
            np.minimum(k ** (1 / (1.5 * bias.clip(lower=0.01))) / 20, 1).sum()
            if k > 1
            else 0
        )

    for k in range(1, 90):
        observed = stay_stats["size"].eq(k).sum()
        assert_plausible_count(observed, expected_below(k + 1) - expected_below(k))

    admission_dates = stays["admission_date"]
    assert set(admission_dates.dt.year) == set(range(2010, 2025))
    for count in admission_dates.dt.year.value_counts():
        assert_plausible_count(count, len(stays) / 15)
    max_length = admission_dates + pd.DateOffset(months=6) - admission_dates
    relative_length = (stays["discharge_date"] - admission_dates) / max_length
    assert (relative_length.min(), relative_length.max()) == (0, 1)
    assert relative_length.mean() == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_flags_are_added_to_first_candidate_per_patient_and_date(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = seeding.synth_admission_flags(spark, data_dir)
    sql = f"""
        SELECT patient_id, admission_date, discharge_date, age, postcode, NULL::DOUBLE AS risk
        FROM candidate_stays JOIN ({VALID_PATIENTS_SQL}) USING (patient_id)
        QUALIFY stay_no = min(stay_no) OVER (PARTITION BY patient_id, admission_date)
    """
    expected = run_sql(data_dir, sql)
    assert to_sorted_tuples(result, *expected.column_names) == to_sorted_tuples(
        expected
    )
    assert_flags_follow_bias(as_pandas(result), load_health_biases(data_dir))


def test_flags_within_a_stay_are_independent(spark):
    patients = spark.range(5_000).selectExpr(
        "id AS patient_id", "40 AS age", "'DT1 1' AS postcode"
    )
    flags = as_pandas(synthetic.synth_table(patients))[FLAGS]
    correlations = flags.corr().to_numpy() - np.eye(len(FLAGS))
    assert np.abs(correlations).max() < 5 / np.sqrt(len(flags))


def test_seeded_table_is_consistent_and_at_bed_capacity(spark, medium_dir):
    table = seeding.seed_test_admissions(spark, medium_dir, capacity=40)
    stays = as_pandas(table)
    bias = load_health_biases(medium_dir)
    open_stays = stays[stays["discharge_date"].isna()]

    assert set(stays["patient_id"]) == set(bias.index)
    assert not stays.duplicated(STAY_KEY).any()
    assert len(open_stays) == open_stays["patient_id"].nunique() == 40
    assert stays["discharge_date"].max() == pd.Timestamp("2024-12-31")
    assert stays["risk"].isna().all()
    assert stay_anomalies(table).count() == 0
    assert_flags_follow_bias(stays, bias)


def test_seeding_overwrites_table_with_requested_population_size(
    spark, awkward_dir, out_dir
):
    seeding.seed_test_admissions(spark, awkward_dir, out_dir)
    first_day = date(2020, 1, 1)
    as_of = date(2020, 12, 31)
    table = seeding.seed_test_admissions(
        spark, awkward_dir, out_dir, n_patients=50, first_day=first_day, as_of=as_of
    )
    keys = to_sorted_tuples(table, *STAY_KEY)
    assert {patient_id for patient_id, _ in keys} == set(range(1, 51))
    assert all(first_day <= admission_date <= as_of for _, admission_date in keys)


def test_output_depends_on_seed_but_not_on_partitioning(spark, small_dir):
    patients = read_patients(spark, small_dir)
    baseline = to_sorted_tuples(synthetic.synth_table(patients))
    assert (
        to_sorted_tuples(synthetic.synth_table(patients.repartition(7, "age")))
        == baseline
    )
    assert to_sorted_tuples(synthetic.synth_table(patients, seed=7)) != baseline
