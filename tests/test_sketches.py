"""Tests that sketch estimates stay within their stated error bounds."""

import pytest
from pyspark.sql.functions import col, when

from tests.support import run_sql, to_sorted_tuples
from wardcast.operators import sketches
from wardcast.plans import monitoring, quality, wards

DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir", "empty_dir"]


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_distinct_patients_by_year_and_overall(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = """
        SELECT home, coalesce(year, 'all'), count(*), count(DISTINCT patient_id)
        FROM (SELECT rtrim(postcode, ' ') AS home, year(admission_date)::VARCHAR AS year, patient_id
            FROM admissions)
        GROUP BY home, ROLLUP (year)
    """
    estimates = to_sorted_tuples(wards.approx_patients_by_postcode(spark, data_dir))
    for estimate, exact in zip(
        estimates, to_sorted_tuples(run_sql(data_dir, sql)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3] == pytest.approx(exact[3], rel=0.03)


def test_patients_are_deduplicated_across_years_in_large_postcode(spark):
    stays = spark.range(600_000, numPartitions=8).selectExpr(
        "id % 200000 AS patient_id",
        "make_date(2010 + int(id % 7), 1, 1) AS admission_date",
        "'DT1 1' AS postcode",
    )
    estimates = sketches.patients_by_postcode(sketches.patient_sketches(stays))
    overall = estimates.filter("period = 'all'").first()
    assert overall.approx_patients == pytest.approx(200_000, rel=0.03)


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_risk_quantiles_per_run(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = """
        SELECT scored_at, list(risk) AS risks FROM (
            SELECT scored_at, max(risk) AS risk FROM risk_scores
            WHERE isfinite(risk) AND risk BETWEEN 0 AND 1
            GROUP BY scored_at, patient_id, admission_date
        ) GROUP BY scored_at
    """
    risks_by_run = {
        run["scored_at"]: run["risks"] for run in run_sql(data_dir, sql).to_pylist()
    }
    estimates = to_sorted_tuples(monitoring.approx_risk_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (t, len(risks)) for t, risks in risks_by_run.items()
    )
    for scored_at, n, *quantiles in estimates:
        for level, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert value in risks_by_run[scored_at]
            assert (
                sum(risk < value for risk in risks_by_run[scored_at]) / n
                <= level + 0.001
            )
            assert (
                sum(risk <= value for risk in risks_by_run[scored_at]) / n
                >= level - 0.001
            )


def test_risk_quantiles_across_multiple_partitions(spark):
    scores = spark.range(400_000, numPartitions=8).selectExpr(
        "id AS patient_id",
        "DATE '2024-01-01' AS admission_date",
        "TIMESTAMP_NTZ '2024-01-02' AS scored_at",
        "id / 400000 AS risk",
    )
    assert sketches.risk_quantiles(scores).first()[2:] == pytest.approx(
        (0.1, 0.5, 0.9), abs=0.001
    )


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_frequent_patients_in_feed(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = "SELECT patient_id, count(*) FROM admission_feed WHERE patient_id IS NOT NULL GROUP BY 1"
    exact = dict(to_sorted_tuples(run_sql(data_dir, sql)))
    total = sum(exact.values())
    estimates = dict(
        to_sorted_tuples(quality.approx_frequent_feed_patients(spark, data_dir))
    )

    assert {patient for patient, n in exact.items() if n >= 0.01 * total} <= set(
        estimates
    )
    for patient, estimate in estimates.items():
        assert exact[patient] >= 0.005 * total
        assert estimate == pytest.approx(exact[patient], abs=0.00125 * total)


def test_frequent_patients_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    patient = (
        when(row_id < 5_000, -1)
        .when(row_id % 3 == 0, -2)
        .when(row_id % 202 == 1, -3)
        .otherwise(row_id)
    )
    messages = spark.range(500_000, numPartitions=8).select(patient.alias("patient_id"))
    estimates = dict(to_sorted_tuples(sketches.frequent_patients(messages)))
    assert estimates == pytest.approx({-1: 5_000, -2: 165_000}, abs=0.00125 * 500_000)
