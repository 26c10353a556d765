"""Tests for red/amber/green (RAG) ratings and percentage formatting."""

from datetime import date

from tests.support import create_df, score, make_stay, to_sorted_tuples
from wardcast.operators import reports, scores
from wardcast.schema import RISK_SCORES

RATING_CASES = [
    (None, None, "Green"),
    (-0.0625, "-6.25%", "Green"),
    (-0.00001, "0%", "Green"),
    (0.0, "0%", "Green"),
    (0.002, "0.2%", "Green"),
    (0.01005, "1.01%", "Green"),
    (0.03125, "3.13%", "Green"),
    (0.123456, "12.35%", "Green"),
    (0.49996, "50%", "Green"),
    (0.5, "50%", "Amber"),
    (0.625, "62.5%", "Amber"),
    (0.74996, "75%", "Amber"),
    (0.75, "75%", "Red"),
    (1.0, "100%", "Red"),
    (1e9, "100000000000%", "Red"),
]


def test_percentage_is_rounded_but_rating_uses_unrounded_risk(spark):
    stays = create_df(
        spark,
        [
            make_stay(i, "2024-01-01", risk=case[0])
            for i, case in enumerate(RATING_CASES)
        ],
    )
    actual = to_sorted_tuples(
        reports.risk_report(stays), "patient_id", "risk_percent", "rag"
    )
    assert actual == [(i, *case[1:]) for i, case in enumerate(RATING_CASES)]


def test_group_mean_excludes_null_risks_and_discharged_stays(spark):
    stays = [
        *(
            make_stay(i, "2024-01-01", age=1, risk=risk)
            for i, risk in enumerate([0.5, 1.0, None])
        ),
        make_stay(3, "2024-01-01", "2024-01-02", age=1, risk=0.0),
        make_stay(4, "2024-01-01", age=2),
        make_stay(5, "2024-01-01", "2024-01-02", age=3, risk=0.9),
    ]
    report = reports.risk_by_age(create_df(spark, stays))
    assert to_sorted_tuples(report) == [(1, "75%", "Red"), (2, None, "Green")]


def test_rating_thresholds_are_configurable(spark):
    stays = create_df(
        spark, [make_stay(i, "2024-01-01", risk=i / 10) for i in range(3)]
    )
    rated = reports.with_rag(stays, amber=0.1, red=0.2)
    assert to_sorted_tuples(rated, "patient_id", "rag") == [
        (0, "Green"),
        (1, "Amber"),
        (2, "Red"),
    ]


def test_history_uses_scores_as_of_each_report_date(spark):
    stays = create_df(spark, [make_stay(1, "2024-01-02", "2024-01-06", risk=0.9)])
    raw_scores = [
        score(1, "2024-01-02", "2024-01-03 23:59", 0.25),
        score(1, "2024-01-02", "2024-01-04 02:00", None),
        score(1, "2024-01-02", "2024-01-05 02:00", 0.75),
        score(1, "2024-01-02", "2024-01-05 09:00", 0.5),
    ]
    report = reports.risk_by_postcode_history(
        stays,
        create_df(spark, raw_scores, RISK_SCORES),
        date(2024, 1, 1),
        date(2024, 1, 9),
    )
    actual = [
        (d.day, risk)
        for d, risk in to_sorted_tuples(report, "report_date", "mean_risk")
    ]
    assert actual == [(2, None), (3, 0.25), (4, 0.25), (5, 0.5)]


def test_rating_changes_are_detected_across_long_gaps(spark):
    times_and_risks = [
        ("2024-01-01", 0.1),
        ("2024-01-02", 0.8),
        ("2024-03-01", 0.9),
        ("2024-06-01", 0.6),
    ]
    raw_scores = create_df(
        spark, [score(1, "2024-01-01", *pair) for pair in times_and_risks], RISK_SCORES
    )
    actual = to_sorted_tuples(
        scores.rag_changes(raw_scores), "previous_scored_at", "previous_rag", "rag"
    )
    assert [(t.month, *rags) for t, *rags in actual] == [
        (1, "Green", "Red"),
        (3, "Red", "Amber"),
    ]
