"""Tests for overlap rules, sequential acceptance of candidate stays and bed allocation."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.support import (
    assert_same_rows,
    make_candidate,
    day,
    create_df,
    run_sql,
    make_stay,
    to_sorted_tuples,
)
from wardcast.operators import acceptance, beds, overlaps
from wardcast.operators.stays import continuous_spells
from wardcast.plans import wards, wards_sql
from wardcast.schema import CANDIDATE_KEY, CANDIDATE_STAYS
from wardcast.sources.inputs import read_admissions, read_candidates

# (stored stay, candidate stay, rules that detect an overlap). Dates are days of the month.
OVERLAP_CASES = [
    ((10, 20), (1, 9), []),
    ((10, 20), (5, 10), ["endpoints", "full"]),
    ((10, 20), (20, 25), ["endpoints", "full"]),
    ((10, 20), (5, 25), ["endpoints", "full"]),
    ((10, 20), (12, 15), ["full"]),
    ((10, 20), (15, None), ["full"]),
    ((10, 20), (21, None), []),
    ((10, 20), (15, 5), ["full"]),
    ((10, None), (5, 12), ["endpoints", "full"]),
    ((10, None), (25, 28), ["full"]),
    ((10, 3), (1, 5), ["endpoints"]),
]


def to_january_dates(*days: int | None) -> list[date | None]:
    return [day_of_month and date(2024, 1, day_of_month) for day_of_month in days]


@pytest.mark.parametrize("rule", ["endpoints", "full"])
def test_overlap_rules(spark, rule):
    stored = [
        make_stay(i, *to_january_dates(*case[0]))
        for i, case in enumerate(OVERLAP_CASES)
    ]
    candidates = [
        make_candidate(i, 1, *to_january_dates(*case[1]))
        for i, case in enumerate(OVERLAP_CASES)
    ]
    overlapping = overlaps.overlapping_stays(
        create_df(spark, candidates, CANDIDATE_STAYS), create_df(spark, stored), rule
    )
    assert to_sorted_tuples(overlapping, "patient_id") == [
        (i,) for i, c in enumerate(OVERLAP_CASES) if rule in c[2]
    ]


def test_overlaps_do_not_depend_on_block_size(spark, awkward_dir):
    tables = read_candidates(spark, awkward_dir), read_admissions(spark, awkward_dir)
    for check, sql in [
        (overlaps.overlapping_stays, wards_sql.ENDPOINT_OVERLAPS),
        (overlaps.screen_stays, wards_sql.SCREENING_VERDICTS),
    ]:
        assert_same_rows(check(*tables, block_size=7), run_sql(awkward_dir, sql))


def test_unknown_overlap_rule_is_rejected(spark, empty_dir):
    with pytest.raises(ValueError, match="endpoints"):
        wards.overlapping_stays(spark, empty_dir, rule="loose")


def accept_candidates_sequentially(candidates: list[tuple]) -> list[tuple]:
    accepted, results = defaultdict(list), []
    for patient_id, stay_no, start, end in sorted(candidates, key=lambda row: row[:2]):
        conflicts = [
            accepted_stay_no
            for accepted_stay_no, *dates in accepted[patient_id]
            if dates[0] == start or any(d and end and start <= d <= end for d in dates)
        ]
        if not conflicts:
            accepted[patient_id].append((stay_no, start, end))
        results.append(
            (patient_id, stay_no, not conflicts, min(conflicts, default=None))
        )
    return results


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "empty_dir"])
def test_acceptance_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = accept_candidates_sequentially(
        to_sorted_tuples(read_candidates(spark, data_dir))
    )
    assert to_sorted_tuples(wards.resolve_stay_overlaps(spark, data_dir)) == expected


@pytest.mark.parametrize("block_size", [1, 40])
def test_acceptance_does_not_depend_on_block_size(spark, awkward_dir, block_size):
    candidates = read_candidates(spark, awkward_dir)
    expected = accept_candidates_sequentially(to_sorted_tuples(candidates))
    assert (
        to_sorted_tuples(acceptance.accept_in_order(candidates, block_size)) == expected
    )


def test_acceptance_handles_patient_spanning_multiple_batches(spark):
    rng = random.Random(3)
    starts = [date(2024, 1, 1) + timedelta(rng.randrange(150)) for _ in range(25_000)]
    rows = [
        make_candidate(1, n, d, d + timedelta(rng.randrange(150)))
        for n, d in enumerate(starts)
    ]
    candidates = create_df(spark, rows, CANDIDATE_STAYS)
    assert to_sorted_tuples(
        acceptance.accept_in_order(candidates)
    ) == accept_candidates_sequentially(to_sorted_tuples(candidates))


def test_rejected_candidate_does_not_block_later_candidates(spark):
    rows = [
        make_candidate(1, n, *to_january_dates(*days))
        for n, days in enumerate([(1, 5), (5, 9), (9, 12)], 1)
    ]
    actual = to_sorted_tuples(
        acceptance.accept_in_order(create_df(spark, rows, CANDIDATE_STAYS))
    )
    assert actual == [(1, 1, True, None), (1, 2, False, 1), (1, 3, True, None)]


def test_beds_are_allocated_in_patient_order_up_to_capacity(spark):
    cases = [
        (1, 1, "2024-01-31", "2024-01-31", "ended"),
        (1, 2, "2024-02-10", None, "bed"),
        (1, 3, "2024-03-01", "2024-01-31", "clipped"),
        (2, 1, None, None, "bed"),
        (3, 1, "2024-02-05", "2024-01-31", "clipped"),
        (3, 2, None, "2024-01-31", "clipped"),
    ]
    rows = [
        make_candidate(patient_id, stay_no, "2024-01-01", end)
        for patient_id, stay_no, end, _, _ in cases
    ]
    allocated = beds.allocate_beds(
        create_df(spark, rows, CANDIDATE_STAYS), date(2024, 1, 31), 2
    )
    actual = to_sorted_tuples(allocated, *CANDIDATE_KEY, "discharge_date", "outcome")
    assert actual == [(*case[:2], day(case[3]), case[4]) for case in cases]


def test_spell_end_is_null_only_with_open_stay(spark):
    rows = [
        make_stay(1, "2024-01-01", "2024-01-09", is_emergency=True),
        make_stay(1, "2024-01-02", "2024-01-03"),
        make_stay(1, "2024-01-09", "2024-01-10"),
        make_stay(1, "2024-01-11", "9999-12-31"),
        make_stay(2, "2024-01-01"),
        make_stay(2, "2024-06-01", "2024-06-02"),
    ]
    assert to_sorted_tuples(continuous_spells(create_df(spark, rows))) == [
        (1, *to_january_dates(1, 10), 3, True),
        (1, *to_january_dates(11), date.max, 1, False),
        (2, *to_january_dates(1, None), 2, False),
    ]


def test_occupancy_includes_stays_admitted_before_period(spark):
    rows = [
        make_stay(1, "2023-06-01", "2024-01-02"),
        make_stay(2, "2023-06-01", "2023-06-09"),
        make_stay(3, "2024-01-01"),
        make_stay(4, "2024-01-03", "2024-01-03"),
    ]
    census = beds.daily_occupancy(
        create_df(spark, rows), *to_january_dates(1, 3), capacity=1
    )
    actual = [row[1:] for row in to_sorted_tuples(census)]
    assert actual == [(1, 0, 2, True), (0, 1, 1, False), (1, 1, 1, False)]


def test_block_count_is_same_for_sparse_and_dense_stay_numbers(spark):
    def count_blocks(step: int) -> int:
        rows = [make_candidate(1, n * step, "2024-01-01", None) for n in range(300)]
        blocks_df = overlaps.with_blocks(
            create_df(spark, rows, CANDIDATE_STAYS), block_size=100, few=100
        )
        return blocks_df.select("block").distinct().count()

    assert count_blocks(1) == count_blocks(1_000_000) == 3
