"""Small synthetic input tables with a high density of edge cases.

Dates cluster around month ends, leap days and lookback limits to hit boundaries exactly. The data
is skewed: one patient accounts for about a third of the rows in each table.
"""

import math
import random
from datetime import date, datetime, timedelta

from tests.support import make_candidate, message, score, make_stay
from wardcast.schema import ADMISSIONS, CONDITIONS, STAY

SKEWED_PATIENT_ID = 2**40
PATIENT_IDS = [-1, 0, *range(1, 18), 2**63 - 1]
POSTCODES = [
    *[
        "DT1 1",
        "DT1 1 ",
        "dt1 1",
        " DT1 1",
        "DT1 1\t",
        "DT1\u00a01",
        "DT1 1\n",
        "DT10",
        "DT1 0",
    ],
    *[
        "BH5 10",
        "BH0 07",
        "QA2 8",
        "QA2 00",
        "ÄB1 10",
        "😀😀😀😀😀😀",
        "D",
        "",
        "   ",
        "NULL",
    ],
]
RISKS = [
    None,
    None,
    0.0,
    0.03125,
    0.25,
    0.5 - 2**-16,
    0.5,
    0.625,
    0.75 - 2**-16,
    0.75,
    1.0,
]
RISKS += [-0.0625, -(2**-20), 1.25]
BOUNDARY_DATES = sorted(
    {
        anchor + timedelta(offset)
        for year in (2020, 2022, 2023, 2024)
        for anchor in (date(year, 3, 1), date(year, 7, 1), date(year, 12, 1))
        for offset in (-31, -30, -2, -1, 0, 1, 29, 30)
    }
    | {
        date(2009, 12, 30),
        date(2010, 1, 1),
        date(2025, 1, 1),
        date(2025, 2, 28),
        date(2025, 3, 1),
    }
)
BAD_FIELDS = [
    *[
        "",
        "NULL",
        "null",
        " 1",
        "1 ",
        "+1",
        "-",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "١",
        "2",
        "-0",
        "007",
    ],
    *[
        "2147483648",
        "9223372036854775808",
        "2023-02-29",
        "2024-2-9",
        "0000-01-01",
        "1\n",
        '"1"',
    ],
    *["2024-02-29", "DT1 100", "DT1 1      ", "NULL  ", "   ", "-12.50", "x" * 5_000],
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    keys = list(
        dict.fromkeys(
            (_random_patient_id(rng), rng.choice(BOUNDARY_DATES)) for _ in range(280)
        )
    )
    stays = [
        make_stay(*key, **_random_stay_attributes(rng, key[1]), risk=rng.choice(RISKS))
        for key in keys
    ]
    new_keys = [
        (_random_patient_id(rng), rng.choice(BOUNDARY_DATES[-30:])) for _ in range(40)
    ] + [(999, BOUNDARY_DATES[-1])]
    open_keys = [
        key
        for key, row in zip(keys, stays, strict=True)
        if row["discharge_date"] is None
    ]
    event_keys = rng.sample(keys, 15) + open_keys[:20] + new_keys
    return {
        "admissions": stays,
        "admission_feed": _generate_messages(rng, event_keys, stays),
        "risk_scores": _scores(rng, event_keys),
        "candidate_stays": _generate_candidates(rng),
        "patients": [
            {
                "patient_id": patient_id,
                "age": rng.choice([-1, 0, 60, 999]),
                "postcode": postcode,
            }
            for patient_id, postcode in enumerate(POSTCODES * 2)
        ],
        "export_lines": _generate_export_lines(rng, stays),
    }


def _random_patient_id(rng: random.Random) -> int:
    return SKEWED_PATIENT_ID if rng.random() < 0.4 else rng.choice(PATIENT_IDS)


def _random_discharge_date(rng: random.Random, admit_date: date) -> date | None:
    if rng.random() < 0.02:
        return rng.choice([date(1900, 1, 1), date.max])
    stay_days = rng.choice([None, -40, -1, 0, 0, 1, 1, 2, 28, 30, 150])
    return None if stay_days is None else admit_date + timedelta(stay_days)


def _random_stay_attributes(rng: random.Random, admit_date: date) -> dict:
    return {
        "discharge_date": _random_discharge_date(rng, admit_date),
        "age": rng.choice([-1, 0, 45, 70, 150]),
        "postcode": rng.choice(POSTCODES),
        "is_emergency": rng.random() < 0.5,
        **{condition: rng.random() < 0.05 for condition in CONDITIONS},
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample a timestamp, covering ties, 48-hour gaps (+/- 1 microsecond) and a DST transition."""
    start = datetime.fromisoformat(
        rng.choice(["2024-06-28", "2024-12-28", "2025-03-27 01:30"])
    )
    return start + timedelta(
        days=rng.randrange(6), microseconds=rng.choice([-1, 0, 0, 1])
    )


def _random_skewed_key(rng: random.Random, keys: list[tuple]) -> tuple:
    return keys[20] if rng.random() < 0.3 else rng.choice(keys)


def _generate_messages(
    rng: random.Random, keys: list[tuple], stays: list[dict]
) -> list[dict]:
    messages = []
    for message_id in rng.sample(range(2**50, 2**50 + 1_000), 260):
        key = _random_skewed_key(rng, keys)
        row = message(
            message_id,
            _random_timestamp(rng),
            *key,
            **_random_stay_attributes(rng, key[1]),
        )
        if rng.random() < 0.05:
            row.update(rng.choice(stays))
        if rng.random() < 0.1:
            row["postcode"] = rng.choice(["DT1 100", "DT1 10" + " " * 50, "é" * 3_000])
        if rng.random() < 0.15:
            row.update(dict.fromkeys(rng.sample(STAY.names, rng.choice([1, 2]))))
        messages.append(row)
    return messages + rng.choices(messages, k=40)


def _scores(rng: random.Random, keys: list[tuple]) -> list[dict]:
    risks = [*RISKS, math.nan, math.inf, -math.inf, -0.0]
    scores = [
        score(*_random_skewed_key(rng, keys), _random_timestamp(rng), rng.choice(risks))
        for _ in range(400)
    ]
    return scores + rng.choices(scores, k=40)


def _generate_candidates(rng: random.Random) -> list[dict]:
    dates = [rng.choice(BOUNDARY_DATES) for _ in range(300)]
    patient_ids = [
        999 if rng.random() < 0.05 else _random_patient_id(rng) for _ in dates
    ]
    return [
        make_candidate(
            patient_id, stay_no, admit_date, _random_discharge_date(rng, admit_date)
        )
        for stay_no, (patient_id, admit_date) in enumerate(
            zip(patient_ids, dates, strict=True), start=-2
        )
    ]


def _generate_export_lines(rng: random.Random, stays: list[dict]) -> list[dict]:
    def format_field(value) -> str:
        if value is None:
            return rng.choice(["", "NULL"])
        return str(int(value) if isinstance(value, bool) else value)

    lines = [",".join(ADMISSIONS.names), "", "," * 17, "1;2;3"]
    for row in rng.choices(stays[:80], k=500):
        fields = [format_field(row[name]) for name in ADMISSIONS.names]
        for position in rng.choices(
            [0, 1, 2, 3, 4, 5, 16, 17], k=rng.choice([0, 1, 1, 2])
        ):
            fields[position] = rng.choice(BAD_FIELDS)
        n_fields = rng.choice([17, 19]) if rng.random() < 0.1 else 18
        lines.append(",".join([*fields, ""][:n_fields]))
    return [
        {
            "line_id": 2**40 + line_no,
            "file_name": f"stays_{line_no % 3}.csv",
            "line_text": line,
        }
        for line_no, line in enumerate(lines)
    ]
