"""DuckDB reference queries for the feature and label jobs."""

from wardcast.plans.common_sql import (
    DISCHARGES,
    FEATURE_COLUMNS,
    OPEN_STAYS,
    STAYS,
    STAYS_AFTER_FEED,
    VALID_MESSAGES,
    with_history,
    with_label,
)
from wardcast.schema import HISTORY_FEATURES

SUBJECT_FEATURES = (
    f"SELECT {FEATURE_COLUMNS} FROM {with_history(OPEN_STAYS, 'admissions')}"
)

STAY_FEATURES = f"SELECT {FEATURE_COLUMNS} FROM {with_history(STAYS)}"

_VALUE_COLUMNS = ", ".join([*HISTORY_FEATURES, "readmitted_30d"])

CHANGED_FEATURES = f"""
WITH merged AS {STAYS_AFTER_FEED},
changed AS (
    SELECT patient_id, admission_date, {_VALUE_COLUMNS}
    FROM {with_label(with_history("merged"), "merged")}
    EXCEPT
    SELECT patient_id, admission_date, {_VALUE_COLUMNS} FROM {with_label(with_history("admissions"))}
)
SELECT patient_id, admission_date, admissions.age IS NULL AS is_new, {_VALUE_COLUMNS}
FROM changed LEFT JOIN admissions USING (patient_id, admission_date)
"""

_FEATURE_DIFF_EXPRS = (
    f"if(known.{name} <> final.{name}, '{name}', NULL)" for name in HISTORY_FEATURES
)

# Snapshot the patient's stays as of each stay's first open message, keyed by that message ID.
HISTORY_AS_FIRST_KNOWN = f"""
WITH reports AS MATERIALIZED (
    SELECT patient_id, admission_date, message_id, sent_at
    FROM {VALID_MESSAGES} WHERE discharge_date IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, admission_date ORDER BY sent_at, message_id) = 1
), states AS (
    FROM {VALID_MESSAGES} UNION ALL BY NAME FROM admissions
), copies AS MATERIALIZED (
    SELECT states.* REPLACE (reports.message_id AS patient_id)
    FROM reports JOIN states ON states.patient_id = reports.patient_id
    WHERE states.sent_at IS NULL
        OR (states.sent_at, states.message_id) <= (reports.sent_at, reports.message_id)
    QUALIFY row_number() OVER (
        PARTITION BY reports.message_id, states.admission_date
        ORDER BY states.sent_at DESC NULLS LAST, states.message_id DESC) = 1
), asked AS (
    SELECT message_id AS patient_id, admission_date FROM reports
)
SELECT final.patient_id, final.admission_date, message_id, sent_at,
    known.* EXCLUDE (patient_id, admission_date),
    concat_ws(',', {", ".join(_FEATURE_DIFF_EXPRS)}) AS changed_features
FROM {with_history("reports", STAYS_AFTER_FEED)} final
JOIN {with_history("asked", "copies")} known ON known.patient_id = message_id
"""

READMISSION_LABELS = f"""
SELECT patient_id, admission_date, (
        SELECT min(later.admission_date) FROM admissions later
        WHERE later.patient_id = stay.patient_id AND later.is_emergency
            AND later.admission_date > stay.admission_date
    ) AS next_emergency_date,
    readmitted_30d
FROM {DISCHARGES} stay
"""

DISCHARGE_BASED_LABELS = f"""
SELECT patient_id, admission_date, readmitted_30d,
    CASE WHEN EXISTS (
            SELECT 1 FROM admissions later
            WHERE later.patient_id = stay.patient_id AND later.is_emergency
                AND later.admission_date > stay.admission_date
                AND later.admission_date - stay.discharge_date BETWEEN 0 AND 30
        ) THEN 1
        WHEN discharge_date + 30 <= DATE '2024-12-31' THEN 0
    END AS readmitted_after_discharge
FROM {DISCHARGES} stay
"""

PRIOR_STAYS = """
SELECT stay.patient_id, stay.admission_date, past.admission_date AS prior_admission_date,
    past.discharge_date AS prior_discharge_date, past.is_emergency AS prior_is_emergency,
    (stay.admission_date - past.admission_date)::INT AS days_before
FROM admissions stay LEFT JOIN admissions past
    ON past.patient_id = stay.patient_id AND past.admission_date < stay.admission_date
"""

LATER_STAYS = """
SELECT stay.patient_id, stay.admission_date, later.admission_date AS later_admission_date,
    later.discharge_date AS later_discharge_date, later.is_emergency AS later_is_emergency,
    (later.admission_date - stay.admission_date)::INT AS days_after
FROM admissions stay LEFT JOIN admissions later
    ON later.patient_id = stay.patient_id AND later.admission_date > stay.admission_date
WHERE stay.discharge_date IS NOT NULL
"""
