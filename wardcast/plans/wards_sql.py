"""DuckDB reference queries for the expected output of the ward jobs."""

from wardcast.plans.common_sql import OPEN_STAYS, STAYS

_LAST_DAY = (
    "greatest(admission_date, coalesce(discharge_date, DATE 'infinity')) AS last_day"
)

ENDPOINT_OVERLAPS = """
SELECT * FROM candidate_stays proposed
WHERE EXISTS (
    SELECT 1
    FROM (SELECT patient_id, unnest([admission_date, discharge_date]) AS day FROM admissions)
    WHERE patient_id = proposed.patient_id
        AND day BETWEEN proposed.admission_date AND proposed.discharge_date
)
"""

CANDIDATES_NOT_IN_HOSPITAL = f"""
SELECT * FROM candidate_stays WHERE patient_id NOT IN (SELECT patient_id FROM {OPEN_STAYS})
"""

SCREENING_VERDICTS = f"""
SELECT proposed.patient_id, stay_no, count(stay.patient_id) AS n_overlaps,
    CASE WHEN bool_or(proposed.discharge_date < proposed.admission_date) THEN 'bad_dates'
        WHEN bool_or(stay.admission_date = proposed.admission_date) THEN 'duplicate_key'
        WHEN n_overlaps > 0 THEN 'overlap' ELSE 'accepted' END AS verdict
FROM (SELECT *, {_LAST_DAY} FROM candidate_stays) proposed
LEFT JOIN (SELECT *, {_LAST_DAY} FROM admissions) stay
    ON stay.patient_id = proposed.patient_id
    AND stay.admission_date <= proposed.last_day AND proposed.admission_date <= stay.last_day
GROUP BY proposed.patient_id, stay_no
"""

BED_ALLOCATION = """
WITH proposed AS (
    SELECT *, coalesce(discharge_date > DATE '2024-12-31', true) AS is_running FROM candidate_stays
),
beds AS (
    SELECT patient_id, min(stay_no) AS stay_no, true AS has_bed FROM proposed WHERE is_running
    GROUP BY patient_id ORDER BY patient_id LIMIT 500
)
SELECT patient_id, stay_no, admission_date,
    CASE WHEN has_bed THEN NULL WHEN is_running THEN DATE '2024-12-31' ELSE discharge_date END
        AS discharge_date,
    CASE WHEN has_bed THEN 'bed' WHEN is_running THEN 'clipped' ELSE 'ended' END AS outcome
FROM proposed LEFT JOIN beds USING (patient_id, stay_no)
"""

DAILY_OCCUPANCY = """
WITH stays AS (SELECT * FROM admissions WHERE coalesce(discharge_date >= admission_date, true)),
calendar AS (
    SELECT unnest(generate_series(DATE '2010-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
        AS census_date
),
census AS (
    SELECT census_date,
        (SELECT count(*) FROM stays WHERE admission_date = census_date) AS n_admitted,
        (SELECT count(*) FROM stays WHERE discharge_date = census_date) AS n_discharged,
        (
            SELECT count(*) FROM stays WHERE admission_date <= census_date
                AND coalesce(discharge_date, DATE 'infinity') > census_date
        ) AS n_occupied
    FROM calendar
)
SELECT *, n_occupied > 500 AS over_capacity FROM census
"""

CONTINUOUS_SPELLS = f"""
WITH stays AS (SELECT *, {_LAST_DAY} FROM admissions),
starts AS (
    SELECT patient_id, admission_date AS spell_start, is_emergency AS starts_as_emergency
    FROM stays stay
    WHERE NOT EXISTS (
        SELECT 1 FROM stays past WHERE past.patient_id = stay.patient_id
            AND past.admission_date < stay.admission_date AND past.last_day >= stay.admission_date
    )
)
SELECT stays.patient_id, spell_start, nullif(max(last_day), DATE 'infinity') AS spell_end,
    count(*) AS n_stays, starts_as_emergency
FROM stays ASOF JOIN starts
    ON stays.patient_id = starts.patient_id AND admission_date >= spell_start
GROUP BY stays.patient_id, spell_start, starts_as_emergency
"""

STAY_LENGTH_QUANTILES = f"""
SELECT postcode, is_emergency, n_stays, lengths[(50 * n_stays + 99) // 100] AS p50_days,
    lengths[(90 * n_stays + 99) // 100] AS p90_days, lengths[(99 * n_stays + 99) // 100] AS p99_days
FROM (
    SELECT postcode, is_emergency, count(*) AS n_stays,
        list_sort(list((discharge_date - admission_date)::INT)) AS lengths
    FROM {STAYS} WHERE discharge_date >= admission_date
    GROUP BY postcode, is_emergency
)
"""
