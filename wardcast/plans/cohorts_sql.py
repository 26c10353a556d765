"""DuckDB reference queries for the rows that the training data jobs return or sample from."""

from wardcast.plans.common_sql import DISCHARGES, EXAMPLES, FEATURE_COLUMNS, OPEN_STAYS

LIVE_POSTCODES = f"""
SELECT postcode, n_open, count(*) FILTER (readmitted_30d = 1) AS n_positive,
    count(*) FILTER (readmitted_30d = 0) AS n_negative
FROM (SELECT postcode, count(*) AS n_open FROM {OPEN_STAYS} GROUP BY postcode)
LEFT JOIN {DISCHARGES} USING (postcode)
GROUP BY postcode, n_open
"""

TRAINING_CANDIDATES = f"""
SELECT {FEATURE_COLUMNS}, readmitted_30d FROM {EXAMPLES}
WHERE postcode IN (SELECT postcode FROM {OPEN_STAYS})
"""

INFLATED_COUNTS = f"""
SELECT *, emergencies_12m::BIGINT * n_later_stays AS fanout_count FROM (
    SELECT patient_id, admission_date, emergencies_12m, (
        SELECT count(*)::INT FROM admissions later
        WHERE later.patient_id = stay.patient_id AND later.admission_date > stay.admission_date
    ) AS n_later_stays
    FROM {EXAMPLES} stay
)
WHERE emergencies_12m > 0 AND n_later_stays > 1
"""
