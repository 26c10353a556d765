"""DuckDB reference queries for the data quality jobs."""

from wardcast.plans.common_sql import REQUIRED_COLUMNS
from wardcast.plans.loading_sql import PARSED_LINES

REJECTED_LINES = f"""
SELECT line_id, file_name, fault[1] AS reason, fault[2] AS column_name
FROM {PARSED_LINES} WHERE fault IS NOT NULL
"""

_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT 'not_null', '{name}', count(*) FROM admission_feed WHERE {name} IS NULL"
    for name in REQUIRED_COLUMNS
)

FEED_VIOLATIONS = f"""
SELECT 'max_length' AS rule, 'postcode' AS column_name, count(*) AS n_rows
FROM admission_feed WHERE length(rtrim(postcode, ' ')) > 6
UNION ALL
SELECT 'duplicate_key', 'patient_id,admission_date',
    count(*) - count(DISTINCT (patient_id, admission_date))
FROM admission_feed WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL
UNION ALL
SELECT 'stored_key', 'patient_id,admission_date', count(*)
FROM admission_feed SEMI JOIN admissions USING (patient_id, admission_date)
UNION ALL
{_NULL_COUNTS}
"""

SCORE_RUN_VIOLATIONS = """
SELECT scored_at, count(*) AS n_rows,
    count(*) FILTER (score.risk IS NULL OR isnan(score.risk)) AS n_missing_risk,
    count(*) FILTER (NOT isnan(score.risk) AND score.risk NOT BETWEEN 0 AND 1) AS n_out_of_range,
    count(*) - count(DISTINCT (score.patient_id, score.admission_date)) AS n_repeated_key,
    count(*) FILTER (stay.age IS NULL) AS n_unknown_stay,
    n_missing_risk + n_out_of_range + n_repeated_key + n_unknown_stay = 0 AS is_clean
FROM risk_scores score LEFT JOIN admissions stay USING (patient_id, admission_date)
GROUP BY scored_at
"""

STAY_ANOMALIES = """
SELECT * FROM (
    SELECT patient_id, admission_date,
        coalesce(discharge_date < admission_date, false) AS discharged_before_admission,
        EXISTS (
            SELECT 1 FROM admissions past
            WHERE past.patient_id = stay.patient_id AND past.admission_date < stay.admission_date
                AND (past.discharge_date IS NULL OR past.discharge_date >= stay.admission_date)
        ) AS overlaps_earlier,
        discharge_date IS NULL AND EXISTS (
            SELECT 1 FROM admissions later
            WHERE later.patient_id = stay.patient_id AND later.admission_date > stay.admission_date
        ) AS open_with_later_stay,
        coalesce(risk NOT BETWEEN 0 AND 1, false) AS risk_out_of_range
    FROM admissions stay
)
WHERE discharged_before_admission OR overlaps_earlier OR open_with_later_stay OR risk_out_of_range
"""
