"""DuckDB reference queries for the learning jobs that do not fit a classifier."""

from wardcast.plans.common_sql import DISCHARGES, STAYS
from wardcast.plans.features_sql import SUBJECT_FEATURES
from wardcast.schema import NUMERIC_PREDICTORS

ENCODED_SUBJECTS = f"""
WITH subjects AS ({SUBJECT_FEATURES})
SELECT * FROM (
    SELECT patient_id, admission_date, unnest({NUMERIC_PREDICTORS}) AS feature_name,
        unnest([{", ".join(f"{name}::DOUBLE" for name in NUMERIC_PREDICTORS)}]) AS feature_value
    FROM subjects
)
WHERE feature_value <> 0
UNION ALL
SELECT patient_id, admission_date,
    CASE WHEN postcode IN (SELECT postcode FROM {STAYS} WHERE discharge_date IS NOT NULL)
        THEN 'postcode=' || postcode ELSE 'postcode_unseen' END,
    1
FROM subjects
"""


def _smoothed_rate_sql(region_filter: str, prior_rate: str) -> str:
    n_readmitted, n_stays = (
        f"coalesce(sum({name}) FILTER ({region_filter}), 0)" for name in ("s", "n")
    )
    return f"({n_readmitted} + 20 * {prior_rate}) / ({n_stays} + 20)"


POSTCODE_RATES = f"""
WITH evidence AS (
    SELECT postcode AS home, (patient_id % 5 + 5) % 5 AS own_fold, count(*) n, sum(readmitted_30d) s
    FROM {DISCHARGES} GROUP BY ALL
), asked AS (
    SELECT *, if(discharge_date IS NULL, -1, (patient_id % 5 + 5) % 5) AS left_out FROM {STAYS}
), rates AS (
    SELECT postcode, left_out, coalesce(sum(s) / sum(n), 0.5) AS all_rate,
        {_smoothed_rate_sql("home[:2] = postcode[:2]", "all_rate")} AS area_rate,
        {_smoothed_rate_sql("home[:3] = postcode[:3]", "area_rate")} AS district_rate,
        {_smoothed_rate_sql("home = postcode", "district_rate")} AS postcode_rate
    FROM (SELECT DISTINCT postcode, left_out FROM asked) LEFT JOIN evidence ON own_fold <> left_out
    GROUP BY postcode, left_out
)
SELECT patient_id, admission_date, postcode, nullif(left_out, -1)::INT AS fold,
    area_rate, district_rate, postcode_rate
FROM asked JOIN rates USING (postcode, left_out)
"""
