"""DuckDB reference queries for the report jobs."""

from wardcast.plans.common_sql import DISCHARGES, OPEN_STAYS, STAYS, rag


def _rating_columns_sql(risk_expr: str) -> str:
    percent_expr = f"(round({risk_expr}::VARCHAR::DECIMAL(38, 20), 4) * 100)::VARCHAR"
    return f"rtrim(rtrim({percent_expr}, '0'), '.') || '%' AS risk_percent, {rag(risk_expr)} AS rag"


RISK_REPORT = f"""
SELECT patient_id, admission_date, age, postcode, {_rating_columns_sql("risk")} FROM {OPEN_STAYS}
"""

RISK_BY_AGE = (
    f"SELECT age, {_rating_columns_sql('avg(risk)')} FROM {OPEN_STAYS} GROUP BY age"
)

RISK_BY_POSTCODE = f"SELECT postcode, {_rating_columns_sql('avg(risk)')} FROM {OPEN_STAYS} GROUP BY postcode"

VIEW_SIZES = f"""
SELECT 'subject_features' AS view_name, 18 AS n_columns, count(*) AS n_rows FROM {OPEN_STAYS}
UNION ALL SELECT 'risk_report', 6, count(*) FROM {OPEN_STAYS}
UNION ALL SELECT 'risk_by_age', 3, count(DISTINCT age) FROM {OPEN_STAYS}
UNION ALL SELECT 'risk_by_postcode', 3, count(DISTINCT postcode) FROM {OPEN_STAYS}
UNION ALL
SELECT 'training_set', 19, least(500, count(*) FILTER (readmitted_30d = 1))
    + least(500, count(*) FILTER (readmitted_30d = 0))
FROM {DISCHARGES} WHERE postcode IN (SELECT postcode FROM {OPEN_STAYS})
"""

RISK_ROLLUP = f"""
SELECT geo_level, geo_code, count(*) AS n_open, count(*) FILTER (risk >= 0.75) AS n_red,
    count(*) FILTER (risk >= 0.5 AND risk < 0.75) AS n_amber, n_open - n_red - n_amber AS n_green,
    count(*) - count(risk) AS n_unscored, avg(risk) AS mean_risk, {rag("avg(risk)")} AS rag
FROM (
    SELECT risk, unnest(['postcode', 'district', 'area', 'all']) AS geo_level,
        unnest([postcode, left(postcode, 3), left(postcode, 2), '']) AS geo_code
    FROM {OPEN_STAYS}
)
GROUP BY geo_level, geo_code
"""

TOP_RISKS = f"""
SELECT postcode,
    row_number() OVER (PARTITION BY postcode ORDER BY risk DESC, admission_date, patient_id)::INT
        AS risk_rank,
    patient_id, admission_date, age, risk, {rag("risk")} AS rag
FROM {OPEN_STAYS} WHERE risk IS NOT NULL
QUALIFY risk_rank <= 10
"""

POSTCODE_RISK_BY_DAY = f"""
WITH calendar AS (
    SELECT unnest(generate_series(DATE '2024-07-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
        AS report_date
),
nights AS (
    SELECT report_date, postcode, (
        SELECT score.risk FROM risk_scores score
        WHERE score.patient_id = stay.patient_id AND score.admission_date = stay.admission_date
            AND isfinite(score.risk) AND scored_at::DATE <= report_date
        ORDER BY scored_at DESC, score.risk DESC LIMIT 1
    ) AS known_risk
    FROM calendar JOIN {STAYS} stay ON admission_date <= report_date
        AND coalesce(discharge_date, DATE 'infinity') > report_date
)
SELECT report_date, postcode, count(*) AS n_in_hospital, count(known_risk) AS n_scored,
    avg(known_risk) AS mean_risk, {rag("avg(known_risk)")} AS rag
FROM nights GROUP BY report_date, postcode
"""

RAG_CHANGES = f"""
WITH rated AS (
    SELECT patient_id, admission_date, scored_at, max(risk) AS risk, {rag("max(risk)")} AS rag
    FROM risk_scores WHERE isfinite(risk) GROUP BY patient_id, admission_date, scored_at
)
SELECT *, lag(scored_at) OVER runs AS previous_scored_at, lag(rag) OVER runs AS previous_rag
FROM rated
WINDOW runs AS (PARTITION BY patient_id, admission_date ORDER BY scored_at)
QUALIFY rag <> previous_rag
"""
