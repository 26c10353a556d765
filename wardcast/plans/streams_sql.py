"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from wardcast.plans.common_sql import (
    FEATURE_COLUMNS,
    LATEST_MESSAGES,
    LATEST_SCORES,
    MESSAGES,
    OPEN_STAYS,
    REQUIRED_COLUMNS,
    STAYS_AFTER_FEED,
    VALID_MESSAGES,
    rag,
    with_history,
    with_label,
)

_ARRIVALS = f"(SELECT * FROM {VALID_MESSAGES} WHERE discharge_date IS NULL)"

LANDED_MESSAGES = f"""
SELECT * EXCLUDE (reason), if(reason IS NULL, 'clean', 'quarantine') AS destination, reason FROM (
    SELECT message_id, sent_at, patient_id, admission_date,
        CASE {" ".join(f"WHEN {name} IS NULL THEN 'missing_{name}'" for name in REQUIRED_COLUMNS)}
            WHEN length(postcode) > 6 THEN 'postcode_too_long' END AS reason
    FROM {MESSAGES}
)
"""

REPORTED_STAYS = f"""
SELECT sent.* EXCLUDE (message_id, sent_at), admissions.risk, message_id
FROM {LATEST_MESSAGES} sent LEFT JOIN admissions USING (patient_id, admission_date)
"""

CENSUS_BY_POSTCODE = f"""
SELECT postcode, count(*) AS n_open, count(*) FILTER (is_emergency) AS n_emergency
FROM {STAYS_AFTER_FEED} WHERE discharge_date IS NULL GROUP BY postcode
"""

SUBJECTS_AFTER_FEED = f"""
WITH merged AS {STAYS_AFTER_FEED},
subjects AS (SELECT * FROM merged WHERE discharge_date IS NULL)
SELECT {FEATURE_COLUMNS} FROM {with_history("subjects", "merged")}
"""

READMISSION_ALERTS = f"""
SELECT sent.patient_id, sent.admission_date, max(past.admission_date) AS previous_admission_date,
    (sent.admission_date - previous_admission_date)::INT AS days_between
FROM (SELECT * FROM {LATEST_MESSAGES} ANTI JOIN admissions USING (patient_id, admission_date)) sent
JOIN {STAYS_AFTER_FEED} past ON past.patient_id = sent.patient_id
    AND sent.admission_date - past.admission_date BETWEEN 1 AND 30
WHERE sent.is_emergency
GROUP BY sent.patient_id, sent.admission_date
"""

ARRIVAL_FEATURES = f"""
SELECT message_id, {FEATURE_COLUMNS} FROM {with_history(_ARRIVALS, "admissions")}
"""

CURRENT_RISK_BY_POSTCODE = f"""
SELECT postcode, count(*) AS n_open, count(score.risk) AS n_rescored,
    avg(coalesce(score.risk, stay.risk)) AS mean_risk, {rag("mean_risk")} AS rag
FROM {OPEN_STAYS} stay LEFT JOIN {LATEST_SCORES} score USING (patient_id, admission_date)
GROUP BY postcode
"""

SCORE_WINDOWS = """
SELECT window_start, count(*) AS n_scores, count(*) FILTER (risk >= 0.75) AS n_red,
    count(*) FILTER (risk >= 0.5 AND risk < 0.75) AS n_amber, avg(risk) AS mean_risk
FROM (
    SELECT risk, scored_at::DATE - unnest(range(7))::INT AS window_start
    FROM (SELECT DISTINCT * FROM risk_scores WHERE isfinite(risk) AND risk BETWEEN 0 AND 1)
)
GROUP BY window_start
"""

UNSCORED_ADMISSIONS = f"""
SELECT message_id, sent_at, patient_id, admission_date FROM {_ARRIVALS} sent
WHERE NOT EXISTS (
    SELECT 1 FROM risk_scores score
    WHERE score.patient_id = sent.patient_id AND score.admission_date = sent.admission_date
        AND isfinite(risk) AND scored_at BETWEEN sent_at AND sent_at + INTERVAL 48 HOUR
)
"""

SCORE_OUTCOMES = f"""
WITH merged AS {STAYS_AFTER_FEED}, risks AS (
    SELECT * FROM risk_scores WHERE isfinite(risk) AND risk BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, admission_date ORDER BY scored_at DESC, risk DESC) = 1
), scored AS (
    SELECT *, discharge_date IS NOT NULL AND admission_date + 30 <= (
        SELECT greatest(max(sent_at)::DATE, DATE '2024-12-31') FROM {VALID_MESSAGES}
    ) AS settled
    FROM {with_label("merged", "merged")} JOIN risks USING (patient_id, admission_date)
)
SELECT date_trunc('month', admission_date)::DATE AS admission_month, {rag("risk")} AS rag,
    count(*) FILTER (settled) AS n_settled, count(*) FILTER (NOT settled) AS n_pending,
    count(*) FILTER (settled AND readmitted_30d = 1) AS n_readmitted,
    avg(risk) FILTER (settled) AS mean_risk,
    avg((risk - readmitted_30d) ** 2) FILTER (settled) AS brier_score
FROM scored GROUP BY ALL
"""
