"""DuckDB reference queries for the monitoring jobs."""

from wardcast.plans.common_sql import (
    DISCHARGES,
    LATEST_SCORES,
    OPEN_STAYS,
    STAYS,
    unpivot_predictors,
    rag,
    with_history,
)
from wardcast.schema import PREDICTORS

FINAL_OUTCOMES = (
    f"(SELECT * FROM {DISCHARGES} WHERE admission_date <= DATE '2024-12-01')"
)

RAG_OUTCOMES = f"""
SELECT {rag("risk")} AS rag, risk IS NOT NULL AS is_scored, count(*) AS n_stays,
    sum(readmitted_30d)::BIGINT AS n_readmitted, avg(readmitted_30d) AS readmission_rate,
    n_readmitted / nullif(sum(n_readmitted) OVER (), 0) AS share_of_readmissions
FROM {FINAL_OUTCOMES} GROUP BY rag, is_scored
"""

CALIBRATION_BINS = f"""
SELECT least(floor(risk * 10), 9)::INT AS risk_bin, count(*) AS n_stays, avg(risk) AS mean_risk,
    avg(readmitted_30d) AS readmission_rate, avg(pow(risk - readmitted_30d, 2)) AS brier_score
FROM {FINAL_OUTCOMES} WHERE risk BETWEEN 0 AND 1 GROUP BY risk_bin
"""


def _roc_area_by(**group_exprs: str) -> str:
    group_cols = ", ".join(group_exprs)
    return f"""
        WITH scored AS (
            SELECT {", ".join(f"{expr} AS {name}" for name, expr in group_exprs.items())},
                risk, readmitted_30d
            FROM {FINAL_OUTCOMES} WHERE risk IS NOT NULL
        ),
        ranked AS (
            SELECT *, (rank() OVER by_risk + count(*) OVER by_risk) / 2 AS midrank FROM scored
            WINDOW by_risk AS (PARTITION BY {group_cols} ORDER BY risk)
        )
        SELECT {group_cols}, sum(readmitted_30d)::BIGINT AS n_positive,
            count(*) - n_positive AS n_negative,
            (sum(midrank * readmitted_30d) - n_positive * (n_positive + 1) / 2)
                / nullif(n_positive * n_negative, 0) AS roc_area
        FROM ranked GROUP BY {group_cols}
    """


ROC_AREA_BY_YEAR = _roc_area_by(admission_year="year(admission_date)::INT")

ROC_AREA_BY_PATIENT_GROUP = _roc_area_by(
    age_from="floor(age / 10)::BIGINT * 10", is_emergency="is_emergency"
)

THRESHOLD_METRICS = f"""
WITH scored AS (SELECT risk, readmitted_30d FROM {FINAL_OUTCOMES} WHERE risk BETWEEN 0 AND 1)
SELECT step / 100 AS threshold, count(*) AS n_flagged,
    count(*) / (SELECT count(*) FROM scored) AS share_flagged,
    sum(readmitted_30d) / (SELECT nullif(sum(readmitted_30d), 0) FROM scored) AS sensitivity,
    avg(readmitted_30d) AS positive_predictive_value,
    (sum(readmitted_30d) - sum(1 - readmitted_30d) * step / (100 - step))
        / (SELECT count(*) FROM scored) AS net_benefit
FROM range(100) steps(step) JOIN scored ON risk >= step / 100
GROUP BY step HAVING step = 99 OR min(risk) < (step + 1) / 100
"""

_ACTIVE_POSTCODE_STAYS = (
    f"(SELECT * FROM {STAYS} WHERE postcode IN (SELECT postcode FROM {OPEN_STAYS}))"
)

PREDICTOR_DRIFT = f"""
WITH shares AS (
    SELECT predictor, count(*) - count(discharge_date) AS n_subjects,
        count(discharge_date) AS n_pool,
        n_subjects / nullif(sum(n_subjects) OVER (PARTITION BY predictor), 0) AS subject_share,
        n_pool / nullif(sum(n_pool) OVER (PARTITION BY predictor), 0) AS pool_share
    FROM {unpivot_predictors(with_history(_ACTIVE_POSTCODE_STAYS, "admissions"), "discharge_date")}
    GROUP BY predictor, predictor_value
)
SELECT predictor, coalesce(sum(n_subjects) FILTER (n_pool = 0), 0)::BIGINT AS n_unseen,
    sum(abs(subject_share - pool_share)) / 2 AS distance
FROM (SELECT unnest({PREDICTORS}) AS predictor) LEFT JOIN shares USING (predictor)
GROUP BY predictor
"""

SCORER_COMPARISON = f"""
WITH stays AS MATERIALIZED (
    SELECT unnest(['all', if(is_emergency, 'emergency', 'planned')]) AS cohort,
        patient_id, admission_date, readmitted_30d AS y, stay.risk AS stored, score.risk AS latest
    FROM {FINAL_OUTCOMES} stay JOIN {LATEST_SCORES} score USING (patient_id, admission_date)
    WHERE stay.risk IS NOT NULL
), placements AS (
    SELECT own.cohort, own.y,
        avg((1 + sign(own.stored - other.stored) * (own.y - other.y)) / 2) AS stored,
        avg((1 + sign(own.latest - other.latest) * (own.y - other.y)) / 2) AS latest
    FROM stays own LEFT JOIN stays other ON other.cohort = own.cohort AND other.y = 1 - own.y
    GROUP BY own.cohort, own.y, own.patient_id, own.admission_date
)
SELECT cohort, count(*) FILTER (y = 1) AS n_positive, count(*) FILTER (y = 0) AS n_negative,
    if(least(n_positive, n_negative) > 1, avg(stored) FILTER (y = 1), NULL) AS stored_roc_area,
    if(least(n_positive, n_negative) > 1, avg(latest) FILTER (y = 1), NULL) AS new_roc_area,
    sqrt(var_samp(latest - stored) FILTER (y = 1) / n_positive
        + var_samp(latest - stored) FILTER (y = 0) / n_negative) AS standard_error,
    CASE WHEN new_roc_area - stored_roc_area > 1.96 * standard_error THEN 'new'
        WHEN stored_roc_area - new_roc_area > 1.96 * standard_error THEN 'stored'
        ELSE 'undecided' END AS winner
FROM unnest(['all', 'emergency', 'planned']) cohorts(cohort) LEFT JOIN placements USING (cohort)
GROUP BY cohort
"""
