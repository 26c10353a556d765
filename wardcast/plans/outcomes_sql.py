"""DuckDB reference queries for the outcome jobs."""

from wardcast.plans.common_sql import DISCHARGES, EXAMPLES, unpivot_predictors
from wardcast.schema import CONDITIONS

_COUNTS = "count(*) AS n_stays, sum(readmitted_30d)::BIGINT AS n_readmitted"

RATE_BY_MONTH = f"""
WITH months AS (
    SELECT date_trunc('month', admission_date)::DATE AS admission_month, is_emergency, {_COUNTS}
    FROM {DISCHARGES} GROUP BY ALL
)
SELECT *, n_readmitted / n_stays AS readmission_rate, (
    SELECT sum(n_readmitted) / sum(n_stays) FROM months past
    WHERE past.is_emergency = this.is_emergency
        AND date_diff('month', past.admission_month, this.admission_month) BETWEEN 0 AND 11
) AS trailing_rate
FROM months this
"""

RATE_BY_PREDICTOR = f"""
SELECT predictor, predictor_value, {_COUNTS}, avg(readmitted_30d) AS readmission_rate
FROM {unpivot_predictors(EXAMPLES, "readmitted_30d")} GROUP BY predictor, predictor_value
"""

STANDARDISED_RATIOS = f"""
SELECT postcode, count(*) AS n_stays, sum(readmitted_30d)::BIGINT AS n_observed,
    sum(expected) AS n_expected, n_observed / nullif(n_expected, 0) AS ratio
FROM (
    SELECT *, avg(readmitted_30d) OVER (PARTITION BY age, is_emergency) AS expected
    FROM {DISCHARGES}
)
GROUP BY postcode
"""

READMISSION_CHAINS = """
WITH starts AS (
    SELECT patient_id, admission_date AS chain_start FROM admissions stay
    WHERE NOT is_emergency OR NOT EXISTS (
        SELECT 1 FROM admissions past WHERE past.patient_id = stay.patient_id
            AND stay.admission_date - past.admission_date BETWEEN 1 AND 30
    )
)
SELECT stay.patient_id, chain_start, max(admission_date) AS last_admission_date,
    count(*) - 1 AS n_readmissions, arg_max(discharge_date IS NULL, admission_date) AS ends_open
FROM admissions stay ASOF JOIN starts
    ON stay.patient_id = starts.patient_id AND admission_date >= chain_start
GROUP BY stay.patient_id, chain_start HAVING count(*) > 1
"""

SURVIVAL_CURVES = """
WITH followed AS (
    SELECT is_emergency, admission_date, (
        SELECT min(later.admission_date) FROM admissions later
        WHERE later.patient_id = stay.patient_id AND later.is_emergency
            AND later.admission_date > stay.admission_date
            AND later.admission_date <= DATE '2024-12-31'
    ) AS event_date
    FROM admissions stay WHERE discharge_date IS NOT NULL AND admission_date < DATE '2024-12-31'
),
exits AS (
    SELECT is_emergency, (coalesce(event_date, DATE '2024-12-31') - admission_date)::INT
        AS days_after, count(*) AS n_exits, count(event_date) AS n_events
    FROM followed GROUP BY ALL
),
steps AS (
    SELECT is_emergency, days_after, (
        SELECT sum(n_exits)::BIGINT FROM exits rest
        WHERE rest.is_emergency = this.is_emergency AND rest.days_after >= this.days_after
    ) AS n_at_risk, n_events
    FROM exits this WHERE n_events > 0
)
SELECT *, product(1 - n_events / n_at_risk) OVER (PARTITION BY is_emergency ORDER BY days_after)
    AS survival
FROM steps
"""

_PRESENT_CONDITIONS = ", ".join(
    f"if(history_{name} = 1, '{name}', NULL)" for name in CONDITIONS
)

CONDITION_SETS = f"""
WITH RECURSIVE stays AS MATERIALIZED (
    SELECT [{_PRESENT_CONDITIONS}] AS held, readmitted_30d FROM {EXAMPLES}
), subsets AS (
    SELECT *, []::VARCHAR[] AS names, 0::BIGINT AS reached FROM stays
    UNION ALL
    SELECT held, readmitted_30d, list_append(names, held[n]), n
    FROM subsets, range(1, 12) places(n) WHERE n > reached AND held[n] IS NOT NULL
), support AS MATERIALIZED (
    SELECT names, {_COUNTS}, n_readmitted / n_stays AS readmission_rate,
        n_stays / (SELECT count(*) FROM stays) AS share
    FROM subsets WHERE len(names) > 0 GROUP BY names
)
SELECT array_to_string(own.names, ',') AS conditions, len(own.names)::INT AS n_conditions,
    own.n_stays, own.n_readmitted, own.readmission_rate,
    any_value(own.share) / product(part.share) FILTER (len(part.names) = 1) AS lift,
    own.readmission_rate / nullif(
        max(part.readmission_rate) FILTER (len(part.names) = len(own.names) - 1), 0) AS rate_ratio
FROM support own JOIN support part ON list_has_all(own.names, part.names)
GROUP BY own.names, own.n_stays, own.n_readmitted, own.readmission_rate
"""
