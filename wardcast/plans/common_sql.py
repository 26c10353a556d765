"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Each rule is written with literals, joins and subqueries, so it is independent of the window
functions and running counts that it is compared against.
"""

from wardcast.schema import ADMISSIONS, CONDITIONS, FEATURES, PREDICTORS, STAY

STAY_COLUMNS = ", ".join(STAY.names)
ADMISSION_COLUMNS = ", ".join(ADMISSIONS.names)
FEATURE_COLUMNS = ", ".join(FEATURES.names)
REQUIRED_COLUMNS = [name for name in STAY.names if name != "discharge_date"]

STAYS = "(SELECT * REPLACE (rtrim(postcode, ' ') AS postcode) FROM admissions)"
OPEN_STAYS = f"(SELECT * FROM {STAYS} WHERE discharge_date IS NULL)"
MESSAGES = (
    "(SELECT DISTINCT * REPLACE (rtrim(postcode, ' ') AS postcode) FROM admission_feed)"
)

VALID_MESSAGES = f"""(
    SELECT * FROM {MESSAGES}
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)} AND length(postcode) <= 6
)"""

LATEST_MESSAGES = f"""(
    SELECT * FROM {VALID_MESSAGES}
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, admission_date ORDER BY sent_at DESC, message_id DESC) = 1
)"""

STAYS_AFTER_FEED = f"""(
    SELECT {STAY_COLUMNS}
    FROM {STAYS} ANTI JOIN {LATEST_MESSAGES} USING (patient_id, admission_date)
    UNION ALL
    SELECT {STAY_COLUMNS} FROM {LATEST_MESSAGES}
)"""

LATEST_SCORES = """(
    SELECT * FROM risk_scores WHERE isfinite(risk)
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, admission_date ORDER BY scored_at DESC, risk DESC) = 1
)"""


def with_history(relation: str, history_relation: str | None = None) -> str:
    """Build a subquery adding history features from ``history_relation`` (default ``relation``)."""

    def count_flagged_sql(flag: str, interval: str) -> str:
        in_lookback = (
            f"past.admission_date >= stay.admission_date - INTERVAL {interval}"
        )
        return f"count(*) FILTER (past.{flag} AND {in_lookback})"

    condition_exprs = (
        f"({count_flagged_sql(c, '24 MONTH')} > 0)::INT AS history_{c}"
        for c in CONDITIONS
    )
    return f"""(
        SELECT * FROM {relation} JOIN (
            SELECT stay.patient_id, stay.admission_date,
                ({count_flagged_sql("is_emergency", "30 DAY")} > 0)::INT AS emergency_30d,
                {count_flagged_sql("is_emergency", "12 MONTH")}::INT AS emergencies_12m,
                {", ".join(condition_exprs)}
            FROM (SELECT DISTINCT patient_id, admission_date FROM {relation}) stay
            LEFT JOIN {history_relation or relation} past
                ON past.patient_id = stay.patient_id AND past.admission_date < stay.admission_date
            GROUP BY stay.patient_id, stay.admission_date
        ) USING (patient_id, admission_date)
    )"""


def with_label(relation: str, stays: str = "admissions") -> str:
    """Build a subquery that adds ``readmitted_30d`` to ``relation``."""
    return f"""(
        SELECT *, EXISTS (
            SELECT 1 FROM {stays} later
            WHERE later.patient_id = stay.patient_id AND later.is_emergency
                AND later.admission_date - stay.admission_date BETWEEN 1 AND 30
        )::INT AS readmitted_30d
        FROM {relation} stay
    )"""


def unpivot_predictors(relation: str, id_columns: str) -> str:
    """Build a subquery that unpivots ``relation`` to one row per input row and predictor."""
    value_exprs = (
        name if name == "postcode" else f"{name}::INT::VARCHAR" for name in PREDICTORS
    )
    return f"""(
        SELECT {id_columns}, unnest({PREDICTORS}) AS predictor,
            unnest([{", ".join(value_exprs)}]) AS predictor_value
        FROM {relation}
    )"""


def rag(risk: str) -> str:
    return f"CASE WHEN {risk} >= 0.75 THEN 'Red' WHEN {risk} >= 0.5 THEN 'Amber' ELSE 'Green' END"


DISCHARGES = f"(SELECT * FROM {with_label(STAYS)} WHERE discharge_date IS NOT NULL)"
EXAMPLES = with_history(DISCHARGES, "admissions")
