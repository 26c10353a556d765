"""DuckDB reference queries for the loading jobs."""

from wardcast.plans.common_sql import (
    ADMISSION_COLUMNS,
    LATEST_MESSAGES,
    LATEST_SCORES,
    REQUIRED_COLUMNS,
    STAY_COLUMNS,
    STAYS,
    VALID_MESSAGES,
    with_history,
    with_label,
)
from wardcast.schema import ADMISSIONS, FLAGS, STAY

CREATED_TABLE = f"SELECT * FROM {STAYS}"

TABLE_AFTER_INSERTS = f"""
SELECT * FROM {STAYS}
UNION ALL
SELECT {STAY_COLUMNS}, NULL AS risk
FROM {VALID_MESSAGES} ANTI JOIN admissions USING (patient_id, admission_date)
QUALIFY row_number() OVER (PARTITION BY patient_id, admission_date ORDER BY sent_at, message_id) = 1
"""

TABLE_AFTER_MERGE = f"""
SELECT *, 'unchanged' AS merge_action
FROM {STAYS} ANTI JOIN {LATEST_MESSAGES} USING (patient_id, admission_date)
UNION ALL
SELECT {", ".join(f"sent.{name}" for name in STAY.names)}, kept.risk,
    CASE WHEN kept.patient_id IS NULL THEN 'inserted'
        WHEN {" OR ".join(f"sent.{name} IS DISTINCT FROM kept.{name}" for name in STAY.names)}
        THEN 'updated' ELSE 'unchanged' END
FROM {LATEST_MESSAGES} sent LEFT JOIN {STAYS} kept
    ON kept.patient_id = sent.patient_id AND kept.admission_date = sent.admission_date
"""

TABLE_AFTER_WRITE_BACK = f"""
SELECT stay.* REPLACE (coalesce(score.risk, stay.risk) AS risk)
FROM {STAYS} stay LEFT JOIN {LATEST_SCORES} score USING (patient_id, admission_date)
"""

_STAY_STRUCT = f"({STAY_COLUMNS})"

STAY_VERSIONS = f"""
WITH states AS (
    SELECT {STAY_COLUMNS}, message_id, sent_at FROM {VALID_MESSAGES}
    UNION ALL SELECT {STAY_COLUMNS}, NULL, NULL FROM {STAYS}
), changes AS (
    SELECT * FROM states
    QUALIFY {_STAY_STRUCT} IS DISTINCT FROM lag({_STAY_STRUCT}) OVER (
        PARTITION BY patient_id, admission_date ORDER BY sent_at NULLS FIRST, message_id)
)
SELECT {STAY_COLUMNS}, (row_number() OVER in_order)::INT AS version_no, message_id,
    sent_at AS valid_from, lead(sent_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (
    PARTITION BY patient_id, admission_date ORDER BY sent_at NULLS FIRST, message_id)
"""


def _view_totals(stays: str) -> str:
    open_stays = f"(FROM {stays} WHERE discharge_date IS NULL)"
    rating_counts = """count(*), count(*) FILTER (risk >= 0.75),
        count(*) FILTER (risk >= 0.5 AND risk < 0.75), count(*) - count(risk), NULL"""
    return f"""
    SELECT '{stays}' AS stage, 'subject_features' AS view_name, count(*) AS n_rows,
        NULL::BIGINT AS n_red, NULL::BIGINT AS n_amber, NULL::BIGINT AS n_unscored,
        coalesce(sum(emergencies_12m), 0)::BIGINT AS n_prior_emergencies
    FROM {with_history(open_stays, stays)}
    UNION ALL
    SELECT '{stays}', 'training_set', least(500, count(*) FILTER (readmitted_30d = 1))
        + least(500, count(*) FILTER (readmitted_30d = 0)), NULL, NULL, NULL, NULL
    FROM {with_label(stays, stays)}
    WHERE discharge_date IS NOT NULL AND postcode IN (SELECT postcode FROM {open_stays})
    UNION ALL
    SELECT '{stays}', 'risk_report', {rating_counts} FROM {open_stays}
    UNION ALL
    SELECT '{stays}', 'risk_by_age', {rating_counts}
    FROM (SELECT avg(risk) AS risk FROM {open_stays} GROUP BY age)
    UNION ALL
    SELECT '{stays}', 'risk_by_postcode', {rating_counts}
    FROM (SELECT avg(risk) AS risk FROM {open_stays} GROUP BY postcode)
    """


VIEW_TOTALS_BY_STAGE = f"""
WITH loaded AS {STAYS},
empty AS (FROM loaded LIMIT 0),
merged AS MATERIALIZED ({TABLE_AFTER_MERGE}),
scored AS MATERIALIZED (
    SELECT stay.* REPLACE (coalesce(score.risk, stay.risk) AS risk)
    FROM merged stay LEFT JOIN {LATEST_SCORES} score USING (patient_id, admission_date)
)
{"UNION ALL".join(map(_view_totals, ["empty", "loaded", "merged", "scored"]))}
"""

_DATE_FORMAT = ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")
_FORMATS = {
    "patient_id": ("-?[0-9]+", "BIGINT"),
    "admission_date": _DATE_FORMAT,
    "discharge_date": _DATE_FORMAT,
    "age": ("-?[0-9]+", "INT"),
    "postcode": ("(?s).{1,6}", "VARCHAR"),
    **dict.fromkeys(FLAGS, ("[01]", "BOOLEAN")),
    "risk": ("-?[0-9]+([.][0-9]+)?", "DOUBLE"),
}


def _raw_field_sql(position: int, name: str) -> str:
    field = (
        f"rtrim(fields[{position}], ' ')"
        if name == "postcode"
        else f"fields[{position}]"
    )
    return f"nullif(nullif({field}, ''), 'NULL') AS {name}_text"


def _typed_field_sql(name: str) -> str:
    pattern, sql_type = _FORMATS[name]
    is_valid = f"regexp_full_match({name}_text, '{pattern}')"
    if sql_type == "DATE":
        is_valid += f" AND {name}_text >= '0001'"
    return (
        f"CASE WHEN {is_valid} THEN TRY_CAST({name}_text AS {sql_type}) END AS {name}"
    )


def _validation_clauses(name: str) -> str:
    missing_clause = (
        f"WHEN {name}_text IS NULL THEN ['missing', '{name}']"
        if name in REQUIRED_COLUMNS
        else ""
    )
    return f"{missing_clause} WHEN {name}_text IS NOT NULL AND {name} IS NULL THEN ['bad_value', '{name}']"


PARSED_LINES = f"""(
    WITH split AS (SELECT *, string_split(line_text, ',') AS fields FROM export_lines),
    texts AS (
        SELECT *, {", ".join(_raw_field_sql(i, name) for i, name in enumerate(ADMISSIONS.names, 1))}
        FROM split
    ),
    typed AS (SELECT *, {", ".join(map(_typed_field_sql, ADMISSIONS.names))} FROM texts)
    SELECT *, CASE WHEN len(fields) <> 18 THEN ['field_count', NULL]
        {" ".join(map(_validation_clauses, ADMISSIONS.names))} END AS fault
    FROM typed
)"""

EXPORTED_STAYS = f"""
SELECT {ADMISSION_COLUMNS} FROM {PARSED_LINES} WHERE fault IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY patient_id, admission_date)
"""

REQUESTED_STAYS = f"""
SELECT patient_id, admission_date, age IS NOT NULL AS is_stored,
    stay.* EXCLUDE (patient_id, admission_date)
FROM (SELECT DISTINCT patient_id, admission_date FROM admission_feed)
LEFT JOIN {STAYS} stay USING (patient_id, admission_date)
WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL
"""
