"""DuckDB reference queries for the sharing jobs, excluding model scores and pseudonyms."""

from wardcast.plans.common_sql import (
    EXAMPLES,
    FEATURE_COLUMNS,
    with_history,
    with_label,
)
from wardcast.plans.loading_sql import EXPORTED_STAYS
from wardcast.schema import HISTORY_FEATURES

EXPORTED_EXAMPLES = f"""
WITH loaded AS ({EXPORTED_STAYS}), labelled AS {with_label("loaded", "loaded")}
SELECT {FEATURE_COLUMNS}, if(discharge_date IS NULL, NULL, readmitted_30d) AS readmitted_30d
FROM {with_history("labelled")}
"""


def _geo_level_cte(level: str, geo_code: str, source: str) -> str:
    return f"""by_{level} AS (
        SELECT * REPLACE ('{level}' AS geo_level, {geo_code} AS geo_code,
            count(DISTINCT patient_id) OVER (PARTITION BY admission_year, age_band, {geo_code}) AS n)
        FROM {source} WHERE n < 5
    )"""


RELEASED_STAYS_BY_PATIENT = f"""
WITH banded AS (
    SELECT *, year(admission_date)::INT AS admission_year, '' AS geo_level, '' AS geo_code, 0 AS n,
        greatest(0, least(90, floor(age / 10) * 10))::INT AS age_band
    FROM {EXAMPLES}
), {_geo_level_cte("postcode", "postcode", "banded")},
    {_geo_level_cte("district", "postcode[:3]", "by_postcode")},
    {_geo_level_cte("area", "postcode[:2]", "by_district")},
    {_geo_level_cte("all", "''", "by_area")}
SELECT patient_id, admission_year, age_band, geo_level, geo_code, is_emergency,
    {", ".join(HISTORY_FEATURES)}, readmitted_30d
FROM (FROM by_postcode UNION ALL FROM by_district UNION ALL FROM by_area UNION ALL FROM by_all)
WHERE n >= 5
"""
