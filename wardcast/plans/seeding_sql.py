"""DuckDB reference query for the only seeding job that uses no randomness."""

HEALTH_BIAS = """
WITH parsed AS (
    SELECT patient_id, age, rtrim(postcode, ' ') AS home,
        regexp_extract(home, '^([A-Z]{2})([0-9]) ([0-9]{1,2})$', ['area', 'district', 'sector'])
            AS part
    FROM patients
)
SELECT patient_id, age, home AS postcode,
    if(part.area = 'BH', 10, 20) * TRY_CAST(part.district AS DOUBLE)
        / nullif(TRY_CAST(part.sector AS DOUBLE), 0) AS postcode_bias,
    (age + postcode_bias) / 200 AS health_bias
FROM parsed
"""
