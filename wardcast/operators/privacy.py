"""De-identification of stays for external analysts: keyed pseudonyms and postcode generalisation.

Year, age band and location are the quasi-identifiers. Each released combination covers a minimum
number of distinct patients (k-anonymity; Sweeney, 2002). Locations are generalised only for the
stays that need it.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    expr,
    isnull,
    lit,
    sha2,
    unhex,
    when,
    year,
)

from wardcast.functions.postcodes import places
from wardcast.operators.cohorts import discharged_examples
from wardcast.operators.skew import prepare_lookup, top_per_group
from wardcast.operators.stays import discharged_stays
from wardcast.scratch import materialise

OLDEST_AGE_BAND = 90

_COHORT_KEY = ["admission_year", "age_band"]
_QUASI_IDENTIFIERS = [*_COHORT_KEY, "postcode"]
# The block length of SHA-256, and the inner and outer pads of HMAC (RFC 2104).
_BLOCK_BYTES, _PADS = 64, (0x36, 0x5C)


class DisclosureError(ValueError):
    """Raised when a release contains groups with too few patients."""


def pseudonym(secret: str) -> Column:
    """Return the HMAC-SHA256 of the decimal ``patient_id``. Brute-forcing ids needs the secret."""
    if not secret:
        raise ValueError("The secret must not be empty.")
    key = secret.encode()
    key = hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    inner_key, outer_key = (
        lit(bytes(b ^ pad for b in key.ljust(_BLOCK_BYTES, b"\0"))) for pad in _PADS
    )
    message = col("patient_id").cast("string").cast("binary")
    return sha2(concat(outer_key, unhex(sha2(concat(inner_key, message), 256))), 256)


def generalise_postcodes(stays: DataFrame, min_patients: int) -> DataFrame:
    """Return discharged stays' predictors and labels with year, age band and generalised location.

    At each geographic level, the unassigned stays are grouped, and groups with at least
    ``min_patients`` patients are assigned that level. ``geo_level`` is null for stays whose group
    is too small even at the hospital-wide level.
    """
    patients = (
        _with_year_and_age_band(discharged_stays(stays))
        .select(*_QUASI_IDENTIFIERS, "patient_id")
        .distinct()
    )
    # Keeping min_patients per cell is enough to test the threshold; smaller cells are kept in full.
    cells = materialise(
        top_per_group(patients, _QUASI_IDENTIFIERS, ["patient_id"], min_patients).drop(
            "rank"
        )
    )
    cells = cells.selectExpr(
        "*", "string(NULL) AS geo_level", "string(NULL) AS geo_code"
    )
    for level, code in places(col("postcode")).items():
        coded_cells = cells.withColumn("code", code)
        group_cols = [*_COHORT_KEY, "code"]
        n_patients = count_distinct("patient_id").alias("n_patients")
        group_sizes = (
            coded_cells.filter("geo_level IS NULL").groupBy(group_cols).agg(n_patients)
        )
        should_assign = isnull("geo_level") & (col("n_patients") >= min_patients)
        geo_values = {"geo_level": lit(level), "geo_code": col("code")}
        updates = {
            name: when(should_assign, value).otherwise(col(name))
            for name, value in geo_values.items()
        }
        joined = coded_cells.join(materialise(group_sizes), group_cols, "left")
        cells = materialise(joined.withColumns(updates).select(cells.columns))
    geo_lookup = prepare_lookup(cells.drop("patient_id").distinct())
    return _with_year_and_age_band(discharged_examples(stays)).join(
        geo_lookup, _QUASI_IDENTIFIERS
    )


def require_k_anonymity(release: DataFrame, min_patients: int) -> None:
    """Raise :class:`DisclosureError` if a group has under ``min_patients`` distinct pseudonyms."""
    groups = release.groupBy(*_COHORT_KEY, "geo_level", "geo_code")
    group_sizes = groups.agg(count_distinct("pseudonym").alias("n_patients"))
    if n_small_groups := group_sizes.filter(col("n_patients") < min_patients).count():
        raise DisclosureError(
            f"{n_small_groups} groups have fewer than {min_patients} patients."
        )


def _with_year_and_age_band(stays: DataFrame) -> DataFrame:
    age_band = expr(f"int(least(greatest(age, 0), {OLDEST_AGE_BAND}) DIV 10 * 10)")
    return stays.withColumns(
        {"admission_year": year("admission_date"), "age_band": age_band}
    )
