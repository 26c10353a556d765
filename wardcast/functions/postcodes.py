"""Column expressions for parsing postcodes such as ``DT3 4`` and deriving health bias."""

from pyspark.sql import Column
from pyspark.sql.functions import substring, substring_index, try_divide, when

# Area letters, a district digit, a space and a sector from 1 to 99.
VALID_POSTCODE_PATTERN = r"\A[A-Z]{2}[0-9] (0?[1-9]|[1-9][0-9])\z"

# Area weights for the postcode bias, and the divisor that normalises age plus postcode bias.
HEALTHIER_AREA = "BH"
HEALTHIER_AREA_WEIGHT = 10.0
OTHER_AREA_WEIGHT = 20.0
HEALTH_BIAS_SCALE = 200.0


def area(postcode: Column) -> Column:
    """Extract the postcode area, e.g. ``DT`` from ``DT3 4``."""
    return substring(postcode, 1, 2)


def district(postcode: Column) -> Column:
    """Extract the postcode district, e.g. ``DT3`` from ``DT3 4``."""
    return substring(postcode, 1, 3)


def places(postcode: Column) -> dict[str, Column]:
    """Return the code at each geographic level, finest first. The ``all`` code is empty."""
    parent_levels = {"district": district(postcode), "area": area(postcode)}
    return {"postcode": postcode, **parent_levels, "all": substring(postcode, 1, 0)}


def postcode_bias(postcode: Column) -> Column:
    """Return area weight * district number / sector number, or null for a malformed postcode."""
    is_healthier = area(postcode) == HEALTHIER_AREA
    weight = when(is_healthier, HEALTHIER_AREA_WEIGHT).otherwise(OTHER_AREA_WEIGHT)
    district_number = substring(postcode, 3, 1).try_cast("int")
    sector_number = substring_index(postcode, " ", -1).try_cast("int")
    bias = try_divide(weight * district_number, sector_number)
    return when(postcode.rlike(VALID_POSTCODE_PATTERN), bias)


def health_bias(age: Column, postcode_bias_col: Column) -> Column:
    """Return the normalised sum of age and postcode bias, from about 0 (healthiest) to about 1."""
    return (age + postcode_bias_col) / HEALTH_BIAS_SCALE
