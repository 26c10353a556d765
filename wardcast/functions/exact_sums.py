"""Exact floating-point sums that support retracting a value without losing precision.

Adding 1e300 to a double and then subtracting it wipes out the smaller terms. To avoid this, each
value is encoded as ``units * 2**scale``, and the integer ``units`` are summed exactly per ``scale``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    expr,
    floor,
    greatest,
    lit,
    log2,
    sort_array,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

UNSCALED_TYPE = DecimalType(38, 0)

# A double has 53 significant bits, and its smallest positive value is 2**-1074.
_SIGNIFICANT_BITS, _LEAST_SCALE = 53, -1074
# Values of similar magnitude share a scale. The step is small enough for units to fit in 64 bits.
_SCALE_STEP = 8


def to_fixed_point(value: Column) -> list[Column]:
    """Encode a finite value as ``scale`` and ``units`` columns. Null is treated as zero."""
    magnitude = zeroifnull(log2(F.abs(value)))
    steps = floor((floor(magnitude) - _SIGNIFICANT_BITS) / _SCALE_STEP)
    scale = greatest(steps * _SCALE_STEP, lit(_LEAST_SCALE)).cast("int")
    units = zeroifnull(value / F.pow(2.0, scale)).cast("long").cast(UNSCALED_TYPE)
    return [scale.alias("scale"), units.alias("units")]


def sum_fixed_point() -> Column:
    """Sum fixed-point rows into a double, smallest scale first. Expects one row per ``scale``."""
    terms = sort_array(collect_list(expr("struct(scale, double(units) AS n)")))
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x.n * F.pow(2.0, x.scale))
