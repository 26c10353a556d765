"""Row-level column expressions over a stay's dates and flags."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, greatest, lit

from wardcast.schema import FLAGS

# Zero-based index of the admission month, counted from January of year 0.
MONTH_INDEX_SQL = "year(admission_date) * 12 + month(admission_date) - 1"


def is_open() -> Column:
    """Check whether the patient is still in hospital."""
    return col("discharge_date").isNull()


def is_discharged() -> Column:
    return col("discharge_date").isNotNull()


def has_flag() -> Column:
    """Check whether any flag is set. Planned stays with no conditions do not affect other stays' features."""
    return expr(" OR ".join(FLAGS))


def has_reversed_dates() -> Column:
    """Check whether discharge precedes admission. Returns false, not null, for an open stay."""
    return is_discharged() & (col("discharge_date") < col("admission_date"))


def open_end_sentinel() -> Column:
    """Return the sentinel end date for open stays, which sorts after even a discharge in year 9999."""
    return lit("99999-12-31").cast("date")


def last_covered_day() -> Column:
    """Return the last day the stay covers, or the admission date if its dates are reversed."""
    return greatest("admission_date", coalesce("discharge_date", open_end_sentinel()))
