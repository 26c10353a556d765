"""Window expressions over a patient's stays, ordered by admission date.

All expressions share the same partitioning and ordering, so any number of them in a ``select`` costs
one shuffle and one sort. The table's key allows one stay per patient per day, which bounds skew: even
a placeholder id shared by all unidentified patients has at most one row per calendar day.

Every frame starts at the patient's first stay. Spark evaluates such frames incrementally, whereas it
recomputes a sliding frame for each row, which is quadratic for patients with many stays.

Evaluate these over all stays and filter afterwards, because unreported stays still count as history.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import count, expr, row_number

from wardcast.policy import (
    CONDITION_HISTORY_MONTHS,
    EMERGENCY_COUNT_MONTHS,
    READMISSION_DAYS,
    RECENT_EMERGENCY_DAYS,
)

# The rules are SQL strings so that views can reuse them, and because WindowSpec has no date range frames.
_TIMELINE_WINDOW_SQL = "PARTITION BY patient_id ORDER BY admission_date"
_NEXT_EMERGENCY_SQL = f"lead(if(is_emergency, admission_date, NULL)) IGNORE NULLS OVER ({_TIMELINE_WINDOW_SQL})"


def timeline_window() -> WindowSpec:
    return Window.partitionBy("patient_id").orderBy("admission_date")


def prior_stays_window() -> WindowSpec:
    return timeline_window().rowsBetween(Window.unboundedPreceding, -1)


def recent_emergency_sql(days: int = RECENT_EMERGENCY_DAYS) -> str:
    """Return SQL that is 1 if the patient had an emergency admission 1 to ``days`` days earlier, else 0."""
    return _flagged_since_sql("is_emergency", f"date_sub(admission_date, {days:d})")


def condition_history_sql(
    condition: str, months: int = CONDITION_HISTORY_MONTHS
) -> str:
    """Return SQL that is 1 if a prior stay within ``months`` calendar months has the condition, else 0."""
    return _flagged_since_sql(condition, _months_ago_sql(months))


def emergency_count_sql(months: int = EMERGENCY_COUNT_MONTHS) -> str:
    """Return SQL counting prior emergency admissions within ``months`` calendar months, inclusive."""
    cutoff_window = _preceding_window_sql(f"INTERVAL {months:d} MONTHS")
    prior_count = f"count_if(is_emergency) {_preceding_window_sql('1')}"
    count_through_cutoff = f"count_if(is_emergency) {cutoff_window}"
    count_on_cutoff = f"int({_last_flagged_date_sql('is_emergency')} {cutoff_window} <=> {_months_ago_sql(months)})"
    return f"int({prior_count} - {count_through_cutoff} + {count_on_cutoff})"


def readmitted_sql(days: int = READMISSION_DAYS) -> str:
    """Return SQL that is 1 if an emergency admission follows within ``days`` days, else 0.

    Days are counted from admission, not discharge, so a quick return after a long stay does not count.
    """
    return f"if(datediff({_NEXT_EMERGENCY_SQL}, admission_date) <= {days:d}, 1, 0)"


def readmitted(days: int = READMISSION_DAYS) -> Column:
    return expr(readmitted_sql(days))


def next_emergency_date() -> Column:
    """Return the date of the patient's next emergency admission, or null if there is none."""
    return expr(_NEXT_EMERGENCY_SQL)


def later_stay_count() -> Column:
    full_window = timeline_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (count("*").over(full_window) - row_number().over(timeline_window())).cast(
        "int"
    )


def _flagged_since_sql(flag: str, cutoff: str) -> str:
    return f"if({_last_flagged_date_sql(flag)} {_preceding_window_sql('1')} >= {cutoff}, 1, 0)"


def _last_flagged_date_sql(flag: str) -> str:
    return f"max(if(`{flag}`, admission_date, NULL))"


def _preceding_window_sql(offset: str) -> str:
    return f"OVER ({_TIMELINE_WINDOW_SQL} RANGE BETWEEN UNBOUNDED PRECEDING AND {offset} PRECEDING)"


def _months_ago_sql(months: int) -> str:
    return f"add_months(admission_date, -{months:d})"
