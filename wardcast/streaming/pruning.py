"""Partition pruning and predicate pushdown, so a micro-batch reads only the data it needs."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from wardcast.functions.stays import MONTH_INDEX_SQL
from wardcast.operators.skew import broadcast_or_merge
from wardcast.policy import READMISSION_DAYS
from wardcast.sources.table import Table

# Maximum number of calendar months between an admission and a readmission.
READMISSION_MONTHS = math.ceil(READMISSION_DAYS / 28)
# Above this many patient ID ranges, evaluating the predicates per row costs more than it saves.
MAX_PATIENT_RANGES = 16


class StayRangeFilter:
    """Selects the same patient's stays within a range of calendar months around each anchor stay.

    Each run of consecutive months becomes a literal predicate on date and patient ID, which lets
    Parquet skip files and pages. A back-dated stay therefore widens the scan only for its own
    patient. The driver collects one row per month, and the join uses one row per patient and month
    in ``anchors``, regardless of how wide the range is.
    """

    def __init__(
        self, anchors: DataFrame, months_before: int = 0, months_after: int = 0
    ):
        patient_months = (
            anchors.selectExpr("patient_id AS anchor", f"{MONTH_INDEX_SQL} AS month")
            .dropna()
            .distinct()
        )
        month_stats = (
            patient_months.groupBy("month")
            .agg(F.min("anchor"), F.max("anchor"), count("*"))
            .collect()
        )
        id_range_by_month = {}
        for month, min_id, max_id, _ in month_stats:
            for scan_month in range(month - months_before, month + months_after + 1):
                id_bounds = (min_id, max_id, *id_range_by_month.get(scan_month, ()))
                id_range_by_month[scan_month] = min(id_bounds), max(id_bounds)
        self._months = sorted(id_range_by_month)

        use_id_ranges = len(set(id_range_by_month.values())) <= MAX_PATIENT_RANGES
        month_runs = defaultdict(list)
        for index, month in enumerate(self._months):
            month_runs[
                month - index, id_range_by_month[month] if use_id_ranges else None
            ].append(month)
        self._ranges = _balanced_or(
            [
                _range_predicate(months, id_range)
                for (_, id_range), months in month_runs.items()
            ]
        )
        self._anchors = broadcast_or_merge(
            patient_months, sum(n for *_, n in month_stats)
        )
        month_bounds_sql = f"month - {months_before:d} AND month + {months_after:d}"
        self._is_wanted = expr(
            f"patient_id = anchor AND {MONTH_INDEX_SQL} BETWEEN {month_bounds_sql}"
        )

    def within(self, stays: DataFrame | Table) -> DataFrame:
        """Return the ``stays`` that are in range.

        A table must be partitioned by admission month. Other months are pruned before file listing.
        """
        if isinstance(stays, Table):
            month = explode(lit(self._months).cast("array<int>")).alias("month")
            month_start_sql = (
                "make_date(floor(month / 12), pmod(month, 12) + 1, 1) AS admission_date"
            )
            month_starts = (
                stays.folder.spark.range(1).select(month).selectExpr(month_start_sql)
            )
            stays = stays.read(stays.locate(month_starts)[0])
        return stays.filter(self._ranges).join(
            self._anchors, self._is_wanted, "left_semi"
        )


def _range_predicate(months: Sequence[int], id_range: tuple[int, int] | None) -> Column:
    bounds = (divmod(month, 12) for month in (months[0], months[-1] + 1))
    start, end = (f"make_date({year}, {month + 1}, 1)" for year, month in bounds)
    in_date_range = expr(f"admission_date >= {start} AND admission_date < {end}")
    return (
        in_date_range & col("patient_id").between(*id_range)
        if id_range
        else in_date_range
    )


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree, since a long chain would overflow the planner's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
