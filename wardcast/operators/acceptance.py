"""Sequential conflict resolution for each patient's candidate stays.

Whether a candidate is accepted depends on which earlier ones were, which a window or join cannot
express. Most patients are resolved with Spark's ``aggregate``, which compares each candidate with
all accepted ones. The few patients with very many candidates (skewed keys) are resolved in Python
using a sorted index instead.
"""

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from wardcast.operators.overlaps import BLOCK_SIZE, with_blocks
from wardcast.schema import CANDIDATE_KEY, INT, columns

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_FOLD_CANDIDATES = 256

# Sentinel for a null last day. It sorts before every real day, so a range ending on it is empty
# and no range contains it.
_DAY_SENTINEL = -(2**31)
_PROPOSAL_COLUMNS = ["patient_id", "block", "stay_no", "first_day", "last_day"]


def accept_in_order(candidates: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Compute ``accepted`` and ``blocked_by`` for each patient's candidates in ``stay_no`` order.

    An accepted candidate blocks a later one that starts on the same day, or whose date range
    contains its admission or discharge date. Rejected candidates block nothing.

    For skewed patients, the accepted candidates (at most one per day) are precomputed and
    replicated to each of the patient's blocks, so that the blocks can be resolved in parallel.
    """
    proposals = with_blocks(
        candidates, block_size, min(MAX_FOLD_CANDIDATES, block_size)
    ).withColumns(
        {
            "first_day": unix_date("admission_date"),
            "last_day": coalesce(unix_date("discharge_date"), lit(_DAY_SENTINEL)),
        }
    )
    is_skewed = isnotnull("n_blocks")
    resolved = _resolve_by_fold(proposals.filter(~is_skewed)).union(
        _resolve_by_blocks(proposals.filter(is_skewed))
    )
    return resolved.select(
        *CANDIDATE_KEY, isnull("blocked_by").alias("accepted"), "blocked_by"
    )


def _resolve_by_fold(proposals: DataFrame) -> DataFrame:
    def find_conflicts(accepted: Column, candidate: Column) -> Column:
        def is_conflict(other: Column) -> Column:
            start = candidate.first_day
            end = candidate.last_day
            in_range = other.first_day.between(start, end) | other.last_day.between(
                start, end
            )
            return (other.stay_no < candidate.stay_no) & (
                (other.first_day == start) | in_range
            )

        return F.filter(accepted, is_conflict)

    def try_accept(accepted: Column, candidate: Column) -> Column:
        has_no_conflicts = size(find_conflicts(accepted, candidate)) == 0
        return when(has_no_conflicts, concat(accepted, array(candidate))).otherwise(
            accepted
        )

    def resolve_all(accepted: Column) -> Column:
        def resolve_candidate(candidate: Column) -> Column:
            return struct(
                candidate.stay_no, get(find_conflicts(accepted, candidate), 0).stay_no
            )

        return transform("queue", resolve_candidate)

    queue = sort_array(collect_list(struct("stay_no", "first_day", "last_day")))
    resolved = aggregate("queue", F.slice("queue", 1, 0), try_accept, resolve_all)
    return (
        proposals.groupBy("patient_id")
        .agg(queue.alias("queue"))
        .select("patient_id", inline(resolved).alias("stay_no", "blocked_by"))
    )


def _resolve_by_blocks(proposals: DataFrame) -> DataFrame:
    replicas = (
        _with_blocked_by(_prune_dominated(proposals).withColumn("block", lit(0)))
        .filter("blocked_by IS NULL")
        .withColumn("block", explode(sequence(lit(0), col("n_blocks") - 1)))
        .select(*_PROPOSAL_COLUMNS, lit(True).alias("is_replayed"))
    )
    originals = proposals.select(*_PROPOSAL_COLUMNS, lit(False).alias("is_replayed"))
    # An accepted candidate conflicts with its own replica, so ignore self-matches.
    blocked_by = nullif("blocked_by", "stay_no")
    return (
        _with_blocked_by(originals.union(replicas))
        .filter("NOT is_replayed")
        .select(*CANDIDATE_KEY, blocked_by)
    )


def _prune_dominated(proposals: DataFrame) -> DataFrame:
    """Drop dominated candidates, usually leaving only a few per patient and day.

    A candidate is dominated if it is at least as long as an earlier one with the same first day.
    It is always blocked, either by that candidate or by whatever blocked that candidate.
    """
    start_day_window = Window.partitionBy("patient_id", "first_day").orderBy("stay_no")
    return (
        proposals.groupBy("patient_id", "n_blocks", "first_day", "last_day")
        .agg(F.min("stay_no").alias("stay_no"))
        .withColumn("shortest_so_far", F.min("last_day").over(start_day_window))
        .filter("last_day = shortest_so_far")
    )


def _with_blocked_by(proposals: DataFrame) -> DataFrame:
    """Add ``blocked_by``, resolving each block independently."""
    partition_cols = ["patient_id", "block"]
    ordered = proposals.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "stay_no"
    )
    return ordered.mapInArrow(_resolve_batches, columns(ordered.schema, blocked_by=INT))


class _AcceptedDays:
    """Sorted index of the admission and discharge days of one patient's accepted candidates."""

    def __init__(self):
        self._days: list[int] = []
        self._stay_nos: list[int] = []
        self._admitted_on: dict[int, int] = {}

    def propose(self, stay_no: int, first_day: int, last_day: int) -> int | None:
        """Return the lowest ``stay_no`` that blocks the candidate, or accept it and return None."""
        index_range = slice(
            bisect_left(self._days, first_day), bisect_right(self._days, last_day)
        )
        conflicts = self._stay_nos[index_range]
        if first_day in self._admitted_on:
            conflicts.append(self._admitted_on[first_day])
        if conflicts:
            return min(conflicts)

        self._admitted_on[first_day] = stay_no
        for day in (first_day, last_day):
            index = bisect_left(self._days, day)
            self._days.insert(index, day)
            self._stay_nos.insert(index, stay_no)
        return None


def _resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_key, accepted = None, _AcceptedDays()
    for batch in batches:
        blocked_by = []
        values = (
            column.to_numpy().tolist()
            for column in batch.select(_PROPOSAL_COLUMNS).columns
        )
        for patient_id, block, stay_no, first_day, last_day in zip(
            *values, strict=True
        ):
            if (patient_id, block) != current_key:
                current_key = (patient_id, block)
                accepted = _AcceptedDays()
            blocked_by.append(accepted.propose(stay_no, first_day, last_day))
        yield batch.append_column("blocked_by", pa.array(blocked_by, pa.int32()))
