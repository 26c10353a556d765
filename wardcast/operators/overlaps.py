"""Interval overlap checks between proposed stays (*candidates*) and stored stays.

A sweep line avoids pairwise comparisons. Each overlap count is the difference between two running
counts over the patient's timeline, taken at the candidate's start and end dates.

Stored stays per patient are bounded by the date range, but candidates are unbounded. To handle
skew, candidates are salted into blocks based on their count, and the timeline is replicated to
each block.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count_if,
    date_add,
    inline,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardcast.functions.stays import has_reversed_dates, is_discharged, last_covered_day
from wardcast.operators.skew import prepare_lookup, without_keys_in
from wardcast.operators.stays import open_stays
from wardcast.schema import CANDIDATE_KEY

BLOCK_SIZE = 20_000
_PARTITION_KEY = ["patient_id", "block"]

# Inclusive (start, end) date interval.
Span = tuple[Column, Column]


def without_open_stay(candidates: DataFrame, stays: DataFrame) -> DataFrame:
    """Return the candidates whose patient has no open stay."""
    return without_keys_in(candidates, open_stays(stays), ["patient_id"])


def overlapping_stays(
    candidates: DataFrame,
    stays: DataFrame,
    rule: str = "endpoints",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the candidates that overlap a stored stay for the same patient.

    The ``endpoints`` rule matches if a stored admission or discharge date falls within the
    candidate's date range. It misses candidates contained in a stored stay and overlaps involving
    an open end. The ``full`` rule matches on any shared day.
    """
    if rule == "full":
        spans = [_covered_days()]
    elif rule == "endpoints":
        spans = [
            (col(name), col(name)) for name in ("admission_date", "discharge_date")
        ]
        candidates = candidates.filter(is_discharged() & ~has_reversed_dates())
    else:
        raise ValueError(f"The rule must be 'endpoints' or 'full', not {rule!r}.")
    overlap_counts = _with_overlap_counts(candidates, stays, spans, block_size)
    return overlap_counts.filter(col("n_overlaps") > 0).select(candidates.columns)


def screen_stays(
    candidates: DataFrame, stays: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each candidate's count of overlapping stored stays and its validation ``verdict``."""
    verdict = (
        when(has_reversed_dates(), "bad_dates")
        .when(col("shares_start"), "duplicate_key")
        .when(col("n_overlaps") > 0, "overlap")
        .otherwise("accepted")
    )
    overlap_counts = _with_overlap_counts(
        candidates, stays, [_covered_days()], block_size
    )
    return overlap_counts.select(*CANDIDATE_KEY, "n_overlaps", verdict.alias("verdict"))


def with_blocks(candidates: DataFrame, block_size: int, few: int) -> DataFrame:
    """Add the salt ``block`` and ``n_blocks`` (0 and null for patients with up to ``few`` rows)."""
    n_blocks = ceil(col("count") / block_size).alias("n_blocks")
    counts = candidates.groupBy("patient_id").count()
    skewed_keys = counts.filter(col("count") > few).select("patient_id", n_blocks)
    skewed_keys = prepare_lookup(skewed_keys, candidates.count() / few)
    salt = zeroifnull(pmod(xxhash64("stay_no"), "n_blocks"))
    return candidates.join(skewed_keys, "patient_id", "left").withColumn("block", salt)


def _covered_days() -> Span:
    return col("admission_date"), last_covered_day()


def _with_overlap_counts(
    candidates: DataFrame, stays: DataFrame, spans: list[Span], block_size: int
) -> DataFrame:
    """Add ``n_overlaps`` and ``shares_start``, computed against each stored stay's ``spans``.

    A span overlaps a candidate if it starts on or before the candidate's end date and does not end
    before the candidate's start date.
    """
    salted = with_blocks(candidates, block_size, block_size).drop("n_blocks")
    probes = salted.select(
        "*", posexplode(array(*_covered_days())).alias("side", "day")
    )
    block_ranges = probes.groupBy(_PARTITION_KEY).agg(
        F.min("day").alias("since"), F.max("day").alias("until")
    )
    events = _span_events(
        stays, spans, prepare_lookup(block_ranges, candidates.count())
    )

    window = Window.partitionBy(_PARTITION_KEY).orderBy("day")
    is_start = col("begins")
    is_start_probe = col("side") == 0
    n_started = count_if(is_start).over(window)
    n_ended = count_if(~is_start).over(window)
    latest_start = F.max(when(is_start, col("day"))).over(window)
    probe_cols = {
        "signed_count": when(is_start_probe, -n_ended).otherwise(n_started),
        "on_beginning": is_start_probe & latest_start.eqNullSafe(col("day")),
    }
    return (
        probes.unionByName(events, allowMissingColumns=True)
        .withColumns(probe_cols)
        .filter(is_start.isNull())
        .groupBy(salted.columns)
        .agg(
            F.sum("signed_count").alias("n_overlaps"),
            bool_or("on_beginning").alias("shares_start"),
        )
    )


def _span_events(
    stays: DataFrame, spans: list[Span], block_ranges: DataFrame
) -> DataFrame:
    """Emit start and exclusive end events for the spans that intersect each block's date range."""
    bounds = array(
        *(struct(start.alias("first"), end.alias("last")) for start, end in spans)
    )
    endpoints = posexplode(array("first", date_add("last", 1))).alias("edge", "day")
    return (
        stays.join(block_ranges, "patient_id")
        .select(*block_ranges.columns, inline(bounds))
        .filter("last >= since AND first <= until")
        .select(*_PARTITION_KEY, endpoints)
        .select(*_PARTITION_KEY, "day", (col("edge") == 0).alias("begins"))
    )
