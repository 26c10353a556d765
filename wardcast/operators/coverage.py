"""Scoring coverage: whether a stay was scored within the deadline after each message.

Joining messages directly to scores would be a many-to-many join. Instead, time is bucketed into
slots as long as the deadline, keeping only each stay's first and last score per slot. A message
only needs checking against the last score in its own slot and the first score in the next.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    floor,
    inline,
    lit,
    struct,
    unix_date,
)

from wardcast.operators.skew import prepare_lookup
from wardcast.schema import STAY_KEY

SCORE_DEADLINE = timedelta(days=2)
_SLOT_KEY = [*STAY_KEY, "slot"]


def score_times(scores: DataFrame) -> DataFrame:
    """Return the ``earliest`` and ``latest`` scoring time per stay and slot."""
    return scores.groupBy(*STAY_KEY, _slot("scored_at")).agg(
        F.min("scored_at").alias("earliest"), F.max("scored_at").alias("latest")
    )


def with_coverage(messages: DataFrame, scoring_times: DataFrame) -> DataFrame:
    """Add ``is_covered``. ``scoring_times`` may be a union of :func:`score_times` results."""
    current_slot = struct(
        "slot", "latest", lit(None).cast("timestamp_ntz").alias("next")
    )
    previous_slot = struct(
        (col("slot") - 1).alias("slot"),
        lit(None).cast("timestamp_ntz").alias("latest"),
        col("earliest").alias("next"),
    )
    slot_lookup = (
        scoring_times.select(*STAY_KEY, inline(array(current_slot, previous_slot)))
        .groupBy(_SLOT_KEY)
        .agg(F.max("latest").alias("latest"), F.min("next").alias("next"))
    )
    sent_at = col("sent_at")
    is_covered = (col("latest") >= sent_at) | (
        col("next") <= sent_at + lit(SCORE_DEADLINE)
    )
    slotted_messages = messages.select("*", _slot("sent_at"))
    return slotted_messages.join(prepare_lookup(slot_lookup), _SLOT_KEY, "left").select(
        *messages.columns, coalesce(is_covered, lit(False)).alias("is_covered")
    )


def slots_near(messages: DataFrame) -> list[int]:
    """Return the slots whose scores could cover any of ``messages``."""
    return _slots_with_neighbours(messages.select(_slot("sent_at")), also=1)


def messages_near(messages: DataFrame, scoring_times: DataFrame) -> DataFrame:
    """Filter ``messages`` to the slots that ``scoring_times`` could cover."""
    slots = _slots_with_neighbours(scoring_times, also=-1)
    start_date = date_from_unix_date(lit(min(slots, default=0) * SCORE_DEADLINE.days))
    is_recent = col("sent_at") >= start_date.cast("timestamp_ntz")
    return messages.filter(is_recent & _slot("sent_at").isin(slots))


def _slots_with_neighbours(df: DataFrame, also: int) -> list[int]:
    """Collect distinct slots and their neighbours at offset ``also``; bounded by the date range."""
    slots = {row.slot for row in df.select("slot").distinct().collect()}
    return sorted(slots | {slot + also for slot in slots})


def _slot(time_col: str) -> Column:
    return floor(unix_date(col(time_col).cast("date")) / SCORE_DEADLINE.days).alias(
        "slot"
    )
