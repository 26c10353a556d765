"""Ward message feed. Each message is a full stay record and may be late, duplicated or invalid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lag,
    lit,
    struct,
    when,
)

from wardcast.functions.stays import is_open
from wardcast.functions.timeline import timeline_window
from wardcast.operators.constraints import DUPLICATE_KEY, STAY_CONSTRAINTS, STORED_KEY
from wardcast.operators.skew import first_per_key, last_per_key, with_exists_flag
from wardcast.policy import READMISSION_DAYS
from wardcast.schema import ADMISSION_FEED, ADMISSIONS, STAY, STAY_KEY

SENDING_ORDER = ["sent_at", "message_id"]


def with_checksum(messages: DataFrame) -> DataFrame:
    """Add ``checksum``, a hash of all message fields, since IDs are unique only within a feed."""
    hash_args = ", ".join(f"{name}, isnull({name})" for name in ADMISSION_FEED.names)
    return messages.withColumn("checksum", expr(f"xxhash64({hash_args})"))


def valid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that pass the row-level stay constraints. Supports streaming input."""
    return messages.filter(STAY_CONSTRAINTS.is_met())


def with_rejection_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first row-level stay constraint violated, or null if the row is valid."""
    return df.withColumn("reason", STAY_CONSTRAINTS.refusal_reason())


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Return deduplicated invalid messages with their ``checksum`` and rejection ``reason``."""
    return with_rejection_reason(
        with_checksum(messages.filter(~STAY_CONSTRAINTS.is_met()).distinct())
    )


def latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest valid message per stay by send time. Supports streaming input."""
    return last_per_key(valid_messages(messages), STAY_KEY, SENDING_ORDER)


def fingerprint(messages: DataFrame) -> str:
    """Compute a short, order-independent fingerprint of the feed's contents."""
    checksum_sum = F.sum(col("checksum").cast("decimal(38)"))
    n_messages, total = with_checksum(messages).agg(count("*"), checksum_sum).first()
    return f"{n_messages}.{int(total or 0) % 2**64:016x}"


def apply_messages(stays: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, the latest message per stay, into ``stays`` and drop ``risk``."""
    unmatched_stays = stays.join(updates, STAY_KEY, "left_anti")
    return unmatched_stays.select(STAY.names).unionByName(updates.select(STAY.names))


def changed_stays(matched_stays: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows inserted or updated by the latest messages, tagged with ``merge_action``.

    ``matched_stays`` holds the stored stays whose keys are in ``updates``; their ``risk`` is
    preserved. No-op updates are dropped. ``was_open`` is the previous state, or null for inserts.
    """
    payload = struct(*(name for name in STAY.names if name not in STAY_KEY))
    was_open = is_open().alias("was_open")
    before = matched_stays.select(*STAY_KEY, "risk", payload.alias("before"), was_open)
    merge_action = when(col("before").isNull(), "inserted").otherwise("updated")
    return (
        updates.join(before, STAY_KEY, "left")
        .filter(~col("before").eqNullSafe(payload))
        .select(*ADMISSIONS.names, merge_action.alias("merge_action"), "was_open")
    )


def validate_inserts(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Validate each distinct message as an insert, adding a rejection ``reason`` or null.

    Only the first valid message per stay is accepted, and only if its key is not in ``stored``.
    """
    first = first_per_key(
        valid_messages(messages).select(*STAY_KEY, *SENDING_ORDER),
        STAY_KEY,
        SENDING_ORDER,
    )
    key_status = with_exists_flag(first, stored, STAY_KEY, "is_stored").select(
        "message_id", "is_stored"
    )
    is_stored = col("is_stored")
    key_reason = when(is_stored.isNull(), DUPLICATE_KEY).when(is_stored, STORED_KEY)
    return (
        with_rejection_reason(with_checksum(messages.distinct()))
        .join(key_status, "message_id", "left")
        .withColumn("reason", coalesce("reason", key_reason))
        .drop("is_stored")
    )


def readmission_alerts(
    stored: DataFrame, updates: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return emergencies not yet in ``stored`` that follow any admission within ``days`` days."""
    admissions = stored.select(*STAY_KEY, lit(False).alias("is_new_emergency")).union(
        updates.select(*STAY_KEY, "is_emergency")
    )
    return (
        admissions.repartition("patient_id")
        .groupBy(STAY_KEY)
        .agg(bool_and("is_new_emergency").alias("is_new_emergency"))
        .withColumn(
            "previous_admission_date", lag("admission_date").over(timeline_window())
        )
        .withColumn(
            "days_between", datediff("admission_date", "previous_admission_date")
        )
        .filter(col("is_new_emergency") & (col("days_between") <= days))
        .drop("is_new_emergency")
    )
