"""Stay version history (SCD Type 2) and point-in-time patient history features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lit, row_number, struct, when

from wardcast.functions.stays import has_flag
from wardcast.operators.feed import SENDING_ORDER, valid_messages
from wardcast.operators.history import LOOK_BACK_MONTHS
from wardcast.operators.numbering import with_sequence
from wardcast.operators.skew import (
    prepare_lookup,
    first_per_key,
    with_keys_in,
    without_keys_in,
)
from wardcast.operators.stays import filter_by_patients, open_stays
from wardcast.policy import (
    CONDITION_HISTORY_MONTHS,
    EMERGENCY_COUNT_MONTHS,
    RECENT_EMERGENCY_DAYS,
)
from wardcast.schema import CONDITIONS, HISTORY_FEATURES, STAY, STAY_KEY, STAY_VERSIONS
from wardcast.scratch import materialise

MOST_IN_WINDOW = 100_000


def initial_versions(stored: DataFrame) -> DataFrame:
    """Return each stored stay as version 1."""
    return stored.withColumn("version_no", lit(1)).to(STAY_VERSIONS)


def stay_versions(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Build one version per state change of each stay, starting from its stored state.

    A version is valid from its own message (``valid_from``, ``message_id``) until the next
    version's (``valid_to``, ``next_message_id``). The number of messages per stay is unbounded, so
    skewed keys too large for one window partition are detected first and processed separately.
    """
    updates = valid_messages(messages).select(*SENDING_ORDER, *STAY.names)
    states = updates.unionByName(stored.select(STAY.names), allowMissingColumns=True)
    skewed_keys = materialise(
        updates.groupBy(STAY_KEY).count().filter(col("count") > MOST_IN_WINDOW)
    )
    if not (n_skewed := skewed_keys.count()):
        return _versions_by_window(states)
    unskewed_versions = _versions_by_window(
        without_keys_in(states, skewed_keys, STAY_KEY, n_skewed)
    )
    skewed_states = with_keys_in(states, skewed_keys, STAY_KEY, n_skewed).distinct()
    return unskewed_versions.unionByName(_versions_by_numbering(skewed_states))


def _versions_by_window(states: DataFrame) -> DataFrame:
    state = struct(*STAY.names)
    window = Window.partitionBy(STAY_KEY).orderBy(SENDING_ORDER)
    is_change = ~state.eqNullSafe(lag(state).over(window))
    return (
        states.withColumn("is_change", is_change)
        .filter("is_change")
        .select(
            *STAY.names,
            row_number().over(window).alias("version_no"),
            "message_id",
            col("sent_at").alias("valid_from"),
            lead("sent_at").over(window).alias("valid_to"),
            lead("message_id").over(window).alias("next_message_id"),
        )
    )


def _versions_by_numbering(states: DataFrame) -> DataFrame:
    """Build versions by self-joining on a global row number, so a stay can span many tasks."""
    numbered = with_sequence(states, [*STAY_KEY, *SENDING_ORDER], "step")
    state = struct(*STAY.names)
    key = struct(*STAY_KEY)
    previous_states = numbered.select(
        (col("step") + 1).alias("step"), state.alias("before")
    )
    changes = numbered.join(previous_states, "step", "left").filter(
        ~state.eqNullSafe(col("before"))
    )

    versions = with_sequence(changes.drop("before"), ["step"], "place")
    first_positions = versions.groupBy(STAY_KEY).agg(
        F.min("place").alias("first_place")
    )
    next_versions = versions.select(
        (col("place") - 1).alias("place"),
        struct(key.alias("key"), *SENDING_ORDER).alias("next"),
    )
    successor = when(col("next.key") == key, col("next"))
    return (
        versions.join(next_versions, "place", "left")
        .join(prepare_lookup(first_positions), STAY_KEY)
        .select(
            *STAY.names,
            (col("place") - col("first_place") + 1).cast("int").alias("version_no"),
            "message_id",
            col("sent_at").alias("valid_from"),
            successor.sent_at.alias("valid_to"),
            successor.message_id.alias("next_message_id"),
        )
    )


def late_history_audit(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each stay's history features as of the message that first reported it open.

    ``changed_features`` lists the features that differ once all messages are applied. A stay joins
    to at most two versions (point-in-time and final) per day of its lookback window.
    """
    open_messages = open_stays(valid_messages(messages)).select(
        *STAY_KEY, "message_id", "sent_at"
    )
    subjects = first_per_key(open_messages, STAY_KEY, SENDING_ORDER)
    versions = stay_versions(
        filter_by_patients(stored.filter(has_flag()), open_messages), messages
    )
    past_versions = versions.filter(has_flag()).select(struct("*").alias("past"))

    is_valid_as_of = f"""(past.valid_from IS NULL OR {_as_of_condition_sql("valid_from", "message_id")})
        AND (past.valid_to IS NULL OR NOT {_as_of_condition_sql("valid_to", "next_message_id")})"""
    is_final = "past.valid_to IS NULL"
    join_condition = f"""past.patient_id = patient_id AND ({is_valid_as_of} OR {is_final})
        AND past.admission_date BETWEEN {_lookback_start_sql(LOOK_BACK_MONTHS)} AND admission_date - 1"""
    diff_exprs = (
        f"if(known.{name} <> final.{name}, '{name}', NULL)" for name in HISTORY_FEATURES
    )
    changed_features_expr = (
        f"concat_ws(',', {', '.join(diff_exprs)}) AS changed_features"
    )
    histories = (
        past_versions.join(prepare_lookup(subjects), expr(join_condition))
        .groupBy(STAY_KEY)
        .agg(
            expr(f"{_history_features_sql(is_valid_as_of)} AS known"),
            expr(f"{_history_features_sql(is_final)} AS final"),
        )
        .selectExpr(*STAY_KEY, "known.*", changed_features_expr)
    )
    return subjects.join(histories, STAY_KEY, "left").fillna(0).fillna("")


def _as_of_condition_sql(timestamp_col: str, message_id: str) -> str:
    return f"(past.{timestamp_col} < sent_at OR past.{timestamp_col} = sent_at AND past.{message_id} <= message_id)"


def _lookback_start_sql(months: int) -> str:
    return f"add_months(admission_date, -{months})"


def _history_features_sql(counts: str) -> str:
    """Build the history feature aggregate over ``past`` versions matching predicate ``counts``."""

    def count_flagged_sql(flag: str, since: str) -> str:
        return f"count_if({counts} AND past.{flag} AND past.admission_date >= {since})"

    feature_exprs = [
        f"{count_flagged_sql('is_emergency', f'admission_date - {RECENT_EMERGENCY_DAYS}')} > 0",
        count_flagged_sql("is_emergency", _lookback_start_sql(EMERGENCY_COUNT_MONTHS)),
        *(
            f"{count_flagged_sql(name, _lookback_start_sql(CONDITION_HISTORY_MONTHS))} > 0"
            for name in CONDITIONS
        ),
    ]
    fields = (
        f"int({sql}) AS {name}"
        for name, sql in zip(HISTORY_FEATURES, feature_exprs, strict=True)
    )
    return f"struct({', '.join(fields)})"
