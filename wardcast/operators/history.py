"""Point-in-time features: what was known about a patient before the day of each admission."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, lit, struct

from wardcast.functions import timeline
from wardcast.functions.stays import has_flag, is_open
from wardcast.operators.skew import broadcast_if_small, prefilter_for_join
from wardcast.operators.stays import open_stays
from wardcast.policy import (
    CONDITION_HISTORY_MONTHS,
    EMERGENCY_COUNT_MONTHS,
    RECENT_EMERGENCY_DAYS,
)
from wardcast.schema import (
    CONDITION_FEATURES,
    CONDITIONS,
    FEATURES,
    FLAGS,
    HISTORY_FEATURES,
    LABEL,
    STAY_KEY,
)

LOOK_BACK_MONTHS = max(CONDITION_HISTORY_MONTHS, EMERGENCY_COUNT_MONTHS)

HISTORY_SQL = {
    "emergency_30d": timeline.recent_emergency_sql(),
    "emergencies_12m": timeline.emergency_count_sql(),
    **dict(
        zip(
            CONDITION_FEATURES,
            map(timeline.condition_history_sql, CONDITIONS),
            strict=True,
        )
    ),
}


def with_recent_emergency(
    stays: DataFrame, days: int = RECENT_EMERGENCY_DAYS
) -> DataFrame:
    """Add ``emergency_<days>d``: 1 after an emergency admission in the last ``days`` days."""
    return stays.withColumn(
        f"emergency_{days}d", expr(timeline.recent_emergency_sql(days))
    )


def with_emergency_count(
    stays: DataFrame, months: int = EMERGENCY_COUNT_MONTHS
) -> DataFrame:
    """Add ``emergencies_<months>m``: the emergency admissions of the last ``months`` months."""
    return stays.withColumn(
        f"emergencies_{months}m", expr(timeline.emergency_count_sql(months))
    )


def with_condition_history(
    stays: DataFrame, months: int = CONDITION_HISTORY_MONTHS
) -> DataFrame:
    """Add ``history_<condition>`` for each condition. A stay's own flags do not count."""
    rules = (
        expr(timeline.condition_history_sql(condition, months))
        for condition in CONDITIONS
    )
    return stays.withColumns(dict(zip(CONDITION_FEATURES, rules, strict=True)))


def history_columns() -> dict[str, Column]:
    """The model's thirteen history features by name, to be computed in one window pass."""
    return {name: expr(sql) for name, sql in HISTORY_SQL.items()}


def stay_features(stays: DataFrame) -> DataFrame:
    """The key and predictors of every stay."""
    return stays.withColumns(history_columns()).select(FEATURES.names)


def with_history_and_label(stays: DataFrame) -> DataFrame:
    """Add the history features and the readmission label to every stay."""
    return stays.withColumns({**history_columns(), LABEL: timeline.readmitted()})


def subject_features(stays: DataFrame, n_open: float = math.inf) -> DataFrame:
    """The key and predictors of every open stay: the rows that the model scores.

    This runs nothing in advance. Told the number of open stays, it shuffles far fewer others.
    """
    relevant = _filter_relevant_stays(
        open_stays(stays), stays.filter(is_open() | has_flag()), n_open
    )
    return open_stays(relevant.withColumns(history_columns())).select(FEATURES.names)


def with_history_from(rows: DataFrame, stays: DataFrame) -> DataFrame:
    """Add history features to ``rows``, taking the history from ``stays`` alone.

    The rows need not be stored stays and may repeat a key any number of times: only the distinct
    keys are placed on the timeline.
    """
    asked = rows.select(STAY_KEY).distinct()
    flagged = stays.filter(has_flag()).select(*STAY_KEY, *FLAGS)
    known = _filter_relevant_stays(asked, flagged, asked.count())
    answers = (
        known.unionByName(
            asked.withColumn("is_asked", lit(True)), allowMissingColumns=True
        )
        .withColumns(history_columns())
        .filter("is_asked")
        .select(*STAY_KEY, *HISTORY_FEATURES)
    )
    return rows.join(answers, STAY_KEY)


def changed_features(stored: DataFrame, stays: DataFrame) -> DataFrame:
    """The history features and labels of ``stays`` that ``stored`` lacks or has differently.

    ``stays`` must hold the whole history of each patient that it mentions.
    """
    values = [*HISTORY_FEATURES, LABEL]
    before = stored.select(*STAY_KEY, struct(*values).alias("before"))
    return (
        with_history_and_label(stays)
        .join(before, STAY_KEY, "left")
        .filter(~col("before").eqNullSafe(struct(*values)))
        .select(*STAY_KEY, col("before").isNull().alias("is_new"), *values)
    )


def _filter_relevant_stays(
    anchors: DataFrame, stays: DataFrame, n_anchors: float
) -> DataFrame:
    """The ``stays`` that can shape the features of ``anchors``, whose count picks the join."""
    look_backs = anchors.groupBy(col("patient_id").alias("anchor")).agg(
        add_months(F.min("admission_date"), -LOOK_BACK_MONTHS).alias("first_day"),
        F.max("admission_date").alias("last_day"),
    )
    in_span = expr(
        "patient_id = anchor AND admission_date BETWEEN first_day AND last_day"
    )
    possible = prefilter_for_join(stays, anchors, ["patient_id"], n_anchors)
    return possible.join(
        broadcast_if_small(look_backs, n_anchors), in_span, "left_semi"
    )
