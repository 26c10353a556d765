"""Evaluation of live risk scores against outcomes, while both scores and stays can still change.

Totals are kept by admission date, using the current labels. Whether a date's follow-up period is
complete is checked only when metrics are computed from the totals, so advancing the current date
does not require reprocessing any stays.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    isnotnull,
    lit,
    to_date,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from wardcast.functions.risk import is_probability, rag
from wardcast.functions.stays import is_discharged
from wardcast.operators.feed import SENDING_ORDER, apply_messages, valid_messages
from wardcast.operators.labels import with_readmission_label
from wardcast.operators.scores import SCORING_ORDER
from wardcast.parallel import run_concurrently
from wardcast.policy import READMISSION_DAYS
from wardcast.schema import FRACTION, LABEL, STAY_KEY
from wardcast.scratch import materialise
from wardcast.sources.admissions import upsert_latest
from wardcast.streaming.pruning import READMISSION_MONTHS, StayRangeFilter
from wardcast.streaming.runner import Stream
from wardcast.streaming.totals import RunningTotals


def track_outcomes(
    stream: Stream,
    messages: DataFrame,
    scores: DataFrame,
    stored_stays: DataFrame,
    as_of: date,
) -> None:
    """Maintain ``score_outcomes`` as of the latest message date or ``as_of``, whichever is later.

    Scores are stored even if their stay has not arrived yet. Each batch recomputes the stays it
    references and those shortly before them, whose readmission labels it may change.
    """
    state = stream.private
    message_table = state["latest_messages"]
    score_table = state["latest_scores"]
    clock_table = state["clock"]
    running_totals = RunningTotals(state["outcome_ledger"], state["outcome_totals"])

    def process_batch(batch: DataFrame, batch_tag: str) -> None:
        dates = batch.select(to_date("sent_at").alias("today")).union(
            clock_table.read()
        )
        latest_date = greatest(F.max("today"), lit(as_of)).alias("today")
        has_message = isnotnull("sent_at")
        has_score = isnotnull("scored_at")
        upserted_messages, upserted_scores, today = run_concurrently(
            stream.warehouse.spark,
            lambda: upsert_latest(
                message_table, batch.filter(has_message), SENDING_ORDER, batch_tag
            ),
            lambda: upsert_latest(
                score_table, batch.filter(has_score), SCORING_ORDER, batch_tag
            ),
            lambda: clock_table.replace(dates.agg(latest_date), batch_tag)
            .first()
            .today,
        )
        updated_keys = upserted_messages.select(STAY_KEY).union(
            upserted_scores.select(STAY_KEY)
        )
        affected_range = StayRangeFilter(updated_keys, READMISSION_MONTHS)
        context_range = StayRangeFilter(
            updated_keys, READMISSION_MONTHS, READMISSION_MONTHS
        )
        stays = apply_messages(
            context_range.within(stored_stays), context_range.within(message_table)
        )
        labelled = affected_range.within(with_readmission_label(stays))
        ledger_rows = materialise(
            _outcome_ledger_rows(
                labelled.join(affected_range.within(score_table), STAY_KEY)
            )
        )
        metrics = _aggregate_by_month(
            running_totals.revise(ledger_rows, ledger_rows, batch_tag), today
        )
        stream.warehouse["score_outcomes"].replace(metrics, batch_tag)

    valid_scores = scores.filter(is_probability(col("risk")))
    events = valid_messages(messages).unionByName(
        valid_scores, allowMissingColumns=True
    )
    stream.run(events, "append", process_batch)


def _outcome_ledger_rows(stays: DataFrame) -> DataFrame:
    return stays.select(
        *STAY_KEY,
        rag("risk").alias("rag"),
        is_discharged().alias("is_discharged"),
        lit(1).alias("n_stays"),
        col(LABEL).alias("n_readmitted"),
        col("risk").cast(FRACTION),
        ((col("risk") - col(LABEL)) ** 2).cast(FRACTION).alias("squared_error"),
    )


def _aggregate_by_month(totals: DataFrame, today: date) -> DataFrame:
    is_follow_up_complete = datediff(lit(today), "admission_date") >= READMISSION_DAYS

    def sum_settled(measure: str) -> Column:
        return zeroifnull(
            F.sum(when(col("is_discharged") & is_follow_up_complete, col(measure)))
        )

    def average_settled(measure: str) -> Column:
        return try_divide(sum_settled(measure).cast("double"), sum_settled("n_stays"))

    return totals.groupBy(
        trunc("admission_date", "month").alias("admission_month"), "rag"
    ).agg(
        sum_settled("n_stays").alias("n_settled"),
        (F.sum("n_stays") - sum_settled("n_stays")).alias("n_pending"),
        sum_settled("n_readmitted").alias("n_readmitted"),
        average_settled("risk").alias("mean_risk"),
        average_settled("squared_error").alias("brier_score"),
    )
