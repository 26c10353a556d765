"""Streaming queries over risk scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide

from wardcast.functions.exact_sums import to_fixed_point, sum_fixed_point
from wardcast.functions.risk import is_probability
from wardcast.operators.coverage import (
    messages_near,
    score_times,
    slots_near,
    with_coverage,
)
from wardcast.operators.feed import valid_messages
from wardcast.operators.reports import with_rag
from wardcast.operators.score_windows import add_to_daily_totals, sliding_windows
from wardcast.operators.scores import latest_scores, storable_scores
from wardcast.operators.stays import open_stays
from wardcast.schema import STAY_KEY
from wardcast.scratch import materialise
from wardcast.streaming.deliveries import deduplicate_rows
from wardcast.streaming.runner import Stream
from wardcast.streaming.totals import RunningTotals

WINDOW_DAYS = 7


def maintain_risk_by_postcode(
    stream: Stream, scores: DataFrame, stored_stays: DataFrame
) -> None:
    """Maintain ``current_risk_by_postcode`` for the open stays in ``stored_stays``.

    Each batch subtracts its stays' previous risks from the totals and adds the new ones. The set of
    open stays is refreshed on every start, preserving the scores received so far.
    """
    running_totals = RunningTotals(
        stream.private["risk_ledger"], stream.private["risk_totals"]
    )

    def to_ledger_rows(stays: DataFrame, is_rescored: Column) -> DataFrame:
        count_flags = {
            "n_open": lit(True),
            "n_rescored": is_rescored,
            "n_risks": isnotnull("risk"),
        }
        indicators = (
            flag.cast("long").alias(name) for name, flag in count_flags.items()
        )
        return stays.select(
            *STAY_KEY, "postcode", *indicators, *to_fixed_point(col("risk"))
        )

    def write_report(totals: DataFrame, batch_tag: str | None = None) -> None:
        report = totals.groupBy("postcode").agg(
            F.sum("n_open").alias("n_open"),
            F.sum("n_rescored").alias("n_rescored"),
            try_divide(sum_fixed_point(), F.sum("n_risks")).alias("mean_risk"),
        )
        stream.warehouse["current_risk_by_postcode"].replace(
            with_rag(report, "mean_risk"), batch_tag
        )

    def process_batch(batch: DataFrame, batch_tag: str) -> None:
        ledger_rows = materialise(
            to_ledger_rows(
                running_totals.contributions(batch).join(batch, STAY_KEY), lit(True)
            )
        )
        write_report(
            running_totals.revise(ledger_rows, ledger_rows, batch_tag), batch_tag
        )

    rescored_by_stay = (
        running_totals.contributions().filter("n_rescored > 0").groupBy(STAY_KEY)
    )
    open_with_scores = open_stays(stored_stays).join(
        rescored_by_stay.agg(sum_fixed_point().alias("received")), STAY_KEY, "left"
    )
    current_risks = open_with_scores.withColumn("risk", coalesce("received", "risk"))
    write_report(
        running_totals.reset(to_ledger_rows(current_risks, isnotnull("received")))
    )
    stream.run(latest_scores(scores), "update", process_batch)


def maintain_score_windows(
    stream: Stream, scores: DataFrame, window_days: int = WINDOW_DAYS
) -> None:
    """Maintain ``score_windows``, with a sliding window of ``window_days`` starting each midnight.

    Each batch adds its new scores to daily running totals. Windows are built from those totals, so
    each score is aggregated once rather than once per overlapping window.
    """
    daily_table = stream.private["daily_score_totals"]
    window_table = stream.warehouse["score_windows"]

    def process_batch(batch: DataFrame, batch_tag: str) -> None:
        totals = daily_table.replace(
            add_to_daily_totals(daily_table.read(), batch), batch_tag
        )
        window_table.replace(sliding_windows(totals, window_days), batch_tag)

    # The state store compares bytes, so use abs to normalise -0.0 to 0.0.
    valid_scores = scores.filter(is_probability(col("risk"))).withColumn(
        "risk", F.abs("risk")
    )
    stream.run(deduplicate_rows(valid_scores), "update", process_batch)


def flag_unscored(stream: Stream, messages: DataFrame, scores: DataFrame) -> None:
    """Maintain ``unscored_admissions``: open-stay messages not followed by a score in time.

    A message is inserted on arrival and deleted once its score arrives, whichever stream is ahead.
    A stream-stream outer join would require a watermark, which would drop late rows.
    """
    unscored_table = stream.warehouse["unscored_admissions"]
    score_times_table = stream.private["score_times"]
    output_columns = unscored_table.schema.names

    def process_batch(batch: DataFrame, batch_tag: str) -> None:
        is_message = col("message_id").isNotNull()
        new_score_times = score_times_table.append(
            score_times(batch.filter(~is_message)), batch_tag
        )
        pending_messages = messages_near(unscored_table.read(), new_score_times)
        newly_scored = with_coverage(pending_messages, new_score_times).filter(
            "is_covered"
        )

        new_messages = batch.filter(is_message).select(output_columns)
        stored_score_times = score_times_table.read(
            [str(slot) for slot in slots_near(new_messages)]
        )
        unscored = with_coverage(new_messages.distinct(), stored_score_times).filter(
            "NOT is_covered"
        )
        unscored_table.upsert(unscored, batch_tag, delete=newly_scored)

    open_stay_messages = open_stays(valid_messages(messages)).select(output_columns)
    score_events = storable_scores(scores).select(*STAY_KEY, "scored_at")
    stream.run(
        open_stay_messages.unionByName(score_events, allowMissingColumns=True),
        "append",
        process_batch,
    )
