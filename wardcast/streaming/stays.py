"""Streams that track the state of each stay through admissions, discharges and corrections.

The state store holds each stay's latest message, and a micro-batch emits that message for every
stay in its input. A superseded message that arrives late therefore only re-emits the current state.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardcast.operators.feed import latest_messages, readmission_alerts
from wardcast.operators.history import subject_features
from wardcast.operators.stays import open_stays
from wardcast.schema import STAY_KEY
from wardcast.sources.admissions import merge_messages
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming import histories
from wardcast.streaming.pruning import READMISSION_MONTHS, StayRangeFilter
from wardcast.streaming.runner import Stream
from wardcast.streaming.totals import RunningTotals


def upsert_admissions(
    stream: Stream, messages: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert messages into the ``admissions`` table of ``warehouse``, preserving stored risks.

    This stream is stateless. Each batch is a regular merge, so it shares the record of previously
    merged messages with all other merges into that table.
    """
    stream.run(messages, "append", partial(merge_messages, warehouse))


def maintain_census_by_postcode(
    stream: Stream, messages: DataFrame, stored_stays: DataFrame
) -> None:
    """Maintain ``census_by_postcode`` incrementally, applying deltas for the stays in each batch."""
    census_table = stream.warehouse["census_by_postcode"]
    running_totals = RunningTotals(stream.private["census_ledger"], census_table)

    def to_ledger_rows(stays: DataFrame) -> DataFrame:
        indicators = ["1 AS n_open", "int(is_emergency) AS n_emergency"]
        return open_stays(stays).selectExpr(*STAY_KEY, "postcode", *indicators)

    def process_batch(batch: DataFrame, batch_tag: str) -> None:
        running_totals.revise(batch, to_ledger_rows(batch), batch_tag)

    if not census_table.exists():
        running_totals.reset(to_ledger_rows(stored_stays))
    stream.run(latest_messages(messages), "update", process_batch)


def maintain_subject_features(
    stream: Stream, messages: DataFrame, stored_stays: DataFrame
) -> None:
    """Maintain ``subject_features``, recomputing only the open stays affected by each batch.

    ``stored_stays`` is read only once, when the stream first starts.
    """
    feature_table = stream.warehouse["subject_features"]
    snapshot_table = stream.private["held_stays"]
    message_table = stream.private["latest_messages"]

    def process_batch(batch: DataFrame, batch_tag: str) -> None:
        message_table.upsert(batch, batch_tag)
        updated = histories.build_updated_histories(
            batch, snapshot_table.read(), message_table.read()
        )
        feature_table.upsert(
            histories.recompute_subject_features(updated),
            batch_tag,
            histories.get_discharged_stay_keys(batch),
        )

    if not snapshot_table.exists():
        snapshot_table.replace(histories.filter_feature_relevant_stays(stored_stays))
    if not feature_table.exists():
        feature_table.replace(
            subject_features(
                snapshot_table.read(), open_stays(snapshot_table.read()).count()
            )
        )
    stream.run(latest_messages(messages), "update", process_batch)


def maintain_readmission_alerts(
    stream: Stream, messages: DataFrame, stored_stays: DataFrame
) -> None:
    """Maintain ``readmission_alerts``.

    A late message about an earlier stay can raise or change an alert. Stays are never deleted, so
    an alert is removed only when its own stay is corrected to a planned admission.
    """
    alert_table = stream.warehouse["readmission_alerts"]
    message_table = stream.private["latest_messages"]

    def process_batch(batch: DataFrame, batch_tag: str) -> None:
        message_table.upsert(batch, batch_tag)
        context_range = StayRangeFilter(batch, READMISSION_MONTHS, READMISSION_MONTHS)
        alerts = readmission_alerts(
            context_range.within(stored_stays), context_range.within(message_table)
        )
        affected_alerts = StayRangeFilter(
            batch, months_after=READMISSION_MONTHS
        ).within(alerts)
        alert_table.upsert(
            affected_alerts, batch_tag, delete=batch.filter(~col("is_emergency"))
        )

    stream.run(latest_messages(messages), "update", process_batch)
