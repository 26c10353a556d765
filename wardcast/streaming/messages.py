"""Streams that process each ward message once, independently of other messages.

Their state holds the IDs of the messages seen so far, which is used to deduplicate redeliveries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardcast.model.training import RiskModel
from wardcast.operators.feed import valid_messages, with_rejection_reason
from wardcast.operators.history import LOOK_BACK_MONTHS, with_history_from
from wardcast.operators.reports import with_rag
from wardcast.operators.stays import open_stays
from wardcast.streaming.deliveries import deduplicate_messages
from wardcast.streaming.pruning import StayRangeFilter
from wardcast.streaming.runner import Stream


def land_messages(stream: Stream, messages: DataFrame) -> None:
    """Append each message to ``clean_messages`` or, with a reason, to ``quarantined_messages``."""

    def process_batch(batch: DataFrame, batch_tag: str) -> None:
        is_valid = col("reason").isNull()
        stream.warehouse["quarantined_messages"].append_new(
            batch.filter(~is_valid), batch_tag
        )
        stream.warehouse["clean_messages"].append(batch.filter(is_valid), batch_tag)

    stream.run(
        with_rejection_reason(deduplicate_messages(messages)), "update", process_batch
    )


def score_arrivals(
    stream: Stream, messages: DataFrame, stored_stays: DataFrame, model: RiskModel
) -> None:
    """Score each message for an open stay and append the result to ``arrival_scores``.

    History comes only from ``stored_stays``, so scores do not depend on message order.
    """

    def process_batch(batch: DataFrame, batch_tag: str) -> None:
        features = with_history_from(
            batch, StayRangeFilter(batch, LOOK_BACK_MONTHS).within(stored_stays)
        )
        stream.warehouse["arrival_scores"].append(
            with_rag(model.score(features)), batch_tag
        )

    arrivals = deduplicate_messages(open_stays(valid_messages(messages))).select(
        "message_id", "patient_id", "admission_date", "age", "postcode", "is_emergency"
    )
    stream.run(arrivals, "update", process_batch)
