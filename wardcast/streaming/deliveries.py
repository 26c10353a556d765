"""Streaming deduplication of redelivered rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from wardcast.operators.feed import with_checksum
from wardcast.schema import MESSAGE_DEDUP_KEY


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Use in update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, so a producer stuck in a
    resend loop could stall the stream. Partial aggregation combines duplicates before the shuffle.

    The timestamp only identifies the micro-batch: it is constant within a batch, even on replay.
    """
    seen_in_one_batch = F.min("batch_time") == F.max("batch_time")
    return (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(df.columns)
        .agg(seen_in_one_batch.alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate like :func:`deduplicate_rows`, keeping only message IDs and checksums in state.

    Each Arrow batch is first deduplicated statelessly. This reduces a burst of duplicates by up to
    a factor of the Arrow batch size (10,000 rows by default) before it is shuffled to one task.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(~batch.select(MESSAGE_DEDUP_KEY).to_pandas().duplicated())
            )

    checksummed = with_checksum(messages)
    return checksummed.mapInArrow(
        deduplicate_arrow_batches, checksummed.schema
    ).dropDuplicates(MESSAGE_DEDUP_KEY)
