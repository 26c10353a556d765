"""Skew-aware exact deduplication that avoids shuffling the largest duplicate groups.

Misra-Gries summaries find candidate heavy-hitter digests, and an exact count confirms them and picks
the document to keep. The heavy hitters are broadcast, so their duplicates are resolved map-side. Every
other digest occurs in at most ``1 / (counters + 1)`` of the rows and goes through a regular shuffle.

Texts are duplicates if they match after ASCII lower-casing; null text is treated as empty. Each group
keeps the row with the largest ``doc_id``, with null ids ranked lowest, and keeps exactly one even if
rows are identical. Texts are hashed in full regardless of length. Empty input produces empty output.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    lower,
    row_number,
    struct,
)

from wardcast.llm.arrays import to_binary_array
from wardcast.scratch import materialise

DEFAULT_NUM_COUNTERS = 10_000


def find_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document."""
    digests = _compute_digests(docs)
    flagged_df = _with_dedup_columns(digests, find_heavy_hitters(digests, counters))
    sha256 = lower(F.hex("digest")).alias("text_sha256")
    return flagged_df.select("doc_id", "keep_id", "group_size", "kept", sha256)


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Deduplicate documents by text, dropping duplicates of heavy hitters before the shuffle."""
    hashed_df = docs.select(
        "doc_id", _text_digest().alias("digest"), struct("*").alias("row")
    )
    flagged_df = _with_dedup_columns(
        hashed_df, find_heavy_hitters(_compute_digests(docs), counters)
    )
    return flagged_df.filter("kept").select("row.*")


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for digests in more than ``1 / (counters + 1)`` of the rows.

    The result has at most ``counters`` rows, regardless of input size.
    """
    summarise = partial(_misra_gries, counters=counters)
    summaries = digests.select("digest").mapInArrow(
        summarise, "digest binary, weight long"
    )
    # Merge the summaries by summing their weights and keeping the top k (Agarwal et al., 2012).
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = merged.orderBy(desc("weight"), "digest").limit(counters)
    exact_counts = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return materialise(
        exact_counts.filter(col("group_size") > digests.count() // (counters + 1))
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialise(docs.select("doc_id", _text_digest().alias("digest")))


def _text_digest() -> Column:
    @arrow_udf("binary")
    def normalised_sha256(texts: pa.Array) -> pa.Array:
        digests = [
            hashlib.sha256(text.lower()).digest()
            for text in to_binary_array(texts).to_pylist()
        ]
        return pa.array(digests, pa.binary())

    return normalised_sha256("text")


def _misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary: count each batch, then decrement until at most ``counters`` remain."""
    summary = pa.schema({"digest": pa.binary(), "weight": pa.int64()}).empty_table()
    for batch in batches:
        increments = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], summary.column_names
        )
        totals = pa.concat_tables([summary, increments.cast(summary.schema)])
        totals = totals.group_by("digest", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        weights = totals["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table([totals["digest"], weights], summary.column_names)
        summary = summary.filter(pc.field("weight") > 0)
    yield from summary.to_batches()


def _with_dedup_columns(df: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to a DataFrame with a ``digest`` column."""
    joined_df = df.join(broadcast(heavy_hitters), "digest", "left")
    is_known_duplicate = isnotnull("group_size") & ~col("doc_id").eqNullSafe(
        col("keep_id")
    )
    known_duplicates_df = joined_df.filter(is_known_duplicate).withColumn(
        "kept", lit(False)
    )

    # Rank each heavy hitter's retained row along with the infrequent digests, in case that row is duplicated.
    rank_window = Window.partitionBy("digest").orderBy(desc("doc_id"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = joined_df.filter(~is_known_duplicate).withColumns(
        {
            "keep_id": F.max("doc_id").over(group_window),
            "group_size": coalesce("group_size", count("*").over(group_window)),
            "kept": row_number().over(rank_window) == 1,
        }
    )
    return known_duplicates_df.unionByName(ranked_df)
