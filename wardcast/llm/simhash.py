"""Near-duplicate detection using SimHash (Charikar, 2002).

Text is split into words on ASCII whitespace, with A-Z lowercased. Every shingle of ``shingle_words``
words is hashed, including repeats; a shorter text is a single shingle. A fingerprint bit is set if
it is set in more than half of those hashes. Null or blank text has fingerprint zero and is matched
like any other. Texts are never truncated.

Only distinct fingerprints are searched, so exact duplicates cost no more than a single document.
"""

import string
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    col,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    zeroifnull,
)

from wardcast.llm.arrays import to_binary_array
from wardcast.llm.graphs import connected_components
from wardcast.llm.pigeonring import Ring, spanning_links
from wardcast.llm.tables import row_key, text_or_empty, unique_column_name
from wardcast.operators.skew import first_per_key
from wardcast.scratch import materialise, staged

SEED = 42
SHINGLE_BATCH_SIZE = (1 << 16) - 1


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, ring: Ring = Ring()
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``kept`` for each document.

    Documents are connected if their Hamming distance is at most ``ring.max_distance``.
    ``component_id`` is the smallest ID in the connected component, and is null only if all its IDs
    are null. Duplicate rows produce duplicate results, and empty input returns no rows.
    """
    grouped = _with_group_min_key(docs, shingle_words, ring)
    return grouped.select(
        "key.doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        (col("key") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, ring: Ring = Ring()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ID, nulls last."""
    representatives = _with_group_min_key(docs, shingle_words, ring).filter(
        "key = first"
    )
    return _select_one_row_per_key(
        docs, materialise(representatives.groupBy("key").count())
    )


def drop_trimmed_duplicates(
    docs: DataFrame,
    originals: DataFrame,
    min_retained_fraction: float = 0.2,
    shingle_words: int = 3,
    ring: Ring = Ring(),
) -> DataFrame:
    """Like :func:`drop_near_duplicates`, but for ``docs`` that have been line-deduplicated.

    Line deduplication leaves one copy intact and reduces the others to stubs that no longer match
    it. Rows are therefore first grouped by their text in ``originals``, keeping the row with the
    least text removed. Rows with less than ``min_retained_fraction`` of their text left were mostly
    duplicated content and are also dropped. The rest are then grouped by their current text. A row
    whose ID has no unique original is treated as untrimmed.
    """
    original_fps = (
        _compute_fingerprints(originals, shingle_words).distinct().groupBy("key.doc_id")
    )
    original_fps = original_fps.agg(
        *map(expr, ["count(*) n", "max(fingerprint) original", "max(size) whole"])
    )
    current_fps = (
        _compute_fingerprints(docs, shingle_words)
        .groupBy("key", "fingerprint", "size")
        .count()
    )
    candidates = materialise(
        current_fps.join(
            materialise(original_fps.filter("n = 1")),
            col("key.doc_id") == col("doc_id"),
            "left",
        )
        .filter(col("size") >= min_retained_fraction * zeroifnull("whole"))
        .withColumn("original", coalesce("original", "fingerprint"))
        .selectExpr(
            "key",
            "fingerprint",
            "original",
            "count",
            "greatest(whole - size, 0) AS lost",
        )
    )
    roots = _roots(
        candidates.selectExpr("stack(2, fingerprint, original) AS fingerprint"), ring
    )
    for fingerprint_col in ("original", "fingerprint"):
        members = candidates.join(roots, col(fingerprint_col) == col("node"), "left")
        members = members.select(
            *candidates.columns, coalesce("root", fingerprint_col).alias("root")
        )
        candidates = materialise(
            first_per_key(members, ["root"], ["lost", "key"]).drop("root")
        )
    return _select_one_row_per_key(docs, candidates)


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of ``text`` as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
        n_shingles += len(batch) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = map(
            fingerprint_of, to_binary_array(texts).to_pylist(), repeat(shingle_words)
        )
        return pa.array(fingerprints, pa.int64())

    size = octet_length(btrim(text_or_empty(), lit(string.whitespace))).alias("size")
    return docs.select(
        row_key("text").alias("key"), simhash("text").alias("fingerprint"), size
    )


def _roots(fingerprints: DataFrame, ring: Ring) -> DataFrame:
    with staged(fingerprints.select("fingerprint").distinct()) as distinct:
        return connected_components(spanning_links(distinct, ring))


def _select_one_row_per_key(docs: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per ``key`` in ``key_counts``, where ``count`` is rows per key."""
    key_col = unique_column_name(docs, "key")
    keys = key_counts.select(col("key").alias(key_col))
    matched = docs.withColumn(key_col, row_key("text")).join(keys, key_col, "left_semi")
    # Only duplicate rows share a key, so skip the second shuffle when there are none.
    has_duplicates = key_counts.filter("count > 1").count() > 0
    return (matched.dropDuplicates([key_col]) if has_duplicates else matched).drop(
        key_col
    )


def _with_group_min_key(docs: DataFrame, shingle_words: int, ring: Ring) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's minimum key as ``first``."""
    with staged(
        _compute_fingerprints(docs, shingle_words).drop("size")
    ) as fingerprints:
        roots = _roots(fingerprints, ring)
        members = fingerprints.join(roots, col("fingerprint") == col("node"), "left")
        members = materialise(
            members.selectExpr(*fingerprints.columns, "nvl(root, fingerprint) AS root")
        )
    # Materialise both sides of each join to files so that Spark can split skewed partitions.
    min_keys = materialise(members.groupBy("root").agg(F.min("key").alias("first")))
    return members.join(min_keys, "root")
