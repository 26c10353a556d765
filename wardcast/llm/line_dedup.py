"""Deduplicate lines across documents by probing a compact index instead of joining on lines.

A line's *key* is the line with surrounding whitespace stripped and A-Z lower-cased. Keys are hashed
to 128 bits, counted by document and partitioned into shards. Each shard is a single row holding a
minimal perfect hash over its distinct line hashes, plus the arrays it indexes: each line's
fingerprint, its document count and the largest ``doc_id`` that contains it.

If the measured index size is small, the index is broadcast and documents are cleaned without a
shuffle. A larger index stays distributed: batches of hashes are shuffled to their shard, and only
the line numbers to drop are joined back to the few affected documents. The most frequent lines are
still broadcast, so boilerplate cannot skew a shard. Both strategies probe the same arrays and
produce the same result.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    isnull,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wardcast.llm.arrays import to_binary_array, unflatten_lists, flatten_bytes
from wardcast.llm.perfect_hash import PerfectHash
from wardcast.llm.tables import unique_column_name
from wardcast.operators.skew import sparse_left_join
from wardcast.scratch import materialise, staged

LINES_PER_SHARD = 1 << 20
# Each line takes 21 bytes, so a broadcast index stays under 64 MB.
MAX_BROADCAST_LINES = 3_000_000
# A line is frequent if it accounts for over 1/N of all occurrences, so at most N lines qualify.
COMMONEST_LINES = 100_000

# Dtypes of a shard's arrays, each stored as a binary column.
_ARRAY_DTYPES = {
    "level_sizes": "<i8",
    "words": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "holders": "<i8",
}
_SHARD_SCHEMA = "shard int, " + ", ".join(f"{name} binary" for name in _ARRAY_DTYPES)
_CLEANED_SCHEMA = "text string, n_lines long, n_dropped long"
_NULL_ID = -(1 << 63)

# The index lookup for one line. The id and content hash identify its source document.
_PROBE_DTYPE = np.dtype(
    [("hash", "<u8", 2), ("doc_id", "<i8"), ("content", "<i8"), ("line", "<i4")]
)
_PROBE_BATCH_TYPE = pa.struct(
    {"shard": pa.int32(), "copy": pa.int32(), "probes": pa.binary()}
)


@dataclass(frozen=True)
class LineIndex:
    """Index of ``n_lines`` distinct keys of ``min_chars``+ code points, in ``n_shards`` rows.

    ``commonest`` holds a copy of the most frequent keys as a single shard.
    """

    shards: DataFrame
    commonest: DataFrame
    n_shards: int
    n_lines: int
    min_chars: int


class _Shard(NamedTuple):
    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    holders: np.ndarray

    @classmethod
    def from_row(cls, row) -> "_Shard":
        sizes, words, *arrays = (
            np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
        )
        return cls(PerfectHash(sizes, words), *arrays)

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's slot and whether the slot's fingerprint matches."""
        slot = self.function.slots(probes["hash"])
        return slot, (slot >= 0) & (self.fingerprints[slot] == probes["hash"][:, 1])

    def is_dropped(self, probes: np.ndarray, min_documents: int) -> np.ndarray:
        slot, is_indexed = self.find(probes)
        meets_threshold = self.counts[slot] >= min_documents
        return is_indexed & meets_threshold & (self.holders[slot] != probes["doc_id"])


def build_line_index(
    docs: DataFrame, min_chars: int = 40, lines_per_shard: int = LINES_PER_SHARD
) -> LineIndex:
    """Count the documents containing each key and index the keys that appear in two or more.

    A key unique to one document is never dropped. It needs no slot, because the fingerprint check
    rejects a probe that hashes to another line's slot.
    """

    def extract_line_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes, _ = _build_probes(batch["key"], batch["text"], min_chars)
            low, high = probes["hash"].astype(np.int64).T
            yield pa.record_batch(
                {"low": low, "high": high, "doc_id": probes["doc_id"].copy()}
            )

    line_hashes = _select_keyed_texts(docs).mapInArrow(
        extract_line_hashes, "low long, high long, doc_id long"
    )
    doc_counts = line_hashes.groupBy("low", "high").agg(
        count_distinct("doc_id").alias("n_documents"), F.max("doc_id").alias("holder")
    )
    with staged(doc_counts.filter("n_documents > 1")) as duplicates:
        n_lines, n_occurrences = duplicates.agg(
            count("*"), F.sum("n_documents")
        ).first()
        n_shards = max(1, math.ceil(n_lines / lines_per_shard))
        frequent = duplicates.filter(
            col("n_documents") > (n_occurrences or 0) / COMMONEST_LINES
        )
        shards, frequent = _build_shards(duplicates, n_shards), _build_shards(
            frequent, 1
        )
    return LineIndex(shards, frequent, n_shards, n_lines, min_chars)


def with_lines_removed(
    docs: DataFrame,
    index: LineIndex,
    output_col: str,
    min_documents: int = 5,
    max_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Add a struct ``output_col`` of the cleaned ``text``, original ``n_lines`` and ``n_dropped``.

    Texts are split on newlines; a null or empty text counts as one empty line. Lines whose key has
    an indexed count of at least ``min_documents`` are removed from every document except the one
    with the largest ``doc_id``. Rows that share an id count as one document, as do all rows with a
    null id, which rank lowest. Every row is returned, including duplicates, and empty input gives
    empty output. Texts are never truncated.
    """
    if index.n_lines <= max_broadcast_lines:
        clean_udf = _make_line_removal_udf(
            _broadcast_shards(index.shards),
            index.n_shards,
            index.min_chars,
            min_documents,
        )
        return docs.withColumn(
            output_col, clean_udf(_key(), "text", lit(None).cast("array<int>"))
        )

    key_col, lines_col = (
        unique_column_name(docs, f"{output_col}_{suffix}")
        for suffix in ("key", "lines")
    )
    frequent_lines = _broadcast_shards(index.commonest)
    lines_to_drop = materialise(
        _find_lines_to_drop(docs, index, frequent_lines, min_documents)
    ).toDF(key_col, lines_col)
    joined = sparse_left_join(
        docs.withColumn(key_col, _key()), lines_to_drop, [key_col]
    )
    clean_udf = _make_line_removal_udf(
        frequent_lines, 1, index.min_chars, min_documents
    )
    return joined.withColumn(output_col, clean_udf(key_col, "text", lines_col)).drop(
        key_col, lines_col
    )


def remove_repeated_lines(
    docs: DataFrame, min_documents: int = 5, min_chars: int = 40
) -> DataFrame:
    """Return ``docs`` with texts cleaned by :func:`with_lines_removed`; null texts stay null.

    An integer ``n_chars`` column, if present, is recomputed for rows that had lines removed.
    """
    temp_col = unique_column_name(docs, "cleaned")
    cleaned = with_lines_removed(
        docs, build_line_index(docs, min_chars), temp_col, min_documents
    )
    result = col(temp_col)
    new_values = {"text": result.text}
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        new_values["n_chars"] = length(result.text)
    updates = {
        column: when(result.n_dropped > 0, value).otherwise(col(column))
        for column, value in new_values.items()
    }
    return cleaned.withColumns(updates).drop(temp_col)


def _key() -> Column:
    doc_id = coalesce("doc_id", lit(_NULL_ID))
    return struct(doc_id.alias("doc_id"), xxhash64("text").alias("content"))


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(_key().alias("key"), "text")


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = np.column_stack([lines["low"], lines["high"]]).astype(np.uint64)
    perfect_hash = PerfectHash.of(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    arrays = {
        "level_sizes": perfect_hash.level_sizes,
        "words": perfect_hash.words,
        "fingerprints": hashes[slot_order, 1],
        "counts": lines["n_documents"]
        .to_numpy()[slot_order]
        .clip(max=np.iinfo(np.uint32).max),
        "holders": lines["holder"].to_numpy()[slot_order],
    }
    serialised = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.table({"shard": lines["shard"][:1], **serialised})


def _build_shards(lines: DataFrame, n_shards: int) -> DataFrame:
    sharded = lines.withColumn("shard", pmod("low", lit(n_shards)).cast("int"))
    return materialise(
        sharded.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)
    )


def _broadcast_shards(shards: DataFrame) -> Broadcast:
    shards_by_id = {row.shard: _Shard.from_row(row) for row in shards.collect()}
    return shards.sparkSession.sparkContext.broadcast(shards_by_id)


def _make_line_removal_udf(
    shards: Broadcast, n_shards: int, min_chars: int, min_documents: int
) -> Callable:
    """Build a UDF that drops lines flagged by the broadcast ``shards`` or listed explicitly."""

    @arrow_udf(_CLEANED_SCHEMA)
    def probe_and_clean(
        keys: pa.Array, texts: pa.Array, extra_lines: pa.Array
    ) -> pa.Array:
        probes, row_indices = _build_probes(keys, texts, min_chars)
        is_dropped = np.zeros(len(probes), bool)
        for shard_id, indices in _positions_by_value(_get_shard_ids(probes, n_shards)):
            if shard_id in shards.value:
                is_dropped[indices] = shards.value[shard_id].is_dropped(
                    probes[indices], min_documents
                )
        offsets = np.searchsorted(row_indices[is_dropped], np.arange(len(texts) + 1))
        drop_lists = zip(
            unflatten_lists(probes["line"][is_dropped], offsets).to_pylist(),
            extra_lines.to_pylist(),
        )
        return _remove_lines(
            texts, ({*matched, *(extra or ())} for matched, extra in drop_lists)
        )

    return probe_and_clean


def _find_lines_to_drop(
    docs: DataFrame, index: LineIndex, frequent_lines: Broadcast, min_documents: int
) -> DataFrame:
    """Return each affected document's key and lines to drop, excluding ``frequent_lines``."""
    n_shards = index.n_shards
    min_chars = index.min_chars
    # When there are few shards, replicate each one across several tasks.
    n_replicas = math.ceil(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) / n_shards
    )

    def route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes, _ = _build_probes(batch["key"], batch["text"], min_chars)
            for shard in frequent_lines.value.values():
                probes = probes[~shard.find(probes)[1]]
            # The replica depends only on the document, so routing is deterministic on task retry.
            replica_ids = (probes["doc_id"] ^ probes["content"]) % n_replicas
            routes = _positions_by_value(
                _get_shard_ids(probes, n_shards) * n_replicas + replica_ids
            )
            rows = [
                (*divmod(route, n_replicas), probes[indices].tobytes())
                for route, indices in routes
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _PROBE_BATCH_TYPE))

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up streamed probe batches in their shard, whose row must be sorted before them."""
        loaded_id, shard = None, None
        for batch in batches:
            for shard_id in np.unique(batch["shard"]).tolist():
                shard_rows = batch.filter(batch["shard"].to_numpy() == shard_id)
                if shard_rows["words"][0].is_valid:
                    loaded_id = shard_id
                    shard = _Shard.from_row(shard_rows[:1].to_pylist()[0])
                if loaded_id == shard_id:
                    probes = flatten_bytes(shard_rows["probes"])[0].view(_PROBE_DTYPE)
                    hits = probes[shard.is_dropped(probes, min_documents)]
                    yield pa.record_batch(
                        {name: hits[name].copy() for name in _PROBE_DTYPE.names[1:]}
                    )

    probe_batches = _select_keyed_texts(docs).mapInArrow(
        route_probes, "shard int, copy int, probes binary"
    )
    replicas = index.shards.withColumn(
        "copy", expr(f"explode(sequence(0, {n_replicas - 1}))")
    )
    combined = replicas.unionByName(probe_batches, allowMissingColumns=True)
    partitioned = combined.repartition("shard", "copy").sortWithinPartitions(
        "shard", isnull("words")
    )
    hits = partitioned.mapInArrow(probe_shards, "doc_id long, content long, line int")
    return hits.groupBy(struct("doc_id", "content").alias("key")).agg(
        collect_set("line")
    )


def _build_probes(
    keys: pa.StructArray, texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a probe and source row index for each line whose key is at least ``min_chars`` long."""
    hashes = bytearray()
    row_indices = []
    line_numbers = []
    for row_index, text in enumerate(to_binary_array(texts).to_pylist()):
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            # A code point takes at most four bytes.
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                hashes += xxhash.xxh3_128_digest(key)
                row_indices.append(row_index)
                line_numbers.append(line_number)
    row_indices = np.array(row_indices, np.int64)
    probes = np.zeros(len(row_indices), _PROBE_DTYPE)
    probes["hash"], probes["line"] = (
        np.frombuffer(hashes, "<u8").reshape(-1, 2),
        line_numbers,
    )
    for name in ("doc_id", "content"):
        probes[name] = keys.field(name).to_numpy()[row_indices]
    return probes, row_indices


def _get_shard_ids(probes: np.ndarray, n_shards: int) -> np.ndarray:
    return probes["hash"][:, 0].astype(np.int64) % n_shards


def _positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def _remove_lines(texts: pa.Array, lines_to_drop: Iterable[set[int]]) -> pa.StructArray:
    cleaned_texts, n_lines, n_dropped = [], [], []
    for text, drop_indices in zip(
        to_binary_array(texts).to_pylist(), lines_to_drop, strict=True
    ):
        lines = text.split(b"\n")
        cleaned_texts.append(
            b"\n".join(line for i, line in enumerate(lines) if i not in drop_indices)
        )
        n_lines.append(len(lines))
        n_dropped.append(len(drop_indices))
    counts = [pa.array(values, pa.int64()) for values in (n_lines, n_dropped)]
    columns = [pa.array(cleaned_texts, pa.binary()).view(pa.string()), *counts]
    return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])
