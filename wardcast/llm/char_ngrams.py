"""Sparse TF-IDF vectorisation of text using hashed character n-grams."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_batch_slices,
)

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

# Each text counts as 16 extra bytes, so its row index in a slice fits in a key alongside the feature bits.
_SLICE_BYTES = 1 << 17
_PADDING = " " * (MAX_NGRAM_LENGTH - 1)
# 2 ** 32 divided by the golden ratio, the standard multiplicative hashing constant.
_HASH_MULTIPLIER = 0x9E3779B1


class SparseRows(NamedTuple):
    """A CSR matrix with no empty rows. Row ``i`` starts at ``offsets[i]`` in ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1])

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, np.diff(self.offsets), axis=0)


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature over the ``text`` column. Unseen features get 0."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for counts, _ in _iter_ngram_counts(batch["text"]):
                np.add.at(doc_freqs, counts.features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = totals["n"].to_numpy()
    idf = np.zeros(N_FEATURES, np.float32)
    # Every text contains the padding, so the highest document frequency equals the document count.
    idf[totals["feature"].to_numpy()] = 1 + np.log(
        (1 + doc_freqs.max(initial=0)) / (1 + doc_freqs)
    )
    return idf


def tf_idf(texts: pa.Array, idf: np.ndarray) -> Iterator[tuple[SparseRows, np.ndarray]]:
    """Yield batches of L2-normalised TF-IDF vectors, with a mask of the texts that contain a letter."""
    for counts, has_letter in _iter_ngram_counts(texts):
        values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
        norms = np.sqrt(counts.row_sums(values * values)).clip(min=1e-9)
        yield counts._replace(values=values / counts.spread(norms)), has_letter


def _iter_ngram_counts(texts: pa.Array) -> Iterator[tuple[SparseRows, np.ndarray]]:
    """Count n-grams over each full lower-cased text, replacing all but letters and marks with spaces."""
    texts = to_binary_array(texts)
    for batch_slice in iter_batch_slices(
        flatten_bytes(texts)[1] + 16 * np.arange(len(texts) + 1), _SLICE_BYTES
    ):
        padded = [
            t.decode(errors="replace").lower() + _PADDING
            for t in texts[batch_slice].to_pylist()
        ]
        yield (
            _count_ngrams_chunked(*padded)
            if len(padded[0]) > _SLICE_BYTES
            else _count_ngrams(padded)
        )


def _count_ngrams_chunked(text: str) -> tuple[SparseRows, np.ndarray]:
    """Compute the result of :func:`_count_ngrams` for one long text, in chunks to bound memory use."""
    totals = np.zeros(N_FEATURES, np.int64)
    has_letter = np.zeros(1, bool)
    for start in range(0, len(text), _SLICE_BYTES):
        prefix = text[start - len(_PADDING) : start] if start else _PADDING
        counts, chunk_has_letter = _count_ngrams(
            [text[start : start + _SLICE_BYTES]], prefix
        )
        totals[counts.features] += counts.values
        has_letter |= chunk_has_letter
    features = np.flatnonzero(totals)
    return (
        SparseRows(np.array([0, len(features)]), features, totals[features]),
        has_letter,
    )


def _count_ngrams(
    texts: list[str], prefix: str = _PADDING
) -> tuple[SparseRows, np.ndarray]:
    """Count the n-grams ending in each text. ``prefix`` is the left context of the first text."""
    (char_map, is_letter), lengths = _char_lookup_tables(), np.fromiter(
        map(len, texts), np.int64
    )
    code_points = np.frombuffer(
        "".join([prefix, *texts]).encode("utf-32-le"), "<u4"
    ).astype(int)
    has_letter = np.logical_or.reduceat(
        is_letter[code_points], len(prefix) + lengths_to_offsets(lengths)[:-1]
    )

    row_start_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    code_points = char_map[code_points]
    row_keys = np.repeat(row_start_keys[:-1], lengths)
    keys = np.empty((MAX_NGRAM_LENGTH, len(row_keys)), np.uint32)
    hashes = np.zeros_like(row_keys)
    for lag in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes
            ^ hashes >> 15
            ^ code_points[MAX_NGRAM_LENGTH - 1 - lag :][: len(row_keys)]
        ) * _HASH_MULTIPLIER
        keys[lag] = row_keys | hashes >> 32 - FEATURE_BITS
    keys, counts = np.unique(keys, return_counts=True)
    features = (keys & N_FEATURES - 1).astype(int)
    return (
        SparseRows(np.searchsorted(keys, row_start_keys), features, counts),
        has_letter,
    )


@cache
def _char_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each code point's normalised value and whether it is a letter."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    categories = "".join(map(unicodedata.category, map(chr, range(len(code_points)))))
    major_classes = np.frombuffer(categories.encode(), "S1")[::2]
    return (
        np.where(
            (major_classes == b"L") | (major_classes == b"M"), code_points, ord(" ")
        ),
        major_classes == b"L",
    )
