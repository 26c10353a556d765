"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

Words are split on ASCII whitespace, compared exactly and indexed from 0. A *run* is a maximal
repetition: it cannot be extended in either direction with the same smallest period. Under either
the word ordering or its reverse, every run has a *Lyndon root*: one period that ends exactly at the
next smaller suffix (Bannai et al., 2017). This gives two candidates per word. Each is extended in
constant time, forwards using the document's suffix tree and backwards using that of its reversal.

No shuffle is needed. Texts are analysed one at a time without truncation, in near-linear time and
memory (about 300 bytes per word).
"""

import re
from dataclasses import dataclass
from fractions import Fraction
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardcast.llm.arrays import to_binary_array
from wardcast.llm.suffix_tree import SuffixTree

_RUN_SCHEMA = "struct<start: long, length: long, period: long>"
_ANALYSIS_SCHEMA = f"n_words long, runs array<{_RUN_SCHEMA}>, strongest {_RUN_SCHEMA}, collapsed binary"
_SPACED_WORD = re.compile(rb"\s*+\S+")


class Run(NamedTuple):
    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RepetitionThresholds:
    """A run qualifies if it has at least ``min_words`` words and ``min_periods`` full periods."""

    min_words: int = 6
    min_periods: int = 4

    def __post_init__(self):
        if self.min_periods < 2:
            raise ValueError("A run repeats its period at least twice.")

    def least_length(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_periods * periods)


def find_runs(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs``, ``strongest`` and ``collapsed`` for each document.

    Runs are sorted by ``start``, then ``period``. ``strongest`` is the run with the highest exact
    length-to-period ratio (the first on ties), or null if there are no runs. ``collapsed`` is the
    text produced by :func:`collapse_runs`. Null or blank text has no words and no runs. IDs are
    passed through, including nulls and duplicates. Empty input returns no rows.
    """
    analysed = docs.select("doc_id", "text", _analyse_runs(thresholds).alias("found"))
    collapsed = _collapsed_text(col("found")).alias("collapsed")
    return analysed.select(
        "doc_id", "found.n_words", "found.runs", "found.strongest", collapsed
    )


def collapse_runs(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Remove the words after each run's first period, along with their leading whitespace.

    Texts without runs, including nulls, are unchanged. All rows and other columns are preserved.
    """
    return docs.withColumn("text", _collapsed_text(_analyse_runs(thresholds)))


def find_word_runs(
    words: list[bytes], thresholds: RepetitionThresholds = RepetitionThresholds()
) -> list[Run]:
    word_ids = {word: word_id for word_id, word in enumerate(dict.fromkeys(words))}
    symbols = list(map(word_ids.__getitem__, words))
    n = len(words)
    tree = SuffixTree(symbols)
    starts = np.arange(2 * n) % max(n, 1)
    ends = np.array(
        _next_smaller(tree.places[:n]) + _next_smaller(-tree.places[:n]), int
    )
    periods = ends - starts
    forward = ends - starts + tree.common_extension(starts, ends)

    # Only a run's first root is needed, and it starts less than one period into the run.
    is_candidate = forward + periods > thresholds.least_length(periods)
    if not is_candidate.any():
        return []
    starts = starts[is_candidate]
    periods = periods[is_candidate]
    forward = forward[is_candidate]
    backward = SuffixTree(symbols[::-1]).common_extension(
        n - starts, n - starts - periods
    )
    is_run = (backward < periods) & (
        backward + forward >= thresholds.least_length(periods)
    )
    runs = np.column_stack([starts - backward, backward + forward, periods])[is_run]
    return sorted(
        map(Run._make, runs.tolist()), key=lambda run: (run.start, run.period)
    )


def _next_smaller(ranks: np.ndarray) -> list[int]:
    """Return the exclusive end of the longest Lyndon word starting at each position."""
    ends = [0] * len(ranks)
    ranks = [*ranks.tolist(), -np.inf]
    for start in reversed(range(len(ends))):
        rank, end = ranks[start], start + 1
        while ranks[end] > rank:
            end = ends[end]
        ends[start] = end
    return ends


def _remove_repeats(text: bytes, runs: list[Run]) -> bytes:
    body = text.rstrip()
    words = _SPACED_WORD.findall(body)
    keep_mask = np.ones(len(words), bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    return b"".join(compress(words, keep_mask)) + text[len(body) :]


def _analyse_runs(thresholds: RepetitionThresholds) -> Column:
    arrow_type = to_arrow_type(StructType.fromDDL(_ANALYSIS_SCHEMA))

    def analyse_text(text: bytes) -> tuple:
        words = text.split()
        runs = find_word_runs(words, thresholds)
        strongest = max(
            runs, key=lambda run: Fraction(run.length, run.period), default=None
        )
        return (
            len(words),
            runs,
            strongest,
            _remove_repeats(text, runs) if runs else None,
        )

    @arrow_udf(_ANALYSIS_SCHEMA)
    def periodic_runs(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(analyse_text, to_binary_array(texts).to_pylist()), arrow_type
        )

    return periodic_runs("text")


def _collapsed_text(analysis: Column) -> Column:
    """Return the collapsed text or the original, since the UDF only returns texts it modified."""
    return coalesce(analysis.collapsed.cast("string"), "text")
