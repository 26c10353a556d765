"""Find 64-bit fingerprints within a small Hamming distance, using the pigeonring principle.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits,
there is a starting segment from which every chain of l consecutive segments contains at most
l * d / m differing bits (Qin and Xiao, 2018). This gives two filters, neither with false negatives:

* A chain's first segments have such a small distance budget that most must match exactly. These
  form the bucket key: 32 bits for 8 segments and distance 3, versus 16 by the pigeonhole principle.
* Within a bucket, a pair is pruned as soon as its chain exceeds the budget, before the full
  comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from wardcast.llm.arrays import (
    flat_lists,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)
from wardcast.llm.graphs import to_star_edges
from wardcast.scratch import materialise

# Larger buckets are split into blocks of about this size. Each block pair is compared in one task.
BLOCK_SIZE = 512
PAIRS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Ring:
    """A split of 64 bits into ``segments`` parts. Chains of length ``indexed`` give bucket keys."""

    max_distance: int = 3
    segments: int = 8
    indexed: int = 5

    def __post_init__(self):
        if not (
            0 <= self.max_distance < self.segments <= 64
            and 0 < self.indexed <= self.segments
        ):
            raise ValueError(f"There must be more segments than differing bits: {self}")

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets) -> int:
        """Return the bitmask of the segments at the given ``offsets`` from ``start``."""
        bounds = [64 * segment // self.segments for segment in range(self.segments + 1)]
        selected = ((start + offset) % self.segments for offset in offsets)
        return sum(
            (1 << bounds[segment + 1]) - (1 << bounds[segment]) for segment in selected
        )

    def keys(self) -> list[tuple[int, int]]:
        """Return (start, mask of bits that must match) for each allocation of a chain's budget."""
        chain = range(self.indexed)
        allocations = [
            differing
            for differing in combinations(chain, self.budget(self.indexed))
            if all(n < self.budget(offset + 1) for n, offset in enumerate(differing))
        ]
        return [
            (start, self.mask(start, set(chain) - set(differing)))
            for start in range(self.segments)
            for differing in allocations
        ]

    def viable(self, start: int, differences: np.ndarray) -> np.ndarray:
        """Return the indices of the XORed pairs whose chains from ``start`` stay within budget."""
        candidates = np.arange(len(differences))
        for length in range(1, self.segments):
            # Checking a chain is redundant if the next longer one has the same budget.
            if self.budget(length) < self.budget(length + 1):
                distances = np.bitwise_count(
                    differences[candidates] & self.mask(start, range(length))
                )
                candidates = candidates[distances <= self.budget(length)]
        return candidates


def spanning_links(
    fingerprints: DataFrame, ring: Ring, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning each group of similar, distinct ``fingerprint`` values.

    The edges have the same connected components as all pairs within ``ring.max_distance``. Each
    task reduces its pairs to star graphs, so a dense group produces few edges.
    """
    starts, masks = zip(*ring.keys())
    signed_masks = np.array(masks, np.uint64).astype(np.int64).tolist()
    keys = array(
        *(
            col("fingerprint").bitwiseAND(lit(mask).cast("long"))
            for mask in signed_masks
        )
    )
    entries = fingerprints.select("fingerprint", posexplode(keys).alias("key", "bits"))
    bucket_sizes = materialise(
        entries.groupBy("key", "bits").count().filter("count > 1")
    )

    n_blocks = ceil(col("count") / block_size)
    replicated = entries.join(bucket_sizes, ["key", "bits"]).select(
        *entries.columns,
        pmod(xxhash64("fingerprint"), n_blocks).alias("own"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    )
    block_pairs = replicated.groupBy(
        "key", "bits", least("own", "other"), greatest("own", "other")
    ).agg(
        expr("collect_list(fingerprint) FILTER (WHERE own <= other)").alias("left"),
        expr("collect_list(fingerprint) FILTER (WHERE own >= other)").alias("right"),
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chain_starts = np.array(starts)[batch["key"].to_numpy()]
            edges = np.zeros((2, 0), np.int64)
            for start in np.unique(chain_starts).tolist():
                for pairs in _iter_close_pairs(
                    batch.filter(chain_starts == start), ring, start
                ):
                    edges = to_star_edges(np.hstack([edges, pairs]))
            yield pa.record_batch(list(edges), ["a", "b"])

    # A retried task may emit different star edges, so materialise its output before any shuffle.
    return materialise(
        block_pairs.select("key", "left", "right").mapInArrow(
            find_edges, "a long, b long"
        )
    )


def _iter_close_pairs(
    block_pairs: pa.RecordBatch, ring: Ring, start: int
) -> Iterator[np.ndarray]:
    (left, left_offsets), (right, right_offsets) = map(
        flat_lists, block_pairs.select([1, 2]).columns
    )
    right_starts = np.repeat(right_offsets[:-1], np.diff(left_offsets))
    pair_counts = np.repeat(np.diff(right_offsets), np.diff(left_offsets))
    for batch_slice in iter_batch_slices(
        lengths_to_offsets(pair_counts), PAIRS_PER_BATCH
    ):
        a = np.repeat(left[batch_slice], pair_counts[batch_slice])
        b = right[concat_ranges(right_starts[batch_slice], pair_counts[batch_slice])]
        differences = (a ^ b).view(np.uint64)
        candidates = ring.viable(start, differences)
        matches = candidates[
            np.bitwise_count(differences[candidates]) <= ring.max_distance
        ]
        matches = matches[differences[matches] != 0]
        yield np.stack([a[matches], b[matches]])
