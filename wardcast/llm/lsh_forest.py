"""Generate candidate pairs of similar sets with an LSH forest (Bawa, Condie and Ganesan, 2005).

A set's MinHash signature is split into one *label* per tree, and a tree is the sets sorted by that
label. Two sets with Jaccard similarity s share a prefix of d values with probability s ** d.

*Top-down phase.* A set's *region* is its shortest prefix, of at least ``min_depth`` values, shared
by only a few sets. The depth is therefore adaptive: it grows where near-duplicates or boilerplate
make a prefix hot. Candidates are the sets within a region, plus neighbours in sort order, which
share the longest prefixes.

*Bottom-up phase.* Longer prefixes separate sets that would have collided at ``min_depth``. Once the
top-down edges have merged the near-duplicates, each bucket (a prefix of ``min_depth`` values) is
revisited for sets that are still in different components. Hot prefixes therefore do not increase
:meth:`LshForest.miss_chance`.

Sets are rows with the columns ``node``, ``size``, ``signature`` and ``sketch``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from wardcast.llm.arrays import flatten_bytes
from wardcast.scratch import materialise

# Members of a hot bucket are compared in blocks of roughly this size.
BLOCK_SIZE = 4_096
SHINGLES_PER_BATCH = 512
# Probability that the sketch prefilter rejects a pair exactly at the similarity threshold.
SKETCH_FALSE_NEGATIVE_RATE = 1e-6

_VALUE_DTYPE = np.dtype(">u2")
# 2 ** 32 divided by the golden ratio, the standard multiplicative hashing constant.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LshForest:
    """An LSH forest in which a prefix is *hot* if more than ``region_size`` sets share it.

    Similar sets share a prefix in many trees. Within hot buckets, the bottom-up phase therefore
    only needs sets that are hot in at least ``crowded_trees`` trees, which skips most sets that
    merely contain some boilerplate.
    """

    trees: int = 32
    min_depth: int = 4
    max_depth: int = 8
    region_size: int = 16
    crowded_trees: int = 3

    def __post_init__(self):
        if (
            min(self.trees, self.region_size, self.min_depth) < 1
            or self.min_depth > self.max_depth
        ):
            raise ValueError(f"Sizes must be positive, and the depths in order: {self}")

    def miss_chance(self, similarity: float) -> float:
        """Return a corpus-independent upper bound on the false negative rate at ``similarity``."""
        collision_pmf = _binomial_pmf(self.trees, similarity**self.min_depth)
        return (
            sum(collision_pmf[: max(1, self.crowded_trees)])
            + SKETCH_FALSE_NEGATIVE_RATE
        )

    def sign(self, hashes: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the MinHash signature and 1-bit MinHash sketch of a set of 64-bit hashes."""
        hashes = hashes.astype(np.uint32)
        min_hashes = np.full_like(self._factors, 2**32 - 1)
        for start in range(0, len(hashes), SHINGLES_PER_BATCH):
            permuted = hashes[start : start + SHINGLES_PER_BATCH, None] * self._factors
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        values = min_hashes * _HASH_MULTIPLIER >> 16
        sketch = (
            np.packbits(values >= 1 << 15)
            .tobytes()
            .ljust(8 * self._sketch_words, b"\0")
        )
        return values.astype(_VALUE_DTYPE).tobytes(), np.frombuffer(sketch, np.int64)

    def plant(self, sets: DataFrame) -> DataFrame:
        """Build an index entry for each set and tree in which its bucket (``stem``) is shared."""
        bucket_keys = (
            xxhash64(lit(t), self._prefix(t, self.min_depth)) for t in range(self.trees)
        )
        entries = sets.select(
            "node", posexplode(array(*bucket_keys)).alias("tree", "stem")
        )
        # Materialise first: Spark cannot split a skewed join key when the input is an aggregation.
        shared_buckets = materialise(
            entries.groupBy("stem").count().filter("count > 1")
        )
        is_hot = (col("count") > self.region_size).alias("is_crowded")
        node_buckets = (
            entries.join(shared_buckets, "stem")
            .groupBy("node")
            .agg(
                collect_list(struct("tree", "stem", is_hot)).alias("places"),
                count_if(is_hot).alias("n_crowded"),
            )
        )
        exploded = materialise(sets.join(node_buckets, "node")).select(
            "*", inline("places")
        )
        label = self._prefix(col("tree"), self.max_depth).alias("label")
        item = struct("node", "size", "sketch").alias("item")
        return exploded.select("stem", label, item, "is_crowded", "n_crowded")

    def descend(self, entries: DataFrame, min_percent: int) -> DataFrame:
        """Return the top-down candidate pairs ``a``, ``b`` with their sketch ``distance``.

        Candidates share a region or are adjacent in sort order, and pass the prefilter.
        """

        def generate_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            overlap = []
            for batch in batches:
                rows = pa.concat_batches([*overlap, batch])
                overlap = [rows[-self.region_size :]]
                for pair_indices in self._neighbours(rows):
                    yield pa.record_batch(
                        [rows["item"].take(side) for side in pair_indices], ["a", "b"]
                    )

        # Each tree breaks label ties differently, so near-duplicates get many distinct neighbours.
        sort_keys = [col("label"), xxhash64("stem", "item.node")]
        # Only hot buckets may span partitions; the bottom-up phase recovers the pairs this misses.
        split_keys = (when(col("is_crowded"), column) for column in sort_keys)
        trees = entries.repartitionByRange("stem", *split_keys).sortWithinPartitions(
            "stem", *sort_keys
        )
        pairs = trees.mapInArrow(
            generate_candidates, entries.selectExpr("item AS a", "item AS b").schema
        )
        node_cols = (col(f"{side}.node").alias(side) for side in "ab")
        return pairs.filter(self._is_plausible(min_percent)).select(
            *node_cols, self._distance()
        )

    def ascend(
        self, entries: DataFrame, roots: DataFrame, min_percent: int
    ) -> DataFrame:
        """Return each ``node`` that shares a bucket with a candidate under a different ``root``.

        Both nodes are returned with ``hub``, the root of that bucket's largest component. The hub
        component is never compared with itself, so already merged near-duplicates are cheap.
        """
        is_eligible = ~col("is_crowded") | (col("n_crowded") >= self.crowded_trees)
        with_roots = entries.filter(is_eligible).join(
            roots, col("item.node") == col("node"), "left"
        )
        members = materialise(
            with_roots.selectExpr("stem", "item", "nvl(root, item.node) AS root")
        )
        component_sizes = members.groupBy("stem", "root").count()
        bucket_stats = component_sizes.groupBy("stem").agg(
            count("*").alias("n_groups"),
            F.max(struct("count", "root")).root.alias("hub"),
            ceil(F.sum("count") / BLOCK_SIZE).alias("n_blocks"),
        )
        candidates = materialise(
            members.join(materialise(bucket_stats.filter("n_groups > 1")), "stem")
        )
        all_blocks_expr = "explode(sequence(0, n_blocks - 1)) AS block"
        hash_block_expr = "pmod(xxhash64(item.node), n_blocks) AS block"
        item_expr = "struct(item.*, root, hub)"
        non_hub = candidates.filter("root <> hub").selectExpr(
            "stem", all_blocks_expr, f"{item_expr} AS a"
        )
        salted = candidates.selectExpr(
            "stem", hash_block_expr, f"{item_expr} AS b"
        ).toDF("b_stem", "b_block", "b")
        join_condition = expr("stem = b_stem AND block = b_block AND a.root <> b.root")
        join_condition &= self._is_plausible(min_percent)
        matched = non_hub.join(salted.hint("merge"), join_condition, "left_semi").union(
            salted.join(non_hub.hint("merge"), join_condition, "left_semi")
        )
        return matched.select("a.hub", "a.node", "a.root", "a.size").distinct()

    def _distance(self) -> Column:
        """Return the Hamming distance between the sketches of ``a`` and ``b``."""
        bit_counts = (
            f"bit_count(a.sketch[{n}] ^ b.sketch[{n}])"
            for n in range(self._sketch_words)
        )
        return expr(" + ".join(bit_counts)).alias("distance")

    def _is_plausible(self, min_percent: int) -> Column:
        distance_cdf = accumulate(
            _binomial_pmf(len(self._factors), (100 - min_percent) / 200)
        )
        max_distance = sum(p < 1 - SKETCH_FALSE_NEGATIVE_RATE for p in distance_cdf)
        sizes = ["a.size", "b.size"]
        size_filter = 100 * least(*sizes) >= min_percent * greatest(*sizes)
        return size_filter & (self._distance() <= max_distance)

    def _neighbours(
        self, rows: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of candidate pairs in sorted ``rows``, at offsets 1, 2, 3 and so on."""
        labels = (
            flatten_bytes(rows["label"])[0].view(_VALUE_DTYPE).reshape(len(rows), -1)
        )
        bucket_keys = rows["stem"].to_numpy()
        size = self.region_size
        adjacent_lcp = (labels[1:] == labels[:-1]).cumprod(axis=1).sum(axis=1)
        adjacent_lcp = np.pad(
            adjacent_lcp * (bucket_keys[1:] == bucket_keys[:-1]), (0, size)
        )
        # lcp[i, n] is the length of the longest common prefix of row i and the next n + 1 rows.
        lcp = np.minimum.accumulate(sliding_window_view(adjacent_lcp, size), axis=1)
        hot_depth = sliding_window_view(np.pad(lcp[:, -1], (size, 0)), size + 1).max(
            axis=1
        )
        depth = np.maximum(hot_depth + 1, self.min_depth)
        for offset in range(1, size + 1):
            indices = np.flatnonzero(
                lcp[:, offset - 1] >= (depth if offset > 1 else self.min_depth)
            )
            yield indices, indices + offset

    def _prefix(self, tree: Column | int, depth: int) -> Column:
        width = _VALUE_DTYPE.itemsize
        return substring("signature", tree * self.max_depth * width + 1, depth * width)

    @cached_property
    def _factors(self) -> np.ndarray:
        """MinHash multipliers. Each is odd, so multiplying by it permutes the 32-bit values."""
        seeds = range(self.trees * self.max_depth)
        return np.array(
            [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in seeds], np.uint32
        )

    @property
    def _sketch_words(self) -> int:
        return math.ceil(self.trees * self.max_depth / 64)


def _binomial_pmf(n: int, p: float) -> list[float]:
    """Return the probabilities of 0 to ``n`` successes in ``n`` trials."""
    distribution = np.ones(1)
    for _ in range(n):
        distribution = np.convolve(distribution, [1 - p, p])
    return distribution.tolist()
