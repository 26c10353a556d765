"""Detect near-duplicates by the Jaccard similarity of word shingles (Broder, 1997).

Texts are split into words on ASCII whitespace, with A-Z lower-cased. A document's shingle set holds
a 64-bit hash of each distinct run of ``shingle_words`` words; a shorter text is a single shingle.
Documents with identical sets share one *node*, so exact duplicates cost no more than one document.

An LSH forest generates candidates, and every edge is verified against the two full sets. Each node
is first checked against two top-down candidates, which merges most of a near-duplicate cluster at
linear cost. The bottom-up phase then finds all nodes that may still have an edge to another
component. These are compared exactly, block by block, and tasks emit only the edges that merge
components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    explode,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardcast.llm.arrays import to_binary_array, concat_ranges
from wardcast.llm.graphs import to_star_edges, connected_components
from wardcast.llm.lsh_forest import LshForest
from wardcast.llm.tables import row_key
from wardcast.operators.skew import with_keys_in, without_keys_in
from wardcast.scratch import materialise

# Approximate shingles per comparison block, and the per-text overhead counted towards it.
BLOCK_SHINGLES = 1 << 19
ROW_SHINGLES = 256

_SIGNATURE_SCHEMA = "size long, digest binary, signature binary, sketch array<long>"
# 2 ** 64 divided by the golden ratio, the standard multiplicative hashing constant.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity settings. Texts match if their Jaccard similarity is at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                f"A shingle needs a word, and the share lies from 1 to 100: {self}"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes of the full text, in ascending order."""
        words = np.frombuffer(
            b"".join(map(xxhash.xxh3_64_digest, text.lower().split())), "<u8"
        )
        width = min(self.shingle_words, len(words))
        hashes = words[: len(words) - width + 1].copy()
        for offset in range(1, width):
            hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + words[
                offset : offset + len(hashes)
            ]
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def is_link(self, n_shared, left_size, right_size):
        """Return whether two sets meet the Jaccard threshold. Accepts scalars or arrays."""
        return 100 * n_shared >= self.min_percent * (left_size + right_size - n_shared)


def minhash_groups(
    docs: DataFrame,
    resemblance: JaccardConfig = JaccardConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that id is marked ``kept``.
    It is null only if every id in the component is null. Matches have no false positives; see
    :meth:`LshForest.miss_chance` for the false negative rate, and use shallower trees for
    thresholds well below 80%.

    A text that is null or has no words has no shingles and matches nothing. Texts are never
    truncated. Duplicate rows produce duplicate results, and empty input gives empty output.
    """
    rows, components = _cluster_shingle_sets(docs, resemblance, forest)
    min_ids = materialise(
        components.groupBy("root").agg(F.min("key.doc_id").alias("first"))
    )
    component_ids = materialise(
        components.join(min_ids, "root").select("digest", "first")
    )
    return rows.join(component_ids, "digest", "left").selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "nvl(first, key.doc_id) AS component_id",
        "component_id <=> key.doc_id AS kept",
    )


def drop_resembling(
    docs: DataFrame,
    resemblance: JaccardConfig = JaccardConfig(),
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`minhash_groups` component, keeping all columns.

    The row with the smallest id is kept (nulls last), with ties broken by a hash of the text.
    Rows without words belong to no component and are all kept, including duplicates.
    """
    rows, components = _cluster_shingle_sets(docs, resemblance, forest)
    canonical_keys = components.groupBy("root").agg(
        F.min("key").alias("key"), lit(True).alias("is_first")
    )
    key_counts = (
        rows.where("size > 0")
        .groupBy("key")
        .count()
        .join(canonical_keys, "key", "left")
    )
    # Most rows are kept, so match on the duplicate keys to avoid shuffling the rest.
    duplicate_keys = materialise(key_counts.where("is_first IS NULL OR count > 1"))
    keyed = docs.select(row_key("text").alias("key"), struct("*").alias("row"))
    deduplicated = with_keys_in(
        keyed, duplicate_keys.where("is_first"), ["key"]
    ).dropDuplicates(["key"])
    return (
        without_keys_in(keyed, duplicate_keys, ["key"])
        .union(deduplicated)
        .select("row.*")
    )


def _cluster_shingle_sets(
    docs: DataFrame, resemblance: JaccardConfig, forest: LshForest
) -> tuple[DataFrame, DataFrame]:
    """Cluster the documents' shingle sets into connected components.

    Return each row's ``key``, ``size`` and ``digest``, and each digest's smallest ``key`` and
    component ``root``.
    """
    texts = docs.select(row_key("text").alias("key"), "text")
    rows = materialise(_compute_signatures(texts, resemblance, forest))
    agg_exprs = (first(name).alias(name) for name in ("size", "signature", "sketch"))
    sets = (
        rows.where("size > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("key"), *agg_exprs)
    )
    sets = materialise(sets.withColumn("node", monotonically_increasing_id()))
    entries = forest.plant(sets.drop("digest", "key"))

    def get_node_texts(nodes: DataFrame) -> DataFrame:
        node_keys = materialise(
            sets.select("key", "node").join(nodes, "node", "left_semi")
        )
        matched = with_keys_in(texts, node_keys, ["key"]).dropDuplicates(["key"])
        return materialise(matched.join(node_keys, "key").select("node", "text"))

    pairs = materialise(
        _select_priority_pairs(forest.descend(entries, resemblance.min_percent))
    )
    pair_texts = get_node_texts(pairs.selectExpr("stack(2, a, b) AS node"))
    roots = connected_components(_verify_pairs(pairs, pair_texts, resemblance))
    candidates = materialise(forest.ascend(entries, roots, resemblance.min_percent))
    merged_roots = connected_components(
        _links_around_hubs(candidates, get_node_texts(candidates), resemblance)
    )

    # Both sides of each join are plain file scans, so Spark can split a skewed component.
    components = sets.selectExpr("digest", "key", "node AS root")
    for root_mapping in (roots, merged_roots):
        joined = components.join(root_mapping.toDF("root", "above"), "root", "left")
        components = joined.selectExpr("digest", "key", "nvl(above, root) AS root")
    return rows, materialise(components)


def _compute_signatures(
    texts: DataFrame, resemblance: JaccardConfig, forest: LshForest
) -> DataFrame:
    arrow_type = to_arrow_type(StructType.fromDDL(_SIGNATURE_SCHEMA))

    @arrow_udf(_SIGNATURE_SCHEMA)
    def minhash(values: pa.Array) -> pa.Array:
        sets = map(resemblance.shingles, to_binary_array(values).to_pylist())
        rows = [
            (len(shingles), xxhash.xxh3_128_digest(shingles), *forest.sign(shingles))
            for shingles in sets
        ]
        return pa.array(rows, arrow_type)

    return texts.select("key", minhash("text").alias("signed")).select(
        "key", "signed.*"
    )


def _select_priority_pairs(pairs: DataFrame) -> DataFrame:
    """Select each node's closest candidate, plus a random one to bridge tight subclusters."""
    symmetric_pairs = pairs.selectExpr(
        "stack(2, a, b, b, a) AS (node, partner)", "distance"
    )
    pair_hash = xxhash64("node", "partner")
    closest = min_by("partner", col("distance") + pair_hash / 2.0**64)
    selected = symmetric_pairs.groupBy("node").agg(
        array(closest, min_by("partner", pair_hash)).alias("two")
    )
    edges = selected.selectExpr("node", "explode(two) AS partner")
    return edges.selectExpr(
        "least(node, partner) AS a", "greatest(node, partner) AS b"
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, resemblance: JaccardConfig
) -> DataFrame:
    def compare_texts(*text_pair: bytes) -> bool:
        sets = list(map(resemblance.shingles, text_pair))
        return resemblance.is_link(
            len(np.intersect1d(*sets, assume_unique=True)), *map(len, sets)
        )

    @arrow_udf("boolean")
    def is_match(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        sides = (
            to_binary_array(side).to_pylist() for side in (left_texts, right_texts)
        )
        return pa.array(map(compare_texts, *sides), pa.bool_())

    for node_col in "ab":
        pairs = pairs.join(texts.toDF(node_col, f"{node_col}_text"), node_col)
    return pairs.where(is_match("a_text", "b_text")).select("a", "b")


def _links_around_hubs(
    doubts: DataFrame, texts: DataFrame, resemblance: JaccardConfig
) -> DataFrame:
    """Return edges between roots with the same connectivity as all matches within each ``hub``.

    Each tile compares a block of a hub's candidates with a block of those outside its component.
    """

    def compare_blocks(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        edges = [np.zeros((2, 0), np.int64)]
        if len(index_rows):
            index = _ShingleIndex(index_rows, resemblance)
            for root, text in zip(
                query_rows["root"].to_pylist(),
                to_binary_array(query_rows["text"]).to_pylist(),
            ):
                edges.append(
                    np.stack(np.broadcast_arrays(root, index.linked_roots(text)))
                )
        return pa.table(list(to_star_edges(np.hstack(edges))), ["a", "b"])

    def group_by_tile(
        nodes: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> GroupedData:
        blocks = {
            hashed_axis: pmod(xxhash64("node"), f"n_{hashed_axis}s"),
            replicated_axis: explode(
                sequence(lit(0), col(f"n_{replicated_axis}s") - 1)
            ),
        }
        return nodes.withColumns(blocks).groupBy("hub", "row", "column")

    is_non_hub = col("root") != col("hub")
    weight = (col("size") + ROW_SHINGLES) / BLOCK_SHINGLES
    grid_shapes = doubts.groupBy("hub").agg(
        ceil(F.sum(when(is_non_hub, weight))).alias("n_rows"),
        ceil(F.sum(weight)).alias("n_columns"),
    )
    nodes = doubts.join(materialise(grid_shapes), "hub").join(texts, "node")
    # Re-alias the columns, otherwise Spark cannot disambiguate the two sides of the cogroup.
    non_hub = nodes.where(is_non_hub).toDF(*nodes.columns)
    tiles = group_by_tile(non_hub, "row", "column").cogroup(
        group_by_tile(nodes, "column", "row")
    )
    return tiles.applyInArrow(compare_blocks, "a long, b long")


class _ShingleIndex:
    """Inverted shingle index for intersecting a query text with a whole block of texts at once."""

    def __init__(self, rows: pa.Table, resemblance: JaccardConfig):
        sets = list(
            map(resemblance.shingles, to_binary_array(rows["text"]).to_pylist())
        )
        shingles = np.concatenate(sets)
        self._sizes = np.array(list(map(len, sets)))
        order = np.argsort(shingles)
        self._shingles = shingles[order]
        self._holders = np.arange(len(sets)).repeat(self._sizes)[order]
        self._roots = rows["root"].to_numpy()
        self._resemblance = resemblance

    def linked_roots(self, text: bytes) -> np.ndarray:
        query = self._resemblance.shingles(text)
        starts, ends = (
            self._shingles.searchsorted(query, side) for side in ("left", "right")
        )
        postings = self._holders[concat_ranges(starts, ends - starts)]
        n_shared = np.bincount(postings, minlength=len(self._sizes))
        return np.unique(
            self._roots[self._resemblance.is_link(n_shared, len(query), self._sizes)]
        )
