"""Pack training examples into sequences subject to three capacity limits.

Each sequence has a limit on tokens, on segments (examples, which cannot attend to each other) and
on loss tokens (whose logits dominate memory use). This is vector bin packing, solved with the
dot-product heuristic (Panigrahy et al., 2011): fill one sequence at a time, always choosing the
example whose demand vector best aligns with the remaining capacity.

Examples are hash-partitioned into shards by key, and each shard is packed independently. The result
depends only on the rows, not on their order or partitioning, so tasks are safe to retry.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardcast.llm.arrays import lengths_to_offsets

# Larger shards reduce padding, but every placement scans the whole shard.
SHARD_EXAMPLES = 8_192


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"Every limit must be at least 1: {self}")


def pack_examples(
    examples: DataFrame,
    key: Sequence[str],
    limits: SequenceLimits = SequenceLimits(),
    max_examples: int | None = None,
) -> DataFrame:
    """Assign each example a ``sequence_id`` and ``offset``, replacing those columns if present.

    ``length`` is an example's token count, and ``loss_tokens`` the number that contribute to the
    loss; null or negative counts are treated as 0. Other columns pass through unchanged. Offsets
    are contiguous from 0, and sequence ids are unique but not consecutive. An example that exceeds
    a limit on its own gets nulls. Ties go to the lowest ``key``, and duplicate rows are each packed.

    ``max_examples`` is an upper bound on the row count; passing it avoids a pass to count the rows.
    """
    examples = examples.drop("sequence_id", "offset")
    max_examples = examples.count() if max_examples is None else max_examples
    n_shards = max(1, math.ceil(max_examples / SHARD_EXAMPLES))
    sharded = examples.select(
        pmod(xxhash64(*key, "length"), lit(n_shards)).cast("int").alias("shard"),
        *(greatest(name, lit(0)).alias(name) for name in ("length", "loss_tokens")),
        struct("*").alias("example"),
    )
    sort_keys = [(f"example.{name}", "ascending") for name in key]

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.take(pc.sort_indices(shard.flatten(), sort_keys))
        demands = np.column_stack(
            [shard["length"], np.ones(len(shard), int), shard["loss_tokens"]]
        )
        bins, offsets = place_by_dot_product(demands, np.array(astuple(limits)))
        columns = {
            "example": shard["example"],
            "sequence_id": pa.array(
                bins * n_shards + shard["shard"].to_numpy(), mask=offsets < 0
            ),
            "offset": pa.array(offsets, mask=offsets < 0),
        }
        return pa.table(columns)

    schema = (
        StructType([sharded.schema["example"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    # Assign shards to tasks round-robin; hash partitioning so few keys would cause skew.
    n_tasks = min(
        n_shards, int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    packed = (
        sharded.repartitionById(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    return packed.select("example.*", "sequence_id", "offset")


def place_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each item's bin and offset along the first dimension, or -1 if it fits in no bin.

    Dimensions are weighted by total demand, so the scarcest resource dominates the score. Items
    with identical demands are scored as one group and placed in input order.
    """
    unique_demands, group_ids, counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    queue = np.argsort(group_ids, kind="stable")
    queue_ends = lengths_to_offsets(counts)[1:]
    counts[(unique_demands > capacity).any(axis=1)] = 0
    normalised_demands = unique_demands / capacity
    weighted_demands = normalised_demands * (counts @ normalised_demands) / capacity
    demands_by_dim = np.ascontiguousarray(unique_demands.T)

    bins, offsets = np.full((2, len(demands)), -1)
    current_bin, free_capacity = 0, capacity
    for _ in range(counts.sum()):
        fits = (demands_by_dim <= free_capacity[:, None]).all(axis=0) & (counts > 0)
        if not fits.any():
            current_bin = current_bin + 1
            free_capacity = capacity
            fits = counts > 0
        best_group = np.where(fits, weighted_demands @ free_capacity, -1).argmax()
        item = queue[queue_ends[best_group] - counts[best_group]]
        bins[item], offsets[item] = current_bin, capacity[0] - free_capacity[0]
        counts[best_group] -= 1
        free_capacity = free_capacity - unique_demands[best_group]
    return bins, offsets


def assemble_sequences(
    packed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Assemble packed examples with ``token_ids`` into one training-ready row per sequence.

    ``input_ids``, ``segment_ids`` (1-based; 0 for padding) and ``loss_mask`` are padded to full
    length. The mask selects the last ``loss_tokens`` of each example. Examples that were not
    assigned to a sequence are excluded.
    """
    segments = sort_array(collect_list(struct("offset", "token_ids", "loss_tokens")))
    sequences = (
        packed.filter(isnotnull("sequence_id") & isnotnull("token_ids"))
        .groupBy("sequence_id")
        .agg(segments.alias("segments"), F.sum(size("token_ids")).alias("n_tokens"))
    )
    n_padding = (limits.tokens - col("n_tokens")).cast("int")

    def concat_and_pad(segment_fn, pad_value):
        values = flatten(transform("segments", segment_fn))
        return concat(values, array_repeat(lit(pad_value), n_padding))

    def build_loss_mask(segment):
        loss_start = size(segment.token_ids) - coalesce(segment.loss_tokens, lit(0))
        return transform(segment.token_ids, lambda _, position: position >= loss_start)

    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat_and_pad(lambda segment: segment.token_ids, pad_id).alias("input_ids"),
        concat_and_pad(lambda s, i: array_repeat(i + 1, size(s.token_ids)), 0).alias(
            "segment_ids"
        ),
        concat_and_pad(build_loss_mask, False).alias("loss_mask"),
    )
