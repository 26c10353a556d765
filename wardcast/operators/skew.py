"""Joins and per-group selections that tolerate skewed keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from wardcast.operators import bloom

# Lookup rows are narrow, so a hash table of this many stays well under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_TASK = 5_000_000
RANKING_SALTS = 256


def broadcast_if_small(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``lookup``, which has at most ``max_rows`` rows, for broadcast if it is small enough."""
    return broadcast(lookup) if max_rows <= MAX_BROADCAST_ROWS else lookup


def broadcast_or_merge(lookup: DataFrame, n_rows: int) -> DataFrame:
    """Like :func:`broadcast_if_small`, but force a sort-merge join for a large ``lookup``.

    Without a hint Spark decides by file size, and a few megabytes can hold millions of keys.
    """
    return broadcast(lookup) if n_rows <= MAX_BROADCAST_ROWS else lookup.hint("merge")


def prepare_lookup(lookup: DataFrame, max_rows: float = math.inf) -> DataFrame:
    """Broadcast or repartition ``lookup``, a narrow and usually smaller join side of unknown size.

    Spark estimates the size of a filtered or aggregated table from its input files, and would
    shuffle the other side before finding that it could broadcast. So the rows are counted first,
    and broadcast if within the limit. The count only selects the join strategy; nothing is cached.
    It is skipped if the caller's upper bound ``max_rows`` is within the limit.

    A large lookup needs a shuffle join, whose skewed partitions adaptive execution splits. It
    cannot do so while a side is still partitioned by the join key, so the lookup is repartitioned.
    """
    return _prepare_join_side(
        lookup, max_rows if max_rows <= MAX_BROADCAST_ROWS else lookup.count()
    )


def with_keys_in(
    rows: DataFrame, other: DataFrame, key: Sequence[str], n_other: int | None = None
) -> DataFrame:
    """Semi-join ``rows`` to ``other`` on ``key``, counting ``other`` unless ``n_other`` is given.

    Small key sets are broadcast. For larger ones, a Bloom filter is broadcast instead, and only the
    rows that pass it are shuffled.
    """
    return _filter_by_keys(rows, other, list(key), n_other, "left_semi")


def without_keys_in(
    rows: DataFrame, other: DataFrame, key: Sequence[str], n_other: int | None = None
) -> DataFrame:
    """Anti-join ``rows`` to ``other`` on ``key``, limiting shuffle like :func:`with_keys_in`."""
    return _filter_by_keys(rows, other, list(key), n_other, "left_anti")


def anti_join_unique_keys(
    rows: DataFrame, stored: DataFrame, key: Sequence[str], n_stored: int
) -> DataFrame:
    """Like :func:`without_keys_in`, but assume that ``key`` is unique in ``stored``.

    Unique keys cannot be skewed, so a large key set is shuffled just once, without being
    deduplicated or repartitioned first.
    """
    keys = broadcast_or_merge(stored.select(*key), n_stored)

    def anti_join(df: DataFrame) -> DataFrame:
        return df.join(keys, list(key), "left_anti").select(rows.columns)

    if not _should_use_bloom_filter(n_stored):
        return anti_join(rows)
    candidates, unmatched = bloom.split_by_bloom_filter(
        rows, _partition_for_bloom_filter(stored, n_stored), key, n_stored
    )
    return anti_join(candidates).union(unmatched)


def near_distinct_keys(
    rows: DataFrame, stored: DataFrame, key: Sequence[str], n_stored: int
) -> DataFrame:
    """Filter ``rows`` by the distinct keys in ``stored``, allowing false positives.

    Neither side's rows are shuffled; that is left to the downstream join.
    """
    if n_stored <= MAX_BROADCAST_ROWS:
        return with_keys_in(rows, stored, key, n_stored)
    return prefilter_for_join(
        rows, _partition_for_bloom_filter(stored, n_stored), key, n_stored
    )


def prefilter_for_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], n_other: int
) -> DataFrame:
    """Bloom-filter ``rows`` before a join if ``other`` (``n_other`` rows) is too big to broadcast.

    Every row whose ``key`` occurs in ``other`` is kept, so the join may have additional conditions.
    """
    return (
        bloom.split_by_bloom_filter(rows, other, key, n_other)[0]
        if _should_use_bloom_filter(n_other)
        else rows
    )


def sparse_left_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join a ``lookup`` that few ``rows`` match. Rows that cannot match skip the shuffle."""
    n_lookup = lookup.count()
    if not _should_use_bloom_filter(n_lookup):
        return rows.join(_prepare_join_side(lookup, n_lookup), list(key), "left")
    candidates, unmatched = bloom.split_by_bloom_filter(rows, lookup, key, n_lookup)
    joined = candidates.join(_prepare_join_side(lookup, n_lookup), list(key), "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, key: list[str], n_other: int | None, how: str
) -> DataFrame:
    keys, n_keys = other.select(key).distinct(), (
        other.count() if n_other is None else n_other
    )
    if n_keys > MAX_BROADCAST_ROWS:
        n_keys = keys.count()

    def apply_join(df: DataFrame) -> DataFrame:
        return df.join(_prepare_join_side(keys, n_keys), key, how).select(rows.columns)

    if not _should_use_bloom_filter(n_keys):
        return apply_join(rows)
    candidates, unmatched = bloom.split_by_bloom_filter(rows, other, key, n_keys)
    return (
        apply_join(candidates)
        if how == "left_semi"
        else apply_join(candidates).union(unmatched)
    )


def _partition_for_bloom_filter(keys: DataFrame, n_keys: int) -> DataFrame:
    """Coalesce ``keys``, since each task building a Bloom filter emits a copy of all its blocks."""
    return keys.coalesce(math.ceil(n_keys / ROWS_PER_TASK))


def _should_use_bloom_filter(n_keys: int) -> bool:
    return MAX_BROADCAST_ROWS < n_keys <= bloom.MAX_KEYS


def _prepare_join_side(lookup: DataFrame, n_rows: float) -> DataFrame:
    if n_rows <= MAX_BROADCAST_ROWS:
        return broadcast(lookup)
    return lookup.repartition(math.ceil(n_rows / ROWS_PER_TASK) + 1)


def with_exists_flag(
    rows: DataFrame, table: DataFrame, key: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` for whether ``key`` exists in ``table``, whose keys are unique.

    The table may be far larger, so it is semi-joined first to avoid shuffling all of it in the
    outer join.
    """
    matched_keys = with_keys_in(table.select(*key), rows, key).withColumn(
        name, lit(True)
    )
    return rows.join(prepare_lookup(matched_keys), list(key), "left").fillna(
        {name: False}
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by ``order``. Supports streaming.

    With map-side partial aggregation, a hot key shuffles only one row per task.
    """
    return _one_per_key(rows, key, order, F.max)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key when sorted by ``order``. See :func:`last_per_key`."""
    return _one_per_key(rows, key, order, F.min)


def _one_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*key, *order)]
    deduplicated = rows.groupBy(*key).agg(
        agg_func(struct(*order, *value_cols)).alias("picked")
    )
    return deduplicated.select(*key, "picked.*").select(rows.columns)


def has_group_limit_pushdown(rows: DataFrame, k: int) -> bool:
    """Return whether Spark limits each task's rows to ``k`` per group before the shuffle."""
    return k <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, numbered from 1 in ``rank_col``."""

    def take_top_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(rank_col, position).filter(col(rank_col) <= k)

    if not has_group_limit_pushdown(rows, k):
        rows = take_top_k(
            rows, *group_cols, pmod(xxhash64(*rows.columns), lit(RANKING_SALTS))
        )
    return take_top_k(rows, *group_cols)
