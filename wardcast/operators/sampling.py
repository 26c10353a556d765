"""Exact-size stratified sampling that is independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, row_number

from wardcast.functions.draws import KeyedRandom
from wardcast.operators.skew import (
    broadcast_if_small,
    has_group_limit_pushdown,
    top_per_group,
)
from wardcast.policy import SEED
from wardcast.scratch import materialise

ROWS_PER_BUCKET = 10_000
MAX_BUCKETS = 250_000


def sample_draw_sql(key: Sequence[str], seed: int = SEED) -> str:
    """Return SQL for a keyed uniform draw from 0 to 1. Samples take the lowest draws per class."""
    return KeyedRandom(seed, key).uniform_sql("sample")


def sample_draw(key: Sequence[str], seed: int = SEED) -> Column:
    return expr(sample_draw_sql(key, seed))


def class_sizes(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1."""
    return tuple(
        df.agg(*(count_if(col(label_col) == value) for value in (0, 1))).first()
    )


def cap_per_class(
    df: DataFrame, label_col: str, key: Sequence[str], n: int, seed: int = SEED
) -> DataFrame:
    """Sample at most ``n`` rows per class of a 0/1 label. Smaller classes are kept in full."""
    with_draws = df.withColumn("draw", sample_draw(key, seed))
    if has_group_limit_pushdown(df, n):
        return top_per_group(with_draws, [label_col], ["draw", *key], n).select(
            df.columns
        )
    with_draws = materialise(with_draws)
    return _take_lowest_draws(with_draws, label_col, key, n, with_draws.count()).select(
        df.columns
    )


def balance_classes(
    df: DataFrame, label_col: str, key: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Randomly downsample the majority class of a 0/1 label to the size of the minority class."""
    with_draws = materialise(df.withColumn("draw", sample_draw(key, seed)))
    sizes = class_sizes(with_draws, label_col)
    return _take_lowest_draws(
        with_draws, label_col, key, min(sizes), sum(sizes)
    ).select(df.columns)


def _take_lowest_draws(
    with_draws: DataFrame, label_col: str, key: Sequence[str], n: int, n_rows: int
) -> DataFrame:
    """Return the ``n`` rows with the lowest draws per class, without sorting a whole class.

    A histogram of the draws identifies the buckets that fit entirely in the sample. Only the
    boundary bucket of each class has to be ranked.
    """
    n_buckets = min(n_rows // ROWS_PER_BUCKET + 1, MAX_BUCKETS)
    bucketed = with_draws.withColumn("bucket", floor(col("draw") * n_buckets))

    cumulative_size = F.sum("size").over(
        Window.partitionBy(label_col).orderBy("bucket")
    )
    quotas = (
        bucketed.groupBy(label_col, "bucket")
        .agg(count("*").alias("size"))
        .withColumn("quota", n - (cumulative_size - col("size")))
        .filter(col("quota") > 0)
    )

    def join_buckets(buckets: DataFrame) -> DataFrame:
        return bucketed.join(
            broadcast_if_small(buckets, 2 * n_buckets), [label_col, "bucket"]
        )

    within_quota = col("size") <= col("quota")
    position = row_number().over(
        Window.partitionBy(label_col, "bucket").orderBy("draw", *key)
    )
    ranked = join_buckets(quotas.filter(~within_quota)).withColumn("position", position)
    remainder = ranked.filter(col("position") <= col("quota")).drop("position")
    return join_buckets(quotas.filter(within_quota)).unionByName(remainder)
