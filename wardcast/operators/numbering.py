"""Distributed row numbering for groups that may be too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from wardcast.scratch import coalesce_if_small, materialise


def with_sequence(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Materialise ``df`` and add ``output_col``, a zero-based row index for joining adjacent rows.

    Rows are sorted by ``order_by`` into evenly sized range partitions, regardless of key skew. The
    window and broadcast that convert local indices to global ones hold one row per partition. If
    ``max_rows`` is given, small partitions are coalesced before materialising.
    """
    partitioned_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    sorted_df = materialise(coalesce_if_small(partitioned_df, max_rows))
    n_preceding = F.sum("n").over(Window.orderBy("_range")) - col("n")
    offsets = materialise(
        sorted_df.groupBy("_range")
        .agg(count("*").alias("n"), F.min("_id").alias("first"))
        .select("_range", (n_preceding - col("first")).alias("_shift"))
    )
    row_index = (col("_id") + col("_shift")).alias(output_col)
    return sorted_df.join(broadcast(offsets), "_range").select(*df.columns, row_index)
