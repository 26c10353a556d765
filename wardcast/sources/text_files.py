"""Read a folder of text files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from wardcast.operators.skew import prepare_lookup
from wardcast.scratch import materialise

_FILE_SPLIT_KEY = ["file_path", "file_block_start"]


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``line_id``, ``file_name`` and ``line_text`` for every line under ``path``.

    IDs are sequential from 1 across the files in name order. Large files are still read in
    parallel: each split numbers its own lines, and only one row per split is globally sorted to
    compute its offset.
    """
    lines = materialise(
        spark.read.text(path).select(
            *(f"_metadata.{name}" for name in ("file_name", *_FILE_SPLIT_KEY)),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    running_line_count = F.sum("n_lines").over(Window.orderBy(_FILE_SPLIT_KEY))
    offsets = (
        lines.groupBy(_FILE_SPLIT_KEY)
        .agg(count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .select(
            *_FILE_SPLIT_KEY,
            (running_line_count - col("last_position")).alias("offset"),
        )
    )
    return lines.join(prepare_lookup(offsets), _FILE_SPLIT_KEY).select(
        (col("position") + col("offset")).alias("line_id"), "file_name", "line_text"
    )
