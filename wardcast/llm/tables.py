"""Text table readers and helpers shared by the operators.

A documents table has ``doc_id`` and ``text``, plus ``lang`` for some operators. Operators ignore
any extra columns, so these may have any name. Filtering operators pass them through unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Spark's default batch sizes assume short rows and use gigabytes per task on long texts.
LONG_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for long rows and read ``<name>.parquet``."""
    configure_for_long_rows(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def configure_for_long_rows(spark: SparkSession) -> None:
    """Apply :data:`LONG_ROW_SETTINGS` without overriding values the user has set."""
    for key, value in LONG_ROW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def row_key(*content_cols: str) -> Column:
    """Build a key for joining results back to documents, even with null or duplicate ids.

    Keys sort by ``doc_id``, nulls last. Rows with the same id and ``content_cols`` share a key.
    """
    return struct(
        isnull("doc_id").alias("is_anonymous"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(*content_cols).alias("content"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
