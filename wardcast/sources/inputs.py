"""Typed readers for the input tables, each ``<name>.parquet`` (a file or folder) in ``data_dir``.

Source postcodes are space-padded. Trailing spaces are trimmed once on read, so downstream code
compares them exactly.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import rtrim

from wardcast import schema
from wardcast.operators.stays import open_stays
from wardcast.sources.text_files import read_text_lines
from wardcast.sources.warehouse import Warehouse

INPUT_SCHEMAS = {
    "admissions": schema.ADMISSIONS,
    "admission_feed": schema.ADMISSION_FEED,
    "risk_scores": schema.RISK_SCORES,
    "candidate_stays": schema.CANDIDATE_STAYS,
    "patients": schema.PATIENTS,
    "export_lines": schema.EXPORT_LINES,
}


def read_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored stays. ``data_dir`` may also be the ``out_dir`` of a job that wrote them."""
    table = Warehouse(spark, data_dir)["admissions"]
    return table.read() if table.exists() else _read(spark, data_dir, "admissions")


def read_open_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter :func:`read_admissions` to open stays, a single partition in a warehouse table."""
    return open_stays(read_admissions(spark, data_dir))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "admission_feed")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "risk_scores")


def read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "candidate_stays")


def read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "patients")


def read_export_lines(
    spark: SparkSession, data_dir: str, text_files: bool = False
) -> DataFrame:
    """Read the ``export_lines`` table, or the raw files in ``data_dir`` if ``text_files``."""
    if text_files:
        return read_text_lines(spark, data_dir)
    return _read(spark, data_dir, "export_lines")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, options: Mapping[str, object]
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(**options)
    # The file stream source rejects a single-file path, but accepts a glob that matches one.
    return trim_postcodes(reader.parquet(f"{data_dir}/{{{name}}}.parquet"))


def trim_postcodes(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("postcode", rtrim("postcode")) if "postcode" in df.columns else df
    )


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(INPUT_SCHEMAS[name])
    return trim_postcodes(reader.parquet(f"{data_dir}/{name}.parquet"))
