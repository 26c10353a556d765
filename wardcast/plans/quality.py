"""Read-only jobs that report data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators import exports, scores, sketches, stays
from wardcast.operators.constraints import STAY_CONSTRAINTS
from wardcast.sources.inputs import (
    read_admissions,
    read_export_lines,
    read_feed,
    read_scores,
)


def export_rejected_lines(
    spark: SparkSession, data_dir: str, *, text_files: bool = False
) -> DataFrame:
    """List the rejected lines of a text export, each with its first validation error."""
    lines = read_export_lines(spark, data_dir, text_files)
    return exports.rejected_lines(exports.parse_lines(lines)).drop("line_text")


def feed_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw feed messages that would violate each constraint on insert."""
    return STAY_CONSTRAINTS.violations(
        read_feed(spark, data_dir), read_admissions(spark, data_dir)
    )


def score_run_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid risk scores, duplicate stay keys and unmatched stays per scoring run."""
    return scores.score_run_violations(
        read_scores(spark, data_dir), read_admissions(spark, data_dir)
    )


def stay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stays that overlap, were never closed, or have reversed dates or out-of-range risk."""
    return stays.stay_anomalies(read_admissions(spark, data_dir))


def approx_frequent_feed_patients(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter patient IDs that are too frequent in the feed to belong to one person."""
    return sketches.frequent_patients(read_feed(spark, data_dir), share)
