"""Jobs that report Red/Amber/Green (RAG) ratings for inpatients. Unscored patients are Green."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators import reports, scores
from wardcast.policy import AS_OF
from wardcast.sources.inputs import read_admissions, read_open_stays, read_scores
from wardcast.sources.views import VIEWS, register_views_from_dir


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored risk score and RAG rating of each open stay."""
    return reports.risk_report(read_open_stays(spark, data_dir))


def risk_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean risk of open stays and its RAG rating, grouped by age."""
    return reports.risk_by_age(read_open_stays(spark, data_dir))


def risk_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean risk of open stays and its RAG rating, grouped by postcode."""
    return reports.risk_by_postcode(read_open_stays(spark, data_dir))


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the feature and report views in the session and return their column and row counts.

    If ``data_dir`` is another job's ``out_dir``, the views reflect the table that job writes.
    """
    register_views_from_dir(spark, data_dir)
    count_queries = [
        f"SELECT '{name}' AS view_name, {len(spark.table(name).columns)} AS n_columns,"
        f" count(*) AS n_rows FROM {name}"
        for name in VIEWS
    ]
    return spark.sql(" UNION ALL ".join(count_queries))


def risk_rollup_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up RAG counts of open stays at postcode, district, area and hospital level."""
    return reports.risk_rollup(read_open_stays(spark, data_dir))


def top_risk_per_postcode(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the ``top`` open stays with the highest readmission risk in each postcode."""
    return reports.top_risk_per_postcode(read_open_stays(spark, data_dir), top)


def risk_by_postcode_history(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = 184
) -> DataFrame:
    """Rebuild the postcode report as of each of the last ``days`` days (six months by default)."""
    start_date = as_of - timedelta(days - 1)
    return reports.risk_by_postcode_history(
        read_admissions(spark, data_dir),
        read_scores(spark, data_dir),
        start_date,
        as_of,
    )


def rag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the RAG rating changes between consecutive scores of each stay."""
    return scores.rag_changes(read_scores(spark, data_dir))
