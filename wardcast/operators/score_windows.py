"""Daily score totals and the sliding-window aggregates derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, explode, lit

from wardcast.functions.risk import rag

_COUNTS = ["n_scores", "n_red", "n_amber"]


def add_to_daily_totals(totals: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the daily ``totals`` updated with new ``scores``."""
    risk = col("risk")
    increments = scores.select(
        col("scored_at").cast("date").alias("day"),
        lit(1).alias("n_scores"),
        (rag("risk") == "Red").cast("int").alias("n_red"),
        (rag("risk") == "Amber").cast("int").alias("n_amber"),
        risk.alias("risk_total"),
    )
    return _add_up(totals.unionByName(increments), "day")


def sliding_windows(totals: DataFrame, window_days: int) -> DataFrame:
    """Return the counts and ``mean_risk`` of each non-empty window of ``window_days`` days."""
    window_starts = array(*(date_sub("day", offset) for offset in range(window_days)))
    windows = _add_up(
        totals.withColumn("window_start", explode(window_starts)), "window_start"
    )
    mean_risk = col("risk_total") / col("n_scores")
    return windows.select("window_start", *_COUNTS, mean_risk.alias("mean_risk"))


def _add_up(df: DataFrame, group_col: str) -> DataFrame:
    return df.groupBy(group_col).agg(
        *(F.sum(name).alias(name) for name in (*_COUNTS, "risk_total"))
    )
