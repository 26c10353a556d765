"""Red/Amber/Green (RAG) risk reports on the patients in hospital.

Unscored stays and groups with no scored stays are rated Green. Means ignore missing risks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    first,
    greatest,
    lead,
    least,
    lit,
    map_from_arrays,
    sequence,
    try_divide,
    unix_date,
)

from wardcast.functions.postcodes import area, district
from wardcast.functions.risk import rag, risk_percent
from wardcast.operators.scores import SCORING_ORDER, storable_scores
from wardcast.operators.skew import last_per_key, top_per_group
from wardcast.operators.stays import open_stays
from wardcast.policy import AMBER_THRESHOLD, RED_THRESHOLD
from wardcast.schema import STAY_KEY


def with_rag(
    df: DataFrame,
    risk_col: str = "risk",
    amber: float = AMBER_THRESHOLD,
    red: float = RED_THRESHOLD,
) -> DataFrame:
    return df.withColumn("rag", rag(risk_col, amber, red))


def with_risk_percent(df: DataFrame, risk_col: str = "risk") -> DataFrame:
    return df.withColumn("risk_percent", risk_percent(risk_col))


def mean_risk_by(stays: DataFrame, group_col: str) -> DataFrame:
    """Return the mean ``risk`` of open stays grouped by ``group_col``."""
    return open_stays(stays).groupBy(group_col).agg(avg("risk").alias("risk"))


def rated_open_stays(stays: DataFrame) -> DataFrame:
    """Return open stays with their numeric risk, formatted percentage and RAG rating."""
    return _with_rating_columns(
        open_stays(stays).select(*STAY_KEY, "age", "postcode", "risk")
    )


def risk_report(stays: DataFrame) -> DataFrame:
    return rated_open_stays(stays).drop("risk")


def risk_by_age(stays: DataFrame) -> DataFrame:
    return _with_rating_columns(mean_risk_by(stays, "age")).drop("risk")


def risk_by_postcode(stays: DataFrame) -> DataFrame:
    return _with_rating_columns(mean_risk_by(stays, "postcode")).drop("risk")


REPORTS = {
    report.__name__: report for report in (risk_report, risk_by_age, risk_by_postcode)
}


def risk_rollup(stays: DataFrame) -> DataFrame:
    """Roll up RAG counts and mean risk of open stays by postcode, district, area and overall."""
    risk, postcode = col("risk"), col("postcode")
    count_exprs = {
        "n_open": count("*"),
        "n_red": count_if(rag("risk") == "Red"),
        "n_amber": count_if(rag("risk") == "Amber"),
        "n_green": count_if(rag("risk") == "Green"),
        "n_unscored": count_if(risk.isNull()),
    }
    by_postcode = (
        open_stays(stays)
        .groupBy("postcode")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.sum(risk).alias("risk_total"),
        )
    )
    geo_levels = map_from_arrays(
        lit(["postcode", "district", "area", "all"]),
        array(postcode, district(postcode), area(postcode), lit("")),
    )
    mean_risk = try_divide(F.sum("risk_total"), F.sum("n_open") - F.sum("n_unscored"))
    rolled_up = (
        by_postcode.select("*", explode(geo_levels).alias("geo_level", "geo_code"))
        .groupBy("geo_level", "geo_code")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            mean_risk.alias("mean_risk"),
        )
    )
    return with_rag(rolled_up, "mean_risk")


def top_risk_per_postcode(stays: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` scored open stays by risk per postcode. Earlier admissions win ties."""
    scored = open_stays(stays).filter(col("risk").isNotNull())
    order = [desc("risk"), "admission_date", "patient_id"]
    detail_cols = [*STAY_KEY, "age", "risk"]
    top_stays = top_per_group(
        scored.select("postcode", *detail_cols), ["postcode"], order, k, "risk_rank"
    )
    return with_rag(top_stays.select("postcode", "risk_rank", *detail_cols))


def risk_by_postcode_history(
    stays: DataFrame, scores: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build the postcode report for each day in a range, using scores as of the end of that day.

    Each stay is split into intervals of constant risk, which are then exploded into days and
    partially aggregated within the same task.
    """
    in_hospital = stays.select(
        *STAY_KEY,
        "postcode",
        greatest("admission_date", lit(start_date)).alias("day"),
        least(date_sub("discharge_date", 1), lit(end_date)).alias("last_night"),
    ).filter(col("day") <= col("last_night"))

    effective_date = greatest(
        col("scored_at").cast("date"), "admission_date", lit(start_date)
    )
    dated_scores = (
        storable_scores(scores)
        .withColumn("day", effective_date)
        .filter(col("day") <= end_date)
    )
    daily_scores = last_per_key(dated_scores, [*STAY_KEY, "day"], SCORING_ORDER).drop(
        "scored_at"
    )

    # The stay row has a null risk, so it sorts first and starts an unscored interval.
    stay_window = Window.partitionBy(STAY_KEY).orderBy("day", "risk")
    intervals = (
        in_hospital.unionByName(daily_scores, allowMissingColumns=True)
        .select(
            first("postcode").over(stay_window).alias("postcode"),
            "risk",
            "day",
            least(
                date_sub(lead("day").over(stay_window), 1),
                first("last_night").over(stay_window),
            ).alias("until"),
        )
        .filter(col("postcode").isNotNull() & (col("day") <= col("until")))
    )
    report = (
        intervals.withColumn("report_date", _explode_days(col("day"), col("until")))
        .groupBy(date_from_unix_date("report_date").alias("report_date"), "postcode")
        .agg(
            count("*").alias("n_in_hospital"),
            count("risk").alias("n_scored"),
            avg("risk").alias("mean_risk"),
        )
    )
    return with_rag(report, "mean_risk")


def _with_rating_columns(df: DataFrame) -> DataFrame:
    return with_rag(with_risk_percent(df))


def _explode_days(start_date: Column, end_date: Column) -> Column:
    """Explode a date range into epoch days. Integer sequences are much cheaper than date ones."""
    return explode(sequence(unix_date(start_date), unix_date(end_date)))
