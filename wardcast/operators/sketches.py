"""Distinct counts, quantiles and frequent ids computed from mergeable sketches and histograms."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    year,
)

from wardcast.functions.risk import is_probability
from wardcast.operators.scores import max_score_per_run

# 2^14 registers give a standard error of 0.8%, in at most 8 KB per sketch.
PATIENT_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Table-wide sketches are merged in two stages, so that no single task receives them all.
MERGE_BRANCHES = 256


def patient_sketches(stays: DataFrame) -> DataFrame:
    """Return the stay count and a HyperLogLog patient sketch per postcode and admission year."""
    return stays.groupBy(
        "postcode", year("admission_date").alias("admission_year")
    ).agg(
        count("*").alias("n_stays"),
        hll_sketch_agg("patient_id", PATIENT_SKETCH_BITS).alias("sketch"),
    )


def patients_by_postcode(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per postcode, for each year and for the period ``all``."""
    yearly = sketches.withColumn("period", col("admission_year").cast("string"))
    overall = sketches.groupBy("postcode").agg(
        lit("all").alias("period"),
        F.sum("n_stays").alias("n_stays"),
        hll_union_agg("sketch").alias("sketch"),
    )
    estimate = least(hll_sketch_estimate("sketch"), "n_stays")
    return yearly.unionByName(overall, allowMissingColumns=True).select(
        "postcode", "period", "n_stays", estimate.alias("approx_patients")
    )


def stay_length_quantiles(stays: DataFrame) -> DataFrame:
    """Return the p50, p90 and p99 length of discharged stays by postcode and emergency status.

    Lengths are whole days with low cardinality, so a histogram is as small as a quantile sketch,
    cheaper to build, and exact.
    """
    group_cols = ["postcode", "is_emergency"]
    histogram = (
        stays.withColumn("days", datediff("discharge_date", "admission_date"))
        .filter(col("days") >= 0)
        .groupBy(*group_cols, "days")
        .agg(count("*").alias("n"))
    )
    group_window = Window.partitionBy(group_cols)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("n").over(group_window.orderBy("days")),
            "total": F.sum("n").over(group_window),
        }
    )
    quantiles = [
        F.min(
            when(col("so_far") * 100 >= col("total") * percentile, col("days"))
        ).alias(f"p{percentile}_days")
        for percentile in (50, 90, 99)
    ]
    return cumulative.groupBy(group_cols).agg(F.sum("n").alias("n_stays"), *quantiles)


def risk_quantiles(scores: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 of the valid risks in each scoring run."""
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        "risk", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        max_score_per_run(scores.filter(is_probability(col("risk"))))
        .groupBy("scored_at")
        .agg(
            count("*").alias("n_scores"),
            *(
                quantiles[i].alias(f"p{percentile}_risk")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def frequent_patients(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return patient ids with a frequency of at least ``min_support``, with estimated row counts.

    Frequency is a fraction of the rows with a non-null id. Ids above half the threshold may appear
    as false positives. Runs in one pass, and each task emits only a fixed-size frequent-items
    sketch.
    """
    # The sketch's error is below 3.5 / n_tracked, which is an eighth of min_support.
    n_tracked = math.ceil(28 / min_support)
    k = math.ceil(2 / min_support)
    partial_sketches = (
        df.filter(col("patient_id").isNotNull())
        .withColumn("branch", spark_partition_id() % MERGE_BRANCHES)
        .groupBy("branch")
        .agg(
            count("*").alias("n_rows"),
            expr(f"approx_top_k_accumulate(patient_id, {n_tracked})").alias("sketch"),
        )
    )
    # Combining zero sketches fails, so group by a constant: empty input then produces no group.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n_rows").alias("n_rows"),
        expr(f"approx_top_k_combine(sketch, {n_tracked})").alias("sketch"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {k})")
    return (
        merged_sketch.select("n_rows", inline(top_k).alias("patient_id", "approx_rows"))
        .filter(col("approx_rows") >= col("n_rows") * (0.75 * min_support))
        .drop("n_rows")
    )
