"""Recalibration and external validation of a model at a hospital it was not trained on.

Multiplying every stay's odds by one factor matches the mean risk to the local readmission rate and
preserves the patient ranking. This is recalibration in the large (Steyerberg et al., 2004).
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, explode, greatest, least, lit

from wardcast.operators.accuracy import roc_area
from wardcast.schema import LABEL
from wardcast.scratch import staged

# Scaling the odds has no effect on a risk of exactly 0 or 1, so risks are clipped by this margin.
MIN_RISK = 1e-9
# Each grid search pass refines the previous pass's bracket. Three passes give an error under 1e-8.
_FACTORS_PER_PASS, _PASSES = 65, 3
_LOG_FACTOR_RANGE = (-60, 60)


def clip_risk(risk: Column) -> Column:
    return least(greatest(risk, lit(MIN_RISK)), lit(1 - MIN_RISK))


def adjusted_risk(factor: Column | float) -> Column:
    risk = col("risk")
    return risk * factor / (risk * factor + (1 - risk))


def odds_factor(labelled: DataFrame) -> float:
    """Find the odds multiplier that matches the mean ``risk`` to the observed readmission rate.

    Returns 1 unless both labels are present.
    """
    (observed_rate,) = labelled.agg(avg(LABEL)).first()
    if observed_rate in (None, 0, 1):
        return 1.0
    bounds, n = _LOG_FACTOR_RANGE, col("count")
    mean_risk = F.sum(adjusted_risk(exp("log_factor")) * n) / F.sum(n)
    with staged(labelled.groupBy("risk").count()) as risk_counts:
        for _ in range(_PASSES):
            grid = explode(lit(np.linspace(*bounds, _FACTORS_PER_PASS).tolist()))
            curve = (
                risk_counts.withColumn("log_factor", grid)
                .groupBy("log_factor")
                .agg(mean_risk)
            )
            log_factors, means = np.array(sorted(curve.collect())).T
            upper_index = np.searchsorted(means, observed_rate).clip(1, len(means) - 1)
            bounds = log_factors[upper_index - 1 : upper_index + 1]
    return math.exp(np.interp(observed_rate, means, log_factors))


def validation_report(labelled: DataFrame) -> DataFrame:
    """Compute validation metrics before (``risk``) and after (``local_risk``) recalibration."""
    stacked = labelled.selectExpr(
        LABEL, "stack(2, 'before', risk, 'after', local_risk) (stage, risk)"
    )
    metrics = stacked.groupBy("stage").agg(
        count("*").alias("n_stays"),
        avg(LABEL).alias("readmitted_share"),
        avg("risk").alias("mean_risk"),
        avg((col("risk") - col(LABEL)) ** 2).alias("brier_score"),
    )
    return metrics.join(
        roc_area(stacked, ["stage"]).select("stage", "roc_area"), "stage"
    )
