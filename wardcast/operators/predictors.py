"""Readmission rates and distribution drift for the model's predictors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, try_divide, when

from wardcast.functions.stays import is_discharged, is_open
from wardcast.operators.cohorts import discharged_examples, in_live_postcodes
from wardcast.operators.history import history_columns
from wardcast.operators.outcomes import readmission_counts, with_readmission_rate
from wardcast.schema import CONDITION_FEATURES, PREDICTORS

# Grouping sets of predictors. Each has low enough cardinality to fit in one task's memory.
_PREDICTOR_GROUPS = [
    ["postcode"],
    ["age", "emergencies_12m"],
    ["is_emergency", "emergency_30d", *CONDITION_FEATURES],
]


def readmission_rate_by_predictor(stays: DataFrame) -> DataFrame:
    """Return the observed readmission rate of discharged stays per predictor and value."""
    return with_readmission_rate(
        _count_by_value(discharged_examples(stays), readmission_counts())
    )


def predictor_drift(stays: DataFrame) -> DataFrame:
    """Measure each predictor's drift between open stays (*subjects*) and eligible ones (*pool*).

    ``distance`` is the total variation distance: 0 for identical distributions, 1 for disjoint
    ones, and null if either side is empty. ``n_unseen`` counts subjects whose value does not occur
    in the pool.
    """
    counts = _count_by_value(
        in_live_postcodes(stays.withColumns(history_columns()), stays),
        [
            count_if(is_open()).alias("n_subjects"),
            count_if(is_discharged()).alias("n_pool"),
        ],
    )
    all_predictors = stays.sparkSession.range(1, numPartitions=1).select(
        explode(lit(PREDICTORS)).alias("predictor")
    )

    def proportion(count_col: str) -> Column:
        return try_divide(
            count_col, F.sum(count_col).over(Window.partitionBy("predictor"))
        )

    return (
        counts.unionByName(all_predictors, allowMissingColumns=True)
        .withColumn("gap", F.abs(proportion("n_subjects") - proportion("n_pool")))
        .groupBy("predictor")
        .agg(
            F.sum(when(col("n_pool") == 0, col("n_subjects")).otherwise(0)).alias(
                "n_unseen"
            ),
            (F.sum("gap") / 2).alias("distance"),
        )
    )


def _count_by_value(df: DataFrame, count_exprs: list[Column]) -> DataFrame:
    """Aggregate ``count_exprs`` by ``predictor`` and ``predictor_value``.

    Grouping sets aggregate each row three times instead of sixteen, and only the totals are
    unpivoted. Predictors are never null, so a null means the predictor is not in that grouping set.
    """
    totals = df.groupingSets(_PREDICTOR_GROUPS, *PREDICTORS).agg(*count_exprs)
    count_cols = totals.columns[len(PREDICTORS) :]
    string_values = [
        (
            col(name)
            if name == "postcode"
            else col(name).cast("int").cast("string").alias(name)
        )
        for name in PREDICTORS
    ]
    return (
        totals.unpivot(count_cols, string_values, "predictor", "predictor_value")
        .filter(col("predictor_value").isNotNull())
        .groupBy("predictor", "predictor_value")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
