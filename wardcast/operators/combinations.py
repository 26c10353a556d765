"""Co-occurrence and readmission rates for combinations of past conditions.

Each condition set is encoded as a bitmask. Stays are aggregated by exact bitmask first, so later
steps process at most 2 ** 11 rows, or 3 ** 11 after exploding subsets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    product,
    transform,
    try_divide,
    when,
)

from wardcast.operators.cohorts import discharged_examples
from wardcast.operators.outcomes import readmission_counts, with_readmission_rate
from wardcast.schema import CONDITION_FEATURES, CONDITIONS
from wardcast.scratch import materialise


def condition_combinations(stays: DataFrame) -> DataFrame:
    """Compute support and readmission metrics for each condition set among discharged stays.

    A stay counts towards every non-empty subset of its past conditions. ``lift`` is the set's
    observed frequency over that expected under independence. ``rate_ratio`` is its readmission
    rate over the highest rate among its subsets with one condition removed.
    """
    bits = [1 << i for i in range(len(CONDITIONS))]
    member_bits = F.filter(lit(bits), lambda bit: col("set").bitwiseAND(bit) > 0)
    subsets = aggregate(
        member_bits,
        array(lit(0)),
        lambda acc, bit: concat(acc, transform(acc, lambda subset: subset + bit)),
    )
    bitmask = sum(
        col(name) * bit for name, bit in zip(CONDITION_FEATURES, bits, strict=True)
    )
    support = materialise(
        with_readmission_rate(
            discharged_examples(stays)
            .groupBy(bitmask.alias("set"))
            .agg(*readmission_counts())
            .withColumn("set", explode(subsets))
            .groupBy("set")
            .agg(*(F.sum(name).alias(name) for name in ("n_stays", "n_readmitted")))
        ).withColumn(
            "share", col("n_stays") / F.max("n_stays").over(Window.partitionBy())
        )
    )

    member_support = support.selectExpr("set AS member", "share AS member_share")
    subset_rates = support.selectExpr("set AS rest", "readmission_rate AS rest_rate")
    names = (
        when(col("set").bitwiseAND(bit) > 0, name)
        for name, bit in zip(CONDITIONS, bits)
    )
    set_size = bit_count("set")
    return (
        support.withColumn("member", explode(member_bits))
        .join(member_support, "member")
        .join(subset_rates, expr("rest = set - member"))
        .groupBy(support.columns)
        .agg(
            product("member_share").alias("by_chance"),
            F.max("rest_rate").alias("best_rate"),
        )
        .select(
            concat_ws(",", *names).alias("conditions"),
            set_size.alias("n_conditions"),
            "n_stays",
            "n_readmitted",
            "readmission_rate",
            (col("share") / col("by_chance")).alias("lift"),
            when(set_size > 1, try_divide("readmission_rate", "best_rate")).alias(
                "rate_ratio"
            ),
        )
    )
