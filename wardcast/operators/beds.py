"""Hospital bed allocation and daily occupancy."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from wardcast.functions.stays import has_reversed_dates, is_open
from wardcast.operators.skew import broadcast_if_small
from wardcast.policy import AS_OF, BED_CAPACITY, FIRST_DAY
from wardcast.schema import CANDIDATE_KEY


def allocate_beds(
    candidates: DataFrame, as_of: date = AS_OF, capacity: int = BED_CAPACITY
) -> DataFrame:
    """Allocate beds to candidates that extend past ``as_of``, recording the result in ``outcome``.

    Beds are allocated in patient id order to each patient's first ongoing candidate, which becomes
    an open stay (``bed``). Other ongoing candidates are truncated to end on ``as_of``
    (``clipped``). Candidates that have already ended are unchanged (``ended``).
    """
    is_ongoing = is_open() | (col("discharge_date") > as_of)
    allocations = (
        candidates.filter(is_ongoing)
        .groupBy("patient_id")
        .agg(F.min("stay_no").alias("stay_no"))
        .orderBy("patient_id")
        .limit(capacity)
        .withColumn("has_bed", lit(True))
    )
    has_bed = col("has_bed").isNotNull()
    outcome = when(has_bed, "bed").when(is_ongoing, "clipped").otherwise("ended")
    discharge_date = when(~has_bed, least("discharge_date", lit(as_of)))
    return (
        candidates.join(
            broadcast_if_small(allocations, capacity), CANDIDATE_KEY, "left"
        )
        .withColumns({"outcome": outcome, "discharge_date": discharge_date})
        .select(*candidates.columns, "outcome")
    )


def daily_occupancy(
    stays: DataFrame,
    start_date: date = FIRST_DAY,
    as_of: date = AS_OF,
    capacity: int = BED_CAPACITY,
) -> DataFrame:
    """Count admissions, discharges and beds occupied overnight for every day of the period.

    Instead of exploding stays into days, occupancy is computed as a running total of daily
    admissions minus discharges. Events before the period are assigned to the day before
    ``start_date`` as an opening balance.
    """
    day_before_start = lit(start_date - timedelta(1))
    events = (
        stays.filter(~has_reversed_dates())
        .select(
            posexplode(array("admission_date", "discharge_date")).alias("side", "day")
        )
        .filter(col("day") <= as_of)
        .select("side", greatest("day", day_before_start).alias("census_date"))
    )
    date_spine = stays.sparkSession.range(
        (as_of - start_date).days + 1, numPartitions=1
    ).select(date_add(lit(start_date), col("id").cast("int")).alias("census_date"))
    occupancy = F.sum(col("n_admitted") - col("n_discharged")).over(
        Window.orderBy("census_date")
    )
    return (
        events.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("census_date")
        .agg(
            count_if(col("side") == 0).alias("n_admitted"),
            count_if(col("side") == 1).alias("n_discharged"),
        )
        .withColumn("n_occupied", occupancy)
        .withColumn("over_capacity", col("n_occupied") > capacity)
        .filter(col("census_date") > day_before_start)
    )
