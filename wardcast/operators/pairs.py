"""Self-joins that pair each stay with the patient's earlier or later stays.

The output is quadratic in the length of a patient's history, which is bounded by one stay per
admission date. These joins are for ad hoc analysis: no feature or label depends on them.

Histories are split into blocks, and the block is part of the join key. This spreads a long history
over many tasks and skips blocks outside a stay's position range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
)

from wardcast.functions.timeline import later_stay_count, timeline_window
from wardcast.operators.stays import discharged_stays
from wardcast.schema import STAY_KEY

BLOCK_SIZE = 64
_PAIRED_STAY_COLUMNS = ["admission_date", "discharge_date", "is_emergency"]


def prior_stays(stays: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Pair each stay with the patient's earlier stays, or with nulls if there are none."""
    numbered = _number_stays(stays)
    anchors = numbered.withColumns({"first": lit(0), "last": col("position") - 1})
    pairs = _join_paired_stays(anchors, numbered, "prior", block_size)
    return pairs.withColumn(
        "days_before", datediff("admission_date", "prior_admission_date")
    )


def later_stays(stays: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Pair each discharged stay with the patient's later stays, or with nulls if there are none."""
    numbered = _number_stays(stays)
    anchors = discharged_stays(numbered).withColumns(
        {"first": col("position") + 1, "last": col("position") + col("n_later")}
    )
    pairs = _join_paired_stays(anchors, numbered, "later", block_size)
    return pairs.withColumn(
        "days_after", datediff("later_admission_date", "admission_date")
    )


def _number_stays(stays: DataFrame) -> DataFrame:
    return stays.select("patient_id", *_PAIRED_STAY_COLUMNS).withColumns(
        {
            "position": row_number().over(timeline_window()) - 1,
            "n_later": later_stay_count(),
        }
    )


def _join_paired_stays(
    anchors: DataFrame, numbered: DataFrame, prefix: str, block_size: int
) -> DataFrame:
    """Left-join each anchor to the patient's stays at positions ``first`` to ``last``."""

    def block_index(position: Column) -> Column:
        return floor(position / block_size)

    # An empty range still explodes to one block, so the left join emits a single row of nulls.
    blocks = sequence(block_index(col("first")), block_index(greatest("first", "last")))
    anchor_blocks = anchors.select(
        *STAY_KEY, "first", "last", explode(blocks).alias("block")
    )

    rename_map = {name: f"{prefix}_{name}" for name in _PAIRED_STAY_COLUMNS}
    paired_stays = numbered.withColumnsRenamed(
        {"patient_id": "partner_patient", **rename_map}
    )
    join_condition = (
        (col("patient_id") == col("partner_patient"))
        & (col("block") == block_index(col("position")))
        & col("position").between(col("first"), col("last"))
    )
    # Force a sort-merge join: a broadcast join would leave all of a patient's blocks in one task.
    pairs = anchor_blocks.join(paired_stays.hint("merge"), join_condition, "left")
    return pairs.select(*STAY_KEY, *rename_map.values())
