"""Hierarchical target encoding of postcodes as readmission rates (Micci-Barreca, 2001).

The observed rate at each geographic level is smoothed toward its parent's rate: postcode to
district, district to area, and area to the whole hospital. A rare postcode therefore stays close to
its district's rate, and an unseen postcode falls back to it.

To prevent target leakage, patients are split into folds and training stays are encoded with
out-of-fold rates. The encoding is applied by joining a lookup table, so it scales to any number of
postcodes.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, map_from_arrays, when

from wardcast.functions.postcodes import places
from wardcast.functions.stays import is_discharged
from wardcast.operators.skew import broadcast_if_small
from wardcast.schema import LABEL, STAY_KEY

FOLDS = 5
# Smoothing strength: the parent level's rate is weighted as this many stays.
PRIOR_STAYS = 20
DEFAULT_RATE = 0.5

_COUNTS = ["n_stays", "n_readmitted"]


def encoding_fold() -> Column:
    return expr(f"int(pmod(patient_id, {FOLDS}))")


@dataclass(frozen=True)
class PostcodeEncoding:
    """A fitted target encoding. ``evidence`` has one row per ``geo_level`` and ``geo_code``.

    Its ``n_stays`` and ``n_readmitted`` columns are arrays of per-fold counts.
    """

    evidence: DataFrame

    @classmethod
    def fit(
        cls, labelled: DataFrame, fold: Column | None = None, weight: Column | int = 1
    ) -> "PostcodeEncoding":
        """Aggregate ``labelled`` stays. Each row represents ``weight`` stays from one ``fold``."""
        fold = encoding_fold() if fold is None else fold
        geo_codes = places(col("postcode"))
        codes_by_level = map_from_arrays(
            lit(list(geo_codes)), array(*geo_codes.values())
        )
        counts = labelled.groupBy("postcode", fold.alias("fold")).agg(
            F.sum(lit(weight)).alias("n_stays"),
            F.sum(col(LABEL) * weight).alias("n_readmitted"),
        )
        exploded = counts.select(explode(codes_by_level), "fold", *_COUNTS)

        def sum_by_fold(count_col: str) -> Column:
            sums = (f"sum(if(fold = {n}, {count_col}, 0))" for n in range(FOLDS))
            return expr(f"array({', '.join(sums)}) AS {count_col}")

        geo_counts = exploded.toDF("geo_level", "geo_code", "fold", *_COUNTS)
        return cls(
            geo_counts.groupBy("geo_level", "geo_code").agg(*map(sum_by_fold, _COUNTS))
        )

    @cached_property
    def n_postcodes(self) -> int:
        """Number of distinct postcodes, an upper bound on the cardinality of every level."""
        return self.evidence.filter("geo_level = 'postcode'").count()

    def with_rates(
        self, df: DataFrame, holdout_fold: Column | None = None
    ) -> DataFrame:
        """Add ``all_rate``, ``area_rate``, ``district_rate`` and ``postcode_rate``.

        ``holdout_fold`` is the fold to exclude from each row's rates, or null to use all folds.
        """
        # Sum the folds before the join. Summing per row makes the generated code too large for
        # the JVM to compile, so the whole stage falls back to interpreted execution.
        sums = (
            f"{' + '.join(f'{c}[{n}]' for n in range(FOLDS))} AS all_{c}"
            for c in _COUNTS
        )
        geo_counts = self.evidence.selectExpr("*", *sums)
        holdout_sql = "" if holdout_fold is None else " - nvl(get({0}, left_out), 0)"
        n_stays, n_readmitted = (
            f"nvl(all_{c}, 0){holdout_sql.format(c)}" for c in _COUNTS
        )
        df = df.withColumn("left_out", lit(holdout_fold))
        prior = None
        for level, code in reversed(places(col("postcode")).items()):
            if prior:
                rate = f"({n_readmitted} + {PRIOR_STAYS} * {prior}) / ({n_stays} + {PRIOR_STAYS})"
            else:
                rate = f"nvl(try_divide({n_readmitted}, {n_stays}), {DEFAULT_RATE}D)"
            lookup = geo_counts.filter(f"geo_level = '{level}'")
            lookup = broadcast_if_small(lookup, self.n_postcodes if prior else 1)
            prior = f"{level}_rate"
            joined = df.join(lookup, code == col("geo_code"), "left")
            df = joined.selectExpr(
                f"* EXCEPT ({', '.join(lookup.columns)})", f"{rate} {prior}"
            )
        return df.drop("left_out")

    def rates_of_stays(self, stays: DataFrame) -> DataFrame:
        """Return out-of-fold rates for discharged stays and all-fold rates for open stays."""
        fold = when(is_discharged(), encoding_fold()).alias("fold")
        encoded = self.with_rates(
            stays.select(*STAY_KEY, "postcode", fold), col("fold")
        )
        return encoded.drop("all_rate")
