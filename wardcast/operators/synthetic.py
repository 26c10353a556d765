"""Synthetic hospital data at any scale, for experiments and load tests.

The distributions have no clinical meaning: flags even get rarer as the health bias rises.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
)

from wardcast.functions.draws import KeyedRandom
from wardcast.functions.postcodes import health_bias, postcode_bias
from wardcast.operators.beds import allocate_beds
from wardcast.operators.skew import first_per_key
from wardcast.operators.stays import without_overlaps
from wardcast.policy import AS_OF, BED_CAPACITY, FIRST_DAY, SEED
from wardcast.schema import (
    ADMISSIONS,
    CANDIDATE_KEY,
    CANDIDATE_STAYS,
    CONDITIONS,
    STAY_KEY,
)

# Population parameters.
MAX_AGE = 100
AREAS = ["DT", "BH"]
N_DISTRICTS = 5
N_SECTORS = 10

# With health bias b and a uniform draw u, a patient has (20 u) ^ (1.5 b) stays of up to six months.
STAY_COUNT_BASE = 20
STAY_COUNT_EXPONENT = 1.5
MAX_STAY_MONTHS = 6

# A flag with rarity r is set with probability 1 - 0.5 ^ (1 / (r b)).
FLAG_RARITY = {"is_emergency": 2, **dict.fromkeys(CONDITIONS, 8)}


def with_health_bias(patients: DataFrame) -> DataFrame:
    """Add ``postcode_bias`` and ``health_bias``, both null for a malformed postcode."""
    return patients.withColumn(
        "postcode_bias", postcode_bias(col("postcode"))
    ).withColumn("health_bias", health_bias(col("age"), col("postcode_bias")))


def synth_patients(spark: SparkSession, n: int, seed: int = SEED) -> DataFrame:
    """Generate patients 1 to ``n``, skewed towards older ages and uniform over postcodes."""
    rng = KeyedRandom(seed, ["patient_id"])
    age = F.round(MAX_AGE * sqrt(rng.uniform("age"))).cast("int")
    postcode = concat(
        rng.choice("area", AREAS),
        (rng.below("district", N_DISTRICTS) + 1).cast("string"),
        lit(" "),
        (rng.below("sector", N_SECTORS) + 1).cast("string"),
    )
    return (
        spark.range(1, n + 1)
        .toDF("patient_id")
        .withColumns({"age": age, "postcode": postcode})
    )


def synth_stays(
    patients: DataFrame,
    start_date: date = FIRST_DAY,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Generate candidate stays for patients with a valid bias.

    The stays may overlap or end after ``as_of``.
    """
    return _draw_stays(_with_valid_bias(patients), start_date, as_of, seed).select(
        CANDIDATE_STAYS.names
    )


def synth_admissions(
    candidates: DataFrame, patients: DataFrame, seed: int = SEED
) -> DataFrame:
    """Build complete, unscored admissions from the first candidate per patient and day."""
    stays = first_per_key(candidates, STAY_KEY, ["stay_no"])
    return _draw_flags(stays.join(_with_valid_bias(patients), "patient_id"), seed)


def synth_table(
    patients: DataFrame,
    start_date: date = FIRST_DAY,
    as_of: date = AS_OF,
    capacity: int = BED_CAPACITY,
    seed: int = SEED,
) -> DataFrame:
    """Generate admissions for ``patients`` with no overlaps and at most ``capacity`` open stays.

    When two candidates overlap, the one admitted later is dropped, so every patient keeps a stay.
    """
    # Repartition before exploding patients into stays; every later step reuses that partitioning.
    candidates = _draw_stays(
        _with_valid_bias(patients).repartition("patient_id"), start_date, as_of, seed
    )
    non_overlapping = without_overlaps(first_per_key(candidates, STAY_KEY, ["stay_no"]))
    return _draw_flags(allocate_beds(non_overlapping, as_of, capacity), seed)


def _with_valid_bias(patients: DataFrame) -> DataFrame:
    bias = col("health_bias")
    return (
        with_health_bias(patients)
        .drop("postcode_bias")
        .filter((bias > 0) & (bias <= 1))
    )


def _draw_stays(
    patients: DataFrame, start_date: date, as_of: date, seed: int
) -> DataFrame:
    if as_of < start_date:
        raise ValueError(f"The period from {start_date} to {as_of} has no days.")
    base = STAY_COUNT_BASE * KeyedRandom(seed, ["patient_id"]).uniform("stay count")
    n_stays = greatest(
        floor(base ** (STAY_COUNT_EXPONENT * col("health_bias"))), lit(1)
    )

    rng = KeyedRandom(seed, CANDIDATE_KEY)
    admission_date = col("admission_date")
    latest_discharge = add_months(admission_date, MAX_STAY_MONTHS)
    return (
        patients.withColumn("stay_no", explode(sequence(lit(1), n_stays.cast("int"))))
        .withColumn("admission_date", rng.day("admission", lit(start_date), lit(as_of)))
        .withColumn(
            "discharge_date", rng.day("discharge", admission_date, latest_discharge)
        )
    )


def _draw_flags(stays: DataFrame, seed: int) -> DataFrame:
    rng = KeyedRandom(seed, STAY_KEY)
    flags = {
        flag: rng.uniform(flag) < 1 - 0.5 ** (1 / (rarity * col("health_bias")))
        for flag, rarity in FLAG_RARITY.items()
    }
    return stays.withColumns({**flags, "risk": lit(None).cast("double")}).select(
        ADMISSIONS.names
    )
