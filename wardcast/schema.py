"""Column names and the declared schemas of the input and feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FRACTION = DecimalType(38, 22)
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by one field per keyword."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in types.items()]
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")


# The long-term conditions that are flagged on each stay, in column order.
CONDITIONS = [
    "heart_failure",
    "peripheral_vascular",
    "dementia",
    "chronic_pulmonary",
    "liver_other",
    "cancer_other",
    "cancer_metastatic",
    "liver_severe",
    "diabetes_complicated",
    "paralysis",
    "renal",
]
FLAGS = ["is_emergency", *CONDITIONS]

STAY_KEY = ["patient_id", "admission_date"]
CANDIDATE_KEY = ["patient_id", "stay_no"]
MESSAGE_DEDUP_KEY = ["message_id", "checksum"]

CONDITION_FEATURES = [f"history_{condition}" for condition in CONDITIONS]
HISTORY_FEATURES = ["emergency_30d", "emergencies_12m", *CONDITION_FEATURES]
PREDICTORS = ["age", "postcode", "is_emergency", *HISTORY_FEATURES]
NUMERIC_PREDICTORS = [name for name in PREDICTORS if name != "postcode"]
LABEL = "readmitted_30d"

STAY_ID = columns(patient_id=LONG, admission_date=DATE)
STAY = columns(
    STAY_ID,
    discharge_date=DATE,
    age=INT,
    postcode=STRING,
    **dict.fromkeys(FLAGS, BOOLEAN),
)
HISTORY = columns(**dict.fromkeys(HISTORY_FEATURES, INT))
FEATURES = columns(
    STAY_ID, columns(age=INT, postcode=STRING, is_emergency=BOOLEAN), HISTORY
)
SCORED_FEATURES = columns(columns(risk=DOUBLE), FEATURES)
EXPLANATION = columns(
    STAY_ID,
    risk=DOUBLE,
    baseline_risk=DOUBLE,
    predictor=STRING,
    predictor_value=STRING,
    baseline_value=STRING,
    contribution=DOUBLE,
    effect=STRING,
    contribution_rank=INT,
)
LEADERBOARD = columns(
    model_family=STRING,
    settings=STRING,
    cv_roc_area=DOUBLE,
    is_selected=BOOLEAN,
    n_rows=LONG,
    n_positive=LONG,
)

ADMISSIONS = columns(STAY, risk=DOUBLE)
ADMISSION_FEED = columns(columns(message_id=LONG, sent_at=TIMESTAMP), STAY)
STAY_VERSIONS = columns(
    STAY, version_no=INT, message_id=LONG, valid_from=TIMESTAMP, valid_to=TIMESTAMP
)
RISK_SCORES = columns(STAY_ID, scored_at=TIMESTAMP, risk=DOUBLE)
CANDIDATE_STAYS = columns(
    patient_id=LONG, stay_no=INT, admission_date=DATE, discharge_date=DATE
)
PATIENTS = columns(patient_id=LONG, age=INT, postcode=STRING)
EXPORT_LINES = columns(line_id=LONG, file_name=STRING, line_text=STRING)
