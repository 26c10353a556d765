"""Definitions of the tables that jobs write, each stored in a folder named after it under one root."""

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from wardcast.filesystem import Folder
from wardcast.functions.exact_sums import UNSCALED_TYPE
from wardcast.schema import (
    ADMISSION_FEED,
    ADMISSIONS,
    BINARY,
    BOOLEAN,
    DATE,
    DOUBLE,
    EXPLANATION,
    EXPORT_LINES,
    FEATURES,
    FRACTION,
    HISTORY,
    INT,
    LEADERBOARD,
    LONG,
    MESSAGE_DEDUP_KEY,
    RISK_SCORES,
    STAY,
    STAY_ID,
    STAY_KEY,
    STAY_VERSIONS,
    STRING,
    TIMESTAMP,
    columns,
)
from wardcast.scratch import create_scratch_folder
from wardcast.sources.table import Partitioning, Table

_MESSAGE_ID = columns(message_id=LONG)
_MESSAGE_KEY = ["message_id"]
_MESSAGE_WITH_CHECKSUM = columns(ADMISSION_FEED, checksum=LONG)
_QUARANTINED_MESSAGE = columns(_MESSAGE_WITH_CHECKSUM, reason=STRING)
_VERSION_KEY = [*STAY_KEY, "version_no"]
_LABEL = columns(readmitted_30d=INT)
_GEOGRAPHY = columns(geo_level=STRING, geo_code=STRING)
_RUN = columns(run_date=DATE)
_RATING = columns(risk_percent=STRING, rag=STRING)

OPEN = "open"
# Nearly all open stays fall in the same month, so their tables are hash-partitioned by patient.
PATIENT_BUCKETS = 16


def _partition_by_month(column: str) -> Partitioning:
    return Partitioning(f"nvl(left(string({column}), 7), 'undated')")


def stay_partition_sql(is_open: str = "discharge_date IS NULL") -> str:
    """Return SQL for a stay's partition in ``admissions``, given the ``is_open`` predicate."""
    return f"if({is_open}, '{OPEN}', {_partition_by_month('admission_date').home})"


# Sort order within files, and partitioning. Existing tables must be reloaded if these change.
_BY_ADMISSION_MONTH = (["patient_id"], _partition_by_month("admission_date"))
_BY_SENT_MONTH = (_MESSAGE_KEY, _partition_by_month("sent_at"))
_BY_PATIENT = (
    ["patient_id"],
    Partitioning(f"string(pmod(hash(patient_id), {PATIENT_BUCKETS}))"),
)
# Open stays are rescored nightly, however old they are, so they get their own partition. The
# fallback date is never used. It lets Spark prune all other partitions when filtering for open stays.
_ADMISSIONS_PARTITIONING = Partitioning(
    stay_partition_sql(),
    [stay_partition_sql("false"), stay_partition_sql("true")],
    {
        "discharge_date": f"if(part = '{OPEN}', NULL, coalesce(discharge_date, DATE '1970-01-01'))"
    },
)


def _running_totals_specs(
    ledger_name: str, totals_name: str, group_schema: StructType, **measures: DataType
) -> dict:
    non_key_fields = StructType(
        [field for field in group_schema if field.name not in STAY_KEY]
    )
    return {
        ledger_name: (
            columns(STAY_ID, non_key_fields, **measures),
            STAY_KEY,
            *_BY_PATIENT,
        ),
        totals_name: (columns(group_schema, **measures), group_schema.names),
    }


# Maps table name to schema, key and, optionally, sort order within files and partitioning.
TABLES = {
    "admissions": (ADMISSIONS, STAY_KEY, ["patient_id"], _ADMISSIONS_PARTITIONING),
    "stay_versions": (STAY_VERSIONS, _VERSION_KEY, *_BY_ADMISSION_MONTH),
    "score_history": (
        columns(_RUN, FEATURES, previous_risk=DOUBLE, risk=DOUBLE, model_id=STRING),
        ["run_date", *STAY_KEY],
    ),
    # Messages and quarantined input.
    "clean_messages": (ADMISSION_FEED, _MESSAGE_KEY, *_BY_SENT_MONTH),
    "valid_messages": (_MESSAGE_WITH_CHECKSUM, MESSAGE_DEDUP_KEY, *_BY_ADMISSION_MONTH),
    "latest_messages": (ADMISSION_FEED, STAY_KEY, *_BY_ADMISSION_MONTH),
    "latest_scores": (RISK_SCORES, STAY_KEY, *_BY_ADMISSION_MONTH),
    "quarantined_messages": (_QUARANTINED_MESSAGE, MESSAGE_DEDUP_KEY, *_BY_SENT_MONTH),
    "quarantined_stays": (columns(ADMISSIONS, reason=STRING), []),
    "quarantined_scores": (columns(RISK_SCORES, reason=STRING), []),
    "quarantined_lines": (
        columns(EXPORT_LINES, reason=STRING, column_name=STRING),
        ["line_id"],
    ),
    # Features.
    "stay_history": (FEATURES, STAY_KEY),
    "subject_features": (FEATURES, STAY_KEY, *_BY_PATIENT),
    "labelled_history": (
        columns(STAY_ID, HISTORY, readmitted_30d=INT),
        STAY_KEY,
        *_BY_ADMISSION_MONTH,
    ),
    "training_candidates": (columns(FEATURES, readmitted_30d=INT), STAY_KEY),
    "postcode_vocabulary": (columns(postcode=STRING, n_stays=LONG), ["postcode"]),
    # Artifacts stored with each saved model.
    "leaderboard": (LEADERBOARD, ["model_family"]),
    "explanations": (EXPLANATION, [*STAY_KEY, "predictor"]),
    "postcode_evidence": (
        columns(_GEOGRAPHY, n_stays=ArrayType(LONG), n_readmitted=ArrayType(LONG)),
        _GEOGRAPHY.names,
    ),
    "postcode_effects": (columns(postcode=STRING, effect=DOUBLE), ["postcode"]),
    "odds_factor": (columns(factor=DOUBLE), []),
    "site_scores": (
        columns(FEATURES, _LABEL, risk=DOUBLE, local_risk=DOUBLE),
        STAY_KEY,
    ),
    "site_validation": (
        columns(
            columns(stage=STRING, n_stays=LONG, readmitted_share=DOUBLE),
            columns(mean_risk=DOUBLE, brier_score=DOUBLE, roc_area=DOUBLE),
        ),
        ["stage"],
    ),
    # The data release for external analysts, and the data owner's internal records of it.
    "stay_release": (
        columns(
            columns(pseudonym=STRING, admission_year=INT, age_band=INT),
            columns(_GEOGRAPHY, is_emergency=BOOLEAN),
            columns(HISTORY, _LABEL),
        ),
        [],
        ["pseudonym"],
    ),
    "withheld_stays": (STAY_ID, STAY_KEY),
    "release_counts": (columns(geo_level=STRING, n_stays=LONG), ["geo_level"]),
    # Reports.
    "risk_report": (
        columns(STAY_ID, columns(age=INT, postcode=STRING), _RATING),
        STAY_KEY,
    ),
    "risk_by_age": (columns(columns(age=INT), _RATING), ["age"]),
    "risk_by_postcode": (columns(columns(postcode=STRING), _RATING), ["postcode"]),
    "patient_sketches": (
        columns(postcode=STRING, admission_year=INT, n_stays=LONG, sketch=BINARY),
        ["postcode", "admission_year"],
    ),
    # Maintained by streaming queries.
    **_running_totals_specs(
        "census_ledger",
        "census_by_postcode",
        columns(postcode=STRING),
        n_open=LONG,
        n_emergency=LONG,
    ),
    **_running_totals_specs(
        "risk_ledger",
        "risk_totals",
        columns(postcode=STRING, scale=INT),
        n_open=LONG,
        n_rescored=LONG,
        n_risks=LONG,
        units=UNSCALED_TYPE,
    ),
    **_running_totals_specs(
        "outcome_ledger",
        "outcome_totals",
        columns(admission_date=DATE, rag=STRING, is_discharged=BOOLEAN),
        n_stays=LONG,
        n_readmitted=LONG,
        risk=FRACTION,
        squared_error=FRACTION,
    ),
    "held_stays": (STAY, STAY_KEY),
    "clock": (columns(today=DATE), []),
    "score_outcomes": (
        columns(
            columns(admission_month=DATE, rag=STRING, n_settled=LONG, n_pending=LONG),
            columns(n_readmitted=LONG, mean_risk=DOUBLE, brier_score=DOUBLE),
        ),
        ["admission_month", "rag"],
    ),
    "readmission_alerts": (
        columns(STAY_ID, previous_admission_date=DATE, days_between=INT),
        STAY_KEY,
        *_BY_ADMISSION_MONTH,
    ),
    "arrival_scores": (
        columns(_MESSAGE_ID, FEATURES, risk=DOUBLE, rag=STRING),
        _MESSAGE_KEY,
    ),
    "current_risk_by_postcode": (
        columns(
            postcode=STRING, n_open=LONG, n_rescored=LONG, mean_risk=DOUBLE, rag=STRING
        ),
        ["postcode"],
    ),
    "daily_score_totals": (
        columns(day=DATE, n_scores=LONG, n_red=LONG, n_amber=LONG, risk_total=DOUBLE),
        ["day"],
    ),
    "score_windows": (
        columns(
            window_start=DATE, n_scores=LONG, n_red=LONG, n_amber=LONG, mean_risk=DOUBLE
        ),
        ["window_start"],
    ),
    "score_times": (
        columns(STAY_ID, slot=LONG, earliest=TIMESTAMP, latest=TIMESTAMP),
        [],
        [],
        Partitioning("string(slot)"),
    ),
    "unscored_admissions": (
        columns(_MESSAGE_ID, columns(sent_at=TIMESTAMP), STAY_ID),
        ["sent_at", *_MESSAGE_KEY],
        ["sent_at"],
        _partition_by_month("sent_at"),
    ),
}


class Warehouse:
    """Catalog of the tables under ``root``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = (
            create_scratch_folder(spark) if root is None else Folder(spark, root)
        )
        self._opened: dict[str, Table] = {}

    @classmethod
    def beside(cls, table: Table) -> "Warehouse":
        """Return the auxiliary tables tied to the current load of ``table`` and discarded with it."""
        return cls(table.folder.spark, table.annex().path)

    def __getitem__(self, name: str) -> Table:
        if name not in TABLES:
            raise KeyError(
                f"There is no table {name!r}. The tables are: {', '.join(TABLES)}."
            )
        return self._opened.setdefault(name, Table(self.folder / name, *TABLES[name]))
