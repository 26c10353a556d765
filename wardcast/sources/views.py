"""Feature and report views for analysts to query with SQL.

A view created from a DataFrame pins its file listing, whereas a view defined in SQL resolves its
references on every query. These views are therefore defined in SQL over ``stored_stays`` and its
subset ``open_stays``, and reflect their contents at query time. For a persisted table, both resolve
to a global temporary view that is refreshed on every write. Defining the views reads no rows.
"""

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions import timeline
from wardcast.functions.risk import rag_sql, risk_percent_sql
from wardcast.operators import bloom
from wardcast.operators.cohorts import SHORTLIST_FACTOR
from wardcast.operators.history import HISTORY_SQL
from wardcast.operators.sampling import sample_draw_sql
from wardcast.policy import TRAINING_ROWS_PER_CLASS
from wardcast.schema import FEATURES, FLAGS, LABEL, STAY_KEY
from wardcast.sources.inputs import read_admissions
from wardcast.sources.table import Table
from wardcast.sources.warehouse import OPEN, Warehouse

STORED_STAYS_VIEW = "stored_stays"
# Capacity of the Bloom filter of patients with an open stay. At this size it takes at most 8 MB.
BLOOM_FILTER_PATIENTS = 5_000_000

_OPEN_STAYS_VIEW = "open_stays"
_FEATURE_COLUMNS_SQL = ", ".join(FEATURES.names)
_HISTORY_COLUMNS_SQL = ", ".join(
    f"{sql} AS {name}" for name, sql in HISTORY_SQL.items()
)
_LABEL_SQL = f"{timeline.readmitted_sql()} AS {LABEL}"
_IS_ELIGIBLE_SQL = (
    "discharge_date IS NOT NULL AND postcode IN (SELECT postcode FROM live)"
)
_SAMPLE_PREFILTER_SQL = f"""{sample_draw_sql(STAY_KEY)} < (
    SELECT {SHORTLIST_FACTOR * TRAINING_ROWS_PER_CLASS} / greatest(count(*), 1) FROM {STORED_STAYS_VIEW}
)"""


def _rating_columns_sql(risk_expr: str) -> str:
    return f"{risk_percent_sql(risk_expr)} AS risk_percent, {rag_sql(risk_expr)} AS rag"


VIEWS = {
    "subject_features": f"""
        WITH described AS (
            SELECT *, {_HISTORY_COLUMNS_SQL}
            FROM ({bloom.bloom_filter_sql(STORED_STAYS_VIEW, _OPEN_STAYS_VIEW, ["patient_id"], BLOOM_FILTER_PATIENTS)})
            WHERE discharge_date IS NULL OR {" OR ".join(FLAGS)}
        )
        SELECT {_FEATURE_COLUMNS_SQL} FROM described WHERE discharge_date IS NULL
    """,
    # If the prefiltered sample has enough rows in both classes, compute features only for its patients.
    "training_set": f"""
        WITH live AS (
            SELECT /*+ REBALANCE */ DISTINCT postcode FROM {_OPEN_STAYS_VIEW}
        ), shortlist AS (
            SELECT DISTINCT patient_id AS listed FROM {STORED_STAYS_VIEW} WHERE {_SAMPLE_PREFILTER_SQL}
        ), labelled AS (
            SELECT /*+ BROADCAST(shortlist) */ *, {_LABEL_SQL}
            FROM {STORED_STAYS_VIEW} JOIN shortlist ON patient_id = listed
        ), trial AS (
            SELECT least(count_if({LABEL} = 0), count_if({LABEL} = 1)) AS n_rarer FROM labelled
            WHERE {_IS_ELIGIBLE_SQL} AND {_SAMPLE_PREFILTER_SQL}
        ), described AS (
            SELECT /*+ BROADCAST(shortlist) */ *, {_HISTORY_COLUMNS_SQL}, {_LABEL_SQL}
            FROM {STORED_STAYS_VIEW} LEFT JOIN shortlist ON patient_id = listed
            WHERE listed IS NOT NULL OR (SELECT n_rarer FROM trial) < {TRAINING_ROWS_PER_CLASS}
        ), queued AS (
            SELECT *, row_number() OVER (
                PARTITION BY {LABEL} ORDER BY {sample_draw_sql(STAY_KEY)}, {", ".join(STAY_KEY)}
            ) AS place
            FROM described WHERE {_IS_ELIGIBLE_SQL}
        )
        SELECT {_FEATURE_COLUMNS_SQL}, {LABEL} FROM queued WHERE place <= {TRAINING_ROWS_PER_CLASS}
    """,
    "risk_report": f"SELECT {', '.join(STAY_KEY)}, age, postcode, {_rating_columns_sql('risk')} FROM {_OPEN_STAYS_VIEW}",
    "risk_by_age": f"SELECT age, {_rating_columns_sql('avg(risk)')} FROM {_OPEN_STAYS_VIEW} GROUP BY age",
    "risk_by_postcode": f"SELECT postcode, {_rating_columns_sql('avg(risk)')} FROM {_OPEN_STAYS_VIEW} GROUP BY postcode",
}


def register_views(stays: DataFrame | Table) -> None:
    """Create or replace all views over ``stays`` in its Spark session.

    Views over a persisted table reflect later loads, merges and write-backs. They are also
    available to the application's other sessions as ``global_temp.<name>``.
    """
    if isinstance(stays, Table):
        spark = stays.folder.spark
        global_view = stays.share()
        select_all = f"SELECT {', '.join(stays.schema.names)} FROM {global_view}"
        base_views = {
            STORED_STAYS_VIEW: select_all,
            _OPEN_STAYS_VIEW: f"{select_all} WHERE part = '{OPEN}'",
        }
        ctes = ", ".join(f"{name} AS ({query})" for name, query in base_views.items())
        for name, query in VIEWS.items():
            _create_view(
                spark, name, f"WITH {ctes} SELECT * FROM ({query})", "GLOBAL TEMPORARY"
            )
    else:
        spark = stays.sparkSession
        base_views = {
            _OPEN_STAYS_VIEW: f"SELECT * FROM {STORED_STAYS_VIEW} WHERE discharge_date IS NULL"
        }
        stays.createOrReplaceTempView(STORED_STAYS_VIEW)
    for name, query in (base_views | VIEWS).items():
        _create_view(spark, name, query, "TEMPORARY")


def _create_view(spark: SparkSession, name: str, query: str, scope: str) -> None:
    spark.sql(f"CREATE OR REPLACE {scope} VIEW {name} AS {query}")


def register_views_from_dir(spark: SparkSession, data_dir: str) -> None:
    """Register the views over the ``admissions`` table in ``data_dir``, or the raw input if absent."""
    table = Warehouse(spark, data_dir)["admissions"]
    register_views(table if table.exists() else read_admissions(spark, data_dir))


def compute_view_totals(spark: SparkSession) -> DataFrame:
    """Return each view's row count and, where applicable, its rating and prior emergency counts."""

    def build_totals_sql(view_name: str) -> str:
        is_report = "rag" in spark.table(view_name).columns
        measures = {
            "n_red": is_report and "count_if(rag = 'Red')",
            "n_amber": is_report and "count_if(rag = 'Amber')",
            "n_unscored": is_report and "count_if(risk_percent IS NULL)",
            "n_prior_emergencies": view_name == "subject_features"
            and "nvl(sum(emergencies_12m), 0)",
        }
        measures_sql = ", ".join(
            f"bigint({sql or 'NULL'}) AS {alias}" for alias, sql in measures.items()
        )
        return f"SELECT '{view_name}' AS view_name, count(*) AS n_rows, {measures_sql} FROM {view_name}"

    return spark.sql(" UNION ALL ".join(map(build_totals_sql, VIEWS)))
