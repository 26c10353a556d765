"""Streaming jobs that incrementally update tables in ``out_dir`` from the feed or risk scores.

By default each job processes all new files and returns its table; set ``pace`` to keep it running
instead. Results are independent of row order, micro-batch boundaries and restarts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardcast.model.scoring import train_on_stays
from wardcast.model.store import ModelStore
from wardcast.policy import AS_OF
from wardcast.schema import STAY_KEY
from wardcast.sources.admissions import (
    get_applied_messages_table,
    get_or_create_admissions,
)
from wardcast.sources.inputs import read_admissions, read_open_stays
from wardcast.sources.warehouse import Warehouse
from wardcast.streaming import messages, outcomes, scores, stays
from wardcast.streaming.runner import AVAILABLE_NOW, TriggerConfig, Stream

FEED, SCORES = "admission_feed", "risk_scores"


def stream_ingest_admissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Route feed messages to the clean or quarantine table and return each one's destination."""
    warehouse = Warehouse(spark, out_dir)
    stream = Stream("ingest", warehouse, pace)
    messages.land_messages(stream, stream.read(data_dir, FEED))

    clean = warehouse["clean_messages"].read()
    quarantined = warehouse["quarantined_messages"].read()
    ingested = clean.withColumn("destination", lit("clean")).unionByName(
        quarantined.withColumn("destination", lit("quarantine")),
        allowMissingColumns=True,
    )
    return ingested.select("message_id", "sent_at", *STAY_KEY, "destination", "reason")


def stream_upsert_admissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert feed messages into the admissions table as they arrive.

    Returns the upserted stays, each with the ID of its latest applied message. The checkpoint is
    stored with the table's current load, so a full reload replays the stream from the beginning.
    """
    warehouse = Warehouse(spark, out_dir)
    table = get_or_create_admissions(warehouse, data_dir)
    stream = Stream("upsert", Warehouse.beside(table), pace)
    stays.upsert_admissions(stream, stream.read(data_dir, FEED), warehouse)

    applied = get_applied_messages_table(table).read().select(*STAY_KEY, "message_id")
    return table.lookup(applied).join(applied, STAY_KEY)


def stream_live_postcodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of open stays and open emergency stays per postcode."""
    stream = Stream("census", Warehouse(spark, out_dir), pace)
    stays.maintain_census_by_postcode(
        stream, stream.read(data_dir, FEED), read_open_stays(spark, data_dir)
    )
    return stream.warehouse["census_by_postcode"].read()


def stream_subject_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain features for open stays, including changes caused by late-arriving stays."""
    stream = Stream("subjects", Warehouse(spark, out_dir), pace)
    stored_stays = read_admissions(spark, data_dir)
    stays.maintain_subject_features(stream, stream.read(data_dir, FEED), stored_stays)
    return stream.warehouse["subject_features"].read()


def stream_readmission_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Alert on each new emergency stay that starts within 30 days of an earlier admission."""
    stream = Stream("alerts", Warehouse(spark, out_dir), pace)
    stays.maintain_readmission_alerts(
        stream, stream.read(data_dir, FEED), read_admissions(spark, data_dir)
    )
    return stream.warehouse["readmission_alerts"].read()


def stream_score_admissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score open stays as they arrive in the feed.

    The model is trained and saved on the first run, then reloaded on every restart.
    """
    stream = Stream("arrivals", Warehouse(spark, out_dir), pace)
    stored_stays = read_admissions(spark, data_dir)
    model_store = ModelStore.of(stream.private)
    if model_store.is_empty():
        model_store.save(train_on_stays(stored_stays))
    messages.score_arrivals(
        stream, stream.read(data_dir, FEED), stored_stays, model_store.load()
    )
    return stream.warehouse["arrival_scores"].read()


def stream_risk_by_postcode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the mean risk and RAG rating of each postcode's open stays as they are rescored."""
    stream = Stream("postcode_risk", Warehouse(spark, out_dir), pace)
    open_stays = read_open_stays(spark, data_dir)
    scores.maintain_risk_by_postcode(stream, stream.read(data_dir, SCORES), open_stays)
    return stream.warehouse["current_risk_by_postcode"].read()


def stream_score_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain score counts, RAG counts and mean risk over seven-day sliding windows."""
    stream = Stream("score_windows", Warehouse(spark, out_dir), pace)
    scores.maintain_score_windows(stream, stream.read(data_dir, SCORES))
    return stream.warehouse["score_windows"].read()


def stream_unscored_admissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Flag open stays not scored within 48 hours of their feed message; these default to Green."""
    stream = Stream("unscored", Warehouse(spark, out_dir), pace)
    scores.flag_unscored(
        stream, stream.read(data_dir, FEED), stream.read(data_dir, SCORES)
    )
    return stream.warehouse["unscored_admissions"].read()


def stream_score_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain outcome metrics by admission month and RAG rating as 30-day follow-ups complete."""
    stream = Stream("outcomes", Warehouse(spark, out_dir), pace)
    sources = stream.read(data_dir, FEED), stream.read(data_dir, SCORES)
    outcomes.track_outcomes(stream, *sources, read_admissions(spark, data_dir), as_of)
    return stream.warehouse["score_outcomes"].read()
