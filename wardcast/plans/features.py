"""Jobs that derive history features and readmission labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators import feed, history, labels, pairs, versions
from wardcast.operators.stays import filter_by_patients, open_stays
from wardcast.policy import AS_OF
from wardcast.sources.admissions import (
    get_applied_messages_table,
    upsert_latest_messages,
)
from wardcast.sources.inputs import read_admissions, read_feed
from wardcast.sources.warehouse import Warehouse


def subject_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each open stay from the patient's recent emergencies and conditions."""
    stays = read_admissions(spark, data_dir)
    return history.subject_features(stays, open_stays(stays).count())


def stay_history_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each stay's features as of its admission date to ``stay_history``."""
    features = history.stay_features(read_admissions(spark, data_dir))
    return Warehouse(spark, out_dir)["stay_history"].replace(features)


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh ``labelled_history`` from the feed and return the inserted or updated rows.

    The table is built from the stored stays if it does not exist. After that, only patients in the
    feed are recomputed, and only changed rows are upserted. Messages from earlier feeds are
    persisted in a companion table and still apply.
    """
    stored = read_admissions(spark, data_dir)
    table = Warehouse(spark, out_dir)["labelled_history"]
    if not table.exists():
        table.replace(history.with_history_and_label(stored))
    latest_messages = upsert_latest_messages(table, read_feed(spark, data_dir))
    applied_messages = filter_by_patients(
        get_applied_messages_table(table).read(), latest_messages
    )
    current_stays = feed.apply_messages(
        filter_by_patients(stored, latest_messages), applied_messages
    )
    return table.upsert(
        history.changed_features(
            filter_by_patients(table.read(), latest_messages), current_stays
        )
    )


def late_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each stay's history features when first reported open, and which ones changed later."""
    return versions.late_history_audit(
        read_admissions(spark, data_dir), read_feed(spark, data_dir)
    )


def readmission_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next emergency date and 30-day readmission label for each discharged stay."""
    return labels.readmission_labels(read_admissions(spark, data_dir))


def discharge_based_labels(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute admission-based and discharge-based 30-day labels for each discharged stay."""
    return labels.discharge_based_labels(read_admissions(spark, data_dir), as_of)


def prior_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each stay with the patient's earlier stays, for prototyping lookback features."""
    return pairs.prior_stays(read_admissions(spark, data_dir))


def later_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each discharged stay with the patient's later stays, for prototyping outcome labels."""
    return pairs.later_stays(read_admissions(spark, data_dir))
