"""Jobs that load and update the admissions table.

The input is never modified. Changes are written to the table in ``out_dir``, which starts as a copy
of the input stays. Each job can be safely interrupted at any point and rerun.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardcast.operators import feed, versions
from wardcast.operators.skew import without_keys_in
from wardcast.parallel import run_concurrently
from wardcast.schema import STAY_KEY
from wardcast.scratch import scratch_scope
from wardcast.sources import admissions
from wardcast.sources.inputs import (
    read_admissions,
    read_export_lines,
    read_feed,
    read_scores,
)
from wardcast.sources.views import register_views, compute_view_totals
from wardcast.sources.warehouse import Warehouse


def create_admissions_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the input stays against the constraints and overwrite the admissions table."""
    warehouse = Warehouse(spark, out_dir)
    admissions.overwrite_admissions(warehouse, read_admissions(spark, data_dir))
    return warehouse["admissions"].read()


def append_admissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert each new stay from its first valid message, leaving existing stays unchanged.

    All other messages are written to ``quarantined_messages`` with a rejection reason.
    """
    warehouse = Warehouse(spark, out_dir)
    table = admissions.get_or_create_admissions(warehouse, data_dir)
    admissions.insert_messages(warehouse, read_feed(spark, data_dir))
    return table.read()


def merge_admission_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each stay from its latest valid message, preserving its stored risk score.

    Returns the whole table with ``merge_action``: ``inserted``, ``updated`` or ``unchanged``.
    """
    warehouse = Warehouse(spark, out_dir)
    table = admissions.get_or_create_admissions(warehouse, data_dir)
    changes = admissions.merge_messages(warehouse, read_feed(spark, data_dir))
    unchanged = without_keys_in(table.read(), changes, STAY_KEY)
    return unchanged.selectExpr("*", "'unchanged' AS merge_action").unionByName(changes)


def lookup_stays_by_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up the stored state and risk score for every stay key in the feed.

    The table is loaded if it does not exist in ``out_dir``. Otherwise nothing is written, and the
    scan is pruned to the open stays and the requested admission months.
    """
    warehouse = Warehouse(spark, out_dir)
    if not warehouse["admissions"].exists():
        admissions.overwrite_admissions(warehouse, read_admissions(spark, data_dir))
    return admissions.look_up_stays(warehouse["admissions"], read_feed(spark, data_dir))


def write_back_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each externally scored stay with its latest risk score."""
    warehouse = Warehouse(spark, out_dir)
    with scratch_scope():
        table, latest_scores = run_concurrently(
            spark,
            lambda: admissions.get_or_create_admissions(warehouse, data_dir),
            lambda: admissions.validate_scores(warehouse, read_scores(spark, data_dir)),
        )
        admissions.update_risks(table, latest_scores)
    return table.read()


def stay_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ``stay_versions``, an SCD Type 2 table of stay states and their validity intervals.

    All valid messages are persisted in a companion table, and versions are recomputed for the stays
    in each feed, so a late-arriving message is applied in order. It can only add versions.
    """
    warehouse = Warehouse(spark, out_dir)
    stored = read_admissions(spark, data_dir)
    table = warehouse["stay_versions"]
    messages = read_feed(spark, data_dir)
    if not table.exists():
        table.replace(versions.initial_versions(stored))
    warehouse["quarantined_messages"].append_new(feed.invalid_messages(messages))
    message_log = Warehouse.beside(table)["valid_messages"]
    incoming = feed.valid_messages(messages)
    message_log.append_new(feed.with_checksum(incoming.distinct()))
    with scratch_scope():
        base_versions = table.lookup(incoming, STAY_KEY).filter("message_id IS NULL")
        table.upsert(
            versions.stay_versions(
                base_versions, message_log.lookup(incoming, STAY_KEY)
            )
        )
    return table.read()


def views_follow_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register the views and return their totals when empty and after a load, merge and write-back.

    A later session gets the same views by running ``publish_views`` on ``out_dir``.
    """
    warehouse = Warehouse(spark, out_dir)
    stays = read_admissions(spark, data_dir)
    warehouse["admissions"].replace(stays.limit(0))
    register_views(warehouse["admissions"])

    def collect_totals(stage: str) -> pa.Table:
        return (
            compute_view_totals(spark).selectExpr(f"'{stage}' AS stage", "*").toArrow()
        )

    stage_totals = [collect_totals("empty")]
    admissions.overwrite_admissions(warehouse, stays)
    stage_totals.append(collect_totals("loaded"))
    admissions.merge_messages(warehouse, read_feed(spark, data_dir))
    stage_totals.append(collect_totals("merged"))
    admissions.write_back_risk(warehouse, read_scores(spark, data_dir))
    stage_totals.append(collect_totals("scored"))
    return spark.createDataFrame(
        pa.concat_tables(stage_totals, promote_options="default")
    )


def load_admissions_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    text_files: bool = False,
) -> DataFrame:
    """Overwrite the admissions table with another hospital's text export.

    With ``text_files``, ``data_dir`` is the directory of exported files. Invalid lines are written
    to ``quarantined_lines``.
    """
    lines = read_export_lines(spark, data_dir, text_files)
    return admissions.load_export(Warehouse(spark, out_dir), lines)
