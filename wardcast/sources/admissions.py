"""All write operations on the admissions table. Each preserves the table's constraints.

Rejected input is quarantined first and the table is updated last, in a single commit. An
interrupted run therefore leaves the table unchanged and is safe to retry.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardcast.operators import exports, feed, scores
from wardcast.operators.constraints import (
    DUPLICATE_KEY,
    STAY_CONSTRAINTS,
    ConstraintError,
)
from wardcast.operators.reports import REPORTS
from wardcast.operators.skew import last_per_key
from wardcast.parallel import run_concurrently
from wardcast.schema import STAY_KEY
from wardcast.scratch import materialise, scratch_scope, staged
from wardcast.sources.inputs import read_admissions, trim_postcodes
from wardcast.sources.table import Table
from wardcast.sources.warehouse import OPEN, Warehouse, stay_partition_sql

log = logging.getLogger(__name__)


def get_or_create_admissions(warehouse: Warehouse, data_dir: str) -> Table:
    """Return the admissions table, initialising it from ``data_dir`` if it does not exist."""
    table = warehouse["admissions"]
    if not table.exists():
        table.replace(read_admissions(warehouse.spark, data_dir))
    return table


def overwrite_admissions(warehouse: Warehouse, stays: DataFrame) -> None:
    """Overwrite the table with ``stays``; empty input truncates it.

    Stays with a missing required value or an overlong postcode go to ``quarantined_stays``. A
    duplicate key raises :class:`ConstraintError`, as there is no way to tell which row is correct.
    """
    stays = trim_postcodes(stays)
    errors = STAY_CONSTRAINTS.breaches(stays)
    if any(rule == DUPLICATE_KEY for rule, _ in errors):
        raise ConstraintError(errors)

    quarantine = warehouse["quarantined_stays"]
    if errors:
        log.warning(
            "Stays refused, see %s: %s", quarantine.folder.path, ConstraintError(errors)
        )
        quarantine.replace(
            feed.with_rejection_reason(stays.filter(~STAY_CONSTRAINTS.is_met()))
        )
        stays = stays.filter(STAY_CONSTRAINTS.is_met())
    else:
        _truncate(quarantine)
    warehouse["admissions"].replace(stays)


def replace_admissions(warehouse: Warehouse, stays: DataFrame) -> None:
    """Atomically replace the table with ``stays``, or raise if any violates a constraint.

    Uses write-audit-publish, so an expensive input is computed only once.
    """

    def audit(written: DataFrame) -> None:
        STAY_CONSTRAINTS.enforce(written)
        _truncate(warehouse["quarantined_stays"])

    warehouse["admissions"].replace(trim_postcodes(stays), audit=audit)


def append_admissions(warehouse: Warehouse, stays: DataFrame) -> None:
    """Atomically append ``stays``, or raise if any is invalid. ``risk`` defaults to null."""
    table = warehouse["admissions"]
    stays = trim_postcodes(stays if "risk" in stays.columns else _with_null_risk(stays))
    STAY_CONSTRAINTS.enforce(stays, stored=table.lookup(stays))
    table.append(stays)


def insert_messages(warehouse: Warehouse, messages: DataFrame) -> None:
    """Insert the first message for each new stay with a null risk, and quarantine the rest.

    A feed that was already inserted is skipped rather than rejected for duplicate keys.
    """
    table = warehouse["admissions"]
    tag = f"insert.{feed.fingerprint(messages)}"
    if table.has(tag):
        return
    is_rejected = col("reason").isNotNull()
    with staged(feed.validate_inserts(table.lookup(messages), messages)) as validated:
        warehouse["quarantined_messages"].append_new(validated.filter(is_rejected))
        table.append(_with_null_risk(validated.filter(~is_rejected)), tag)


def merge_messages(
    warehouse: Warehouse, messages: DataFrame, tag: str | None = None
) -> DataFrame:
    """Upsert each stay from its latest valid message and return the changed rows.

    Only the old and new partitions of the changed rows are rewritten.
    """
    table = warehouse["admissions"]
    latest, _ = run_concurrently(
        warehouse.spark,
        lambda: upsert_latest_messages(table, messages, tag),
        lambda: warehouse["quarantined_messages"].append_new(
            feed.invalid_messages(messages), tag
        ),
    )
    changes = feed.changed_stays(table.candidates(latest), latest)
    part_exprs = [
        stay_partition_sql("nvl(was_open, discharge_date IS NULL)"),
        stay_partition_sql(),
    ]
    return table.upsert(changes, tag, places=part_exprs).drop("was_open")


def get_applied_messages_table(table: Table) -> Table:
    """Return the table of each stay's latest message, from any job, since ``table`` was loaded."""
    return Warehouse.beside(table)["latest_messages"]


def upsert_latest_messages(
    table: Table, messages: DataFrame, tag: str | None = None
) -> DataFrame:
    """Upsert and return the latest valid message for each stay in ``messages``."""
    valid = feed.valid_messages(messages)
    return upsert_latest(
        get_applied_messages_table(table), valid, feed.SENDING_ORDER, tag
    )


def upsert_latest(
    table: Table, df: DataFrame, order: Sequence[str], tag: str | None
) -> DataFrame:
    """Upsert and return the latest row by ``order`` for each key in ``df``.

    Existing rows are included in the comparison, so late-arriving data cannot overwrite a newer
    row. Stale and duplicate rows do not trigger a partition rewrite.
    """
    incoming = df.select(*table.schema.names, lit(False).alias("is_stored"))
    existing = table.lookup(df).withColumn("is_stored", lit(True))
    latest = last_per_key(incoming.union(existing), table.key, order)
    return table.upsert(latest, tag, unless="is_stored").drop("is_stored")


def look_up_stays(table: Table, requests: DataFrame) -> DataFrame:
    """Return ``is_stored`` and any stored values for each distinct non-null key in ``requests``."""
    keys = requests.select(STAY_KEY).dropna()
    matched = table.lookup(keys).withColumn("is_stored", lit(True))
    results = (
        keys.distinct().join(matched, STAY_KEY, "left").fillna({"is_stored": False})
    )
    return results.select(*STAY_KEY, "is_stored", *table.schema.names[len(STAY_KEY) :])


def load_export(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the table with the valid ``lines`` of a text export, and quarantine the rest."""
    with staged(exports.parse_lines(lines)) as parsed:
        warehouse["quarantined_lines"].replace(exports.rejected_lines(parsed))
        return warehouse["admissions"].replace(exports.exported_stays(parsed))


def write_back_risk(warehouse: Warehouse, raw_scores: DataFrame) -> None:
    """Update each stay's risk to its latest score, and quarantine non-numeric scores."""
    with scratch_scope():
        update_risks(warehouse["admissions"], validate_scores(warehouse, raw_scores))


def validate_scores(warehouse: Warehouse, raw_scores: DataFrame) -> DataFrame:
    """Quarantine non-numeric scores and return the latest valid score for each stay."""
    latest, _ = run_concurrently(
        warehouse.spark,
        lambda: materialise(scores.latest_scores(raw_scores)),
        lambda: warehouse["quarantined_scores"].replace(
            scores.unstorable_scores(raw_scores)
        ),
    )
    return latest


def update_risks(table: Table, latest: DataFrame) -> None:
    """Update the stored risks from ``latest``, which must have at most one row per stay."""
    table.upsert(
        scores.rescored_stays(table.candidates(latest), latest),
        places=[stay_partition_sql()],
    )


def write_reports(warehouse: Warehouse) -> None:
    """Write the three reports on current inpatients, using their stored risk scores."""
    open_stays = warehouse["admissions"].read([OPEN])
    for name, build_report in REPORTS.items():
        warehouse[name].replace(build_report(open_stays))


def _truncate(table: Table) -> None:
    if table.exists():
        table.replace(table.read().limit(0))


def _with_null_risk(stays: DataFrame) -> DataFrame:
    return stays.withColumn("risk", lit(None).cast("double"))
